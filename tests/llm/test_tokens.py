"""Tests for token counting, encoding and decoding, using SentencePiece as the reference."""

import os
import random
import struct
from itertools import accumulate, product
from math import log
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from funnelmart.llm.encoding import decode, with_token_ids
from funnelmart.llm.lattice import encode_words
from funnelmart.llm.license_templates import TEMPLATES
from funnelmart.llm.pieces import DEFAULT_MODEL, MAX_PRE_TOKEN_BYTES, Pieces
from funnelmart.llm.token_counts import (
    TokenCounter,
    Trie,
    aggregate_token_counts,
    with_token_counts,
)
from funnelmart.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, column, documents, prose
from tests.support import get_executed_plan, make_df, collect_sorted_rows

UNIGRAM, BPE = 1, 2
ENGLISH_TEXT = " ".join(template.text for template in TEMPLATES)
# Synthetic character runs too long to fit in a single lattice.
LONG_RUNS = [
    *(unit * 1000 for unit in ("=", "information", " ", "но", "é")),
    *("a" * length for length in (511, 512, 513, 600, 1025)),
    "".join(filter(str.isalpha, ENGLISH_TEXT.lower()))[:5000],
    f"a rule {'-' * 700} and the same {'-' * 700} again",
]
# Texts whose encoding must match SentencePiece. Excludes ▁, which it treats as a space.
COMPARABLE_TEXTS = [
    *(text for text in EDGE_CASE_TEXTS if "▁" not in (text or "")),
    *LONG_RUNS,
    *(prose(seed) for seed in range(30)),
    ENGLISH_TEXT,
    "x".join(char * length for char in " -=é漢" for length in range(1, 70)),
    "def f(x):\r\n" + " " * 37 + "return x**2;\r\n",
]


def serialize_model(scored_pieces, algorithm=UNIGRAM, normalizer=b"\x20\x00"):
    """Serialize (piece, score) pairs as a SentencePiece model protobuf with byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score=0.0, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    return b"".join(
        [
            encode_piece("<unk>", piece_type=2)
            + encode_piece("<s>", piece_type=3)
            + encode_piece("</s>", piece_type=3),
            *(encode_piece(f"<0x{byte:02X}>", piece_type=6) for byte in range(256)),
            *(
                encode_piece(text.replace(" ", "▁"), score)
                for text, score in scored_pieces
            ),
            encode_field(2, b"\x18%c\x98\x02\x01" % algorithm)
            + encode_field(3, normalizer),
        ]
    )


@pytest.fixture(scope="module", params=[BPE, UNIGRAM], ids=["bpe", "unigram"])
def model_path(request, tmp_path_factory):
    """Return the path to the default BPE model or a Zipf-weighted unigram model of its vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    if request.param == UNIGRAM:
        ranked_pieces = enumerate(
            SentencePieceProcessor(path).id_to_piece([*range(259, 32_000)]), 1
        )
        scored_pieces = (
            (piece, -round(256 * log(11 * rank)) / 256) for rank, piece in ranked_pieces
        )
        (path := tmp_path_factory.mktemp("models") / "zipf.model").write_bytes(
            serialize_model(scored_pieces)
        )
    return str(path)


@pytest.fixture(scope="module")
def pieces(model_path):
    return Pieces.load(model_path)


@pytest.fixture(scope="module")
def expected_ids(model_path):
    return SentencePieceProcessor(model_path).encode(
        [text or "" for text in COMPARABLE_TEXTS]
    )


@pytest.mark.parametrize("block_bytes", [1 << 25, 700])
def test_lattice_token_ids_match_sentencepiece(
    spark, pieces, expected_ids, block_bytes
):
    docs = documents(spark, COMPARABLE_TEXTS).repartition(
        70 if block_bytes < 1000 else 2
    )
    encoded_df = with_token_ids(docs, pieces, block_bytes=block_bytes)
    assert column(encoded_df, "token_ids") == expected_ids


def test_trie_token_counts_match_sentencepiece(spark, pieces, expected_ids):
    counts_df = with_token_counts(documents(spark, COMPARABLE_TEXTS), pieces)
    assert column(counts_df, "n_tokens") == list(map(len, expected_ids))
    assert "Exchange" not in get_executed_plan(counts_df)


def test_encoding_round_trips_and_matches_token_counts(spark, pieces):
    runs = ["é" * MAX_PRE_TOKEN_BYTES * 3, "но" * 5000, " " * 2000, "=" * 100_000]
    texts = [*EDGE_CASE_TEXTS, *runs, prose("long", 400_000)]
    encoded_df = with_token_counts(
        with_token_ids(documents(spark, texts), pieces), pieces
    )
    table = (
        encoded_df.withColumn("back", decode("token_ids", pieces))
        .toArrow()
        .sort_by("doc_id")
    )
    assert table["back"].to_pylist() == [text or "" for text in texts]
    assert table["n_tokens"].to_pylist() == list(map(len, table["token_ids"]))
    processor = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    assert [processor.decode(ids) or "" for ids in table["token_ids"].to_pylist()] == [
        text or "" for text in texts
    ]


def test_token_counts_match_sentencepiece_on_random_piece_sequences(pieces, model_path):
    processor = SentencePieceProcessor(model_path)
    rng = random.Random(0)
    texts = processor.decode(
        [rng.choices(range(259, 32_000), k=6) for _ in range(20_000)]
    )
    token_counts = TokenCounter(pieces).count(pa.array(texts)).field("n_tokens")
    assert token_counts.to_pylist() == list(map(len, processor.encode(texts)))


def test_long_runs_split_only_at_sentencepiece_token_boundaries(pieces, model_path):
    rng = random.Random(0)
    alphabets = ["ab", "=-", " *", "ноет", "eéè", ["in", "form", "ation", "s"]] * 10
    texts = [
        *LONG_RUNS,
        *("".join(rng.choices(alphabet, k=2000)) for alphabet in alphabets),
    ]
    for text, ids in zip(texts, SentencePieceProcessor(model_path).encode(texts)):
        pre_tokens = pieces.pre_tokens(pa.array([text]))
        assert set(pre_tokens.ends) <= set(
            accumulate(map(len, pieces.spellings.take(ids).to_pylist()))
        )
        assert max(pre_tokens.ends - pre_tokens.starts) <= MAX_PRE_TOKEN_BYTES


def test_bpe_merges_by_rank_then_left_to_right_for_all_short_texts(spark, tmp_path):
    vocabulary = [
        "aa",
        "ba",
        " a",
        "ab",
        "aab",
        "baba",
        "aaa",
        " ab",
        "aaaa",
        "bb",
        "  ",
        *"ab ",
    ]
    scored_pieces = [(piece, -rank) for rank, piece in enumerate([*vocabulary, "b b"])]
    Path(path := str(tmp_path / "tiny.model")).write_bytes(
        serialize_model(scored_pieces, BPE)
    )
    texts = [
        "".join(chars) for length in range(8) for chars in product("ab ", repeat=length)
    ]
    tiny_model = Pieces.load(path)
    expected = SentencePieceProcessor(path).encode(texts)
    encoded_df = with_token_counts(
        with_token_ids(documents(spark, texts), tiny_model), tiny_model
    )
    table = encoded_df.toArrow().sort_by("doc_id")
    assert table["token_ids"].to_pylist() == expected
    assert table["n_tokens"].to_pylist() == list(map(len, expected))
    assert table["log_probability"].null_count == len(texts)


def test_load_rejects_bpe_piece_that_outranks_its_constituent(tmp_path):
    scored_pieces = [
        (piece, -rank) for rank, piece in enumerate(["aab", "aa", "a", "b", " "])
    ]
    Path(path := str(tmp_path / "tiny.model")).write_bytes(
        serialize_model(scored_pieces, BPE)
    )
    with pytest.raises(ValueError, match="'aab' outranks"):
        Pieces.load(path)


def test_unigram_model_preserves_scores_and_breaks_ties_by_longest_last_piece(
    spark, tmp_path
):
    scored_pieces = [(" ", -1.5), ("a", -2.5), ("aa", -3.5), ("b", -1.5), ("ab", -4.5)]
    Path(path := str(tmp_path / "tiny.model")).write_bytes(
        serialize_model(scored_pieces)
    )
    docs = documents(spark, ["aaa", "ab", "é"])
    tiny_model = Pieces.load(path)
    ids = column(with_token_ids(docs, tiny_model), "token_ids")
    assert ids == [[259, 260, 261], [259, 260, 262], [259, 3 + 0xC3, 3 + 0xA9]]
    assert column(with_token_counts(docs, tiny_model), "log_probability") == [
        -7.5,
        -5.5,
        -16.0,
    ]

    Path(path).write_bytes(serialize_model(scored_pieces, normalizer=b""))
    with pytest.raises(ValueError, match="no normalization"):
        Pieces.load(path)


def test_decode_skips_control_tokens_and_invalid_ids(spark, pieces):
    rows = [[1, 272, 2], [-1, 10**6, None], [3 + 0xC3], [], None]
    encoded_df = make_df(spark, "doc_id long, ids array<int>", enumerate(rows))
    texts = column(encoded_df.withColumn("text", decode("ids", pieces)), "text")
    assert texts == ["the", "", "\ufffd", "", None]


def test_encoding_does_not_shuffle_texts_or_lattices(spark, pieces, monkeypatch):
    intermediate_plans = []

    def materialize_spy(df):
        intermediate_plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr("funnelmart.llm.encoding.materialize", materialize_spy)
    plan = get_executed_plan(
        with_token_ids(documents(spark, ["some words"]), pieces)
    ) + "".join(intermediate_plans)
    assert (
        "Bucketed: true" in plan and plan.count("Exchange hashpartitioning(block") == 1
    )
    assert (
        "partial_collect_list"
        in plan.split("functions=[collect_list")[1].splitlines()[1]
    )
    assert not [table for table in spark.catalog.listTables() if "step" in table.name]


def test_lattice_query_plan_does_not_embed_vocabulary(spark, pieces):
    lattices_df = encode_words(make_df(spark, "word binary", [(b" word",)]), pieces)
    assert len(lattices_df._jdf.queryExecution().toString()) < 200_000


def test_trie_shares_nodes_for_common_prefixes():
    trie = Trie(pa.array([b"then", b"the", b"they", b"a"]))
    assert len(trie.byte) == 7 and trie.parent[trie.terminals[0]] == trie.terminals[1]


def test_aggregate_token_counts_includes_null_group(spark, pieces):
    rows = [("en", "the"), ("en", "the end"), (None, None)]
    docs = make_df(spark, "lang string, text string", rows)
    totals_df = aggregate_token_counts(with_token_counts(docs, pieces), ["lang"])
    assert collect_sorted_rows(totals_df) == [(None, 1, 0, 0, 0), ("en", 2, 10, 3, 3)]

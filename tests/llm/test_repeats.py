"""Tests for suffix sorting, anchor selection and substring deduplication."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from funnelmart.llm import queries
from funnelmart.llm.anchors import find_anchored_runs
from funnelmart.llm.repeats import SubstringDedupConfig, with_repeats, remove_repeats
from funnelmart.llm.suffix_sort import LongestCommonExtensions, sort_suffixes
from funnelmart.llm.words import Buffer
from tests.llm.support import EDGE_CASE_TEXTS, column, documents, prose
from tests.support import make_df, collect_sorted_rows

# A small alphabet produces long common extensions. The 0x00 and 0xFF bytes exercise the sort order.
BYTE_CHUNKS = st.sampled_from([b"\x00", b"a", b"\xff", b"a" * 9])
REPETITIVE_BYTES = st.lists(BYTE_CHUNKS, max_size=80).map(b"".join)


def reference_repeats(texts, window):
    """Yield (size, removed byte count, spans, remaining bytes) per text. Expects texts in key order."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\x01" * window
            seen.add(substring)
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield len(data), sum(removal_mask), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


@given(REPETITIVE_BYTES.filter(len), st.data())
def test_longest_common_extension_matches_brute_force(text, data):
    depth = data.draw(st.integers(1, len(text)))
    left, right = (data.draw(st.integers(0, len(text) - depth)) for _ in range(2))
    expected = max(n for n in range(depth + 1) if text[left:][:n] == text[right:][:n])
    extensions = LongestCommonExtensions(
        np.frombuffer(text, np.uint8), depth, 0x2545F4914F6CDD1D
    )
    assert extensions.common(np.array([left]), np.array([right])) == [expected]


# With hash base 1, all anagrams collide; with base 0, all strings collide.
@pytest.mark.parametrize("bases", [None, [1, 0x2545F4914F6CDD1D], [0]])
@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 30))
def test_suffix_sort_is_correct_with_or_without_hash_collisions(bases, text, depth):
    starts = np.arange(len(text) - depth + 1)
    order, is_duplicate = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, depth, bases
    )
    substrings = [text[start : start + depth] for start in order]
    assert sorted(order) == list(starts) and substrings == sorted(substrings)
    assert list(is_duplicate) == [
        a == b for a, b in zip(substrings, [None, *substrings])
    ]


def test_suffix_sort_is_stable_and_uses_one_hash_base_for_typical_text():
    text = " ".join(
        prose(seed % 40, 20) + prose(seed, 2) for seed in range(400)
    ).encode()
    bases = iter([0x2545F4914F6CDD1D, 3])
    starts = range(len(text) - 99)
    order, _ = sort_suffixes(
        np.frombuffer(text, np.uint8), np.array(starts), 100, bases
    )
    assert list(order) == sorted(starts, key=lambda start: text[start : start + 100])
    assert list(bases) == [3]


@pytest.mark.parametrize("window", [1, 7, 100])
def test_runs_cover_each_window_once_and_identical_windows_share_an_anchor(window):
    texts = [*EDGE_CASE_TEXTS, prose(0, 9000), "ab" * 40_000, prose(0, 9000)[1234:]]
    buffer = Buffer.of(pa.array(texts), after=b"\n")
    runs = find_anchored_runs(buffer, window)
    data = buffer.data.tobytes()
    anchor_by_window = {}
    starts = []
    for run_start, count, anchor in zip(runs.starts, runs.counts, runs.anchors):
        for start in range(run_start, run_start + count):
            assert (
                anchor_by_window.setdefault(data[start : start + window], anchor)
                == anchor
            )
            starts.append(start)
    start_ranges = zip(buffer.offsets, buffer.offsets[1:] - window)
    assert starts == [
        start for first, end in start_ranges for start in range(first, end)
    ]
    assert window < 100 or len(runs.starts) < len(data) / 30


@pytest.mark.parametrize(
    "chosen",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(block_bytes=20_000, crowded_uses=3),
        SubstringDedupConfig(window_bytes=12, block_bytes=50_000, crowded_uses=10),
    ],
    ids=["default", "small blocks", "short windows"],
)
def test_substring_dedup_matches_brute_force_across_configs(spark, monkeypatch, chosen):
    monkeypatch.setattr("funnelmart.llm.repeats._SORTED_BYTES", chosen.block_bytes // 4)
    rng = random.Random(0)
    passages = [prose(f"passage {n}", n) for n in (8, 14, 16, 60, 300)]

    def make_text_with_shared_passage(seed):
        passage = rng.choice(passages)[rng.randrange(20) :]
        return f"{prose(seed, rng.randrange(30))}{passage}{prose(-seed, rng.randrange(30))}"

    boundary_text = "".join(rng.choices("xyz", k=101))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(make_text_with_shared_passage, range(150)),
        *[passages[3]] * 40,
    ]
    texts += [
        boundary_text,
        boundary_text[:99],
        boundary_text[1:],
        boundary_text[:50],
        boundary_text[50:],
        f"{boundary_text[:100]}{boundary_text[1:]}!{boundary_text}",
    ]
    texts += [f"{prose('long', 12_000)} {prose('long', 3000)}", "é" * 40_000]
    rng.shuffle(texts)
    repeats_df = with_repeats(documents(spark, texts).repartition(3), chosen)
    assert [row[1:] for row in collect_sorted_rows(repeats_df.drop("text"))] == list(
        reference_repeats(texts, chosen.window_bytes)
    )


def test_dedup_keeps_one_copy_of_identical_rows_and_orders_null_keys_last(spark):
    text = prose(0)
    docs = make_df(
        spark, "id int, body string", [(None, text), (5, text), (5, text), (-1, None)]
    )
    repeats_df = with_repeats(docs, key="id", text="body")
    size = len(text.encode())
    assert collect_sorted_rows(repeats_df, "id", "n_removed") == [
        (None, size),
        (-1, 0),
        (5, 0),
        (5, size),
    ]


def test_remove_repeats_respects_utf8_character_boundaries(spark):
    # In UTF-8, é and è share their first byte, and é and © share their last byte.
    docs = documents(spark, ["é same words é", "© same words è", None])
    deduped_df = remove_repeats(
        docs.withColumn("rest", lit("mine")), SubstringDedupConfig(window_bytes=5)
    )
    assert column(deduped_df, "text") == ["é same words é", "©è", None]
    assert column(deduped_df, "rest") == ["mine"] * 3


def test_repeated_passages_query_matches_brute_force_on_sample(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    doc_ids, texts = zip(*collect_sorted_rows(docs, "doc_id", "text"))
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == [
        (doc_id, size, n_removed, len(spans), hashlib.sha256(remaining).hexdigest())
        for doc_id, (size, n_removed, spans, remaining) in zip(
            doc_ids, reference_repeats(texts, 100)
        )
    ]

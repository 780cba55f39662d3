"""Tests for the FM-index and benchmark decontamination."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from funnelmart.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    with_contamination,
    remove_spans,
)
from funnelmart.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.support import EDGE_CASE_TEXTS, column, documents, prose
from tests.support import (
    collect_by_key,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

SYMBOLS = st.sampled_from([1, 2, 3, 70_000])


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items)


@settings(deadline=None)
@given(
    st.lists(SYMBOLS, max_size=40),
    st.integers(1, 8),
    st.lists(SYMBOLS, min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(segment, repeats, pattern):
    text = segment * repeats
    terminated_text = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated_text)), key=lambda i: terminated_text[i:]
    )
    assert list(build_suffix_array(np.array(terminated_text))) == expected_suffix_array
    index = FmIndex(np.array(text, int), 70_001)
    length = np.array([len(pattern)])
    (low,), (high,) = index.search(np.array(pattern), length, length)
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(low, high))) == expected


def reference_contamination(text, items):
    def tokenize(raw_text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), raw_text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        n = min(len(item), 13)
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1) if n}
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 3000, "block_bytes": 3000}])
def test_contamination_matches_reference_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(0)
    items = [
        (i, prose(f"item {i}", length))
        for i, length in enumerate([2, 12, 13, 14, 40] * 3)
    ]
    items += [
        (100, items[4][1]),
        (4, "LA la"),
        (None, "one"),
        (20, ""),
        (21, None),
        (22, "École"),
    ]

    def make_document(i):
        excerpts = (
            rng.choice(items[:15])[1].split(" ")[rng.choice([0, 0, 1, 9]) :]
            for _ in "ab"
        )
        return f"{prose(i, i * 5)} {' -- '.join(word for excerpt in excerpts for word in excerpt)}"

    texts = [*EDGE_CASE_TEXTS, *map(make_document, range(80)), make_document(4000)]
    docs = documents(spark, texts).coalesce(2)
    result_df = with_contamination(
        docs, benchmark(spark, items), DecontaminationConfig(**sizes)
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "items", "contaminated"
    ) == [(i, *reference_contamination(text, items)) for i, text in enumerate(texts)]
    assert "Exchange" not in get_executed_plan(result_df)


def test_spans_merge_within_but_not_across_documents(spark):
    texts = ["é: red green, blue! x Red-Green", "green blue", "a red", "green b", None]
    benchmark_df = benchmark(spark, [(1, "red green"), (2, "green blue")])
    result_df = with_contamination(documents(spark, texts).coalesce(1), benchmark_df)
    rows_by_id = collect_by_key(
        result_df.withColumn("rest", remove_spans(col("text"), col("spans"))), "doc_id"
    )
    assert [tuple(span.values()) for span in rows_by_id[0]["spans"]] == [
        (1, 4, 3, 18),
        (5, 7, 22, 31),
    ]
    assert [rows_by_id[i]["rest"] for i in range(5)] == [
        "é: ! x ",
        "",
        "a red",
        "green b",
        None,
    ]


def test_drops_documents_at_five_percent_contamination(spark):
    docs = documents(spark, ["secret" + " x" * 19, "secret" + " x" * 20, ""])
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, "Secret!")]))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(docs)[1:]


def test_empty_benchmark_produces_no_hits(spark):
    result_df = with_contamination(
        documents(spark, ["some words", None]), benchmark(spark, [])
    )
    assert column(result_df, "n_words") == [2, 0] and column(result_df, "n_hit") == [
        0,
        0,
    ]


def test_multi_block_benchmark_scans_documents_once(spark, tmp_path, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    items = [(i, prose(i, 20)) for i in range(10)]
    documents(spark, [text for _, text in items]).write.parquet(
        path := str(tmp_path / "corpus")
    )
    config = DecontaminationConfig(block_bytes=800)
    result_df = with_contamination(
        spark.read.parquet(path), benchmark(spark, items), config
    )
    plan = get_executed_plan(result_df)
    assert (
        plan.count("ArrowEvalPython") == plan.count("FileScan") == plan.count(path) == 1
    )
    assert column(result_df, "items") == [[str(i)] for i in range(10)]

"""Tests for every operator on nulls, duplicate rows, column name collisions and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from funnelmart.llm.decontamination import drop_contaminated, with_contamination
from funnelmart.llm.encoding import with_token_ids
from funnelmart.llm.licenses import with_licenses
from funnelmart.llm.pieces import Pieces
from funnelmart.llm.quality import train_quality_rules, with_quality
from funnelmart.llm.repeats import with_repeats
from funnelmart.llm.sharding import assign_shards
from funnelmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from funnelmart.llm.token_counts import with_token_counts
from funnelmart.llm.toxicity import TrainingConfig, train_toxicity_model, with_toxicity
from funnelmart.llm.url_examples import build_weakly_labelled_examples
from funnelmart.llm.url_filter import classify_urls, train_url_model
from funnelmart.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import make_df, collect_sorted_rows

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "other"),
    (None, None),
    (99, prose(0, 30_000)),
]
# Column names that the operators use for intermediate values and for outputs.
INTERMEDIATE_COLUMNS = "label inputs id suffix features hash range first count copies block word ids".split()
INTERMEDIATE_COLUMNS += [
    "member",
    "place",
    "found",
    "latest",
    "fields_to_add",
    "column_0",
    "odd.name",
]
INTERMEDIATE_COLUMNS += [
    "_lookup_suffix",
    "_lookup__suffix",
    "part",
    "key",
    "tie",
    "anchor",
    "bytes",
]
OUTPUT_COLUMNS = "score kept n_words host verdict shard slot row_number n_tokens token_ids license".split()
OUTPUT_COLUMNS += [
    "spans",
    "items",
    "fingerprint",
    "component_id",
    "payload",
    "digest",
    "rest",
]


def make_labels(docs):
    return docs.select(
        "doc_id", *((col("doc_id") % 2).alias(n) for n in ("quality", "toxic"))
    )


def make_benchmark_items(docs):
    return make_df(
        docs.sparkSession, "item_id long, text string", [(1, "nowhere to be found")]
    )


ANNOTATORS = {
    "verdict": lambda docs: classify_urls(
        docs,
        train_url_model(build_weakly_labelled_examples(docs, url="text")),
        url="text",
    ),
    "slot": lambda docs: assign_shards(docs, 4),
    "score": lambda docs: with_toxicity(
        docs, train_toxicity_model(docs, make_labels(docs), TrainingConfig(steps=2))
    ),
    "n_tokens": lambda docs: with_token_counts(docs, Pieces.load()),
    "license_matches": with_licenses,
    "rest": with_repeats,
    "spans": lambda docs: with_contamination(docs, make_benchmark_items(docs)),
    "kept": lambda docs: with_quality(
        docs, train_quality_rules(docs, make_labels(docs))
    ),
    "token_ids": lambda docs: with_token_ids(docs, Pieces.load()),
}


@pytest.fixture(params=[ROWS, []], ids=["odd rows", "no rows"])
def rows(request):
    return request.param


@pytest.fixture
def docs(spark, rows):
    conflicting_cols = (
        lit("mine").alias(name) for name in INTERMEDIATE_COLUMNS + OUTPUT_COLUMNS
    )
    return make_df(spark, "doc_id long, text string", rows).select(
        "*", *conflicting_cols
    )


@pytest.mark.parametrize("added", ANNOTATORS)
def test_annotators_preserve_input_and_overwrite_output_columns(docs, rows, added):
    result = ANNOTATORS[added](docs).toArrow()
    assert max(Counter(result.column_names).values()) == 1
    assert set(docs.columns) <= set(result.column_names)
    assert collect_sorted_rows(result, "doc_id", "text") == collect_sorted_rows(rows)
    assert all(
        result[name].to_pylist() == ["mine"] * len(rows)
        for name in INTERMEDIATE_COLUMNS
    )
    assert not [value for value in result[added].to_pylist() if value in ("mine", None)]


def test_deduplication_groups_all_rows_and_keeps_one_per_group(docs, rows):
    groups = near_duplicate_groups(docs).toArrow()
    assert collect_sorted_rows(groups, "doc_id") == collect_sorted_rows(
        row[:1] for row in rows
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.count() == len(
        groups["fingerprint"].unique()
    )


def test_decontamination_leaves_clean_rows_unchanged(docs):
    assert collect_sorted_rows(
        drop_contaminated(docs, make_benchmark_items(docs))
    ) == collect_sorted_rows(docs)


def test_warc_round_trip_yields_one_record_per_row(spark, docs, rows, output_dir):
    write_warc(docs, output_dir, key="doc_id", url="text", payload="text")
    records_df = resolve_revisits(read_warc(spark, output_dir))
    expected = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    assert collect_sorted_rows(records_df, "page_id", "payload") == collect_sorted_rows(
        expected
    )


def test_null_type_text_column_is_treated_as_null_text(spark):
    docs = spark.range(2).select(col("id").alias("doc_id"), lit(None).alias("text"))
    assert collect_sorted_rows(with_token_counts(docs, Pieces.load()), "n_tokens") == [
        (0,),
        (0,),
    ]

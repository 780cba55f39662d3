"""Tests for row numbering, shard assignment and shard writing."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit

from funnelmart.llm.sharding import (
    assign_shards,
    number_rows,
    row_number_at,
    shuffled_position,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_executed_plan, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [*EDGE_CASE_TEXTS, *(prose(i % 150, 5) for i in range(200))]
    )


@pytest.mark.parametrize("total", [1, 2, 5, 16, 17, 1025])
def test_shuffled_position_is_an_invertible_permutation(spark, total):
    shuffled_df = spark.range(total).withColumn(
        "to", shuffled_position(col("id"), total, seed=7)
    )
    inverse = row_number_at(col("to") % 3, floor(col("to") / 3), 3, total, seed=7)
    row_numbers, positions, recovered = zip(
        *collect_sorted_rows(shuffled_df.withColumn("back", inverse))
    )
    assert sorted(positions) == list(range(total)) and recovered == row_numbers


def test_shuffled_position_permutes_a_trillion_rows_without_overflow(spark):
    total = 10**12 + 1
    position = shuffled_position(col("id"), total, seed=0)
    shuffled_df = spark.range(total - 2000, total).withColumn("to", position)
    inverse = row_number_at(lit(0), col("to"), 1, total, seed=0)
    row_numbers, positions, recovered = zip(
        *collect_sorted_rows(shuffled_df.withColumn("back", inverse))
    )
    assert recovered == row_numbers and 0 <= min(positions) and max(positions) < total
    assert abs(np.corrcoef(row_numbers, positions)[0, 1]) < 0.1


def test_assigns_balanced_shards_and_contiguous_slots_without_python_udfs(docs):
    sharded_df = assign_shards(docs, 16)
    assert collect_sorted_rows(sharded_df, "slot", "shard") == [
        divmod(i, 16) for i in range(docs.count())
    ]
    assert "Python" not in get_executed_plan(sharded_df)


def test_shard_assignment_depends_only_on_row_content_and_seed(docs):
    baseline = collect_sorted_rows(assign_shards(docs, 5, seed=1))
    assert (
        collect_sorted_rows(
            assign_shards(docs.orderBy("text").repartition(3), 5, seed=1)
        )
        == baseline
    )
    reseeded = collect_sorted_rows(assign_shards(docs, 5, seed=2))
    assert [row[:3] for row in reseeded] == [row[:3] for row in baseline]
    assert len(set(reseeded) & set(baseline)) < 10


def test_row_numbers_are_unchanged_when_skewed_data_is_split(spark):
    duplicates = [(None, None)] * 500 + [(1, {"a": 2})] * 3
    skewed_df = make_df(spark, "id long, tags map<string, int>", duplicates)
    skewed_df = skewed_df.union(spark.range(100).withColumn("tags", lit(None)))
    unsplit, split = (
        collect_sorted_rows(number_rows(skewed_df, limit)[0], "row_number", "id")
        for limit in (999, 7)
    )
    assert split == unsplit and [row_number for row_number, _ in unsplit] == list(
        range(603)
    )


def test_shard_and_slot_locate_row_in_written_files(docs, output_dir):
    sharded_df = assign_shards(docs, 3)
    write_shards(sharded_df, output_dir, rows_per_file=50)
    for doc_id, shard, slot in collect_sorted_rows(
        sharded_df, "doc_id", "shard", "slot"
    )[::10]:
        (file,) = Path(output_dir, f"shard={shard}", f"part={slot // 50}").glob(
            "*.parquet"
        )
        assert pq.ParquetFile(file).read()["doc_id"][slot % 50].as_py() == doc_id


def test_write_shards_sizes_files_by_bytes_and_preserves_existing_part_column(
    spark, output_dir
):
    docs_df = documents(spark, [prose(seed, 2000) for seed in range(100)])
    sharded_df = assign_shards(docs_df.withColumn("Part", lit("train")), 2)
    rows_per_file = write_shards(sharded_df, output_dir, file_bytes=50_000)
    file_sizes = [
        file.stat().st_size
        for file in Path(output_dir).glob("shard=*/part_=*/*.parquet")
    ]
    assert (
        len(file_sizes) == 2 * -(-50 // rows_per_file) > 4 and max(file_sizes) < 75_000
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), *sharded_df.columns
    ) == collect_sorted_rows(sharded_df)

"""Test the milestone stream's multi-level aggregation of time buckets shorter than a day."""

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, to_json, when, xxhash64

from funnelmart import RawTables, Warehouse
from funnelmart.functions.times import from_micros
from funnelmart.plans.lifecycle import find_milestones
from funnelmart.streaming.milestones import MILESTONES_TABLE, track_stage_milestones
from funnelmart.streaming.runner import read_table_stream
from tests.support import collect_sorted_rows


def assert_stream_matches_batch(
    history_df, num_batches, bucket_duration, input_dir, output_dir
):
    """Assert streaming matches batch on out-of-order input, restarting the stream for each append."""
    spark = history_df.sparkSession
    for batch_id in range(num_batches):
        batch_df = history_df.where(
            pmod(xxhash64(*history_df.columns), lit(num_batches)) == batch_id
        )
        batch_df.write.parquet(input_dir, mode="append")
        stream_df = read_table_stream(spark, input_dir, "opportunity_history")
        track_stage_milestones(
            stream_df, output_dir, part=bucket_duration
        ).awaitTermination()
    result_df = Warehouse(spark, output_dir).read(MILESTONES_TABLE)
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(find_milestones(history_df), *result_df.columns)
        != []
    )


def test_two_level_aggregation_handles_late_tied_and_null_timestamps(
    spark, dirty_dir, tmp_path, output_dir
):
    history_df = RawTables(spark, dirty_dir).opportunity_history
    bucket_duration = timedelta(seconds=30)
    assert_stream_matches_batch(
        history_df, 2, bucket_duration, str(tmp_path / "arrivals"), output_dir
    )


def test_state_values_stay_small_with_million_rows_in_one_day(
    spark, tmp_path, output_dir
):
    # Each minute has 750 rows. Only one start follows a non-null stage, and it is first in its minute.
    row_id = col("id")
    stage = when(row_id % 3 == 0, "Paying Customer").when(
        (row_id % 3 == 1) | (row_id == 750_000 - 1), "Lost"
    )
    history_df = spark.range(1_000_000).select(
        lit("busy").alias("opportunityid"),
        stage.alias("stagename"),
        from_micros(row_id * 80_000).alias("createddate"),
    )
    input_dir = str(tmp_path / "arrivals")
    assert_stream_matches_batch(
        history_df, 1, timedelta(minutes=1), input_dir, output_dir
    )
    for checkpoint in ("_first_stream", "level-1/_first_stream", "_stream"):
        state_df = spark.read.format("statestore").load(f"{output_dir}/{checkpoint}")
        assert 0 < state_df.agg(F.max(length(to_json("value")))).first()[0] < 500_000

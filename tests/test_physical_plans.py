"""Physical plan properties that matter at scale but don't show up in small test results."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from funnelmart import RawTables
from funnelmart.functions.times import HOUR, from_micros, timestamp_ntz_lit
from funnelmart.operators.history import visits
from funnelmart.operators.intervals import count_open_at
from funnelmart.operators.joins import salted_left_join, lookup, padded
from funnelmart.plans.accounts import active_engagements_at_creation
from funnelmart.plans.change_log import watched_changes
from funnelmart.plans.first_interviews import InterviewSignals
from funnelmart.plans.lifecycle import lifecycle_dates, stage_milestones
from funnelmart.plans.matches import preferred_match
from funnelmart.plans.opportunities import opportunity_labels
from funnelmart.plans.opportunity_value import build_opportunity_value
from funnelmart.plans.outcomes import lookback_attribution, build_reportable_outcomes
from funnelmart.plans.pair_funnel import build_pair_funnel
from funnelmart.reports.matching import match_status_periods
from tests.support import SETTINGS, get_executed_plan

NUM_ROWS = 60_000


@pytest.fixture
def as_if_large(configure):
    """Disable broadcast joins and lower the skew thresholds to suit small test inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=8).withColumn("key", key)


def get_max_task_share(df):
    """Return the largest fraction of output rows produced by one task in the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_lookup_splits_hot_key_unlike_plain_join(skewed, as_if_large):
    counts_df = skewed.groupBy("key").count()
    assert get_max_task_share(skewed.join(counts_df, "key", "left")) > 1 / 3
    assert get_max_task_share(lookup(skewed, counts_df, ["key"])) < 0.1
    assert (
        get_max_task_share(lookup(skewed, counts_df, ["key"], nulls_match=True)) < 0.1
    )


def test_one_to_many_joins_split_hot_key(skewed, as_if_large):
    keys_df = skewed.select("key").distinct()
    assert (
        get_max_task_share(lookup(keys_df, padded(skewed, keys_df), ["key"], "inner"))
        < 0.1
    )
    assert (
        get_max_task_share(salted_left_join(keys_df, skewed, ["key"], spread_by="id"))
        < 0.1
    )


def test_visits_splits_hot_key(skewed, as_if_large, configure):
    configure("spark.funnelmart.hotKeyRows", 1_000)
    event_time = timestamp_ntz_lit(datetime(2024, 1, 1)) + lit(HOUR) * col("id")
    history_df = skewed.withColumns(
        {"time": event_time, "state": (col("id") % 2).cast("string")}
    )
    assert get_max_task_share(visits(history_df, "key", "time", "state")) < 0.1


def test_count_open_at_splits_hot_key_concentrated_in_one_second(
    skewed, as_if_large, configure
):
    configure("spark.funnelmart.hotKeyRows", 1_000)
    intervals_df = skewed.withColumns(
        {name: from_micros("id") for name in ("time", "start", "end")}
    )
    assert (
        get_max_task_share(
            count_open_at(intervals_df, "key", "time", "start", "end", "open")
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (watched_changes, 0),
        (preferred_match, 1),
        (stage_milestones, 1),
        (match_status_periods, 1),
        (lifecycle_dates, 2),
        (active_engagements_at_creation, 3),
        (lookback_attribution, 1),
    ],
)
def test_each_input_is_shuffled_at_most_once(
    spark, sample_dir, as_if_large, query, shuffles
):
    assert get_executed_plan(query(spark, sample_dir)).count("Exchange") == shuffles


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    below_shuffle = get_executed_plan(preferred_match(spark, sample_dir)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in below_shuffle


def test_filters_and_projections_are_pushed_down(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    pushed_filters = get_executed_plan(watched_changes(spark, sample_dir)).split(
        "PushedFilters"
    )[1]
    assert all(
        f"In({name}" in pushed_filters
        for name in ("changed_table", "changed_column", "new_value")
    )
    labels_plan = get_executed_plan(opportunity_labels(spark, sample_dir))
    assert "elaboration" not in labels_plan and "link__c" not in labels_plan


def test_pair_funnel_scans_change_log_twice_and_shuffles_rows_once(
    spark, sample_dir, as_if_large
):
    plan = get_executed_plan(build_pair_funnel(RawTables(spark, sample_dir), SETTINGS))
    assert len(re.findall(r"FileScan parquet \[table_id#", plan)) == 2
    assert "Exchange" not in plan.split("SortAggregate")[0]


def test_opportunity_value_scans_geography_once_and_limits_shuffles(
    spark, sample_dir, as_if_large, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    plan = get_executed_plan(
        build_opportunity_value(RawTables(spark, sample_dir), SETTINGS)
    )
    assert len(re.findall(r"FileScan parquet \[opportunityid#\d+,location#", plan)) == 1
    assert plan.count("- Exchange") <= 28


def test_matches_are_joined_after_interview_date_aggregation(
    spark, sample_dir, as_if_large
):
    raw = RawTables(spark, sample_dir)
    dates_df = InterviewSignals(raw, SETTINGS.house_name).dated(
        build_reportable_outcomes(raw, SETTINGS)
    )
    above_join, below_join = get_executed_plan(dates_df).split("ExistenceJoin")
    # The join reuses the aggregated pairs' partitioning and needs only the join keys from matches.
    assert (
        "Aggregate" not in above_join
        and "Exchange" not in below_join.split("SortAggregate")[0]
    )
    assert re.search(
        r"\[job_id#\w+,developer_id#\w+,is_deleted#\w+\]", below_join.splitlines()[-1]
    )
    assert "confidence" not in below_join and "reject" not in below_join
    assert dates_df.count() < build_pair_funnel(raw, SETTINGS).count() * 0.6

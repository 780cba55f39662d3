"""Approximate aggregations over the largest tables, with bounded error and memory usage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from funnelmart.functions.logic import all_not_null
from funnelmart.functions.times import HOUR, elapsed, month_start
from funnelmart.operators.joins import lookup
from funnelmart.plans.change_log import exclude_deleted, get_match_status_changes
from funnelmart.sources.raw import RawTables
from funnelmart.sources.warehouse import Warehouse

SKETCH_TABLE = "developer_sketches"

# 2**14 HyperLogLog registers take at most 16 kB and give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def build_developer_sketches(matches: DataFrame) -> DataFrame:
    """Count non-deleted matches and build an HLL sketch of developer IDs per source and month."""
    return (
        exclude_deleted(matches)
        .where(all_not_null("developer_id", "created_ts"))
        .groupBy("source", month_start("created_ts").alias("match_month"))
        .agg(
            count("*").alias("matches"),
            hll_sketch_agg("developer_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_reach(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Merge sketches over a month range into match and approximate developer counts per source."""
    return (
        sketches.where(col("match_month").between(first_month, last_month))
        .groupBy("source")
        .agg(
            F.sum("matches").alias("matches"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("developers"),
        )
    )


def approx_developer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct developer counts per match source.

    The monthly sketches are published as ``developer_sketches`` for ``estimate_reach`` to merge.
    """
    sketches = build_developer_sketches(RawTables(spark, data_dir).job_matches)
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("source").orderBy("match_month")
    )
    return (
        Warehouse(spark, output_dir)
        .publish(SKETCH_TABLE, sketches)
        .withColumn("developers", hll_sketch_estimate("sketch"))
        .withColumn("developers_to_date", hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )


def approx_status_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from match creation to first reaching each status."""
    raw = RawTables(spark, data_dir)
    creation_times = exclude_deleted(raw.job_matches).select(
        col("id").alias("table_id"), "created_ts"
    )
    first_transitions = (
        get_match_status_changes(raw.job_changes)
        .where(all_not_null("new_value", "time_changed"))
        .groupBy("table_id", col("new_value").alias("status"))
        .agg(F.min("time_changed").alias("reached_at"))
    )
    percentiles = (50, 90, 99)
    wait_hours = elapsed("created_ts", "reached_at", HOUR)
    estimates = percentile_approx(
        wait_hours, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        first_transitions.join(
            creation_times.where(isnotnull("created_ts")), "table_id"
        )
        .groupBy("status")
        .agg(
            count("*").alias("matches"),
            *(estimates[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)),
        )
    )


def approx_busiest_jobs(
    spark: SparkSession, data_dir: str, share_denominator: int = 500
) -> DataFrame:
    """Return jobs with at least ``1 / share_denominator`` of a month's change log rows.

    A job's changes arrive in bursts, so map-side aggregation reduces the data about as much as a
    heavy-hitter sketch would. The counts are therefore exact, which meets any error bound.
    """
    job_counts = (
        RawTables(spark, data_dir)
        .job_changes.where(all_not_null("job_id", "time_changed"))
        .groupBy(month_start("time_changed").alias("change_month"), "job_id")
        .agg(count("*").alias("changes"))
    )
    monthly_totals = job_counts.groupBy("change_month").agg(
        F.sum("changes").alias("month_changes")
    )
    is_heavy_hitter = col("changes") * share_denominator >= col("month_changes")
    return lookup(job_counts, monthly_totals, ["change_month"], "inner").where(
        is_heavy_hitter
    )

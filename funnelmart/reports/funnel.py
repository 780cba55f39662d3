"""Hiring funnel reports for job-developer pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from funnelmart.functions.logic import sum_or_zero
from funnelmart.functions.times import HOUR, elapsed, month_start, whole_days
from funnelmart.operators.dedup import min_row_per_key
from funnelmart.operators.joins import lookup
from funnelmart.operators.quantiles import percentile_rank, get_values_at_ranks
from funnelmart.plans.change_log import PAIR_KEY, exclude_deleted
from funnelmart.plans.matches import get_client_requests
from funnelmart.plans.outcomes import attribute_requests, build_reportable_outcomes
from funnelmart.plans.pair_funnel import build_distinct_pairs
from funnelmart.plans.scoring import get_job_attributes
from funnelmart.rules import UNKNOWN_TIER, Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import materialize

# Start and end timestamp columns for each funnel step.
STEPS = {
    "serve": ("mjm_create_ts", "serve_date"),
    "interview": ("serve_date", "si_date"),
    "chosen": ("si_date", "chosen_date"),
    "signed": ("chosen_date", "signed_date"),
    "trial": ("signed_date", "trial_date"),
}


def _build_pairs_with_channel(raw: RawTables, settings: Settings) -> DataFrame:
    """Return one funnel row per pair, with the ``channel`` through which it was served."""
    outcomes = materialize(build_reportable_outcomes(raw, settings))
    pairs = build_distinct_pairs(raw, outcomes, settings.house_name)
    return pairs.withColumn("channel", coalesce("serve_type", lit("none")))


def _sum_flags(**flags: str) -> list[Column]:
    return [F.sum(flag).alias(name) for name, flag in flags.items()]


def funnel_conversion_by_cohort(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compute distinct pair counts and funnel conversion rates by serve month and channel.

    Channel ``all`` holds each month's subtotal and, with a null month, the grand total.
    """
    settings = settings or Settings()
    served = _build_pairs_with_channel(RawTables(spark, data_dir), settings).dropna(
        subset="serve_date"
    )
    counts = _sum_flags(
        interviewed="is_si",
        rejected="is_interview_rejection",
        chosen="is_rc",
        trials="is_trial",
        starts="is_start",
        completed="is_complete",
    )
    return (
        served.withColumn("serve_month", month_start("serve_date"))
        .rollup("serve_month", "channel")
        .agg(count("*").alias("served"), *counts)
        .fillna({"channel": "all"})
        .withColumns(
            {
                "interview_rate": try_divide("interviewed", "served"),
                "chosen_rate": try_divide("chosen", "interviewed"),
                "start_rate": try_divide("starts", "chosen"),
            }
        )
    )


def funnel_step_latency(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compute funnel step latency in hours per channel, with exact percentiles.

    Negative durations are counted as ``backward`` and excluded from the statistics.
    """
    settings = settings or Settings()
    keys, hours = ["channel", "step"], col("hours")
    durations = [
        elapsed(start, end, HOUR).alias(step) for step, (start, end) in STEPS.items()
    ]
    latencies = materialize(
        _build_pairs_with_channel(RawTables(spark, data_dir), settings)
        .unpivot("channel", durations, "step", "hours")
        .where(hours.isNotNull())
        .withColumn("hours", when(hours >= 0, hours))
    )
    summary = latencies.groupBy(*keys).agg(
        count(hours).alias("pairs"),
        count_if(hours.isNull()).alias("backward"),
        avg(hours).alias("mean_hours"),
    )
    ranks = {"p50_hours": percentile_rank(50), "p90_hours": percentile_rank(90)}
    return summary.join(
        get_values_at_ranks(latencies, keys, "hours", ranks), keys, "left"
    )


def job_fill_summary(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return candidate counts and time to fill for each non-deleted job."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    outcomes = materialize(build_reportable_outcomes(raw, settings))
    hires = outcomes.select("job_id", "chosen_date", "developer_id").dropna()
    first_hire = min_row_per_key(hires, ["job_id"]).toDF(
        "job_id", "first_chosen_date", "first_developer_id"
    )
    interviews_to_fill = count_if(col("si_date") <= col("first_chosen_date"))
    counts = (
        lookup(
            build_distinct_pairs(raw, outcomes, settings.house_name),
            first_hire,
            ["job_id"],
        )
        .groupBy(*first_hire.columns)
        .agg(
            count("*").alias("candidates"),
            *_sum_flags(served="is_served", interviewed="is_si", chosen="is_rc"),
            when(isnotnull("first_chosen_date"), interviews_to_fill).alias(
                "interviews_to_fill"
            ),
        )
    )
    count_cols = ["candidates", "served", "interviewed", "chosen"]
    return (
        exclude_deleted(raw.jobs)
        .select(col("id").alias("job_id"), "created_date")
        .join(counts, "job_id", "left")
        .fillna(0, subset=count_cols)
        .select(
            "job_id",
            *count_cols,
            "first_chosen_date",
            "first_developer_id",
            whole_days("created_date", "first_chosen_date").alias("days_to_fill"),
            "interviews_to_fill",
        )
    )


def attribution_credit(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compute attribution credit for hires, grouped by the job where the requests originated.

    First-touch, last-touch and linear credit each sum to one per hire.
    """
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    requests = get_client_requests(
        raw.interview_requests, raw.jobs, settings.house_name
    )
    touch = struct("ssir_date", "ssir_id")
    touches_by_origin = materialize(
        attribute_requests(build_reportable_outcomes(raw, settings), requests)
        .groupBy(*PAIR_KEY, "origin_job_id")
        .agg(
            count("*").alias("touches"),
            F.min(touch).alias("first"),
            F.max(touch).alias("last"),
        )
    )
    touches_by_hire = touches_by_origin.groupBy(*PAIR_KEY).agg(
        F.sum("touches").alias("all_touches"),
        F.min("first").alias("very_first"),
        F.max("last").alias("very_last"),
    )
    return (
        lookup(touches_by_origin, touches_by_hire, PAIR_KEY, "inner")
        .groupBy("origin_job_id")
        .agg(
            count("*").alias("outcomes"),
            count_if(col("first") == col("very_first")).alias("first_touch"),
            count_if(col("last") == col("very_last")).alias("last_touch"),
            F.sum(col("touches") / col("all_touches")).alias("linear_credit"),
        )
    )


def self_serve_uplift(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compute the conversion uplift of self-serve over assisted matches per job tier and step.

    Clients may simply pick better candidates. To reduce this selection bias, matches are stratified
    into ten equal-width confidence buckets, and assisted rates are weighted by the self-serve
    distribution. Self-serve matches in a bucket with no assisted matches are counted as
    ``uncompared_pairs`` and excluded from the rates.
    """
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    steps = {"interview": "is_si", "chosen": "is_rc", "start": "is_start"}
    confidence = col("confidence")
    is_assisted = col("is_assisted")
    reached = col("reached")
    strata_cols = {
        "job_tier": coalesce("job_tier", lit(UNKNOWN_TIER)),
        "band": when(confidence.between(0, 1), least(floor(confidence * 10), lit(9))),
    }
    strata = (
        _build_pairs_with_channel(raw, settings)
        .where("has_match")
        .join(get_job_attributes(raw.jobs), "job_id", "left")
        .withColumns(strata_cols)
        .groupBy(*strata_cols, is_assisted)
        .agg(count("*").alias("pairs"), *_sum_flags(**steps))
        .unpivot([*strata_cols, "is_assisted", "pairs"], list(steps), "step", "reached")
        .groupBy(*strata_cols, "step")
        .agg(
            sum_or_zero(when(~is_assisted, col("pairs"))).alias("pairs"),
            F.sum(when(~is_assisted, reached)).alias("reached"),
            F.sum(when(is_assisted, reached / col("pairs"))).alias("assisted_rate"),
        )
    )
    pair_count = col("pairs")
    is_comparable = isnotnull("assisted_rate")
    compared_count = sum_or_zero(when(is_comparable, pair_count))
    return (
        strata.where(pair_count > 0)
        .groupBy("job_tier", "step")
        .agg(
            compared_count.alias("self_serve_pairs"),
            (F.sum(pair_count) - compared_count).alias("uncompared_pairs"),
            try_divide(F.sum(when(is_comparable, reached)), compared_count).alias(
                "self_serve_rate"
            ),
            try_divide(F.sum(pair_count * col("assisted_rate")), compared_count).alias(
                "other_rate"
            ),
        )
        .withColumn("uplift", col("self_serve_rate") - col("other_rate"))
    )


def developer_track_record(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each developer's funnel counts across all jobs and their latest serve date."""
    settings = settings or Settings()
    counts = _sum_flags(
        served="is_served",
        interviewed="is_si",
        rejected="is_interview_rejection",
        chosen="is_rc",
        failed_trials="is_trial_fail",
        starts="is_start",
        fires="is_fire",
        completed="is_complete",
    )
    return (
        _build_pairs_with_channel(RawTables(spark, data_dir), settings)
        .groupBy("developer_id")
        .agg(
            count("*").alias("jobs"), *counts, F.max("serve_date").alias("last_served")
        )
    )

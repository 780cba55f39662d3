"""Reports on packet feedback, matcher performance and match status history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, try_divide

from funnelmart.functions.logic import flag, sum_or_zero
from funnelmart.functions.times import quarter_start
from funnelmart.operators.history import as_of_join, visits
from funnelmart.operators.ordering import Ordering, apply_in_key_order
from funnelmart.plans.change_log import (
    PAIR_KEY,
    get_interviewed_matches,
    exclude_deleted,
    get_match_pairs,
    get_match_status_changes,
)
from funnelmart.plans.packets import get_sent_packets
from funnelmart.rules import THUMBS_UP
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import materialize


def packet_feedback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client response and approval rates for packet listings by recruiter and quarter."""
    raw = RawTables(spark, data_dir)
    feedback = col("customer_feedback")
    packet_stats = (
        raw.packet_developers.where(col("packet_kind") == "interactive")
        .dropna(subset="developer_id")
        .groupBy("packet_id", "developer_id")
        .agg(
            F.max(flag(feedback.isNotNull())).alias("answered"),
            F.max(flag(feedback == THUMBS_UP)).alias("thumbs_up"),
        )
        .groupBy("packet_id")
        .agg(
            count("*").alias("listings"),
            F.sum("answered").alias("answered"),
            F.sum("thumbs_up").alias("thumbs_up"),
        )
    )
    return (
        get_sent_packets(raw.interactive_packets)
        .dropna(subset="created_date")
        .join(packet_stats, "packet_id", "left")
        .join(
            raw.jobs.select(col("id").alias("job_id"), "talent_ops_id"),
            "job_id",
            "left",
        )
        .groupBy("talent_ops_id", quarter_start("created_date").alias("packet_quarter"))
        .agg(
            count("*").alias("packets"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("listings", "answered", "thumbs_up")
            ),
        )
        .withColumn("answer_rate", try_divide("answered", "listings"))
        .withColumn("approval_rate", try_divide("thumbs_up", "answered"))
    )


def match_confidence_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interview rates by exact match confidence decile; tied scores share a decile.

    Ranks come from a cumulative count over distinct scores, which avoids a global sort of matches.
    """
    raw = RawTables(spark, data_dir)
    score_counts = materialize(
        exclude_deleted(raw.job_matches)
        .where(col("confidence").between(0, 1))
        .join(get_interviewed_matches(raw.job_changes), "id", "left")
        .groupBy("confidence")
        .agg(count("*").alias("matches"), count("interviewed").alias("interviewed"))
        .withColumn("doubt", -col("confidence"))
    )

    def with_cumulative_matches(scores: DataFrame, ordering: Ordering) -> DataFrame:
        running_totals = ordering.running(scores, as_high=(F.sum, "matches"))
        return running_totals.select("confidence", "matches", "interviewed", "as_high")

    higher_score_count = col("as_high") - col("matches")
    decile = (
        call_function(
            "div", 10 * higher_score_count, score_counts.agg(F.sum("matches")).scalar()
        )
        + 1
    )
    # The unpartitioned window is safe because it covers at most ten rows, one per decile.
    interview_count = F.sum("interviewed")
    global_window = Window.partitionBy()
    cumulative_interviews = interview_count.over(global_window.orderBy("decile"))
    return (
        apply_in_key_order(score_counts, [], ["doubt"], with_cumulative_matches)
        .withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.sum("matches").alias("matches"),
            interview_count.alias("interviewed"),
            F.min("confidence").alias("min_confidence"),
            F.max("confidence").alias("max_confidence"),
        )
        .withColumn("interview_rate", try_divide("interviewed", "matches"))
        .withColumn(
            "captured",
            try_divide(cumulative_interviews, interview_count.over(global_window)),
        )
    )


def match_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's status history as validity intervals; the latest is open-ended."""
    changes = get_match_status_changes(RawTables(spark, data_dir).job_changes)
    return visits(changes, "table_id", "time_changed", "new_value").select(
        col("table_id").alias("match_id"),
        col("visit_no").alias("period_no"),
        col("new_value").alias("status"),
        col("entered_at").alias("valid_from"),
        col("left_at").alias("valid_to"),
    )


def status_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status across a pair's matches as of each non-deleted interview request."""
    raw = RawTables(spark, data_dir)
    requests = exclude_deleted(raw.interview_requests).select(
        "id", *PAIR_KEY, col("created_date").alias("time")
    )
    requested_matches = get_match_pairs(raw.job_matches).join(
        requests.select(*PAIR_KEY).distinct(), list(PAIR_KEY), "left_semi"
    )
    statuses = (
        get_match_status_changes(raw.job_changes)
        .select("table_id", "new_value", col("time_changed").alias("time"))
        .dropna()
        .join(requested_matches, "table_id")
    )
    return as_of_join(requests, statuses, PAIR_KEY, "time", "latest").select(
        col("id").alias("ssir_id"),
        col("latest.table_id").alias("match_id"),
        col("latest.new_value").alias("status"),
        col("latest.time").alias("status_time"),
    )

"""Extracts for packets, the shortlists sent to clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from funnelmart.functions.logic import flag
from funnelmart.operators.joins import lookup, padded
from funnelmart.plans.change_log import exclude_deleted
from funnelmart.plans.packets import PACKET_KEY, get_all_headers, get_sent_packets
from funnelmart.rules import PACKET_SENT_STATUSES, THUMBS_UP
from funnelmart.sources.raw import RawTables

_DRAFT_STATUS, _WITHDRAWN_STATUS = 1, 6


def sent_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactive shortlists that were sent to clients."""
    return get_sent_packets(RawTables(spark, data_dir).interactive_packets)


def shortlist_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interactive shortlist's status label; null for an unknown status."""
    status = col("status_id")
    sent_label = when(isnull("job_id"), "sent without a job").otherwise("sent")
    state = (
        when(status == _DRAFT_STATUS, "draft")
        .when(status.isin(*PACKET_SENT_STATUSES), sent_label)
        .when(status == _WITHDRAWN_STATUS, "withdrawn")
    )
    packets = RawTables(spark, data_dir).interactive_packets
    return packets.select(col("id").alias("packet_id"), state.alias("state"))


def all_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union non-deleted legacy and sent interactive shortlists; legacy rows have no job or time."""
    return get_all_headers(RawTables(spark, data_dir))


def shortlist_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of ``all_shortlists``; an empty shortlist gets a null-developer row."""
    raw = RawTables(spark, data_dir)
    packets = get_all_headers(raw).select(*PACKET_KEY)
    members = padded(raw.packet_developers.select(*PACKET_KEY, "developer_id"), packets)
    return lookup(packets, members, PACKET_KEY, "inner")


def live_legacy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the developers on existing, non-deleted legacy shortlists."""
    raw = RawTables(spark, data_dir)
    members = raw.packet_developers.where(col("packet_kind") == "legacy")
    joined = members.join(raw.legacy_packets, col("packet_id") == col("id"), "left")
    return exclude_deleted(joined).select("packet_id", "developer_id")


def feedback_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summable 0/1 flags per shortlist entry, plus ``is_approved`` (null until answered)."""
    feedback = col("customer_feedback")
    return RawTables(spark, data_dir).packet_developers.select(
        *PACKET_KEY,
        "developer_id",
        flag(feedback.isNotNull()).alias("answered"),
        flag(feedback == THUMBS_UP).alias("thumbs_up"),
        (feedback == THUMBS_UP).alias("is_approved"),
    )


def developer_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shortlisted developer's ever-approved flag and latest feedback time."""
    members = RawTables(spark, data_dir).packet_developers.dropna(subset="developer_id")
    return members.groupBy("developer_id").agg(
        F.max(flag(col("customer_feedback") == THUMBS_UP)).alias("ever_approved"),
        F.max("customer_feedback_last_updated").alias("latest_feedback"),
    )

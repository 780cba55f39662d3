"""Events for packets (shortlists sent to clients), with one row per send and listed developer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    when,
)

from funnelmart import rules
from funnelmart.functions.logic import recode
from funnelmart.operators.dedup import min_row_per_key
from funnelmart.operators.joins import lookup, padded, union_by_name
from funnelmart.plans.change_log import (
    PACKET_SENT_CODES,
    PAIR_KEY,
    is_transition_from,
    exclude_deleted,
)
from funnelmart.sources.raw import RawTables

# Legacy and interactive packet ids overlap, so the kind is part of the key.
PACKET_KEY = ("packet_id", "packet_kind")

_CHANNELS = {"legacy": rules.LEGACY_PACKET_CHANNEL, "interactive": rules.PACKET_CHANNEL}
_EVENT_COLUMNS = (
    "job_id",
    "packet_id",
    "packet_sent_time",
    "packet_type",
    "developer_id",
    "thumbs_up_date",
    "feedback_date",
)
# Sort columns that determine a pair's first event, in order of precedence.
_PRECEDENCE = (
    "packet_sent_time",
    "packet_id",
    "packet_type",
    "thumbs_up_date",
    "feedback_date",
)


def get_sent_packets(packets: DataFrame) -> DataFrame:
    """Return interactive packets sent to the client, with ``id`` renamed to ``packet_id``."""
    sent = packets.where(col("status_id").isin(*rules.PACKET_SENT_STATUSES))
    return sent.withColumnRenamed("id", "packet_id")


def get_legacy_headers(packets: DataFrame) -> DataFrame:
    """Return non-deleted legacy packets. Their job and timestamps exist only in the change log."""
    return exclude_deleted(packets).select(
        col("id").alias("packet_id"),
        lit("legacy").alias("packet_kind"),
        lit(None).cast("long").alias("job_id"),
        lit(None).cast("timestamp_ntz").alias("created_date"),
    )


def get_interactive_headers(packets: DataFrame) -> DataFrame:
    """Return sent interactive packets with their job and creation time."""
    kind = lit("interactive").alias("packet_kind")
    return get_sent_packets(packets).select("packet_id", kind, "job_id", "created_date")


def get_all_headers(raw: RawTables) -> DataFrame:
    """Union the headers of non-deleted legacy packets and sent interactive packets."""
    return union_by_name(
        get_legacy_headers(raw.legacy_packets),
        get_interactive_headers(raw.interactive_packets),
    )


def get_logged_sends(changes: DataFrame) -> DataFrame:
    """Return logged transitions from the initial status to a sent status, for both packet kinds.

    Legacy sends must be logged under ``PACKET_TABLE`` or ``MATCH_TABLE``, not the legacy table.
    """
    table = col("changed_table")
    column = col("changed_column")
    value = col("new_value")
    is_legacy = column == rules.LEGACY_PACKET_STATUS_COLUMN
    is_legacy_send = (
        is_legacy
        & table.isin(rules.PACKET_TABLE, rules.MATCH_TABLE)
        & value.isin(*rules.LEGACY_PACKET_SENT_STATUSES)
        & is_transition_from(rules.INITIAL_STATUS_NAME)
    )
    is_interactive_send = (
        (column == rules.PACKET_STATUS_COLUMN)
        & (table == rules.PACKET_TABLE)
        & value.isin(*PACKET_SENT_CODES)
        & is_transition_from(rules.INITIAL_STATUS_CODE)
    )
    return changes.where(is_legacy_send | is_interactive_send).select(
        col("table_id").alias("packet_id"),
        when(is_legacy, "legacy").otherwise("interactive").alias("packet_kind"),
        when(is_legacy, col("job_id")).alias("logged_job_id"),
        "time_changed",
    )


def join_sends_to_headers(logged_sends: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner join logged sends to packet headers. A null send time defaults to the creation time."""
    return logged_sends.join(headers, list(PACKET_KEY)).select(
        *PACKET_KEY,
        recode("packet_kind", _CHANNELS).alias("packet_type"),
        coalesce("logged_job_id", "job_id").alias("job_id"),
        coalesce("time_changed", "created_date").alias("packet_sent_time"),
    )


def listings(packet_developers: DataFrame) -> DataFrame:
    """Return the developers listed in each packet, with feedback times for interactive packets."""
    feedback = when(col("packet_kind") == "interactive", col("customer_feedback"))
    feedback_time = col("customer_feedback_last_updated")
    return packet_developers.select(
        *PACKET_KEY,
        "developer_id",
        when(feedback == rules.THUMBS_UP, feedback_time).alias("thumbs_up_date"),
        when(feedback.isNotNull(), feedback_time).alias("feedback_date"),
    )


def build_send_events(
    sends: DataFrame, headers: DataFrame, raw: RawTables
) -> DataFrame:
    """Build one row per send and listed developer, with a null developer for empty packets."""
    packet_developers = padded(
        listings(raw.packet_developers), headers.select(*PACKET_KEY)
    )
    return lookup(sends, packet_developers, PACKET_KEY, "inner").select(*_EVENT_COLUMNS)


def get_first_sends(raw: RawTables) -> DataFrame:
    """Return first-send candidates per packet and job: the earliest, and one with no timestamp.

    Dropping the other sends limits fan-out when joining to the packet's developers. Early
    interactive packets predate the change log and are treated as having one send with no timestamp.
    """
    interactive_headers = get_interactive_headers(raw.interactive_packets)
    logged_sends = get_logged_sends(raw.job_changes).withColumn(
        "is_timed", isnotnull("time_changed")
    )
    earliest = F.min("time_changed")
    send_times = array_distinct(array(earliest, when(bool_and("is_timed"), earliest)))
    candidates = (
        union_by_name(logged_sends, interactive_headers.select(*PACKET_KEY))
        .groupBy(*PACKET_KEY, "logged_job_id")
        .agg(send_times.alias("times"))
        .withColumn("time_changed", explode("times"))
    )
    return join_sends_to_headers(candidates, get_all_headers(raw))


def get_first_packet_candidates(raw: RawTables) -> DataFrame:
    """Return candidates for each pair's first packet event, with columns in order of precedence."""
    events = lookup(
        listings(raw.packet_developers), get_first_sends(raw), PACKET_KEY, "inner"
    )
    return events.select(*PAIR_KEY, *_PRECEDENCE)


def legacy_packet_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per logged legacy packet send and listed developer."""
    raw = RawTables(spark, data_dir)
    headers = get_legacy_headers(raw.legacy_packets)
    return build_send_events(
        join_sends_to_headers(get_logged_sends(raw.job_changes), headers), headers, raw
    )


def interactive_packet_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per interactive packet send and listed developer, with feedback times."""
    raw = RawTables(spark, data_dir)
    headers = get_interactive_headers(raw.interactive_packets)
    logged_sends = padded(
        get_logged_sends(raw.job_changes), headers.select(*PACKET_KEY)
    )
    return build_send_events(join_sends_to_headers(logged_sends, headers), headers, raw)


def first_packet_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first packet, legacy or interactive, sent for each job-developer pair.

    Feedback on later packets is not included.
    """
    raw = RawTables(spark, data_dir)
    events = build_send_events(get_first_sends(raw), get_all_headers(raw), raw)
    return min_row_per_key(events.select(*PAIR_KEY, *_PRECEDENCE), PAIR_KEY).select(
        *_EVENT_COLUMNS
    )

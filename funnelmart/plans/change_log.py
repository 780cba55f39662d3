"""Extract interview and rejection events from the matching system's field-level change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, struct, when

from funnelmart import rules
from funnelmart.functions.logic import recode
from funnelmart.operators.dedup import min_row_per_key
from funnelmart.sources.raw import RawTables

PAIR_KEY = ("job_id", "developer_id")
FIELD_KEY = ("changed_table", "table_id", "changed_column")
PACKET_SENT_CODES = tuple(map(str, rules.PACKET_SENT_STATUSES))


def exclude_deleted(df: DataFrame) -> DataFrame:
    """Filter out matching-system rows that are soft-deleted or have a null ``is_deleted``."""
    return df.where(col("is_deleted") == 0)


def is_transition_from(*statuses: str) -> Column:
    """Check whether a change's old value is null or one of ``statuses``."""
    return isnull("old_value") | col("old_value").isin(*statuses)


def is_initial_transition() -> Column:
    """Check whether a change is a transition from an initial status."""
    return is_transition_from(rules.INITIAL_STATUS_NAME, rules.INITIAL_STATUS_CODE)


def reaches_interview() -> Column:
    """Check whether the new status implies an interview, which includes rejections."""
    return col("new_value").isin(*rules.INTERVIEW_STATUSES)


def is_rejection() -> Column:
    """Check whether the new status is a soft or hard rejection."""
    return col("new_value").isin(*rules.REJECTION_TYPES)


def keep_watched(changes: DataFrame) -> DataFrame:
    """Filter to initial match and packet status transitions, the only changes the funnel uses."""
    status_columns = (
        rules.LEGACY_PACKET_STATUS_COLUMN,
        rules.PACKET_STATUS_COLUMN,
        rules.MATCH_STATUS_COLUMN,
    )
    statuses = (
        *PACKET_SENT_CODES,
        *rules.LEGACY_PACKET_SENT_STATUSES,
        *rules.INTERVIEW_STATUSES,
    )
    return changes.where(
        col("changed_table").isin(rules.PACKET_TABLE, rules.MATCH_TABLE)
        & col("changed_column").isin(*status_columns)
        & col("new_value").isin(*statuses)
        & is_initial_transition()
    )


def get_match_status_changes(changes: DataFrame) -> DataFrame:
    """Return all match status changes, where ``table_id`` is the match id."""
    return changes.where(
        (col("changed_table") == rules.MATCH_TABLE)
        & (col("changed_column") == rules.MATCH_STATUS_COLUMN)
    )


def get_match_pairs(matches: DataFrame) -> DataFrame:
    """Return each match's job and developer, with ``table_id`` as the change log join key."""
    return matches.select(col("id").alias("table_id"), *PAIR_KEY)


def get_interviewed_matches(changes: DataFrame) -> DataFrame:
    """Return each match ``id`` that ever reached an interview status, with ``interviewed`` = 1."""
    interview_changes_df = get_match_status_changes(changes).where(reaches_interview())
    match_ids_df = interview_changes_df.select(col("table_id").alias("id")).distinct()
    return match_ids_df.withColumn("interviewed", lit(1).cast("long"))


def get_interview_changes(changes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return all transitions to an interview status, with match details and any ``reject_type``.

    ``job_id`` comes from the change log. ``match_job_id``, ``developer_id`` and ``is_deleted`` come
    from the match, and are null if the match is missing.
    """
    match_details_df = matches.select(
        col("id").alias("table_id"),
        col("job_id").alias("match_job_id"),
        "developer_id",
        "is_deleted",
    )
    return (
        get_match_status_changes(changes)
        .where(reaches_interview())
        .withColumn("reject_type", recode("new_value", rules.REJECTION_TYPES))
        .join(match_details_df, "table_id", "left")
    )


def _is_interview() -> Column:
    return (col("is_deleted") == 0) & isnotnull("developer_id")


def get_interview_events(changes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the pair key and ``interview_time`` of each initial transition to an interview status.

    Deleted and missing matches are excluded.
    """
    events_df = get_interview_changes(changes, matches).where(
        is_initial_transition() & _is_interview()
    )
    return events_df.select(
        col("match_job_id").alias("job_id"),
        "developer_id",
        col("time_changed").alias("interview_time"),
    )


def get_interviews_and_rejections(changes: DataFrame, matches: DataFrame) -> DataFrame:
    """Extract each pair's initial transitions as ``logged`` or ``rejection`` structs in one pass.

    A rejection also counts as an interview, so it produces both rows. Unlike an interview, it uses
    the job id from the change log and is included even if its match is deleted or missing.
    """
    change_time = col("time_changed")
    is_rejection_row = col("as_rejection")
    rejection = struct(change_time.alias("reject_date"), "reject_type")
    return (
        get_interview_changes(changes.where(is_initial_transition()), matches)
        .withColumn("as_rejection", explode(lit([False, True])))
        .where(
            when(is_rejection_row, isnotnull("reject_type")).otherwise(_is_interview())
        )
        .select(
            when(is_rejection_row, col("job_id"))
            .otherwise(col("match_job_id"))
            .alias("job_id"),
            "developer_id",
            when(~is_rejection_row, struct(change_time.alias("interview_time"))).alias(
                "logged"
            ),
            when(is_rejection_row, rejection).alias("rejection"),
        )
    )


def watched_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log filtered to the initial status transitions used by the funnel."""
    return keep_watched(RawTables(spark, data_dir).job_changes)


def first_logged_interview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each pair first reached an interview status. Null timestamps sort first."""
    raw = RawTables(spark, data_dir)
    return min_row_per_key(
        get_interview_events(raw.job_changes, raw.job_matches), PAIR_KEY
    )


def first_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's first logged interview rejection, preferring hard over soft on ties."""
    raw = RawTables(spark, data_dir)
    events_df = get_interviews_and_rejections(
        raw.job_changes.where(is_rejection()), raw.job_matches
    )
    first_rejections_df = min_row_per_key(
        events_df.where(isnotnull("rejection")).select(*PAIR_KEY, "rejection.*"),
        PAIR_KEY,
    )
    return first_rejections_df.withColumn("is_interview_rejection", lit(1).cast("long"))

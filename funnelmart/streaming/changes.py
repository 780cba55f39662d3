"""Tables updated incrementally from the change-log stream.

Each function starts a query that writes to its own folder; see ``runner.start_table_updates``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from funnelmart.functions.logic import all_not_null
from funnelmart.functions.times import month_start
from funnelmart.plans.change_log import (
    FIELD_KEY,
    is_initial_transition,
    get_match_status_changes,
)
from funnelmart.rules import MATCH_TABLE
from funnelmart.sources.scratch import materialize
from funnelmart.sources.warehouse import Warehouse
from funnelmart.streaming.runner import start_table_updates
from funnelmart.streaming.state import NUM_BUCKETS, sessionize, deduplicate_stream

LANDED_TABLE = "landed_changes"
UNTIMED_TABLE = "untimed_changes"
CURRENT_VALUES_TABLE = "current_values"
DAILY_COUNTS_TABLE = "daily_status_counts"
SESSIONS_TABLE = "job_sessions"

SESSION_GAP = timedelta(hours=24)

_MONTH_COLUMN = "change_month"


def land_changes(
    changes: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Land deduplicated changes partitioned by month, quarantining those with a null timestamp."""

    def apply_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        valid_df = batch_df.withColumn(
            _MONTH_COLUMN, month_start("time_changed")
        ).where(isnotnull(_MONTH_COLUMN))
        # Rebalancing coalesces a month's few late rows into one file and splits the current month.
        warehouse.append(
            LANDED_TABLE,
            valid_df.hint("rebalance", _MONTH_COLUMN),
            partition_by=_MONTH_COLUMN,
        )
        warehouse.append(UNTIMED_TABLE, batch_df.where(isnull("time_changed")))

    return start_table_updates(
        deduplicate_stream(changes), output_dir, apply_batch, interval
    )


def track_current_values(
    changes: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest value of each logged field by event time, regardless of arrival order."""
    change = struct(
        col("time_changed").alias("changed_at"), col("new_value").alias("value")
    )
    latest_df = (
        changes.groupBy(*FIELD_KEY)
        .agg(F.max(change).alias("latest"))
        .select(
            *FIELD_KEY, col("latest.value").alias("current_value"), "latest.changed_at"
        )
    )

    def apply_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        warehouse.upsert(CURRENT_VALUES_TABLE, batch_df, FIELD_KEY)

    return start_table_updates(latest_df, output_dir, apply_batch, interval)


def count_daily_statuses(
    changes: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of deduplicated match status changes per day and status."""
    group_keys = {"change_date": to_date("time_changed"), "status": col("new_value")}
    statuses_df = get_match_status_changes(changes).where(
        all_not_null("time_changed", "new_value")
    )
    counts_df = (
        deduplicate_stream(statuses_df)
        .withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("changes"),
            count_if(is_initial_transition()).alias("first_steps"),
        )
    )

    def apply_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        warehouse.upsert(DAILY_COUNTS_TABLE, batch_df, list(group_keys))

    return start_table_updates(counts_df, output_dir, apply_batch, interval)


def track_job_sessions(
    changes: DataFrame,
    output_dir: str,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain each job's activity sessions. A late change may extend a session or merge two.

    ``buckets`` is the number of state buckets, and must not change for a given ``output_dir``.
    """
    valid_df = deduplicate_stream(changes.where(all_not_null("job_id", "time_changed")))
    is_match_change = col("changed_table") == MATCH_TABLE
    sessions_df = (
        sessionize(
            valid_df,
            "job_id",
            "time_changed",
            SESSION_GAP,
            lit(""),
            is_match_change,
            buckets,
        )
        .select("job_id", "first", "last", "events", "marked")
        .toDF("job_id", "session_start", "session_end", "changes", "match_changes")
    )

    def apply_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        warehouse.upsert(SESSIONS_TABLE, batch_df, ["job_id"])

    return start_table_updates(sessions_df, output_dir, apply_batch, interval)

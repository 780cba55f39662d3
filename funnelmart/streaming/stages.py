"""Stall alerts updated incrementally from the stage history stream."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from funnelmart.functions.logic import all_not_null
from funnelmart.functions.times import timestamp_ntz_lit
from funnelmart.operators.joins import union_by_name
from funnelmart.rules import CLOSED_STAGES, run_time
from funnelmart.sources.scratch import discarding_intermediates, materialize
from funnelmart.sources.warehouse import Warehouse
from funnelmart.streaming.runner import start_table_updates
from funnelmart.streaming.state import NUM_BUCKETS, sessionize

ALERTS_TABLE = "stall_alerts"

STALL_THRESHOLD = timedelta(days=30)

# Open opportunities that aren't overdue yet. The table covers 30 days regardless of history length.
_WATCHED_TABLE = "watched_opportunities"
_ID_COLUMN = "opportunityid"


def _find_inactivity_gaps(sessions_df: DataFrame) -> DataFrame:
    """Return the gap after each session, with the stall deadline ``due`` for open opportunities."""
    is_open = ~col("label").isin(*CLOSED_STAGES)
    deadline = when(is_open & isnull("next"), col("last") + lit(STALL_THRESHOLD))
    return sessions_df.select(
        _ID_COLUMN,
        col("last").alias("stalled_since"),
        col("label").alias("stagename"),
        col("next").alias("resumed_at"),
        is_open.alias("is_open"),
        F.max(deadline).over(Window.partitionBy(_ID_COLUMN)).alias("due"),
    )


def _read_overdue_opportunities(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    return warehouse.read(_WATCHED_TABLE).where(col("due") < timestamp_ntz_lit(as_of))


def _update_alerts(warehouse: Warehouse, gaps_df: DataFrame, as_of: datetime) -> None:
    """Replace the alerts for the opportunities in ``gaps_df``, and watch those not yet overdue."""
    gaps_df = materialize(gaps_df)
    is_overdue = col("due") < timestamp_ntz_lit(as_of)
    alerts_df = gaps_df.where(col("is_open") & (isnotnull("resumed_at") | is_overdue))
    warehouse.upsert(
        ALERTS_TABLE, alerts_df.drop("is_open", "due"), [_ID_COLUMN], withdrawn=gaps_df
    )
    warehouse.upsert(
        _WATCHED_TABLE, gaps_df.where(~is_overdue), [_ID_COLUMN], withdrawn=gaps_df
    )


@discarding_intermediates()
def raise_due_alerts(warehouse: Warehouse, as_of: datetime) -> None:
    """Alert on opportunities whose deadline has passed by ``as_of`` with no new activity."""
    if (
        _WATCHED_TABLE in warehouse
        and not (overdue_df := _read_overdue_opportunities(warehouse, as_of)).isEmpty()
    ):
        _update_alerts(warehouse, overdue_df, as_of)
        warehouse.commit()


def track_stalls(
    history: DataFrame,
    output_dir: str,
    clock: Callable[[], datetime] = run_time,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Alert whenever an open opportunity is inactive for 30 days; close the alert on new activity.

    ``clock`` is read at each batch, and at each ``interval`` even if no file has arrived, so alerts
    are also raised for opportunities with no new rows. ``buckets`` is the number of state buckets,
    and must not change for a given ``output_dir``.
    """

    def apply_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        now, batch_df = clock(), materialize(batch_df)
        gaps_df = _find_inactivity_gaps(batch_df)
        if _WATCHED_TABLE in warehouse:
            gaps_df = union_by_name(
                gaps_df,
                _read_overdue_opportunities(warehouse, now).join(
                    batch_df, _ID_COLUMN, "left_anti"
                ),
            )
        _update_alerts(warehouse, gaps_df, now)

    def check_deadlines(warehouse: Warehouse) -> None:
        raise_due_alerts(warehouse, clock())

    valid_df = history.where(all_not_null("stagename", "createddate"))
    stage = col("stagename")
    sessions_df = sessionize(
        valid_df, _ID_COLUMN, "createddate", STALL_THRESHOLD, stage, lit(False), buckets
    )
    return start_table_updates(
        sessions_df, output_dir, apply_batch, interval, between_batches=check_deadlines
    )

"""Sweep-line operators for counting and merging time intervals.

Pairwise comparison of a key's intervals takes quadratic time. These operators instead count the
starts and ends at each timestamp and compute running totals. A null end marks an open-ended
interval.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from funnelmart.functions.logic import all_of, all_not_null, flag
from funnelmart.operators.joins import lookup
from funnelmart.operators.ordering import (
    HotKeys,
    Ordering,
    find_hot_keys,
    apply_in_key_order,
)


def is_valid_interval(start: str, end: str) -> Column:
    """Return whether an interval has a non-null start and does not end before it."""
    return isnotnull(start) & (isnull(end) | (col(end) >= col(start)))


def _count_endpoints(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Count interval ``_starts`` and ``_ends`` per key and endpoint ``_at``."""
    is_start = col("_side") == 0
    return (
        intervals.select(*keys, posexplode(array(start, end)).alias("_side", "_at"))
        .where(isnotnull("_at"))
        .groupBy(*keys, "_at")
        .agg(count_if(is_start).alias("_starts"), count_if(~is_start).alias("_ends"))
    )


def count_open_at(
    df: DataFrame,
    key: str,
    time: str,
    start: str,
    end: str,
    name: str,
    least: Mapping[str, str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column ``name`` counting the intervals of each row's key that are open at its ``time``.

    Each row may define an interval. An interval is open if ``start < time <= end``, so one that
    ends before it starts never counts. The count is 0 for a null key or time. Rows and endpoints
    share one timeline, so this needs a single shuffle and no join.

    ``least`` maps output names to columns whose per-key minimum is computed in the same pass. The
    minimum is null for a null key. For ``hot``, see ``apply_in_key_order``.
    """
    least, is_valid = least or {}, isnotnull(key) & is_valid_interval(start, end)
    # Event kinds in tie-break order. Values for ``least`` have a null time, so they sort first.
    is_value, is_row, is_start, is_end = (col("_kind") == kind for kind in range(4))
    times = array(lit(None), time, when(is_valid, col(start)), when(is_valid, col(end)))
    min_inputs = {
        alias: when(is_value & isnotnull(key), col(source))
        for alias, source in least.items()
    }
    row_values = {
        column: when(is_row, col(column)) for column in df.columns if column != key
    }
    delta = when(is_start, 1).when(is_end, -1).otherwise(0)
    timeline = (
        df.select("*", posexplode(times).alias("_kind", "_at"))
        .withColumns({**row_values, **min_inputs, name: delta})
        .where(is_row | ~all_of(map(isnull, ["_at", *least])))
    )

    def sweep(events: DataFrame, ordering: Ordering) -> DataFrame:
        aggregates = {name: (F.sum, name), **{alias: (F.min, alias) for alias in least}}
        return (
            ordering.running(events, **aggregates)
            .where(is_row)
            .select(*df.columns, *aggregates)
        )

    return apply_in_key_order(timeline, [key], ["_at", "_kind"], sweep, hot)


def merge_intervals(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Merge each key's overlapping intervals (bounds inclusive) into continuous spells.

    Returns the key with ``spell_start``, ``spell_end`` (null if open), the number of ``intervals``,
    their ``peak`` concurrency, and the end of the preceding spell as ``previous_end``.
    """
    event_time = col("_at")
    # Starts sort before ends at the same timestamp, so intervals that only touch are merged.
    endpoints = array(
        struct(col(start).alias("_at"), lit(False).alias("_is_end")),
        struct(col(end).alias("_at"), lit(True).alias("_is_end")),
    )
    deltas = (
        intervals.where(isnotnull(key) & is_valid_interval(start, end))
        .select(key, inline(endpoints))
        .where(event_time.isNotNull())
        .groupBy(key, "_at", "_is_end")
        .agg(F.sum(when(col("_is_end"), -1).otherwise(1)).alias("_change"))
    )
    is_spell_start = col("_open") == col("_change")
    is_spell_end = col("_open") == 0

    def label_spells(events: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.running(
            ordering.running(events, _open=(F.sum, "_change")),
            spell_start=(F.max, when(is_spell_start, event_time)),
            _last_close=(F.max, when(is_spell_end, event_time)),
        ).select(*deltas.columns, "_open", "spell_start", "_last_close")

    hot = find_hot_keys(intervals, [key])
    labelled = apply_in_key_order(deltas, [key], ["_at", "_is_end"], label_spells, hot)
    return labelled.groupBy(key, "spell_start").agg(
        F.max(when(is_spell_end, event_time)).alias("spell_end"),
        F.sum(greatest("_change", lit(0))).alias("intervals"),
        F.max("_open").alias("peak"),
        F.max(when(is_spell_start, col("_last_close"))).alias("previous_end"),
    )


def count_overlaps(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return the intervals that overlap within a key, with ``overlaps`` and ``first_overlap``.

    Ends are exclusive, so touching intervals do not overlap and empty intervals are ignored.
    An interval overlaps all others that start before it ends, except those that ended by its start.
    """
    non_empty = intervals.where(
        all_not_null(key, start) & (isnull(end) | (col(end) > col(start)))
    )

    def sweep(events: DataFrame, ordering: Ordering) -> DataFrame:
        totals = ordering.running(
            events, _started=(F.sum, "_starts"), _ended=(F.sum, "_ends")
        )
        with_next = ordering.neighbours(totals, following={"_next": "_at"})
        return with_next.select(key, "_at", "_starts", "_started", "_ended", "_next")

    hot = find_hot_keys(non_empty, [key])
    endpoints = apply_in_key_order(
        _count_endpoints(non_empty, [key], start, end), [key], ["_at"], sweep, hot
    )
    # If nothing else is open when an interval starts, its first overlap begins at the next endpoint.
    has_overlap = col("_started") - col("_ended") > 1
    at_start = endpoints.select(
        key,
        col("_at").alias(start),
        "_ended",
        when(has_overlap, col("_at")).otherwise(col("_next")).alias("first_overlap"),
    )
    at_end = endpoints.select(
        key, col("_at").alias(end), (col("_started") - col("_starts")).alias("_begun")
    )
    at_null_end = non_empty.groupBy(key).agg(count("*").alias("_begun"))
    at_any_end = at_end.unionByName(at_null_end, allowMissingColumns=True)
    return (
        lookup(
            lookup(non_empty, at_start, [key, start]),
            at_any_end,
            [key, end],
            nulls_match=True,
        )
        .withColumn("overlaps", col("_begun") - col("_ended") - 1)
        .where(col("overlaps") > 0)
        .drop("_begun", "_ended")
    )


def count_per_period(
    intervals: DataFrame, group: str, entity: str, first: str, last: str, horizon: int
) -> DataFrame:
    """Count the active intervals and their distinct non-null entities in each period.

    An interval covers the day or month indexes ``first`` through ``last``, and is open-ended if
    ``last`` is null. Returns (group, ``period``, ``spans``, ``holders``) with the interval and
    entity counts for every period from the group's first through ``horizon``. Only periods in which
    a count changes are shuffled, and no window holds more than one row per period.
    """
    exclusive_end = F.least(col(last), lit(horizon)) + 1
    bounded = intervals.withColumn("_stop", exclusive_end).where(
        col(first) < col("_stop")
    )
    delta = col("_starts") - col("_ends")
    active_count = F.sum(delta).over(Window.partitionBy(group, entity).orderBy("_at"))
    entity_delta = flag(col("_held") > 0) - flag(col("_held") - delta > 0)
    deltas = (
        _count_endpoints(bounded, [group, entity], first, "_stop")
        .withColumn("_held", active_count)
        .groupBy(group, "_at")
        .agg(
            F.sum(delta).alias("spans"),
            F.sum(entity_delta * flag(isnotnull(entity))).alias("holders"),
        )
    )
    window = Window.partitionBy(group).orderBy("_at")
    running_totals = deltas.select(
        group,
        "_at",
        lead("_at", default=horizon + 1).over(window).alias("_next"),
        F.sum("spans").over(window).alias("spans"),
        F.sum("holders").over(window).alias("holders"),
    )
    period = explode(sequence("_at", col("_next") - 1)).alias("period")
    return running_totals.where(col("_at") <= horizon).select(
        group, period, "spans", "holders"
    )

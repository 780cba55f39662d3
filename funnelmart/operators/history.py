"""Operators on state histories: tables of (entity, time, state) rows.

Each entity's rows are ordered by time, then by state, with nulls first, so results do not depend
on input order or partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from funnelmart.functions.logic import all_not_null
from funnelmart.operators.joins import lookup, union_by_name
from funnelmart.operators.ordering import HotKeys, Ordering, apply_in_key_order
from funnelmart.sources.scratch import materialize


@dataclass(frozen=True)
class Milestone:
    """An entity's first or last row whose state is in ``states``.

    With ``moved_into``, a row matches only if the previous row has a different, non-null state.
    """

    states: Sequence[str]
    last: bool = False
    moved_into: bool = False

    def is_hit(self, state: Column, prev_state: Column) -> Column:
        """Return whether a row matches this milestone, given its current and previous states."""
        in_state = state.isin(*self.states)
        return in_state & (prev_state != state) if self.moved_into else in_state


def get_transitions(history: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Return the distinct transitions (key, time, ``previous_state``, state) in a history.

    An entity's first transition has no previous state. Duplicate rows produce a self-transition.
    """

    def build_transitions(df: DataFrame, ordering: Ordering) -> DataFrame:
        lagged = ordering.neighbours(df, {"previous_state": state})
        return lagged.select(key, time, "previous_state", state).distinct()

    return apply_in_key_order(
        history.select(key, time, state), [key], [time, state], build_transitions
    )


def compute_milestones_from_transitions(
    transitions: DataFrame,
    key: str,
    time: str,
    state: str,
    prev_state: str,
    milestones: Mapping[str, Milestone],
) -> DataFrame:
    """Like ``compute_milestones``, for rows with the previous state in column ``prev_state``."""

    def aggregate_milestone(name: str) -> Column:
        hit_time = when(col(name), col(time))
        no_null_times = bool_and(when(col(name), isnotnull(time)))
        reached_at = (
            F.max(hit_time)
            if milestones[name].last
            else when(no_null_times, F.min(hit_time))
        )
        return struct(
            no_null_times.isNotNull().alias("reached"), reached_at.alias("time")
        ).alias(name)

    hits = {
        name: spec.is_hit(col(state), col(prev_state))
        for name, spec in milestones.items()
    }
    return (
        transitions.withColumns(hits)
        .groupBy(key)
        .agg(*map(aggregate_milestone, milestones))
    )


def compute_milestones(
    history: DataFrame,
    key: str,
    time: str,
    state: str,
    milestones: Mapping[str, Milestone],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per entity with a struct (``reached``, ``time``) for each milestone.

    A reached milestone can have a null time, because null timestamps sort first.
    All milestones are computed in one aggregation, which reuses the shuffle from the ordering.
    """

    def with_prev_state(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.neighbours(df, {"_before": state}).select(
            key, time, state, "_before"
        )

    df = history.select(key, time, state)
    if any(milestone.moved_into for milestone in milestones.values()):
        df = apply_in_key_order(df, [key], [time, state], with_prev_state, hot)
    return compute_milestones_from_transitions(
        df, key, time, state, "_before", milestones
    )


def visits(history: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Collapse consecutive rows in the same state into one visit, skipping null times and states.

    Returns the key and state with ``visit_no``, ``entered_at``, ``left_at`` and ``next_state``.
    The last two are null for an entity's last visit.
    """

    def build_visits(df: DataFrame, ordering: Ordering) -> DataFrame:
        state_changed = ~col("_before").eqNullSafe(col(state))
        entries = ordering.neighbours(df, {"_before": state}).where(state_changed)
        return ordering.neighbours(
            ordering.numbered(entries, "visit_no"),
            following={"left_at": time, "next_state": state},
        ).select(
            key,
            state,
            "visit_no",
            col(time).alias("entered_at"),
            "left_at",
            "next_state",
        )

    valid_df = history.select(key, time, state).where(all_not_null(time, state))
    return apply_in_key_order(valid_df, [key], [time, state], build_visits)


def paths(history: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Return each entity's visited ``states`` in order, with ``first_at`` and ``last_at``.

    Only state changes are collected, so row size is bounded by the length of the path.
    """

    def mark_state_changes(df: DataFrame, ordering: Ordering) -> DataFrame:
        entry = when(~col("_before").eqNullSafe(col(state)), struct(time, state))
        return ordering.neighbours(df, {"_before": state}).select(
            key, time, entry.alias("entry")
        )

    valid_df = history.select(key, time, state).where(all_not_null(time, state))
    return (
        apply_in_key_order(valid_df, [key], [time, state], mark_state_changes)
        .groupBy(key)
        .agg(
            sort_array(collect_list("entry"))[state].alias("states"),
            F.min(time).alias("first_at"),
            F.max(time).alias("last_at"),
        )
    )


def as_of_join(
    left: DataFrame, history: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """Join each ``left`` row to the latest history row for its key at or before its time.

    The match is added as struct ``name``. Both inputs must have the columns ``keys`` and ``time``;
    nulls in them never match. Ties are broken by the greatest values in the remaining history
    columns, from left to right. The inputs are unioned into one timeline per key, which avoids
    joining each row to all earlier history rows.
    """
    join_keys = [*keys, time]
    payload = struct(
        time, *(column for column in history.columns if column not in join_keys)
    )
    timeline = materialize(
        union_by_name(
            history.select(*join_keys, payload.alias(name)), left.select(*join_keys)
        )
        .where(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(F.max(name).alias(name), bool_or(isnull(name)).alias("_probed"))
    )

    def forward_fill(df: DataFrame, ordering: Ordering) -> DataFrame:
        filled = ordering.running(df, **{name: (F.max, name)})
        return filled.where("_probed").select(*join_keys, name)

    return lookup(
        left, apply_in_key_order(timeline, keys, [time], forward_fill), join_keys
    )

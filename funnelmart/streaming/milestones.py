"""Milestones updated incrementally from the stage history stream.

A late row can fall between any two others and change which of them is the start, so no row can be
evicted from state. The first query stores the rows in one state value per opportunity and time
bucket (a "part", one day by default), and summarizes each updated day as the few transitions that
determine its milestones. The second query stores only these summaries for each opportunity. However
long the history is, a state value in the first query is bounded by one day's rows, and an
opportunity's state in the second by the number of days.

If a single day can have too many rows, the first query can use shorter parts. Additional queries
then roll their summaries up level by level until they span a day, keeping state values bounded.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    element_at,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
)
from pyspark.sql.streaming import StreamingQuery

from funnelmart.functions.times import DAY, from_micros, time_bucket, to_micros
from funnelmart.operators.history import Milestone, compute_milestones_from_transitions
from funnelmart.plans.lifecycle import STAGE_MILESTONES, flatten_milestones
from funnelmart.sources.warehouse import Warehouse
from funnelmart.streaming.runner import ChainedQuery, chain, start_table_updates
from funnelmart.streaming.state import NUM_BUCKETS, get_latest_parts

MILESTONES_TABLE = "stage_milestones"

_ID_COLUMN = "opportunityid"
_SUMMARY_SCHEMA = (
    "steps array<struct<time long, stage string, before string>>, closing string"
)
_PARTS_SCHEMA = f"{_ID_COLUMN} string, part long, version int, summary string"
# Rows with a null timestamp sort before all others.
_UNTIMED_PART = -(2**63)
# Number of parts merged into one at the next level: minutes roll up to days in a single level.
_FAN_IN = 1440


def _serialize_summary(final_stage: Column) -> Column:
    """Serialize the first of the sorted ``steps``, the milestone transitions and final stage."""

    def find_transition(milestone: Milestone) -> Column:
        hits = F.filter(
            "steps", lambda step: milestone.is_hit(step["stage"], step["before"])
        )
        return try_element_at(hits, lit(-1 if milestone.last else 1))

    transitions = array_compact(
        array(get("steps", 0), *map(find_transition, STAGE_MILESTONES.values()))
    )
    summary = struct(
        array_distinct(transitions).alias("steps"), final_stage.alias("closing")
    )
    return to_json(summary).alias("summary")


def _summarize_parts(parts: DataFrame) -> DataFrame:
    """Summarize each part as its first transition, its milestone transitions and its final stage.

    Parts are append-only, so the row count serves as the ``version``.
    """

    def add_previous_stage(event: Column, index: Column) -> Column:
        return event.withField("before", get("saves", index - 1)["stage"])

    summary = _serialize_summary(element_at("steps", -1)["stage"])
    return (
        parts.withColumn("saves", sort_array("saves"))
        .withColumn("steps", transform("saves", add_previous_stage))
        .select(_ID_COLUMN, "part", size("steps").alias("version"), summary)
    )


def _with_steps(touched: DataFrame) -> DataFrame:
    """Add parsed ``parts`` and their ``steps``, linking each part to the previous final stage."""
    parts = transform("summaries", lambda summary: from_json(summary, _SUMMARY_SCHEMA))

    def link_to_previous_part(part: Column, index: Column) -> Column:
        first_step = part["steps"][0].withField(
            "before", get("parts", index - 1)["closing"]
        )
        return array_append(part["steps"], first_step)

    steps = flatten(transform("parts", link_to_previous_part))
    return touched.withColumn("parts", parts).withColumn("steps", steps)


def _merge_summaries(touched: DataFrame) -> DataFrame:
    """Roll up each ``span`` of consecutive parts into one summarized part of the next level."""
    summary = _serialize_summary(element_at("parts", -1)["closing"])
    return (
        _with_steps(touched)
        .withColumn("steps", sort_array("steps"))
        .select(
            _ID_COLUMN, col("span").alias("part"), col("version").cast("int"), summary
        )
    )


def _compute_milestones(touched: DataFrame) -> DataFrame:
    """Compute milestones from summarized stage histories."""
    transitions_df = _with_steps(touched).select(_ID_COLUMN, inline("steps"))
    transitions_df = transitions_df.withColumn("time", from_micros("time"))
    return flatten_milestones(
        compute_milestones_from_transitions(
            transitions_df, _ID_COLUMN, "time", "stage", "before", STAGE_MILESTONES
        )
    )


def track_stage_milestones(
    history: DataFrame,
    output_dir: str,
    interval: str | None = None,
    part: timedelta = DAY,
    buckets: int = NUM_BUCKETS,
) -> ChainedQuery:
    """Maintain each opportunity's milestones, correcting or retracting them as late rows arrive.

    ``part`` is the width of the time bucket whose rows share a state value. It doesn't affect the
    result, but a width under a day adds one query, and under a minute two or more. ``buckets`` is
    the number of state buckets for the summaries. Neither setting may change for a given
    ``output_dir``.
    """

    def apply_batch(warehouse: Warehouse, touched: DataFrame) -> None:
        warehouse.upsert(MILESTONES_TABLE, _compute_milestones(touched), [_ID_COLUMN])

    def start_downstream(
        summaries_df: DataFrame, level: int = 0
    ) -> StreamingQuery | ChainedQuery:
        if part * _FAN_IN**level >= DAY:
            updated_df = get_latest_parts(summaries_df, _ID_COLUMN, buckets=buckets)
            return start_table_updates(updated_df, output_dir, apply_batch, interval)
        with_span_df = summaries_df.withColumn("span", expr(f"part div {_FAN_IN}"))
        spans_df = get_latest_parts(with_span_df, _ID_COLUMN, "span", buckets=buckets)
        level_dir = f"{output_dir}/level-{level + 1}"
        start_next_level = partial(start_downstream, level=level + 1)
        return chain(
            spans_df,
            _merge_summaries,
            _PARTS_SCHEMA,
            start_next_level,
            level_dir,
            interval,
        )

    part_index = coalesce(time_bucket("createddate", part), lit(_UNTIMED_PART)).alias(
        "part"
    )
    event = struct(
        to_micros("createddate").alias("time"), col("stagename").alias("stage")
    )
    parts_df = history.groupBy(_ID_COLUMN, part_index).agg(
        collect_set(event).alias("saves")
    )
    return chain(
        parts_df,
        _summarize_parts,
        _PARTS_SCHEMA,
        start_downstream,
        output_dir,
        interval,
    )

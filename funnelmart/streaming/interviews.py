"""Interview tables updated from the change-log and request streams, using a match table lookup.

The log references match ids, whereas results are keyed by job and developer. A stream-static join
would scan the whole match table for every batch, so an upstream query looks up only each batch's
ids and passes the job-developer pairs downstream. Prepare the matches with ``materialize_sorted``
so that a batch reads only the pages containing its ids.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from funnelmart.operators.joins import band_join, padded, union_by_name
from funnelmart.operators.pruning import covering_ranges, in_ranges
from funnelmart.plans.change_log import (
    PAIR_KEY,
    is_initial_transition,
    exclude_deleted,
    get_match_pairs,
    get_match_status_changes,
    reaches_interview,
)
from funnelmart.sources.scratch import materialize
from funnelmart.sources.warehouse import Warehouse
from funnelmart.streaming.runner import ChainedQuery, chain, start_table_updates
from funnelmart.streaming.state import deduplicate_stream

FIRST_INTERVIEWS_TABLE = "first_interviews"
REQUEST_INTERVIEWS_TABLE = "request_interviews"

INTERVIEW_WINDOW = timedelta(days=14)

_INTERVIEW_SCHEMA = "job_id long, developer_id long, interview_time timestamp_ntz"


def paired(reached: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each change's pair key and ``interview_time``, skipping matches with no developer."""
    reached = materialize(reached.select("table_id", "time_changed").distinct())
    pruned_matches_df = matches.where(
        in_ranges("id", covering_ranges(reached.select("table_id")))
    )
    joined_df = reached.join(get_match_pairs(pruned_matches_df).dropna(), "table_id")
    return joined_df.select(*PAIR_KEY, col("time_changed").alias("interview_time"))


def track_first_interviews(
    changes: DataFrame, matches: DataFrame, output_dir: str, interval: str | None = None
) -> ChainedQuery:
    """Maintain each pair's first logged interview, updating it whenever an earlier one arrives."""

    def apply_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        warehouse.upsert(FIRST_INTERVIEWS_TABLE, batch_df, PAIR_KEY)

    def start_downstream(interviews_df: DataFrame) -> StreamingQuery:
        # Inside a struct a null timestamp sorts first, whereas a plain min would ignore it.
        earliest = F.min(struct("interview_time"))["interview_time"].alias(
            "interview_time"
        )
        return start_table_updates(
            interviews_df.groupBy(*PAIR_KEY).agg(earliest),
            output_dir,
            apply_batch,
            interval,
        )

    interview_changes_df = get_match_status_changes(changes).where(
        reaches_interview() & is_initial_transition()
    )
    look_up_pairs = partial(paired, matches=exclude_deleted(matches))
    return chain(
        interview_changes_df,
        look_up_pairs,
        _INTERVIEW_SCHEMA,
        start_downstream,
        output_dir,
        interval,
    )


def join_requests_to_interviews(
    requests: DataFrame, interviews: DataFrame
) -> DataFrame:
    """Join each request to its pair's interviews within ``INTERVIEW_WINDOW`` after the request."""
    joined_df = band_join(
        requests, interviews, PAIR_KEY, "ssir_date", "interview_time", INTERVIEW_WINDOW
    )
    return joined_df.select("ssir_id", "ssir_date", "interview_time")


def _store_request_interviews(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert newly matched interviews, and placeholder rows for new requests with none yet."""
    batch = materialize(batch)
    has_interview = isnotnull("interview_time")
    matched_df = batch.where(has_interview)
    requests_df = batch.where(~has_interview).drop("interview_time")
    stale_placeholders_df = matched_df.withColumn(
        "interview_time", lit(None).cast("timestamp_ntz")
    )
    key = ["ssir_id", "interview_time"]
    warehouse.upsert(
        REQUEST_INTERVIEWS_TABLE,
        padded(matched_df, requests_df),
        key,
        withdrawn=stale_placeholders_df,
    )


def track_request_interviews(
    requests: DataFrame,
    changes: DataFrame,
    matches: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> ChainedQuery:
    """Maintain the interview times that fall within 14 days after each non-deleted request.

    A request with no interview has one placeholder row with a null time, which is deleted when its
    first interview arrives. Either side may arrive first, with no limit on the delay.
    """
    active_requests_df = deduplicate_stream(
        exclude_deleted(requests)
        .where(isnotnull("created_date"))
        .select(
            *PAIR_KEY,
            col("id").alias("ssir_id"),
            col("created_date").alias("ssir_date")
        )
    )

    def start_downstream(interviews_df: DataFrame) -> StreamingQuery:
        matched_df = join_requests_to_interviews(
            active_requests_df, deduplicate_stream(interviews_df.dropna())
        )
        updates_df = union_by_name(
            matched_df, active_requests_df.select("ssir_id", "ssir_date")
        )
        return start_table_updates(
            updates_df,
            output_dir,
            _store_request_interviews,
            interval,
            output_mode="append",
        )

    interview_changes_df = get_match_status_changes(changes).where(reaches_interview())
    return chain(
        interview_changes_df,
        partial(paired, matches=matches),
        _INTERVIEW_SCHEMA,
        start_downstream,
        output_dir,
        interval,
    )

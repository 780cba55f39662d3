"""The hiring funnel: every job-developer pair from match to completion or loss."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, least, lit, when

from funnelmart.functions.logic import ColumnOrName, flag, holds, least_strict
from funnelmart.functions.times import timestamp_ntz_lit
from funnelmart.operators.dedup import min_structs_per_key, packed
from funnelmart.operators.joins import salted_left_join
from funnelmart.plans.change_log import PAIR_KEY, get_interviews_and_rejections
from funnelmart.plans.matches import (
    get_client_requests,
    interview_columns,
    get_match_candidates,
    get_request_events,
)
from funnelmart.plans.opportunities import DetailLevel
from funnelmart.plans.outcomes import (
    HIRE_COLUMNS,
    OUTCOME_DATES,
    OUTCOME_METRICS,
    OUTCOME_REASONS,
    attribute_requests,
    get_earliest_attributed_requests,
    find_hot_developers,
    build_reportable_outcomes,
)
from funnelmart.plans.packets import get_first_packet_candidates
from funnelmart.rules import SELF_SERVE_CHANNEL, Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.schemas import MATCHING_SCHEMAS
from funnelmart.sources.scratch import materialize

FUNNEL_KEY = (*PAIR_KEY, "ssir_id")
FUNNEL_COLUMNS = (
    *PAIR_KEY,
    "confidence",
    "mjm_create_ts",
    "serve_type",
    "packet_id",
    "packet_sent_time",
    "is_selfserve_interview",
    "feedback_date",
    "serve_date",
    "si_date",
    "reject_date",
    *OUTCOME_DATES,
    "is_served",
    "is_si",
    "is_interview_rejection",
    "is_rc",
    "is_trial",
    "is_start",
    "is_complete",
    "is_lost",
    "is_fire",
    "is_trial_fail",
    "is_si_selfserve",
    "is_rc_selfserve",
    "engagement_days",
    "reject_type",
    *OUTCOME_REASONS,
    "ssir_id",
)

MATCHING_INPUTS = [table for table in MATCHING_SCHEMAS if table != "staff_users"]


def _combine_pair_sources(
    raw: RawTables, outcomes: DataFrame, requests: DataFrame, **extra_sources: DataFrame
) -> DataFrame:
    """Combine the first row of each source for every pair with a match, outcome or interview.

    All sources are deduplicated and combined in a single shuffle on the pair key. Packets and
    rejections don't create pairs; they are kept only for pairs with a non-null developer and a
    match or outcome.
    """
    candidates = {
        "match": get_match_candidates(raw.job_matches).drop("source"),
        "outcome": outcomes.drop("account_lower"),
        "request": get_request_events(requests),
        "packet": get_first_packet_candidates(raw),
        **extra_sources,
    }
    sources = min_structs_per_key(
        PAIR_KEY,
        get_interviews_and_rejections(raw.job_changes, raw.job_matches),
        *(packed(df, PAIR_KEY, name) for name, df in candidates.items()),
    )
    has_match = isnotnull("match")
    has_outcome = isnotnull("outcome")
    is_eligible_pair = (has_match | has_outcome) & isnotnull("developer_id")
    return (
        sources.withColumns(
            {
                **interview_columns(),
                "packet": when(is_eligible_pair, col("packet")),
                "rejection": when(is_eligible_pair, col("rejection")),
            }
        )
        .where(has_match | has_outcome | col("has_interview"))
        .select(
            *PAIR_KEY,
            has_match.alias("has_match"),
            has_outcome.alias("has_outcome"),
            "has_interview",
            "match.is_assisted",
            "match.confidence",
            col("match.created_ts").alias("mjm_create_ts"),
            "interview_date",
            "is_selfserve_interview",
            *(
                f"{name}.*"
                for name in ("packet", "rejection", "outcome", *extra_sources)
            ),
        )
    )


def assemble_spine(
    raw: RawTables, outcomes: DataFrame, house_name: str, every_request: bool = True
) -> DataFrame:
    """Build the spine of all known pairs, with one row per attributed request, if any.

    If ``every_request`` is false, only each pair's earliest attributed request is included.
    ``outcomes`` is read more than once, so it should be materialized or cheap to compute.
    """
    raw.open(*MATCHING_INPUTS)
    requests = get_client_requests(raw.interview_requests, raw.jobs, house_name)
    if not every_request:
        first_attributions = get_earliest_attributed_requests(
            outcomes, requests, find_hot_developers(raw, outcomes)
        )
        return _combine_pair_sources(raw, outcomes, requests, link=first_attributions)
    attributions = attribute_requests(outcomes, requests).select(
        *PAIR_KEY, "ssir_date", "ssir_id"
    )
    pairs = _combine_pair_sources(raw, outcomes, requests)
    # An unsalted join reuses the pairs' shuffle and is safe unless requests are skewed by developer.
    if not raw.hot_keys("interview_requests", "developer_id"):
        return pairs.join(attributions, list(PAIR_KEY), "left")
    return salted_left_join(pairs, attributions, PAIR_KEY, spread_by="ssir_id")


def interview_time(
    interview_date: ColumnOrName,
    thumbs_up_date: ColumnOrName,
    request_date: ColumnOrName,
    chosen_date: ColumnOrName,
) -> Column:
    """Return the earlier of interview and thumbs-up, else the attributed request or chosen date."""
    return coalesce(least(interview_date, thumbs_up_date), request_date, chosen_date)


def reconcile_sources(spine: DataFrame) -> DataFrame:
    """Derive the serving channel, serve and interview times and rejection from the sources.

    Reaching a funnel stage implies the earlier ones, so a missing time is backfilled from the next
    stage. A client's thumbs-up counts as an interview, and a ``chosen_date`` clears any rejection.
    """
    is_self_serve = holds(
        ~col("is_assisted")
        | (col("is_selfserve_interview") == 1)
        | isnotnull("ssir_id")
    )
    si_date = interview_time(
        "interview_date", "thumbs_up_date", "ssir_date", "chosen_date"
    )
    presented_date = when(
        is_self_serve, least_strict("mjm_create_ts", "si_date")
    ).otherwise(col("packet_sent_time"))
    serve_date = coalesce(presented_date, "si_date")
    not_chosen = isnull("chosen_date")
    return spine.withColumn("si_date", si_date).withColumns(
        {
            "serve_type": when(is_self_serve, SELF_SERVE_CHANNEL).otherwise(
                col("packet_type")
            ),
            "feedback_date": coalesce("feedback_date", "si_date"),
            "serve_date": serve_date,
            # A self-serve match counts as served, but has no serve date until it has an interview.
            "is_served": flag(
                serve_date.isNotNull() | (is_self_serve & isnotnull("mjm_create_ts"))
            ),
            "reject_date": when(not_chosen, col("reject_date")),
            "reject_type": when(not_chosen, col("reject_type")),
            "is_interview_rejection": flag(not_chosen & isnotnull("reject_type")),
        }
    )


def with_funnel_flags(pairs: DataFrame) -> DataFrame:
    """Add the interview and self-serve flags, and fill null outcome metrics with 0."""
    is_self_serve = col("serve_type") == SELF_SERVE_CHANNEL
    has_interview = isnotnull("si_date")
    return pairs.fillna(0, subset=list(OUTCOME_METRICS)).withColumns(
        {
            "is_si": flag(has_interview),
            "is_si_selfserve": flag(is_self_serve & has_interview),
            "is_rc_selfserve": flag(is_self_serve & isnotnull("chosen_date")),
        }
    )


def with_audit_stamps(df: DataFrame, timestamp: datetime, actor: str) -> DataFrame:
    """Set the created and updated audit columns of every row to ``timestamp`` and ``actor``."""
    timestamp_lit = timestamp_ntz_lit(timestamp)
    actor_lit = lit(actor)
    return df.withColumns(
        {
            "bq_created_dt": timestamp_lit,
            "bq_updated_dt": timestamp_lit,
            "bq_created_by": actor_lit,
            "bq_updated_by": actor_lit,
        }
    )


def build_distinct_pairs(
    raw: RawTables, outcomes: DataFrame, house_name: str
) -> DataFrame:
    """Build the funnel with one row per job and non-null developer, using the earliest dates.

    A pair's rows differ only by attributed request, and all dates are non-decreasing in the request
    date. The earliest request's row therefore has the earliest dates, so only that row is built.
    """
    spine = assemble_spine(raw, outcomes, house_name, every_request=False)
    return with_funnel_flags(reconcile_sources(spine)).where(isnotnull("developer_id"))


def build_pair_funnel(
    raw: RawTables, settings: Settings, outcomes: DataFrame | None = None
) -> DataFrame:
    """Build the funnel table without audit columns."""
    if outcomes is None:
        outcomes = materialize(
            build_reportable_outcomes(raw, settings, DetailLevel.REASONS)
        )
    spine = assemble_spine(raw, outcomes, settings.house_name)
    return with_funnel_flags(reconcile_sources(spine)).select(*FUNNEL_COLUMNS)


def pair_spine(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return every pair in matching, sales or interviews, with its first packet and rejection."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    outcomes = materialize(
        build_reportable_outcomes(raw, settings).select(*HIRE_COLUMNS)
    )
    return assemble_spine(raw, outcomes, settings.house_name).select(
        *FUNNEL_KEY,
        "has_match",
        "has_outcome",
        "has_interview",
        "packet_id",
        "packet_type",
        "packet_sent_time",
        "thumbs_up_date",
        "feedback_date",
        "reject_date",
        "reject_type",
    )


def reconciled_pairs(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each pair's serving channel, serve and interview times, and any uncleared rejection."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    outcomes = materialize(
        build_reportable_outcomes(raw, settings).select(*HIRE_COLUMNS)
    )
    return reconcile_sources(assemble_spine(raw, outcomes, settings.house_name)).select(
        *FUNNEL_KEY,
        "serve_type",
        "si_date",
        "feedback_date",
        "serve_date",
        "is_served",
        "reject_date",
        "reject_type",
        "is_interview_rejection",
    )

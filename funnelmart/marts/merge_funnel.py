"""Incrementally merge new rows from the matching system into the stored funnel table.

Only the pairs that a load can affect are rebuilt, and only changed rows are written. Sales outcomes
are stored alongside the funnel, so a merge doesn't read any CRM tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from funnelmart.functions.times import timestamp_ntz_lit
from funnelmart.marts.refresh import FUNNEL_TABLE, OUTCOMES_TABLE, replace_funnel
from funnelmart.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    lookup,
    union_by_name,
)
from funnelmart.plans.change_log import (
    PAIR_KEY,
    get_interview_changes,
    get_interviews_and_rejections,
    is_initial_transition,
    is_rejection,
    keep_watched,
)
from funnelmart.plans.matches import get_client_requests
from funnelmart.plans.opportunities import DetailLevel
from funnelmart.plans.outcomes import (
    recompute_engagement_days,
    attribute_requests,
    build_reportable_outcomes,
)
from funnelmart.plans.packets import (
    PACKET_KEY,
    get_all_headers,
    get_logged_sends,
    join_sends_to_headers,
)
from funnelmart.plans.pair_funnel import FUNNEL_COLUMNS, FUNNEL_KEY, build_pair_funnel
from funnelmart.rules import Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import discarding_intermediates, materialize
from funnelmart.sources.warehouse import Warehouse


def find_affected_pairs(
    raw: RawTables, arrivals: RawTables, outcomes: DataFrame, house_name: str
) -> DataFrame:
    """Return the job-developer pairs that a load can affect, possibly with duplicates.

    A request affects both its own pair and the hires it is attributed to. A new match supplies the
    developer for rejections logged before it arrived, regardless of their job.
    """
    requests = get_client_requests(arrivals.interview_requests, raw.jobs, house_name)
    sends = join_sends_to_headers(
        get_logged_sends(arrivals.job_changes), get_all_headers(raw)
    )
    new_match_ids = arrivals.job_matches.select(col("id").alias("table_id"))
    earlier_rejections = null_safe_semi_join(
        raw.job_changes.where(is_rejection()), new_match_ids
    )
    sources = (
        arrivals.job_matches,
        requests,
        attribute_requests(outcomes, requests),
        get_interviews_and_rejections(arrivals.job_changes, raw.job_matches),
        get_interviews_and_rejections(earlier_rejections, arrivals.job_matches),
        lookup(
            raw.packet_developers,
            sends.select(*PACKET_KEY, "job_id").distinct(),
            PACKET_KEY,
            "inner",
        ),
    )
    return union_by_name(*(df.select(*PAIR_KEY) for df in sources))


def _find_stale_engagement_pairs(existing: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return pairs whose stored ``engagement_days`` is stale because the run time has advanced."""
    join_key = [*PAIR_KEY, "engagement_days"]
    open_engagements = outcomes.where(isnotnull("running_since")).select(*join_key)
    return null_safe_anti_join(
        open_engagements, existing.where(col("is_start") == 1).select(*join_key)
    ).select(*PAIR_KEY)


def _filter_snapshot(
    raw: RawTables, pairs: DataFrame, outcomes: DataFrame
) -> RawTables:
    """Filter the snapshot to the rows needed to rebuild ``pairs`` and their ``outcomes``."""
    job_ids, developer_ids = (pairs.select(name) for name in PAIR_KEY)
    rejections = get_interview_changes(
        null_safe_semi_join(
            raw.job_changes.where(is_rejection() & is_initial_transition()), job_ids
        ),
        null_safe_semi_join(raw.job_matches, developer_ids),
    )
    rejected_match_ids = null_safe_semi_join(rejections, pairs).select(
        col("table_id").alias("id")
    )
    packet_developers = null_safe_semi_join(raw.packet_developers, developer_ids)
    match_ids = materialize(
        union_by_name(
            null_safe_semi_join(raw.job_matches, pairs).select("id"), rejected_match_ids
        )
    )
    logged_ids = union_by_name(
        match_ids.toDF("table_id"),
        packet_developers.select("packet_id").toDF("table_id"),
    )
    hired_developer_ids = outcomes.select("developer_id")
    return raw.replace(
        job_matches=null_safe_semi_join(raw.job_matches, match_ids),
        job_changes=materialize(
            null_safe_semi_join(keep_watched(raw.job_changes), logged_ids)
        ),
        interactive_packets=null_safe_semi_join(raw.interactive_packets, job_ids),
        packet_developers=packet_developers,
        interview_requests=materialize(
            union_by_name(
                null_safe_semi_join(raw.interview_requests, hired_developer_ids),
                null_safe_semi_join(
                    null_safe_anti_join(raw.interview_requests, hired_developer_ids),
                    pairs,
                ),
            )
        ),
    )


def _build_audited_changes(
    existing: DataFrame, rebuilt: DataFrame, moment: datetime, actor: str
) -> DataFrame:
    """Return inserted and updated rows with audit columns, and deleted keys flagged as ``gone``."""
    values = struct(*(name for name in FUNNEL_COLUMNS if name not in FUNNEL_KEY))
    key = struct(*FUNNEL_KEY).alias("key")
    old = existing.select(key, values.alias("old"), "bq_created_dt", "bq_created_by")
    return (
        old.join(rebuilt.select(key, values.alias("new")), "key", "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(
            "key.*",
            "new.*",
            coalesce("bq_created_dt", timestamp_ntz_lit(moment)).alias("bq_created_dt"),
            timestamp_ntz_lit(moment).alias("bq_updated_dt"),
            coalesce("bq_created_by", lit(actor)).alias("bq_created_by"),
            lit(actor).alias("bq_updated_by"),
            isnull("new").alias("gone"),
        )
    )


@discarding_intermediates()
def apply_load(
    warehouse: Warehouse,
    raw: RawTables,
    arrivals: RawTables,
    settings: Settings,
    moment: datetime,
) -> bool:
    """Stage a ``merge_pair_funnel`` load without committing and return whether anything changed."""
    if FUNNEL_TABLE not in warehouse:
        replace_funnel(warehouse, raw, settings, stamped_at=moment)
        return True
    if OUTCOMES_TABLE not in warehouse:
        warehouse.replace(
            OUTCOMES_TABLE,
            build_reportable_outcomes(raw, settings, DetailLevel.REASONS),
        )

    existing = warehouse.read(FUNNEL_TABLE)
    outcomes = recompute_engagement_days(warehouse.read(OUTCOMES_TABLE), settings.as_of)
    affected_pairs = find_affected_pairs(raw, arrivals, outcomes, settings.house_name)
    pairs = materialize(
        union_by_name(
            affected_pairs, _find_stale_engagement_pairs(existing, outcomes)
        ).distinct()
    )
    outcomes = materialize(null_safe_semi_join(outcomes, pairs))
    rebuilt = build_pair_funnel(
        _filter_snapshot(raw, pairs, outcomes), settings, outcomes
    )
    old, new = (null_safe_semi_join(df, pairs) for df in (existing, rebuilt))
    changes = materialize(_build_audited_changes(old, new, moment, settings.actor))
    if changes.isEmpty():
        return False
    upserts = changes.where(~col("gone"))
    warehouse.upsert(FUNNEL_TABLE, upserts, FUNNEL_KEY, withdrawn=changes.where("gone"))
    return True


def merge_pair_funnel(
    warehouse: Warehouse,
    raw: RawTables,
    arrivals: RawTables,
    settings: Settings | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Merge an incremental load into ``job_dev_pairs`` and return the stored table.

    The merge is idempotent: unchanged rows keep all their audit columns, and updated rows keep
    their creation audit columns. If the table doesn't exist yet, it is built in full.

    Args:
        warehouse: The warehouse that stores the table.
        raw: All raw tables, already including the new rows.
        arrivals: New rows of ``job_changes``, ``job_matches`` and ``interview_requests``.
        settings: The run time and business rules. Only the run time may differ from earlier runs.
        loaded_at: The audit timestamp for this load. Defaults to the run time.
    """
    settings = settings or Settings()
    if apply_load(warehouse, raw, arrivals, settings, loaded_at or settings.as_of):
        warehouse.commit()
    return warehouse.read(FUNNEL_TABLE)

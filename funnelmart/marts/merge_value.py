"""Incrementally merge the differences between two snapshots into the stored sales table.

An opportunity affects others in two ways: through its account's first trial and active
engagements, and through the first interview on its job. A CRM change therefore propagates to the
opportunities with the same account or job. A change in the matching system propagates to the
opportunities of the jobs involved. Rebuilding any of them needs their own related opportunities as
context.

These transitive dependencies quickly cover the whole table, so only small change sets are rebuilt
incrementally. Larger ones fall back to a full rebuild and diff. If only matches, packets, requests
and the change log have changed, no row is rebuilt and the stored rows' time columns are recomputed.
In every case, only the rows that differ are written.
"""

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, lit, when

from funnelmart.functions.logic import ColumnOrName, as_column
from funnelmart.functions.text import extract_link_id
from funnelmart.marts.merge_funnel import apply_load
from funnelmart.marts.refresh import VALUE_TABLE
from funnelmart.operators.diff import find_changed_keys
from funnelmart.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    lookup,
    union_by_name,
)
from funnelmart.plans.change_log import PAIR_KEY, keep_watched
from funnelmart.plans.first_interviews import first_interviews
from funnelmart.plans.lifecycle import engagement_days
from funnelmart.plans.opportunity_value import (
    build_opportunity_value,
    get_interview_times,
    with_interview_speed,
)
from funnelmart.plans.packets import get_logged_sends
from funnelmart.plans.scoring import STAFF_ROLES
from funnelmart.rules import Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import discarding_intermediates, materialize
from funnelmart.sources.warehouse import Warehouse

FEED_TABLE = "opportunity_value_changes"

_ID = "opportunityid"

# For each source of the sales table, the entity type that each key column identifies.
# A "record" is a match or a packet, which the change log doesn't reliably distinguish.
_FACT_TABLES = {
    "opportunities": {"id": "opportunity"},
    "opportunity_history": {_ID: "opportunity"},
    "opportunity_geo": {_ID: "opportunity"},
    "accounts": {"id": "account"},
    "staff_users": {"id": "staff"},
    "jobs": {"id": "client"},
}
# These tables are read only to derive interview dates.
_INTERVIEW_TABLES = {
    "job_matches": {"job_id": "job"},
    "interactive_packets": {"job_id": "job"},
    "interview_requests": dict(zip(PAIR_KEY, ("job", "developer"))),
    "legacy_packets": {"id": "record"},
    "packet_developers": {"packet_id": "record"},
    "job_changes": {"table_id": "record", "job_id": "job"},
}

# Rebuild in full when changed entities exceed both this count and this fraction of the stored rows.
_TRACED_EDITS, _TRACED_SHARE = 1000, 0.05


def _entity_key(entity_type: str, entity_id: ColumnOrName) -> Column:
    """Build a key from an entity's type and ID; null if ``entity_id`` is null."""
    return concat(lit(f"{entity_type} "), as_column(entity_id).cast("string"))


def _find_changed_entities(
    before: RawTables, after: RawTables, tables: dict[str, dict[str, str]]
) -> DataFrame:
    """Return the entity keys (``thing``) of rows inserted, updated or deleted in these tables."""

    def diff_table(table: str, entity_types: dict[str, str]) -> DataFrame:
        versions = [snapshot[table] for snapshot in (before, after)]
        if table == "job_changes":
            versions = map(keep_watched, versions)
        entity_keys = array(
            *(
                _entity_key(entity_type, column)
                for column, entity_type in entity_types.items()
            )
        )
        return find_changed_keys(*versions, list(entity_types)).select(
            explode(entity_keys).alias("thing")
        )

    return materialize(
        union_by_name(*starmap(diff_table, tables.items())).dropna().distinct()
    )


def _build_entity_dependencies(raw: RawTables) -> DataFrame:
    """Map each matching-system entity (``thing``) to the jobs and developers ``affected`` by it.

    A job's client determines whether its requests count, including toward their developers' other
    hires.
    """
    sends = get_logged_sends(raw.job_changes)
    dependencies = [
        (raw.job_matches, _entity_key("record", "id"), _entity_key("job", "job_id")),
        (
            raw.interactive_packets,
            _entity_key("record", "id"),
            _entity_key("job", "job_id"),
        ),
        (
            sends,
            _entity_key("record", "packet_id"),
            _entity_key("job", "logged_job_id"),
        ),
        (raw.jobs, _entity_key("client", "id"), _entity_key("job", "id")),
        (
            raw.interview_requests,
            _entity_key("client", "job_id"),
            _entity_key("developer", "developer_id"),
        ),
        *(
            (raw.jobs, _entity_key("staff", role), _entity_key("job", "id"))
            for role in STAFF_ROLES.values()
        ),
    ]
    return union_by_name(
        *(df.select(*keys).toDF("thing", "affected") for df, *keys in dependencies)
    )


def _get_opportunity_references(opportunities: DataFrame) -> DataFrame:
    """Return the entity keys (``thing``) that each raw opportunity row references.

    Deleted rows are included, which only widens the rebuild scope.
    """
    id_columns = {
        "opportunity": "id",
        "account": "accountid",
        "job": extract_link_id("matching_system_job_link__c"),
        "developer": extract_link_id("matching_system_developer_link__c"),
        "staff": col("vertical_eng_leader__c").try_cast("long"),
    }
    entity_keys = [
        _entity_key(entity_type, column).alias(entity_type)
        for entity_type, column in id_columns.items()
    ]
    keyed = opportunities.select(col("id").alias(_ID), *entity_keys)
    return keyed.unpivot(_ID, list(id_columns), "kind", "thing").dropna()


def _expand_to_related_ids(
    ids: DataFrame, references: DataFrame, *entity_types: str
) -> DataFrame:
    """Return ``ids`` plus the IDs of opportunities sharing an entity of these types with them."""
    references = references.where(col("kind").isin(*entity_types))
    shared_entities = null_safe_semi_join(references, ids).select("thing").distinct()
    return union_by_name(
        ids, null_safe_semi_join(references, shared_entities).select(_ID)
    )


def _find_affected_opportunities(
    changed_entities: DataFrame, after: RawTables, references: DataFrame
) -> DataFrame:
    """Return the IDs of opportunities whose rows may be affected by ``changed_entities``."""
    dependents = null_safe_semi_join(
        _build_entity_dependencies(after), changed_entities
    ).select(col("affected").alias("thing"))
    affected_references = materialize(
        null_safe_semi_join(
            references, union_by_name(changed_entities, dependents).distinct()
        )
    )

    def get_affected_ids(*entity_types: str) -> DataFrame:
        return affected_references.where(col("kind").isin(*entity_types)).select(_ID)

    return union_by_name(
        get_affected_ids("job", "staff"),
        _expand_to_related_ids(get_affected_ids("developer"), references, "job"),
        _expand_to_related_ids(
            get_affected_ids("opportunity", "account"), references, "account", "job"
        ),
    ).distinct()


def _filter_snapshot(raw: RawTables, ids: DataFrame) -> RawTables:
    """Filter the snapshot to the given opportunities and their jobs' matches and packets."""
    opportunities = null_safe_semi_join(raw.opportunities, ids.toDF("id"))
    job_id = extract_link_id("matching_system_job_link__c").alias("job_id")
    job_ids = materialize(opportunities.select(job_id).distinct())
    return raw.replace(
        opportunities=opportunities,
        opportunity_history=null_safe_semi_join(raw.opportunity_history, ids),
        job_matches=null_safe_semi_join(raw.job_matches, job_ids),
        interactive_packets=null_safe_semi_join(raw.interactive_packets, job_ids),
    )


def _recompute_time_columns(
    stored: DataFrame, raw: RawTables, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the old and new versions of rows whose first interview or engagement length changed.

    Nothing else can change while the ``_FACT_TABLES`` are unchanged, so stored hires remain valid.
    """
    job_first_interviews = first_interviews(get_interview_times(raw, stored, settings))
    recomputed = with_interview_speed(
        lookup(
            stored.withColumn("stored_ir_date", col("ir_date")),
            job_first_interviews,
            ["job_id"],
        )
    )
    duration = engagement_days(settings.as_of)
    duration_changed = col("engagement_days") != duration
    changed = recomputed.where(
        duration_changed | ~col("ir_date").eqNullSafe(col("stored_ir_date"))
    )
    changed = materialize(changed.select(_ID, "job_first_interview").distinct())
    old = materialize(stored.join(changed, _ID))
    new = with_interview_speed(old).withColumn("engagement_days", duration)
    return old.select(*stored.columns), new.select(*stored.columns)


def _rebuild_affected(
    stored: DataFrame, before: RawTables, after: RawTables, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the old and new rows of opportunities that source changes or the run time may affect.

    If only the run time has advanced, an open engagement just has its length updated.
    """
    fact_changes = _find_changed_entities(before, after, _FACT_TABLES)
    if not (change_count := fact_changes.count()):
        return _recompute_time_columns(stored, after, settings)
    if change_count > _TRACED_EDITS and change_count > _TRACED_SHARE * stored.count():
        return stored, build_opportunity_value(after, settings)

    changed_entities = union_by_name(
        fact_changes, _find_changed_entities(before, after, _INTERVIEW_TABLES)
    )
    references = materialize(
        _get_opportunity_references(
            union_by_name(before.opportunities, after.opportunities)
        ).distinct()
    )
    affected_ids = materialize(
        _find_affected_opportunities(changed_entities, after, references)
    )
    context_ids = materialize(
        _expand_to_related_ids(affected_ids, references, "account", "job").distinct()
    )
    rebuilt = null_safe_semi_join(
        build_opportunity_value(_filter_snapshot(after, context_ids), settings),
        affected_ids,
    )

    duration = engagement_days(settings.as_of)
    stale_rows = null_safe_anti_join(
        stored.where(col("engagement_days") != duration), affected_ids
    )
    return (
        union_by_name(null_safe_semi_join(stored, affected_ids), stale_rows),
        union_by_name(rebuilt, stale_rows.withColumn("engagement_days", duration)),
    )


def build_change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per changed opportunity, with its old and new loss date and value."""

    def select_feed_columns(df: DataFrame, side: str) -> DataFrame:
        prefixed_columns = (
            col(name).alias(f"{side}_{name}") for name in ("lost_date", "value")
        )
        return df.select(_ID, lit(True).alias(f"in_{side}"), *prefixed_columns)

    change_type = when(count("in_old") == 0, "insert").when(
        count("in_new") == 0, "delete"
    )
    value_columns = ("old_lost_date", "new_lost_date", "old_value", "new_value")
    return (
        null_safe_semi_join(
            union_by_name(
                select_feed_columns(old, "old"), select_feed_columns(new, "new")
            ),
            find_changed_keys(old, new, [_ID]),
        )
        .groupBy(_ID)
        .agg(
            change_type.otherwise("update").alias("change_type"),
            *(F.max(name).alias(name) for name in value_columns),
        )
    )


@discarding_intermediates()
def merge_opportunity_value(
    warehouse: Warehouse,
    before: RawTables,
    after: RawTables,
    settings: Settings | None = None,
) -> DataFrame:
    """Update ``opportunity_value`` from one snapshot to the next, and return the change feed.

    The changes are also appended to ``opportunity_value_changes`` in the same release as the table.
    The merge is idempotent.

    Args:
        warehouse: Holds the table as built from ``before``.
        before: The earlier snapshot.
        after: The later snapshot, which may differ in any of the raw tables.
        settings: The run time and rules. Only the run time may differ from earlier runs.
    """
    settings = settings or Settings()
    for snapshot in (before, after):
        snapshot.open(*_FACT_TABLES, *_INTERVIEW_TABLES)
    old, new = _rebuild_affected(warehouse.read(VALUE_TABLE), before, after, settings)
    new = materialize(new)
    changes = build_change_feed(old, new).withColumn(
        "release", lit(warehouse.release + 1)
    )
    feed = warehouse.append(FEED_TABLE, changes)
    changed_ids = feed.select(_ID)
    warehouse.upsert(
        VALUE_TABLE, null_safe_semi_join(new, changed_ids), [_ID], withdrawn=changed_ids
    )
    warehouse.commit()
    return feed.drop("release")


def merge_load(
    warehouse: Warehouse,
    before: RawTables,
    after: RawTables,
    batch: RawTables,
    settings: Settings | None = None,
) -> None:
    """Merge a batch of matches, requests and log rows into both curated tables, in one release."""
    settings = settings or Settings()
    apply_load(warehouse, after, batch, settings, settings.as_of)
    merge_opportunity_value(warehouse, before, after, settings)

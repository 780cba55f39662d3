"""Enforce the retention period by erasing long-inactive developers from all tables.

Their rows in the matching system are deleted. Their opportunities are also part of the clients'
business history, so those are retained with the developer's personal data set to null.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from funnelmart.functions.text import extract_path_id
from funnelmart.functions.times import timestamp_ntz_lit
from funnelmart.marts.refresh import refresh
from funnelmart.operators.joins import lookup, union_by_name
from funnelmart.plans.lifecycle import engagements
from funnelmart.quality.validation import require_valid_tables
from funnelmart.rules import LEGACY_PACKET_STATUS_COLUMN, MATCH_TABLE, Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.schemas import SCHEMAS, TIME
from funnelmart.sources.scratch import discarding_intermediates
from funnelmart.sources.warehouse import Warehouse

REPORT_TABLE = "erased_developers"

# Two years, allowing for one leap day.
RETENTION = timedelta(days=731)

# Tables containing developer records, mapped to their count columns in the erasure report.
RECORD_TABLES = {
    "job_matches": "matches",
    "interview_requests": "requests",
    "packet_developers": "listings",
    "job_changes": "changes",
    "opportunities": "opportunities",
}
# Opportunity columns that identify or describe the developer.
PERSONAL_COLUMNS = (
    "name__c",
    "matching_system_developer_link__c",
    "workspace_match_id__c",
    "workspace_user_id__c",
    "opp_lost_reason_elaboration__c",
    "aborted_reason_elaboration__c",
)
_DEVELOPER_KEY = ["developer_id"]


class ErasureError(RuntimeError):
    """Raised when the cleaned tables still contain a record of a developer marked for erasure."""


def _is_match_change() -> Column:
    """Check whether a change log row's ID refers to a match.

    Legacy packet sends are excluded because they may be logged under the match table.
    """
    is_packet_change = col("changed_column").eqNullSafe(LEGACY_PACKET_STATUS_COLUMN)
    return col("changed_table").eqNullSafe(MATCH_TABLE) & ~is_packet_change


def _get_match_developers(matches: DataFrame) -> DataFrame:
    return matches.select(col("id").alias("table_id"), "developer_id")


def _with_developer_id(opportunities: DataFrame) -> DataFrame:
    # Parse only the URL path, so a digit in the hostname can't get the wrong developer erased.
    return opportunities.withColumn(
        "developer_id", extract_path_id("matching_system_developer_link__c")
    )


def get_developer_records(raw: RawTables, matches: DataFrame) -> DataFrame:
    """Return each record's ``developer_id``, ``table`` and latest ``time``, even if soft-deleted.

    The change log only references matches, so its developer IDs are looked up in ``matches``.
    """
    match_changes = raw.job_changes.where(_is_match_change()).join(
        _get_match_developers(matches), "table_id"
    )
    enriched_tables = {
        "job_changes": match_changes,
        "opportunities": _with_developer_id(raw.opportunities),
    }

    def select_records(table: str) -> DataFrame:
        time_columns = (
            column.name for column in SCHEMAS[table] if column.dataType == TIME
        )
        latest_time = array_max(array(*time_columns)).alias("time")
        return enriched_tables.get(table, raw[table]).select(
            *_DEVELOPER_KEY, lit(table).alias("table"), latest_time
        )

    return union_by_name(*map(select_records, RECORD_TABLES)).dropna(
        subset=_DEVELOPER_KEY
    )


def find_inactive_developers(raw: RawTables, cutoff: datetime) -> DataFrame:
    """Return developers with ``last_activity`` before ``cutoff`` and their record counts per table.

    Developers with no known activity time or with an open engagement are not considered inactive.
    """
    open_engagements = (
        engagements(raw).where(isnull("end_date")).select("opportunityid").toDF("id")
    )
    active_opportunities = lookup(
        _with_developer_id(raw.opportunities), open_engagements, ["id"], "left_semi"
    )
    table = col("table")
    return (
        union_by_name(
            get_developer_records(raw, raw.job_matches),
            active_opportunities.select(_DEVELOPER_KEY),
        )
        .groupBy(_DEVELOPER_KEY)
        .agg(
            F.max("time").alias("last_activity"),
            *(
                count_if(table == name).alias(count_column)
                for name, count_column in RECORD_TABLES.items()
            ),
            bool_or(table.isNull()).alias("is_engaged"),
        )
        .where((col("last_activity") < timestamp_ntz_lit(cutoff)) & ~col("is_engaged"))
        .drop("is_engaged")
    )


def without_developers(raw: RawTables, developers: DataFrame) -> dict[str, DataFrame]:
    """Return each of the ``RECORD_TABLES`` with the given developers' data erased.

    ``developers`` must be unique on ``developer_id``.
    """
    erased_ids = developers.select(*_DEVELOPER_KEY, lit(True).alias("is_erased"))
    exclude_erased = partial(
        lookup, table=erased_ids, keys=_DEVELOPER_KEY, how="left_anti"
    )
    erased_matches = lookup(
        _get_match_developers(raw.job_matches), erased_ids, _DEVELOPER_KEY, "left_semi"
    )
    match_changes = raw.job_changes.where(_is_match_change())
    redacted_columns = {
        name: when(isnull("is_erased"), col(name)) for name in PERSONAL_COLUMNS
    }
    flagged_opportunities = lookup(
        _with_developer_id(raw.opportunities), erased_ids, _DEVELOPER_KEY
    )
    return {
        "job_matches": exclude_erased(raw.job_matches),
        "interview_requests": exclude_erased(raw.interview_requests),
        "packet_developers": exclude_erased(raw.packet_developers),
        "job_changes": union_by_name(
            raw.job_changes.where(~_is_match_change()),
            lookup(match_changes, erased_matches, ["table_id"], "left_anti"),
        ),
        "opportunities": flagged_opportunities.withColumns(redacted_columns).select(
            raw.opportunities.columns
        ),
    }


@discarding_intermediates()
def erase(
    raw: RawTables, warehouse: Warehouse, cutoff: datetime, settings: Settings
) -> DataFrame:
    """Publish the cleaned tables, both curated tables rebuilt from them, and the erasure report.

    Everything is published in one release, and only after the stored tables have been checked for
    records that should have been erased. The input and any earlier releases in the folder are not
    modified. Their owners must delete them to complete the erasure.
    """
    require_valid_tables(raw)
    warehouse.replace(REPORT_TABLE, find_inactive_developers(raw, cutoff))
    report = warehouse.read(REPORT_TABLE)
    for table, df in without_developers(raw, report).items():
        warehouse.replace(table, df)
    cleaned = raw.replace(**{table: warehouse.read(table) for table in RECORD_TABLES})
    records = get_developer_records(cleaned, raw.job_matches)
    if remaining := lookup(records, report, _DEVELOPER_KEY, "left_semi").first():
        raise ErasureError(
            f"{remaining.table} still has a record of developer {remaining.developer_id}"
        )
    refresh(cleaned, warehouse, settings)
    return report


def erase_inactive_developers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Erase long-inactive developers from a copy of the data and return the erasure report.

    ``cutoff`` defaults to two years before the run time.
    """
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return erase(raw, warehouse, cutoff or settings.as_of - RETENTION, settings)

"""Validate a snapshot of the raw tables before building downstream tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from funnelmart.functions.logic import sum_or_zero
from funnelmart.operators.joins import union_by_name
from funnelmart.sources.raw import RawTables
from funnelmart.sources.schemas import (
    CRM_SCHEMAS,
    MATCHING_SCHEMAS,
    TABLES_WITH_UNIQUE_ID,
)
from funnelmart.sources.warehouse import Warehouse

REPORT_TABLE = "validation_report"


class PrimaryKeyError(ValueError):
    """Raised when a table has a null or duplicate primary key."""


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the ``id`` of a parent table.

    For a polymorphic foreign key, ``parent`` maps each value of ``kind_column`` to its table.
    """

    table: str
    column: str
    parent: str | dict[str, str]
    kind_column: str | None = None


FOREIGN_KEYS = (
    ForeignKey("job_changes", "job_id", "jobs"),
    ForeignKey("job_matches", "job_id", "jobs"),
    ForeignKey("interactive_packets", "job_id", "jobs"),
    ForeignKey("interview_requests", "job_id", "jobs"),
    ForeignKey("jobs", "vertical_eng_leader_id", "staff_users"),
    ForeignKey("jobs", "opportunity_owner_id", "staff_users"),
    ForeignKey("jobs", "talent_ops_id", "staff_users"),
    ForeignKey("opportunities", "accountid", "accounts"),
    ForeignKey("opportunity_history", "opportunityid", "opportunities"),
    ForeignKey("opportunity_geo", "opportunityid", "opportunities"),
    ForeignKey(
        "packet_developers",
        "packet_id",
        {"legacy": "legacy_packets", "interactive": "interactive_packets"},
        kind_column="packet_kind",
    ),
)


def require_valid_tables(raw: RawTables) -> None:
    """Raise ``SchemaError`` on a schema mismatch, ``PrimaryKeyError`` on null or duplicate IDs."""
    raw.open(*MATCHING_SCHEMAS, *CRM_SCHEMAS)

    def select_table_ids(table: str) -> DataFrame:
        df = raw[table]
        id_type = df.schema["id"].dataType.typeName()
        return df.select(lit(table).alias("table"), col("id").alias(f"{id_type}_id"))

    ids = union_by_name(*map(select_table_ids, TABLES_WITH_UNIQUE_ID))
    id_string = coalesce(*(col(name).cast("string") for name in ids.columns[1:]))
    violations = (
        ids.groupBy(*ids.columns)
        .count()
        .where((col("count") > 1) | id_string.isNull())
        .groupBy("table")
        .agg(count("*").alias("ids"), F.min(id_string).alias("example"))
        .collect()
    )
    if violations:
        raise PrimaryKeyError(
            "; ".join(
                f"table {row.table} has {row.ids} null or repeated ids, such as {row.example}"
                for row in sorted(violations)
            )
        )


def _profile_foreign_key(raw: RawTables, key: ForeignKey) -> DataFrame:
    """Return a single row of total, null and orphan counts for a foreign key.

    Child rows are aggregated by key value before being checked against parent IDs.
    """
    if key.kind_column:
        kind, parents = col(key.kind_column), key.parent
    else:
        kind, parents = lit(""), {"": key.parent}
    child_keys = raw[key.table].select(
        col(key.column).alias("value"), kind.alias("kind"), lit(1).alias("rows")
    )
    parent_ids = [
        raw[table].select(col("id").alias("value"), lit(True).alias(f"in_{table}"))
        for table in parents.values()
    ]
    rows_with_parent = sum(
        when(F.max(f"in_{table}"), count_if(col("kind") == parent_kind)).otherwise(0)
        for parent_kind, table in parents.items()
    )
    key_counts = (
        union_by_name(child_keys, *parent_ids)
        .groupBy("value")
        .agg(count("rows").alias("rows"), rows_with_parent.alias("with_parent"))
    )
    orphan_count = when(isnotnull("value"), col("rows") - col("with_parent"))
    return key_counts.agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(when(isnull("value"), col("rows"))).alias("null_rows"),
        sum_or_zero(orphan_count).alias("orphan_rows"),
        count_if(orphan_count > 0).alias("orphan_keys"),
    )


def _count_duplicate_rows(df: DataFrame) -> DataFrame:
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return row_counts.agg(F.sum(col("_copies") - 1).alias("repeated_rows"))


def build_foreign_key_report(raw: RawTables) -> DataFrame:
    """Report null and orphan counts per foreign key, with the table's total and duplicate rows.

    Tables with unique IDs are assumed to have passed primary key validation, so their duplicate
    row check is skipped.
    """
    summaries = []
    for key in FOREIGN_KEYS:
        metric_dfs = [_profile_foreign_key(raw, key)]
        if key.table not in TABLES_WITH_UNIQUE_ID:
            metric_dfs.append(_count_duplicate_rows(raw[key.table]))
        label = lit(f"{key.table}.{key.column}")
        summaries += [df.withColumn("checked_column", label) for df in metric_dfs]
    metric_cols = (
        "row_count",
        "repeated_rows",
        "null_rows",
        "orphan_rows",
        "orphan_keys",
    )
    totals = (sum_or_zero(name).alias(name) for name in metric_cols)
    return union_by_name(*summaries).groupBy("checked_column").agg(*totals)


def validate_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return a report of duplicates and orphans, raising on invalid schemas or IDs."""
    raw = RawTables(spark, data_dir)
    require_valid_tables(raw)
    return Warehouse(spark, output_dir).publish(
        REPORT_TABLE, build_foreign_key_report(raw)
    )

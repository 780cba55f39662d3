"""Data quality checks for curated table rows that would silently distort reports."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, isnotnull, isnull, lit, size

from funnelmart.functions.logic import all_of, true_condition_names, sum_or_zero
from funnelmart.marts.refresh import FUNNEL_TABLE, VALUE_TABLE, refresh
from funnelmart.operators.joins import lookup, union_by_name
from funnelmart.plans.change_log import PAIR_KEY
from funnelmart.rules import Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.warehouse import Warehouse

REPORT_TABLE = "curated_audit"

_STEP_DATE_COLUMNS = (
    "serve_date",
    "si_date",
    "chosen_date",
    "signed_date",
    "trial_date",
    "start_date",
)


def _with_duplicate_count(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a ``repeats`` column with the row count for duplicate keys and null for unique keys."""
    key_counts = df.groupBy(*key_cols).agg(count("*").alias("repeats"))
    return lookup(df, key_counts.where(col("repeats") > 1), key_cols, nulls_match=True)


def _build_funnel_checks(pairs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    in_order = all_of(
        col(earlier) <= col(later)
        for earlier, later in combinations(_STEP_DATE_COLUMNS, 2)
    )
    return _with_duplicate_count(pairs, PAIR_KEY), {
        "repeated_pair": isnotnull("repeats"),
        "no_developer": isnull("developer_id"),
        "served_without_date": (col("is_served") == 1) & isnull("serve_date"),
        "complete_and_lost": (col("is_complete") == 1) & (col("is_lost") == 1),
        "steps_out_of_order": ~in_order,
    }


def _build_sales_checks(
    sales: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    pair_counts = (
        pairs.groupBy(*PAIR_KEY).count().toDF("job_id", "dev_id", "funnel_rows")
    )
    return lookup(
        _with_duplicate_count(sales, ["opportunityid"]),
        pair_counts,
        ["job_id", "dev_id"],
    ), {
        "repeated_opportunity": isnotnull("repeats"),
        "no_value": isnull("value"),
        "negative_duration": col("engagement_days") < 0,
        "hire_outside_funnel": (col("resource_chosen") == 1) & isnull("funnel_rows"),
    }


def _count_failures(
    failures: DataFrame, key_cols: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Count failed rows and distinct keys per check, including checks with no failures."""
    exploded = failures.select(*key_cols, explode("failed_checks").alias("check_name"))
    all_checks = failures.sparkSession.range(1).select(explode(lit(list(checks))))
    return (
        union_by_name(
            exploded.groupBy(*exploded.columns).count(), all_checks.toDF("check_name")
        )
        .groupBy("check_name")
        .agg(
            sum_or_zero("count").alias("failed_rows"),
            count("count").alias("failed_entities"),
        )
    )


def audit(curated: Warehouse, output: Warehouse) -> DataFrame:
    """Check both curated tables without modifying them, then publish and return the report.

    Failing rows are written to ``<table>_failures`` with all columns plus ``failed_checks``.
    """
    pairs = curated.read(FUNNEL_TABLE)
    sales = curated.read(VALUE_TABLE)
    summaries = []
    for table, table_df, key_cols, (enriched, checks) in (
        (FUNNEL_TABLE, pairs, PAIR_KEY, _build_funnel_checks(pairs)),
        (VALUE_TABLE, sales, ["opportunityid"], _build_sales_checks(sales, pairs)),
    ):
        validated = enriched.select(
            *table_df.columns, true_condition_names(checks).alias("failed_checks")
        )
        output.replace(f"{table}_failures", validated.where(size("failed_checks") > 0))
        metadata = {
            "table_name": lit(table),
            "row_count": lit(table_df.count()).cast("long"),
        }
        summaries.append(
            _count_failures(
                output.read(f"{table}_failures"), key_cols, checks
            ).withColumns(metadata)
        )
    columns = (
        "check_name",
        "table_name",
        "row_count",
        "failed_rows",
        "failed_entities",
    )
    return output.publish(REPORT_TABLE, union_by_name(*summaries).select(*columns))


def audit_curated_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Rebuild both curated tables and count their duplicate, inconsistent and unscored rows."""
    warehouse = Warehouse(spark, output_dir)
    refresh(RawTables(spark, data_dir), warehouse, settings)
    return audit(warehouse, warehouse)

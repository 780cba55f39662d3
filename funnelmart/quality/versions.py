"""Compute a value-level diff between a rebuilt table and the version it replaces."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from funnelmart.functions.logic import case_when, holds
from funnelmart.marts.refresh import FUNNEL_TABLE
from funnelmart.operators.joins import union_by_name
from funnelmart.plans.pair_funnel import FUNNEL_KEY
from funnelmart.quality.validation import PrimaryKeyError
from funnelmart.sources.schemas import SchemaError
from funnelmart.sources.scratch import discarding_intermediates, materialize
from funnelmart.sources.warehouse import Warehouse

VALUES_TABLE = "differing_values"
UNMATCHED_TABLE = "unmatched_rows"
REPORT_TABLE = "version_comparison"

_CHANGE_TYPES = ("filled", "cleared", "changed")


def _count_unique_keys(df: DataFrame, key: Sequence[str], version: str) -> int:
    key_count, row_count = (
        df.groupBy(*key).count().agg(count("*"), F.sum("count")).first()
    )
    if key_count < (row_count or 0):
        raise PrimaryKeyError(
            f"{row_count - key_count} rows of the {version} version repeat a {', '.join(key)}"
        )
    return key_count


def _classify_change(name: str) -> Column:
    """Return a column's diff between the ``old`` and ``new`` structs, or null if unchanged."""
    old, new = col("old")[name], col("new")[name]
    diff = struct(
        lit(name).alias("column_name"),
        case_when(zip((old.isNull(), new.isNull(), lit(True)), _CHANGE_TYPES)).alias(
            "change"
        ),
        old.cast("string").alias("old_value"),
        new.cast("string").alias("new_value"),
    )
    return when(~old.eqNullSafe(new), diff)


@discarding_intermediates()
def compare_versions(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    output: Warehouse,
    ignored: Collection[str] = (),
) -> DataFrame:
    """Publish all differing values and unmatched rows, and return a summary report.

    Rows are matched by a null-safe join on ``key``. For each non-key column not in ``ignored``, the
    report counts values that are the ``same``, ``filled``, ``cleared`` or ``changed``, and rows
    present in only one version. Raises ``SchemaError`` on a schema mismatch and
    ``PrimaryKeyError`` on duplicate keys.
    """
    if mismatched_cols := {name for name, _ in set(old.dtypes) ^ set(new.dtypes)}:
        raise SchemaError(
            f"the versions differ in the columns {', '.join(sorted(mismatched_cols))}"
        )
    old_count = _count_unique_keys(old, key, "old")
    new_count = _count_unique_keys(new, key, "new")
    compare_cols = [name for name in old.columns if name not in (*key, *ignored)]

    def to_keyed_struct(df: DataFrame, version: str) -> DataFrame:
        return df.select(struct(*key).alias("key"), struct(*old.columns).alias(version))

    is_matched = isnotnull("old") & isnotnull("new")
    old_values, new_values = (
        struct(*(col(side)[name] for name in compare_cols)) for side in ("old", "new")
    )
    joined = to_keyed_struct(old, "old").join(
        to_keyed_struct(new, "new"), "key", "full"
    )
    diff_rows = materialize(
        joined.where(~holds(is_matched & (old_values == new_values)))
    )

    version = when(isnull("new"), "old").otherwise("new").alias("only_in")
    unmatched = diff_rows.where(~is_matched).select(
        version, coalesce("old", "new").alias("row")
    )
    output.replace(UNMATCHED_TABLE, unmatched.select("only_in", "row.*"))
    value_diffs = inline(array_compact(array(*map(_classify_change, compare_cols))))
    output.replace(
        VALUES_TABLE, diff_rows.where(is_matched).select("key.*", value_diffs)
    )

    matched_count = (
        old_count - output.read(UNMATCHED_TABLE).where(col("only_in") == "old").count()
    )
    column_names_df = old.sparkSession.range(1).select(
        explode(lit(compare_cols)).alias("column_name")
    )
    report = (
        union_by_name(output.read(VALUES_TABLE), column_names_df)
        .groupBy("column_name")
        .agg(
            (matched_count - count("change")).alias("same"),
            *(
                count_if(col("change") == change).alias(change)
                for change in _CHANGE_TYPES
            ),
            lit(old_count - matched_count).cast("long").alias("only_old"),
            lit(new_count - matched_count).cast("long").alias("only_new"),
        )
    )
    return output.publish(REPORT_TABLE, report)


def read_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Read the funnel table from a warehouse, or from any plain Parquet directory."""
    warehouse = Warehouse(spark, path)
    return (
        warehouse.read(FUNNEL_TABLE) if warehouse.release else spark.read.parquet(path)
    )


def compare_funnels(old: DataFrame, new: DataFrame, output: Warehouse) -> DataFrame:
    """Run ``compare_versions`` on two funnel tables, ignoring audit columns expected to differ."""
    audit_columns = [name for name in old.columns if name.startswith("bq_")]
    return compare_versions(old, new, FUNNEL_KEY, output, audit_columns)

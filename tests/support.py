"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelmart.rules import Settings
from funnelmart.sources.schemas import SCHEMAS

# The as-of timestamp assumed by the reference SQL queries.
SETTINGS = Settings(as_of=datetime(2025, 1, 1))

# Default column values per table, which tests can override. All other columns default to null.
_DEFAULTS = {
    "job_changes": {
        "changed_table": "ms2_job_match",
        "changed_column": "jobMatchStatusId",
    },
    "job_matches": {"is_deleted": 0},
    "jobs": {"company": "Acme", "is_deleted": 0},
    "legacy_packets": {"is_deleted": 0},
    "interactive_packets": {"status_id": 2},
    "packet_developers": {"packet_kind": "interactive"},
    "interview_requests": {"is_deleted": 0},
    "accounts": {"name": "Acme"},
    "opportunities": {"accountid": "A", "name": "Backend engineer", "isdeleted": False},
}


def at(text: str) -> datetime:
    """Parse a string such as "01-31" or "01-31 23:59" as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def write_table(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows of a raw table to one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [{**_DEFAULTS.get(table, {}), **row} for row in rows]
    unknown_columns = {name for row in records for name in row} - set(
        SCHEMAS[table].names
    )
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write a full snapshot and return its path. Unspecified tables are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, rows.get(table, []))
    return str(data_dir)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so it needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), StructType.fromDDL(schema)
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB, with the snapshot's tables registered as views."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    def normalize(value):
        if isinstance(value, float):
            return math.inf if math.isnan(value) else float(f"{value:.7g}")
        return value

    return tuple((value is not None, normalize(value)) for value in row)


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting the given columns."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    if isinstance(result, pa.Table):
        selected = result.select(columns) if columns else result
        result = zip(*(column.to_pylist() for column in selected.columns))
    return sorted(result, key=_sort_key)


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows as dictionaries indexed by the key column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_equals_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return actual.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this shows the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read from files by the DataFrame's last action, using its plan metrics."""

    def count_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type.endswith(("AdaptiveSparkPlanExec", "QueryStageExec")):
            return count_rows(
                node.executedPlan() if node_type.startswith("Adaptive") else node.plan()
            )
        return sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    return count_rows(df._jdf.queryExecution().executedPlan())

"""Access to a snapshot of the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelmart.functions.times import to_utc_ntz
from funnelmart.operators.ordering import HotKeys, find_hot_keys
from funnelmart.session import run_concurrently
from funnelmart.sources.files import Folder
from funnelmart.sources.schemas import SCHEMAS, SchemaError, check_schema


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a folder, with its declared schema.

    The stored schema is validated first, because Spark would read a missing column as all nulls.
    """
    name = f"{table}.parquet"
    if Folder(spark, data_dir).last_name(name) is None:
        raise SchemaError(f"table {table}: there is no {name} in {data_dir}")
    path = f"{data_dir}/{name}"
    df = spark.read.parquet(path)
    expected_schema = SCHEMAS[table]
    if df.schema == expected_schema:
        return df
    check_schema(table, df.schema, expected_schema)
    return (
        spark.read.schema(expected_schema).parquet(path).select(*expected_schema.names)
    )


class RawTables:
    """Lazily loaded raw tables from a folder, exposed as attributes such as ``raw.jobs``.

    DataFrames passed by table name override the files. This lets jobs read catalog tables, other
    formats and filtered inputs: ``RawTables(spark, jobs=spark.table("raw.jobs"))``.
    ``by_name.read_catalog_tables`` does this for all tables, using the source systems' schemas.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._tables = {
            name: conform_to_schema(name, df, SCHEMAS[name])
            for name, df in tables.items()
        }
        self._hot_keys: dict[tuple[str, str], HotKeys] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            if self._data_dir is None:
                raise KeyError(
                    f"table {table} was not given, and there is no folder to read"
                )
            self._tables[table] = read_table(self.spark, self._data_dir, table)
        return self._tables[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(table)
        return self[table]

    def open(self, *tables: str) -> None:
        """List files and validate schemas for ``tables`` concurrently, rather than on first use."""
        unopened = (table for table in tables if table not in self._tables)
        run_concurrently(
            self.spark, *(partial(self.__getitem__, table) for table in unopened)
        )

    def hot_keys(self, table: str, column: str) -> HotKeys:
        """Find and cache a column's hot keys: values with too many rows for one task."""
        if (table, column) not in self._hot_keys:
            self._hot_keys[table, column] = find_hot_keys(self[table], [column])
        return self._hot_keys[table, column]

    def replace(self, **tables: DataFrame) -> "RawTables":
        """Return a copy of this snapshot with the given tables replaced."""
        return RawTables(self.spark, self._data_dir, **{**self._tables, **tables})


def conform_to_schema(table: str, df: DataFrame, schema: StructType) -> DataFrame:
    """Validate and select the columns of ``schema`` in order, converting timestamps to UTC NTZ."""
    if df.schema == schema:
        return df
    check_schema(table, df.schema, schema)
    tz_aware_cols = {name.lower() for name, dtype in df.dtypes if dtype == "timestamp"}
    return df.select(
        *(
            (to_utc_ntz(name) if name in tz_aware_cols else df[name]).alias(name)
            for name in schema.names
        )
    )

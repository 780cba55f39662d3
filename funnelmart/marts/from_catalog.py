"""Rebuild the curated tables in a catalog and profile all input and output tables."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, get, lit, lower, posexplode

from funnelmart.marts.refresh import FUNNEL_TABLE, VALUE_TABLE, refresh
from funnelmart.operators.joins import union_by_name
from funnelmart.rules import Settings
from funnelmart.sources.by_name import SOURCES, Databases, read_catalog_tables
from funnelmart.sources.schemas import SchemaError
from funnelmart.sources.warehouse import Warehouse

LEDGER_TABLE = "refresh_ledger"


def profile_columns(spark: SparkSession, table_names: Iterable[str]) -> DataFrame:
    """Return the ``row_count`` and non-null count (``filled_rows``) for each column of each table.

    Each table is scanned once. Empty tables are included.
    """

    def profile_table(name: str) -> DataFrame:
        columns = (df := spark.table(name)).columns
        renamed = df.toDF(*(f"column_{index}" for index in range(len(columns))))
        non_null_counts = array(*map(count, renamed.columns))
        counts = renamed.agg(
            count("*").alias("row_count"), non_null_counts.alias("filled")
        )
        return counts.select("row_count", posexplode("filled")).select(
            lit(name.replace("`", "").lower()).alias("table_name"),
            lower(get(lit(columns), "pos")).alias("column_name"),
            "row_count",
            col("col").alias("filled_rows"),
        )

    return union_by_name(*map(profile_table, table_names))


def refresh_catalog(
    spark: SparkSession,
    databases: Databases = Databases(),
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Rebuild both curated tables from the catalog's sources and register them as views.

    Nothing is written unless every source matches its declared schema. Data is written to
    ``output_dir``, which defaults to a folder under the curated database's location, and a rerun
    repoints the views. The ``profile_columns`` result for all sources and both outputs is published
    alongside the curated tables and returned.
    """
    raw = read_catalog_tables(spark, databases)
    catalog = spark.catalog
    output_tables = [
        f"`{databases.curated}`.{table}" for table in (FUNNEL_TABLE, VALUE_TABLE)
    ]
    for name in filter(catalog.tableExists, output_tables):
        if catalog.getTable(name).tableType != "VIEW":
            raise SchemaError(
                f"table {name} was made by another job, and won't be replaced"
            )
    database_uri = catalog.getDatabase(f"`{databases.curated}`").locationUri
    warehouse = Warehouse(
        spark, output_dir or f"{unquote(database_uri)}/funnelmart-releases"
    )
    warehouse.serve(databases.curated)
    refresh(raw, warehouse, settings)
    profile = profile_columns(spark, [*map(databases.name_of, SOURCES), *output_tables])
    return warehouse.publish(LEDGER_TABLE, profile)

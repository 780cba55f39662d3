"""Read raw tables from a catalog that uses the source systems' names and schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from funnelmart.operators.joins import union_by_name
from funnelmart.sources.raw import RawTables, conform_to_schema
from funnelmart.sources.schemas import SCHEMAS, SchemaError


@dataclass(frozen=True)
class Source:
    """A mapping from the catalog table or view ``name`` to a raw ``table``.

    ``renamed`` maps raw column names to source column names. ``implied`` supplies constant values
    for columns the source omits. A ``curated`` source is in the same database as the results.
    """

    table: str
    name: str
    renamed: Mapping[str, str] = field(default_factory=dict)
    implied: Mapping[str, str] = field(default_factory=dict)
    curated: bool = False


SOURCES = (
    Source(
        "job_changes",
        "job_changes_history",
        {"changed_table": "table", "changed_column": "column"},
    ),
    Source("job_matches", "ms2_job_match"),
    Source("jobs", "ms2_job"),
    Source("legacy_packets", "ms2_job_packet"),
    Source("interactive_packets", "ms2_interactive_packet"),
    Source(
        "packet_developers",
        "ms2_job_packet_developers",
        implied={"packet_kind": "legacy"},
    ),
    Source(
        "packet_developers",
        "ms2_interactive_packet_developers",
        {"packet_id": "interactive_packet_id"},
        {"packet_kind": "interactive"},
    ),
    Source("interview_requests", "self_serve_interview_requests"),
    Source("staff_users", "tpm_user"),
    Source("accounts", "account"),
    Source("opportunities", "opportunity"),
    Source("opportunity_history", "opportunityhistory"),
    Source("opportunity_geo", "opportunity_geo", curated=True),
)


@dataclass(frozen=True)
class Databases:
    """Catalog database names for the raw and curated tables."""

    raw: str = "raw"
    curated: str = "curated"

    def name_of(self, source: Source) -> str:
        """Return the source's qualified table name, quoted for use in SQL."""
        return f"`{self.curated if source.curated else self.raw}`.{source.name}"


def _read_source(spark: SparkSession, source: Source, name: str) -> DataFrame:
    if not spark.catalog.tableExists(name):
        raise SchemaError(f"table {name} is missing")
    raw_fields = [
        column for column in SCHEMAS[source.table] if column.name not in source.implied
    ]
    source_fields = [
        StructField(source.renamed.get(f.name, f.name), f.dataType) for f in raw_fields
    ]
    df = conform_to_schema(name, spark.table(name), StructType(source_fields)).toDF(
        *(f.name for f in raw_fields)
    )
    return df.withColumns(
        {column: lit(value) for column, value in source.implied.items()}
    )


def read_catalog_tables(
    spark: SparkSession, databases: Databases = Databases()
) -> RawTables:
    """Read the raw tables by name from catalog tables or views of any format and column order.

    Raises a single ``SchemaError`` listing all missing tables, missing columns and type mismatches.
    """
    dfs_by_table = {source.table: [] for source in SOURCES}
    errors = []
    for source in SOURCES:
        try:
            dfs_by_table[source.table].append(
                _read_source(spark, source, databases.name_of(source))
            )
        except SchemaError as error:
            errors.append(str(error).replace("`", ""))
    if errors:
        raise SchemaError("; ".join(errors))
    return RawTables(
        spark, **{table: union_by_name(*dfs) for table, dfs in dfs_by_table.items()}
    )

"""Read and write CSV exports of CRM opportunities, and load them into the typed raw table.

The format is RFC 4180 with a header and LF line endings. An empty field is null, and a quoted empty
field is the empty string. Free text may contain line breaks, so files are not splittable; large
exports should be delivered as multiple files.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import StructType

from funnelmart.operators.diff import row_hash
from funnelmart.sources.schemas import SCHEMAS
from funnelmart.sources.scratch import discarding_intermediates, materialize
from funnelmart.sources.warehouse import Warehouse

LOADED_TABLE = "opportunities"
MALFORMED_TABLE = "malformed_opportunities"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(opportunities: DataFrame, export_dir: str) -> None:
    """Write rows to a new folder as CSV that round-trips losslessly through ``read_export``."""
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    opportunities.write.options(
        **_CSV_OPTIONS, timestampNTZFormat=timestamp_format
    ).csv(export_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export as typed records, keeping the raw text of bad ones in ``malformed_record``.

    The read fails if the header doesn't match the declared columns.
    """
    schema = StructType(list(SCHEMAS["opportunities"])).add(
        "malformed_record", "string"
    )
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord="malformed_record",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
            # Spark reads any field equal to nullValue as null, even if quoted. The default is the
            # empty string; with a sentinel that never occurs, only unquoted empty fields are null.
            nullValue=uuid4().hex,
        )
        .csv(export_dir)
    )


@discarding_intermediates()
def load_export(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Append an export to the raw table, quarantine malformed records, and return the table.

    Loading is idempotent: exports are identified by a content fingerprint, so reloading one is a
    no-op, even from another folder. Duplicate rows within an export are preserved.
    """
    records = materialize(read_export(warehouse.spark, export_dir))
    count, checksum = records.agg(
        F.count("*"), F.sum(row_hash(records.columns))
    ).first()
    fingerprint = f"{count}:{checksum}"
    loaded_exports = warehouse.notes.get("loaded_exports", [])
    if fingerprint not in loaded_exports:
        is_valid = isnull("malformed_record")
        warehouse.append(LOADED_TABLE, records.where(is_valid).drop("malformed_record"))
        malformed = records.where(~is_valid).select("malformed_record")
        warehouse.append(
            MALFORMED_TABLE, malformed.withColumn("export", lit(export_dir))
        )
        warehouse.commit(loaded_exports=[*loaded_exports, fingerprint])
    return warehouse.read(LOADED_TABLE)

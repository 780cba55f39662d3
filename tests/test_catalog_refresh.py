"""Tests for refreshing curated tables from catalog sources."""

from itertools import count
from pathlib import Path

import pytest
from funnelmart.marts.from_catalog import refresh_catalog
from funnelmart.plain_sql import statement
from funnelmart.sources.by_name import SOURCES, Databases
from funnelmart.sources.schemas import SCHEMAS, SchemaError

_ID_COUNTER = count()


@pytest.fixture
def catalogued(spark, tmp_path):
    """Return a helper that registers a snapshot as source views (columns reversed, uppercased)."""
    databases = Databases(f"landed_{next(_ID_COUNTER)}", f"shown_{next(_ID_COUNTER)}")
    for database in (databases.raw, databases.curated):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/{database}'")

    def register_views(data_dir):
        for source in SOURCES:
            names = (
                name
                for name in SCHEMAS[source.table].names
                if name not in source.implied
            )
            columns = [
                f"{name} AS `{source.renamed.get(name, name).upper()}`"
                for name in names
            ]
            filters = [
                "true",
                *(f"{name} = '{value}'" for name, value in source.implied.items()),
            ]
            spark.sql(
                f"""
                CREATE OR REPLACE VIEW {databases.name_of(source)} AS
                SELECT {", ".join(reversed(columns))}
                FROM parquet.`{data_dir}/{source.table}.parquet` WHERE {" AND ".join(filters)}"""
            )
        return databases

    return register_views


def test_reports_all_invalid_sources_before_writing(
    spark, catalogued, dirty_dir, output_dir
):
    databases = catalogued(dirty_dir)
    spark.sql(f"DROP VIEW {databases.raw}.ms2_job")
    spark.sql(f"CREATE OR REPLACE VIEW {databases.raw}.tpm_user AS SELECT '1' AS id")
    error_pattern = (
        "ms2_job is missing; .*tpm_user: id is string, not bigint; full_name is missing"
    )
    with pytest.raises(SchemaError, match=error_pattern):
        refresh_catalog(spark, databases, output_dir)

    catalogued(dirty_dir)
    spark.range(1).write.saveAsTable(f"{databases.curated}.job_dev_pairs")
    with pytest.raises(SchemaError, match="made by another job"):
        refresh_catalog(spark, databases, output_dir)
    assert not Path(output_dir).exists()

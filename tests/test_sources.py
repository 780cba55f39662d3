"""Reading raw tables and exports."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import coalesce, col, lit

from funnelmart import RawTables, Warehouse
from funnelmart.sources.crm_export import MALFORMED_TABLE, load_export, write_export
from funnelmart.sources.schemas import SCHEMAS, SchemaError
from funnelmart.sources.scratch import (
    discarding_intermediates,
    materialize,
    get_shared_folder,
)
from tests.support import assert_same_rows, at, make_df, collect_sorted_rows

# Synthetic free-text values that exercise CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  padded\t",
        ",",
        '"',
        '""',
        '"quoted"',
        'a,"b",c',
        "'",
        "#comment",
    ),
    *("\\", "ends in \\", '\\"', "\\N", "null", "NULL", "NaN", "unknown"),
    *(
        "\n",
        "\r",
        "\r\n",
        "two\nlines",
        "old\rmac",
        "dos\r\nlines",
        "\n\nblank lines\n\n",
    ),
    *("Жук 🙂 é", "\N{BYTE ORDER MARK}marked", "a\N{LINE SEPARATOR}b", "nul\x00byte"),
    "long \n" * 30_000,
]


def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path):
    make_df(spark, "id string", [("1",)]).write.parquet(
        str(tmp_path / "staff_users.parquet")
    )
    with pytest.raises(
        SchemaError, match="id is string, not bigint; full_name is missing"
    ):
        RawTables(spark, str(tmp_path)).open("staff_users")


def test_missing_table_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="there is no jobs.parquet"):
        RawTables(spark, str(tmp_path)).open("jobs")


def test_normalizes_column_order_case_extra_columns_and_zoned_timestamps(
    spark, tmp_path
):
    utc_timestamp = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    schema = "CreatedDate timestamp, extra int, StageName string, opportunityid string"
    input_df = make_df(spark, schema, [(utc_timestamp, 1, "Lost", "O")])
    input_df.write.parquet(str(tmp_path / "opportunity_history.parquet"))
    for raw in (
        RawTables(spark, str(tmp_path)),
        RawTables(spark, opportunity_history=input_df),
    ):
        assert raw.opportunity_history.columns == SCHEMAS["opportunity_history"].names
        assert collect_sorted_rows(raw.opportunity_history) == [
            ("O", "Lost", at("03-10 02:30"))
        ]


def test_intermediates_use_shared_folder_and_are_deleted_on_context_exit(spark):
    materialized_df = materialize(spark.range(3))
    with discarding_intermediates():
        files = [
            Path(urlparse(uri).path)
            for uri in materialize(materialized_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert all(
        get_shared_folder(spark) in path for path in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_export_round_trip_preserves_all_values(spark, tables, tmp_path):
    numbers = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        float("nan"),
        float("-inf"),
        None,
    ]
    timestamps = [
        at("03-10 02:30:00.000001"),
        datetime(1, 1, 1),
        datetime.max,
        at("01-01"),
        None,
    ]
    rows = [
        {
            "id": text or "O",
            "name": text,
            "aborted_reason_elaboration__c": text,
            "cost_per_hour__c": numbers[i % len(numbers)],
            "closedate": timestamps[i % len(timestamps)],
            "isdeleted": (True, False, None)[i % 3],
        }
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    original_df = RawTables(spark, tables(opportunities=rows * 2)).opportunities
    write_export(original_df.repartition(3), str(tmp_path / "export"))
    assert_same_rows(
        load_export(Warehouse(spark), str(tmp_path / "export")), original_df
    )


def test_malformed_records_are_quarantined_intact_and_reload_is_idempotent(
    spark, tables, tmp_path, output_dir
):
    note = 'a "long"\nnote ' * 3_000
    rows = [{"id": "good", "createddate": at("01-01")}, {"id": "bad", "name": note}]
    opportunities_df = RawTables(spark, tables(opportunities=rows)).opportunities
    created_date = coalesce(col("createddate").cast("string"), lit("unknown"))
    for folder in ("first", "copy"):
        write_export(
            opportunities_df.withColumn("createddate", created_date),
            str(tmp_path / folder),
        )
        loaded_df = load_export(Warehouse(spark, output_dir), str(tmp_path / folder))
        assert collect_sorted_rows(loaded_df, "id") == [("good",)]

    [(record,)] = collect_sorted_rows(
        Warehouse(spark, output_dir).read(MALFORMED_TABLE), "malformed_record"
    )
    assert (
        record.startswith("bad,")
        and "unknown" in record
        and note.replace('"', '""') in record
    )

    write_export(opportunities_df, str(tmp_path / "next"))
    loaded_df = load_export(Warehouse(spark, output_dir), str(tmp_path / "next"))
    assert collect_sorted_rows(loaded_df, "id") == [("bad",), ("good",), ("good",)]


def test_records_with_too_few_or_too_many_fields_are_malformed(spark, tmp_path):
    columns = SCHEMAS["opportunities"].names
    commas = "," * (len(columns) - 1)
    lines = [",".join(columns), "short,A", f"long,{commas}", f"right{commas}"]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    warehouse = Warehouse(spark)
    assert collect_sorted_rows(load_export(warehouse, str(tmp_path)), "id") == [
        ("right",)
    ]
    assert warehouse.read(MALFORMED_TABLE).count() == 2

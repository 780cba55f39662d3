"""Tests for the CLI, run in-process with the test Spark session."""

from datetime import date, datetime

import pytest

from funnelmart import RawTables, Warehouse
from funnelmart.catalog import discover_queries
from funnelmart.cli import main
from funnelmart.sources.crm_export import write_export
from tests.support import at, collect_sorted_rows, write_table

HISTORY = [
    {"opportunityid": "O", "stagename": "Interviewing", "createddate": at("01-15")}
]


@pytest.fixture
def command(spark, output_dir):
    """Provide a helper that runs a command on an input directory and returns the warehouse."""

    def run(args, data_dir):
        main([*args.split(), "--input", str(data_dir), "--output", output_dir])
        return Warehouse(spark, output_dir)

    return run


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(discover_queries()) and all(descriptions.values())


def test_refresh_accepts_as_of_and_house_name_options(command, tables):
    snapshot = tables(
        accounts=[{"id": "A", "name": "Northwind"}, {"id": "B", "name": "Ourfirm"}],
        opportunities=[{"id": "house"}, {"id": "client", "accountid": "B"}],
        job_matches=[{"id": 1, "job_id": 1}],
    )
    warehouse = command(
        "refresh --as-of 2024-06-01T02:00+02:00 --house-name Northwind", snapshot
    )
    assert collect_sorted_rows(
        warehouse.read("opportunity_value"), "opportunityid"
    ) == [("client",)]
    assert collect_sorted_rows(warehouse.read("job_dev_pairs"), "bq_created_dt") == [
        (datetime(2024, 6, 1),)
    ]


def test_invalid_input_exits_with_one_line_error(command, tables):
    with pytest.raises(
        SystemExit, match="^funnelmart: table jobs has 1 null or repeated ids"
    ):
        command("refresh", tables(jobs=[{"id": 1}, {"id": 1}]))


def test_backfill_accepts_month_range(command, tables):
    snapshot = tables(opportunity_history=HISTORY)
    warehouse = command("backfill --first-month 2024-02 --last-month 2024-03", snapshot)
    months = collect_sorted_rows(warehouse.read("month_end_stages"), "snapshot_month")
    assert months == [(date(2024, 2, 1),), (date(2024, 3, 1),)]


def test_query_publishes_its_result(command, tables):
    warehouse = command("query stage_paths", tables(opportunity_history=HISTORY))
    assert collect_sorted_rows(warehouse.read("stage_paths")) == [
        ("Interviewing", 1, 1.0, 0.0)
    ]


def test_load_export(spark, command, tables, tmp_path):
    opportunities = RawTables(spark, tables(opportunities=[{"id": "O"}])).opportunities
    write_export(opportunities, str(tmp_path / "export"))
    warehouse = command("load-export", tmp_path / "export")
    assert collect_sorted_rows(warehouse.read("opportunities")) == collect_sorted_rows(
        opportunities
    )


def test_stream_emits_alerts_without_new_files(spark, command, tmp_path, output_dir):
    input_dir = tmp_path / "raw"
    table = "opportunity_history"
    write_table(input_dir / f"{table}.parquet" / "1.parquet", table, HISTORY)
    assert (
        command("stream stalls --as-of 2024-02-01", input_dir)
        .read("stall_alerts")
        .count()
        == 0
    )
    assert (
        command("stream stalls --as-of 2024-03-01", input_dir)
        .read("stall_alerts")
        .count()
        == 1
    )

    main(["compact", "--output", output_dir])
    compacted = Warehouse(spark, output_dir)
    assert len(compacted.folders_in_use()) == len(list(compacted))
    assert compacted.read("stall_alerts").count() == 1


def test_sql_audit_and_compare_read_published_tables(
    spark, command, tables, tmp_path, capsys
):
    curated = command(
        "refresh --database hiring", tables(job_matches=[{"id": 1, "job_id": 77}])
    )
    main(["sql", "SELECT job_id FROM hiring.job_dev_pairs", "--output", curated.root])
    assert "|77 " in capsys.readouterr().out

    findings_dir = str(tmp_path / "findings")
    copy_dir = str(tmp_path / "copy")
    spark.table("hiring.job_dev_pairs").write.parquet(copy_dir)
    main(["audit", "--curated", curated.root, "--output", findings_dir])
    main(
        ["compare", "--old", copy_dir, "--new", curated.root, "--output", findings_dir]
    )
    findings = Warehouse(spark, findings_dir)
    assert collect_sorted_rows(
        findings.read("job_dev_pairs_failures"), "failed_checks"
    ) == [(["no_developer"],)]
    assert (
        collect_sorted_rows(findings.read("version_comparison"), "same") == [(1,)] * 33
    )
    assert Warehouse(spark, curated.root).release == 1

"""Test that an incremental sales merge processes only what changed between snapshots."""

import pytest
from funnelmart.marts.refresh import opportunity_value_mart
from funnelmart.operators.diff import find_changed_keys
from funnelmart.plain_sql import statement
from tests.support import at, get_executed_plan, collect_sorted_rows, write_table


def test_diff_scans_table_only_if_query_or_files_differ(spark, tmp_path):
    write_table(tmp_path / "1.parquet", "jobs", [{"id": 1}])
    original_df, reloaded_df = (spark.read.parquet(str(tmp_path)) for _ in range(2))
    assert "FileScan" not in get_executed_plan(
        find_changed_keys(original_df, reloaded_df, ["id"])
    )
    assert collect_sorted_rows(
        find_changed_keys(original_df, reloaded_df.where("id > 1"), ["id"])
    ) == [(1,)]
    write_table(tmp_path / "2.parquet", "jobs", [{"id": 2}])
    assert collect_sorted_rows(
        find_changed_keys(original_df, spark.read.parquet(str(tmp_path)), ["id"])
    ) == [(2,)]

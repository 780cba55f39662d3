"""Releases, upserts and partitioning of warehouse tables."""

from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelmart import Warehouse
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "key int, x string", values)


def test_changes_become_visible_atomically_on_commit(spark, output_dir, rows):
    writer = Warehouse(spark, output_dir)
    writer.publish("left", rows((1, "old")))
    pre_commit_reader = Warehouse(spark, output_dir)

    writer.replace("left", rows((1, "new")))
    writer.replace("right", rows((2, "new")))
    assert collect_sorted_rows(Warehouse(spark, output_dir).read("left")) == [
        (1, "old")
    ]
    assert "right" not in Warehouse(spark, output_dir)

    writer.commit(progress=7)
    reader = Warehouse(spark, output_dir)
    assert (reader.release, reader.notes) == (2, {"progress": 7})
    assert collect_sorted_rows(reader.read("left")) + collect_sorted_rows(
        reader.read("right")
    ) == [(1, "new"), (2, "new")]
    assert collect_sorted_rows(pre_commit_reader.read("left")) == [(1, "old")]


def test_stale_writer_fails_on_commit_conflict(spark, output_dir, rows):
    slow_writer = Warehouse(spark, output_dir)
    fast_writer = Warehouse(spark, output_dir)
    fast_writer.publish("table", rows((1, "fast")))
    with pytest.raises(FileExistsError):
        slow_writer.publish("table", rows((1, "slow")))
    assert collect_sorted_rows(Warehouse(spark, output_dir).read("table")) == [
        (1, "fast")
    ]


def test_reading_unknown_table_raises_key_error(spark, output_dir):
    with pytest.raises(KeyError, match="no table nothing"):
        Warehouse(spark, output_dir).read("nothing")


@pytest.mark.parametrize("max_patches", [100, 2], ids=["patched", "compacted"])
def test_upsert_replaces_inserts_and_deletes_all_rows_per_key(
    spark, output_dir, rows, monkeypatch, max_patches
):
    monkeypatch.setattr("funnelmart.sources.warehouse.MAX_WRITES", max_patches)
    warehouse = Warehouse(spark, output_dir)
    warehouse.upsert(
        "table", rows((1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a")), ["key"]
    )
    warehouse.upsert(
        "table", rows((1, "c"), (None, "c")), ["key"], rows((1, ""), (2, ""))
    )
    assert collect_sorted_rows(warehouse.read("table")) == [
        (None, "c"),
        (1, "c"),
        (3, "a"),
    ]
    warehouse.upsert(
        "table", rows((2, "d"), (2, "d")), ["key"], withdrawn=rows((None, ""))
    )
    warehouse.upsert("table", rows(), ["key"])
    warehouse.commit()

    reopened = Warehouse(spark, output_dir)
    assert collect_sorted_rows(reopened.read("table")) == [
        (1, "c"),
        (2, "d"),
        (2, "d"),
        (3, "a"),
    ]
    assert len(reopened.folders_in_use()) == (4 if max_patches == 100 else 2)


def test_small_writes_are_compacted_without_full_rewrite(spark, output_dir, rows):
    expected = {key: f"{key**3:x}" for key in range(20_000)}
    warehouse = Warehouse(spark, output_dir)
    for table in ("merged", "appended"):
        warehouse.replace(table, rows(*expected.items()))
    base_folders = set(warehouse.folders_in_use())
    for step in range(30):
        updated_row = (step % 7, f"step {step}")
        deleted_key = step % 11
        warehouse.upsert(
            "merged", rows(updated_row), ["key"], withdrawn=rows((deleted_key, ""))
        )
        warehouse.append("appended", rows(updated_row))
        expected.pop(deleted_key, None)
        expected.update([updated_row])
    assert collect_sorted_rows(warehouse.read("merged")) == collect_sorted_rows(
        expected.items()
    )
    assert warehouse.read("appended").count() == 20_030
    assert (
        base_folders < set(warehouse.folders_in_use())
        and len(warehouse.folders_in_use()) <= 32
    )


def test_table_is_rewritten_when_later_writes_exceed_base_size(
    spark, output_dir, rows, monkeypatch
):
    monkeypatch.setattr("funnelmart.sources.warehouse.MAX_WRITES", 3)
    warehouse = Warehouse(spark, output_dir)
    for key in range(3):
        warehouse.append("table", rows((key, "a")))
    assert len(warehouse.folders_in_use()) == 1 and warehouse.read("table").count() == 3


def test_catalog_names_track_latest_release_after_older_releases_expire(
    spark, output_dir, rows
):
    def read_from_catalog():
        return collect_sorted_rows(spark.sql("SELECT * FROM shop.items"))

    def list_data_folders():
        return {str(path) for path in Path(output_dir).glob("items/_writes/*")}

    Warehouse(spark, output_dir).publish("items", rows((0, "of an earlier run")))
    previous_run_folders = list_data_folders()
    warehouse = Warehouse(spark, output_dir)
    warehouse.serve("shop")
    for _ in range(2):
        warehouse.publish("items", rows((1, "a"), (2, "a"), (None, "a")))
    warehouse.upsert(
        "items", rows((None, "b"), (3, "b")), ["key"], withdrawn=rows((1, ""))
    )
    warehouse.expire(keep=2)
    assert (
        read_from_catalog() == [(None, "a"), (1, "a"), (2, "a")]
        and len(list_data_folders()) == 4
    )

    warehouse.commit()
    warehouse.expire()
    assert read_from_catalog() == [(None, "b"), (2, "a"), (3, "b")]
    assert (
        list_data_folders() == previous_run_folders | set(warehouse.folders_in_use())
        and len(list_data_folders()) == 3
    )
    Warehouse(spark, output_dir).publish("items", rows((4, "by another writer")))
    assert read_from_catalog() == [(4, "by another writer")]


def test_reading_table_by_path_fails_in_spark_pyarrow_and_duckdb(
    spark, output_dir, rows
):
    for _ in range(2):
        Warehouse(spark, output_dir).publish("table", rows((1, "a")))
    path = f"{output_dir}/table"
    for reader in (spark.read, spark.read.schema("key int")):
        with pytest.raises(Exception, match="read-by-name"):
            reader.parquet(path).collect()
    with pytest.raises(pa.ArrowInvalid, match="read-by-name"):
        pq.read_table(path)
    with pytest.raises(duckdb.Error, match="read-by-name"):
        duckdb.connect().sql(f"FROM '{path}/**/*.parquet'").fetchall()


def test_partition_folders_can_be_overwritten_independently(spark, output_dir):
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    july = date(2024, 7, 1)

    def make_monthly_df(*values):
        return make_df(spark, "month date, x string", values)

    warehouse = Warehouse(spark, output_dir)
    assert (
        collect_sorted_rows(warehouse.append("table", make_monthly_df(), "month")) == []
    )
    warehouse.append(
        "table", make_monthly_df((may, "a"), (june, "a"), (july, "a")), "month"
    )
    warehouse.append("table", make_monthly_df((may, "b")), "month")
    warehouse.replace_partitions(
        "table", make_monthly_df((june, "c")), "month", [june, july]
    )
    expected = [(may, "a"), (may, "b"), (june, "c")]
    assert collect_sorted_rows(warehouse.read("table")) == expected

    folders_before = set(warehouse.folders_in_use())
    warehouse.compact("table")
    [unchanged_folder] = folders_before & set(warehouse.folders_in_use())
    assert "month=2024-06-01" in unchanged_folder
    assert collect_sorted_rows(warehouse.read("table")) == expected
    partition_names = sorted(
        Path(folder).parent.name for folder in warehouse.folders_in_use()
    )
    assert partition_names == ["month=2024-05-01", "month=2024-06-01"]

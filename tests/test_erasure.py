"""Tests for erasing inactive developers' data. All names and IDs are synthetic."""

from datetime import datetime

import pytest

from funnelmart import RawTables, Warehouse
from funnelmart.cli import main
from funnelmart.marts import erasure
from funnelmart.marts.refresh import FUNNEL_TABLE, VALUE_TABLE
from funnelmart.plain_sql import statement
from tests.support import assert_equals_sql, at, collect_by_key, collect_sorted_rows

OLD, CUTOFF = at("01-01"), at("06-01")


@pytest.fixture
def snapshot(tables):
    """Create developers 1 (inactive), 2 (active at cutoff), 3 (engaged) and 4 (no timestamp)."""

    def make_opportunity(opportunity_id, developer_id, **overrides):
        link = {
            "matching_system_developer_link__c": f"https://m2.example/dev/{developer_id}"
        }
        pii = dict.fromkeys(erasure.PERSONAL_COLUMNS, "Sam Okoro") | link
        return {
            "id": opportunity_id,
            "createddate": OLD,
            "stagename": "Lost",
            **pii,
            **overrides,
        }

    return tables(
        accounts=[{"id": "A"}],
        job_matches=[
            *(
                {"id": n, "job_id": 1, "developer_id": n, "created_ts": OLD}
                for n in (1, 2, 3)
            ),
            {"id": 4, "job_id": 1, "developer_id": 4},
            {"id": 5, "job_id": 2, "developer_id": 1, "is_deleted": 1},
            {"id": 6, "job_id": 2, "created_ts": OLD},
        ],
        interview_requests=[
            {"id": 1, "developer_id": 1},
            {"id": 2, "created_date": OLD},
        ],
        packet_developers=[{"packet_id": 1, "developer_id": n} for n in (1, 1, 2)],
        job_changes=[
            {"table_id": 5, "time_changed": at("05-31")},
            {"table_id": 2, "time_changed": CUTOFF},
            {
                "table_id": 1,
                "changed_column": "packetStatusName",
                "time_changed": at("12-01"),
            },
            {"table_id": 1, "changed_table": "ms2_job", "time_changed": at("12-01")},
        ],
        opportunities=[
            make_opportunity("O", 1),
            make_opportunity("O", 1, isdeleted=True),
            make_opportunity("running", 3),
        ],
        opportunity_history=[
            {"opportunityid": "running", "stagename": stage, "createddate": OLD}
            for stage in ("Interviewing", "Paying Customer")
        ],
    )


def test_erases_only_inactive_developer_from_all_tables(spark, snapshot, output_dir):
    main(
        [
            "erase",
            "--input",
            snapshot,
            "--output",
            output_dir,
            "--cutoff",
            CUTOFF.isoformat(),
        ]
    )
    warehouse = Warehouse(spark, output_dir)
    raw = RawTables(spark, snapshot)
    assert warehouse.release == 1
    assert collect_sorted_rows(warehouse.read(erasure.REPORT_TABLE)) == [
        (1, at("05-31"), 2, 1, 2, 1, 2)
    ]
    for table in ("job_matches", "interview_requests", "packet_developers"):
        retained_df = raw[table].where("developer_id IS DISTINCT FROM 1")
        assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(
            retained_df
        )
    assert collect_sorted_rows(warehouse.read("job_changes")) == collect_sorted_rows(
        raw.job_changes.where("table_id <> 5")
    )

    expected = collect_by_key(raw.opportunities.where("NOT isdeleted"), "id")
    expected["O"] |= dict.fromkeys(erasure.PERSONAL_COLUMNS)
    assert (
        collect_by_key(warehouse.read("opportunities").where("NOT isdeleted"), "id")
        == expected
    )
    assert collect_sorted_rows(warehouse.read(FUNNEL_TABLE), "developer_id") == [
        (None,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(warehouse.read(VALUE_TABLE), "developer_name") == [
        (None,),
        ("Sam Okoro",),
    ]


def test_incomplete_erasure_is_not_published(spark, snapshot, output_dir, monkeypatch):
    original_erase = erasure.without_developers

    def erase_except_job_changes(raw, developers):
        return original_erase(raw, developers) | {"job_changes": raw.job_changes}

    monkeypatch.setattr(erasure, "without_developers", erase_except_job_changes)
    with pytest.raises(
        erasure.ErasureError, match="job_changes still has a record of developer 1"
    ):
        erasure.erase_inactive_developers(spark, snapshot, output_dir, CUTOFF)
    assert Warehouse(spark, output_dir).release == 0


def test_inactive_developers_match_reference_sql(spark, sample_dir):
    inactive_df = erasure.find_inactive_developers(
        RawTables(spark, sample_dir), datetime(2023, 1, 1)
    )
    assert (
        assert_equals_sql(
            inactive_df, sample_dir, statement("erase_inactive_developers")
        )
        > 100
    )

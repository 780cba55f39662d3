"""Test refreshing, merging and backfilling the warehouse tables."""

import random
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from funnelmart import RawTables, Warehouse
from funnelmart.marts.refresh import (
    FUNNEL_TABLE,
    VALUE_TABLE,
    opportunity_value_mart,
    pair_funnel_mart,
    refresh,
)
from funnelmart.plain_sql import statement
from funnelmart.quality.quarantine import (
    CLEAN_TABLE,
    QUARANTINE_TABLE,
    quarantine_opportunities,
)
from funnelmart.quality.validation import PrimaryKeyError
from funnelmart.rules import AS_OF_ENV_VAR
from tests.support import (
    SETTINGS,
    assert_same_rows,
    at,
    collect_sorted_rows,
)

LATER_SETTINGS = replace(SETTINGS, as_of=datetime(2025, 2, 1))
LOADED_TABLES = ("job_changes", "job_matches", "interview_requests")
LINKS = ("matching_system_job_link__c", "matching_system_developer_link__c")


def get_later_sql(name):
    return statement(name).replace("2025-01-01", "2025-02-01")


def make_history_row(name, stage, day):
    return {"opportunityid": name, "stagename": stage, "createddate": at(day)}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise SimulatedJobFailure


def test_both_marts_default_to_same_current_timestamp(
    spark, tables, output_dir, monkeypatch
):
    monkeypatch.delenv(AS_OF_ENV_VAR)
    stages = (("Interviewing", "01-01"), ("Paying Customer", "02-01"))
    snapshot = tables(
        accounts=[{"id": "A"}],
        opportunities=[{"id": "O", **dict.fromkeys(LINKS, "1")}],
        opportunity_history=[make_history_row("O", *stage) for stage in stages],
    )
    started_at = datetime.now(UTC)
    warehouse = Warehouse(spark, output_dir)
    refresh(RawTables(spark, snapshot), warehouse)
    [(created_at, days)] = collect_sorted_rows(
        warehouse.read(FUNNEL_TABLE), "bq_created_dt", "engagement_days"
    )
    assert started_at <= created_at.replace(tzinfo=UTC) <= datetime.now(UTC)
    assert (
        days
        == (created_at - at("02-01")).days
        == warehouse.read(VALUE_TABLE).first().engagement_days
    )


def test_invalid_primary_keys_fail_refresh_before_writing(spark, tables, tmp_path):
    snapshot = tables(
        jobs=[{"id": 7}, {"id": 7}], accounts=[{"id": None}], staff_users=[{"id": 7}]
    )
    with pytest.raises(
        PrimaryKeyError,
        match="^table accounts has 1 .*; table jobs has 1 .* such as 7$",
    ):
        refresh(
            RawTables(spark, snapshot),
            Warehouse(spark, str(tmp_path / "out")),
            SETTINGS,
        )
    assert not (tmp_path / "out").exists()


def test_union_of_clean_and_quarantined_rows_equals_input(spark, dirty_dir, output_dir):
    for _ in range(2):
        quarantine_opportunities(spark, dirty_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    combined_df = warehouse.read(CLEAN_TABLE).union(
        warehouse.read(QUARANTINE_TABLE).drop("faults")
    )
    assert_same_rows(combined_df, RawTables(spark, dirty_dir).opportunities)

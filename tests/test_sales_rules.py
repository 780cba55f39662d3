"""Sales table business rules, tested against hand-computed cases. All names are fictional."""

from collections import defaultdict
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from funnelmart import Settings
from funnelmart.marts.refresh import opportunity_value_mart
from funnelmart.plans.accounts import active_engagements_at_creation
from funnelmart.plans.scoring import maturity_rule_impact
from funnelmart.rules import GridCell, MaturityRule
from tests.support import at, collect_by_key, collect_sorted_rows, write_tables

SETTINGS = Settings(as_of=at("01-31"))
CHOSEN = "Resource Chosen"
TRIAL = "2 Week Trial Start"
PAYING = "Paying Customer"
COMPLETED_STAGE = "Project Successfully Completed"

CASES = defaultdict(list)
CASES["accounts"] = [
    *({"id": name} for name in ("A", "cohort", "busy", "housed")),
    {"id": "latest", "name": "Latest Inc"},
    {"id": "gold", "customer_category__c": "Gold"},
    {"id": "bronze", "customer_category__c": "Bronze"},
    {"id": "untiered", "region__c": "Mars"},
]
CASES["jobs"] = [
    {"id": 1, "customer_category": "Platinum", "vertical_eng_leader_id": 1},
    {"id": 2, "job_value": 0.0},
]
CASES["staff_users"] = [
    {"id": 1, "full_name": "Ada Lund"},
    {"id": 7, "full_name": "Zoë Park"},
]
CASES["interview_requests"] = [
    {"id": 1, "job_id": 2, "developer_id": 5, "created_date": at("01-08 23:59")}
]


def add_case(case_id, history=(), locations=(), job=None, **columns):
    """Add an opportunity with its (stage, timestamp) history and its locations."""
    job_link = job and f"/job/{job}"
    CASES["opportunities"].append(
        {"id": case_id, "matching_system_job_link__c": job_link, **columns}
    )
    for stage, timestamp in history:
        row = {"opportunityid": case_id, "stagename": stage, "createddate": timestamp}
        CASES["opportunity_history"].append(row)
    for location in locations:
        CASES["opportunity_geo"].append(
            {"opportunityid": case_id, "location": location}
        )


def started(start_date):
    return [(CHOSEN, datetime(2023, 12, 1)), (PAYING, at(start_date))]


add_case("just in time", [(CHOSEN, at("01-16 22:59"))], createddate=at("01-01 23:00"))
add_case("just too late", [(CHOSEN, at("01-16 23:00"))], createddate=at("01-01 23:00"))
add_case(
    "chosen before", [(CHOSEN, datetime(2023, 12, 1))], createddate=at("01-01 23:00")
)
add_case("never chosen", createddate=at("01-01 23:00"), vertical_eng_leader__c="007")
add_case("untimed", [(CHOSEN, None), (CHOSEN, at("01-02"))])
add_case("test account", accountid="latest", vertical_eng_leader__c="unassigned")
add_case("no account", accountid="missing")
add_case("born paying", [(PAYING, at("01-10"))])
for label, closed in {
    "stale close": "01-05",
    "same close": "01-10",
    "late close": "01-20",
}.items():
    add_case(
        label,
        [*started("01-10"), (COMPLETED_STAGE, at("02-01"))],
        stagename=COMPLETED_STAGE,
        project_start_date__c=at("01-01"),
        date_lost__c=at(closed),
    )
add_case("undated loss", [("Lost", at("01-10"))], stagename="Lost")
add_case("revived", [(CHOSEN, at("01-10"))], stagename=CHOSEN, date_lost__c=at("01-05"))
add_case("trial", [(TRIAL, at("01-10 08:00"))], accountid="cohort")
add_case("same day", accountid="cohort", createddate=at("01-10 20:00"))
add_case("next day", accountid="cohort", createddate=at("01-11"))
for start, end in [
    ("01-10", None),
    ("01-01", "01-10"),
    ("01-01", "01-09"),
    ("01-12", "01-05"),
]:
    loss = end and at(end)
    add_case(
        f"{start} to {end}",
        started(start),
        accountid="busy",
        stagename="Lost",
        date_lost__c=loss,
    )
add_case("probe", accountid="busy", createddate=at("01-10"))
add_case("gold first", started("01-01"), accountid="gold")
add_case(
    "gold second", locations=["2.Rest of US"], accountid="gold", createddate=at("01-10")
)
add_case("unknown tier", locations=["1.Bay Area"], accountid="untiered")
add_case("running", [(TRIAL, at("01-01")), (PAYING, at("01-15"))])
add_case(
    "job tier",
    locations=["1.Bay Area"],
    job=1,
    accountid="bronze",
    vertical_eng_leader__c="7",
)
add_case(
    "job value",
    locations=["1.Bay Area"],
    job=2,
    accountid="bronze",
    createddate=at("01-01"),
)
add_case("two places", locations=["4.Others", "5.unlabeled"], accountid="bronze")
add_case("house deal", started("01-01"), accountid="housed", name="For OURFIRM")
add_case("after the house", accountid="housed", createddate=at("01-10"))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("sales"), **CASES)


@pytest.fixture(scope="module")
def sales(spark, folder):
    """Return a function that selects the given columns from an opportunity's rows."""
    rows = (
        opportunity_value_mart(spark, folder, settings=SETTINGS)
        .sort("region_filled")
        .collect()
    )
    return lambda case_id, *columns: [
        tuple(row[column] for column in columns)
        for row in rows
        if row.opportunityid == case_id
    ]


def test_d14_window_is_under_360_hours_with_no_lower_bound(sales):
    case_ids = ("just in time", "just too late", "chosen before", "never chosen")
    assert [sales(case_id, "d14_resource_chosen")[0][0] for case_id in case_ids] == [
        1,
        0,
        1,
        0,
    ]


def test_history_start_date_is_null_if_never_started(sales):
    assert sales("never chosen", "history_start_date", "engagement_days") == [
        (None, None)
    ]


def test_null_timestamp_sorts_first(sales):
    assert sales("untimed", "chosen_date") == [(None,)]


def test_excludes_test_and_missing_accounts(sales):
    assert sales("test account") == sales("no account") == []


def test_initial_paying_stage_does_not_count_as_start(sales):
    flags = ("starts", "trials", "is_signed", "resource_chosen")
    assert sales("born paying", *flags) == [(0, 1, 1, 1)]


def test_entered_close_date_is_used_only_if_after_history_start(sales):
    assert sales("stale close", "start_date", "complete_date") == [
        (at("01-01"), at("02-01"))
    ]
    assert sales("same close", "complete_date") == [(None,)]
    assert sales("late close", "complete_date", "lost_date") == [(at("01-20"), None)]


def test_lost_date_is_null_if_not_entered_or_opportunity_reopened(sales):
    assert sales("undated loss", "lost_date", "is_lost") == [(None, 0)]
    assert sales("revived", "lost_date") == [(None,)]


def test_client_type_is_existing_from_day_after_first_trial(sales):
    assert sales("same day", "client_type") == [("new",)]
    assert sales("next day", "client_type") == [("existing",)]


def test_active_engagement_interval_excludes_start_and_includes_end(spark, folder):
    counts = collect_by_key(
        active_engagements_at_creation(spark, folder), "opportunityid"
    )
    assert counts["probe"]["active_engagements"] == 1


def test_published_maturity_thresholds_preserve_edge_case_behavior(sales):
    assert sales("gold second", "is_established", "value") == [(True, 11.7)]
    assert sales("unknown tier", "is_established", "value", "region") == [
        (False, None, "5.Error")
    ]


def test_open_engagement_days_span_trial_start_to_as_of_time(sales):
    assert sales("running", "engagement_days") == [(30,)]


def test_value_grid_ignores_job_tier_override(sales):
    assert sales("job tier", "client_category", "value") == [("1.Platinum", 11.5)]


def test_zero_job_value_overrides_grid_value(sales):
    assert sales("job value", "value") == [(0.0,)]


def test_first_interview_for_job_considers_all_developers(sales):
    assert sales("job value", "ir_date", "d07_ir") == [(at("01-08 23:59"), 1)]


def test_job_leader_overrides_opportunity_leader(sales):
    assert sales("job tier", "vel") == [("Ada Lund",)]
    assert sales("never chosen", "vel") == [("Zoë Park",)]


def test_outputs_one_row_per_geography_row(sales):
    assert sales("two places", "is_established", "value") == [
        (False, 0.5),
        (None, None),
    ]


def test_excluded_opportunity_still_counts_toward_account_metrics(sales):
    assert sales("house deal") == []
    assert sales("after the house", "is_established", "client_type") == [
        (True, "existing")
    ]


def test_non_integer_leader_id_in_output_row_raises(spark, tables):
    snapshot = tables(
        accounts=[{"id": "A"}],
        opportunities=[{"id": "O", "vertical_eng_leader__c": "x"}],
    )
    with pytest.raises(
        SparkRuntimeException, match="vertical_eng_leader__c is not an integer: x"
    ):
        opportunity_value_mart(spark, snapshot)


def test_maturity_thresholds_and_value_grid_are_configurable(spark, folder):
    proposed_settings = replace(
        SETTINGS,
        maturity_rules=(MaturityRule(5, tiers=("2.Gold",)), *SETTINGS.maturity_rules),
        value_grid={("2.Rest of US", "2.Gold"): GridCell(1, 2)},
    )
    impact_df = maturity_rule_impact(spark, folder, SETTINGS, proposed_settings)
    assert collect_sorted_rows(impact_df) == [
        ("gold second", "2.Rest of US", "2.Gold", True, False, 11.7, 2.0)
    ]

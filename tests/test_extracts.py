"""Tests for every extract against hand-computed results on one small snapshot."""

from datetime import date

import pytest

from funnelmart.catalog import discover_queries
from tests.support import SETTINGS, at, collect_sorted_rows, write_tables

EXTRACTS = {
    name: query
    for name, query in discover_queries().items()
    if ".extracts." in query.__module__
}
T1 = at("01-31 23:30")
T2 = at("02-01")
T3 = at("03-01")
NOW = SETTINGS.as_of


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


SNAPSHOT = {
    "staff_users": rows("id full_name", (5, "Ann")),
    "accounts": rows("id name customer_category__c", ("A", "Acme", "Gold")),
    "jobs": rows(
        "id company customer_category created_date talent_ops_id is_deleted",
        (1, "Acme", "Silver", T1, 5, 0),
        (2, "ACME", None, T2, 6, 0),
        (3, "Ourfirm", None, None, None, 0),
        (4, None, None, T2, None, 1),
    ),
    "job_changes": rows("table_id new_value", (1, " 61"), (1, " 61")),
    "job_matches": rows(
        "id job_id developer_id source confidence created_ts is_deleted",
        (1, 1, 7, "auto", 0.5, T2, 0),
        (2, 1, 7, "self-serve", None, T3, 0),
        (3, 1, 8, "auto", 0.0, None, 0),
        (4, 9, None, "auto", 1.0, T1, None),
    ),
    "interview_requests": rows(
        "id job_id developer_id created_date is_deleted",
        (1, 1, 7, T1, 0),
        (2, 1, None, T2, 0),
        (3, 9, 7, None, 0),
        (4, 1, 8, T1, 1),
    ),
    "legacy_packets": rows("id is_deleted", (1, 0), (2, None)),
    "interactive_packets": rows(
        "id job_id status_id",
        (1, 1, 2),
        (2, None, 5),
        (3, 1, 1),
        (4, 1, 6),
        (5, 1, None),
    ),
    "packet_developers": rows(
        "packet_id packet_kind developer_id customer_feedback customer_feedback_last_updated",
        (1, "interactive", 7, 1, T1),
        (1, "interactive", 7, -1, T2),
        (1, "legacy", 8),
        (2, "legacy", 9),
    ),
    "opportunities": rows(
        "id stagename createddate closedate project_start_date__c customer_bill_rate__c "
        "cost_per_hour__c matching_system_job_link__c matching_system_developer_link__c "
        "workspace_match_id__c vertical_eng_leader__c name__c",
        (
            "O",
            "Paying Customer",
            T2,
            T1,
            T1,
            40.0,
            40.0,
            "j/002?x=3",
            "7",
            "12",
            "05",
            "Dee",
        ),
        ("P", "Lost", T1, None, None, 0.0, 40.0, "1", "7", "1.5"),
    ),
    "opportunity_history": rows(
        "opportunityid stagename createddate",
        ("O", "Paying Customer", T3),
        ("O", "Interviewing", T3),
        ("P", "Lost", None),
    ),
    "opportunity_geo": rows(
        "opportunityid location", ("O", "1.Rest of US"), ("O", "4.Others")
    ),
}

# Maps each extract to the columns to compare (empty for all) and the expected rows.
EXPECTED = {
    "raw_changes": ("new_value", [" 61", " 61"]),
    "live_matches": ("id", [1, 2, 3]),
    "incomplete_matches": ("id", [3]),
    "matches_with_company": (
        "id company",
        [(1, "Acme"), (2, "Acme"), (3, "Acme"), (4, None)],
    ),
    "first_match_per_job": ("", [(1, "auto", T2), (1, "self-serve", T3)]),
    "busy_developers": ("", [(7, 2)]),
    "request_feed": ("event_id ts user_id", [(1, T1, 7), (2, T2, None), (3, None, 7)]),
    "requests_per_day": (
        "",
        [(None, 1), (date(2024, 1, 31), 1), (date(2024, 2, 1), 1)],
    ),
    "requests_per_job": ("", [(1, 1), (2, 0), (3, 0), (4, 0)]),
    "requests_with_job": ("ssir_id job_tier", [(1, "3.Silver"), (2, "3.Silver")]),
    "requests_with_match": ("ssir_id match_id", [(1, 2), (2, None), (3, None)]),
    "request_gaps": ("", [(1, 1, None, None), (2, 1, 1, 0.5)]),
    "matches_against_requests": ("", [(1, 7, 2, 1), (1, 8, 1, 0), (9, 7, 0, 1)]),
    "pair_coverage": ("", [(0, 0, 1, 1), (0, 1, 0, 1), (1, 0, 0, 1), (1, 1, 1, 1)]),
    "first_contacts": ("", [(1, 7, T1), (1, 8, None), (9, 7, None)]),
    "confirmed_contacts": ("", [(1, 7, T1), (1, 8, None), (9, 7, None)]),
    "attribution_links": ("", [(2, 7, 1, T1, 1)]),
    "opportunities_without_notes": ("id", ["O", "P"]),
    "loss_making_opportunities": ("opportunityid", ["O"]),
    "opportunity_titles": ("", [("O", "Acme - Backend engineer - Dee"), ("P", None)]),
    "reported_tiers": (
        "opportunityid client_category",
        [("O", "2.Gold"), ("P", "3.Silver")],
    ),
    "job_link_digits": ("digits", ["002", "1"]),
    "workspace_match_ids": ("", [("O", 12), ("P", None)]),
    "leader_ids": ("", [("O", 5), ("P", None)]),
    "leader_names": ("", [("O", "Ann"), ("P", None)]),
    "planned_sales_cycles": ("", [("O", 0), ("P", None)]),
    "closing_deadlines": ("", [("O", T2), ("P", None)]),
    "earliest_possible_starts": ("", [("O", T2), ("P", None)]),
    "developer_availability": ("", [("O", 7, 1), ("P", 7, 0)]),
    "preferred_locations": ("location", ["4.Others"]),
    "entry_stages": ("", [("O", "Interviewing", T3)]),
    "current_stages": ("", [("O", "Paying Customer", T3)]),
    "observed_stage_moves": (
        "",
        [(None, "Interviewing"), (None, "Lost"), ("Interviewing", "Paying Customer")],
    ),
    "client_jobs": ("job_id", [1, 2]),
    "company_spellings": ("", [(None, 1, 0), ("acme", 2, 2), ("ourfirm", 1, 1)]),
    "jobs_per_month": ("", [(None, 1), (date(2024, 1, 1), 1), (date(2024, 2, 1), 1)]),
    "job_ages": ("", [(1, NOW, 335), (2, NOW, 335), (3, NOW, None)]),
    "job_teams": ("", [(None, None, None, 3), (None, None, "Ann", 1)]),
    "stamped_job_dimension": ("bq_created_dt bq_updated_by", [(NOW, "etl")] * 4),
    "published_job_dimension": (
        "job_id bq_updated_dt",
        [(n, NOW) for n in (1, 2, 3, 4)],
    ),
    "sent_shortlists": ("packet_id", [1, 2]),
    "shortlist_states": (
        "",
        list(enumerate(["sent", "sent without a job", "draft", "withdrawn", None], 1)),
    ),
    "all_shortlists": (
        "packet_id packet_kind job_id",
        [(1, "interactive", 1), (1, "legacy", None), (2, "interactive", None)],
    ),
    "shortlist_members": (
        "packet_id developer_id",
        [(1, 7), (1, 7), (1, 8), (2, None)],
    ),
    "live_legacy_members": ("", [(1, 8)]),
    "feedback_flags": (
        "answered thumbs_up is_approved",
        [(0, 0, None), (0, 0, None), (1, 0, False), (1, 1, True)],
    ),
    "developer_feedback": ("", [(7, 1, T2), (8, 0, None), (9, 0, None)]),
}


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("extracts"), **SNAPSHOT)


@pytest.mark.parametrize("name", EXTRACTS)
def test_extract(spark, snapshot, name):
    columns, expected = EXPECTED[name]
    actual = collect_sorted_rows(EXTRACTS[name](spark, snapshot), *columns.split())
    assert actual == [row if isinstance(row, tuple) else (row,) for row in expected]


def test_match_without_request_sets_first_contact_but_not_confirmed_contact(
    spark, tables
):
    data_dir = tables(job_matches=SNAPSHOT["job_matches"][:1])
    assert collect_sorted_rows(EXTRACTS["first_contacts"](spark, data_dir)) == [
        (1, 7, T2)
    ]
    assert collect_sorted_rows(EXTRACTS["confirmed_contacts"](spark, data_dir)) == [
        (1, 7, None)
    ]

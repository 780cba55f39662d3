"""Test the funnel's business rules against hand-computed cases, each with its own job ID."""

from datetime import datetime, timedelta

import pytest

from funnelmart import Settings
from funnelmart.marts.refresh import pair_funnel_mart
from tests.support import at, write_tables

CHOSEN_AT = at("09-01 12:00")
OTHER_JOB_ID = 99


def match(job, created="01-01", number=None, **overrides):
    row = {
        "id": number or job,
        "job_id": job,
        "developer_id": job,
        "created_ts": at(created),
    }
    return {**row, "source": "manual", **overrides}


def status(job, old, new, time, **overrides):
    row = {"table_id": job, "job_id": job, "old_value": old, "new_value": new}
    return {**row, "time_changed": time and at(time), **overrides}


def make_interview_request(number, job, developer_id, time):
    return {
        "id": number,
        "job_id": job,
        "developer_id": developer_id,
        "created_date": time,
    }


def make_packet_listing(packet_id, developer_id, **overrides):
    return {"packet_id": packet_id, "developer_id": developer_id, **overrides}


def make_opportunity(name, job, **overrides):
    links = {
        "matching_system_job_link__c": f"/job/{job}",
        "matching_system_developer_link__c": f"/developer/{job}",
    }
    return {"id": name, "stagename": "Resource Chosen", **links, **overrides}


def make_history_row(name, stage, time):
    return {"opportunityid": name, "stagename": stage, "createddate": time}


LEGACY_SEND = {"changed_column": "packetStatusName"}
CASES = {
    "accounts": [{"id": "A"}],
    "jobs": [
        {"id": 12},
        {"id": 15, "company": "Northwind"},
        {"id": 16, "company": "northwind"},
        {"id": OTHER_JOB_ID},
    ],
    "job_matches": [
        match(1, source="self-serve"),
        *(match(job) for job in (2, 3, 4, 5, 6, 7, 8, 17, 18)),
        match(8, "01-05", number=80, source="self-serve"),
        match(13, developer_id=None),
        match(13, "01-02", number=130, developer_id=None),
        match(14, is_deleted=1),
        match(14, number=140),
    ],
    "job_changes": [
        status(2, None, "62", "01-02"),
        status(2, "62", "64", "01-03"),
        status(3, None, "64", "01-03"),
        status(4, None, "64", "01-03"),
        status(
            5, "Draft", "Sent", "01-04", changed_table="ms2_job_packet", **LEGACY_SEND
        ),
        status(14, "1", "65", "01-03"),
        status(17, "Draft", "Sent", "01-04", **LEGACY_SEND),
        status(18, "1", "61", "01-03"),
        status(18, "1", "61", None),
    ],
    "legacy_packets": [{"id": 5}, {"id": 17}],
    "interactive_packets": [
        {"id": 6, "job_id": 6, "created_date": at("01-06")},
        {"id": 7, "job_id": 7, "created_date": at("01-06")},
        {"id": 70, "job_id": 7, "created_date": at("01-07")},
        {"id": 12, "job_id": 12, "created_date": at("01-06")},
        {"id": 13, "job_id": 13, "created_date": at("01-06")},
    ],
    "packet_developers": [
        make_packet_listing(5, 5, packet_kind="legacy"),
        make_packet_listing(17, 17, packet_kind="legacy"),
        make_packet_listing(6, 6),
        make_packet_listing(6, 600),
        make_packet_listing(7, 7),
        make_packet_listing(
            70, 7, customer_feedback=1, customer_feedback_last_updated=at("01-08")
        ),
        make_packet_listing(12, 12),
        make_packet_listing(13, None),
    ],
    "interview_requests": [
        make_interview_request(1, OTHER_JOB_ID, 11, CHOSEN_AT),
        make_interview_request(2, OTHER_JOB_ID, 11, CHOSEN_AT - timedelta(seconds=1)),
        make_interview_request(
            3, OTHER_JOB_ID, 11, CHOSEN_AT - timedelta(days=180, hours=23)
        ),
        make_interview_request(4, OTHER_JOB_ID, 11, CHOSEN_AT - timedelta(days=181)),
        make_interview_request(5, 12, 12, at("01-09")),
        make_interview_request(6, 15, 15, at("01-09")),
        make_interview_request(7, 16, 16, at("01-09")),
    ],
    "opportunities": [
        make_opportunity("rejected first", 4),
        make_opportunity("finished", 9, stagename="Project Successfully Completed"),
        make_opportunity("failed", 9, stagename="Lost", date_lost__c=at("02-01")),
        make_opportunity("attributed", 11),
    ],
    "opportunity_history": [
        make_history_row("rejected first", "Resource Chosen", CHOSEN_AT),
        make_history_row("finished", "Project Successfully Completed", at("06-01")),
        make_history_row("attributed", "Resource Chosen", CHOSEN_AT),
    ],
}


@pytest.fixture(scope="module")
def funnel(spark, tmp_path_factory):
    """Return a function that selects the given columns from a job's funnel rows."""
    input_dir = write_tables(tmp_path_factory.mktemp("funnel"), **CASES)
    settings = Settings(
        as_of=datetime(2024, 12, 24), house_name="Northwind", actor="nightly"
    )
    rows = (
        pair_funnel_mart(spark, input_dir, settings=settings)
        .orderBy("ssir_id")
        .collect()
    )
    return lambda job, *columns: [
        tuple(row[c] for c in columns) for row in rows if row.job_id == job
    ]


def test_self_serve_match_is_served_with_null_serve_date_until_interview(funnel):
    columns = ("is_served", "serve_date", "is_si", "is_selfserve_interview")
    assert funnel(1, *columns) == [(1, None, 0, None)]


def test_ignores_changes_from_non_initial_status(funnel):
    assert funnel(2, "si_date", "reject_date") == [(at("01-02"), None)]


def test_rejection_implies_interview(funnel):
    rejected_at = at("01-03")
    assert funnel(3, "si_date", "reject_date", "reject_type") == [
        (rejected_at, rejected_at, "soft")
    ]


def test_resource_chosen_clears_rejection(funnel):
    assert funnel(4, "reject_date", "reject_type", "is_interview_rejection") == [
        (None, None, 0)
    ]


def test_legacy_packet_send_counts_only_for_tracked_tables(funnel):
    assert funnel(5, "packet_id", "serve_type") == [(None, None)]
    assert funnel(17, "packet_id", "serve_type") == [(17, "3.old_packet")]


def test_unlogged_packet_uses_created_date_and_adds_no_pair(funnel):
    assert funnel(6, "developer_id", "serve_date") == [(6, at("01-06"))]


def test_ignores_feedback_on_later_packet(funnel):
    assert funnel(7, "packet_id", "si_date") == [(7, None)]


def test_self_serve_match_takes_precedence_over_earlier_match(funnel):
    assert funnel(8, "mjm_create_ts") == [(at("01-05"),)]


def test_pair_with_two_opportunities_can_be_complete_and_lost(funnel):
    assert funnel(9, "is_complete", "is_lost") == [(1, 1)]


def test_emits_one_row_per_request_within_180_whole_days_before_hire(funnel):
    assert funnel(11, "ssir_id", "si_date", "is_rc_selfserve") == [
        (2, CHOSEN_AT - timedelta(seconds=1), 1),
        (3, CHOSEN_AT - timedelta(days=180, hours=23), 1),
    ]


def test_interview_only_pair_is_not_enriched(funnel):
    assert funnel(12, "is_selfserve_interview", "packet_id") == [(1, None)]


def test_null_developer_matches_deduplicate_to_one_unenriched_row_per_job(funnel):
    assert funnel(13, "developer_id", "mjm_create_ts", "packet_id") == [
        (None, at("01-01"), None)
    ]


def test_deleted_match_can_be_rejected_but_not_interviewed(funnel):
    assert funnel(14, "reject_type", "si_date") == [("hard", None)]


def test_house_name_job_filter_is_configurable_and_case_sensitive(funnel):
    assert funnel(15, "developer_id") == []
    assert funnel(16, "developer_id") == [(16,)]


def test_interview_with_null_timestamp_takes_precedence(funnel):
    assert funnel(18, "si_date", "is_selfserve_interview") == [(None, 0)]


def test_audit_columns_record_run_time_and_actor(funnel):
    assert funnel(1, "bq_created_dt", "bq_updated_by") == [
        (datetime(2024, 12, 24), "nightly")
    ]

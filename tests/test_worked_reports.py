"""Test reports and audits against small datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from funnelmart import Warehouse
from funnelmart.catalog import discover_queries
from funnelmart.quality import versions
from funnelmart.quality.validation import PrimaryKeyError
from funnelmart.sources.schemas import SchemaError
from tests.support import assert_same_rows, at, make_df, collect_sorted_rows

QUERIES = discover_queries()
JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))
GOLD_TIER = "2.Gold"
TALKING = "Interviewing"
CHOSEN = "Resource Chosen"
PAYING = "Paying Customer"
COMPLETED_STAGE = "Project Successfully Completed"


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a query on the given rows, with one Gold account by default."""

    def run_query(name, **rows):
        rows.setdefault("accounts", [{"id": "A", "customer_category__c": "Gold"}])
        return QUERIES[name](spark, tables(**rows)).toArrow()

    return run_query


def make_opportunity(name, job=None, developer=None, **fields):
    links = {
        "matching_system_job_link__c": job,
        "matching_system_developer_link__c": developer,
    }
    return {
        "id": name,
        **{k: str(v) for k, v in links.items() if v is not None},
        **fields,
    }


def path(name, *steps):
    """Build opportunity history rows from alternating stage names and timestamps."""
    return [
        {"opportunityid": name, "stagename": stage, "createddate": time and at(time)}
        for stage, time in zip(steps[::2], steps[1::2])
    ]


def engagements(*spans):
    """Build started opportunities and their history from (start, end or None, fields) tuples."""
    opportunities, history = [], []
    for index, (start, end, fields) in enumerate(spans):
        defaults = {"stagename": "Lost", "date_lost__c": end and at(end)}
        opportunities.append(make_opportunity(str(index), **defaults | fields))
        history += path(str(index), TALKING, None, PAYING, start)
    return {"opportunities": opportunities, "opportunity_history": history}


def match(number, job, developer, **fields):
    return {"id": number, "job_id": job, "developer_id": developer, **fields}


def request(number, job, developer, time):
    return match(number, job, developer, created_date=at(time))


def logged(row_id, new, time, old=None, **fields):
    values = {"old_value": old, "new_value": new}
    return {"table_id": row_id, **values, "time_changed": time and at(time), **fields}


def make_packet_listing(packet_id, developer, feedback=None, **fields):
    response = {
        "customer_feedback": feedback,
        "customer_feedback_last_updated": at("03-01"),
    }
    return {"packet_id": packet_id, "developer_id": developer, **response, **fields}


def test_value_cube_counts_multi_location_opportunity_once_in_rollup(run):
    rows = engagements(("02-01", None, {}))
    rows["opportunities"].append(make_opportunity("unplaced"))
    geo = [
        {"opportunityid": "0", "location": location}
        for location in ("1.Bay Area", "4.Others")
    ]
    cube = collect_sorted_rows(run("value_cube", **rows, opportunity_geo=geo))
    assert len(cube) == 8 * 3 + 8
    assert [(row[0], row[3], *row[5:]) for row in cube if row[0] in (13, 15)] == [
        (13, None, 1, 0, 1, 0, 0),
        (13, "1.Bay Area", 1, 1, 1, 22.2, 22.2),
        (13, "4.Others", 1, 1, 1, 1.6, 1.6),
        (15, None, 2, 1, 1, 22.2, 22.2),
    ]


def test_leaderboard_groups_by_name_and_ranks_ties_equally(run):
    names = ["Ann", "Ann", "Bo", "Cy", None]
    spans = [("03-31 23:59", None, {"job": job}) for job in range(1, 5)]
    leaderboard = run(
        "staff_leaderboard",
        **engagements(
            ("01-01", "02-01", {"job": 0}), *spans, ("04-01", None, {"job": 2})
        ),
        jobs=[
            {"id": n, "opportunity_owner_id": n, "job_value": n or None}
            for n in range(5)
        ],
        staff_users=[{"id": n, "full_name": name} for n, name in enumerate(names)],
    )
    assert collect_sorted_rows(leaderboard) == [
        ("ae", JANUARY, "Ann", 1, 2, 1, 1),
        ("ae", JANUARY, "Bo", 2, 1, 0, 2),
        ("ae", JANUARY, "Cy", 2, 1, 0, 3),
        ("ae", APRIL, "Bo", 1, 1, 0, 2),
    ]


def test_loss_reasons_ignore_case_and_break_ties_by_name(run):
    reasons = [" Price", "PRICE", "", None, "timing", "fit"]
    opportunities = [
        make_opportunity(str(n), stagename="Lost", opp_lost_reason__c=r)
        for n, r in enumerate(reasons)
    ]
    both_reasons = {"opp_lost_reason__c": "timing", "aborted_reason__c": "price"}
    opportunities += [
        make_opportunity("aborted", stagename="Project Aborted", **both_reasons),
        make_opportunity("open", **both_reasons),
    ]
    expected = [
        (1, "price", 3, 3 / 7),
        (2, "not given", 2, 2 / 7),
        (3, "fit", 1, 1 / 7),
    ]
    top_reasons = run("top_loss_reasons", opportunities=opportunities)
    assert collect_sorted_rows(top_reasons) == [
        (GOLD_TIER, None, *row) for row in expected
    ]


def test_rolling_rates_fill_missing_dates_and_use_28_day_window(run):
    created_dates = {
        "quick": "01-01",
        "slow": "01-01",
        "late": "01-30",
        "undated": None,
    }
    opportunities = [
        make_opportunity(name, createddate=time and at(time))
        for name, time in created_dates.items()
    ]
    history = path("quick", CHOSEN, "01-08 23:59") + path("slow", CHOSEN, "01-09")
    daily_rates = collect_sorted_rows(
        run(
            "rolling_conversion_rates",
            opportunities=opportunities,
            opportunity_history=history,
        )
    )
    assert len(daily_rates) == 30 and daily_rates[0] == (
        GOLD_TIER,
        JANUARY,
        2,
        2,
        0.5,
        1,
    )
    assert [row[2:] for row in daily_rates[-3:]] == [
        (0, 2, 0.5, 1),
        (0, 0, None, None),
        (1, 1, 0, 0),
    ]


def test_forecast_weights_open_value_by_stage_probability(run):
    stages = {
        "won": PAYING,
        "lost": "Lost",
        "open": TALKING,
        "odd": "Typo",
        "blank": None,
    }
    forecast = run(
        "open_value_forecast",
        opportunities=[
            make_opportunity(name, 1, stagename=stage) for name, stage in stages.items()
        ]
        + [
            make_opportunity("unscored", stagename=TALKING, closedate=at("02-29 23:59"))
        ],
        opportunity_history=path("won", TALKING, "01-01", PAYING, "01-02")
        + path("lost", TALKING, "01-01", "Lost", "01-01"),
        jobs=[{"id": 1, "job_value": 10.0}],
    )
    assert collect_sorted_rows(forecast) == [
        (GOLD_TIER, None, 2, 20, 0.5, 5),
        (GOLD_TIER, FEBRUARY, 1, 0, 0.5, 0),
    ]


def test_backtest_uses_only_history_strictly_before_each_cutoff(run):
    history = {
        "won": (TALKING, "05-01", PAYING, "06-30"),
        "lost": (TALKING, "05-01", "Lost", "07-01", PAYING, "08-01"),
        "open": (TALKING, "07-01"),
        "house": (TALKING, "05-01"),
    }
    opportunities = [make_opportunity(name) for name in ("won", "lost", "open")] + [
        {"id": "house", "name": "Ourfirm"}
    ]
    history_rows = [
        row for name, steps in history.items() for row in path(name, *steps)
    ]
    backtest = run(
        "backtest_start_forecast",
        opportunities=opportunities,
        opportunity_history=history_rows,
    )
    assert collect_sorted_rows(backtest) == [
        (date(2024, 7, 1), GOLD_TIER, TALKING, 1, 1, 0, 1, 0),
        (date(2024, 10, 1), GOLD_TIER, TALKING, 1, 0, 0, 0.5, None),
    ]


def test_stage_paths_skip_repeats_and_nulls_and_break_ties_by_name(run):
    history = path(
        "x", "b", "01-01", "a", "01-01", "b", "01-03", None, "01-09", "c", None
    )
    history += path("y", "a", "01-01", "b", "01-02") + path("z", "a", "01-01")
    expected = [("a", 1, 1 / 3, 0), ("a > b", 2, 2 / 3, 1.5)]
    assert (
        collect_sorted_rows(run("stage_paths", opportunity_history=history)) == expected
    )


@pytest.fixture
def hiring():
    """Return source rows in which job 1 hires developers 7 and 8 at the same time.

    Developer 7 has earlier interview requests for jobs 2 and 3.
    """
    job_fields = {"created_date": at("01-01 12:00"), "job_value": 2.0}
    return {
        "jobs": [{"id": job_id, **job_fields} for job_id in range(1, 5)],
        "job_matches": [match(1, 1, 9), match(2, 1, 6), match(3, 1, None)],
        "job_changes": [logged(1, "65", "02-20", job_id=1)],
        "interview_requests": [
            request(n, job, 7, "01-31") for n, job in enumerate((2, 2, 3))
        ],
        "opportunities": [
            make_opportunity("seven", 1, 7),
            make_opportunity("eight", 1, 8),
            make_opportunity("unlinked"),
        ],
        "opportunity_history": path("seven", CHOSEN, "02-10", PAYING, "03-01")
        + path("eight", CHOSEN, "02-10"),
    }


def test_cohorts_count_hire_with_multiple_requests_once(run, hiring):
    assert collect_sorted_rows(run("funnel_conversion_by_cohort", **hiring)) == [
        (None, "all", 5, 5, 1, 2, 1, 1, 0, 1, 0.4, 0.5),
        (JANUARY, "1.self-serve", 3, 3, 0, 1, 1, 1, 0, 1, 1 / 3, 1),
        (JANUARY, "all", 3, 3, 0, 1, 1, 1, 0, 1, 1 / 3, 1),
        (FEBRUARY, "all", 2, 2, 1, 1, 0, 0, 0, 1, 0.5, 0),
        (FEBRUARY, "none", 2, 2, 1, 1, 0, 0, 0, 1, 0.5, 0),
    ]


def test_job_fill_summary_breaks_ties_by_lowest_developer_id(run, hiring):
    unfilled = (None,) * 4
    assert collect_sorted_rows(run("job_fill_summary", **hiring)) == [
        (1, 4, 3, 3, 2, at("02-10"), 7, 39, 2),
        (2, 1, 1, 1, 0, *unfilled),
        (3, 1, 1, 1, 0, *unfilled),
        (4, 0, 0, 0, 0, *unfilled),
    ]


def test_attribution_orders_simultaneous_requests_by_id(run, hiring):
    credit = run("attribution_credit", **hiring)
    assert collect_sorted_rows(credit) == [(2, 1, 1, 0, 2 / 3), (3, 1, 0, 1, 1 / 3)]


def test_developer_track_record_aggregates_across_jobs(run, hiring):
    assert collect_sorted_rows(run("developer_track_record", **hiring)) == [
        (6, 1, 0, 0, 0, 0, 0, 0, 0, 0, None),
        (7, 3, 3, 3, 0, 1, 0, 1, 0, 0, at("01-31")),
        (8, 1, 1, 1, 0, 1, 0, 0, 0, 0, at("02-10")),
        (9, 1, 1, 1, 1, 0, 0, 0, 0, 0, at("02-20")),
    ]


def test_reconciliation_counts_duplicates_and_matches_first_interview_date(run, hiring):
    assert collect_sorted_rows(run("refresh_marts", **hiring)) == [
        (None, 0, 1, None, None, None),
        (1, 7, 2, at("01-31"), at("01-31"), 4),
        (2, 1, 0, at("01-31"), None, None),
        (3, 1, 0, at("01-31"), None, None),
    ]


def test_audit_counts_rows_and_entities_and_includes_passing_checks(run, hiring):
    hiring["opportunities"][0]["project_start_date__c"] = datetime(2025, 6, 1)
    hiring["opportunity_history"] += path("unlinked", CHOSEN, "02-01")
    hiring["interview_requests"].append(request(9, 1, 8, "02-11"))
    assert collect_sorted_rows(run("audit_curated_tables", **hiring)) == [
        ("complete_and_lost", "job_dev_pairs", 9, 0, 0),
        ("hire_outside_funnel", "opportunity_value", 3, 1, 1),
        ("negative_duration", "opportunity_value", 3, 1, 1),
        ("no_developer", "job_dev_pairs", 9, 1, 1),
        ("no_value", "opportunity_value", 3, 1, 1),
        ("repeated_opportunity", "opportunity_value", 3, 0, 0),
        ("repeated_pair", "job_dev_pairs", 9, 3, 1),
        ("served_without_date", "job_dev_pairs", 9, 0, 0),
        ("steps_out_of_order", "job_dev_pairs", 9, 1, 1),
    ]


def test_feedback_rates_deduplicate_packet_listings(run):
    packets = [
        (1, 1, 2, "03-31 23:59"),
        (2, 1, 5, "01-01"),
        (3, 9, 2, "04-01"),
        (4, 1, 6, "01-01"),
    ]
    rates = run(
        "packet_feedback_rates",
        jobs=[{"id": 1, "talent_ops_id": 5}],
        interactive_packets=[
            {
                "id": packet_id,
                "job_id": job,
                "status_id": status,
                "created_date": at(time),
            }
            for packet_id, job, status, time in packets
        ],
        packet_developers=[
            make_packet_listing(1, *row)
            for row in [(1, 1), (1, 0), (2, -1), (3,), (None, 1)]
        ]
        + [
            make_packet_listing(2, 1, 1, packet_kind="legacy"),
            make_packet_listing(4, 1, 1),
        ],
    )
    expected = [
        (None, APRIL, 1, 0, 0, 0, None, None),
        (5, JANUARY, 2, 3, 2, 1, 2 / 3, 0.5),
    ]
    assert collect_sorted_rows(rates) == expected


def test_equal_scores_share_a_decile(run):
    scores = [1.0, 0.5, 0.5, 0.0, None, 1.5]
    deciles = run(
        "match_confidence_deciles",
        job_matches=[
            match(n, 1, n, confidence=score) for n, score in enumerate(scores)
        ],
        job_changes=[
            logged(0, "61", None),
            logged(0, "62", None),
            logged(1, "64", None, old="61"),
        ],
    )
    assert collect_sorted_rows(deciles) == [
        (1, 1, 1, 1, 1, 1, 0.5),
        (3, 2, 1, 0.5, 0.5, 0.5, 1),
        (8, 1, 0, 0, 0, 0, 1),
    ]


def test_uplift_puts_max_confidence_in_top_bucket_and_counts_unpaired_matches_separately(
    run,
):
    source_scores = [("self-serve", 1.0), ("auto", 0.9), ("auto", 0.95)]
    source_scores += [("self-serve", None), ("auto", 0.1)]
    uplift = run(
        "self_serve_uplift",
        job_matches=[
            match(n, 1, n, source=s, confidence=c)
            for n, (s, c) in enumerate(source_scores)
        ],
        job_changes=[logged(match_id, "61", "01-01") for match_id in (0, 1, 4)],
    )
    assert collect_sorted_rows(uplift)[1] == (
        "5.Unknown",
        "interview",
        1,
        1,
        1,
        0.5,
        0.5,
    )


def test_busiest_jobs_require_at_least_one_in_500_monthly_changes(run):
    counts = {(1, "01-01"): 997, (2, "01-31 23:59"): 2, (3, "01-01"): 1}
    counts |= {(None, "01-01"): 9, (3, None): 9}
    changes = [
        logged(1, "x", time, job_id=job)
        for (job, time), n in counts.items()
        for _ in range(n)
    ]
    expected = [(JANUARY, 1, 997, 1000), (JANUARY, 2, 2, 1000)]
    assert (
        collect_sorted_rows(run("approx_busiest_jobs", job_changes=changes)) == expected
    )


def test_rate_breaches_use_limit_as_of_opportunity_creation(run):
    offers = {
        "before": (1, "01-31", 60.0),
        "at the change": (1, "02-01", 60.0),
        "at the limit": (1, "03-01", 70.0),
        "after": (1, "03-01", 71.0),
        "unchanged": (2, "03-01", 100.0),
        "unpriced": (2, "03-01", None),
    }
    change_fields = {"changed_table": "ms2_job", "changed_column": "maxAcceptableRate"}
    breaches = run(
        "rate_limit_breaches",
        jobs=[{"id": job_id, "max_acceptable_rate": 99.0} for job_id in (1, 2)],
        job_changes=[logged(1, "70", "02-01", old="50", **change_fields)],
        opportunities=[
            make_opportunity(
                name, job, createddate=at(time), customer_bill_rate__c=rate
            )
            for name, (job, time, rate) in offers.items()
        ],
    )
    expected = [("after", 1, 71, 70), ("before", 1, 60, 50), ("unchanged", 2, 100, 99)]
    assert collect_sorted_rows(breaches) == expected


def test_lifecycle_anomalies_returns_one_row_per_opportunity_and_anomaly(run):
    rows = engagements(
        ("02-01", "01-31", {"createddate": at("02-02")}),
        ("02-01", None, {"createddate": at("02-01"), "stagename": PAYING}),
    )
    rows["opportunities"] += [
        make_opportunity("bare", stagename="Lost"),
        make_opportunity("done", stagename=COMPLETED_STAGE),
    ]
    assert collect_sorted_rows(run("lifecycle_anomalies", **rows)) == [
        ("0", "ends_before_start", "Lost", PAYING),
        ("0", "stage_mismatch", "Lost", PAYING),
        ("0", "starts_before_creation", "Lost", PAYING),
        ("bare", "lost_without_date", "Lost", None),
        ("bare", "no_history", "Lost", None),
        ("done", "completed_without_date", COMPLETED_STAGE, None),
        ("done", "no_history", COMPLETED_STAGE, None),
    ]


def test_change_log_breaks_ignore_duplicates_and_distinguish_null_from_empty(run):
    changes = [logged(1, "2", "01-01", old="1", job_id=job) for job in (1, 2, 3)]
    changes += [logged(1, None, "01-02", old="2"), logged(1, "9", None, old="8")]
    changes += [logged(1, "3", "01-03", old="")] * 2
    breaks = collect_sorted_rows(run("change_log_breaks", job_changes=changes))
    assert [row[3:] for row in breaks] == [(at("01-03"), "", "3", None, at("01-02"))]


def test_hidden_rejections_exclude_pairs_with_tracked_rejection(run):
    untracked_rejections = [(1, "64", "02-01")] * 2 + [
        (1, "65", None),
        (2, "64", None),
        (3, "64", None),
    ]
    result = run(
        "hidden_rejections",
        job_matches=[match(1, 1, 7, is_deleted=1), match(2, 1, 8), match(3, 1, None)],
        job_changes=[logged(*row, old="61", job_id=5) for row in untracked_rejections]
        + [logged(2, "65", None, old="1", job_id=5)],
    )
    assert collect_sorted_rows(result) == [(5, 7, 2, at("02-01"), True)]


@pytest.fixture
def shortlisted():
    """Return source rows that link developers to job 1 in different ways.

    Developer 1 has a match, 2 an opportunity, 3 only an interview request, 4 a deleted match,
    and 5 no records.
    """
    return {
        "jobs": [{"id": 1}],
        "job_matches": [match(1, 1, 1), match(4, 1, 4, is_deleted=1)],
        "opportunities": [make_opportunity("hire", 1, 2)],
        "interview_requests": [request(1, 1, 3, "01-01")],
    }


def test_hidden_packet_sends_require_active_match_or_opportunity(run, shortlisted):
    change_fields = {
        "changed_table": "ms2_job_packet",
        "changed_column": "packetStatusName",
        "job_id": 1,
    }
    result = run(
        "hidden_packet_sends",
        **shortlisted,
        legacy_packets=[{"id": 8}],
        job_changes=[
            logged(8, "Sent", time, **change_fields) for time in ("02-02", "02-01")
        ],
        packet_developers=[
            make_packet_listing(8, n, packet_kind="legacy")
            for n in (1, 2, 3, 4, 5, None)
        ],
    )
    assert collect_sorted_rows(result) == [
        (1, 1, 8, at("02-01")),
        (1, 2, 8, at("02-01")),
    ]


def test_hidden_approvals_include_only_pairs_in_funnel(run, shortlisted):
    result = run(
        "hidden_approvals",
        **shortlisted,
        interactive_packets=[
            {"id": n, "job_id": 1, "created_date": at("02-01")} for n in (8, 9)
        ],
        packet_developers=[make_packet_listing(8, n, int(n == 2)) for n in range(1, 6)]
        + [make_packet_listing(9, n, 1) for n in range(1, 6)],
    )
    assert collect_sorted_rows(result) == [(1, 1, 8, 9, at("03-01"))]


def test_misread_links_flag_hostname_digits_and_confirm_corrections_against_matches(
    run,
):
    # These URLs are synthetic.
    opportunities = [
        make_opportunity(
            "confirmed", "https://app2.example/jobs/7", "https://app.example/devs/9"
        ),
        make_opportunity("no id", "https://app2.example/jobs/"),
        make_opportunity("fine", "https://app.example/jobs/7", 9),
    ]
    result = run(
        "misread_links", opportunities=opportunities, job_matches=[match(1, 7, 9)]
    )
    expected = [("confirmed", 2, 9, 7, 9, True), ("no id", 2, None, None, None, False)]
    assert collect_sorted_rows(result) == expected


def test_validation_counts_duplicates_nulls_and_orphans(run):
    account_ids = ["A", "a", "a", None]
    listings = [
        make_packet_listing(1, 1, packet_kind=kind)
        for kind in ("legacy", "interactive", "other")
    ]
    report = run(
        "validate_raw_tables",
        opportunities=[
            make_opportunity("O", accountid=account_id) for account_id in account_ids
        ],
        opportunity_history=path("O", TALKING, "01-01"),
        legacy_packets=[{"id": 1, "is_deleted": 1}],
        packet_developers=listings,
    )
    assert report.num_rows == 11 and [
        row for row in collect_sorted_rows(report) if row[1]
    ] == [
        ("opportunities.accountid", 4, 1, 1, 2, 1),
        ("opportunity_history.opportunityid", 1, 0, 0, 0, 0),
        ("packet_developers.packet_id", 3, 0, 0, 2, 1),
    ]


def test_quarantine_lists_all_failed_checks_in_order(run):
    dates = dict.fromkeys(
        ("createddate", "project_start_date__c", "date_lost__c"), at("02-01")
    )
    opportunities = [
        make_opportunity("clean", 1, 2, vertical_eng_leader__c="9" * 18, **dates),
        make_opportunity("blank", "none", "9" * 19, accountid=None, isdeleted=None),
        make_opportunity(
            "wrong",
            2,
            vertical_eng_leader__c="7\n",
            **{**dates, "date_lost__c": at("01-31")},
        ),
    ]
    quarantined = run(
        "quarantine_opportunities", opportunities=opportunities, jobs=[{"id": 1}]
    )
    assert dict(collect_sorted_rows(quarantined, "id", "faults")) == {
        "blank": "no_created_date,no_deleted_flag,unknown_account,bad_job_link,bad_developer_link",
        "wrong": "unknown_job,bad_leader,ends_before_start",
    }


def test_compare_versions_uses_exact_equality_and_writes_all_differences(
    spark, output_dir
):
    def make_version_df(*rows):
        return make_df(spark, "key int, name string, score double, stamp int", rows)

    nan = float("nan")
    warehouse = Warehouse(spark, output_dir)
    old_df = make_version_df(
        (None, "a", nan, 1), (1, None, 1.0, 1), (2, None, None, 1), (3, "gone", None, 1)
    )
    new_df = make_version_df(
        (None, "A", nan, 2), (1, "b", None, 2), (2, None, None, 2), (4, "new", None, 2)
    )
    report = versions.compare_versions(
        old_df, new_df, ["key"], warehouse, ignored=["stamp"]
    )
    assert collect_sorted_rows(report) == [
        ("name", 1, 1, 0, 1, 1, 1),
        ("score", 2, 0, 1, 0, 1, 1),
    ]
    assert collect_sorted_rows(warehouse.read(versions.VALUES_TABLE)) == [
        (None, "name", "changed", "a", "A"),
        (1, "name", "filled", None, "b"),
        (1, "score", "cleared", "1.0", None),
    ]
    expected_unmatched = [("new", 4, "new", None, 2), ("old", 3, "gone", None, 1)]
    assert_same_rows(warehouse.read(versions.UNMATCHED_TABLE), expected_unmatched)
    with pytest.raises(SchemaError, match="columns score"):
        versions.compare_versions(old_df, new_df.drop("score"), ["key"], warehouse)
    with pytest.raises(PrimaryKeyError, match="3 rows of the new version repeat a key"):
        versions.compare_versions(old_df, new_df.union(old_df), ["key"], warehouse)

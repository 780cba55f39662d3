"""Test generating an opportunity's candidate jobs from blocking keys."""

import random

import pytest

from funnelmart import RawTables
from funnelmart.models.job_links import find_candidate_jobs
from tests.support import assert_same_rows, at, get_executed_plan, make_df

OPPORTUNITIES_SCHEMA = "opportunityid string, account string, dev_id long, opportunity_created_date timestamp_ntz"
COMPANIES = ["acme ltd", "acme inc", "other", None]


@pytest.mark.parametrize(
    "split_trails", [False, True], ids=["whole trails", "split trails"]
)
def test_finds_nearest_earlier_and_later_job_per_blocking_key(
    spark, tables, request, split_trails
):
    if split_trails:
        request.getfixturevalue("hot_keys")
    choice = random.Random(0).choice
    times = [None, *(at(f"01-0{day}") for day in range(1, 8))]
    jobs = {job_id: (choice(COMPANIES), choice(times)) for job_id in range(12)}
    matches = [
        (choice(list(jobs)), choice([1, 2, 3, None]), choice(times)) for _ in range(40)
    ]
    opportunities = [
        (str(n), choice(COMPANIES), choice([1, 2, 4, None]), choice(times))
        for n in range(30)
    ]
    snapshot = tables(
        jobs=[
            {"id": job_id, "company": c, "created_date": t}
            for job_id, (c, t) in jobs.items()
        ],
        job_matches=[
            {"job_id": j, "developer_id": d, "created_ts": t} for j, d, t in matches
        ],
    )

    def get_blocking_keys(company, developer_id):
        stem = company and company.split()[0]
        return [(developer_id, stem), (developer_id,), (company,), (company,), (stem,)]

    events = [
        (j, t, kind, get_blocking_keys(jobs[j][0], d)[kind])
        for j, d, t in matches
        for kind in (0, 1, 2)
    ]
    events += [
        (j, t, kind, get_blocking_keys(c, None)[kind])
        for j, (c, t) in jobs.items()
        for kind in (3, 4)
    ]
    expected = {}
    for opportunity_id, account, developer_id, created_at in opportunities:
        for kind, blocking_key in enumerate(get_blocking_keys(account, developer_id)):
            matched = [
                (j, t)
                for j, t, *join_key in events
                if join_key == [kind, blocking_key] and t and created_at
            ]
            for direction, sign in enumerate((1, -1)):
                distances = [
                    (sign * (created_at - t).days, -j)
                    for j, t in matched
                    if None not in blocking_key
                ]
                if nearest := min(
                    (distance for distance in distances if distance[0] >= 0),
                    default=None,
                ):
                    expected.setdefault((opportunity_id, -nearest[1]), [None] * 10)[
                        2 * kind + direction
                    ] = nearest[0]

    candidates_df = find_candidate_jobs(
        make_df(spark, OPPORTUNITIES_SCHEMA, opportunities), RawTables(spark, snapshot)
    )
    assert len(expected) > 30
    assert_same_rows(candidates_df, [(*key, *days) for key, days in expected.items()])


def test_all_blocking_keys_and_directions_share_one_shuffle(
    spark, dirty_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    opportunities_df = make_df(
        spark, OPPORTUNITIES_SCHEMA, [("O", "Acme", 1, at("06-01"))]
    )
    plan = get_executed_plan(
        find_candidate_jobs(opportunities_df, RawTables(spark, dirty_dir))
    )
    # The second shuffle aggregates the candidates for each opportunity.
    assert plan.count("Exchange") == 2 and "Join" not in plan

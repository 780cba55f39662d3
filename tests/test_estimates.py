"""Tests that approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from funnelmart import Warehouse
from funnelmart.reports import estimates
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "dirty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_monthly_cumulative_and_range_reach_are_within_tolerance(
    spark, data_dir, output_dir
):
    sql = """
        SELECT source, date_trunc('month', created_ts)::DATE, developer_id FROM job_matches
        WHERE is_deleted = 0 AND developer_id IS NOT NULL AND created_ts IS NOT NULL"""
    developer_ids = defaultdict(list)
    for source, month, developer_id in collect_sorted_rows(run_sql(data_dir, sql)):
        developer_ids[source, month].append(developer_id)

    def count_distinct_developers(source, start, end):
        groups = (
            developer_ids[key]
            for key in developer_ids
            if key[0] == source and start <= key[1] <= end
        )
        return len(set().union(*groups))

    result = collect_sorted_rows(
        estimates.approx_developer_reach(spark, data_dir, output_dir)
    )
    assert [row[:2] for row in result] == collect_sorted_rows(developer_ids)
    for source, month, match_count, reach, cumulative_reach in result:
        assert match_count == len(developer_ids[source, month])
        assert reach == about(count_distinct_developers(source, month, month))
        assert cumulative_reach == about(
            count_distinct_developers(source, date.min, month)
        )

    sketches = Warehouse(spark, output_dir).read(estimates.SKETCH_TABLE)
    month_range = date(2023, 10, 1), date(2024, 4, 1)
    for source, _, reach in collect_sorted_rows(
        estimates.estimate_reach(sketches, *month_range)
    ):
        assert reach == about(count_distinct_developers(source, *month_range))


def test_wait_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT new_value, (epoch_us(min(time_changed)) - epoch_us(created_ts)) / 3.6e9 AS hours
        FROM job_changes JOIN job_matches m ON m.id = table_id
        WHERE changed_table = 'ms2_job_match' AND changed_column = 'jobMatchStatusId'
          AND is_deleted = 0 AND new_value IS NOT NULL
        GROUP BY new_value, table_id, created_ts HAVING hours IS NOT NULL"""
    waits = defaultdict(list)
    for status, hours in sorted(collect_sorted_rows(run_sql(data_dir, sql))):
        waits[status].append(hours)

    result = collect_sorted_rows(
        estimates.approx_status_wait_percentiles(spark, data_dir)
    )
    assert [row[0] for row in result] == sorted(waits)
    for status, match_count, *percentiles in result:
        assert match_count == len(waits[status])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in waits[status]
            assert bisect_left(waits[status], value) / match_count <= quantile + 0.005
            assert bisect_right(waits[status], value) / match_count >= quantile - 0.005

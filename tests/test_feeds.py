"""Tests for daily volume alerts on raw feeds."""

from datetime import date, timedelta

from funnelmart.plain_sql import statement
from funnelmart.quality.feeds import monitor_raw_feeds, build_volume_report
from tests.support import assert_equals_sql, make_df, collect_sorted_rows

FIRST_DATE = date(2024, 2, 5)


def test_compares_daily_volume_to_same_weekday_median(spark):
    # Seven baseline weeks with low-volume Sundays and one outlier Monday, then the week under test.
    counts = [900, *([20] * 5 + [9, 20]) * 7][:49] + [10, 9, 40, 41, 0, 0, 0]
    rows = [
        ("jobs", FIRST_DATE + timedelta(n), count)
        for n, count in enumerate(counts)
        if count
    ]
    volumes = make_df(spark, "feed string, day date, row_count long", rows)
    report = collect_sorted_rows(
        build_volume_report(volumes, today=FIRST_DATE + timedelta(56))
    )
    assert [row[2] for row in report] == counts
    assert {row[4:] for row in report[:49]} == {(None, None)}
    assert [row[3:] for row in report[49:]] == [
        (0, 20, "ok"),
        (0, 20, "low"),
        (0, 20, "ok"),
        (0, 20, "high"),
        (1, 20, "silent"),
        (2, 20, "silent"),
        (3, 9, None),
    ]


def test_volume_report_matches_reference_sql(spark, sample_dir):
    report = monitor_raw_feeds(spark, sample_dir)
    assert_equals_sql(report, sample_dir, statement("monitor_raw_feeds"))
    assert {("ok",), ("low",), ("high",)} <= set(collect_sorted_rows(report, "alert"))

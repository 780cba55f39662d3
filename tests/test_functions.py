"""Tests for column expressions, focusing on inputs where Spark's built-ins behave differently."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col

from funnelmart.functions import logic, text, times
from tests.support import at, make_df


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_strict_least_and_greatest_propagate_nulls(spark):
    rows = [(1, 2), (1, None), (None, 2)]
    assert evaluate(spark, "a int, b int", rows, logic.least_strict("a", "b")) == [
        1,
        None,
        None,
    ]
    assert evaluate(spark, "a int, b int", rows, logic.greatest_strict("a", "b")) == [
        2,
        None,
        None,
    ]


def test_flag_treats_null_as_false(spark):
    assert evaluate(
        spark, "a int", [(1,), (2,), (None,)], logic.flag(col("a") == 1)
    ) == [1, 0, 0]


def test_recode_matches_exactly(spark):
    label = logic.recode("tier", {"Gold": "2.Gold"}, "other")
    rows = [("Gold",), ("gold",), ("Gold ",), (None,)]
    assert evaluate(spark, "tier string", rows, label) == [
        "2.Gold",
        "other",
        "other",
        "other",
    ]


def test_is_finite(spark):
    rows = [(0.0,), (float("nan"),), (float("-inf"),), (None,)]
    assert evaluate(spark, "x double", rows, logic.is_finite("x")) == [
        True,
        False,
        False,
        False,
    ]


def test_extract_link_id_uses_first_ascii_digit_sequence(spark):
    expected = {
        "/job/0077?tab=3": 77,
        "https://m2.example/job/77": 2,
        "/job/-5": 5,
        "٣/job/4": 4,
        f"/job/{2**63 - 1}": 2**63 - 1,
        f"/job/{2**63}/7": None,
        "/job/x": None,
        "": None,
        None: None,
    }
    links = [(link,) for link in expected]
    assert evaluate(spark, "link string", links, text.extract_link_id("link")) == list(
        expected.values()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("junk", ["x", "", "12.5"])
def test_parse_int_strict_rejects_non_integers(spark, configure, ansi, junk):
    configure("spark.sql.ansi.enabled", ansi)
    parsed = text.parse_int_strict("typed", "the leader")
    assert evaluate(spark, "typed string", [("007",), (None,)], parsed) == [7, None]
    with pytest.raises(SparkRuntimeException, match="the leader is not an integer"):
        evaluate(spark, "typed string", [(junk,)], parsed)


def test_normalize_name_strips_only_spaces(spark):
    rows = [("  Émile ",), ("\tAcme",), ("  ",), (None,)]
    normalized = evaluate(spark, "name string", rows, text.normalize_name("name"))
    assert normalized == ["émile", "\tacme", None, None]


def test_concat_ws_strict_propagates_nulls(spark):
    joined = text.concat_ws_strict(" - ", "a", "b")
    assert evaluate(spark, "a string, b string", [("x", ""), ("x", None)], joined) == [
        "x - ",
        None,
    ]


def test_whole_days_counts_24_hour_periods_truncated_toward_zero(spark):
    cases = {
        (at("01-01 23:00"), at("01-02 01:00")): 0,
        (at("01-01 23:00"), at("01-02 23:00")): 1,
        (at("01-03 12:00"), at("01-01 13:00")): -1,
        # 02:30 on this date falls in the session time zone's DST gap.
        (at("03-10 02:30"), at("03-11 02:30")): 1,
        (None, at("01-01")): None,
    }
    days = evaluate(
        spark, "a timestamp_ntz, b timestamp_ntz", cases, times.whole_days("a", "b")
    )
    assert days == list(cases.values())


def test_converts_timestamps_and_aware_datetimes_to_utc(spark):
    aware_dt = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    converted = array(times.timestamp_ntz_lit(aware_dt), times.to_utc_ntz("zoned"))
    assert evaluate(spark, "zoned timestamp", [(aware_dt,)], converted) == [
        [at("03-10 02:30")] * 2
    ]


def test_weekdays_between_matches_brute_force_count(spark):
    start_dates = [date(1969, 12, 25) + timedelta(days=n) for n in range(15)]
    ranges = [
        (start, start + timedelta(days=n)) for start in start_dates for n in range(16)
    ]
    expected = [
        sum(
            (start + timedelta(days=n)).weekday() < 5
            for n in range((end - start).days + 1)
        )
        for start, end in ranges
    ]
    assert (
        evaluate(spark, "a date, b date", ranges, times.weekdays_between("a", "b"))
        == expected
    )


def test_month_numbers_agree_between_python_and_spark(spark):
    days = [date(1969, 12, 31), date(1970, 1, 1), date(2024, 2, 29)]
    numbers = evaluate(
        spark, "day date", [(day,) for day in days], times.month_number("day")
    )
    assert numbers == [times.month_number_of(day) for day in days]
    assert [times.first_day_of_month(n) for n in numbers] == [
        day.replace(day=1) for day in days
    ]


def test_last_full_month_advances_at_month_boundary():
    assert times.last_full_month(datetime(2025, 1, 1)) == date(2024, 12, 1)
    assert times.last_full_month(datetime(2024, 12, 31, 23, tzinfo=UTC)) == date(
        2024, 11, 1
    )

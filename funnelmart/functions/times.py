"""Date and time arithmetic on ``timestamp_ntz`` columns in UTC.

``timestamp_diff``, ``date_trunc`` and Python datetime literals all depend on the session time
zone and give incorrect results around DST transitions. The functions here avoid them.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    datediff,
    floor,
    least,
    lit,
    month,
    pmod,
    to_date,
    trunc,
    unix_micros,
    year,
)

from funnelmart.functions.logic import ColumnOrName, as_column, flag

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_REFERENCE_MONDAY = date(1970, 1, 5)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return time_bucket(ts, MICROSECOND)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_ntz_lit(_EPOCH) + lit(MICROSECOND) * as_column(micros)


def to_utc_ntz(ts: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    return from_micros(unix_micros(ts))


def last_day_before(dt: datetime) -> date:
    """Return the latest UTC date that starts strictly before ``dt``."""
    return (to_naive_utc(dt) - MICROSECOND).date()


def whole_periods(start: ColumnOrName, end: ColumnOrName, period: timedelta) -> Column:
    """Return the signed number of periods between two timestamps, truncated toward zero."""
    return call_function("div", as_column(end) - as_column(start), lit(period))


def whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count whole 24-hour periods between two timestamps, rather than calendar days."""
    return whole_periods(start, end, DAY)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the signed duration between two timestamps as a fractional number of ``unit``."""
    return whole_periods(start, end, MICROSECOND) / (unit / MICROSECOND)


def converted_within(start: ColumnOrName, event: ColumnOrName, days: int) -> Column:
    """Return 1 if ``event`` is before ``start`` or at most ``days`` whole days after it, else 0."""
    return flag(whole_days(start, event) <= days)


def time_bucket(ts: ColumnOrName, width: timedelta = HOUR) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``; non-decreasing over time."""
    return whole_periods(timestamp_ntz_lit(_EPOCH), ts, width)


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the calendar month as a date."""
    return trunc(to_date(ts), "month")


def quarter_start(ts: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter as a date."""
    return trunc(to_date(ts), "quarter")


def month_number(ts: ColumnOrName) -> Column:
    """Return the number of calendar months since January 1970, for integer month arithmetic."""
    day = to_date(ts)
    return (year(day) - _EPOCH.year) * 12 + month(day) - 1


def month_number_of(day: date) -> int:
    """Return the ``month_number`` of a Python date."""
    return (day.year - _EPOCH.year) * 12 + day.month - 1


def first_day_of_month(month_index: int) -> date:
    """Convert a ``month_number`` to the first day of that month, as a Python date."""
    years, months = divmod(month_index, 12)
    return date(_EPOCH.year + years, months + 1, 1)


def last_full_month(as_of: datetime) -> date:
    """Return the first day of the latest month that has ended by ``as_of``."""
    return first_day_of_month(month_number_of(to_naive_utc(as_of)) - 1)


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a ``month_number`` column to the first day of that month."""
    return add_months(lit(_EPOCH.date()), as_column(month_index))


def weekdays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays (Monday to Friday) from ``start`` to ``end``, inclusive."""

    def count_weekdays_before(day: ColumnOrName) -> Column:
        offset = datediff(day, lit(_REFERENCE_MONDAY))
        return floor(offset / 7) * 5 + least(pmod(offset, lit(7)), lit(5))

    return count_weekdays_before(date_add(end, 1)) - count_weekdays_before(start)

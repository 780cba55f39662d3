"""Flags, value mappings and ratios with explicit null handling."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return whether all of ``cols`` are non-null."""
    return reduce(and_, map(isnotnull, cols))


def holds(condition: Column) -> Column:
    """Return ``condition`` as a non-nullable boolean, treating null as false."""
    return condition.eqNullSafe(True)


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return holds(condition).cast("long")


def least_strict(*cols: ColumnOrName) -> Column:
    """Return the smallest value, or null if any is null. Spark's ``least`` skips nulls."""
    return when(all_not_null(*cols), least(*cols))


def greatest_strict(*cols: ColumnOrName) -> Column:
    """Return the largest value, or null if any is null. Spark's ``greatest`` skips nulls."""
    return when(all_not_null(*cols), greatest(*cols))


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs, falling back to ``default``."""
    expr = None
    for condition, result in cases:
        expr = when(condition, result) if expr is None else expr.when(condition, result)
    return lit(default) if expr is None else expr.otherwise(default)


def recode(
    value: ColumnOrName, labels: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map ``value`` to its label, using ``default`` for null and unmapped values."""
    column = as_column(value)
    return case_when(((column == key, label) for key, label in labels.items()), default)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null for an empty or all-null group."""
    return coalesce(F.sum(value), lit(0))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether ``value`` is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return holds(F.abs(value) < float("inf"))

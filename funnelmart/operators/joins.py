"""Skew-tolerant joins and time range joins."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from funnelmart.functions.times import time_bucket

_NUM_SALT_BUCKETS = 1024


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a table already grouped by ``keys``, preserving skew join optimization.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides of the join come
    directly from a shuffle. A plain join to a grouped table reuses the aggregation's partitioning,
    which sends all rows of the key to one task. Joining on an expression of the key instead of the
    bare column forces a shuffle on both sides. A table that is small at runtime is broadcast.
    """

    def keys_equal(left: Column, right: Column) -> Column:
        if nulls_match:
            return left.eqNullSafe(right)
        # Plain equality, written so the optimizer doesn't simplify it to the bare columns.
        return greatest(left, left) == greatest(right, right)

    prefix, existing_cols = "_lookup_", [
        name.lower() for name in rows.columns + table.columns
    ]
    while any(name.startswith(prefix) for name in existing_cols):
        prefix = f"_{prefix}"
    aliases = {key: prefix + key for key in keys}
    conditions = [keys_equal(col(key), col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match a row of ``keys`` on all its columns, treating nulls as equal."""
    return lookup(rows, keys, keys.columns, "left_semi", nulls_match=True)


def null_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match no row of ``keys`` on all its columns, treating nulls as equal."""
    return lookup(rows, keys, keys.columns, "left_anti", nulls_match=True)


def padded(children: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return ``children`` plus a null-filled row for each key in ``parent_keys`` with no child.

    An inner join to the result is equivalent to a one-to-many left join, but lets AQE split a
    parent key with very many children, which it can't do in a left join.
    """
    keys = parent_keys.columns
    unmatched_keys = (
        union_by_name(parent_keys, children.select(*keys, lit(True).alias("_found")))
        .groupBy(*keys)
        .agg(F.max("_found").alias("_found"))
        .where(isnull("_found"))
    )
    return union_by_name(children, unmatched_keys.select(*keys))


def salted_left_join(
    rows: DataFrame, children: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``rows`` to ``children``, salting the join key to spread hot keys across tasks.

    Children are assigned to salt buckets by hashing the ID column ``spread_by``, and each row is
    replicated once per bucket that contains a match. Unlike ``padded``, this reads ``rows`` only
    once, and ``children`` twice.
    """
    salted = children.withColumn(
        "_share", pmod(xxhash64(spread_by), lit(_NUM_SALT_BUCKETS))
    )
    salts = salted.groupBy(*keys).agg(collect_set("_share").alias("_share"))
    replicated = lookup(rows, salts, keys).withColumn("_share", explode_outer("_share"))
    return replicated.join(salted, [*keys, "_share"], "left").drop("_share")


def band_join(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    earlier_time: str,
    later_time: str,
    span: timedelta,
) -> DataFrame:
    """Join on ``keys`` where ``later_time`` is 0 to ``span`` after ``earlier_time``, inclusive.

    A time bucket of width ``span`` is added to the join key, so each row is compared with only two
    buckets rather than its key's entire history.
    """
    start = col(earlier_time)
    end = col(earlier_time) + lit(span)
    buckets = explode(sequence(time_bucket(start, span), time_bucket(end, span)))
    return (
        earlier.withColumn("_stretch", buckets)
        .join(
            later.withColumn("_stretch", time_bucket(later_time, span)),
            [*keys, "_stretch"],
        )
        .where(col(later_time).between(start, end))
        .drop("_stretch")
    )

"""Exact quantiles of very large groups.

Spark's built-in exact percentile holds all of a group's values in one task's memory. This module
first builds a histogram to locate the bin containing each target rank, then sorts only that bin.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    exists,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from funnelmart.operators.joins import lookup

# Each bin is about 0.2% wider than the last, so values up to a million need about 7,000 bins.
_BINS_PER_LOG_UNIT = 512

# Maps the number of values in a group to the 1-based rank of the target value.
RankFunction = Callable[[Column], Column]


def percentile_rank(percent: int) -> RankFunction:
    """Return a rank function for the given percentile, using the nearest-rank method."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def upper_middle_rank(size: Column) -> Column:
    """Return the rank of the median, using the upper median when ``size`` is even."""
    return call_function("div", size, lit(2)) + 1


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return the value at each named rank, with one row per group that has a non-null value.

    ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    bin_id = floor(signum(value_col) * log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT)
    binned_df = df.where(isnotnull(value_col)).select(
        *keys, value_col, bin_id.alias("_band")
    )

    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("count").over(group_window.orderBy("_band")) - col("count")
    size = F.sum("count").over(group_window)
    target_bins_df = (
        binned_df.groupBy(*keys, "_band")
        .count()
        .withColumns(
            {name: rank_fn(size) - preceding_count for name, rank_fn in ranks.items()}
        )
        .where(exists(array(*ranks), lambda rank: rank.between(1, col("count"))))
        .drop("count")
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )

    def get_value_at_rank(rank_col: str) -> Column:
        return F.min(
            when(col(rank_col).between(1, col("_reached")), col(value_col))
        ).alias(rank_col)

    return (
        lookup(binned_df, target_bins_df, [*keys, "_band"], "inner", nulls_match=True)
        .groupBy(*keys, "_band", *ranks, value_col)
        .count()
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(*map(get_value_at_rank, ranks))
    )

"""Deduplicate to one row per key.

Each task deduplicates locally before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from funnelmart.functions.logic import ColumnOrName
from funnelmart.operators.joins import union_by_name


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Column names in ``order_by`` sort ascending, nulls first.

    Null keys form their own group. The result is deterministic if ``order_by`` leaves no ties.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, treating null as the smallest value."""
    return first_per_key(df, keys, [desc(name) for name in order_by])


def min_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row per key, ordered by the non-key columns from left to right."""
    return first_per_key(df, keys, [name for name in df.columns if name not in keys])


def packed(df: DataFrame, keys: Sequence[str], struct_col: str) -> DataFrame:
    """Keep the key columns and pack all other columns into a struct named ``struct_col``."""
    value_cols = (column for column in df.columns if column not in keys)
    return df.select(*keys, struct(*value_cols).alias(struct_col))


def min_structs_per_key(keys: Sequence[str], *sources: DataFrame) -> DataFrame:
    """Return one row per key found in any ``packed`` source, with the minimum of each struct.

    Structs are ordered as in ``min_row_per_key``, and are null where their source lacks the key.
    This replaces one window per source and a chain of full outer joins with a single shuffle.
    """
    combined = union_by_name(*sources)
    struct_cols = (name for name in combined.columns if name not in keys)
    return combined.groupBy(*keys).agg(
        *(F.min(name).alias(name) for name in struct_cols)
    )

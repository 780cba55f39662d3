"""Detect changes between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from funnelmart.operators.joins import union_by_name

# Hashes are summed in three chunks of this size, so the sums fit in 64 bits for trillions of rows.
_HASH_CHUNK_BITS = 22


def _hash(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    return xxhash64(*columns, *map(isnull, columns))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash, cast to decimal so it can be summed without overflow."""
    return _hash(columns).cast("decimal(28)")


def find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose row values or row counts differ, treating nulls as equal.

    Compares per-key sums of 64-bit row hashes to avoid shuffling full rows. If both versions are
    the same query over the same files, neither is read.
    """
    same_query = old_df.columns == new_df.columns and old_df.sameSemantics(new_df)
    if same_query and set(old_df.inputFiles()) == set(new_df.inputFiles()):
        return new_df.select(*keys).limit(0)
    hash_col = _hash(new_df.columns).alias("_hash")
    signed_hashes = union_by_name(
        old_df.select(*keys, hash_col, lit(-1).alias("_sign")),
        new_df.select(*keys, hash_col, lit(1).alias("_sign")),
    )

    def checksum_diff(shift: int) -> Column:
        chunk = shiftrightunsigned("_hash", shift).bitwiseAND(2**_HASH_CHUNK_BITS - 1)
        return F.abs(F.sum(col("_sign") * chunk))

    max_diff = greatest(*map(checksum_diff, range(0, 64, _HASH_CHUNK_BITS))).alias(
        "_balance"
    )
    return (
        signed_hashes.groupBy(*keys)
        .agg(max_diff)
        .where(col("_balance") != 0)
        .select(*keys)
    )

"""Data skipping for id lookups in a large table sorted by id.

Parquet stores min/max statistics for each page, and Spark skips pages that cannot match a filter.
To use this, the ids are converted to a predicate over a bounded number of ranges covering them all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, expr, lit, shiftright

from funnelmart.sources.scratch import create_scratch_folder

_PAGE_ROWS = 128
_SHIFTS = range(0, 64, 4)


def materialize_sorted(df: DataFrame, key: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in small pages sorted by ``key``, and read it back.

    ``path`` must not already exist, and defaults to a scratch directory.
    """
    path = path or f"{create_scratch_folder(df.sparkSession, 'sorted')}/rows"
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def covering_ranges(ids_df: DataFrame, max_ranges: int = 512) -> list[tuple[int, int]]:
    """Return inclusive ranges covering all ids, limited to approximately ``max_ranges``.

    Ids are bucketed by the smallest power of 16 that meets the limit. ``ids_df`` must have a single
    integer column and is scanned twice.
    """
    ids_df = ids_df.toDF("id").select(col("id").cast("long")).dropna()
    counts = ids_df.agg(
        *(approx_count_distinct(shiftright("id", bits)) for bits in _SHIFTS)
    ).first()
    shift = next(
        (bits for bits, count in zip(_SHIFTS, counts) if count <= max_ranges),
        _SHIFTS[-1],
    )
    ranges = []
    for (bucket,) in sorted(
        ids_df.select(shiftright("id", shift)).distinct().collect()
    ):
        start = bucket << shift
        end = start + (1 << shift) - 1
        ranges.append(
            (ranges.pop()[0] if ranges and ranges[-1][1] == start - 1 else start, end)
        )
    return ranges


def in_ranges(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Return a binary search predicate that checks whether ``key`` is in the sorted ranges."""

    def build_predicate(subset: Sequence[tuple[int, int]]) -> str:
        bounds_sql = f"`{key}` >= {subset[0][0]}L AND `{key}` <= {subset[-1][1]}L"
        mid = len(subset) // 2
        return (
            f"({bounds_sql} AND ({build_predicate(subset[:mid])} OR {build_predicate(subset[mid:])}))"
            if mid
            else f"({bounds_sql})"
        )

    return expr(build_predicate(ranges)) if ranges else lit(False)

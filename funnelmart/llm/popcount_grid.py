"""Hamming-distance similarity join on 64-bit fingerprints, using per-segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on their fingerprints' Hamming distance, and a range join has no false negatives.

A single grid over all coordinates would require probing thousands of neighbouring cells. Instead,
the coordinates are partitioned into groups. Points within distance d differ in at most d groups, so
they share a cell in at least one of the grids that exclude d groups. Candidate pairs within a cell
are filtered by Manhattan distance, then verified by exact Hamming distance.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from funnelmart.operators.joins import lookup
from funnelmart.sources.scratch import materialize

# Grid resolution is chosen so that each point has about this many false candidates in its cell.
_FALSE_CANDIDATES_PER_CELL = 4


def popcount_embedding(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its unary-encoded popcount.

    In this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """

    def encode_segment(shift: int) -> Column:
        segment = shiftrightunsigned(fingerprint, shift).bitwiseAND(
            (1 << segment_bits) - 1
        )
        unary = call_function("shiftleft", lit(1).cast("long"), bit_count(segment)) - 1
        return shiftleft(unary, shift)

    return sum(map(encode_segment, range(0, 64, segment_bits)))


def grid_masks(num_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one signed bitmask per grid, selecting the embedding bits that form the cell key.

    Larger inputs get more and finer grids. This affects performance only, never the matches found.
    """
    num_segments = 64 // segment_bits
    if max_distance >= num_segments:
        return [0]
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits
    for num_groups in range(min(max_distance + 3, num_segments), num_segments + 1):
        if (
            num_points
            * collision_prob ** (num_segments * (1 - max_distance / num_groups))
            <= _FALSE_CANDIDATES_PER_CELL
        ):
            break
    masks = [
        sum(
            1 << bit
            for bit in range(64)
            if bit // segment_bits % num_groups not in excluded
        )
        for excluded in combinations(range(num_groups), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(cells_df: DataFrame, cell_limit: int) -> DataFrame:
    """Map each ``cell`` to one ``tile``, or to several if it exceeds ``cell_limit`` rows.

    A skewed cell is hashed into buckets, with one tile per pair of buckets. All of its points can
    still be compared, but no task processes more than two buckets at a time.
    """
    skewed_df = cells_df.groupBy("cell").count().where(col("count") > cell_limit)
    required_buckets = ceil(2 * col("count") / cell_limit)
    bucket_counts_df = materialize(
        skewed_df.select("cell", required_buckets.alias("shares"))
    )
    num_buckets = coalesce("shares", lit(2))
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    other_bucket = col("other")
    other_buckets = array_remove(sequence(lit(0), num_buckets - 1), bucket)
    replicated_df = lookup(cells_df, bucket_counts_df, ["cell"]).withColumn(
        "other", explode(other_buckets)
    )
    tile = xxhash64("cell", least(bucket, other_bucket), greatest(bucket, other_bucket))
    return replicated_df.select(tile.alias("tile"), "point", "fingerprint")


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each row pair in place. ``roots`` maps rows to their set's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left, right = left[disjoint], right[disjoint]
        root_pairs = np.stack((roots[left], roots[right]))
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots[:] = ancestors


def _sweep_join(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Range-join the points within complete tiles, each sorted by coordinate sum.

    Each point scans forward until the difference in sums alone exceeds ``max_distance``. Returns at
    most one edge per point, to the root of its connected component within the tile.
    """
    tile, point, fingerprint = np.ascontiguousarray(rows).view(np.uint64)
    coord_sum = np.bitwise_count(point).astype(np.int16)
    roots = np.arange(len(tile))
    left = np.arange(len(tile))
    for offset in range(1, len(tile)):
        left = left[left + offset < len(tile)]
        right = left + offset
        left = left[
            (tile[left] == tile[right])
            & (coord_sum[right] - coord_sum[left] <= max_distance)
        ]
        if not len(left):
            break
        candidates = left[
            np.bitwise_count(point[left] ^ point[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprint[candidates] ^ fingerprint[candidates + offset])
            <= max_distance
        ]
        _union_sets(roots, matches, matches + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.record_batch({"a": rows[2, non_roots], "b": rows[2, roots[non_roots]]})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile (the first column) so that no tile spans two batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack((pending, [column.to_numpy() for column in batch.columns]))
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    cell_limit: int = 4096,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of the similarity graph.

    Two fingerprints are adjacent if their Hamming distance is at most ``max_distance``.
    ``fingerprints_df`` must be materialized, with distinct values in a ``fingerprint`` column. A
    tile never emits more edges than it has points, however many pairs match. Shorter segments are
    more selective: two unrelated fingerprints fall within Manhattan distance 3 about once in a
    thousand with 8-bit segments, and once in billions with 2-bit segments.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("a segment has 2, 4, 8 or 16 bits")
    masks = lit(grid_masks(fingerprints_df.count(), max_distance, segment_bits)).cast(
        "array<long>"
    )
    point = popcount_embedding(col("fingerprint"), segment_bits).alias("point")
    grid_points_df = fingerprints_df.select("fingerprint", point).withColumn(
        "mask", explode(masks)
    )
    cell = xxhash64("mask", col("point").bitwiseAND(col("mask")))
    tiles_df = _assign_tiles(
        grid_points_df.select(cell.alias("cell"), "point", "fingerprint"), cell_limit
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_sweep_join(rows, max_distance) for rows in _rebatch_by_tile(batches))

    sorted_df = tiles_df.repartition("tile").sortWithinPartitions(
        "tile", bit_count("point")
    )
    return sorted_df.mapInArrow(find_partition_edges, "a long, b long")

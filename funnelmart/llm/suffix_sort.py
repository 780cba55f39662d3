"""Hash-based suffix sorting with logarithmic-time comparisons, regardless of common prefix length.

Polynomial prefix sums give the hash of any substring in constant time (Karp and Rabin, 1987). A
binary search over these hashes finds the longest common prefix of two suffixes, and the next byte
determines their order. Suffixes are first bucketed by their leading bytes, then all buckets are
sorted together in a vectorized merge sort.

Hashes can collide, so the result is verified against the raw bytes. If verification fails, the sort
is retried with a different base.
"""

import random
from collections.abc import Iterable, Iterator

import numpy as np

from funnelmart.llm.arrays import lengths_to_parent_indices, concat_ranges

_LEADING_BYTES = 8
_VERIFIED_BYTES = 1 << 20


class LongestCommonExtensions:
    """Longest common extension queries on ``data``, up to ``depth`` bytes, using hashes mod 2**64."""

    def __init__(self, data: np.ndarray, depth: int, base: int):
        self._data, self._depth = data, depth
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers * data, out=self._sums[1:])

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of each pair's longest common extension."""
        # Scale each hash by the other suffix's power to avoid dividing by its own.
        sums, left_scale, right_scale = (
            self._sums,
            self._powers[right],
            self._powers[left],
        )

        def compute_hash_diff(length: np.ndarray | int) -> np.ndarray:
            return sums[left + length] * left_scale - sums[right + length] * right_scale

        lengths, expected_diff = np.full(len(left), self._depth), compute_hash_diff(0)
        mismatched = np.flatnonzero(compute_hash_diff(self._depth) != expected_diff)
        left, right, left_scale, right_scale, expected_diff = (
            values[mismatched]
            for values in (left, right, left_scale, right_scale, expected_diff)
        )
        prefix_lengths = np.zeros(len(mismatched), np.int64)
        search_size = self._depth
        while search_size > 1:
            half = search_size // 2
            prefix_lengths += half * (
                compute_hash_diff(prefix_lengths + half) == expected_diff
            )
            search_size -= half
        lengths[mismatched] = prefix_lengths
        return lengths

    def less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts strictly before the corresponding right suffix."""
        compare_offsets = np.minimum(self.common(left, right), self._depth - 1)
        return self._data[left + compare_offsets] < self._data[right + compare_offsets]


def _merge_runs(
    order: np.ndarray,
    starts: np.ndarray,
    width: int,
    ends: np.ndarray,
    extensions: LongestCommonExtensions,
) -> None:
    """Merge, in place, each run of ``width`` suffixes at ``starts`` with the next run, up to ``ends``.

    Each suffix in a right run is inserted into the left run by binary search, after any equal ones.
    """
    counts = ends - starts - width
    right_suffixes = order[concat_ranges(starts + width, counts)]
    positions = np.repeat(starts, counts)
    search_size = width + 1
    while search_size > 1:
        half = search_size // 2
        positions += half * ~extensions.less(
            right_suffixes, order[positions + half - 1]
        )
        search_size -= half
    # Positions decrease only on hash collisions. Keep them monotonic so no two suffixes share a slot.
    positions = np.maximum.accumulate(positions) + concat_ranges(0, counts)
    slots = concat_ranges(starts, ends - starts)
    is_free = np.ones(len(order), bool)
    is_free[positions] = False
    order[slots[is_free[slots]]] = order[(starts[:, None] + np.arange(width)).ravel()]
    order[positions] = right_suffixes


def _mergesort(
    order: np.ndarray, bounds: np.ndarray, extensions: LongestCommonExtensions
) -> np.ndarray:
    """Return ``order`` with each bucket between ``bounds`` sorted by a stable bottom-up merge sort."""
    order = order.copy()
    starts = bounds[:-1]
    sizes = np.diff(bounds)
    width = 1
    while (is_unsorted := sizes > width).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        merge_counts = (sizes + width - 1) // (2 * width)
        bucket_indices = lengths_to_parent_indices(merge_counts)
        merge_starts = starts[bucket_indices] + 2 * width * concat_ranges(
            0, merge_counts
        )
        merge_ends = np.minimum(
            merge_starts + 2 * width, (starts + sizes)[bucket_indices]
        )
        # Runs of duplicates are already in order, so one comparison is enough to skip the merge.
        needs_merge = extensions.less(
            order[merge_starts + width], order[merge_starts + width - 1]
        )
        if needs_merge.any():
            _merge_runs(
                order,
                merge_starts[needs_merge],
                width,
                merge_ends[needs_merge],
                extensions,
            )
        width *= 2
    return order


def _prefix_view(data: np.ndarray, length: int) -> np.ndarray:
    """Return a zero-copy view of the first ``length`` bytes of each suffix that is long enough."""
    return np.ndarray(max(len(data) - length + 1, 0), f"S{length}", data, strides=(1,))


def _is_correctly_sorted(
    data: np.ndarray, depth: int, order: np.ndarray, is_duplicate: np.ndarray
) -> bool:
    """Check bytewise that each suffix equals its predecessor if flagged, and is greater otherwise."""
    prefixes = _prefix_view(data, depth)
    batch_size = _VERIFIED_BYTES // depth + 1
    for i in range(1, len(order), batch_size):
        batch = prefixes[order[i - 1 : i + batch_size]]
        if not np.where(
            is_duplicate[i : i + batch_size],
            batch[1:] == batch[:-1],
            batch[1:] > batch[:-1],
        ).all():
            return False
    return True


def _random_bases() -> Iterator[int]:
    rng = random.Random(0)
    return (rng.getrandbits(64) | 1 for _ in range(3))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the sorted offsets and a mask of the suffixes that equal their predecessor. Each suffix
    must have at least ``depth`` bytes. The hash ``bases`` are tried in order. Some long strings
    collide under every base, in which case the sort falls back to comparing raw bytes.
    """
    if not len(starts):
        return starts, np.zeros(0, bool)
    leading_bytes = _prefix_view(data, min(depth, _LEADING_BYTES))[starts]
    bucket_keys = (
        leading_bytes.astype(f"S{_LEADING_BYTES}").view(">u8").astype(np.uint64)
    )
    bucket_order = np.argsort(bucket_keys, kind="stable")
    bounds = np.concatenate(
        ([0], np.flatnonzero(np.diff(bucket_keys[bucket_order])) + 1, [len(starts)])
    )
    for base in _random_bases() if bases is None else bases:
        extensions = LongestCommonExtensions(data, depth, base)
        order = _mergesort(starts[bucket_order], bounds, extensions)
        is_duplicate = np.append(
            False, extensions.common(order[1:], order[:-1]) == depth
        )
        if _is_correctly_sorted(data, depth, order, is_duplicate):
            return order, is_duplicate
    prefixes = _prefix_view(data, depth)
    order = starts[np.argsort(prefixes[starts], kind="stable")]
    return order, np.append(False, prefixes[order[1:]] == prefixes[order[:-1]])

"""Minimizer anchors: short, position-independent keys for sliding byte windows.

A window's anchor is the hash of its minimizer, the k-gram in the window with the lowest hash
(Roberts et al., 2004). Adjacent windows usually share a minimizer, so a text has far fewer anchors
than windows. A window whose anchor occurs nowhere else cannot have a duplicate.
"""

from typing import NamedTuple

import numpy as np

from funnelmart.llm.arrays import concat_ranges
from funnelmart.llm.words import Buffer

# Windows processed per chunk. Keeps the working set in CPU cache and caps the run length.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor; ``uses`` counts minimizer positions per run."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    uses: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        """Select runs by index array or boolean mask."""
        return Runs(*(values[indexer] for values in self))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes (a power of two) by combining its halves' hashes."""
    hashes, span = data.astype(np.uint64), 1
    while span < length:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_MULTIPLIER, span, 1 << 64))
            + hashes[span:]
        )
        span *= 2
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(_HASH_MULTIPLIER)


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing high bits only."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _POSITION_MASK).view(np.int64)


def _chunk_runs(data: np.ndarray, is_valid: np.ndarray, window_size: int) -> Runs:
    """Group the windows of ``data`` selected by ``is_valid`` into runs."""
    kgram_size = 1 << max(window_size // 3, 1).bit_length() - 1
    hashes = _substring_hashes(data, kgram_size)
    positions = np.where(
        is_valid, _minimizer_positions(hashes, window_size - kgram_size + 1), -1
    )
    starts = np.flatnonzero(np.append(True, positions[1:] != positions[:-1]))
    counts = np.diff(starts, append=len(positions))
    is_valid_run = is_valid[starts]
    starts = starts[is_valid_run]
    counts = counts[is_valid_run]
    anchors = hashes[positions[starts]].view(np.int64)

    # Merge adjacent runs with equal anchors: in short-period text, only the minimizer's position changes.
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        starts[1:] != (starts + counts)[:-1]
    )
    run_indices = np.flatnonzero(is_run_start)
    occurrences = np.diff(run_indices, append=len(starts))
    return Runs(
        starts[run_indices],
        np.add.reduceat(counts, run_indices),
        anchors[run_indices],
        occurrences,
    )


def find_anchored_runs(buffer: Buffer, window_size: int) -> Runs:
    """Return runs covering each window exactly once, excluding each text's trailing separator byte."""
    ends = buffer.offsets[1:]
    is_valid = np.ones(len(buffer.data), bool)
    tail_lengths = np.minimum(np.diff(buffer.offsets), window_size)
    is_valid[concat_ranges(ends - tail_lengths, tail_lengths)] = False
    chunks = [Runs(*np.empty((4, 0), np.int64))]
    num_windows = len(buffer.data) - window_size
    for start in range(0, num_windows, _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE, num_windows)
        runs = _chunk_runs(
            buffer.data[start : end + window_size - 1], is_valid[start:end], window_size
        )
        chunks.append(runs._replace(starts=runs.starts + start))
    return Runs(*map(np.concatenate, zip(*chunks)))

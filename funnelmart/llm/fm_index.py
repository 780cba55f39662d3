"""An FM-index (Ferragina and Manzini, 2000) for batched phrase search over a shard's words."""

import numpy as np

from funnelmart.llm.arrays import lengths_to_offsets

_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive symbols terminated by a single 0.

    Uses prefix doubling. The first sort compares as many symbols as fit into one integer, and each
    later pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    keys = np.zeros(size, np.int64)
    for offset in range(min(prefix_length, size)):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        suffix_array[slots] = suffixes
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word] + np.bitwise_count(self._words[word] & mask)

    def descend(self, positions: np.ndarray, to_ones: np.ndarray) -> np.ndarray:
        """Map positions to their indices after a stable partition of zeros before ones."""
        ones = self.rank(positions)
        return np.where(to_ones, self.zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet matrix (Claude and Navarro, 2012): a sequence stored as one bit vector per level.

    Levels partition by the least significant bit first, so the symbols are sorted after the last
    level. A traversal therefore ends at a symbol's rank plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the elements less than each symbol, plus its occurrences before the position."""
        for bit, level in enumerate(self._levels):
            positions = level.descend(positions, symbols >> bit & 1)
        return positions

    def own_sorted_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``sorted_rank`` of the symbol stored at each position."""
        for level in self._levels:
            positions = level.descend(positions, level.at(positions))
        return positions


class FmIndex:
    """A phrase index over symbols from 1 to ``alphabet_size - 1``. The input is not retained."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        terminated = np.append(symbols, 0).astype(np.min_scalar_type(alphabet_size))
        suffix_array = build_suffix_array(terminated)
        self._preceding = WaveletTree(terminated[suffix_array - 1], alphabet_size)
        is_sampled = (suffix_array & (_SAMPLE_INTERVAL - 1)) == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the range of suffix array rows matching each phrase ``symbols[end - length:end]``.

        Ranges are half-open, and empty if the phrase doesn't occur. Uses backward search, and
        stops processing a phrase as soon as its range is empty.
        """
        ranges = np.zeros((2, len(ends)), np.int64)
        ranges[1] = self._sampled.zeros + len(self._samples)
        active = np.arange(len(ends))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (ranges[0, active] < ranges[1, active])
            ]
            query_symbols = symbols[ends[active] - step - 1]
            ranges[:, active] = self._preceding.sorted_rank(
                query_symbols, ranges[:, active]
            )
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row, by LF-mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_INTERVAL):
            sampled = self._sampled.at(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self._preceding.own_sorted_rank(rows[~sampled])
        return positions

"""Count tokens without materializing them.

Each task builds a trie of the distinct pre-tokens in a slice of its texts. The best segmentation of
a prefix depends only on that prefix, so it is computed once per node, however many words share it.
The count at a pre-token's terminal node is reused for all its occurrences. No shuffle is needed.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.llm.arrays import to_struct_array
from funnelmart.llm.frames import MEGABYTE, make_text_udf, with_struct_fields
from funnelmart.llm.merges import ID_BITS, RANK_SHIFT, UNMERGED
from funnelmart.llm.pieces import COST_UNIT, Pieces
from funnelmart.llm.words import Buffer

_UNREACHABLE_COST = 1 << 60
COUNT_COLUMNS = ("n_bytes", "n_pre_tokens", "n_tokens")


class Trie:
    """An array-backed trie of byte strings. Nodes are in breadth-first order, with the root at 0.

    ``levels`` holds the first node of each depth from 1, and ``terminals`` each string's last node.
    """

    def __init__(self, strings: pa.Array):
        buffer = Buffer.of(strings)
        lengths = np.diff(buffer.offsets)
        active = np.arange(len(strings))
        self.terminals = np.zeros(len(strings), np.int64)
        self.levels = [1]
        edges = [[-1]]
        for depth in range(lengths.max(initial=0)):
            active = active[lengths[active] > depth]
            edge_keys = (
                self.terminals[active] << 8
                | buffer.data[buffer.offsets[active] + depth]
            )
            unique_keys, inverse = np.unique(edge_keys, return_inverse=True)
            self.terminals[active] = self.levels[-1] + inverse
            self.levels.append(self.levels[-1] + len(unique_keys))
            edges.append(unique_keys)
        self._edges = np.concatenate(edges)
        self.parent, self.byte = self._edges >> 8, self._edges & 255

    def children(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of ``nodes`` with a child for their next byte, and those children."""
        edge_keys = nodes << 8 | next_bytes
        positions = np.searchsorted(self._edges, edge_keys)
        matched = np.flatnonzero(self._edges.take(positions, mode="clip") == edge_keys)
        return matched, positions[matched]


def _lexicographic_less(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether each row of ``left`` is lexicographically less than its row in ``right``."""
    first_diff = np.arange(len(left)), (left != right).argmax(axis=1)
    return left[first_diff] < right[first_diff]


class TokenCounter:
    """Counts the tokens in texts for a given vocabulary."""

    def __init__(self, pieces: Pieces):
        self._pieces = pieces
        self._backwards = Trie(
            pc.binary_reverse(pieces.table["piece"].combine_chunks())
        )
        self._piece_at = np.full(len(self._backwards.byte), -1)
        self._piece_at[self._backwards.terminals] = np.arange(len(pieces.table))

    def _last_pieces(
        self, trie: Trie, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield suffix matches as (nodes, predecessors, piece IDs) for each piece length from 1.

        All nodes of a level walk towards the root in lockstep. Each continues while the bytes it
        has traversed are a suffix of some piece.
        """
        ancestors = nodes
        suffix_nodes = np.zeros_like(nodes)
        while len(nodes):
            active, suffix_nodes = self._backwards.children(
                suffix_nodes, trie.byte[ancestors]
            )
            nodes = nodes[active]
            ancestors = trie.parent[ancestors[active]]
            matched = np.flatnonzero(self._piece_at[suffix_nodes] >= 0)
            yield nodes[matched], ancestors[matched], self._piece_at[
                suffix_nodes[matched]
            ]
            non_root = np.flatnonzero(ancestors)
            nodes = nodes[non_root]
            ancestors = ancestors[non_root]
            suffix_nodes = suffix_nodes[non_root]

    def _forward_costs(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and token count of the Viterbi segmentation of each node's prefix."""
        piece_costs = self._pieces.table["score"].to_numpy()
        cost = np.full(len(trie.byte), _UNREACHABLE_COST)
        count = np.zeros(len(trie.byte), np.int64)
        cost[0] = 0
        for level_start, level_end in pairwise(trie.levels):
            for nodes, prev_nodes, piece_ids in self._last_pieces(
                trie, np.arange(level_start, level_end)
            ):
                candidates = cost[prev_nodes] + piece_costs[piece_ids]
                better = np.flatnonzero(candidates <= cost[nodes])
                cost[nodes[better]] = candidates[better]
                count[nodes[better]] = count[prev_nodes[better]] + 1
        return cost, count

    def _forward_merges(self, trie: Trie) -> np.ndarray:
        """Return each node's token count under the segmentation with the smallest merge list.

        A merge list has one entry per byte, so the lists of a level form a matrix. Only the levels
        within the maximum piece length are kept in memory.
        """
        merge_lists = self._pieces.table["score"].combine_chunks()
        entries = merge_lists.values.to_numpy()
        offsets = merge_lists.offsets.to_numpy()
        count = np.zeros(len(trie.byte), np.int64)
        recent_levels = deque(
            [(0, np.empty((1, 0), np.int64))], maxlen=self._pieces.longest
        )
        for depth, (level_start, level_end) in enumerate(pairwise(trie.levels), 1):
            best = np.full((level_end - level_start, depth), _UNREACHABLE_COST)
            matches = self._last_pieces(trie, np.arange(level_start, level_end))
            for (base, prev_best), (nodes, prev_nodes, piece_ids) in zip(
                recent_levels, matches
            ):
                start = prev_best.shape[1]
                rows = nodes - level_start
                piece_merges = entries[
                    offsets[piece_ids, None] + np.arange(depth - start)
                ] + (start << ID_BITS)
                candidates = np.sort(
                    np.hstack((prev_best.take(prev_nodes - base, axis=0), piece_merges))
                )
                better = np.flatnonzero(
                    _lexicographic_less(candidates, best.take(rows, axis=0))
                )
                best[rows[better]] = candidates.take(better, axis=0)
            recent_levels.appendleft((level_start, best))
            count[level_start:level_end] = np.count_nonzero(
                best >= UNMERGED << RANK_SHIFT, axis=1
            )
        return count

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the ``COUNT_COLUMNS`` and ``log_probability`` of each text."""
        pre_tokens = self._pieces.pre_tokens(texts)
        trie = Trie(pre_tokens.distinct)
        terminals = trie.terminals[pre_tokens.ids]
        if self._pieces.by_merges:
            count = self._forward_merges(trie)
            log_probability = pa.nulls(len(texts), pa.float64())
        else:
            cost, count = self._forward_costs(trie)
            log_probability = -pre_tokens.total(cost[terminals]) / COST_UNIT
        return to_struct_array(
            n_bytes=pc.binary_length(texts).fill_null(0).cast(pa.int64()),
            n_pre_tokens=pre_tokens.counts(),
            n_tokens=pre_tokens.total(count[terminals]),
            log_probability=log_probability,
        )


def with_token_counts(docs: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_pre_tokens``, ``n_tokens`` and the best segmentation's ``log_probability``.

    ``n_tokens`` matches the length of the encoding from ``encoding.with_token_ids``. All four are 0
    for null or empty text, except that ``log_probability`` is always null for BPE models, which
    have no probabilities. Long texts are not truncated, duplicate rows are each counted, and
    existing columns with these names are overwritten.
    """
    schema = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "log_probability double"]
    )
    return with_struct_fields(
        docs, make_text_udf(TokenCounter(pieces).count, schema, 4 * MEGABYTE)(text)
    )


def aggregate_token_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum ``with_token_counts`` counts and add ``n_documents`` per group, including null keys."""
    sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return counts_df.groupBy(*group_cols).agg(F.count("*").alias("n_documents"), *sums)

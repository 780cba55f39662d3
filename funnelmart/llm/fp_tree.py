"""A frequent-pattern tree of documents (Han, Pei and Yin, 2000), searched by branch and bound.

Each document is a path of terms in descending document frequency, so similar documents share a
prefix. Each node stores the maximum count of every term and the minimum damping in its subtree.
Scores increase with count and decrease with damping, so these give an upper bound on all scores in
the subtree. At a leaf, the bound is the document's exact score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from funnelmart.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from funnelmart.llm.words import Buffer

# A term that occurs ``count`` times scores its weight times ``count / (count + damping)``. Values
# are fixed-point: the ratio is in millionths and the damping in thousandths.
_SHARE_UNIT, _DAMPING_UNIT = 10**6, 10**3
# Nodes are popped from the stack in batches to amortize the overhead of array operations.
_NODE_BATCH_SIZE = 256


class Vectors(NamedTuple):
    """Sparse term vectors in CSR layout. Document ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def take(self, documents: np.ndarray) -> "Vectors":
        """Select the vectors of the given documents."""
        sizes = np.diff(self.offsets)[documents]
        indices = concat_ranges(self.offsets[documents], sizes)
        return Vectors(
            lengths_to_offsets(sizes), self.terms[indices], self.counts[indices]
        )

    def renumbered(self, id_map: np.ndarray) -> "Vectors":
        """Remap term ids and sort each vector by them, dropping terms mapped to a negative id."""
        terms = id_map[self.terms].astype(np.int64)
        doc_ids = lengths_to_parent_indices(np.diff(self.offsets))
        valid_indices = np.flatnonzero(terms >= 0)
        order = valid_indices[
            np.argsort(doc_ids[valid_indices] << 32 | terms[valid_indices])
        ]
        return Vectors(
            np.searchsorted(valid_indices, self.offsets),
            terms[order],
            self.counts[order],
        )


def _common_prefix_lengths(paths: Vectors) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of adjacent paths."""
    sizes = np.diff(paths.offsets)
    min_sizes = np.minimum(sizes[:-1], sizes[1:])
    indices = concat_ranges(paths.offsets[:-2], min_sizes)
    differs = (
        paths.terms[indices] != paths.terms[indices + np.repeat(sizes[:-1], min_sizes)]
    )
    mismatches = np.flatnonzero(np.append(differs, True))
    starts = lengths_to_offsets(min_sizes)[:-1]
    return np.minimum(
        mismatches[np.searchsorted(mismatches, starts)] - starts, min_sizes
    )


def _find_branch_children(prefix_lengths: np.ndarray) -> list[list[int]]:
    """Return the children of each branch node of the sorted paths, with nodes in post-order."""
    num_leaves = len(prefix_lengths) + 1
    branches = []
    stack = [(0, [])]
    for node, depth in enumerate([*prefix_lengths.tolist(), 0]):
        while stack[-1][0] > depth:
            branches.append([*stack.pop()[1], node])
            node = num_leaves + len(branches) - 1
        if stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)
    return [*branches, stack[0][1]]


class FpTree:
    """A path-compressed prefix tree over the sorted ``paths`` of ``documents``.

    Leaves are numbered first, one per document. The last node is the root.
    """

    def __init__(
        self, paths: Vectors, documents: np.ndarray, damping: np.ndarray, terms: int
    ):
        branches = _find_branch_children(_common_prefix_lengths(paths))
        num_leaves = len(documents)
        max_counts = np.zeros(
            (num_leaves + len(branches), terms), np.min_scalar_type(paths.counts.max())
        )
        max_counts[lengths_to_parent_indices(np.diff(paths.offsets)), paths.terms] = (
            paths.counts
        )
        min_damping = np.resize(damping, len(max_counts))
        for node, children in enumerate(branches, num_leaves):
            max_counts[node], min_damping[node] = (
                max_counts[children].max(axis=0),
                min_damping[children].min(),
            )
        self._documents = documents
        self._highest = max_counts
        self._least_damping = min_damping
        self._fan_out = np.array([0] * num_leaves + list(map(len, branches)))
        self._first_child = lengths_to_offsets(self._fan_out)
        self._children = np.concatenate(branches)

    def bounds(
        self, nodes: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the document scores in each node's subtree."""
        counts = self._highest[nodes[:, None], terms] * np.int64(_DAMPING_UNIT)
        denominators = np.maximum(counts + self._least_damping[nodes, None], 1)
        return counts * _SHARE_UNIT // denominators @ weights

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents that enter a query's top k, and their scores.

        ``top_scores`` holds the highest scores so far in ascending order, padded with zeros, and is
        updated in place. Ties are broken by lowest document id.
        """
        stack = np.array([[len(self._highest) - 1], [np.iinfo(int).max]])
        leaves = []
        scores = []
        while stack.size:
            threshold = max(top_scores[0], 1)
            stack, (nodes, bounds) = (
                stack[:, :-_NODE_BATCH_SIZE],
                stack[:, -_NODE_BATCH_SIZE:],
            )
            nodes = nodes[bounds >= threshold]
            nodes = self._children[
                concat_ranges(self._first_child[nodes], self._fan_out[nodes])
            ]
            bounds = self.bounds(nodes, terms, weights)
            is_candidate = bounds >= threshold
            is_leaf = nodes < len(self._documents)
            if (is_hit := is_candidate & is_leaf).any():
                leaves += nodes[is_hit].tolist()
                scores += bounds[is_hit].tolist()
                top_scores[:] = np.sort(np.append(top_scores, bounds[is_hit]))[
                    -len(top_scores) :
                ]
            to_expand = np.flatnonzero(is_candidate & ~is_leaf)
            to_expand = to_expand[np.argsort(bounds[to_expand])]
            stack = np.concatenate(
                (stack, (nodes[to_expand], bounds[to_expand])), axis=1
            )
        documents = self._documents[leaves]
        scores = np.array(scores, np.int64)
        top_indices = np.lexsort((documents, -scores))[: len(top_scores)]
        top_indices = top_indices[scores[top_indices] >= top_scores[0]]
        return documents[top_indices], scores[top_indices]


def frequency_ranks(vectors: Vectors, term_mask: np.ndarray) -> np.ndarray:
    """Rank the terms in ``term_mask`` by descending document frequency; other terms get -1."""
    doc_frequency = np.where(
        term_mask, np.bincount(vectors.terms, minlength=len(term_mask)), -1
    )
    return np.where(
        term_mask, np.argsort(np.argsort(-doc_frequency, kind="stable")), -1
    )


def build_fp_trees(
    paths: Vectors, damping: np.ndarray, max_cells: int
) -> Iterator[FpTree]:
    """Yield trees over all non-empty documents, each storing at most about ``max_cells`` counts."""
    sort_keys = Buffer(paths.terms.astype(">u4").view(np.uint8), 4 * paths.offsets)
    order = (
        pc.sort_indices(sort_keys.between(sort_keys.offsets))
        .to_numpy()
        .astype(np.int64)
    )
    order, num_terms = (
        order[np.diff(paths.offsets)[order] > 0],
        paths.terms.max(initial=0) + 1,
    )
    batch_size = max_cells // (2 * num_terms) + 1
    for documents in (
        order[start : start + batch_size] for start in range(0, len(order), batch_size)
    ):
        yield FpTree(paths.take(documents), documents, damping[documents], num_terms)

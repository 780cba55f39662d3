"""A SentencePiece vocabulary as a table of pieces and their scores.

A text is encoded as the segmentation with the lowest total score. In a unigram model (Kudo, 2018) a
score is a cost, and ties go to the segmentation with the longer last piece. In a BPE model it is a
list of ``merges``. All operations work on UTF-8 bytes, and a byte not covered by any piece falls
back to its own token, so encoding is lossless.
"""

import os
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from funnelmart.llm.arrays import to_list_array, lengths_to_offsets
from funnelmart.llm.merges import endings, merge_score
from funnelmart.llm.words import Buffer, Words

DEFAULT_MODEL = "piece_bpe_32k.model"
# A longer run with no guaranteed token boundary, such as one repeated letter, is segmented in full
# and then split at its optimal token boundaries. This bounds the lattice size without changing ids.
MAX_PRE_TOKEN_BYTES = 512
# Costs are fixed-point integers (units of 1 / COST_UNIT) below 2 ** COST_BITS, so ties are exact.
COST_UNIT, COST_BITS = 1 << 16, 22
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10


def _compute_piece_costs(
    ids: Mapping[bytes, int], scores: Mapping[bytes, float]
) -> list[int]:
    """Return each piece's quantized negative log-probability. Fallback bytes have no score."""
    # Charge the unknown-character cost only once, on the leading UTF-8 byte.
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    costs = np.array(
        [
            -scores.get(piece, 0 if piece[0] >> 6 == 2 else unknown_score)
            for piece in ids
        ]
    )
    return (
        np.clip(np.round(costs * COST_UNIT), 0, 2**COST_BITS - 1)
        .astype(np.int64)
        .tolist()
    )


def _compute_merge_scores(
    ids: Mapping[bytes, int], scores: Mapping[bytes, float]
) -> list[list[int] | None]:
    """Return the ``merge_score`` of each piece. Higher-scoring pieces merge first."""
    rank_indices = np.unique(-np.array(list(scores.values())), return_inverse=True)[1]
    ranks = dict(zip(scores, (rank_indices + 1).tolist()))
    return [merge_score(piece, id_, ranks) for piece, id_ in ids.items()]


def _unigram_last_piece_lengths(
    run: bytes, costs: Mapping[bytes, int], longest: int
) -> list[int]:
    """Return the last piece's length in the minimum-cost segmentation of each prefix of ``run``."""
    prefix_costs = deque([0], maxlen=longest)
    lengths = [0]
    for end in range(1, len(run) + 1):
        best_cost, start = min(
            (prefix_cost + costs[piece], end - length)
            for length, prefix_cost in enumerate(prefix_costs, 1)
            if (piece := run[end - length : end]) in costs
        )
        prefix_costs.appendleft(best_cost)
        lengths.append(end - start)
    return lengths


def _bpe_last_piece_lengths(
    run: bytes, ends: Mapping[bytes, tuple], longest: int
) -> list[int]:
    """Return the last piece's length in the BPE segmentation of each prefix of ``run``.

    ``ends`` maps each piece to its ``endings``. A longer piece is chosen if and only if its final
    merge applies: its right part is the best last piece so far, and its left part is not consumed
    by an earlier merge to the left.
    """
    lengths = [0]
    for end in range(1, len(run) + 1):
        best_len = 1
        for length in range(2, min(end, longest) + 1):
            right_len, ranks = ends.get(run[end - length : end], (0, None))
            if right_len == best_len:
                boundary = end - right_len
                left_len = length - right_len
                _, consumed_at_rank = ends[run[boundary - lengths[boundary] : boundary]]
                if ranks[0] == 0 or (
                    left_len <= lengths[boundary]
                    and consumed_at_rank[left_len] > ranks[0]
                ):
                    best_len = length
        lengths.append(best_len)
    return lengths


@dataclass(frozen=True)
class Pieces:
    """A SentencePiece vocabulary with the lookup tables for encoding and decoding.

    ``spellings`` maps each id to its bytes. ``table`` holds the ``piece``, ``id`` and ``score`` of
    each piece available for encoding. ``neighbours`` flags byte pairs adjacent in any piece.
    """

    spellings: pa.Array
    table: pa.Table
    neighbours: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Pieces":
        """Load a model file, by default from the ``TOKENIZER_DIR`` directory.

        The model must use byte fallback and apply no normalization except adding a leading space.
        """
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = range(model.vocab_size())
        byte_to_id = {
            int(model.id_to_piece(id_)[1:-1], 16): id_
            for id_ in ids
            if model.is_byte(id_)
        }
        if (
            len(byte_to_id) < 256
            or model.normalize("Ａ  b").replace(_SPACE_MARK, " ") != " Ａ  b"
        ):
            raise ValueError(
                "the model needs byte fallback, a dummy prefix and no normalization"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            id_ for id_ in ids if not any(check(id_) for check in special_checks)
        ]

        id_to_bytes, scores = [b""] * len(ids), {}
        for byte, id_ in byte_to_id.items():
            id_to_bytes[id_] = bytes([byte])
        for id_ in regular_ids:
            id_to_bytes[id_] = model.id_to_piece(id_).replace(_SPACE_MARK, " ").encode()
            scores[id_to_bytes[id_]] = model.get_score(id_)
        piece_to_id = {
            id_to_bytes[id_]: id_ for id_ in (*byte_to_id.values(), *regular_ids)
        }

        # Unigram models store log-probabilities, while BPE models store integer ranks.
        score_fn = (
            _compute_merge_scores
            if all(map(float.is_integer, scores.values()))
            else _compute_piece_costs
        )
        columns = {
            "piece": [*piece_to_id],
            "id": [*piece_to_id.values()],
            "score": score_fn(piece_to_id, scores),
        }
        byte_pairs = [
            left << 8 | right
            for piece in piece_to_id
            for left, right in pairwise(piece)
        ]
        neighbours = np.bincount(byte_pairs, minlength=1 << 16) > 0
        return cls(pa.array(id_to_bytes), pa.table(columns).drop_null(), neighbours)

    @property
    def by_merges(self) -> bool:
        """Whether this is a BPE model, whose scores are lists."""
        return pa.types.is_list(self.table["score"].type)

    @property
    def longest(self) -> int:
        """The number of bytes in the longest piece."""
        return pc.max(pc.binary_length(self.table["piece"])).as_py()

    @cached_property
    def _by_piece(self) -> dict:
        """A mapping from each piece to its cost, or to its ``endings`` for a BPE model."""
        pieces, scores = (self.table[name].to_pylist() for name in ("piece", "score"))
        return dict(zip(pieces, map(endings, scores) if self.by_merges else scores))

    def _seams(self, run: bytes) -> np.ndarray:
        """Return split offsets at optimal token boundaries, at most ``MAX_PRE_TOKEN_BYTES`` apart.

        Any slice of an optimal segmentation is itself optimal, so splitting preserves the encoding.
        """
        solver = (
            _bpe_last_piece_lengths if self.by_merges else _unigram_last_piece_lengths
        )
        lengths, boundaries = solver(run, self._by_piece, self.longest), [
            end := len(run)
        ]
        while end:
            if boundaries[-1] - end + lengths[end] > MAX_PRE_TOKEN_BYTES:
                boundaries.append(end)
            end -= lengths[end]
        return np.array(boundaries)

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Pre-tokenize texts by splitting between bytes that are not adjacent in any piece.

        Every segmentation has a boundary there, so the pre-tokens, mostly words with their leading
        space, can be encoded independently. A space is prepended unless the text is empty or null.
        """
        prefixed = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        buffer = Buffer.of(pc.if_else(pc.equal(prefixed, b" "), b"", prefixed))
        byte_pairs = buffer.data[:-1].astype(np.uint16) << 8 | buffer.data[1:]
        is_boundary = np.ones(len(buffer.data) + 1, bool)
        is_boundary[1:-1] = ~self.neighbours[byte_pairs]
        is_boundary[buffer.offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        if len(oversized := np.flatnonzero(np.diff(boundaries) > MAX_PRE_TOKEN_BYTES)):
            find_boundaries = cache(self._seams)
            for start, end in zip(boundaries[oversized], boundaries[oversized + 1]):
                is_boundary[
                    start + find_boundaries(buffer.data[start:end].tobytes())
                ] = True
            boundaries = np.flatnonzero(is_boundary)
        return Words.at(
            buffer, boundaries[:-1], boundaries[1:], buffer.between(boundaries)
        )

    def spell(self, encodings: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        offsets = lengths_to_offsets(encodings.value_lengths().to_numpy())
        return pc.binary_join(
            to_list_array(offsets, self.spellings.take(encodings.flatten())), b""
        )

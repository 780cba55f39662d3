"""Piece scores under which a word's optimal segmentation matches byte-pair encoding (BPE).

BPE (Sennrich, Haddow and Birch, 2016) repeatedly merges the adjacent pair that forms the piece with
the lowest rank, leftmost first. A piece in the output is always built by the same merges, so it can
be scored independently of context, by the ranks and positions of those merges. A segmentation's
score is the sorted list of the merges of all its pieces.

Scores are compared lexicographically. At the first difference, the larger list skips a merge that
it could have applied next, which the greedy encoder never does. The smallest list is therefore the
encoder's segmentation. This is equivalent to a unigram model in which each merge outweighs all
later ones combined, so the Viterbi algorithm finds its best path as usual.

A piece has one entry per byte, packed into a long:

    | rank of the merge with the next byte | position | id |

The last byte has no merge. Its entry has the rank ``UNMERGED`` and is the one that stores the id.
"""

from collections.abc import Mapping
from itertools import pairwise

ID_BITS, POSITION_BITS = 20, 10
RANK_SHIFT = ID_BITS + POSITION_BITS
UNMERGED = 1 << ID_BITS + 1


def merge_score(piece: bytes, id_: int, ranks: Mapping[bytes, int]) -> list[int] | None:
    """Return a piece's entries at word offset 0, in merge order, or None if it is unreachable.

    ``ranks`` start at 1, since the bytes of a character are merged first. Raises ValueError if a
    merge outranks one that it depends on, as these scores can't represent such a vocabulary.
    """
    parts = [char.encode() for char in piece.decode()] if len(piece) > 1 else [piece]
    merges = [
        (0, position) for position, byte in enumerate(piece[1:]) if byte >> 6 == 2
    ]
    while len(parts) > 1:
        pair_ranks = [
            ranks.get(left + right, UNMERGED) for left, right in pairwise(parts)
        ]
        rank = min(pair_ranks)
        if rank == UNMERGED:
            return None
        if merges and rank < merges[-1][0]:
            raise ValueError(f"the piece {piece.decode()!r} outranks one of its parts")
        index = pair_ranks.index(rank)
        merges.append((rank, sum(map(len, parts[: index + 1])) - 1))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    merges.append((UNMERGED, len(piece) - 1))
    entries = [rank << RANK_SHIFT | position << ID_BITS for rank, position in merges]
    entries[-1] |= id_
    return entries


def endings(score: list[int]) -> tuple[int, list[int]]:
    """Return the length of the right part of a piece's last merge, and its suffix merge ranks.

    Element ``n`` is the rank at which the piece formed by the last ``n`` bytes is merged into a
    longer one, or 0 if those bytes never form a piece. Element 0 is the rank of the last merge.
    """
    right_len = 0
    ranks = [0] * len(score) + [UNMERGED]
    max_position = -1
    for entry in reversed(score[:-1]):
        position = entry >> ID_BITS & 2**POSITION_BITS - 1
        if position > max_position:
            max_position = position
            suffix_len = len(score) - 1 - position
            right_len, ranks[suffix_len] = right_len or suffix_len, entry >> RANK_SHIFT
    ranks[0] = ranks[right_len]
    return right_len, ranks

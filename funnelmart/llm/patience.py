"""Patience diff alignment of two word sequences."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest increasing subsequence of ``pairs`` by second element (patience sorting)."""
    tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[words[position]].append(position)
    return positions


def _find_anchors(
    text_index: dict[Hashable, list[int]], template_index: dict[Hashable, list[int]]
) -> list[Pair]:
    """Return the position pairs of words that occur exactly once on each side.

    Falls back to the first occurrence of the rarest shared word.
    """
    shared = [
        (text_index[word], template_index[word])
        for word in text_index
        if word in template_index
    ]
    unique = [
        (text_pos[0], template_pos[0])
        for text_pos, template_pos in shared
        if len(text_pos) == len(template_pos) == 1
    ]
    if unique or not shared:
        return unique
    text_pos, template_pos = min(
        shared, key=lambda positions: len(positions[0]) + len(positions[1])
    )
    return [(text_pos[0], template_pos[0])]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words in ``text`` and ``template``, increasing on both sides.

    Words that occur once on each side are anchors, and their longest order-preserving subsequence
    is matched. Matches are then extended from the anchors into each gap while the words are equal.
    The rest of the gap is aligned the same way, since more words are unique in a smaller range.
    """
    matches = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_lo, template_lo), (text_hi, template_hi) = gaps.pop()
        while text_lo >= 0 and text_lo + 1 < text_hi and template_lo + 1 < template_hi:
            if text[text_lo + 1] != template[template_lo + 1]:
                break
            text_lo = text_lo + 1
            template_lo = template_lo + 1
            matches.append((text_lo, template_lo))
        while (
            text_hi < len(text)
            and text_lo + 1 < text_hi
            and template_lo + 1 < template_hi
        ):
            if text[text_hi - 1] != template[template_hi - 1]:
                break
            text_hi = text_hi - 1
            template_hi = template_hi - 1
            matches.append((text_hi, template_hi))
        indexes = _index_word_positions(
            text, range(text_lo + 1, text_hi)
        ), _index_word_positions(template, range(template_lo + 1, template_hi))
        if anchors := longest_increasing(_find_anchors(*indexes)):
            matches += anchors
            gaps += pairwise([(text_lo, template_lo), *anchors, (text_hi, template_hi)])
    return sorted(matches)

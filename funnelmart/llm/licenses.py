"""Detect quoted or named licenses in texts using patience alignment against templates.

Case, punctuation and line breaks are ignored, so comment markers and rewrapping don't matter, and
"version 3", "v3.0" and "3" normalize to the same token. An alignment can't match more words than a
span of text shares with the template. That upper bound is cheap to compute, first per text and then
per window, so only viable candidates are aligned. The scan is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, array_position, lit, struct, transform

from funnelmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_struct_array,
)
from funnelmart.llm.frames import make_text_udf
from funnelmart.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    CANONICAL_SPELLINGS,
    TEMPLATES,
    LicenseTemplate,
)
from funnelmart.llm.patience import align
from funnelmart.llm.spdx import License, parse_expression
from funnelmart.llm.words import NON_ALPHANUMERIC, Buffer, Words, split_words

_MATCH_TYPE = "struct<license: string, category: string, coverage: double, start: long, end: long>"
# The text after this tag is parsed as an SPDX expression.
_SPDX_TAG_TEMPLATE = LicenseTemplate("", "unknown", "SPDX-License-Identifier", 1.0)
# Placeholder for a decimal point. It is uppercase, so it can't collide with the lowercased text.
_DECIMAL_POINT_MARKER = b"P"


class _Match(NamedTuple):
    license: License
    first_word: int
    last_word: int
    coverage: float
    # Alignment score: matched words minus missing and inserted words.
    fit: float


def _tokenize_notices(texts: pa.Array) -> Words:
    """Split texts into lowercase words, keeping "2.1" whole and dropping "version" and "v"."""
    buffer = Buffer.of(pc.ascii_lower(texts), after=b"\n")
    data = buffer.data.copy()
    is_digit = buffer.holds(b"0123456789")
    data[1:-1][is_digit[:-2] & (data[1:-1] == ord(".")) & is_digit[2:]] = ord(
        _DECIMAL_POINT_MARKER
    )
    words = split_words(
        Buffer(data, buffer.offsets).between(buffer.offsets), NON_ALPHANUMERIC
    )
    indices = np.flatnonzero(words.places_in(pa.array([b"version", b"v"])) < 0)
    offsets = np.searchsorted(indices, words.first)
    ids = words.ids[indices]
    return Words(
        words.buffer,
        words.starts[indices],
        words.ends[indices],
        offsets,
        ids,
        words.distinct,
    )


def _spellings(word: bytes) -> list[bytes]:
    """Return a word's spelling variants. A version may have a "v" prefix and a ".0" suffix."""
    stem = re.sub(rb"^v(?=\d)", b"", word).removesuffix(_DECIMAL_POINT_MARKER + b"0")
    forms = (
        [stem, stem + _DECIMAL_POINT_MARKER + b"0"] if stem[-1:].isdigit() else [stem]
    )
    forms += [b"v" + form for form in forms if stem[:1].isdigit()]
    return forms + [
        w.encode()
        for pair in CANONICAL_SPELLINGS.items()
        if word.decode() in pair
        for w in pair
    ]


def _has_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[start : start + len(phrase)] == phrase for start in range(len(words))
    )


class _Pattern:
    """A template and its required phrases, encoded as word ids."""

    def __init__(
        self, template: LicenseTemplate, words: np.ndarray, *required: np.ndarray
    ):
        if not len(words) or template.category not in CATEGORIES:
            raise ValueError(
                f"a template of {template.license} lacks words or a known category"
            )
        self.license = License(template.license, template.category)
        self.words = words.tolist()
        self.required = [phrase.tolist() for phrase in required]
        self.distinct, self.counts = np.unique(words, return_counts=True)
        self.needed = max(ceil(round(template.min_coverage * len(words), 6)), 1)
        # A match may be a third longer than the template, to allow for inserted names and dates.
        self.window = len(words) + len(words) // 3

    def candidates(self, counts: np.ndarray) -> np.ndarray:
        """Return the indices of texts whose word ``counts`` are sufficient for a match."""
        meets_coverage = (
            np.minimum(counts[:, self.distinct], self.counts).sum(axis=1) >= self.needed
        )
        return np.flatnonzero(
            meets_coverage & counts[:, list(chain(*self.required))].all(axis=1)
        )

    def starts(self, text: np.ndarray) -> np.ndarray:
        """Find candidate start positions: early template words whose window has enough overlap."""
        deltas = np.zeros(len(text) + 1, np.int64)
        for word, count in zip(self.distinct, self.counts):
            positions = np.flatnonzero(text == word)
            # An occurrence counts only in windows with fewer than ``count`` earlier occurrences.
            lagged_positions = np.concatenate((np.full(count, -1), positions))[
                : len(positions)
            ]
            np.add.at(
                deltas, np.maximum(lagged_positions, positions - self.window) + 1, 1
            )
            deltas[positions + 1] -= 1
        starts = np.flatnonzero(np.cumsum(deltas[:-1]) >= self.needed)
        return starts[
            np.isin(text[starts], self.words[: len(self.words) - self.needed + 1])
        ]

    def matches(self, text: np.ndarray) -> Iterator[_Match]:
        """Yield each qualifying alignment anchored at its window's start. Matches may overlap."""
        for start in self.starts(text):
            window = text[start : start + self.window].tolist()
            pairs = align(window, self.words)
            if len(pairs) >= self.needed and pairs[0][0] == 0:
                span = window[: pairs[-1][0] + 1]
                if all(_has_phrase(span, phrase) for phrase in self.required):
                    last = start + len(span) - 1
                    score = 3 * len(pairs) - len(self.words + span)
                    yield _Match(
                        self.license, start, last, len(pairs) / len(self.words), score
                    )


def _resolve_overlapping_matches(matches: list[_Match], words: int) -> list[_Match]:
    """Drop matches at least half covered by better ones, and return the rest in text order."""
    covered, selected = np.zeros(words, bool), []
    for match in sorted(matches, key=lambda match: -match.fit):
        span = covered[match.first_word : match.last_word + 1]
        if 2 * span.sum() < len(span):
            span[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)


class LicenseScanner:
    """Scans texts for license templates and, if ``read_tags`` is set, SPDX tags."""

    def __init__(
        self, templates: Sequence[LicenseTemplate] = TEMPLATES, read_tags: bool = True
    ):
        phrases = [
            (template.text, *template.required)
            for template in (_SPDX_TAG_TEMPLATE, *templates)
        ]
        words = _tokenize_notices(pa.array(chain(*phrases), pa.string()))
        vocab = {}
        for word_id, word in enumerate(words.distinct.to_pylist()):
            vocab = dict.fromkeys(_spellings(word), word_id) | vocab
        self._spellings = pa.array(list(vocab))
        self._numbers = np.array([*vocab.values(), -1])
        encoded_phrases = iter(np.split(self._numbered(words), words.first[1:-1]))
        self._tag, *self._patterns = (
            _Pattern(template, *(next(encoded_phrases) for _ in template_phrases))
            for template, template_phrases in zip(
                (_SPDX_TAG_TEMPLATE, *templates), phrases
            )
        )
        self._read_tags = read_tags
        self._known = {
            pattern.license.name.lower(): pattern.license for pattern in self._patterns
        }

    def _numbered(self, words: Words) -> np.ndarray:
        return self._numbers[words.places_in(self._spellings)]

    def _declared(
        self, tag: _Match, text: memoryview, word_ends: np.ndarray
    ) -> list[_Match]:
        """Match an SPDX tag with its expression, if any, outranking license names inside it."""
        if expression := parse_expression(text, word_ends[tag.last_word], self._known):
            last = np.searchsorted(word_ends, expression[1], side="right") - 1
            return [tag._replace(license=expression[0], last_word=last, fit=np.inf)]
        return []

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches for each text."""
        words = _tokenize_notices(texts)
        vocab_size = self._numbers.max() + 1
        word_ids = self._numbered(words)
        flat_indices = (words.owners() * vocab_size + word_ids)[word_ids >= 0]
        counts = np.bincount(flat_indices, minlength=len(texts) * vocab_size).reshape(
            len(texts), vocab_size
        )
        row_matches = [[] for _ in range(len(texts))]
        for row in self._tag.candidates(counts) if self._read_tags else ():
            word_slice = slice(*words.first[row : row + 2])
            text_bytes = memoryview(texts[row].as_buffer())
            word_ends = words.ends[word_slice] - words.buffer.offsets[row]
            for tag in self._tag.matches(word_ids[word_slice]):
                row_matches[row] += self._declared(tag, text_bytes, word_ends)
        for pattern in self._patterns:
            for row in pattern.candidates(counts):
                row_matches[row] += pattern.matches(
                    word_ids[words.first[row] : words.first[row + 1]]
                )

        row_matches = list(
            map(_resolve_overlapping_matches, row_matches, words.counts())
        )
        match_counts = list(map(len, row_matches))
        matches = list(chain.from_iterable(row_matches))
        row_indices = lengths_to_parent_indices(match_counts)
        spans = np.array(
            [(match.first_word, match.last_word) for match in matches], np.int64
        )
        first, last = spans.reshape(-1, 2).T + words.first[row_indices]
        byte_offsets = np.stack((words.starts[first], words.ends[last]))
        start, end = words.buffer.character_offsets(byte_offsets, row_indices)
        match_structs = to_struct_array(
            license=pa.array([match.license.name for match in matches], pa.string()),
            category=pa.array(
                [match.license.category for match in matches], pa.string()
            ),
            coverage=pa.array([match.coverage for match in matches], pa.float64()),
            start=start,
            end=end,
        )
        return to_list_array(lengths_to_offsets(match_counts), match_structs)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text: str = "text",
    read_tags: bool = True,
) -> DataFrame:
    """Add ``license_matches`` and the effective ``license`` and ``license_category`` to each row.

    Each match has a license, a category, the fraction of its template covered, and ``start`` and
    ``end`` character offsets. An SPDX tag yields one match, for the license that its expression
    resolves to. Overlapping matches are resolved by alignment score, then by template order.

    The most restrictive match determines the effective license. Ties prefer specific matches over
    vague ones, then the earliest in the text. "All rights reserved" applies only if nothing else
    matches.

    A null or empty text has no matches and a null license. Long texts are scanned in full,
    duplicate rows get the same result, and existing columns with these names are overwritten.
    """
    scan_udf = make_text_udf(
        LicenseScanner(templates, read_tags).scan, f"array<{_MATCH_TYPE}>"
    )
    vague_licenses = sorted(
        {template.license for template in templates if template.vague}
    )

    def build_sort_key(match: Column) -> Column:
        return struct(
            (match["license"] == ALL_RIGHTS_RESERVED).alias("by_default"),
            array_position(lit(list(CATEGORIES)), match["category"]).alias("freedom"),
            match["license"].isin(vague_licenses).alias("vague"),
            match["start"].alias("start"),
            match.alias("match"),
        )

    effective_match = array_min(transform("license_matches", build_sort_key))["match"]
    return docs.withColumn("license_matches", scan_udf(text)).withColumns(
        {
            "license": effective_match["license"],
            "license_category": effective_match["category"],
        }
    )

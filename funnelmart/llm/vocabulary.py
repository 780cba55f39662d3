"""Feature vocabulary for the toxicity model: whole words and their character n-grams.

Labels are document-level, and only a few words among hundreds carry signal, so a network with a
feature for everything would overfit. Only two kinds of features are selected: the most common
words, which provide context, and words and n-grams that are significantly more frequent in toxic
texts. Character n-grams let the model generalise to unseen inflections and compounds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelmart.llm.arrays import (
    factorize,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from funnelmart.llm.words import Buffer

_NGRAM_LENGTHS = range(3, 9)
_NUM_COMMON_WORDS = 128
_MAX_ENRICHED_FEATURES = 20_000
# Minimum toxic-to-clean frequency ratio of an enriched feature, and the z-score of its lower bound.
_MIN_ENRICHMENT, _STANDARD_ERRORS = 2.5, 3.0


def _to_lowercase(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(words.cast(pa.string()))


def _extract_ngrams(
    words: pa.Array, known_ngrams: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the word indices and packed bytes of all n-grams, one n-gram length at a time.

    Spaces mark word boundaries. If ``known_ngrams`` is given, start positions that can't match any
    of them are pruned.
    """
    buffer = Buffer.of(words, before=b" ", after=b" ")
    padded = np.append(buffer.data, np.zeros(8, np.uint8))
    windows = np.ndarray(len(buffer.data), "<u8", padded, strides=1)
    word_indices = lengths_to_parent_indices(np.diff(buffer.offsets)).astype(np.int32)
    starts = np.arange(len(word_indices), dtype=np.int32)
    word_ends = buffer.offsets[1:].astype(np.int32)
    for size in _NGRAM_LENGTHS:
        mask = np.uint64(256**size - 1)
        starts = starts[starts + size <= word_ends[word_indices[starts]]]
        if known_ngrams is not None:
            starts = starts[
                np.asarray(
                    pc.is_in(windows[starts] & mask, pa.array(known_ngrams & mask))
                )
            ]
        yield word_indices[starts], windows[starts] & mask


def _enrichment(toxic: np.ndarray, total: np.ndarray, prior_odds: float) -> np.ndarray:
    """Return the Wilson lower bound on each feature's toxic-to-clean frequency ratio."""
    z_squared = _STANDARD_ERRORS**2
    total = np.maximum(total, 1)
    margin = _STANDARD_ERRORS * np.sqrt(toxic * (total - toxic) / total + z_squared / 4)
    lower_bound = (toxic + z_squared / 2 - margin) / (total + z_squared)
    return lower_bound / (1 - lower_bound) / prior_odds


def _select_enriched_features(enrichment: np.ndarray) -> np.ndarray:
    enriched = np.flatnonzero(enrichment >= _MIN_ENRICHMENT)
    return enriched[
        np.argsort(-enrichment[enriched], kind="stable")[:_MAX_ENRICHED_FEATURES]
    ]


@dataclass(frozen=True)
class Inputs:
    """Encoded words: each word's vocabulary ID (0 if out of vocabulary) and its n-gram IDs."""

    words: np.ndarray
    gram_offsets: np.ndarray
    grams: np.ndarray

    def take(self, indices: np.ndarray) -> "Inputs":
        starts = self.gram_offsets[indices]
        counts = self.gram_offsets[indices + 1] - starts
        return Inputs(
            self.words[indices],
            lengths_to_offsets(counts),
            self.grams[concat_ranges(starts, counts)],
        )


@dataclass(frozen=True)
class Vocabulary:
    """Selected word and n-gram features. An enriched feature's evidence is its log enrichment."""

    words: pa.Array
    word_evidence: np.ndarray
    grams: np.ndarray
    gram_evidence: np.ndarray

    @classmethod
    def select(
        cls, tokens: pa.Array, toxic: np.ndarray, total: np.ndarray
    ) -> "Vocabulary":
        """Select features from distinct ``tokens``, given their counts in toxic and all texts."""
        prior_odds = (toxic.sum() + 1) / (total.sum() - toxic.sum() + 1)
        lowercased = _to_lowercase(tokens).dictionary_encode()
        toxic, total = (
            np.bincount(lowercased.indices.to_numpy(), count)
            for count in (toxic, total)
        )
        word_enrichment = _enrichment(toxic, total, prior_odds)
        word_ids = np.union1d(
            _select_enriched_features(word_enrichment),
            np.argsort(-total, kind="stable")[:_NUM_COMMON_WORDS],
        )

        ngrams, ngram_enrichment = [], []
        for word_indices, packed in _extract_ngrams(lowercased.dictionary):
            codes, distinct = factorize(packed)
            counts = (
                np.bincount(codes, count[word_indices]) for count in (toxic, total)
            )
            enrichment = _enrichment(*counts, prior_odds)
            enriched_indices = _select_enriched_features(enrichment)
            ngrams.append(distinct[enriched_indices])
            ngram_enrichment.append(enrichment[enriched_indices])
        word_evidence = np.log(
            np.where(word_enrichment < _MIN_ENRICHMENT, 1, word_enrichment)
        )[word_ids]
        ngram_evidence = np.log(np.concatenate(ngram_enrichment))
        selected_words = lowercased.dictionary.take(word_ids)
        return cls(
            selected_words, word_evidence, np.concatenate(ngrams), ngram_evidence
        )

    def inputs(self, tokens: pa.Array) -> Inputs:
        """Encode ``tokens`` as word and n-gram IDs, ignoring case."""
        lowercased = _to_lowercase(tokens)
        known_ngrams = pa.array(self.grams)
        word_ids = pc.index_in(lowercased, self.words).fill_null(-1).to_numpy() + 1
        word_indices, packed = map(
            np.concatenate, zip(*_extract_ngrams(lowercased, self.grams))
        )
        ngram_ids = pc.index_in(packed, known_ngrams).fill_null(-1).to_numpy()
        word_indices = word_indices[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]
        offsets = lengths_to_offsets(
            np.bincount(word_indices, minlength=len(lowercased))
        )
        return Inputs(
            word_ids, offsets, ngram_ids[np.argsort(word_indices, kind="stable")]
        )

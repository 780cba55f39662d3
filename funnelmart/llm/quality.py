"""Quality filtering with two fixed thresholds and boosted trees over per-document statistics.

Words are delimited by ASCII whitespace. Statistics and scores are computed in a single pass over
the texts, with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from funnelmart.llm.arrays import factorize, to_struct_array
from funnelmart.llm.boosting import BoostingConfig, Forest, fit_forest
from funnelmart.llm.frames import (
    bounded_sample,
    collect_examples,
    make_text_udf,
    with_struct_fields,
)
from funnelmart.llm.words import WHITE_SPACE, Words, split_words

SYMBOLS = b"#*$%&|<>"
STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any three-word window that occurs more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_short_words": "words of up to three bytes, as most function words are",
    "n_echoed_words": "words that equal the word before",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits",
    "n_exclamations": "exclamation marks",
}
_STATISTICS_TYPE = ", ".join(f"{name} long" for name in STATISTICS)

# Each feature is a ratio of two statistics, which normalizes it for document length.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "echoed_word_share": ("n_echoed_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}
# Increasing these features must never raise the quality score, regardless of the training labels.
MONOTONIC_CONSTRAINTS = {
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "echoed_word_share": -1,
    "capital_share": -1,
    "exclamations_per_word": -1,
}


def _count_distinct_per_text(
    text_indices: np.ndarray, ids: np.ndarray, num_texts: int
) -> np.ndarray:
    _, distinct_pairs = factorize(text_indices << 32 | ids)
    return np.bincount(distinct_pairs >> 32, minlength=num_texts)


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    text_indices = words.owners()
    ids = words.ids
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_ids, _ = factorize(
        (text_indices[starts] * vocab_size + ids[starts]) * vocab_size + ids[starts + 1]
    )
    trigram_ids, _ = factorize(bigram_ids * vocab_size + ids[starts + 2])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(len(words.ids), bool)
    covered[repeated_starts[:, None] + np.arange(3)] = True
    return covered


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts, WHITE_SPACE)
    lines = split_words(texts, b"\n")
    buffer = words.buffer
    text_indices = words.owners()
    byte_lengths = words.ends - words.starts
    non_blank = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    distinct_lines = _count_distinct_per_text(
        lines.owners()[non_blank], lines.ids[non_blank], len(texts)
    )
    return {
        "n_words": words.counts(),
        "word_chars": words.total(byte_lengths) - buffer.count(buffer.continuations()),
        "n_symbols": buffer.count(buffer.holds(SYMBOLS)),
        "n_dup_lines": lines.total(non_blank) - distinct_lines,
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_lines": lines.total(non_blank),
        "n_distinct_words": _count_distinct_per_text(
            text_indices, words.ids, len(texts)
        ),
        "n_short_words": words.total(byte_lengths <= 3),
        "n_echoed_words": words.total(
            np.diff(text_indices << 32 | words.ids, prepend=-1) == 0
        ),
        "n_capitals": buffer.count(
            (buffer.data >= ord("A")) & (buffer.data <= ord("Z"))
        ),
        "n_digits": buffer.count((buffer.data >= ord("0")) & (buffer.data <= ord("9"))),
        "n_exclamations": buffer.count(buffer.data == ord("!")),
    }


def _build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in FEATURES.values()
    ]
    return np.column_stack(ratios)


def statistics(text: Column | str) -> Column:
    """Compute a text's ``STATISTICS`` as a struct. All fields are 0 for a null or empty text."""
    return make_text_udf(
        lambda texts: to_struct_array(**_compute_statistics(texts)), _STATISTICS_TYPE
    )(text)


@dataclass(frozen=True)
class QualityRules:
    """A quality model with thresholds on word count, repetition and model score."""

    forest: Forest
    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = 0.5

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        counts = _compute_statistics(texts)
        score = self.forest.probability(_build_feature_matrix(counts))
        repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < self.min_words) | repetitive
        passed = ~base_failed & (score >= self.min_score)
        return to_struct_array(
            **counts, base_failed=base_failed, quality_score=score, kept=passed
        )

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of ``STATISTICS``, ``base_failed``, ``quality_score`` and ``kept``."""
        schema = f"{_STATISTICS_TYPE}, base_failed boolean, quality_score double, kept boolean"
        return make_text_udf(self._verdicts, schema)(text)


def train_quality_rules(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 20_000,
    monotonic: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityRules:
    """Train boosted trees on at most ``max_examples`` documents labelled good (1) or bad (0).

    ``monotonic`` sets a monotonic constraint, 1 or -1, on any of the ``FEATURES``. Labels that are
    null or match no document are ignored. With no usable labels, every score is 0.5 and only the
    fixed thresholds take effect.
    """
    if unknown := set(monotonic) - set(FEATURES):
        raise ValueError(f"unknown features: {sorted(unknown)}")
    valid_labels_df = labels_df.select(key, col(label).cast("int")).dropna()
    sample = bounded_sample(valid_labels_df, max_examples)
    examples = collect_examples(
        docs_df, sample, statistics(text), max_examples
    ).flatten()
    counts = {name: examples[f"inputs.{name}"].to_numpy() for name in STATISTICS}
    constraints = [monotonic.get(name, 0) for name in FEATURES]
    forest = fit_forest(
        _build_feature_matrix(counts),
        examples["label"].to_numpy(),
        constraints,
        boosting,
    )
    return QualityRules(forest)


def with_quality(
    docs_df: DataFrame, rules: QualityRules, text: str = "text"
) -> DataFrame:
    """Add the ``STATISTICS``, ``base_failed``, ``quality_score`` and ``kept`` to every row.

    A null or empty text has no words, so it fails the fixed thresholds. Long texts are not
    truncated, duplicate rows get identical results, and input columns with these names are replaced.
    """
    return with_struct_fields(docs_df, rules.verdict(text))


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules, text: str = "text"
) -> DataFrame:
    """Filter to the rows that ``with_quality`` marks as ``kept``, preserving the input schema."""
    return docs_df.where(rules.verdict(text)["kept"])

"""Toxicity scoring: a recurrent network scores sliding windows, and each text takes the maximum.

The network is trained in memory on a bounded sample. Inference runs in a single pass with no
shuffle. The text is the only input feature.
"""

import warnings
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    make_valid_utf8,
    median,
    octet_length,
    xxhash64,
)

from funnelmart.llm.arrays import (
    factorize,
    lengths_to_parent_indices,
    concat_ranges,
    sigmoid,
    to_struct_array,
)
from funnelmart.llm.frames import (
    MEGABYTE,
    bounded_sample,
    join_labelled_examples,
    limit_by_hash,
    make_text_udf,
    with_struct_fields,
)
from funnelmart.llm.recurrent import (
    Adam,
    Weights,
    compute_gradients,
    init_weights,
    window_logits,
)
from funnelmart.llm.vocabulary import Inputs, Vocabulary
from funnelmart.llm.words import Words, split_normalized_words
from funnelmart.sources.scratch import discarding_intermediates, materialize

THRESHOLD = 0.7

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Up to ``examples_per_label`` texts are sampled per label, and the shortest that together fit in
    ``bytes_per_label`` are used for training, untruncated. A text longer than both
    ``long_text_bytes`` and twice its label's median is excluded, as it would outweigh the others.
    These limits do not apply to scoring.
    """

    window_words: int = 32
    stride: int = 24
    embedding_size: int = 8
    hidden_size: int = 16
    examples_per_label: int = 2000
    bytes_per_label: int = 5 * MEGABYTE
    long_text_bytes: int = 16_384
    steps: int = 200
    texts_per_label_and_step: int = 16
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window_words:
            raise ValueError(
                "the stride must be positive, and leave no word between two windows"
            )


class _Windows(NamedTuple):
    """Sliding windows of words, each with a text index, a start offset and a column of word IDs."""

    owners: np.ndarray
    starts: np.ndarray
    words: np.ndarray

    @classmethod
    def over(
        cls, words: Words, text_indices: np.ndarray, settings: TrainingConfig
    ) -> "_Windows":
        """Build windows over the given texts, shifting each text's last window back to fill it."""
        size = settings.window_words
        stride = settings.stride
        lengths = words.counts()[text_indices]
        max_starts = np.maximum(lengths - size, 0)
        counts = np.where(lengths > 0, -(-max_starts // stride) + 1, 0)
        parent_indices = lengths_to_parent_indices(counts)
        starts = np.minimum(
            concat_ranges(0, counts) * stride, max_starts[parent_indices]
        )
        positions = starts + np.arange(size)[:, None]
        ids = words.ids.take(
            positions + words.first[text_indices][parent_indices], mode="clip"
        )
        return cls(
            parent_indices,
            starts,
            np.where(positions < lengths[parent_indices], ids, -1),
        )

    def highest(self, logits: np.ndarray) -> np.ndarray:
        """Return the index of the highest-logit window per non-empty text, taking the first on ties."""
        group_starts = np.flatnonzero(np.diff(self.owners, prepend=-1))
        return np.lexsort((-logits, self.owners))[group_starts]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with its vocabulary and window settings."""

    vocabulary: Vocabulary
    weights: Weights
    settings: TrainingConfig

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the ``score``, ``n_windows`` and ``worst_window`` start offset of each text."""
        words = split_normalized_words(texts)
        windows = _Windows.over(words, np.arange(len(texts)), self.settings)
        logits = window_logits(
            self.weights, self.vocabulary.inputs(words.distinct), windows.words
        )
        top_windows = windows.highest(logits)
        has_words = words.counts() > 0
        score = np.zeros(len(texts))
        start = np.zeros(len(texts), np.int64)
        score[has_words], start[has_words] = (
            sigmoid(logits[top_windows]),
            windows.starts[top_windows],
        )
        counts = np.bincount(windows.owners, minlength=len(texts))
        return to_struct_array(
            score=score, n_windows=counts, worst_window=pa.array(start, mask=~has_words)
        )

    def assessment(self, text: Column | str) -> Column:
        """Apply ``assess`` as a UDF and return the result as a struct column."""
        schema = "score double, n_windows long, worst_window long"
        return make_text_udf(self.assess, schema, 2 * MEGABYTE)(make_valid_utf8(text))


def _novel_trigram_mask(words: Words, labels: np.ndarray) -> np.ndarray:
    """Flag each word that is part of a trigram's first occurrence within its label."""
    hashes = np.repeat(labels.astype(np.uint64), words.counts())
    for shift in range(3):
        hashes *= _HASH_MULTIPLIER
        hashes += np.roll(words.ids, -shift).view(np.uint32)
    starts = np.unique(hashes, return_index=True)[1]
    starts = starts[
        starts + 3 <= words.first[np.searchsorted(words.first, starts, side="right")]
    ]
    is_novel = np.repeat(words.counts() < 3, words.counts())
    for shift in range(3):
        is_novel[starts + shift] = True
    return is_novel


def _prune_unused_inputs(
    inputs: Inputs, windows: np.ndarray
) -> tuple[Inputs, np.ndarray]:
    """Return only the inputs used by ``windows``, and the windows with word IDs remapped to match."""
    codes, used_ids = factorize(np.append(-1, windows))
    return inputs.take(used_ids[1:]), codes[1:].reshape(windows.shape) - 1


def fit_network(
    texts: pa.Array, labels: np.ndarray, settings: TrainingConfig
) -> ToxicityModel:
    """Train in memory, backpropagating through each text's highest-scoring window at each step.

    Duplicates are not independent evidence, so only the first occurrence of a passage counts, and
    mostly duplicated texts are excluded. Unless both classes remain, the model predicts a constant
    score that reflects the remaining class, or a low score if there are no examples.
    """
    rng = np.random.default_rng(settings.seed)
    words = split_normalized_words(texts)
    labels = (labels > 0).astype(np.int64)
    is_novel = _novel_trigram_mask(words, labels)
    is_novel_toxic = is_novel & np.repeat(labels > 0, words.counts())
    counts = (np.bincount(words.ids, mask) for mask in (is_novel_toxic, is_novel))
    vocabulary = Vocabulary.select(words.distinct, *counts)
    weights = init_weights(
        vocabulary, settings.embedding_size, settings.hidden_size, rng
    )

    is_mostly_novel = 2 * words.total(is_novel) > words.counts()
    clean, toxic = (
        np.flatnonzero(is_mostly_novel & (labels == label)) for label in (0, 1)
    )
    if not len(clean) or not len(toxic):
        weights["heads"][:] = 0
        weights["offset"][:] = np.log((len(toxic) + 0.01) / (len(clean) + 1))
        return ToxicityModel(vocabulary, weights, settings)

    inputs = vocabulary.inputs(words.distinct)
    optimizer = Adam(weights, settings.weight_decay)
    for step in range(settings.steps):
        size = settings.texts_per_label_and_step
        batch = np.append(rng.choice(clean, size), rng.choice(toxic, size))
        text_indices, inverse = np.unique(batch, return_inverse=True)
        windows = _Windows.over(words, text_indices, settings)
        top_windows = windows.highest(
            window_logits(weights, *_prune_unused_inputs(inputs, windows.words))
        )
        batch_inputs = _prune_unused_inputs(
            inputs, windows.words[:, top_windows[inverse]]
        )
        gradients = compute_gradients(weights, *batch_inputs, labels[batch])
        optimizer.step(
            gradients, settings.learning_rate * min(1, 2 - 2 * step / settings.steps)
        )
    return ToxicityModel(vocabulary, weights, settings)


def _limit_to_byte_budget(examples: DataFrame, settings: TrainingConfig) -> pa.Table:
    """Fill each label's byte budget with its shortest texts, which carry the most signal per byte."""
    sized = examples.withColumns(
        {"size": octet_length("inputs"), "tie": xxhash64("inputs")}
    )
    sort_keys = ["label", "size", "id", "tie"]
    by_label = Window.partitionBy("label")
    max_size = greatest(
        lit(settings.long_text_bytes), 2 * median("size").over(by_label)
    )
    within_budget = (
        F.sum("size").over(by_label.orderBy(sort_keys)) <= settings.bytes_per_label
    )
    sizes = sized.select(sort_keys).withColumn(
        "fits", within_budget & (col("size") <= max_size)
    )
    selected = sized.join(sizes.where("fits"), sort_keys, "left_semi").select(
        examples.columns
    )
    table = limit_by_hash(selected, 2 * settings.examples_per_label).toArrow()
    for (label,) in examples.select("label").distinct().take(2):
        if label not in table["label"].to_numpy():
            message = f"nothing is learnt, as every text labelled {label} exceeds bytes_per_label"
            warnings.warn(message, stacklevel=2)
    return table


@discarding_intermediates()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingConfig = TrainingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on a bounded sample of the documents that ``labels`` marks toxic (1) or clean (0).

    Null labels, labels without a matching document and null texts are ignored. Training is
    deterministic regardless of row order or partitioning, and handles long texts the same way as
    short ones. Warns if no text of a label fits the byte budget, as the model is then constant.
    """
    valid_labels = labels.select(key, col(label).cast("int")).dropna()
    limit = settings.examples_per_label
    clean, toxic = (
        bounded_sample(valid_labels.where(valid_labels[1] == value), limit)
        for value in (0, 1)
    )
    sampled = join_labelled_examples(
        docs, clean.union(toxic), make_valid_utf8(text)
    ).dropna()
    examples = _limit_to_byte_budget(materialize(sampled), settings)
    return fit_network(
        examples["inputs"].combine_chunks(), examples["label"].to_numpy(), settings
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_windows`` and ``worst_window`` to every row.

    ``worst_window`` is the word offset of the highest-scoring window, taking the first on ties.
    Null texts and texts without words have no windows and score 0. Long texts are not truncated,
    duplicate rows get the same score, and existing columns with these names are overwritten.
    """
    return with_struct_fields(docs, model.assessment(text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input schema."""
    return docs.where(model.assessment(text)["score"] < threshold)

"""A bidirectional GRU (Cho et al., 2014) with attention pooling, implemented in NumPy.

The network scores windows of words. Each word's embedding is concatenated with the pooled
embeddings of its character n-grams. A GRU runs over the window in each direction, and the
attention-weighted mean of the combined hidden states gives the window's logit.

Windows are matrices with one column per window, holding indices into ``Inputs`` or -1 for padding.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from funnelmart.llm.arrays import sigmoid
from funnelmart.llm.vocabulary import Inputs, Vocabulary

Weights = dict[str, np.ndarray]

_DIRECTION_SLICES = (slice(None), slice(None, None, -1))
# Windows per batch, sized so that their hidden states fit in the CPU cache.
_WINDOW_BATCH_SIZE = 512


def init_weights(
    vocabulary: Vocabulary,
    embedding_dim: int,
    hidden_dim: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialize small random weights, with one path passing vocabulary evidence to the output.

    Gradients flow only through a document's highest-scoring window, so training must start with
    roughly the right window scoring highest.
    """
    weights = {
        "words": rng.normal(0, 0.02, (len(vocabulary.words) + 1, embedding_dim)),
        "grams": rng.normal(0, 0.02, (len(vocabulary.grams), embedding_dim)),
        # Indexed by direction, then by update gate, reset gate and candidate state.
        "input": rng.normal(
            0, (2 * embedding_dim) ** -0.5, (2, 3, 2 * embedding_dim, hidden_dim)
        ),
        "state": rng.normal(0, 0.5 * hidden_dim**-0.5, (2, 3, hidden_dim, hidden_dim)),
        "bias": np.zeros((2, 3, 1, hidden_dim)),
        # Projects a hidden state to its attention score and its logit.
        "heads": rng.normal(0, 0.1, (2, hidden_dim, 2)),
        "offset": np.array([-1.0]),
    }
    weights["words"][1:, 0] += vocabulary.word_evidence / 2
    weights["grams"][:, 0] += vocabulary.gram_evidence / 2
    weights["input"][:, 2, [0, embedding_dim], 0] = 1
    weights["heads"][:, 0] = 2
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _gram_pooling(inputs: Inputs) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the words that have n-grams, and their n-gram counts."""
    counts = np.diff(inputs.gram_offsets)
    word_indices = np.flatnonzero(counts)
    return word_indices, counts[word_indices]


def _embed(weights: Weights, inputs: Inputs) -> np.ndarray:
    """Return one embedding per word, followed by a zero vector for padding."""
    embedding_dim = weights["words"].shape[1]
    embeddings = np.zeros(
        (len(inputs.words) + 1, 2 * embedding_dim), weights["words"].dtype
    )
    embeddings[:-1, :embedding_dim] = weights["words"][inputs.words]
    word_indices, counts = _gram_pooling(inputs)
    sums = np.add.reduceat(
        weights["grams"][inputs.grams], inputs.gram_offsets[word_indices]
    )
    embeddings[word_indices, embedding_dim:] = sums / np.sqrt(counts)[:, None]
    return embeddings


class _RecurrentStep(NamedTuple):
    word: np.ndarray
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposed: np.ndarray
    state: np.ndarray


def _run_recurrence(
    weights: Weights, direction: int, embeddings: np.ndarray, windows: np.ndarray
) -> Iterator[_RecurrentStep]:
    """Run the GRU in one direction, yielding each time step's activations in processing order."""
    state = np.zeros((windows.shape[1], weights["state"].shape[-1]), embeddings.dtype)
    bias = np.repeat(weights["bias"][direction], len(state), axis=1)
    for word_indices in windows[_DIRECTION_SLICES[direction]]:
        step_input = embeddings.take(word_indices, axis=0)
        prev_state = state
        input_proj = step_input @ weights["input"][direction]
        state_proj = prev_state @ weights["state"][direction]
        input_proj += bias
        update, reset = sigmoid(input_proj[:2] + state_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * state_proj[2])
        state = candidate + update * (prev_state - candidate)
        yield _RecurrentStep(
            step_input, prev_state, update, reset, state_proj[2], candidate, state
        )


def _attention_pool(
    weights: Weights, steps_by_direction, windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pooled logit per window, and the attention weight and logit per word."""
    heads = sum(
        np.stack([step.state @ weights["heads"][direction] for step in steps])[
            _DIRECTION_SLICES[direction]
        ]
        for direction, steps in enumerate(steps_by_direction)
    )
    scores = np.where(windows < 0, -np.inf, heads[..., 0])
    logits = heads[..., 1] + weights["offset"]
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (attention * logits).sum(axis=0), attention, logits


def window_logits(weights: Weights, inputs: Inputs, windows: np.ndarray) -> np.ndarray:
    """Compute the logit of each window."""
    embeddings = _embed(weights, inputs)
    logits = np.empty(windows.shape[1])
    for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
        batch = windows[:, start : start + _WINDOW_BATCH_SIZE]
        steps_by_direction = [
            _run_recurrence(weights, direction, embeddings, batch)
            for direction in (0, 1)
        ]
        logits[start : start + _WINDOW_BATCH_SIZE] = _attention_pool(
            weights, steps_by_direction, batch
        )[0]
    return logits


def compute_gradients(
    weights: Weights, inputs: Inputs, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the windows' mean logistic loss by backpropagation through time."""
    embeddings = _embed(weights, inputs)
    steps_by_direction = [
        list(_run_recurrence(weights, direction, embeddings, windows))
        for direction in (0, 1)
    ]
    pooled, attention, logits = _attention_pool(weights, steps_by_direction, windows)
    d_logits = attention * ((sigmoid(pooled) - labels) / len(labels)).astype(
        embeddings.dtype
    )
    d_heads = np.stack((d_logits * (logits - pooled), d_logits), axis=-1)

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["offset"] += d_logits.sum()
    d_embeddings = np.zeros_like(embeddings)
    for direction, (order, steps) in enumerate(
        zip(_DIRECTION_SLICES, steps_by_direction)
    ):
        d_state, d_words = 0, []
        for step, d_head in zip(reversed(steps), d_heads[order][::-1]):
            grads["heads"][direction] += step.state.T @ d_head
            d_state = d_state + d_head @ weights["heads"][direction].T
            d_update = (
                d_state
                * (step.before - step.proposed)
                * step.update
                * (1 - step.update)
            )
            d_candidate = d_state * (1 - step.update) * (1 - step.proposed**2)
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_input_proj = np.array((d_update, d_reset, d_candidate))
            d_state_proj = np.array((d_update, d_reset, d_candidate * step.reset))
            grads["bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
            grads["input"][direction] += step.word.T @ d_input_proj
            grads["state"][direction] += step.before.T @ d_state_proj
            d_words.append((d_input_proj @ weights["input"][direction].mT).sum(axis=0))
            d_state = d_state * step.update + (
                d_state_proj @ weights["state"][direction].mT
            ).sum(axis=0)
        np.add.at(d_embeddings, windows[order][::-1], np.array(d_words))

    d_words, d_pooled_grams = np.hsplit(d_embeddings[:-1], 2)
    word_indices, counts = _gram_pooling(inputs)
    np.add.at(grads["words"], inputs.words, d_words)
    d_grams = np.repeat(
        d_pooled_grams[word_indices] / np.sqrt(counts)[:, None], counts, axis=0
    )
    np.add.at(grads["grams"], inputs.grams, d_grams.astype(embeddings.dtype))
    return grads


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates weights in place."""

    def __init__(self, weights: Weights, weight_decay: float):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, grad in grads.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            weight = self._weights[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-6
            weight -= learning_rate * (
                first_moment / (1 - 0.9**self._steps) / denominator
                + self._decay * weight
            )

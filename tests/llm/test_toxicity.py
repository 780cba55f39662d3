"""Tests for the toxicity classifier. Made-up words stand in for toxic terms."""

import random

import numpy as np
import pyarrow as pa
import pytest

from funnelmart.llm.recurrent import compute_gradients, init_weights, window_logits
from funnelmart.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    fit_network,
    train_toxicity_model,
    with_toxicity,
)
from funnelmart.llm.words import split_normalized_words
from tests.llm.support import EDGE_CASE_TEXTS, column, documents, prose
from tests.support import make_df, collect_sorted_rows

FAST_TRAINING = TrainingConfig(steps=60)


def example(at):
    """Generate a text. Every fourth has two toxic terms: a fixed word or a stem with a random suffix."""
    rng = random.Random(at)
    words = prose(at, 40 + at % 100).split(" ")
    for _ in range(2 * (at % 4 == 0)):
        toxic_term = "snarf" if at % 8 else "grox" + prose(rng.random(), 1)
        words.insert(rng.randrange(len(words)), toxic_term)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (400, None),
        (None, 1),
        (9999, 1),
    ]
    return documents(spark, list(map(example, range(600)))), make_df(
        spark, "doc_id long, toxic int", labels
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_toxicity_model(*corpus, FAST_TRAINING)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.3, values.shape)
        for name, values in init_weights(model.vocabulary, 3, 4, rng).items()
    }
    inputs = model.vocabulary.inputs(pa.array([b"snarf", b"groxa", b"ba", b"unheard"]))
    windows = np.array([[0, 2, 1, 3, 2], [3, 1, 2, -1, -1]]).T
    labels = np.array([1, 0])

    def compute_loss(name, delta):
        logits = window_logits(
            {**weights, name: weights[name] + delta}, inputs, windows
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in compute_gradients(weights, inputs, windows, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        finite_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert finite_diff and (gradient * delta).sum() == pytest.approx(
            finite_diff, rel=1e-4
        ), name


def test_drop_toxic_generalizes_to_unlabelled_documents(corpus, model):
    non_toxic_df = drop_toxic(corpus[0].where("doc_id >= 400"), model)
    assert collect_sorted_rows(non_toxic_df, "doc_id") == [
        (doc_id,) for doc_id in range(400, 600) if doc_id % 4
    ]


def test_detects_toxic_terms_and_unseen_variants_at_either_end_of_long_text(
    spark, model
):
    long_text = prose("long", 50_000)
    texts = [
        long_text,
        f"SNARF, snarf {long_text}",
        f"{long_text} groxish Groxers",
        "snarf snarf",
    ]
    scored_df = with_toxicity(documents(spark, texts), model)
    assert [score >= THRESHOLD for score in column(scored_df, "score")] == [
        False,
        True,
        True,
        True,
    ]
    assert column(scored_df, "worst_window")[1:] == [0, 50_002 - 32, 0]


def test_sliding_windows_overlap_and_cover_last_word(model):
    texts = pa.array(["ba " * n_words for n_words in (0, 1, 32, 33, 56, 57)])
    assert model.assess(texts).field("n_windows").to_pylist() == [0, 1, 1, 2, 2, 3]


def test_score_is_independent_of_other_rows_in_batch(model):
    texts = pa.array([*EDGE_CASE_TEXTS, example(0), example(1)])
    batch_scores = model.assess(texts).field("score").to_pylist()
    single_row_scores = [
        model.assess(texts[i : i + 1]).field("score")[0].as_py()
        for i in range(len(texts))
    ]
    assert batch_scores == pytest.approx(single_row_scores, abs=1e-5)
    assert batch_scores[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in batch_scores
    )


def test_training_is_independent_of_row_order(corpus, model):
    docs, labels = (df.orderBy(df.columns[1]).repartition(3) for df in corpus)
    retrained_model = train_toxicity_model(docs, labels, FAST_TRAINING)
    assert all(
        np.array_equal(retrained_model.weights[name], model.weights[name])
        for name in model.weights
    )


def test_near_duplicate_toxic_texts_do_not_add_benign_words_to_vocabulary():
    near_duplicates = [f"A harmless aside. {example(0)} {i}" for i in range(100)]
    labels = np.array([i % 4 == 0 for i in range(200)] + [True] * 100)
    fitted_model = fit_network(
        pa.array([*map(example, range(200)), *near_duplicates]),
        labels,
        TrainingConfig(steps=0),
    )
    assert {"snarf", "harmless"} & set(fitted_model.vocabulary.words.to_pylist()) == {
        "snarf"
    }


@pytest.mark.parametrize("examples", [0, 20])
def test_model_trained_without_toxic_examples_flags_nothing(examples):
    texts = pa.array([prose(seed) for seed in range(examples)], pa.string())
    fitted_model = fit_network(texts, np.zeros(examples), FAST_TRAINING)
    assert fitted_model.assess(pa.array([example(0)])).field("score")[0].as_py() < 0.05


def reference_logit(model, words):
    """Compute one window's logit by running the GRU word by word. Short windows are zero-padded."""
    weights, direction_outputs = model.weights, []

    def embed_word(word):
        inputs = model.vocabulary.inputs(pa.array([word]))
        ngram_embedding = (
            weights["grams"][inputs.grams].sum(axis=0)
            / max(len(inputs.grams), 1) ** 0.5
        )
        return np.append(weights["words"][inputs.words[0]], ngram_embedding)

    embeddings = np.pad(list(map(embed_word, words)), ((0, 32 - len(words)), (0, 0)))
    for direction, step in enumerate((1, -1)):
        state = np.zeros(model.settings.hidden_size)
        outputs = []
        for embedding in embeddings[::step]:
            input_proj = (
                embedding @ weights["input"][direction]
                + weights["bias"][direction, :, 0]
            )
            hidden_proj = state @ weights["state"][direction]
            update_gate, reset_gate = 1 / (
                1 + np.exp(-input_proj[:2] - hidden_proj[:2])
            )
            state = update_gate * state + (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            outputs.append(state @ weights["heads"][direction])
        direction_outputs.append(outputs[::step][: len(words)])
    attention, logits = np.sum(direction_outputs, axis=0).T
    return np.average(logits, weights=np.exp(attention)) + weights["offset"][0]


def test_scores_match_reference_implementation(spark, model):
    texts = ["snarf", "École two", *map(example, range(400, 409))]
    expected = []
    for text in texts:
        tokenized = split_normalized_words(pa.array([text]))
        words = tokenized.distinct.take(tokenized.ids).to_pylist()
        last_start = max(len(words) - 32, 0)
        max_logit = max(
            reference_logit(model, words[start : start + 32])
            for start in [*range(0, last_start, 24), last_start]
        )
        expected.append(1 / (1 + np.exp(-max_logit)))
    scored_df = with_toxicity(documents(spark, texts), model)
    assert column(scored_df, "score") == pytest.approx(expected, abs=1e-4)


def test_trains_on_long_texts_and_warns_when_all_exceed_sample_budget(spark):
    def make_long_text(at):
        return (" snarf " if at % 2 else " ").join(
            prose((at, part), 600) for part in range(5)
        )

    docs = documents(spark, list(map(make_long_text, range(100))))
    labels = make_df(
        spark, "doc_id long, toxic int", [(doc_id, doc_id % 2) for doc_id in range(80)]
    )
    non_toxic_df = drop_toxic(
        docs, train_toxicity_model(docs, labels, TrainingConfig(steps=30))
    )
    assert collect_sorted_rows(non_toxic_df, "doc_id") == [
        (doc_id,) for doc_id in range(0, 100, 2)
    ]
    with pytest.warns(UserWarning, match="exceeds bytes_per_label"):
        train_toxicity_model(docs, labels, TrainingConfig(bytes_per_label=10_000))

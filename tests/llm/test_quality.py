"""Tests for document quality rules."""

import re
from collections import Counter

import pytest

from funnelmart.llm.quality import drop_low_quality, train_quality_rules, with_quality
from tests.llm.support import EDGE_CASE_TEXTS, column, documents, prose
from tests.support import make_df, collect_sorted_rows

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_statistics(text):
    def tokenize(raw_text):
        return re.findall(r"[^\x20\x09-\x0D]+", raw_text)

    words = tokenize(text)
    lines = [line for line in text.split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_quality_rules(
        documents(spark, []), make_df(spark, "doc_id long, quality int", [])
    )


def test_statistics_match_reference(spark, untrained):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d",
        "a b",
        "c a b c",
        "x x x x",
        prose(1, 200_000),
    ]
    texts += [prose(seed % 20, 300) for seed in range(40)]
    scored_df = with_quality(documents(spark, texts).coalesce(1), untrained)
    expected = [(i, *reference_statistics(text or "")) for i, text in enumerate(texts)]
    assert collect_sorted_rows(scored_df, "doc_id", *BASE_STATISTICS) == expected


def test_base_thresholds_at_boundary_values(spark, untrained):
    def make_text(n_distinct, n_repeated=0):
        return " ".join([f"w{i}" for i in range(n_distinct)] + ["x"] * n_repeated)

    texts = [make_text(49), make_text(50), make_text(30, 30), make_text(30, 31), None]
    scored_df = with_quality(documents(spark, texts), untrained)
    assert column(scored_df, "base_failed") == [True, False, False, True, True]
    assert column(scored_df, "kept") == [False, True, True, False, False]


def test_drops_unlabelled_low_quality_rows_that_pass_base_thresholds(spark):
    def make_text(i):
        clean_text = prose(i, 60 + i % 200)
        return {0: clean_text.upper(), 1: clean_text.replace(" ", " | ")}.get(
            i % 6, clean_text
        )

    docs = documents(spark, [make_text(i) for i in range(600)])
    label_rows = [(i, int(i % 6 > 1)) for i in range(400)] + [
        (400, None),
        (None, 0),
        (9999, 0),
    ]
    labels_df = make_df(spark, "doc_id long, quality int", label_rows)
    filtered_df = drop_low_quality(
        docs, train_quality_rules(docs, labels_df, max_examples=300)
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (i,) for i in range(600) if i % 6 > 1
    ]


def test_monotonic_constraint_prevents_symbols_from_raising_score(spark):
    texts = [prose(i // 2).replace("a", "#" if i % 2 else "a") for i in range(200)]
    docs = documents(spark, texts)
    labels_df = make_df(
        spark, "doc_id long, quality int", [(i, i % 2) for i in range(200)]
    )
    scores = column(
        with_quality(docs, train_quality_rules(docs, labels_df)), "quality_score"
    )
    assert all(noisy <= clean for clean, noisy in zip(scores[::2], scores[1::2]))
    with pytest.raises(ValueError, match="unknown features"):
        train_quality_rules(docs, labels_df, monotonic={"charm": 1})

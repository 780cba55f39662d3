"""Tests for the source divergence audit."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Row
from pyspark.sql.functions import lit

from funnelmart.llm.divergence import AuditConfig, audit_sources
from funnelmart.llm.term_vectors import batch_languages
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import get_executed_plan, make_df, collect_sorted_rows

DOCS_SCHEMA = "lang string, source string, text string"
ROWS = [
    *(("xx", f"site {i % 7}", prose(i % 50, 60)) for i in range(70)),
    ("xx", "long", prose("long", 30_000)),
    ("xx", "wordless", "123 ..."),
    *(
        (lang, source, text)
        for lang, source in ((None, None), ("", "é"))
        for text in EDGE_CASE_TEXTS
    ),
    *[(None, "", "ÉCOLE École école2école ｚ 😀")] * 3,
    # Languages with an empty vocabulary: one has too few documents, the other no shared terms.
    ("rare", "a", "word"),
    ("rare", "b", "word word word"),
    *(("thin", source, source) for source in "abc"),
]


def reference_audit(rows, config):
    docs_by_lang = defaultdict(list)
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        docs_by_lang[lang or ""].append((source or "", terms))

    def to_distribution(counts, vocab):
        total = sum(counts[term] + config.smoothing for term in vocab)
        return {
            term: 1 + 10**9 * (counts[term] + config.smoothing) // total
            for term in vocab
        }

    def chi_square(p, q):
        return (p - q) ** 2 // q

    for lang, docs in docs_by_lang.items():
        doc_freqs, counts = Counter(
            t for _, terms in docs for t in set(terms)
        ), defaultdict(Counter)
        vocab = [
            term for term, count in doc_freqs.items() if count >= config.min_documents
        ]
        for source, terms in docs:
            counts[source].update(terms)
        overall_dist = to_distribution(sum(counts.values(), Counter()), vocab)
        source_dists = {
            source: to_distribution(freqs, vocab) for source, freqs in counts.items()
        }
        for source, dist in source_dists.items():
            other_dists = (
                (name, other) for name, other in source_dists.items() if name != source
            )
            pairs = {
                name: sum(chi_square(dist[t], other[t]) for t in vocab)
                for name, other in other_dists
            }
            overrepresented = (
                t for t in vocab if counts[source][t] and dist[t] > overall_dist[t]
            )
            terms = {
                term: chi_square(dist[term], overall_dist[term])
                for term in overrepresented
            }
            for part, scores, limit in ("pair", pairs, None), (
                "term",
                terms,
                config.listed_terms,
            ):
                ranked = sorted(
                    (-score, item.encode()) for item, score in scores.items()
                )
                for rank, (negated_score, item) in enumerate(ranked[:limit], 1):
                    yield lang, source, part, item.decode(), -negated_score, rank


@pytest.mark.parametrize(
    "audit, least_models",
    [
        (AuditConfig(), 3),
        (
            AuditConfig(
                2, 5, 7, vocabulary_bytes=200_000, tile_terms=300, tile_sources=2
            ),
            5,
        ),
    ],
    ids=["default", "small parts"],
)
def test_audit_matches_reference_across_batch_and_tile_sizes(
    spark, monkeypatch, audit, least_models
):
    original_fit, fit_calls = CountVectorizer.fit, []

    def spy_fit(vectorizer, docs):
        fit_calls.append((vectorizer.getMinDF(), vectorizer.getVocabSize()))
        return original_fit(vectorizer, docs)

    monkeypatch.setattr(CountVectorizer, "fit", spy_fit)
    result_df = audit_sources(make_df(spark, DOCS_SCHEMA, ROWS), audit)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        reference_audit(ROWS, audit)
    )
    assert len(fit_calls) >= least_models and set(fit_calls) == {
        (audit.min_documents, 2**31 - 1)
    }


def test_batched_small_languages_are_audited_independently(spark):
    rows = [(f"lang {i % 10}", f"site {i % 3}", prose(i % 20, 40)) for i in range(70)]
    assert collect_sorted_rows(
        audit_sources(make_df(spark, DOCS_SCHEMA, rows))
    ) == collect_sorted_rows(reference_audit(rows, AuditConfig()))


def test_language_batches_respect_vocabulary_size_limit():
    languages = [Row(size=size) for size in (*[1] * 9, 40, 60, 500, 900)]
    sizes = [
        [language.size for language in batch]
        for batch in batch_languages(languages, 100)
    ]
    assert sizes == [[1] * 8, [1, 40], [60], [500], [900]]


def test_known_divergences_with_custom_and_conflicting_column_names(spark):
    conflicting_cols = {
        name: lit("mine")
        for name in ("lang", "text", "terms", "count", "share", "part")
    }
    rows = [(1, "a", "x x y"), (1, "a", "X y"), (1, "b", "x y y rare")]
    docs = make_df(spark, "code int, site string, body string", rows).withColumns(
        conflicting_cols
    )
    # Smoothed probabilities of (x, y): (4/7, 3/7) in source a, (2/5, 3/5) in b, (1/2, 1/2) overall.
    assert collect_sorted_rows(
        audit_sources(docs, text="body", lang="code", source="site")
    ) == [
        ("1", "a", "pair", "b", pytest.approx(1e9 * 6 / 49, abs=5), 1),
        ("1", "a", "term", "x", pytest.approx(1e9 / 98, abs=5), 1),
        ("1", "b", "pair", "a", pytest.approx(1e9 * 3 / 25, abs=5), 1),
        ("1", "b", "term", "y", pytest.approx(1e9 / 50, abs=5), 1),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)] * 4], ids=["no rows", "null rows"]
)
def test_empty_or_all_null_input_returns_no_rows(spark, rows):
    result_df = audit_sources(make_df(spark, DOCS_SCHEMA, rows))
    assert result_df.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert collect_sorted_rows(result_df) == []


def test_fit_uses_one_python_worker_per_task(spark, monkeypatch):
    original_fit, stages = CountVectorizer.fit, []

    def spy_fit(vectorizer, docs):
        stages.extend(get_executed_plan(docs).split("Exchange"))
        return original_fit(vectorizer, docs)

    monkeypatch.setattr(CountVectorizer, "fit", spy_fit)
    audit_sources(
        make_df(spark, DOCS_SCHEMA, [("xx", source, "one two") for source in "aab"])
    )
    assert (
        max(len(re.findall("MapInArrow|ArrowEvalPython", stage)) for stage in stages)
        == 1
    )

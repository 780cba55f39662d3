"""Tests for the FP-tree document index and ranked retrieval."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from funnelmart.llm.arrays import lengths_to_offsets
from funnelmart.llm.fp_tree import FpTree, Vectors, frequency_ranks, build_fp_trees
from funnelmart.llm.search import RankingConfig, retrieve_top_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_executed_plan, make_df, collect_sorted_rows


def make_benchmark_items(spark, items):
    return make_df(spark, "item_id long, text string", items)


def build_trees(counts, damping, max_counts=10**7):
    """Return the FP-trees and term frequency ranks for a dense document-term matrix."""
    doc_indices, term_indices = np.nonzero(counts)
    vectors = Vectors(
        lengths_to_offsets(np.count_nonzero(counts, axis=1)),
        term_indices,
        counts[doc_indices, term_indices],
    )
    ranks = frequency_ranks(vectors, counts.any(axis=0))
    return list(build_fp_trees(vectors.renumbered(ranks), damping, max_counts)), ranks


def reference_search(docs, items, ranking):
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    vectors = [
        (doc_id, Counter(terms)) for doc_id, text in docs if (terms := tokenize(text))
    ]
    n_docs = len(vectors)
    total_terms = sum(vector.total() for _, vector in vectors)
    doc_freqs = Counter(term for _, vector in vectors for term in vector)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))

    def compute_bm25(vector, terms):
        k = ranking.saturation_tenths
        b = ranking.length_percent
        length_norm = 100 - b + b * vector.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * vector[term] // (1000 * vector[term] + k * length_norm))
            for term in terms & vector.keys()
        )

    for item_id, terms in query_terms.items():
        scored = collect_sorted_rows(
            (-compute_bm25(vector, terms), doc_id) for doc_id, vector in vectors
        )
        for rank, (negated_score, doc_id) in enumerate(scored[: ranking.results], 1):
            if negated_score:
                yield item_id, rank, doc_id, -negated_score


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 60), st.sampled_from([20, 10**6]))
def test_branch_and_bound_matches_exhaustive_search(seed, n_docs, max_counts):
    rng = np.random.default_rng(seed)
    counts = rng.choice([0, 0, 1, 2, 70_000], (n_docs, 5))
    damping = rng.choice([80, 800], n_docs)
    weights = rng.integers(0, 3, 5)
    expected_scores = 10**9 * counts // (1000 * counts + damping[:, None]) @ weights
    trees, ranks = build_trees(counts, damping, max_counts)
    top_scores, hits = np.zeros(3, int), []
    for tree in trees:
        doc_indices, scores = tree.search(
            ranks[ranks >= 0], weights[ranks >= 0], top_scores
        )
        hits += zip(-scores, doc_indices)
    assert (
        sorted(hits)[:3]
        == sorted((-score, i) for i, score in enumerate(expected_scores) if score)[:3]
    )


def test_search_prunes_branches_that_cannot_reach_top_k(monkeypatch):
    rng = np.random.default_rng(0)
    topic_mask = np.arange(4000)[:, None] % 20 == np.arange(200) // 10
    counts = topic_mask * rng.integers(0, 4, topic_mask.shape)
    (tree,), ranks = build_trees(counts, np.full(4000, 800))
    original_bounds, visited_nodes = FpTree.bounds, []

    def bounds_spy(self, nodes, *args):
        visited_nodes.extend(nodes)
        return original_bounds(self, nodes, *args)

    monkeypatch.setattr(FpTree, "bounds", bounds_spy)
    doc_indices, _ = tree.search(ranks[:10], np.full(10, 1000), np.zeros(10, int))
    assert set(doc_indices % 20) == {0} and len(visited_nodes) < 400


SMALL_SIZE_LIMITS = {
    "shard_bytes": 9000,
    "block_bytes": 8000,
    "queries_per_tree": 3,
    "tree_counts": 500,
}


@pytest.mark.parametrize(
    "ranking",
    [
        RankingConfig(),
        RankingConfig(**SMALL_SIZE_LIMITS),
        RankingConfig(3, saturation_tenths=12, length_percent=100),
    ],
    ids=["default", "small parts", "other scores"],
)
def test_retrieval_matches_brute_force_across_configs(spark, ranking):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(i % 70, 5 + i % 70) for i in range(100)),
        prose("long", 30_000),
    ]
    docs = [(-i, text) for i, text in enumerate([*texts, *["a copy of copies"] * 30])]
    docs += [docs[20], (None, texts[20]), (None, None)]
    items = [(i, prose(i, 1 + i)) for i in range(20)] + list(
        enumerate(EDGE_CASE_TEXTS, 100)
    )
    items += [
        (3, "COPY copy"),
        (None, texts[20]),
        (None, "one"),
        (50, "unheard"),
        (51, "copies"),
    ]
    docs_df = make_df(spark, "doc_id long, text string", docs).coalesce(2)
    results_df = retrieve_top_documents(
        docs_df, make_benchmark_items(spark, items), ranking
    )
    assert get_executed_plan(results_df).count("Exchange") == 1
    assert collect_sorted_rows(results_df) == collect_sorted_rows(
        reference_search(docs, items, ranking)
    )


def test_retrieval_supports_custom_key_columns_and_ignores_other_columns(spark):
    conflicting_cols = {
        name: lit("mine")
        for name in ("doc_id", "text", "item", "word", "score", "rank")
    }
    rows = [("b", "red fox"), ("a", "red fox"), ("c", "blue")]
    docs_df = make_df(spark, "name string, body string", rows).withColumns(
        conflicting_cols
    )
    results_df = retrieve_top_documents(
        docs_df, docs_df, key="name", text="body", item_key="name", item_text="body"
    )
    assert collect_sorted_rows(
        results_df.where("item_id > 'a'"), "item_id", "rank", "doc_id"
    ) == [
        ("b", 1, "a"),
        ("b", 2, "b"),
        ("c", 1, "c"),
    ]


@pytest.mark.parametrize(
    "texts, items", [([], ["a"]), (["a"], []), ([None, "?"], ["a", None])]
)
def test_results_are_empty_when_documents_or_queries_have_no_terms(spark, texts, items):
    results_df = retrieve_top_documents(
        documents(spark, texts), make_benchmark_items(spark, enumerate(items))
    )
    assert (
        results_df.columns == ["item_id", "rank", "doc_id", "score"]
        and collect_sorted_rows(results_df) == []
    )

"""Tests for SimHash fingerprints and near-duplicate detection."""

import random
import re

import numpy as np
import pytest
import xxhash

from funnelmart.llm.popcount_grid import grid_masks, find_spanning_edges
from funnelmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_executed_plan, make_df, collect_sorted_rows


def signed(value):
    return value - (value >> 63 << 64)


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    bits = (
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    )
    return signed(sum(is_set << bit for bit, is_set in enumerate(bits)))


def find_pairs_within_distance(fingerprints, distance):
    bits = np.array(fingerprints).view(np.uint64)
    return zip(*np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= distance))


def reference_connected_components(n_nodes, edges):
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def test_fingerprints_and_groups_match_brute_force(spark):
    words = prose("original", 900).split(" ")
    edited_texts = [" ".join(["edit"] * (3 * i) + words[3 * i :]) for i in range(12)]
    texts = [
        *edited_texts,
        *EDGE_CASE_TEXTS,
        *(prose(i % 30) for i in range(50)),
        prose("long", 40_000),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    groups = reference_connected_components(
        len(texts), find_pairs_within_distance(fingerprints, 3)
    )
    assert len(set(groups)) < len(set(fingerprints))
    actual = collect_sorted_rows(near_duplicate_groups(documents(spark, texts)))
    assert actual == list(zip(range(len(texts)), fingerprints, groups))


@pytest.mark.parametrize(
    ("distance", "segment_bits", "cell_limit"),
    [(3, 2, 4096), (3, 2, 40), (3, 8, 4096), (1, 4, 4096), (0, 2, 4096), (5, 16, 200)],
)
def test_spanning_edges_preserve_connected_components(
    spark, configure, distance, segment_bits, cell_limit
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rng, fingerprints = random.Random(distance), {0, 2**64 - 1, 2**63}

    def flip_random_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                value := flip_random_bits(
                    value, rng.randint(max(distance, 1), distance + 1)
                )
            )
    fingerprints.update(
        flip_random_bits(value, rng.randint(1, 8), bit_width=24) for _ in range(300)
    )

    fingerprints = [signed(value) for value in fingerprints]
    fingerprints_df = make_df(spark, "fingerprint long", zip(fingerprints))
    edges = set(
        collect_sorted_rows(
            find_spanning_edges(fingerprints_df, distance, segment_bits, cell_limit)
        )
    )
    actual = reference_connected_components(
        len(fingerprints), (map(fingerprints.index, edge) for edge in edges)
    )
    assert actual == reference_connected_components(
        len(fingerprints), find_pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("points", [10, 10**8, 10**11])
def test_any_three_flipped_bits_are_excluded_by_at_least_one_grid_mask(points):
    masks = grid_masks(points, 3, 2)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not mask & flipped_bits for mask in masks)


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    n_edges = find_spanning_edges(spark.range(4096).toDF("fingerprint"), 3).count()
    assert (
        n_edges <= 4096 * len(grid_masks(4096, 3, 2)) < 4096 * (12 + 66 + 220) / 2 / 7
    )


def test_dedup_keeps_one_row_per_group_with_null_or_duplicate_keys(spark):
    a, b, c, d = map(prose, "abcd")
    rows = [(5, a), (2, a.replace(" ", "  ")), (None, a), (2, b), (2, b)]
    rows += [(None, c), (None, c), (9, d), (7, None), (8, "")]
    deduped_df = drop_near_duplicates(make_df(spark, "doc_id long, text string", rows))
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        [rows[1], (2, b), (None, c), (9, d), (7, None)]
    )


def test_dedup_shuffles_documents_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(drop_near_duplicates(documents(spark, ["a b c", "d e f"])))
    documents_side = plan.split("LocalTableScan")[0]
    assert "Join" in documents_side and documents_side.count("Exchange") == 1

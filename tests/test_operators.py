"""Test operators against brute-force Python implementations on generated rows with ties and nulls."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby, pairwise, product

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, nullif

from funnelmart.operators import similarity
from funnelmart.operators.dedup import min_structs_per_key, packed
from funnelmart.operators.diff import find_changed_keys
from funnelmart.operators.graphs import bipartite_page_rank, connected_components
from funnelmart.operators.history import Milestone, as_of_join, compute_milestones
from funnelmart.operators.intervals import (
    count_open_at,
    count_overlaps,
    count_per_period,
    merge_intervals,
)
from funnelmart.operators.joins import (
    band_join,
    salted_left_join,
    null_safe_anti_join,
    lookup,
    padded,
)
from funnelmart.operators.markov import compute_win_probabilities
from funnelmart.operators.ordering import SlicedOrdering, find_hot_keys, with_row_number
from funnelmart.operators.pruning import covering_ranges, in_ranges
from funnelmart.operators.quantiles import (
    percentile_rank,
    upper_middle_rank,
    get_values_at_ranks,
)
from funnelmart.operators.similarity import edit_distance_join, find_similar_sets
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
)

NEVER = datetime.max
INTERVALS_SCHEMA = (
    "id int, key string, time timestamp_ntz, start timestamp_ntz, end timestamp_ntz"
)

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
keys = st.sampled_from(["a", "a", "b", "c", None])
timestamps = st.integers(0, 30).map(
    lambda n: datetime(1969, 12, 31, 20) + timedelta(minutes=25 * n)
)
times = st.one_of(timestamps, timestamps, timestamps, st.none())


def table_strategy(*column_strategies):
    """Return a strategy for lists of rows, each starting with a unique integer ID."""
    rows_strategy = st.lists(st.tuples(*column_strategies), min_size=25, max_size=60)
    return rows_strategy.map(
        lambda rows: [(row_id, *row) for row_id, row in enumerate(rows)]
    )


def group_rows(rows, column_index):
    """Group rows by the value at ``column_index``, including a group for nulls."""
    values = {row[column_index] for row in rows}
    return {
        value: [row for row in rows if row[column_index] == value] for value in values
    }


@few_examples
@given(rows=table_strategy(keys, st.integers(-5, 5)), width=st.integers(1, 12))
def test_sliced_ordering_matches_unsliced_window(spark, rows, width):
    # The first slice ID is null, as it is for rows with a null timestamp.
    ordering = SlicedOrdering(["key"], ["id"], nullif(floor(col("id") / width), lit(0)))
    df = make_df(spark, "id int, key string, x int", rows)
    lag_lead_df = ordering.neighbours(df, {"before": "x"}, {"after": "x"})
    result_df = ordering.running(lag_lead_df, total=(F.sum, "x"), peak=(F.max, "x"))
    expected = []
    for group in group_rows(rows, 1).values():
        ids, _, xs = zip(*group)
        expected += zip(
            ids, (None, *xs), (*xs[1:], None), accumulate(xs), accumulate(xs, max)
        )
    assert_same_rows(
        result_df.select("id", "before", "after", "total", "peak"), expected
    )


def test_only_frequent_keys_are_hot(spark, hot_keys):
    df = make_df(spark, "key string", [("a",)] * 4 + [(None,)] * 4 + [("b",)] * 3)
    assert set(collect_sorted_rows(df.where(find_hot_keys(df, ["key"]).test()))) == {
        ("a",),
        (None,),
    }
    assert not find_hot_keys(df.where("key = 'b'"), ["key"])


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(request):
    """Run a test both with and without hot-key splitting."""
    if request.param == "split keys":
        request.getfixturevalue("hot_keys")


@pytest.mark.usefixtures("either_way")
def test_duplicate_rows_get_distinct_row_numbers(spark):
    df = make_df(spark, "key string, x int", [("a", 1)] * 10)
    assert collect_sorted_rows(with_row_number(df, ["key"], ["x"], "n"), "n") == [
        (n,) for n in range(1, 11)
    ]


def test_row_number_handles_no_partition_keys_and_too_many_hot_keys(spark, hot_keys):
    df = spark.range(6_000).withColumn("key", col("id") % 1_200)
    assert with_row_number(df, [], ["id"], "n").where("n = id + 1").count() == 6_000
    assert (
        with_row_number(df, ["key"], ["id"], "n").where("n = id div 1200 + 1").count()
        == 6_000
    )


@few_examples
@given(
    rows=table_strategy(
        st.integers(1, 8), times, st.sampled_from(["new", "won", "won", None])
    )
)
def test_milestones_match_sequential_history_scan(spark, rows):
    milestones = {
        "first": Milestone(["won"]),
        "moved": Milestone(["won"], moved_into=True),
        "last": Milestone(["won"], last=True),
    }
    df = make_df(spark, "id int, key int, time timestamp_ntz, state string", rows)
    milestones_df = compute_milestones(df, "key", "time", "state", milestones)
    expected = []
    for key, group in group_rows(rows, 1).items():
        history = collect_sorted_rows(row[2:] for row in group)
        won_times = [time for time, state in history if state == "won"] or [None]
        transitions = [
            b[0] for a, b in pairwise(history) if (a[1], b[1]) == ("new", "won")
        ]
        expected.append(
            (
                key,
                won_times[0],
                won_times[-1],
                bool(transitions),
                transitions[0] if transitions else None,
            )
        )
    result_df = milestones_df.select(
        "key", "first.time", "last.time", "moved.reached", "moved.time"
    )
    assert_same_rows(map(tuple, result_df.collect()), expected)


@pytest.mark.usefixtures("either_way")
@few_examples
@given(rows=table_strategy(keys, times, times, times))
def test_open_interval_counts_match_self_join(spark, rows):
    def count_open(key, time):
        intervals = [
            (start, end or NEVER) for _, k, _, start, end in rows if k == key and start
        ]
        return (
            sum(start < time <= end for start, end in intervals) if key and time else 0
        )

    def get_min_id(key):
        return key and min(row[0] for row in rows if row[1] == key)

    df = make_df(spark, INTERVALS_SCHEMA, rows)
    result_df = count_open_at(
        df, "key", "time", "start", "end", "n", least={"first_id": "id"}
    )
    assert_same_rows(
        result_df, [(*row, count_open(*row[1:3]), get_min_id(row[1])) for row in rows]
    )


@few_examples
@given(rows=table_strategy(keys, st.none(), times, times))
def test_overlap_counts_match_self_join(spark, rows):
    intervals = [
        (n, k, s, e or NEVER) for n, k, _, s, e in rows if k and s and s < (e or NEVER)
    ]
    expected = []
    for row_id, key, start, end in intervals:
        other_intervals = [
            (s, e) for n, k, s, e in intervals if k == key and n != row_id
        ]
        overlap_starts = [
            max(s, start) for s, e in other_intervals if s < end and start < e
        ]
        expected += (
            [(row_id, len(overlap_starts), min(overlap_starts))]
            if overlap_starts
            else []
        )
    result_df = count_overlaps(
        make_df(spark, INTERVALS_SCHEMA, rows), "key", "start", "end"
    )
    assert_same_rows(result_df.select("id", "overlaps", "first_overlap"), expected)


@few_examples
@given(
    drawn=table_strategy(
        keys, timestamps, st.sampled_from([-1, 0, 0, 1, 1, 1, 2, 2, 4, None])
    )
)
def test_merge_intervals_matches_sequential_merge(spark, drawn):
    rows = [
        (
            n,
            key,
            None,
            start,
            None if steps is None else start + timedelta(minutes=25 * steps),
        )
        for n, key, start, steps in drawn
    ]
    intervals = sorted(
        (k, s, e or NEVER) for _, k, _, s, e in rows if k and s <= (e or NEVER)
    )
    expected = []
    for key, group in groupby(intervals, lambda interval: interval[0]):
        islands, previous_end = [], None
        for _, start, end in group:
            if not islands or start > max(e for _, e in islands[-1]):
                islands.append([])
            islands[-1].append((start, end))
        for island in islands:
            end = max(e for _, e in island)
            peak_concurrency = max(
                sum(s <= time <= e for s, e in island) for time, _ in island
            )
            nullable_end = None if end == NEVER else end
            expected.append(
                (
                    key,
                    island[0][0],
                    nullable_end,
                    len(island),
                    peak_concurrency,
                    previous_end,
                )
            )
            previous_end = end
    assert_same_rows(
        merge_intervals(make_df(spark, INTERVALS_SCHEMA, rows), "key", "start", "end"),
        expected,
    )


@few_examples
@given(
    rows=table_strategy(
        st.integers(1, 2), keys, st.integers(0, 14), st.integers(0, 14) | st.none()
    )
)
def test_period_counts_match_brute_force(spark, rows):
    horizon, expected = 11, []
    for group, intervals in group_rows(rows, 1).items():
        has_started = False
        for period in range(horizon + 1):
            active = [
                h
                for *_, h, a, b in intervals
                if a <= period and (b is None or period <= b)
            ]
            has_started = has_started or bool(active)
            expected += (
                [(group, period, len(active), len(set(active) - {None}))]
                if has_started
                else []
            )
    df = make_df(spark, "id int, group int, holder string, first int, last int", rows)
    assert_same_rows(
        count_per_period(df, "group", "holder", "first", "last", horizon), expected
    )


@few_examples
@given(probes=table_strategy(keys, times), history=table_strategy(keys, times))
def test_as_of_and_band_joins_match_brute_force(spark, probes, history):
    max_gap = timedelta(minutes=75)
    left_df = make_df(spark, "probe int, key string, time timestamp_ntz", probes)
    right_df = make_df(spark, "entry int, key string, time timestamp_ntz", history)
    non_null_history = [
        (entry, key, time) for entry, key, time in history if key and time
    ]
    prior_entries = {
        probe: [
            (t, entry)
            for entry, k, t in non_null_history
            if time and k == key and t <= time
        ]
        for probe, key, time in probes
    }

    as_of_df = as_of_join(left_df, right_df, ["key"], "time", "latest").select(
        "probe", "latest.entry"
    )
    assert_same_rows(
        as_of_df, [(p, max(e)[1] if e else None) for p, e in prior_entries.items()]
    )

    band_df = band_join(
        right_df.withColumnRenamed("time", "since"),
        left_df,
        ["key"],
        "since",
        "time",
        max_gap,
    )
    expected_pairs = [
        (p, entry)
        for p, _, time in probes
        for t, entry in prior_entries[p]
        if time - t <= max_gap
    ]
    assert_same_rows(band_df.select("probe", "entry"), expected_pairs)


@few_examples
@given(
    rows=table_strategy(
        keys, st.floats(-1e9, 1e9) | st.sampled_from([1.0, 1.0001, 0.0, None])
    )
)
def test_values_at_ranks_match_full_sort(spark, rows):
    ranks = {
        "p50": percentile_rank(50),
        "p90": percentile_rank(90),
        "upper": upper_middle_rank,
    }
    expected = []
    for key, group in group_rows(rows, 1).items():
        values = sorted(row[2] for row in group if row[2] is not None)
        size = len(values)
        expected_ranks = (math.ceil(size / 2), math.ceil(size * 9 / 10), size // 2 + 1)
        expected += (
            [(key, *(values[rank - 1] for rank in expected_ranks))] if values else []
        )
    df = make_df(spark, "id int, key string, x double", rows)
    assert_same_rows(get_values_at_ranks(df, ["key"], "x", ranks), expected)


def test_join_helpers_handle_null_keys_as_documented(spark):
    df = make_df(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = make_df(spark, "key int, x string", [(1, "one"), (None, "none")])
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert collect_sorted_rows(
        lookup(df, lookup_df, ["key"], "inner", nulls_match=True)
    ) == collect_sorted_rows(lookup_df)
    assert collect_sorted_rows(null_safe_anti_join(df, lookup_df.select("key"))) == [
        (2,)
    ]


def test_padded_and_salted_joins_match_left_join(spark):
    left_df = make_df(spark, "key int", [(1,), (2,), (3,)])
    right_df = make_df(
        spark, "key int, id int", [(1, n // 2) for n in range(50)] + [(2, 7), (4, 8)]
    )
    expected = collect_sorted_rows(left_df.join(right_df, "key", "left"))
    assert (
        collect_sorted_rows(left_df.join(padded(right_df, left_df), "key")) == expected
    )
    assert (
        collect_sorted_rows(
            salted_left_join(left_df, right_df, ["key"], spread_by="id")
        )
        == expected
    )


def test_min_structs_per_key_distinguishes_missing_row_from_all_null_row(spark):
    left_df = packed(
        make_df(spark, "key int, x int", [(1, 5), (1, None), (2, 3)]), ["key"], "left"
    )
    right_df = packed(
        make_df(spark, "key int, y int", [(2, 9), (2, 8), (3, 1)]), ["key"], "right"
    )
    assert collect_sorted_rows(min_structs_per_key(["key"], left_df, right_df)) == [
        (1, {"x": None}, None),
        (2, {"x": 3}, {"y": 8}),
        (3, None, {"y": 1}),
    ]


def test_find_changed_keys_detects_value_and_row_count_changes(spark):
    before_df = make_df(spark, "key int, x int", [(1, None), (2, 5), (3, 5), (4, 5)])
    after_df = make_df(
        spark, "key int, x int", [(1, None), (2, 5), (2, 5), (3, None), (5, 5)]
    )
    assert collect_sorted_rows(find_changed_keys(before_df, after_df, ["key"])) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(0).sample(range(400), 400)
    chain, star = nodes[:300], nodes[300:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), (1000, 1000)]
    labels = collect_sorted_rows(
        connected_components(make_df(spark, "a int, b int", edges))
    )
    components = {
        frozenset(node for node, _ in group) for group in group_rows(labels, 1).values()
    }
    assert components == {frozenset(chain), frozenset(star)}


@pytest.mark.parametrize("iterations", [0, 3, 6])
def test_page_rank_matches_power_iteration(spark, iterations):
    edges = [(1, 1), (1, 2), (1, 2), (2, 2), (2, 3), (3, 3), (2, 4), (9, 9)]
    directed_edges = {(("job", a), ("dev", b)) for a, b in edges}
    directed_edges |= {(b, a) for a, b in directed_edges}
    degree = Counter(source for source, _ in directed_edges)
    score = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(iterations):
        contributions = {
            node: sum(score[a] / degree[a] for a, b in directed_edges if b == node)
            for node in degree
        }
        score = {
            node: 0.15 / len(degree) + 0.85 * contributions[node] for node in degree
        }
    result_df = bipartite_page_rank(
        make_df(spark, "job int, dev int", edges), "dev", "job", iterations
    )
    assert_same_rows(
        result_df, [(n[1], degree[n], score[n]) for n in degree if n[0] == "dev"]
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(1)
    weights = [1 / (rank + 1) for rank in range(60)]
    sets = [
        set(rng.choices(range(60), weights, k=rng.randint(1, 12))) for _ in range(150)
    ]
    sets += [members | {100 + n} for n, members in enumerate(sets[:30])]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 2 and len(a & b) / len(a | b) >= threshold
    ]
    result_df = find_similar_sets(
        make_df(spark, "o int, m int", rows), "o", "m", threshold, min_size=2
    )
    assert_same_rows(result_df, expected)


def test_frequent_members_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(3)
    captured_dfs = []
    original_fn = similarity._candidate_pairs
    sets = [rng.sample(range(200), 8) for _ in range(8_000)]
    sets += [[*members[:6], 200, 201] for members in sets[:20]]
    monkeypatch.setattr(
        similarity,
        "_candidate_pairs",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    result_df = find_similar_sets(
        make_df(spark, "o int, m int", rows), "o", "m", 0.5, min_size=3
    )

    membership = np.zeros((len(sets), 202), np.float32)
    np.put_along_axis(membership, np.array(sets), 1, axis=1)
    expected = np.argwhere(np.triu(membership @ membership.T >= 6, 1))
    assert collect_sorted_rows(result_df, "owner_a", "owner_b") == list(
        map(tuple, expected)
    )
    # Blocking on the rarest shared member alone would pair each set with over 300 others.
    assert captured_dfs[0].count() < 30 * len(sets)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j + 1] + 1, row[j] + 1, previous_row[j] + (x != y))
            )
    return row[-1]


@pytest.mark.parametrize("crowd", [0, 6], ids=["distinct", "crowded"])
def test_edit_distance_join_finds_all_pairs_regardless_of_edit_position(spark, crowd):
    rng, alphabet = random.Random(2), "abé🙂 "

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            num_deleted = rng.randint(0, 1)
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + num_deleted :]
            )
        return text

    references = sorted(
        {"".join(rng.choices(alphabet, k=size)) for size in [*range(1, 30), 70] * 2}
    )
    references += [f"{a}{b} Trade" for a, b in product("uvwxyz"[:crowd], repeat=2)]
    queries = sorted({add_typos(text) for text in references * 4})
    candidate_pairs = [
        (a, b) for a, b in product(queries, references) if abs(len(a) - len(b)) <= 2
    ]
    expected = [
        (a, b, d) for a, b in candidate_pairs if (d := edit_distance(a, b)) <= 2
    ]
    result_df = edit_distance_join(
        make_df(spark, "a string", zip(queries)),
        make_df(spark, "b string", zip(references)),
    )
    assert len(expected) > 150
    assert ("Union" in get_executed_plan(result_df)) == bool(crowd)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("mistyped", [0, 3_000])
def test_rare_absorbing_transition_gives_probability_one_for_any_state_count(
    spark, mistyped
):
    transitions = [("a", "b", 1_000), ("b", "a", 999), ("b", "won", 1)]
    transitions += [
        transition
        for n in range(mistyped)
        for transition in (("a", f"x{n}", 1), (f"x{n}", "b", 1))
    ]
    df = make_df(spark, "state string, next_state string, count long", transitions)
    probabilities_df = compute_win_probabilities(
        df.withColumn("chain", lit(1)), ["won"], ["lost"]
    )
    assert_same_rows(probabilities_df.select("chance"), [(1.0,)] * (2 + mistyped))


def test_win_probabilities_match_dense_linear_solve(spark):
    counts = np.random.default_rng(0).poisson(0.1, (60, 62)) + np.eye(60, 62, 2, int)
    transitions = [
        (str(a), str(b), int(n)) for (a, b), n in np.ndenumerate(counts) if n
    ]
    df = make_df(spark, "state string, next_state string, count long", transitions)
    probabilities_df = compute_win_probabilities(
        df.withColumn("chain", lit(1)), ["60"], ["61"]
    )
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(60) - transition_matrix[:, :60], transition_matrix[:, 60]
    )
    assert_same_rows(
        probabilities_df.select("state", "chance"), zip(map(str, range(60)), expected)
    )


def test_win_probabilities_handle_cycles_and_dead_ends(spark):
    cycle = [
        ("a", "b", 1),
        ("a", "lost", 9),
        ("b", "a", 1),
        ("b", "won", 9),
        ("b", None, 5),
    ]
    dead_ends = [
        ("c", "d", 1),
        ("d", "c", 1),
        ("e", None, 1),
        ("lost", "won", 3),
        ("won", None, 2),
    ]
    df = make_df(
        spark, "state string, next_state string, count long", cycle + dead_ends
    )
    counts_df = df.withColumn("chain", lit("only"))
    probabilities_df = compute_win_probabilities(counts_df, ["won"], ["lost"])
    expected_nonzero = [("a", 10, 1 / 11), ("b", 10, 10 / 11), ("won", 0, 1.0)]
    expected_zero = [("c", 1, 0.0), ("d", 1, 0.0), ("e", 0, 0.0), ("lost", 3, 0.0)]
    assert_same_rows(
        probabilities_df.select("state", "moves", "chance"),
        expected_nonzero + expected_zero,
    )


@pytest.mark.parametrize("spread", [0, 1, 1000, 2**54])
def test_bounded_number_of_ranges_covers_all_ids(spark, spread):
    values = (
        [None, *(n * spread for n in range(-300, 300)), -(2**63), 2**63 - 1]
        if spread
        else []
    )
    ids_df = make_df(spark, "id long", zip(values))
    ranges = covering_ranges(ids_df, max_ranges=50)
    assert len(ranges) <= 55 and all(a[1] + 1 < b[0] for a, b in pairwise(ranges))
    assert collect_sorted_rows(
        ids_df.where(in_ranges("id", ranges))
    ) == collect_sorted_rows(ids_df.dropna())

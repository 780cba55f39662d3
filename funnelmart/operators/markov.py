"""Win probabilities for absorbing Markov chains."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from funnelmart.sources.scratch import materialize


def _solve_absorption_probabilities(
    transitions: Iterable[tuple[Hashable, Hashable, float]], win_states: Sequence[str]
) -> dict:
    """Compute the win probability of each state with outgoing transitions by state elimination.

    Eliminating a state drops its self-loops and redirects its incoming transitions to its
    successors. Eliminating the least connected state first keeps the cost roughly linear in the
    number of transitions when most states are rare. The algorithm uses no subtraction, so rare
    transitions lose no precision (Grassmann et al., 1985).
    """
    successors = defaultdict(dict)
    predecessors = defaultdict(set)
    for state, target, count in transitions:
        successors[state][target] = count
        predecessors[target].add(state)

    def elimination_cost(state: Hashable) -> int:
        return len(predecessors[state]) * len(successors[state])

    heap = sorted((elimination_cost(state), state) for state in successors)
    eliminated = {}
    while heap:
        queued_cost, state = heappop(heap)
        if elimination_cost(state) > queued_cost:
            heappush(heap, (elimination_cost(state), state))
            continue
        outgoing = {
            target: weight
            for target, weight in successors.pop(state).items()
            if target != state
        }
        total = sum(outgoing.values()) or 1
        probs = eliminated[state] = {
            target: weight / total for target, weight in outgoing.items()
        }
        for target in probs:
            predecessors[target].discard(state)
        for source in predecessors.pop(state) - {state}:
            weight = successors[source].pop(state)
            for target, prob in probs.items():
                successors[source][target] = (
                    successors[source].get(target, 0) + weight * prob
                )
                predecessors[target].add(source)

    win_probs = dict.fromkeys(win_states, 1.0)
    for state, probs in reversed(eliminated.items()):
        win_probs[state] = sum(
            prob * win_probs.get(target, 0.0) for target, prob in probs.items()
        )
    return {state: min(float(win_probs[state]), 1.0) for state in eliminated}


def compute_win_probabilities(
    counts: DataFrame, win_states: Sequence[str], loss_states: Sequence[str]
) -> DataFrame:
    """Return the transition count (``moves``) and win probability (``chance``) per chain and state.

    ``counts`` holds the ``count`` of visits per ``state`` and ``next_state``, which is null for
    ongoing visits. Its remaining columns identify the chain. The probability of winning before
    losing is solved exactly, within a single task for each chain. A state that can't reach a win
    gets exactly 0.
    """
    chain_keys = [
        name for name in counts.columns if name not in ("state", "next_state", "count")
    ]
    counts, state = materialize(counts), col("state")
    states = counts.groupBy(*chain_keys, "state").agg(
        F.sum(when(isnotnull("next_state"), col("count")).otherwise(0)).alias("moves")
    )

    def solve_chain(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        transitions = sorted(zip(pdf["state"], pdf["next_state"], pdf["count"]))
        return pd.DataFrame(
            [
                (*key, *item)
                for item in _solve_absorption_probabilities(
                    transitions, win_states
                ).items()
            ]
        )

    transitions_df = counts.where(
        isnotnull("next_state") & ~state.isin(*win_states, *loss_states)
    )
    schema = transitions_df.select(
        *chain_keys, "state", lit(None).cast("double").alias("chance")
    ).schema
    probabilities = transitions_df.groupBy(*chain_keys).applyInPandas(
        solve_chain, schema
    )
    win_prob = when(state.isin(*win_states), 1.0).otherwise(
        coalesce("chance", lit(0.0))
    )
    return states.join(probabilities, [*chain_keys, "state"], "left").withColumn(
        "chance", win_prob
    )

"""Graph algorithms implemented as iterative joins.

Intermediate results are materialized to shared storage to truncate lineage between iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from funnelmart.functions.logic import all_not_null
from funnelmart.operators.joins import lookup
from funnelmart.sources.scratch import materialize

_ITERATIONS_PER_PLAN = 10


def build_star_edges(
    memberships: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Build edges (``a``, ``b``) linking each node to the smallest node in its group."""
    valid_df = memberships.select(node_col, group_col).where(
        all_not_null(node_col, group_col)
    )
    hubs = valid_df.groupBy(group_col).agg(F.min(node_col).alias("b"))
    return lookup(valid_df, hubs, [group_col], "inner").select(
        col(node_col).alias("a"), "b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every ``node`` linked to another node by an edge (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into its
    minimum-hash neighbour, and edges are remapped to the merged nodes. The graph shrinks by a
    constant factor per iteration, so even a long chain needs only O(log n) iterations.
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        canonical = df.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        return materialize(canonical.where(col("a") != col("b")).distinct())

    def priority(endpoint: str, seed: int) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node")
        )

    mappings = []
    edges = normalize_edges(edges)
    while not edges.isEmpty():
        min_priority = least(priority("a", len(mappings)), priority("b", len(mappings)))
        mapping = materialize(
            edges.select(
                explode(array("a", "b")).alias("node"), min_priority.alias("winner")
            )
            .groupBy("node")
            .agg(F.min("winner")["node"].alias("into"))
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.drop(endpoint).withColumnRenamed("into", endpoint)
        edges = normalize_edges(edges)

    # Resolve the mappings in reverse, so each join is only as large as that iteration's graph.
    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup(mapping, labels.withColumnRenamed("node", "into"), ["into"])
        labels = resolved.select(
            "node", coalesce("component", "into").alias("component")
        )
    return labels


def bipartite_page_rank(
    edges: DataFrame,
    node_col: str,
    other_col: str,
    iterations: int,
    damping: float = 0.85,
) -> DataFrame:
    """Compute ``degree`` and PageRank ``score`` for ``node_col`` in an undirected bipartite graph.

    Scores start uniform and sum to 1 over both sides. Each side's scores depend only on the other
    side's previous scores, so iterations alternate between sides and finish on ``node_col``.
    """
    links = materialize(edges.select(node_col, other_col).distinct())
    node_count_df = links.agg(count_distinct(node_col) + count_distinct(other_col))
    num_nodes = node_count_df.first()[0]

    # Scores are scaled by the node count while iterating, so they start at 1.
    source, target = (
        (node_col, other_col) if iterations % 2 == 0 else (other_col, node_col)
    )
    degree = count("*").alias("degree")
    scores = links.groupBy(source).agg(degree, lit(1.0).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            source, (col("score") / col("degree")).alias("share")
        )
        score = ((1 - damping) + damping * F.sum("share")).alias("score")
        scores = (
            lookup(links, contributions, [source], "inner")
            .groupBy(target)
            .agg(degree, score)
        )
        source, target = target, source
        if iteration % _ITERATIONS_PER_PLAN == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores.withColumn("score", try_divide("score", lit(num_nodes)))

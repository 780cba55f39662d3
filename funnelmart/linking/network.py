"""Analytics on the bipartite graph of job-developer matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from funnelmart.operators.graphs import bipartite_page_rank
from funnelmart.operators.similarity import find_similar_sets
from funnelmart.plans.change_log import PAIR_KEY, exclude_deleted
from funnelmart.sources.raw import RawTables


def get_job_developer_edges(matches: DataFrame) -> DataFrame:
    """Return a (job, developer) edge for each non-deleted match with a non-null developer."""
    return exclude_deleted(matches).where(isnotnull("developer_id")).select(*PAIR_KEY)


def developer_demand_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each developer's job count and PageRank in the job-developer graph."""
    edges = get_job_developer_edges(RawTables(spark, data_dir).job_matches)
    ranked = bipartite_page_rank(edges, "developer_id", "job_id", iterations)
    return ranked.withColumnRenamed("degree", "jobs")


def similar_jobs(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_candidates: int = 3
) -> DataFrame:
    """Find job pairs whose candidate sets overlap enough to suggest a reopened or duplicate job."""
    edges = get_job_developer_edges(RawTables(spark, data_dir).job_matches)
    pairs = find_similar_sets(edges, *PAIR_KEY, threshold, min_candidates)
    return pairs.withColumnsRenamed({"owner_a": "job_a", "owner_b": "job_b"})

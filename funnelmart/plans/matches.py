"""Matches and self-serve interview requests, aggregated by job-developer pair."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, least, lower, when

from funnelmart.functions.logic import flag, holds
from funnelmart.operators.dedup import min_structs_per_key, min_row_per_key, packed
from funnelmart.operators.ordering import with_row_number
from funnelmart.plans.change_log import PAIR_KEY, get_interview_events, exclude_deleted
from funnelmart.rules import SELF_SERVE_SOURCE, Settings
from funnelmart.sources.raw import RawTables


def get_match_candidates(matches: DataFrame) -> DataFrame:
    """Return non-deleted matches with columns in sort order: self-serve first, then earliest."""
    return exclude_deleted(matches).select(
        *PAIR_KEY,
        (~holds(col("source") == SELF_SERVE_SOURCE)).alias("is_assisted"),
        "created_ts",
        col("id").alias("match_id"),
        "source",
        "confidence",
    )


def is_client_company(house_name: str) -> Column:
    """Check that a job's company is non-null and not the house company or a generic variant."""
    company = col("company")
    return (company != house_name) & ~company.contains(f"{house_name} Generic")


def get_client_requests(
    requests: DataFrame, jobs: DataFrame, house_name: str
) -> DataFrame:
    """Return non-deleted requests for client jobs, with the job's company and deleted flag."""
    client_jobs = jobs.where(is_client_company(house_name)).select(
        col("id").alias("job_id"),
        "company",
        lower("company").alias("company_lower"),
        col("is_deleted").alias("job_is_deleted"),
    )
    renamed = exclude_deleted(requests).withColumnsRenamed(
        {"id": "ssir_id", "created_date": "ssir_date"}
    )
    return renamed.drop("is_deleted").join(client_jobs, "job_id")


def get_request_events(requests: DataFrame) -> DataFrame:
    """Return the pair key and ``ssir_date`` of requests with a developer and a non-deleted job."""
    is_eligible = (col("job_is_deleted") == 0) & isnotnull("developer_id")
    return requests.where(is_eligible).select(*PAIR_KEY, "ssir_date")


def interview_columns() -> dict[str, Column]:
    """Derive interview columns from a pair's earliest ``logged`` and ``request`` structs."""
    has_request = isnotnull("request")
    has_interview = has_request | isnotnull("logged")
    return {
        "has_interview": has_interview,
        "interview_date": least("logged.interview_time", "request.ssir_date"),
        "is_selfserve_interview": when(has_interview, flag(has_request)),
    }


def preferred_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate non-deleted matches by pair, preferring self-serve and then the earliest."""
    deduplicated = min_row_per_key(
        get_match_candidates(RawTables(spark, data_dir).job_matches), PAIR_KEY
    )
    return deduplicated.select(
        *PAIR_KEY, "match_id", "created_ts", "source", "confidence"
    )


def eligible_requests(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return clients' non-deleted self-serve interview requests, numbered by time per pair."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    # The join keeps or drops all of a job's requests, so row numbers can be assigned before it.
    numbered = with_row_number(
        exclude_deleted(raw.interview_requests), PAIR_KEY, ["created_date", "id"], "rn"
    )
    return get_client_requests(numbered, raw.jobs, settings.house_name).select(
        "ssir_id",
        *PAIR_KEY,
        "company",
        "company_lower",
        "ssir_date",
        "job_is_deleted",
        "rn",
    )


def merged_interviews(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each pair's earliest interview time, whether staff-logged or client-requested."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    requests = get_client_requests(
        raw.interview_requests, raw.jobs, settings.house_name
    )
    pairs = min_structs_per_key(
        PAIR_KEY,
        packed(
            get_interview_events(raw.job_changes, raw.job_matches), PAIR_KEY, "logged"
        ),
        packed(get_request_events(requests), PAIR_KEY, "request"),
    )
    return pairs.withColumns(interview_columns()).select(
        *PAIR_KEY, col("interview_date").alias("si_date"), "is_selfserve_interview"
    )

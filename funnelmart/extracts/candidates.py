"""Extracts for matches, interview requests and the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    to_date,
)

from funnelmart.functions.logic import least_strict
from funnelmart.functions.times import HOUR, elapsed
from funnelmart.operators.dedup import min_row_per_key
from funnelmart.operators.joins import lookup
from funnelmart.operators.ordering import Ordering, apply_in_key_order
from funnelmart.plans.change_log import PAIR_KEY, exclude_deleted
from funnelmart.plans.matches import get_client_requests, get_match_candidates
from funnelmart.plans.opportunities import conform
from funnelmart.plans.outcomes import attribute_requests, build_reportable_outcomes
from funnelmart.plans.scoring import get_job_attributes
from funnelmart.rules import Settings
from funnelmart.sources.raw import RawTables


def _get_first_contacts(raw: RawTables) -> DataFrame:
    """Return counts and earliest timestamps of non-deleted matches and requests per pair."""
    matches = (
        exclude_deleted(raw.job_matches).dropna(subset=PAIR_KEY).groupBy(*PAIR_KEY)
    )
    requests = (
        exclude_deleted(raw.interview_requests)
        .dropna(subset=PAIR_KEY)
        .groupBy(*PAIR_KEY)
    )
    return matches.agg(
        count("*").alias("matches"), F.min("created_ts").alias("matched_at")
    ).join(
        requests.agg(
            count("*").alias("requests"), F.min("created_date").alias("requested_at")
        ),
        list(PAIR_KEY),
        "full",
    )


def raw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full change log, validated against its declared schema."""
    return RawTables(spark, data_dir).job_changes


def live_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted matches, treating a null ``is_deleted`` flag as deleted."""
    return exclude_deleted(RawTables(spark, data_dir).job_matches).drop("is_deleted")


def incomplete_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored, non-deleted matches that lack the developer or time needed for follow-up."""
    is_incomplete = isnull("developer_id") | isnull("created_ts")
    return live_matches(spark, data_dir).where(isnotnull("confidence") & is_incomplete)


def matches_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches, enriched with the job's company."""
    raw = RawTables(spark, data_dir)
    matches, jobs = raw.job_matches, raw.jobs
    return matches.join(jobs, matches.job_id == jobs.id, "left").select(
        matches["*"], jobs.company
    )


def first_match_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the earliest non-deleted match per job and source."""
    matches = exclude_deleted(RawTables(spark, data_dir).job_matches)
    return matches.groupBy("job_id", "source").agg(
        F.min("created_ts").alias("first_matched")
    )


def busy_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return developers with an above-average number of non-deleted matches."""
    matches = exclude_deleted(RawTables(spark, data_dir).job_matches).dropna(
        subset="developer_id"
    )
    counts = matches.groupBy("developer_id").agg(count("*").alias("matches"))
    return counts.where(col("matches") > counts.agg(avg("matches")).scalar())


def request_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map non-deleted interview requests to a generic event schema, with the developer as user."""
    return exclude_deleted(RawTables(spark, data_dir).interview_requests).select(
        col("id").alias("event_id"),
        col("created_date").alias("ts"),
        col("developer_id").alias("user_id"),
        lit("interview_request").alias("event_type"),
    )


def requests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-deleted interview requests per UTC date."""
    requests = exclude_deleted(RawTables(spark, data_dir).interview_requests)
    return (
        requests.groupBy(to_date("created_date"))
        .count()
        .toDF("request_date", "requests")
    )


def requests_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-deleted requests with a non-null developer per job; 0 for jobs with none."""
    raw = RawTables(spark, data_dir)
    counts = (
        exclude_deleted(raw.interview_requests)
        .groupBy("job_id")
        .agg(count("developer_id").alias("n"))
    )
    jobs = raw.jobs.select(col("id").alias("job_id"))
    return jobs.join(counts, "job_id", "left").fillna(0).toDF("job_id", "requests")


def requests_with_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-deleted requests for known jobs, with the job's tier and maximum rate."""
    raw = RawTables(spark, data_dir)
    joined = exclude_deleted(raw.interview_requests).join(
        get_job_attributes(raw.jobs), "job_id"
    )
    return joined.select(
        col("id").alias("ssir_id"), "job_id", "job_tier", "max_acceptable_rate"
    )


def requests_with_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-deleted request with its pair's preferred match, if any."""
    raw = RawTables(spark, data_dir)
    preferred_matches = min_row_per_key(get_match_candidates(raw.job_matches), PAIR_KEY)
    joined = lookup(
        exclude_deleted(raw.interview_requests), preferred_matches, PAIR_KEY
    )
    return joined.select(col("id").alias("ssir_id"), *PAIR_KEY, "match_id", "source")


def request_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job's previous request and hours elapsed per timestamped, non-deleted request."""

    def compute_gaps(requests: DataFrame, ordering: Ordering) -> DataFrame:
        lagged = ordering.neighbours(
            requests, {"previous_id": "id", "since": "created_date"}
        )
        gap_hours = elapsed("since", "created_date", HOUR).alias("gap_hours")
        return lagged.select(
            col("id").alias("ssir_id"), "job_id", "previous_id", gap_hours
        )

    requests = exclude_deleted(RawTables(spark, data_dir).interview_requests)
    valid_requests = requests.select("id", "job_id", "created_date").dropna()
    return apply_in_key_order(
        valid_requests, ["job_id"], ["created_date", "id"], compute_gaps
    )


def matches_against_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-deleted matches and requests per pair, to find pairs missing either one."""
    return (
        _get_first_contacts(RawTables(spark, data_dir))
        .select(*PAIR_KEY, "matches", "requests")
        .fillna(0)
    )


def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs by the sources they appear in: matches, requests and opportunities."""
    raw = RawTables(spark, data_dir)
    deal_pairs = conform(raw.opportunities).select("job_id", "dev_id").dropna()
    deal_counts = (
        deal_pairs.groupBy(*deal_pairs.columns).count().toDF(*PAIR_KEY, "opportunities")
    )
    sources = ("matches", "requests", "opportunities")
    presence_flags = [isnotnull(source).alias(f"in_{source}") for source in sources]
    pairs = _get_first_contacts(raw).join(deal_counts, list(PAIR_KEY), "full")
    return pairs.groupBy(*presence_flags).agg(count("*").alias("pairs"))


def first_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's earliest contact time, from either a match or a request."""
    first_contact = least("matched_at", "requested_at").alias("first_contact")
    return _get_first_contacts(RawTables(spark, data_dir)).select(
        *PAIR_KEY, first_contact
    )


def confirmed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's earliest contact time; null unless it has both a match and a request."""
    first_contact = least_strict("matched_at", "requested_at").alias("first_contact")
    return _get_first_contacts(RawTables(spark, data_dir)).select(
        *PAIR_KEY, first_contact
    )


def attribution_links(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each link from a hire to an earlier request on another job, including that job."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    requests = get_client_requests(
        raw.interview_requests, raw.jobs, settings.house_name
    )
    return attribute_requests(build_reportable_outcomes(raw, settings), requests)

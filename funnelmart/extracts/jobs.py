"""Extracts for jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lower

from funnelmart.functions.times import timestamp_ntz_lit, month_start, whole_days
from funnelmart.plans.change_log import exclude_deleted
from funnelmart.plans.matches import is_client_company
from funnelmart.plans.pair_funnel import with_audit_stamps
from funnelmart.plans.scoring import STAFF_ROLES, get_jobs_with_staff
from funnelmart.rules import Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.warehouse import Warehouse

DIMENSION_TABLE = "job_dimension"


def client_jobs(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return jobs whose requests count in the funnel: those with a named, external company."""
    settings = settings or Settings()
    jobs = RawTables(spark, data_dir).jobs.where(is_client_company(settings.house_name))
    return jobs.select(col("id").alias("job_id"), "company")


def company_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs and distinct spellings per lowercased company name, as used in attribution."""
    jobs = RawTables(spark, data_dir).jobs
    return jobs.groupBy(lower("company").alias("company_lower")).agg(
        count("*").alias("jobs"), count_distinct("company").alias("spellings")
    )


def jobs_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-deleted jobs by creation month."""
    jobs = exclude_deleted(RawTables(spark, data_dir).jobs)
    return jobs.groupBy(month_start("created_date").alias("month")).agg(
        count("*").alias("jobs")
    )


def job_ages(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each non-deleted job's age in whole days as of the run time."""
    settings = settings or Settings()
    jobs = exclude_deleted(RawTables(spark, data_dir).jobs)
    now = timestamp_ntz_lit(settings.as_of)
    return jobs.select("id", now, whole_days("created_date", now)).toDF(
        "job_id", "as_of", "days"
    )


def job_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per team of engineering leader, account executive and recruiter."""
    jobs = get_jobs_with_staff(RawTables(spark, data_dir))
    return jobs.groupBy(*STAFF_ROLES).agg(count("*").alias("jobs"))


def stamped_job_dimension(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the job dimension with the audit columns of a curated table."""
    settings = settings or Settings()
    jobs = get_jobs_with_staff(RawTables(spark, data_dir))
    return with_audit_stamps(jobs, settings.as_of, settings.actor)


def published_job_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish the job dimension with audit columns to the warehouse and return the stored table."""
    settings = settings or Settings()
    jobs = stamped_job_dimension(spark, data_dir, settings)
    return Warehouse(spark, output_dir).publish(DIMENSION_TABLE, jobs)

"""Quarantine raw opportunities that would break or silently distort the curated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnotnull, isnull

from funnelmart.functions.logic import true_condition_names
from funnelmart.functions.text import extract_link_id
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import discarding_intermediates, materialize
from funnelmart.sources.warehouse import Warehouse

CLEAN_TABLE = "clean_opportunities"
QUARANTINE_TABLE = "quarantined_opportunities"


def with_validation_errors(raw: RawTables) -> DataFrame:
    """Return all raw opportunities with comma-separated errors in ``faults`` (empty if valid)."""
    job_link = col("matching_system_job_link__c")
    developer_link = col("matching_system_developer_link__c")
    checks = {
        "no_created_date": isnull("createddate"),
        "no_deleted_flag": isnull("isdeleted"),
        "unknown_account": isnull("known_account"),
        "bad_job_link": job_link.isNotNull() & isnull("linked_job"),
        "unknown_job": isnotnull("linked_job") & isnull("known_job"),
        "bad_developer_link": developer_link.isNotNull()
        & extract_link_id(developer_link).isNull(),
        "bad_leader": ~col("vertical_eng_leader__c").rlike(r"\A[0-9]{1,18}\z"),
        "ends_before_start": col("date_lost__c") < col("project_start_date__c"),
    }
    accounts = raw.accounts.select(col("id").alias("known_account"))
    jobs = raw.jobs.select(col("id").alias("known_job"))
    return (
        raw.opportunities.withColumn("linked_job", extract_link_id(job_link))
        .join(accounts, col("accountid") == col("known_account"), "left")
        .join(jobs, col("linked_job") == col("known_job"), "left")
        .withColumn("faults", array_join(true_condition_names(checks), ","))
        .drop("linked_job", "known_account", "known_job")
    )


@discarding_intermediates()
def quarantine_opportunities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid and invalid opportunities to separate tables and return the errors."""
    validated = materialize(with_validation_errors(RawTables(spark, data_dir)))
    is_valid = col("faults") == ""
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace(CLEAN_TABLE, validated.where(is_valid).drop("faults"))
    warehouse.replace(QUARANTINE_TABLE, validated.where(~is_valid))
    warehouse.commit()
    return warehouse.read(QUARANTINE_TABLE).select("id", "createddate", "faults")

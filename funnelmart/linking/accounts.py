"""Entity resolution for customers with duplicate accounts or name variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from funnelmart.functions.text import extract_link_id, normalize_name
from funnelmart.operators.graphs import connected_components, build_star_edges
from funnelmart.operators.joins import lookup, union_by_name
from funnelmart.operators.similarity import edit_distance_join
from funnelmart.sources.raw import RawTables


def build_account_keys(accounts: DataFrame) -> DataFrame:
    """Return each ``accountid`` with its normalized name as the join key ``account_key``."""
    return accounts.select(
        col("id").alias("accountid"), normalize_name("name").alias("account_key")
    )


def resolve_customers(raw: RawTables) -> DataFrame:
    """Map each ``accountid`` to its ``customer_id`` and that customer's account count."""
    accounts = build_account_keys(raw.accounts)
    account_jobs = (
        raw.opportunities.where(~col("isdeleted"))
        .select("accountid", extract_link_id("matching_system_job_link__c").alias("id"))
        .distinct()
        .join(accounts, "accountid", "left_semi")
        .join(raw.jobs, "id", "left_semi")
    )
    edges = union_by_name(
        build_star_edges(accounts, "accountid", "account_key"),
        build_star_edges(account_jobs, "accountid", "id"),
    )
    components = connected_components(edges).withColumnRenamed("node", "accountid")
    customers = components.groupBy("component").agg(
        F.min("accountid").alias("customer_id"), count("*").alias("customer_accounts")
    )
    return accounts.join(
        lookup(components, customers, ["component"]), "accountid", "left"
    ).select(
        "accountid",
        coalesce("customer_id", "accountid").alias("customer_id"),
        coalesce("customer_accounts", lit(1)).alias("customer_accounts"),
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate CRM accounts into customers, linking transitively on shared names and jobs."""
    return resolve_customers(RawTables(spark, data_dir))


def fuzzy_company_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts within edit distance 2 of each job company that has no exact match."""
    raw = RawTables(spark, data_dir)
    accounts = build_account_keys(raw.accounts).where(isnotnull("account_key"))
    account_keys = accounts.select("account_key").distinct()
    unmatched = (
        raw.jobs.select(normalize_name("company").alias("company_key"))
        .where(isnotnull("company_key"))
        .distinct()
        .join(account_keys, col("company_key") == col("account_key"), "left_anti")
    )
    fuzzy_matches = edit_distance_join(unmatched, account_keys).join(
        accounts, "account_key"
    )
    return fuzzy_matches.select("company_key", "accountid", "distance")

"""Account history as of each opportunity's creation time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, to_date, when

from funnelmart.functions.logic import all_of, case_when
from funnelmart.functions.times import month_start
from funnelmart.operators.intervals import count_open_at
from funnelmart.operators.joins import lookup
from funnelmart.plans.lifecycle import build_dated_opportunities
from funnelmart.plans.opportunities import with_account
from funnelmart.rules import MaturityRule, Settings
from funnelmart.sources.raw import RawTables


def get_account_first_dates(opportunities_df: DataFrame) -> DataFrame:
    """Return each account's earliest trial date and opportunity creation date."""
    return opportunities_df.groupBy("accountid").agg(
        F.min("trial_date").alias("account_first_trial"),
        F.min("opportunity_created_date").alias("account_first_created"),
    )


def with_cohort(opportunities_df: DataFrame) -> DataFrame:
    """Add ``creation_month`` and ``client_type``.

    A client is new up to and including the date of ``account_first_trial``.
    """
    is_after_trial = to_date("opportunity_created_date") > to_date(
        "account_first_trial"
    )
    return opportunities_df.withColumns(
        {
            "client_type": when(is_after_trial, "existing").otherwise("new"),
            "creation_month": month_start("opportunity_created_date"),
        }
    )


def with_account_history(opportunities_df: DataFrame, raw: RawTables) -> DataFrame:
    """Add ``active_engagements`` as of each opportunity's creation, and ``account_first_trial``.

    ``opportunities_df`` must contain every opportunity for each account it includes.
    """
    return count_open_at(
        opportunities_df,
        key="accountid",
        time="opportunity_created_date",
        start="start_date",
        end="end_date",
        name="active_engagements",
        least={"account_first_trial": "trial_date"},
        hot=raw.hot_keys("opportunities", "accountid"),
    )


def with_locations(opportunities_df: DataFrame, raw: RawTables) -> DataFrame:
    """Add ``region`` and ``region_filled``. Opportunities with multiple geography rows fan out."""
    return (
        opportunities_df.join(raw.opportunity_geo, "opportunityid", "left")
        .withColumn("region", coalesce("account_region", "location_ori"))
        .withColumnRenamed("location", "region_filled")
        .drop("location_ori")
    )


def maturity_threshold(maturity_rules: Sequence[MaturityRule]) -> Column:
    """Return the engagement threshold of the first matching rule.

    Rules are matched on ``account_tier`` and ``region_filled``.
    """

    def matches_rule(rule: MaturityRule) -> Column:
        filters = {"account_tier": rule.tiers, "region_filled": rule.locations}
        return all_of(
            col(name).isin(*values) for name, values in filters.items() if values
        )

    return case_when(
        (matches_rule(rule), rule.engagements) for rule in maturity_rules
    ).cast("long")


def is_established(maturity_rules: Sequence[MaturityRule]) -> Column:
    """Check whether ``active_engagements`` meets the threshold; null if no threshold applies."""
    return col("active_engagements") >= maturity_threshold(maturity_rules)


def account_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each opportunity as new or existing business based on its account's first trial."""
    opportunities_df = build_dated_opportunities(RawTables(spark, data_dir))
    return with_cohort(
        lookup(
            opportunities_df, get_account_first_dates(opportunities_df), ["accountid"]
        )
    ).select(
        "opportunityid",
        "accountid",
        "account_first_trial",
        "account_first_created",
        "client_type",
        "creation_month",
    )


def active_engagements_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account's active engagements as of each opportunity's creation time."""
    raw = RawTables(spark, data_dir)
    account_history_df = with_account_history(build_dated_opportunities(raw), raw)
    return account_history_df.select("opportunityid", "active_engagements")


def account_maturity(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each opportunity's locations and whether its account was already established."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    account_history_df = with_account_history(build_dated_opportunities(raw), raw)
    opportunities_df = with_locations(
        with_account(account_history_df, raw.accounts), raw
    )
    established_col = is_established(settings.maturity_rules).alias("is_established")
    return opportunities_df.select(
        "opportunityid", "region", "region_filled", established_col
    )

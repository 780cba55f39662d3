"""Transform the raw CRM export into one labelled row per opportunity."""

from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lower, when

from funnelmart import rules
from funnelmart.functions.logic import case_when, holds, recode
from funnelmart.functions.text import concat_ws_strict, extract_link_id
from funnelmart.operators.dedup import first_per_key
from funnelmart.rules import Settings
from funnelmart.sources.raw import RawTables

# Map CRM column names to reporting names.
_COLUMN_RENAMES = {
    "id": "opportunityid",
    "name": "opportunity_name",
    "name__c": "developer_name",
    "leadsource": "lead_source_text",
    "stagename": "curr_stage",
    "lost_stage__c": "lost_stage",
    "createddate": "opportunity_created_date",
    "closedate": "sales_close_date",
    "project_start_date__c": "project_start_date",
    "date_lost__c": "lost_or_closed_date",
    "customer_bill_rate__c": "bill_rate",
    "cost_per_hour__c": "cost_rate",
    "matching_system_job_link__c": "ms_job_link",
    "matching_system_developer_link__c": "ms_dev_link",
}
_REASON_COLUMN_RENAMES = {
    "opp_lost_reason__c": "lost_reason",
    "opp_lost_reason_elaboration__c": "lost_reason_elaboration",
    "aborted_reason__c": "aborted_reason",
    "aborted_reason_elaboration__c": "aborted_reason_elaboration",
}
_LINK_COLUMNS = {"job_id": "ms_job_link", "dev_id": "ms_dev_link"}


class DetailLevel(Enum):
    """The opportunity columns a step requires, identified by the last raw column to read.

    Levels are cumulative. ``DATES`` also includes rates, and ``LINKS`` manually entered ids.
    """

    NAMES = "leadsource"
    DATES = "cost_per_hour__c"
    LINKS = "vertical_eng_leader__c"
    REASONS = "aborted_reason_elaboration__c"


def conform(
    opportunities: DataFrame, detail: DetailLevel = DetailLevel.LINKS
) -> DataFrame:
    """Deduplicate non-deleted opportunities, rename columns and extract ids from any links.

    The earliest created row per id is kept, with ties broken by the other columns in schema
    order. Spark can't prune sort columns, but dropping trailing ones doesn't change the result for
    the rest. Columns beyond ``detail`` are therefore dropped to avoid reading or shuffling them.
    """
    tiebreakers = opportunities.columns[: opportunities.columns.index(detail.value) + 1]
    order_by = [
        "createddate",
        *(name for name in tiebreakers if name not in ("id", "createddate")),
    ]
    non_deleted = opportunities.where(~col("isdeleted")).select(
        "id", *order_by, "isdeleted"
    )
    deduplicated = first_per_key(non_deleted, ["id"], order_by).withColumnsRenamed(
        {**_COLUMN_RENAMES, **_REASON_COLUMN_RENAMES}
    )
    link_ids = {
        name: extract_link_id(link)
        for name, link in _LINK_COLUMNS.items()
        if link in deduplicated.columns
    }
    lead_source = recode("lead_source_text", rules.LEAD_SOURCE_LABELS, "new")
    return deduplicated.withColumns({"leadsource": lead_source, **link_ids})


def with_account(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's name, tier and region. Unmatched rows get the unknown tier."""
    account_details = accounts.withColumnsRenamed(
        {"id": "accountid", "name": "account"}
    )
    region = recode("region__c", rules.REGION_LABELS, rules.UNKNOWN_REGION)
    labels = {
        "account_tier": recode(
            "customer_category__c", rules.TIER_LABELS, rules.UNKNOWN_TIER
        ),
        "is_platinum": holds(col("customer_category__c") == "Platinum"),
        "account_region": when(isnotnull("region__c"), region),
    }
    joined = opportunities.join(account_details, "accountid", "left")
    return joined.withColumns(labels).drop("customer_category__c", "region__c")


def build_labelled_opportunities(
    raw: RawTables, detail: DetailLevel = DetailLevel.NAMES
) -> DataFrame:
    """Return conformed opportunities with their account's name and labels."""
    return with_account(conform(raw.opportunities, detail), raw.accounts)


def exclusion_reason(house_name: str) -> Column:
    """Return the reason an opportunity is excluded from reports, or null if it is reportable.

    Names are matched by substring, so an account called "Latest" is treated as a test account.
    """
    account = lower("account")
    name = lower("opportunity_name")
    house = house_name.lower()
    return case_when(
        [
            (isnull("account"), "no_account_name"),
            (account.contains(house), "house_account"),
            (account.contains("test"), "test_account"),
            (isnull("opportunity_name"), "no_name"),
            (name.contains(house), "house_name"),
        ]
    )


def filter_reportable(opportunities: DataFrame, house_name: str) -> DataFrame:
    """Filter out house and test opportunities, and those with a null name or account name.

    Apply this after account-level steps, which must still include the excluded opportunities.
    """
    return opportunities.where(exclusion_reason(house_name).isNull())


def conformed_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one conformed row per non-deleted CRM opportunity, with its account name."""
    address = concat_ws_strict(" - ", "account", "opportunity_name", "developer_name")
    return build_labelled_opportunities(
        RawTables(spark, data_dir), DetailLevel.REASONS
    ).select(
        "opportunityid",
        "accountid",
        "account",
        "opportunity_name",
        "developer_name",
        address.alias("opportunity_address"),
        "curr_stage",
        "lost_stage",
        "opportunity_created_date",
        "sales_close_date",
        "project_start_date",
        "lost_or_closed_date",
        "ms_job_link",
        "ms_dev_link",
        *_REASON_COLUMN_RENAMES.values(),
        "vertical_eng_leader__c",
        "isdeleted",
    )


def opportunity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opportunity's lead source, account tier and region as reporting labels."""
    return build_labelled_opportunities(RawTables(spark, data_dir)).select(
        "opportunityid", "leadsource", "account_tier", "is_platinum", "account_region"
    )


def opportunity_link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job and developer ids from each opportunity's manually entered links."""
    opportunities = conform(RawTables(spark, data_dir).opportunities)
    return opportunities.select("opportunityid", "job_id", "dev_id")


def excluded_opportunities(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return opportunities excluded from reports, each with its first matching exclusion rule."""
    settings = settings or Settings()
    reason = exclusion_reason(settings.house_name).alias("reason")
    return (
        build_labelled_opportunities(RawTables(spark, data_dir))
        .select("opportunityid", "account", "opportunity_name", reason)
        .where(isnotnull("reason"))
    )

"""Extracts for opportunities and their stage history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, to_date

from funnelmart.functions.logic import greatest_strict, holds
from funnelmart.functions.text import (
    extract_first_digits,
    parse_int_strict,
    concat_ws_strict,
)
from funnelmart.functions.times import whole_days
from funnelmart.operators.dedup import first_per_key
from funnelmart.operators.history import get_transitions
from funnelmart.operators.intervals import count_open_at
from funnelmart.plans.lifecycle import STAGE_HISTORY, build_dated_opportunities
from funnelmart.plans.opportunities import (
    DetailLevel,
    conform,
    build_labelled_opportunities,
    filter_reportable,
)
from funnelmart.plans.scoring import (
    client_category,
    get_job_attributes,
    with_staff_name,
)
from funnelmart.quality.audits import get_latest_stages
from funnelmart.rules import LOST_STAGE, REGION_LABELS, Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import materialize

_ID_COLUMN = "opportunityid"


def _load_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(RawTables(spark, data_dir).opportunities)


def opportunities_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw opportunities without the developer name and free-text reason columns."""
    return RawTables(spark, data_dir).opportunities.drop(
        "name__c", "opp_lost_reason_elaboration__c", "aborted_reason_elaboration__c"
    )


def loss_making_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities with a non-positive bill rate or margin, excluding lost ones."""
    bill = col("bill_rate")
    cost = col("cost_rate")
    is_unprofitable = ((bill <= 0) | (cost >= bill)) & (col("curr_stage") != LOST_STAGE)
    return (
        _load_deals(spark, data_dir)
        .where(is_unprofitable)
        .select(_ID_COLUMN, "curr_stage", bill, cost)
    )


def opportunity_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build display titles from account, opportunity and developer names; null if any is null."""
    title = concat_ws_strict(" - ", "account", "opportunity_name", "developer_name")
    return build_labelled_opportunities(RawTables(spark, data_dir)).select(
        _ID_COLUMN, title.alias("title")
    )


def reported_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opportunity's job tier, account tier and reported client category."""
    raw = RawTables(spark, data_dir)
    deals = build_labelled_opportunities(raw, DetailLevel.LINKS)
    deals = deals.join(get_job_attributes(raw.jobs), "job_id", "left")
    return deals.select(
        _ID_COLUMN,
        "job_tier",
        "account_tier",
        client_category().alias("client_category"),
    )


def job_link_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job link with the digits extracted from it, for debugging incorrect job ids."""
    digits = extract_first_digits("ms_job_link").alias("digits")
    return _load_deals(spark, data_dir).select(_ID_COLUMN, "ms_job_link", digits)


def workspace_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opportunity's workspace match id as a long, or null if the cast fails."""
    match_id = col("workspace_match_id__c").try_cast("long").alias("workspace_match_id")
    return _load_deals(spark, data_dir).select(_ID_COLUMN, match_id)


def leader_ids(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Parse the leader ids of reportable opportunities, failing on the same ids as a refresh."""
    settings = settings or Settings()
    deals = build_labelled_opportunities(RawTables(spark, data_dir), DetailLevel.LINKS)
    leader_id = parse_int_strict("vertical_eng_leader__c", "vertical_eng_leader__c")
    return filter_reportable(deals, settings.house_name).select(
        _ID_COLUMN, leader_id.alias("leader_id")
    )


def leader_names(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the engineering leader recorded in the CRM, before any job-level override."""
    settings = settings or Settings()
    staff = RawTables(spark, data_dir).staff_users
    return with_staff_name(
        leader_ids(spark, data_dir, settings), staff, "leader_id", "leader"
    )


def planned_sales_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole days from each opportunity's creation to its planned close."""
    days = whole_days("opportunity_created_date", "sales_close_date").alias(
        "planned_days"
    )
    return _load_deals(spark, data_dir).select(_ID_COLUMN, days)


def closing_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each opportunity becomes overdue: the end of its planned close date."""
    deadline = date_add(to_date("sales_close_date"), 1).cast("timestamp_ntz")
    return _load_deals(spark, data_dir).select(
        _ID_COLUMN, deadline.alias("overdue_from")
    )


def earliest_possible_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the later of each opportunity's start and creation dates; null if either is null."""
    start = greatest_strict("project_start_date", "opportunity_created_date")
    return _load_deals(spark, data_dir).select(
        _ID_COLUMN, start.alias("possible_start")
    )


def developer_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the developer's active engagements at the time each opportunity was created.

    Includes the opportunity's own engagement if its start was backdated to before its creation.
    """
    interval_cols = ("dev_id", "opportunity_created_date", "start_date", "end_date")
    deals = build_dated_opportunities(
        RawTables(spark, data_dir), DetailLevel.LINKS
    ).select(_ID_COLUMN, *interval_cols)
    with_counts = count_open_at(materialize(deals), *interval_cols, "engagements")
    return with_counts.select(_ID_COLUMN, "dev_id", "engagements")


def preferred_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate geography rows per opportunity, preferring locations in the value grid."""
    is_known_region = holds(col("location").isin(*REGION_LABELS.values()))
    geo = RawTables(spark, data_dir).opportunity_geo
    return first_per_key(
        geo, [_ID_COLUMN], [is_known_region.desc(), "location", "location_ori"]
    )


def entry_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest stage in each opportunity's history."""
    history = RawTables(spark, data_dir).opportunity_history.dropna()
    return first_per_key(history, [_ID_COLUMN], ["createddate", "stagename"])


def current_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stage in each opportunity's history."""
    return get_latest_stages(RawTables(spark, data_dir).opportunity_history)


def observed_stage_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stage transitions, to help detect mistyped and skipped stages."""
    transitions = get_transitions(
        RawTables(spark, data_dir).opportunity_history, *STAGE_HISTORY
    )
    return (
        transitions.select("previous_state", "stagename")
        .distinct()
        .toDF("fromstage", "tostage")
    )

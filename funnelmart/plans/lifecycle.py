"""Opportunity lifecycle: stage milestones, reconciled dates, outcome flags and engagements."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from funnelmart import rules
from funnelmart.functions.logic import flag, greatest_strict
from funnelmart.functions.times import converted_within, timestamp_ntz_lit, whole_days
from funnelmart.operators.history import Milestone, compute_milestones, get_transitions
from funnelmart.operators.ordering import HotKeys
from funnelmart.plans.opportunities import DetailLevel, conform, with_account
from funnelmart.rules import Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import materialize

# The entity, time and state columns of the stage history.
STAGE_HISTORY = ("opportunityid", "createddate", "stagename")

STAGE_MILESTONES = {
    "chosen": Milestone(rules.CHOSEN_STAGES),
    "signed": Milestone(rules.SIGNED_STAGES),
    "trial": Milestone(rules.TRIAL_STAGES),
    "start": Milestone([rules.PAYING_STAGE], moved_into=True),
    "complete": Milestone([rules.COMPLETED_STAGE], last=True),
    "lost": Milestone(rules.FAILED_STAGES, last=True),
}

# Flags that only indicate whether a date column is non-null.
_DATE_FLAGS = {
    "is_complete": "complete_date",
    "starts": "start_date",
    "trials": "trial_date",
    "is_signed": "signed_date",
    "resource_chosen": "chosen_date",
    "is_lost": "lost_date",
}
# Raw columns that reports read only in their parsed or reconciled form, if at all.
_UNUSED_REPORT_COLUMNS = (
    "developer_name",
    "lead_source_text",
    "project_start_date",
    "lost_or_closed_date",
    "ms_job_link",
    "ms_dev_link",
    "workspace_match_id__c",
    "workspace_user_id__c",
)


def find_milestones(
    history_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return each opportunity's ``h_`` milestone times and whether it reached trial and start."""
    return flatten_milestones(
        compute_milestones(history_df, *STAGE_HISTORY, STAGE_MILESTONES, hot_keys)
    )


def flatten_milestones(milestones_df: DataFrame) -> DataFrame:
    """Flatten the ``STAGE_MILESTONES`` structs into the columns returned by ``find_milestones``."""
    return milestones_df.select(
        "opportunityid",
        *(col(f"{name}.time").alias(f"h_{name}") for name in STAGE_MILESTONES),
        col("trial.reached").alias("reached_trial"),
        col("start.reached").alias("reached_start"),
    )


def with_dates(opportunities_df: DataFrame, raw: RawTables) -> DataFrame:
    """Add the reconciled lifecycle dates and the engagement's ``end_date``.

    The stage history determines whether a milestone was reached; a manually entered date, if
    present, determines when. The CRM uses one date field for both loss and completion, so the
    current stage is used to distinguish them.
    """
    stage = col("curr_stage")
    closed_date = col("lost_or_closed_date")
    trial_date = when(col("reached_trial"), coalesce("project_start_date", "h_trial"))
    start_date_cols = {
        "trial_date": trial_date,
        "start_date": when(
            col("reached_start"), coalesce("project_start_date", "h_start")
        ),
        "signed_date": coalesce("h_signed", trial_date),
        "chosen_date": coalesce("h_chosen", trial_date),
        "history_start_date": greatest_strict("h_start", "opportunity_created_date"),
    }

    # A close date before the logged start is a stale value from an earlier loss.
    is_stale = closed_date.isNull() | (closed_date < col("h_start"))
    completion_date = when(is_stale, col("h_complete")).when(
        closed_date > col("h_start"), closed_date
    )
    # The close date is also stale if the opportunity is open and a developer has since been chosen.
    is_reopened = ~stage.isin(*rules.FAILED_STAGES) & (
        closed_date <= col("chosen_date")
    )
    end_date_cols = {
        "complete_date": when(stage == rules.COMPLETED_STAGE, completion_date),
        "lost_date": when(is_reopened, None).when(
            stage != rules.COMPLETED_STAGE, closed_date
        ),
    }

    hot_keys = raw.hot_keys("opportunity_history", "opportunityid")
    milestones_df = find_milestones(raw.opportunity_history, hot_keys)
    return (
        opportunities_df.join(milestones_df, "opportunityid", "left")
        .withColumns(start_date_cols)
        .withColumns(end_date_cols)
        .withColumn("end_date", coalesce("complete_date", "lost_date"))
        .drop(*milestones_df.columns[1:])
    )


def engagement_days(as_of: datetime) -> Column:
    """Return whole days from trial to engagement end (or ``as_of``); null if it never started."""
    end_date = coalesce("complete_date", "lost_date", timestamp_ntz_lit(as_of))
    return when(isnotnull("start_date"), whole_days("trial_date", end_date))


def with_outcome_flags(opportunities_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add 0/1 outcome flags and ``engagement_days``."""
    is_lost = isnotnull("lost_date")
    has_started = isnotnull("start_date")
    return opportunities_df.withColumns(
        {
            **{
                name: flag(isnotnull(date_col))
                for name, date_col in _DATE_FLAGS.items()
            },
            "d14_resource_chosen": converted_within(
                "opportunity_created_date", "chosen_date", rules.CHOSEN_WINDOW_DAYS
            ),
            "is_fire": flag(is_lost & has_started),
            "is_trial_fail": flag(is_lost & ~has_started & isnotnull("trial_date")),
            "engagement_days": engagement_days(as_of),
        }
    )


def build_dated_opportunities(
    raw: RawTables, detail: DetailLevel = DetailLevel.DATES
) -> DataFrame:
    """Build conformed opportunities with their lifecycle dates."""
    return with_dates(conform(raw.opportunities, detail), raw)


def build_opportunity_facts(
    raw: RawTables, settings: Settings, detail: DetailLevel = DetailLevel.LINKS
) -> DataFrame:
    """Build opportunity-level facts: lifecycle dates, outcome flags and account labels."""
    raw.open("opportunities", "opportunity_history", "accounts")
    flagged_df = with_outcome_flags(
        build_dated_opportunities(raw, detail), settings.as_of
    )
    return with_account(flagged_df, raw.accounts)


def materialize_facts(raw: RawTables, settings: Settings) -> DataFrame:
    """Materialize ``build_opportunity_facts`` for reuse in a report, dropping unused columns."""
    return materialize(
        build_opportunity_facts(raw, settings).drop(*_UNUSED_REPORT_COLUMNS)
    )


def engagements(raw: RawTables, detail: DetailLevel = DetailLevel.DATES) -> DataFrame:
    """Return started opportunities, each active from ``start_date`` until ``end_date``, if set."""
    return build_dated_opportunities(raw, detail).where(isnotnull("start_date"))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stage-to-stage transitions in the opportunity history."""
    history_df = RawTables(spark, data_dir).opportunity_history
    transitions_df = get_transitions(history_df, *STAGE_HISTORY)
    return transitions_df.toDF("opportunityid", "modified_date", "fromstage", "tostage")


def stage_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opportunity's milestone times.

    Stages up to paying use the first occurrence; completion and failure use the last.
    """
    return find_milestones(RawTables(spark, data_dir).opportunity_history)


def lifecycle_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven dates per opportunity, reconciled from manual entries and the stage history."""
    return build_dated_opportunities(RawTables(spark, data_dir)).select(
        "opportunityid",
        "chosen_date",
        "signed_date",
        "trial_date",
        "start_date",
        "history_start_date",
        "complete_date",
        "lost_date",
    )


def outcome_flags(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return outcome flags, 14-day conversion and engagement length for every opportunity."""
    settings = settings or Settings()
    opportunities_df = build_dated_opportunities(RawTables(spark, data_dir))
    return with_outcome_flags(opportunities_df, settings.as_of).select(
        "opportunityid",
        "is_complete",
        "starts",
        "trials",
        "is_signed",
        "d14_resource_chosen",
        "resource_chosen",
        "is_lost",
        "is_fire",
        "is_trial_fail",
        "engagement_days",
    )


def engagement_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validity interval per started engagement; a null end means it is still active."""
    engagements_df = engagements(RawTables(spark, data_dir))
    return engagements_df.select("opportunityid", "accountid", "start_date", "end_date")

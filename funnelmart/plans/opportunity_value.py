"""The sales table: dates, outcomes, maturity, owners and value of every reportable opportunity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from funnelmart.functions.text import parse_int_strict
from funnelmart.functions.times import converted_within
from funnelmart.operators.joins import lookup
from funnelmart.plans.accounts import with_account_history, with_cohort, with_locations
from funnelmart.plans.first_interviews import InterviewSignals, first_interviews
from funnelmart.plans.lifecycle import build_opportunity_facts, materialize_facts
from funnelmart.plans.opportunities import DetailLevel, filter_reportable
from funnelmart.plans.outcomes import HIRE_COLUMNS, roll_up_outcomes
from funnelmart.plans.scoring import score_columns, get_jobs_with_staff, with_staff_name
from funnelmart.rules import INTERVIEW_WINDOW_DAYS, Settings
from funnelmart.session import run_concurrently
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import materialize

VALUE_COLUMNS = (
    "opportunityid",
    "job_id",
    "opportunity_name",
    "developer_name",
    "dev_id",
    "accountid",
    "account",
    "is_platinum",
    "client_type",
    "leadsource",
    "region",
    "region_filled",
    "is_established",
    "ms_job_link",
    "ms_dev_link",
    "lost_or_closed_date",
    "lost_stage",
    "isdeleted",
    "curr_stage",
    "opportunity_created_date",
    "creation_month",
    "project_start_date",
    "history_start_date",
    "complete_date",
    "start_date",
    "trial_date",
    "signed_date",
    "chosen_date",
    "lost_date",
    "sales_close_date",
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
    "lost_reason",
    "lost_reason_elaboration",
    "aborted_reason",
    "aborted_reason_elaboration",
    "ir_date",
    "d07_ir",
    "client_category",
    "value",
    "job_created_date",
    "vel",
    "ae",
    "talent_ops",
    "max_acceptable_rate",
)


def _get_hires(opportunities: DataFrame, settings: Settings) -> DataFrame:
    return roll_up_outcomes(
        filter_reportable(opportunities, settings.house_name)
    ).select(*HIRE_COLUMNS)


def get_interview_times(
    raw: RawTables, opportunities: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``job_id`` and ``si_date``, the only funnel columns the sales table needs."""
    return InterviewSignals(raw, settings.house_name).dated(
        _get_hires(opportunities, settings)
    )


def with_interview_speed(opportunities: DataFrame) -> DataFrame:
    """Add ``ir_date`` (the job's first interview, else the chosen date) and its 7-day flag."""
    interview_date = coalesce("job_first_interview", "chosen_date")
    within_window = converted_within(
        "opportunity_created_date", interview_date, INTERVIEW_WINDOW_DAYS
    )
    return opportunities.withColumns(
        {"ir_date": interview_date, "d07_ir": within_window}
    )


def with_engineering_leader(opportunities: DataFrame, staff: DataFrame) -> DataFrame:
    """Fill in a job's missing engineering leader using the staff id entered in the CRM.

    A malformed id fails the Spark job. The validation is part of the ``vel`` expression because
    Spark would skip a check on the join key whenever it can eliminate the join.
    """
    leader_id_col = "vertical_eng_leader__c"
    with_leader_id = opportunities.withColumn(
        "leader_id", col(leader_id_col).try_cast("long")
    )
    vel = when(parse_int_strict(leader_id_col, leader_id_col).isNull(), col("vel"))
    return (
        with_staff_name(with_leader_id, staff, "leader_id", "leader")
        .withColumn("vel", vel.otherwise(coalesce("vel", "leader")))
        .drop("leader")
    )


def build_opportunity_value(
    raw: RawTables,
    settings: Settings,
    pairs: DataFrame | None = None,
    opportunities: DataFrame | None = None,
) -> DataFrame:
    """Build the sales table.

    Args:
        raw: The input snapshot.
        settings: Run time, house name and scoring rules.
        pairs: A funnel table to read interviews from. By default they are derived from ``raw``.
        opportunities: Materialized ``build_opportunity_facts`` output with reasons, if available.
    """
    # List and plan the matching system's tables while the CRM facts are being materialized.
    opportunities, signals, jobs_with_staff = run_concurrently(
        raw.spark,
        lambda: opportunities
        or materialize(build_opportunity_facts(raw, settings, DetailLevel.REASONS)),
        lambda: None if pairs else InterviewSignals(raw, settings.house_name),
        lambda: get_jobs_with_staff(raw),
    )
    pairs = pairs or signals.dated(_get_hires(opportunities, settings))
    jobs = jobs_with_staff.join(first_interviews(pairs), "job_id", "full")
    reportable = filter_reportable(
        with_account_history(opportunities, raw), settings.house_name
    )
    enriched = with_engineering_leader(
        lookup(reportable, jobs, ["job_id"]), raw.staff_users
    )
    # Project only the added columns to keep links and free text out of all but the last shuffle.
    projected = enriched.drop(
        *(name for name in opportunities.columns if name != "opportunityid")
    )
    with_location = with_locations(projected.join(opportunities, "opportunityid"), raw)
    scored = with_interview_speed(with_cohort(with_location)).withColumns(
        score_columns(settings)
    )
    return scored.select(*VALUE_COLUMNS)


def opportunity_first_interview(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the first interview date for each opportunity's job, with a 7-day conversion flag."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    opportunities = materialize_facts(raw, settings)
    job_first_interviews = first_interviews(
        get_interview_times(raw, opportunities, settings)
    )
    return with_interview_speed(
        lookup(opportunities, job_first_interviews, ["job_id"])
    ).select("opportunityid", "job_id", "ir_date", "d07_ir")

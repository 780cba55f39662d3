"""The job dimension and opportunity value scoring."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, map_from_arrays, when

from funnelmart.functions.logic import recode
from funnelmart.plans.accounts import (
    is_established,
    with_account_history,
    with_locations,
)
from funnelmart.plans.lifecycle import build_opportunity_facts
from funnelmart.rules import CORRECTED_MATURITY_RULES, TIER_LABELS, GridCell, Settings
from funnelmart.sources.raw import RawTables

# Staff id column for each role on a job: engineering leader, account executive and recruiter.
STAFF_ROLES = {
    "vel": "vertical_eng_leader_id",
    "ae": "opportunity_owner_id",
    "talent_ops": "talent_ops_id",
}


def get_job_attributes(jobs: DataFrame) -> DataFrame:
    """Return all jobs, including deleted ones, with reporting column names and recoded tiers."""
    return jobs.select(
        col("id").alias("job_id"),
        col("created_date").alias("job_created_date"),
        "job_value",
        recode("customer_category", TIER_LABELS).alias("job_tier"),
        "max_acceptable_rate",
        *STAFF_ROLES.values(),
    )


def with_staff_name(
    df: DataFrame, staff: DataFrame, id_col: str, name_col: str
) -> DataFrame:
    """Replace ``id_col`` with the staff member's full name in ``name_col``, null if unmatched."""
    staff_names = staff.select(
        col("id").alias(id_col), col("full_name").alias(name_col)
    )
    return df.join(staff_names, id_col, "left").drop(id_col)


def with_staff_names(df: DataFrame, staff: DataFrame) -> DataFrame:
    """Replace the three staff id columns from ``get_job_attributes`` with staff names."""
    for role, id_col in STAFF_ROLES.items():
        df = with_staff_name(df, staff, id_col, role)
    return df


def get_jobs_with_staff(raw: RawTables) -> DataFrame:
    """Return the output of ``get_job_attributes`` with staff ids resolved to names."""
    return with_staff_names(get_job_attributes(raw.jobs), raw.staff_users)


def client_category() -> Column:
    """Return an opportunity's reporting tier: the job tier, falling back to the account tier."""
    return coalesce("job_tier", "account_tier")


def grid_value(grid: Mapping[tuple[str, str], GridCell], established: Column) -> Column:
    """Look up the grid score for ``region_filled`` and ``account_tier``, or null if there is none.

    Null maturity is scored as not established.
    """
    keys = lit([list(key) for key in grid]).cast("array<array<string>>")
    scores = lit([list(map(float, cell)) for cell in grid.values()]).cast(
        "array<array<double>>"
    )
    cell_scores = map_from_arrays(keys, scores)[array("region_filled", "account_tier")]
    return cell_scores[when(established, 0).otherwise(1)]


def score_columns(settings: Settings) -> dict[str, Column]:
    """Return maturity, tier and value columns for rows with account context and job attributes.

    The job's tier and value override the account's, but grid lookups always use the account tier.
    """
    established = is_established(settings.maturity_rules)
    return {
        "is_established": established,
        "client_category": client_category(),
        "value": coalesce("job_value", grid_value(settings.value_grid, established)),
    }


def with_score_inputs(opportunities: DataFrame, raw: RawTables) -> DataFrame:
    """Add the inputs to ``score_columns``. Requires all of each account's opportunities."""
    enriched = with_locations(with_account_history(opportunities, raw), raw)
    return enriched.join(get_job_attributes(raw.jobs), "job_id", "left")


def with_scores(
    opportunities: DataFrame, raw: RawTables, settings: Settings
) -> DataFrame:
    """Score opportunities, returning one row per opportunity and geography record."""
    return with_score_inputs(opportunities, raw).withColumns(score_columns(settings))


def job_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every job with its recoded tier and the names of its three assigned staff members."""
    return get_jobs_with_staff(RawTables(spark, data_dir))


def opportunity_scores(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Score each opportunity by job value, else by the grid for its region, tier and maturity."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    return with_scores(build_opportunity_facts(raw, settings), raw, settings).select(
        "opportunityid",
        "region",
        "region_filled",
        "is_established",
        "client_category",
        "value",
    )


def maturity_rule_impact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    proposed: Settings | None = None,
) -> DataFrame:
    """Return opportunities whose maturity changes under ``proposed``, with old and new values.

    The default proposal corrects the two apparent typos in the maturity thresholds. Both scores
    are expressions over the same rows, so the inputs are computed only once.
    """
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    old_scores = score_columns(settings)
    new_scores = score_columns(
        proposed or replace(settings, maturity_rules=CORRECTED_MATURITY_RULES)
    )
    return (
        with_score_inputs(build_opportunity_facts(raw, settings), raw)
        .select(
            "opportunityid",
            "region_filled",
            "account_tier",
            old_scores["is_established"].alias("old_established"),
            new_scores["is_established"].alias("new_established"),
            old_scores["value"].alias("old_value"),
            new_scores["value"].alias("new_value"),
        )
        .where(~col("old_established").eqNullSafe(col("new_established")))
    )

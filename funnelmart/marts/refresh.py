"""Full refresh of the two curated tables.

The tables depend on each other: the funnel reads outcomes from sales, and sales reads first
interviews from the funnel. No outcome depends on an interview, so a single pass builds both: first
the opportunity facts, then the funnel, then the rest of the sales table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from funnelmart.operators.joins import union_by_name
from funnelmart.plans.lifecycle import build_opportunity_facts
from funnelmart.plans.opportunities import DetailLevel, filter_reportable
from funnelmart.plans.opportunity_value import build_opportunity_value
from funnelmart.plans.outcomes import build_reportable_outcomes, roll_up_outcomes
from funnelmart.plans.pair_funnel import (
    MATCHING_INPUTS,
    build_pair_funnel,
    with_audit_stamps,
)
from funnelmart.quality.validation import require_valid_tables
from funnelmart.rules import Settings
from funnelmart.session import run_concurrently
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import discarding_intermediates, materialize
from funnelmart.sources.warehouse import Warehouse

FUNNEL_TABLE = "job_dev_pairs"
VALUE_TABLE = "opportunity_value"
# The sales outcomes used to build the funnel, stored so that merges don't have to reread the CRM.
OUTCOMES_TABLE = "funnel_outcomes"


def replace_funnel(
    warehouse: Warehouse,
    raw: RawTables,
    settings: Settings,
    outcomes: DataFrame | None = None,
    stamped_at: datetime | None = None,
) -> None:
    """Overwrite the funnel and its ``outcomes``, which by default come from the raw CRM tables."""

    def write_outcomes() -> None:
        outcomes_df = outcomes or build_reportable_outcomes(
            raw, settings, DetailLevel.REASONS
        )
        warehouse.replace(OUTCOMES_TABLE, outcomes_df)

    run_concurrently(raw.spark, write_outcomes, lambda: raw.open(*MATCHING_INPUTS))
    funnel = build_pair_funnel(raw, settings, warehouse.read(OUTCOMES_TABLE))
    funnel_with_audit = with_audit_stamps(
        funnel, stamped_at or settings.as_of, settings.actor
    )
    warehouse.replace(FUNNEL_TABLE, funnel_with_audit)


@discarding_intermediates()
def refresh(
    raw: RawTables, warehouse: Warehouse, settings: Settings | None = None
) -> None:
    """Validate the snapshot, rebuild both tables, and publish them in one release."""
    settings = settings or Settings()
    _, opportunity_facts = run_concurrently(
        raw.spark,
        lambda: require_valid_tables(raw),
        lambda: materialize(
            build_opportunity_facts(raw, settings, DetailLevel.REASONS)
        ),
    )
    outcomes = roll_up_outcomes(
        filter_reportable(opportunity_facts, settings.house_name)
    )
    replace_funnel(warehouse, raw, settings, outcomes)
    pairs = warehouse.read(FUNNEL_TABLE)
    warehouse.replace(
        VALUE_TABLE, build_opportunity_value(raw, settings, pairs, opportunity_facts)
    )
    warehouse.commit()


def reconcile_by_job(pairs: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each job's total value, and its row count and first interview date in each table.

    The two dates should match.
    """
    combined = union_by_name(
        pairs.select("job_id", "si_date", lit(True).alias("is_pair")),
        sales.select("job_id", "ir_date", "value", lit(False).alias("is_pair")),
    )
    return combined.groupBy("job_id").agg(
        count_if("is_pair").alias("pair_rows"),
        count_if(~col("is_pair")).alias("opportunity_rows"),
        F.min("si_date").alias("first_si_date"),
        F.min("ir_date").alias("first_ir_date"),
        F.sum("value").alias("total_value"),
    )


@discarding_intermediates()
def pair_funnel_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
    opportunity_value: DataFrame | None = None,
) -> DataFrame:
    """Publish the hiring funnel as ``job_dev_pairs``, and return the stored table.

    Outcomes come from a stored ``opportunity_value`` table if one is given, else from the raw CRM
    tables. A pair has one row per self-serve request attributed to it, or one row if it has none.
    """
    settings = settings or Settings()
    outcomes = (
        None if opportunity_value is None else roll_up_outcomes(opportunity_value)
    )
    warehouse = Warehouse(spark, output_dir)
    replace_funnel(warehouse, RawTables(spark, data_dir), settings, outcomes)
    warehouse.commit()
    return warehouse.read(FUNNEL_TABLE)


@discarding_intermediates()
def opportunity_value_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
    job_dev_pairs: DataFrame | None = None,
) -> DataFrame:
    """Publish the sales table as ``opportunity_value``, and return the stored table.

    Interviews come from a stored ``job_dev_pairs`` table if one is given, else from the raw
    matching tables. An opportunity has one row per geography row, or one row if it has none.
    """
    settings = settings or Settings()
    sales = build_opportunity_value(RawTables(spark, data_dir), settings, job_dev_pairs)
    return Warehouse(spark, output_dir).publish(VALUE_TABLE, sales)


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Rebuild and publish both curated tables, and return their reconciliation by job."""
    settings = settings or Settings()
    warehouse = Warehouse(spark, output_dir)
    refresh(RawTables(spark, data_dir), warehouse, settings)
    return reconcile_by_job(warehouse.read(FUNNEL_TABLE), warehouse.read(VALUE_TABLE))

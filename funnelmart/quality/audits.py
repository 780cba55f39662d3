"""Consistency checks for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, isnull

from funnelmart.functions.logic import all_of, all_not_null, true_condition_names
from funnelmart.operators.dedup import last_per_key
from funnelmart.operators.ordering import Ordering, apply_in_key_order
from funnelmart.plans.change_log import FIELD_KEY
from funnelmart.plans.lifecycle import build_dated_opportunities
from funnelmart.rules import COMPLETED_STAGE, FAILED_STAGES
from funnelmart.sources.raw import RawTables


def get_latest_stages(history: DataFrame) -> DataFrame:
    """Return each opportunity's latest history row with a non-null stage and timestamp."""
    valid_history = history.where(all_not_null("stagename", "createddate"))
    return last_per_key(valid_history, ["opportunityid"], ["createddate", "stagename"])


def lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per opportunity and inconsistency in its stage, dates or history."""
    raw = RawTables(spark, data_dir)
    stage = col("curr_stage")
    history_stage = col("history_stage")
    start_date = col("start_date")
    checks = {
        "lost_without_date": stage.isin(*FAILED_STAGES) & isnull("lost_date"),
        "completed_without_date": (stage == COMPLETED_STAGE) & isnull("complete_date"),
        "starts_before_creation": start_date < col("opportunity_created_date"),
        "ends_before_start": col("end_date") < start_date,
        "no_history": history_stage.isNull(),
        "stage_mismatch": history_stage.isNotNull() & ~history_stage.eqNullSafe(stage),
    }
    latest_stages = get_latest_stages(raw.opportunity_history).withColumnRenamed(
        "stagename", "history_stage"
    )
    anomaly = explode(true_condition_names(checks)).alias("anomaly")
    return (
        build_dated_opportunities(raw)
        .join(latest_stages, "opportunityid", "left")
        .select("opportunityid", anomaly, stage, history_stage)
    )


def change_log_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes whose old value differs from the field's previous new value.

    A mismatch suggests a missing change log entry.
    """
    change_cols = ["time_changed", "old_value", "new_value"]
    output_lag_cols = {"expected_value": "new_value", "previous_time": "time_changed"}
    lag_cols = {**output_lag_cols, "previous_old_value": "old_value"}

    def find_gaps(changes: DataFrame, ordering: Ordering) -> DataFrame:
        is_continuous = col("old_value").eqNullSafe(col("expected_value"))
        is_duplicate = all_of(
            col(source_col).eqNullSafe(col(lag_col))
            for lag_col, source_col in lag_cols.items()
        )
        return (
            ordering.neighbours(changes, lag_cols)
            .where(isnotnull("previous_time") & ~is_continuous & ~is_duplicate)
            .select(*FIELD_KEY, *change_cols, *output_lag_cols)
        )

    valid_changes = RawTables(spark, data_dir).job_changes.where(
        isnotnull("time_changed")
    )
    return apply_in_key_order(
        valid_changes.select(*FIELD_KEY, *change_cols),
        FIELD_KEY,
        change_cols,
        find_gaps,
    )

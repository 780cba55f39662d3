"""Milestone and conversion metrics for a generic user event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from funnelmart.functions.times import converted_within, whole_days
from funnelmart.operators.history import Milestone, compute_milestones
from funnelmart.sources.raw import RawTables

USER_MILESTONES = {
    "first_signup": Milestone(["signup"]),
    "first_purchase": Milestone(["purchase"], moved_into=True),
    "last_error": Milestone(["error"], last=True),
}


def user_event_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first signup, first purchase transition, last error and 14-day conversion per user."""
    events = RawTables(spark, data_dir).events.where(isnotnull("user_id"))
    return (
        compute_milestones(events, "user_id", "ts", "event_type", USER_MILESTONES)
        .withColumns({name: col(f"{name}.time") for name in USER_MILESTONES})
        .withColumn("days_to_purchase", whole_days("first_signup", "first_purchase"))
        .withColumn(
            "converted_14d", converted_within("first_signup", "first_purchase", 14)
        )
    )

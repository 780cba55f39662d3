"""Sales reports on volume, value, staff performance and losses."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_sub,
    desc,
    explode,
    grouping,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    to_date,
    try_divide,
    when,
)

from funnelmart.functions.logic import is_finite, sum_or_zero
from funnelmart.functions.text import normalize_name
from funnelmart.functions.times import quarter_start
from funnelmart.operators.dedup import min_row_per_key
from funnelmart.operators.history import as_of_join
from funnelmart.operators.joins import lookup
from funnelmart.plans.accounts import with_cohort
from funnelmart.plans.lifecycle import build_opportunity_facts, materialize_facts
from funnelmart.plans.opportunities import (
    DetailLevel,
    conform,
    build_labelled_opportunities,
    filter_reportable,
)
from funnelmart.plans.opportunity_value import (
    first_interviews,
    get_interview_times,
    with_interview_speed,
    with_engineering_leader,
)
from funnelmart.plans.scoring import (
    STAFF_ROLES,
    client_category,
    get_job_attributes,
    with_scores,
    with_staff_names,
)
from funnelmart.rules import (
    FAILED_STAGES,
    JOB_TABLE,
    LOST_STAGE,
    RATE_LIMIT_COLUMN,
    Settings,
)
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import materialize

# Cube dimensions, each mapped to the bit it sets in the ``rolled_up`` bitmask when rolled up.
CUBE_DIMENSIONS = {
    "creation_month": 8,
    "client_category": 4,
    "region_filled": 2,
    "client_type": 1,
}


def value_cube(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Build a cube of opportunities, starts and value by month, tier, location and client type.

    An opportunity with multiple locations counts under each one, but only once, at its maximum
    value, when location is rolled up. Location is therefore rolled up first, per opportunity.
    Pre-aggregating by account then reduces the input before it is expanded into the grouping sets
    of the other three dimensions.
    """
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    scored = with_cohort(
        with_scores(build_opportunity_facts(raw, settings), raw, settings)
    )
    other_dims = [name for name in CUBE_DIMENSIONS if name != "region_filled"]
    location_grain = ["location_rolled_up", "region_filled"]
    grain = [*location_grain, *other_dims, "accountid"]

    measures = {
        "opportunities": lit(1),
        "started": col("starts"),
        "total_value": col("value"),
        "started_value": when(col("starts") == 1, col("value")),
    }
    location = when(col("location_rolled_up") == 0, col("region_filled"))
    account_totals = (
        filter_reportable(scored, settings.house_name)
        .withColumn("location_rolled_up", explode(lit([0, 1])))
        .withColumn("region_filled", location)
        .groupBy(*grain, "opportunityid", "starts")
        .agg(F.max("value").alias("value"))
        .groupBy(*grain)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    )

    subsets = [
        subset
        for size in range(len(other_dims) + 1)
        for subset in combinations(other_dims, size)
    ]
    grouping_flags = {name: grouping(name) for name in other_dims}
    grouping_flags["region_filled"] = col("location_rolled_up")
    grouping_id = sum(
        grouping_flags[name].cast("long") * bit for name, bit in CUBE_DIMENSIONS.items()
    )
    cube = account_totals.groupingSets(
        [(*location_grain, *subset) for subset in subsets], *location_grain, *other_dims
    ).agg(
        grouping_id.alias("rolled_up"),
        count_distinct("accountid").alias("accounts"),
        *(sum_or_zero(name).alias(name) for name in measures),
    )
    measure_cols = (
        "opportunities",
        "started",
        "accounts",
        "total_value",
        "started_value",
    )
    return cube.select("rolled_up", *CUBE_DIMENSIONS, *measure_cols)


def staff_leaderboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Return the top staff by engagements started, per role and quarter. Ties share a rank."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    scored = with_scores(build_opportunity_facts(raw, settings), raw, settings)
    started = filter_reportable(scored, settings.house_name).where(
        isnotnull("start_date")
    )
    engagements = with_engineering_leader(
        with_staff_names(started, raw.staff_users), raw.staff_users
    )
    group_cols = ["staff_role", "start_quarter"]
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc("starts")))
    return (
        engagements.withColumn("start_quarter", quarter_start("start_date"))
        .groupBy("opportunityid", "start_quarter", "is_fire", *STAFF_ROLES)
        .agg(F.max("value").alias("value"))
        .unpivot(
            ["start_quarter", "is_fire", "value"],
            [*STAFF_ROLES],
            "staff_role",
            "staff_name",
        )
        .where(isnotnull("staff_name"))
        .groupBy(*group_cols, "staff_name")
        .agg(
            F.count("*").alias("starts"),
            F.sum("is_fire").alias("fires"),
            sum_or_zero("value").alias("total_value"),
        )
        .withColumn("place", rank)
        .where(col("place") <= top_n)
        .select(
            *group_cols,
            "staff_name",
            col("place").cast("long"),
            "starts",
            "fires",
            "total_value",
        )
    )


def top_loss_reasons(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the most common loss or abort reasons per account tier and stage at time of loss."""
    stage = col("curr_stage")
    reason = when(stage == LOST_STAGE, col("lost_reason")).otherwise(
        col("aborted_reason")
    )
    group_cols = ["account_tier", "lost_stage"]
    counts = (
        build_labelled_opportunities(RawTables(spark, data_dir), DetailLevel.REASONS)
        .where(stage.isin(*FAILED_STAGES))
        .groupBy(
            *group_cols,
            coalesce(normalize_name(reason), lit("not given")).alias("reason"),
        )
        .agg(F.count("*").alias("losses"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("losses").alias("all_losses"))
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("losses"), "reason")
    )
    top_reasons = counts.withColumn("place", rank).where(col("place") <= top_n)
    return lookup(top_reasons, totals, group_cols, nulls_match=True).select(
        *group_cols,
        col("place").cast("long"),
        "reason",
        "losses",
        try_divide("losses", "all_losses").alias("share"),
    )


def rolling_conversion_rates(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compute 7-day interview and 14-day chosen rates per tier over a rolling 28-day window."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    opportunities = filter_reportable(
        materialize_facts(raw, settings), settings.house_name
    )
    interviews = first_interviews(get_interview_times(raw, opportunities, settings))
    jobs = get_job_attributes(raw.jobs).join(interviews, "job_id", "full")
    daily = (
        with_interview_speed(lookup(opportunities, jobs, ["job_id"]))
        .where(isnotnull("opportunity_created_date"))
        .groupBy(
            client_category().alias("client_category"),
            to_date("opportunity_created_date").alias("day"),
        )
        .agg(
            F.count("*").alias("created"),
            F.sum("d07_ir").alias("interviewed"),
            F.sum("d14_resource_chosen").alias("chosen"),
        )
    )

    # The grain is now one row per tier and day. Explode each row to fill the date gap after it.
    tier_window = Window.partitionBy("client_category")
    gap_end = coalesce(date_sub(lead("day").over(tier_window.orderBy("day")), 1), "day")
    date_spine = daily.withColumn("until", gap_end).withColumn(
        "report_date", explode(sequence("day", "until"))
    )
    daily_counts = {
        name: when(col("report_date") == col("day"), col(name)).otherwise(0)
        for name in ("created", "interviewed", "chosen")
    }
    window_28d = tier_window.orderBy("report_date").rowsBetween(-27, Window.currentRow)
    rolling_sums = {
        name: F.sum(count).over(window_28d) for name, count in daily_counts.items()
    }
    return date_spine.select(
        "client_category",
        "report_date",
        daily_counts["created"].alias("created"),
        rolling_sums["created"].alias("created_28d"),
        try_divide(rolling_sums["interviewed"], rolling_sums["created"]).alias(
            "d07_rate"
        ),
        try_divide(rolling_sums["chosen"], rolling_sums["created"]).alias("d14_rate"),
    )


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities whose bill rate exceeds the job's rate limit as of their creation.

    The limit comes from the latest change logged by that time, falling back to the old value of
    the job's first change. Jobs with no logged changes use their current limit.
    """
    raw = RawTables(spark, data_dir)
    changes = raw.job_changes.where(
        (col("changed_table") == JOB_TABLE)
        & (col("changed_column") == RATE_LIMIT_COLUMN)
        & isnotnull("time_changed")
    ).withColumns({"job_id": col("table_id"), "time": col("time_changed")})
    first_changes = min_row_per_key(
        changes.select("job_id", "time", "old_value"), ["job_id"]
    )
    old_limit = when(isnotnull("time"), col("old_value").try_cast("double"))
    jobs = (
        get_job_attributes(raw.jobs)
        .join(first_changes, "job_id", "left")
        .select(
            "job_id",
            old_limit.otherwise(col("max_acceptable_rate")).alias("original_limit"),
        )
    )

    opportunities = conform(raw.opportunities).withColumnRenamed(
        "opportunity_created_date", "time"
    )
    opportunities = materialize(
        opportunities.select("opportunityid", "job_id", "time", "bill_rate").dropna()
    )
    limit_history = changes.select("job_id", "time", "new_value")
    joined = as_of_join(opportunities, limit_history, ["job_id"], "time", "change")
    new_limit = when(isnotnull("change"), col("change.new_value").try_cast("double"))
    return (
        lookup(joined, jobs, ["job_id"], "inner")
        .withColumn("rate_limit", new_limit.otherwise(col("original_limit")))
        .where(is_finite("bill_rate") & (col("bill_rate") > col("rate_limit")))
        .select("opportunityid", "job_id", "bill_rate", "rate_limit")
    )

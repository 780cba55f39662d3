"""Reports on stage transitions, win probabilities and forecasts for open opportunities."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lag,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from funnelmart.functions.logic import all_not_null, sum_or_zero
from funnelmart.functions.times import (
    DAY,
    elapsed,
    last_day_before,
    month_from_number,
    month_number,
    month_number_of,
    month_start,
)
from funnelmart.operators.history import paths, visits
from funnelmart.operators.markov import compute_win_probabilities
from funnelmart.operators.quantiles import (
    percentile_rank,
    upper_middle_rank,
    get_values_at_ranks,
)
from funnelmart.plans.lifecycle import STAGE_HISTORY, materialize_facts
from funnelmart.plans.opportunities import (
    build_labelled_opportunities,
    filter_reportable,
)
from funnelmart.plans.scoring import with_scores
from funnelmart.rules import CLOSED_STAGES, FAILED_STAGES, WON_STAGES, Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import materialize


def compute_stage_probabilities(
    history: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Estimate the win probability per tier and stage from observed transitions."""
    transition_counts = (
        visits(history, *STAGE_HISTORY)
        .groupBy("opportunityid", col("stagename").alias("state"), "next_state")
        .count()
        .join(opportunities.select("opportunityid", "account_tier"), "opportunityid")
        .groupBy("account_tier", "state", "next_state")
        .agg(F.sum("count").alias("count"))
    )
    probabilities = compute_win_probabilities(
        transition_counts, WON_STAGES, FAILED_STAGES
    )
    return probabilities.toDF("account_tier", "stage", "moves", "win_probability")


def stage_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stage transition matrix, with mean and exact median dwell time per transition."""
    dwell_times = materialize(
        visits(RawTables(spark, data_dir).opportunity_history, *STAGE_HISTORY).select(
            col("stagename").alias("stage"),
            col("next_state").alias("next_stage"),
            elapsed("entered_at", "left_at", DAY).alias("days"),
        )
    )
    group_cols = ["stage", "next_stage"]
    transitions = dwell_times.groupBy(*group_cols).agg(
        count("*").alias("visits"), avg("days").alias("mean_days")
    )
    totals = dwell_times.groupBy("stage").agg(count("*").alias("all_visits"))
    median_ranks = {"lower": percentile_rank(50), "upper": upper_middle_rank}
    return (
        transitions.join(totals, "stage")
        .join(
            get_values_at_ranks(dwell_times, group_cols, "days", median_ranks),
            group_cols,
            "left",
        )
        .select(
            *group_cols,
            "visits",
            try_divide("visits", "all_visits").alias("share"),
            "mean_days",
            ((col("lower") + col("upper")) / 2).alias("median_days"),
        )
    )


def stage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stage path with its frequency and mean duration."""
    path_stats = materialize(
        paths(RawTables(spark, data_dir).opportunity_history, *STAGE_HISTORY)
        .groupBy(array_join("states", " > ").alias("stage_path"))
        .agg(
            count("*").alias("opportunities"),
            avg(elapsed("first_at", "last_at", DAY)).alias("mean_days"),
        )
    )
    share = try_divide("opportunities", path_stats.agg(F.sum("opportunities")).scalar())
    return path_stats.select(
        "stage_path", "opportunities", share.alias("share"), "mean_days"
    )


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of reaching a won stage before a failed one, per tier and stage."""
    raw = RawTables(spark, data_dir)
    return compute_stage_probabilities(
        raw.opportunity_history, build_labelled_opportunities(raw)
    )


def open_value_forecast(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Forecast starts and value from open opportunities, by tier and planned close month."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    opportunities = materialize_facts(raw, settings)
    open_totals = (
        filter_reportable(
            with_scores(opportunities, raw, settings), settings.house_name
        )
        .where(~col("curr_stage").isin(*CLOSED_STAGES))
        .groupBy(
            "opportunityid",
            "account_tier",
            col("curr_stage").alias("stage"),
            month_start("sales_close_date").alias("close_month"),
        )
        .agg(F.max("value").alias("value"))
        .groupBy("account_tier", "stage", "close_month")
        .agg(count("*").alias("deals"), sum_or_zero("value").alias("value"))
    )
    win_probability = coalesce("win_probability", lit(0.0))
    probabilities = compute_stage_probabilities(raw.opportunity_history, opportunities)
    return (
        open_totals.join(probabilities, ["account_tier", "stage"], "left")
        .groupBy("account_tier", "close_month")
        .agg(
            F.sum("deals").alias("open_opportunities"),
            F.sum("value").alias("open_value"),
            F.sum(win_probability * col("deals")).alias("expected_starts"),
            F.sum(win_probability * col("value")).alias("expected_value"),
        )
    )


def _first_cutoff_after(time_col: str) -> Column:
    """Return the index of the first calendar quarter that starts after the timestamp."""
    return floor(month_number(time_col) / 3).cast("int") + 1


def _explode_cutoffs(df: DataFrame, last_cutoff: Column) -> DataFrame:
    """Explode each row into one row per cutoff, from its ``cutoff`` through ``last_cutoff``."""
    in_range = df.where(col("cutoff") <= last_cutoff)
    return in_range.withColumn("cutoff", explode(sequence("cutoff", last_cutoff)))


def _compute_historical_probabilities(
    history: DataFrame, tiers: DataFrame, last_cutoff: int
) -> DataFrame:
    """Estimate win probabilities like ``compute_stage_probabilities``, but as of each cutoff.

    Transitions are counted once, then accumulated across later cutoffs.
    """
    transition_cols = ["cutoff", "state", "next_state"]
    quarterly_counts = (
        visits(history, *STAGE_HISTORY)
        .withColumns(
            {"cutoff": _first_cutoff_after("left_at"), "state": col("stagename")}
        )
        .groupBy("opportunityid", *transition_cols)
        .count()
        .join(tiers, "opportunityid")
        .groupBy("account_tier", *transition_cols)
        .agg(F.sum("count").alias("count"))
    )
    cumulative = _explode_cutoffs(quarterly_counts, lit(last_cutoff)).groupBy(
        "account_tier", *transition_cols
    )
    return compute_win_probabilities(
        cumulative.agg(F.sum("count").alias("count")), WON_STAGES, FAILED_STAGES
    )


def _get_open_states_at_cutoffs(history: DataFrame, last_cutoff: int) -> DataFrame:
    """Return each open opportunity's ``state`` and subsequent ``outcome`` at every cutoff.

    History is first aggregated to one row per opportunity and quarter to keep the window small.
    """
    event = struct("createddate", "stagename")
    is_closed = col("stagename").isin(*CLOSED_STAGES)
    newest_first = Window.partitionBy("opportunityid").orderBy(desc("cutoff"))
    future_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    quarterly_states = (
        history.where(all_not_null("createddate", "stagename"))
        .groupBy("opportunityid", _first_cutoff_after("createddate").alias("cutoff"))
        .agg(
            F.max(event)["stagename"].alias("state"),
            F.min(when(is_closed, event)).alias("decision"),
        )
        .withColumn("outcome", F.min("decision").over(future_window)["stagename"])
        .withColumn(
            "until", least(lag("cutoff").over(newest_first) - 1, lit(last_cutoff))
        )
    )
    return _explode_cutoffs(
        quarterly_states.where(~col("state").isin(*CLOSED_STAGES)), col("until")
    )


def backtest_start_forecast(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compare predicted and actual win rates for opportunities open at each past quarter start."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    last_cutoff = month_number_of(last_day_before(settings.as_of)) // 3
    columns = ("opportunityid", "account_tier", "account", "opportunity_name")
    opportunities = materialize(build_labelled_opportunities(raw).select(*columns))
    group_cols = ["cutoff", "account_tier", "state"]
    return (
        _get_open_states_at_cutoffs(raw.opportunity_history, last_cutoff)
        .join(filter_reportable(opportunities, settings.house_name), "opportunityid")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("open_opportunities"),
            count("outcome").alias("decided"),
            count_if(col("outcome").isin(*WON_STAGES)).alias("won"),
        )
        .join(
            _compute_historical_probabilities(
                raw.opportunity_history, opportunities, last_cutoff
            ),
            group_cols,
            "left",
        )
        .select(
            month_from_number(col("cutoff") * 3).alias("cutoff"),
            "account_tier",
            col("state").alias("stage"),
            "open_opportunities",
            "decided",
            "won",
            coalesce("chance", lit(0.0)).alias("predicted_rate"),
            try_divide("won", "decided").alias("actual_rate"),
        )
    )

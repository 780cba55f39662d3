"""Refit the value grid and maturity thresholds from realised opportunity margins.

An opportunity's realised value is the margin of its engagement in the year after its creation, or
0 if it never started. Only opportunities with a full year of history are included. Margins are
rescaled to the grid's total, so a refit redistributes value between cells without inflating it.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from funnelmart.functions.logic import holds, sum_or_zero
from funnelmart.functions.times import last_day_before
from funnelmart.operators.dedup import first_per_key
from funnelmart.operators.joins import union_by_name
from funnelmart.plans.accounts import is_established, maturity_threshold
from funnelmart.plans.lifecycle import materialize_facts
from funnelmart.plans.opportunities import filter_reportable
from funnelmart.plans.scoring import grid_value, with_score_inputs
from funnelmart.reports.engagements import is_priced, working_hours
from funnelmart.rules import GridCell, MaturityRule, Settings
from funnelmart.sources.raw import RawTables

HORIZON_DAYS = 365

# Weight of the current score, in opportunities, so that cells with little data barely change.
_PRIOR_WEIGHT = 20
# A new threshold must improve the explained sum of squares by this multiple of the variance
# (chi-squared test at the 1% significance level).
_CHI_SQUARE_CRITICAL_VALUE = 6.63

_CELL_KEY = ("region_filled", "account_tier")


def compute_realised_margins(raw: RawTables, settings: Settings) -> DataFrame:
    """Return the cell, ``active_engagements`` and ``margin`` of grid-scored opportunities."""
    facts = materialize_facts(raw, settings)
    horizon_end = date_add(to_date("opportunity_created_date"), HORIZON_DAYS)
    first_day = to_date(greatest("start_date", "opportunity_created_date"))
    hours = working_hours(first_day, least(to_date("end_date"), horizon_end))
    hourly_margin = when(is_priced(), col("bill_rate") - col("cost_rate"))
    # Impute the mean for unpriced engagements. Dropping them would leave only the failures among
    # unpriced opportunities.
    avg_hourly_margin = coalesce(facts.agg(avg(hourly_margin)).scalar(), lit(0.0))
    has_hours = isnotnull("start_date") & (hours > 0)
    margin = when(
        has_hours, hours * coalesce(hourly_margin, avg_hourly_margin)
    ).otherwise(0.0)
    return (
        filter_reportable(with_score_inputs(facts, raw), settings.house_name)
        .where(
            isnull("job_value") & (horizon_end <= lit(last_day_before(settings.as_of)))
        )
        .select(
            "opportunityid", *_CELL_KEY, "active_engagements", margin.alias("margin")
        )
        .distinct()
    )


def _aggregate_by_level(margins: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate margins into ``n``, ``total`` and ``squares`` per grid cell and engagement count.

    ``scale`` converts margin to grid points. Every cell also gets a null placeholder row, so cells
    without data are retained.
    """
    observed = margins.groupBy(*_CELL_KEY, "active_engagements").agg(
        count("*").alias("n"),
        F.sum("margin").alias("total"),
        F.sum(col("margin") ** 2).alias("squares"),
    )
    cells = array(*(struct(*map(lit, cell)) for cell in settings.value_grid))
    placeholders = margins.sparkSession.range(1).select(inline(cells).alias(*_CELL_KEY))

    score = grid_value(settings.value_grid, is_established(settings.maturity_rules))
    window = Window.partitionBy()
    total_score = F.sum(col("n") * score).over(window)
    total_margin = F.sum("total").over(window)
    grid_stats = union_by_name(observed, placeholders).where(score.isNotNull())
    return grid_stats.withColumn("scale", try_divide(total_score, total_margin))


def _aggregate_by_threshold(margins: DataFrame, settings: Settings) -> DataFrame:
    """Return each cell's overall totals and its totals at or above each candidate ``threshold``.

    The candidates are 0, the current threshold, and each observed level and that level plus one.
    Together they cover every possible split of the cell's data.
    """
    level = col("active_engagements")
    current = maturity_threshold(settings.maturity_rules)
    candidates = array_compact(array_distinct(array(lit(0), current, level, level + 1)))
    measures = ("n", "total", "squares")
    at_threshold = {
        name: when(level == col("threshold"), col(name)) for name in measures
    }
    cell_window = Window.partitionBy(*_CELL_KEY)
    desc_window = cell_window.orderBy(desc("threshold"))
    return (
        _aggregate_by_level(margins, settings)
        .withColumn("threshold", explode(candidates))
        .groupBy(*_CELL_KEY, "threshold", "scale")
        .agg(*(sum_or_zero(value).alias(name) for name, value in at_threshold.items()))
        .withColumns(
            {f"{name}_above": F.sum(name).over(desc_window) for name in ("n", "total")}
        )
        .withColumns({name: F.sum(name).over(cell_window) for name in measures})
        .withColumn("current_threshold", current)
    )


def fit_grid(margins: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per grid cell with its current and fitted thresholds and scores.

    The fitted threshold is the split that explains the most variance in margins. The fitted scores
    are the scaled mean margins on each side of the split, shrunk toward the current scores.
    """
    grid = settings.value_grid
    splits = _aggregate_by_threshold(margins, settings)
    n, total = col("n"), col("total")
    groups = {
        True: (col("n_above"), col("total_above")),
        False: (n - col("n_above"), total - col("total_above")),
    }
    explained = sum(
        subtotal**2 / greatest(size, lit(1)) for size, subtotal in groups.values()
    )
    variance = try_divide(col("squares") - try_divide(total**2, n), n - 1)
    is_current = holds(col("threshold") == col("current_threshold"))
    gain = explained + coalesce(
        when(is_current, _CHI_SQUARE_CRITICAL_VALUE * variance), lit(0.0)
    )

    def current_score(established: bool) -> Column:
        return grid_value(grid, lit(established))

    def fitted_score(established: bool) -> Column:
        size, subtotal = groups[established]
        scaled = when(col("scale") > 0, subtotal * col("scale"))
        smoothed = (scaled + _PRIOR_WEIGHT * current_score(established)) / (
            size + _PRIOR_WEIGHT
        )
        return coalesce(smoothed, current_score(established))

    return first_per_key(
        splits, _CELL_KEY, [gain.desc(), is_current.desc(), "threshold"]
    ).select(
        col("region_filled").alias("location"),
        "account_tier",
        n.alias("opportunities"),
        try_divide(total, n).alias("mean_margin"),
        "current_threshold",
        col("threshold").cast("long").alias("fitted_threshold"),
        current_score(True).alias("current_established"),
        fitted_score(True).alias("fitted_established"),
        current_score(False).alias("current_not_established"),
        fitted_score(False).alias("fitted_not_established"),
    )


def with_fitted_rules(settings: Settings, fitted_grid: DataFrame) -> Settings:
    """Copy ``settings`` with the fitted grid and thresholds, for scoring or impact analysis."""
    cells = fitted_grid.collect()
    fitted_rules = [
        MaturityRule(cell.fitted_threshold, (cell.account_tier,), (cell.location,))
        for cell in cells
    ]
    grid = {
        (cell.location, cell.account_tier): GridCell(
            cell.fitted_established, cell.fitted_not_established
        )
        for cell in cells
    }
    maturity_rules = (*fitted_rules, *settings.maturity_rules)
    return replace(settings, maturity_rules=maturity_rules, value_grid=grid)


def refit_value_grid(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Refit the grid and thresholds on realised margins, returning current and fitted values."""
    settings = settings or Settings()
    return fit_grid(
        compute_realised_margins(RawTables(spark, data_dir), settings), settings
    )

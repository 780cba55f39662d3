"""Predict engagement length from both completed and ongoing (right-censored) engagements."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    sequence,
    try_divide,
    when,
)

from funnelmart.functions.logic import holds, sum_or_zero
from funnelmart.functions.times import DAY, elapsed, timestamp_ntz_lit
from funnelmart.models.training import (
    TEST_FROM,
    log_feature,
    split_by_time,
    build_tabular_pipeline,
    train_and_score,
)
from funnelmart.plans.lifecycle import engagements
from funnelmart.plans.opportunities import with_account
from funnelmart.rules import Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.warehouse import Warehouse

# Clip predictions because the fit is unbounded for a group in which every engagement is censored.
_SHORTEST_DAYS, _LONGEST_DAYS = 0.01, 36_500.0
# Fallback prediction without training data. Labels are scaled by it, so the fit starts from it too.
_TYPICAL_DAYS = 180.0
_BINS_PER_LOG_UNIT = 256


def concordance(scored: DataFrame) -> DataFrame:
    """Approximate the concordance index (C-index) of the predicted lengths.

    A pair is comparable if its shorter engagement has ended, and concordant if that engagement was
    also predicted to be shorter. To avoid enumerating pairs, observed and predicted lengths are
    grouped into bins 0.4 percent wide. Cumulative sums over that grid count each cell's longer
    engagements by predicted bin.
    """
    observed_bin, predicted_bin = (
        floor(log(name) * _BINS_PER_LOG_UNIT)
        for name in ("observed_days", "predicted_days")
    )
    bin_counts = scored.groupBy(
        observed_bin.alias("observed"), predicted_bin.alias("predicted")
    ).agg(count("*").alias("rows"), count_if("ended").cast("double").alias("ended"))

    # Densify the grid: give each predicted bin a cell per observed bin, down to the global minimum.
    predicted_window = Window.partitionBy("predicted").orderBy(desc("observed"))
    min_observed_bin = bin_counts.agg(F.min("observed")).scalar()
    is_original_cell = col("band") == col("observed")
    grid = (
        bin_counts.withColumn("as_long", F.sum("rows").over(predicted_window))
        .withColumn("down_to", lead("observed").over(predicted_window) + 1)
        .withColumn("down_to", coalesce("down_to", min_observed_bin))
        .withColumn("band", explode(sequence("down_to", "observed")))
        .withColumns(
            {
                name: when(is_original_cell, col(name)).otherwise(0)
                for name in ("rows", "ended")
            }
        )
        .withColumn("longer", col("as_long") - col("rows"))
    )

    observed_window = Window.partitionBy("band")
    concordant_count = (
        F.sum("longer").over(observed_window.orderBy(desc("predicted")))
        - col("longer") / 2
    )
    pair_counts = grid.select(
        "rows",
        (col("ended") * concordant_count).alias("agreeing"),
        (col("ended") * F.sum("longer").over(observed_window)).alias("comparable"),
    )
    return pair_counts.agg(
        sum_or_zero("rows").alias("test_rows"),
        try_divide(F.sum("agreeing"), F.sum("comparable")).alias("approx_concordance"),
    )


def predict_engagement_length(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Predict each engagement's median length in days with a Weibull survival regression."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    as_of = timestamp_ntz_lit(settings.as_of)
    start = col("start_date")
    end = col("end_date")
    features = {
        **{name: col(name) for name in ("leadsource", "account_tier")},
        **log_feature("bill_rate"),
    }
    passthrough_columns = {
        "split": split_by_time(start, test_from),
        "ended": holds(end <= as_of),
        "observed_days": elapsed(start, least(end, as_of), DAY),
    }
    examples = (
        with_account(engagements(raw), raw.accounts)
        .where((start < as_of) & (end.isNull() | (end > start)))
        .withColumns({**passthrough_columns, **features})
        .select("opportunityid", *passthrough_columns, *features)
        .withColumn("length", col("observed_days") / _TYPICAL_DAYS)
        .withColumn("event", col("ended").cast("double"))
    )

    def score(model: PipelineModel | None, df: DataFrame) -> DataFrame:
        days = lit(_TYPICAL_DAYS)
        if model is not None:
            df = model.transform(df)
            median = days * vector_to_array(col("quantiles"))[0]
            days = greatest(least(median, lit(_LONGEST_DAYS)), lit(_SHORTEST_DAYS))
        return df.select(
            "opportunityid", *passthrough_columns, days.alias("predicted_days")
        )

    estimator = AFTSurvivalRegression(
        labelCol="length",
        censorCol="event",
        quantileProbabilities=[0.5],
        quantilesCol="quantiles",
    )
    pipeline = build_tabular_pipeline(features, estimator)
    warehouse = Warehouse(spark, output_dir)
    return train_and_score(
        warehouse, "engagement_length", examples, pipeline, score, concordance
    )

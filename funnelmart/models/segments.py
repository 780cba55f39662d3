"""Cluster accounts by behaviour to cross-check the manually assigned tiers."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, log1p

from funnelmart.models.training import load_model, save_model
from funnelmart.plans.lifecycle import build_dated_opportunities
from funnelmart.session import run_concurrently
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import discarding_intermediates, materialize
from funnelmart.sources.warehouse import Warehouse

MODEL_NAME = "account_segments"

# Maps each account metric to the opportunity column whose non-null values it counts.
BEHAVIOUR_COLUMNS = {
    "opportunities": "opportunityid",
    "trials": "trial_date",
    "starts": "start_date",
    "losses": "lost_date",
}

_SEEDS = (0, 1, 2)


def account_behaviour(raw: RawTables) -> DataFrame:
    """Count the opportunities, trials, starts and losses for each account."""
    counts = (count(column).alias(name) for name, column in BEHAVIOUR_COLUMNS.items())
    return (
        build_dated_opportunities(raw)
        .dropna(subset="accountid")
        .groupBy("accountid")
        .agg(*counts)
    )


def _with_log_counts(behaviour: DataFrame) -> DataFrame:
    return behaviour.withColumn(
        "log_counts", array_to_vector(array(*map(log1p, BEHAVIOUR_COLUMNS)))
    )


def fit_segments(behaviour: DataFrame, segments: int) -> PipelineModel:
    """Return a pipeline of the fitted scaler and the lowest-cost model from several k-means runs.

    Most accounts share a few count combinations, so distinct points are clustered, weighted by
    frequency.
    """
    scaler = StandardScaler(inputCol="log_counts", outputCol="features", withMean=True)
    scaler_model = scaler.fit(_with_log_counts(behaviour))
    points = scaler_model.transform(
        _with_log_counts(materialize(behaviour.groupBy(*BEHAVIOUR_COLUMNS).count()))
    )
    fit_functions = [
        KMeans(k=segments, weightCol="count", maxIter=100, seed=seed).fit
        for seed in _SEEDS
    ]
    models = run_concurrently(
        points.sparkSession, *(partial(fit, points) for fit in fit_functions)
    )
    return PipelineModel(
        [scaler_model, min(models, key=lambda model: model.summary.trainingCost)]
    )


def assign_segments(behaviour: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign each account the ``segment`` with the nearest centroid, including unseen accounts."""
    predictions = model.transform(_with_log_counts(behaviour))
    return predictions.select(
        *behaviour.columns, col("prediction").cast("long").alias("segment")
    )


@discarding_intermediates()
def segment_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 4
) -> DataFrame:
    """Publish and return each account's counts and segment, and save the fitted model."""
    warehouse = Warehouse(spark, output_dir)
    behaviour = materialize(account_behaviour(RawTables(spark, data_dir)))
    if behaviour.isEmpty():
        return warehouse.publish(
            MODEL_NAME, behaviour.withColumn("segment", lit(0).cast("long"))
        )
    save_model(warehouse, MODEL_NAME, fit_segments(behaviour, segments))
    assignments = assign_segments(behaviour, load_model(warehouse, MODEL_NAME))
    return warehouse.publish(MODEL_NAME, assignments)

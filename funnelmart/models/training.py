"""Shared utilities for supervised models: train/test split, features, persistence and metrics."""

from collections.abc import Callable, Mapping
from datetime import datetime
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log, try_divide, when

from funnelmart.functions.logic import ColumnOrName, as_column, is_finite
from funnelmart.functions.times import timestamp_ntz_lit
from funnelmart.sources.scratch import discarding_intermediates, materialize
from funnelmart.sources.warehouse import Warehouse

# Train/test cutoff: models train on earlier data and are tested on data at or after it.
TEST_FROM = datetime(2024, 1, 1)

_NUM_HASH_FEATURES = 1024
_SCORE_BINS = 10_000


def split_by_time(time_col: ColumnOrName, test_from: datetime) -> Column:
    """Label rows ``test`` at or after ``test_from``, and ``train`` for earlier or null times."""
    return when(as_column(time_col) >= timestamp_ntz_lit(test_from), "test").otherwise(
        "train"
    )


def log_feature(name: str) -> dict[str, Column]:
    """Return the log of a positive amount and an indicator for handling missing values."""
    is_valid = is_finite(name) & (col(name) > 0)
    return {f"log_{name}": when(is_valid, log(name)), f"has_{name}": is_valid}


def build_tabular_pipeline(
    features: Mapping[str, Column], estimator: Estimator
) -> Pipeline:
    """Build a pipeline that passes hashed features to ``estimator``.

    Feature hashing needs no fitting and handles nulls and unseen values.
    """
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return Pipeline(stages=[hasher, estimator])


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a model. It becomes the current version, along with its tables, at the next commit."""
    model_dir = f"{name}_model/{uuid4().hex}"
    model.save(f"{warehouse.root}/{model_dir}")
    warehouse.notes[f"{name}_model"] = model_dir


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the current version of the named model."""
    return PipelineModel.load(f"{warehouse.root}/{warehouse.notes[f'{name}_model']}")


@discarding_intermediates()
def train_and_score(
    warehouse: Warehouse,
    name: str,
    examples: DataFrame,
    pipeline: Pipeline,
    score: Callable[[PipelineModel | None, DataFrame], DataFrame],
    measure: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Fit on the training rows, save the model, and score all rows with the reloaded copy.

    Publishes ``<name>_predictions``, and the test metrics from ``measure`` as ``<name>_quality``.
    If the training set is empty, no model is fitted and ``score`` is called with None.
    """
    examples = materialize(examples)
    train_df = examples.where(col("split") == "train")
    model = None
    if not train_df.isEmpty():
        save_model(warehouse, name, pipeline.fit(train_df))
        model = load_model(warehouse, name)
    warehouse.replace(f"{name}_predictions", score(model, examples))
    predictions = warehouse.read(f"{name}_predictions")
    warehouse.publish(
        f"{name}_quality", measure(predictions.where(col("split") == "test"))
    )
    return predictions


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Return one row with the approximate ROC AUC and the mean ``score`` and ``label``.

    Scores are grouped into 10,000 bins, and scores in the same bin are treated as ties.
    """
    bins = scored.groupBy(floor(col("score") * _SCORE_BINS).alias("bin")).agg(
        F.sum("label").cast("double").alias("hits"),
        F.sum(1 - col("label")).cast("double").alias("misses"),
        F.sum("score").alias("scores"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("bin")) - col("misses") / 2
    positives = F.sum("hits")
    negatives = F.sum("misses")
    concordant_pairs = F.sum(col("hits") * col("beaten"))
    return bins.withColumn("beaten", negatives_below).agg(
        coalesce(positives + negatives, lit(0)).cast("long").alias("test_rows"),
        try_divide(concordant_pairs, positives * negatives).alias("approx_roc_auc"),
        try_divide(F.sum("scores"), positives + negatives).alias("mean_score"),
        try_divide(positives, positives + negatives).alias("mean_label"),
    )

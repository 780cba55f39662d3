"""Predict match-to-interview and opportunity-to-trial conversion."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, log, when

from funnelmart.functions.logic import flag, holds
from funnelmart.functions.times import timestamp_ntz_lit
from funnelmart.models.training import (
    TEST_FROM,
    log_feature,
    ranking_quality,
    split_by_time,
    build_tabular_pipeline,
    train_and_score,
)
from funnelmart.plans.change_log import get_interviewed_matches, exclude_deleted
from funnelmart.plans.opportunities import DetailLevel, build_labelled_opportunities
from funnelmart.plans.scoring import get_job_attributes
from funnelmart.rules import TRIAL_STAGES
from funnelmart.sources.raw import RawTables
from funnelmart.sources.warehouse import Warehouse

TRIAL_WINDOW = timedelta(days=90)
# Opportunities created at or after this cutoff have an incomplete observation window.
TRIAL_UNKNOWN_FROM = datetime(2024, 10, 1)


def _fit_and_score(
    warehouse: Warehouse,
    model_name: str,
    df: DataFrame,
    key: str,
    features: Mapping[str, Column],
) -> DataFrame:
    """Fit a logistic regression for ``label``, and return each row's probability as ``score``."""
    passthrough_columns = [key, "split", "label"]

    def score(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
        if model is None:
            return examples.select(*passthrough_columns, lit(0.5).alias("score"))
        probabilities = vector_to_array(col("probability"))
        return model.transform(examples).select(
            *passthrough_columns, (1 - probabilities[0]).alias("score")
        )

    estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
    examples = df.withColumns(dict(features)).select(*passthrough_columns, *features)
    pipeline = build_tabular_pipeline(features, estimator)
    return train_and_score(
        warehouse, model_name, examples, pipeline, score, ranking_quality
    )


def predict_interview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Predict each match's interview probability from its confidence, source and job tier."""
    raw = RawTables(spark, data_dir)
    matches = (
        exclude_deleted(raw.job_matches)
        .where(isnotnull("created_ts"))
        .join(get_interviewed_matches(raw.job_changes), "id", "left")
        .join(get_job_attributes(raw.jobs), "job_id", "left")
        .withColumnRenamed("id", "match_id")
        .withColumn("label", flag(isnotnull("interviewed")))
        .withColumn("split", split_by_time("created_ts", test_from))
    )
    confidence = col("confidence")
    is_scored = holds(confidence.between(0, 1))
    features = {
        "log_odds": when(is_scored, log(confidence + 0.001) - log(1.001 - confidence)),
        "is_scored": is_scored,
        "source": col("source"),
        "job_tier": col("job_tier"),
    }
    return _fit_and_score(
        Warehouse(spark, output_dir), "interview", matches, "match_id", features
    )


def predict_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = TEST_FROM,
    created_before: datetime = TRIAL_UNKNOWN_FROM,
) -> DataFrame:
    """Predict each opportunity's probability of a trial within 90 days, as of its creation."""
    raw = RawTables(spark, data_dir)
    created_at = col("opportunity_created_date")
    first_trials = (
        raw.opportunity_history.where(col("stagename").isin(*TRIAL_STAGES))
        .groupBy("opportunityid")
        .agg(F.min("createddate").alias("first_trial"))
    )
    opportunities = (
        build_labelled_opportunities(raw, DetailLevel.DATES)
        .where(created_at < timestamp_ntz_lit(created_before))
        .join(first_trials, "opportunityid", "left")
        .withColumn("label", flag(col("first_trial") <= created_at + lit(TRIAL_WINDOW)))
        .withColumn("split", split_by_time(created_at, test_from))
    )
    features = {
        **{
            name: col(name)
            for name in ("lead_source_text", "account_tier", "account_region")
        },
        **log_feature("bill_rate"),
    }
    return _fit_and_score(
        Warehouse(spark, output_dir), "trial", opportunities, "opportunityid", features
    )

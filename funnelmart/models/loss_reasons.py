"""Predict the selected loss reason from its free-text explanation."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnull, lit, lower, when

from funnelmart.functions.logic import flag
from funnelmart.models.training import TEST_FROM, split_by_time, train_and_score
from funnelmart.plans.opportunities import DetailLevel, conform
from funnelmart.sources.raw import RawTables
from funnelmart.sources.warehouse import Warehouse

# A token is a word or number, or one character of a script that is written without spaces.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_TOKEN_PATTERN = (
    rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+"
)
_NUM_HASH_FEATURES = 2**15


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_index"),
            RegexTokenizer(
                inputCol="text", outputCol="tokens", pattern=_TOKEN_PATTERN, gaps=False
            ),
            # Binary term frequencies keep long, repetitive texts from outweighing the rest.
            HashingTF(
                inputCol="tokens",
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
                binary=True,
            ),
            NaiveBayes(labelCol="label_index", smoothing=0.05),
        ]
    )


def _predict_reasons(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    # The label indexer is skipped when its input column is absent, so the model uses only the text.
    df = examples.withColumnRenamed("label", "given")
    predicted_reason = lit(None).cast("string")
    if model is not None:
        df = model.transform(df)
        predicted_reason = lit(list(model.stages[0].labelsArray[0]))[
            col("prediction").cast("int")
        ]
    return df.select(
        "opportunityid",
        "split",
        col("given").alias("label"),
        predicted_reason.alias("predicted_reason"),
    )


def _compute_accuracy(scored: DataFrame) -> DataFrame:
    is_correct = flag(col("predicted_reason") == col("label"))
    return scored.agg(count("*").alias("test_rows"), avg(is_correct).alias("accuracy"))


def classify_loss_reason(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Predict a loss reason for each opportunity that has an explanation.

    Uses a naive Bayes classifier over the full explanation text.
    """
    time_split = split_by_time("opportunity_created_date", test_from)
    examples = (
        conform(RawTables(spark, data_dir).opportunities, DetailLevel.REASONS)
        .where(col("lost_reason_elaboration") != "")
        .select(
            "opportunityid",
            when(isnull("lost_reason"), "unlabeled")
            .otherwise(time_split)
            .alias("split"),
            col("lost_reason").alias("label"),
            lower("lost_reason_elaboration").alias("text"),
        )
    )
    warehouse = Warehouse(spark, output_dir)
    return train_and_score(
        warehouse,
        "loss_reason",
        examples,
        _build_pipeline(),
        _predict_reasons,
        _compute_accuracy,
    )

"""Infer the job for opportunities whose pasted link is missing or broken.

Candidates are generated with several blocking keys: jobs that the opportunity's developer was
considered for, jobs that its client opened or worked on, and both combined. Each block contributes
the last job before the opportunity's creation and the first job after it, so an opportunity has at
most ten candidates, regardless of its client's or developer's volume. A logistic regression trained
on valid links learns how to weight each candidate source.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    when,
    xxhash64,
)

from funnelmart.functions.logic import all_not_null, flag
from funnelmart.functions.text import normalize_name
from funnelmart.functions.times import DAY, MICROSECOND, to_micros
from funnelmart.models.training import (
    TEST_FROM,
    split_by_time,
    build_tabular_pipeline,
    train_and_score,
)
from funnelmart.operators.dedup import first_per_key
from funnelmart.operators.joins import union_by_name
from funnelmart.operators.ordering import Ordering, apply_in_key_order
from funnelmart.plans.change_log import PAIR_KEY
from funnelmart.plans.opportunities import DetailLevel, build_labelled_opportunities
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import discarding_intermediates, materialize
from funnelmart.sources.warehouse import Warehouse

# Columns that an opportunity must share with a match or request, or with a job opening. A company's
# stem is the first word of its name, which is unaffected by a dropped or changed legal suffix.
_CANDIDACY_BLOCKING_KEYS = {
    "developer_at_client": ("developer_id", "stem"),
    "developer": ("developer_id",),
    "client": ("company",),
}
_OPENING_BLOCKING_KEYS = {"opening": ("company",), "opening_by_stem": ("stem",)}
_BLOCKING_KEYS = {**_CANDIDACY_BLOCKING_KEYS, **_OPENING_BLOCKING_KEYS}
# Negating timestamps lets the forward search reuse the backward search logic.
_DIRECTIONS = {"before": 1, "after": -1}
_CANDIDATE_SOURCES = [
    f"{block}_{direction}" for block in _BLOCKING_KEYS for direction in _DIRECTIONS
]


def _company_key_columns(column: str) -> dict[str, Column]:
    return {
        "company": normalize_name(column),
        "stem": substring_index(normalize_name(column), " ", 1),
    }


def _explode_blocking_keys(
    df: DataFrame, blocking_keys: dict[str, tuple[str, ...]], id_column: str
) -> DataFrame:
    """Explode each row into one row per non-null blocking key.

    The result has ``id_column``, ``time``, the key's hash (``trail``) and its index (``kind``).
    """
    key_structs = (
        struct(
            when(all_not_null(*key_columns), xxhash64(*key_columns)).alias("trail"),
            lit(list(_BLOCKING_KEYS).index(name)).alias("kind"),
        )
        for name, key_columns in blocking_keys.items()
    )
    time = to_micros("time").alias("time")
    return df.select(id_column, time, inline(array(*key_structs))).dropna()


def _find_nearest_jobs(timeline: DataFrame, ordering: Ordering) -> DataFrame:
    """Find the nearest job before and after each opportunity within each block.

    Ties are broken by the highest job ID. A job with the same timestamp as the opportunity counts
    in both directions.
    """
    time = col("time")
    is_job = isnotnull("job_id")
    for direction, sign in _DIRECTIONS.items():
        job_event = when(is_job, struct((sign * time).alias("time"), "job_id"))
        scan_order = ordering if sign > 0 else ordering.backward()
        timeline = scan_order.running(timeline, **{direction: (F.max, job_event)})

    def build_candidate(direction: str, sign: int) -> Column:
        is_same_time = col("before.time") == time
        nearest = col(direction)
        distance = when(is_same_time, 0).otherwise(sign * time - nearest["time"])
        return struct(
            lit([f"{block}_{direction}" for block in _BLOCKING_KEYS])[
                col("kind")
            ].alias("offer"),
            when(is_same_time, col("before"))
            .otherwise(nearest)["job_id"]
            .alias("suggested_job_id"),
            (distance / (DAY / MICROSECOND)).alias("days"),
        )

    candidates = array(
        *(build_candidate(direction, sign) for direction, sign in _DIRECTIONS.items())
    )
    return timeline.where(~is_job).select("opportunityid", inline(candidates)).dropna()


def find_candidate_jobs(opportunities: DataFrame, raw: RawTables) -> DataFrame:
    """Return candidate jobs per ``opportunityid``, with the distance in days for each source.

    The distance is null for sources that didn't generate the candidate.
    """
    jobs = raw.jobs.withColumnsRenamed({"id": "job_id", "created_date": "time"})
    jobs = jobs.withColumns(_company_key_columns("company"))
    candidacies = union_by_name(
        raw.job_matches.select(*PAIR_KEY, col("created_ts").alias("time")),
        raw.interview_requests.select(*PAIR_KEY, col("created_date").alias("time")),
    ).join(jobs.select("job_id", "company", "stem"), "job_id")
    opportunity_events = opportunities.withColumnsRenamed(
        {"dev_id": "developer_id", "opportunity_created_date": "time"}
    )
    timeline = union_by_name(
        _explode_blocking_keys(
            materialize(candidacies), _CANDIDACY_BLOCKING_KEYS, "job_id"
        ),
        _explode_blocking_keys(jobs, _OPENING_BLOCKING_KEYS, "job_id"),
        _explode_blocking_keys(
            opportunity_events.withColumns(_company_key_columns("account")),
            _BLOCKING_KEYS,
            "opportunityid",
        ),
    )
    days = col("days")
    return (
        # Jobs have a null opportunityid, so they sort before opportunities with the same timestamp.
        apply_in_key_order(
            timeline, ["trail", "kind"], ["time", "opportunityid"], _find_nearest_jobs
        )
        .groupBy("opportunityid", "suggested_job_id")
        .agg(
            *(
                F.min(when(col("offer") == source, days)).alias(source)
                for source in _CANDIDATE_SOURCES
            )
        )
    )


def _feature_columns() -> dict[str, Column]:
    """Build an indicator and day- and week-scale time-decay features for each candidate source."""
    decay_scales = {"made": None, "days": 2, "weeks": 21}
    return {
        f"{source}_{scale}": (
            exp(-col(source) / days) if days else flag(isnotnull(source))
        )
        for source in _CANDIDATE_SOURCES
        for scale, days in decay_scales.items()
    }


def _select_best_candidates(
    model: PipelineModel | None, candidates: DataFrame
) -> DataFrame:
    """Select the highest-scoring job for each test or unlinked opportunity.

    Without a model, all candidate sources are weighted equally.
    """
    to_score = candidates.where(col("split").isin("test", "unlinked"))
    score = sum(coalesce(name, lit(0.0)) for name in _feature_columns()) / len(
        _feature_columns()
    )
    if model is not None:
        to_score = model.transform(to_score)
        score = 1 - vector_to_array(col("probability"))[0]
    scored = to_score.select(
        "opportunityid",
        "split",
        "label",
        "suggested_job_id",
        when(isnotnull("suggested_job_id"), score).alias("score"),
    )
    return first_per_key(scored, ["opportunityid"], [desc("score"), "suggested_job_id"])


def _quality(suggestions: DataFrame) -> DataFrame:
    return suggestions.agg(
        count("*").alias("test_rows"),
        count("suggested_job_id").alias("suggested"),
        avg(flag(col("suggested_job_id") == col("label"))).alias("accuracy"),
    )


@discarding_intermediates()
def recover_job_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Predict the most likely job for opportunities without a valid link, and for the test split.

    ``label`` is the job ID from a valid link. The raw links are not modified.
    """
    raw = RawTables(spark, data_dir)
    features = _feature_columns()
    jobs = raw.jobs.select(col("id").alias("label"))
    time_split = split_by_time("opportunity_created_date", test_from)
    opportunities = materialize(
        build_labelled_opportunities(raw, DetailLevel.LINKS)
        .join(jobs, col("job_id") == col("label"), "left")
        .withColumn("split", when(isnull("label"), "unlinked").otherwise(time_split))
        .select(
            "opportunityid",
            "split",
            "label",
            "account",
            "dev_id",
            "opportunity_created_date",
        )
    )
    examples = (
        opportunities.join(
            find_candidate_jobs(opportunities.drop("split", "label"), raw),
            "opportunityid",
            "left",
        )
        .where(isnotnull("suggested_job_id") | (col("split") != "train"))
        .withColumns(
            {**features, "is_right": flag(col("suggested_job_id") == col("label"))}
        )
    )
    estimator = LogisticRegression(
        family="binomial", labelCol="is_right", regParam=0.001, tol=1e-4
    )
    warehouse = Warehouse(spark, output_dir)
    pipeline = build_tabular_pipeline(features, estimator)
    return train_and_score(
        warehouse, "job_link", examples, pipeline, _select_best_candidates, _quality
    )

"""Sales outcomes per job-developer pair, and their attribution to self-serve requests."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from funnelmart.functions.times import (
    MICROSECOND,
    timestamp_ntz_lit,
    to_micros,
    whole_days,
)
from funnelmart.operators.joins import band_join, padded, union_by_name
from funnelmart.operators.ordering import (
    HotKeys,
    Ordering,
    find_hot_keys,
    apply_in_key_order,
)
from funnelmart.plans.change_log import PAIR_KEY
from funnelmart.plans.lifecycle import build_opportunity_facts
from funnelmart.plans.matches import get_client_requests
from funnelmart.plans.opportunities import DetailLevel, filter_reportable
from funnelmart.rules import LOOKBACK_DAYS, Settings
from funnelmart.session import run_concurrently
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import materialize

OUTCOME_DATES = (
    "chosen_date",
    "signed_date",
    "trial_date",
    "start_date",
    "complete_date",
    "lost_date",
)
# Map each outcome metric (flags and engagement length) to its source opportunity column.
OUTCOME_METRICS = {
    "is_complete": "is_complete",
    "is_start": "starts",
    "is_trial": "trials",
    "is_rc": "resource_chosen",
    "is_lost": "is_lost",
    "is_fire": "is_fire",
    "is_trial_fail": "is_trial_fail",
    "engagement_days": "engagement_days",
}
OUTCOME_REASONS = ("lost_reason", "aborted_reason", "aborted_reason_elaboration")
# Outcome columns required for attribution and interview times.
HIRE_COLUMNS = (*PAIR_KEY, "account_lower", "chosen_date")
# Attribution window: the maximum time between a request and the hire it is attributed to.
_LOOKBACK = timedelta(days=LOOKBACK_DAYS + 1) - MICROSECOND


def roll_up_outcomes(opportunities: DataFrame) -> DataFrame:
    """Aggregate reportable opportunities or the stored sales table to one outcome per pair.

    Columns are aggregated independently, so a pair with several opportunities can be both complete
    and lost. Reason columns are included if present in ``opportunities``. ``running_since`` and
    ``longest_ended`` allow ``recompute_engagement_days`` to apply a different run time.
    """
    is_ongoing = isnotnull("start_date") & isnull(
        coalesce("complete_date", "lost_date")
    )
    reason_cols = [name for name in OUTCOME_REASONS if name in opportunities.columns]
    return (
        opportunities.withColumnRenamed("dev_id", "developer_id")
        .dropna(subset=PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(
            F.min(lower("account")).alias("account_lower"),
            *(F.min(name).alias(name) for name in OUTCOME_DATES),
            *(F.max(source).alias(name) for name, source in OUTCOME_METRICS.items()),
            *(F.max(name).alias(name) for name in reason_cols),
            F.min(when(is_ongoing, col("trial_date"))).alias("running_since"),
            F.max(when(~is_ongoing, col("engagement_days"))).alias("longest_ended"),
        )
    )


def recompute_engagement_days(outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Recompute each outcome's ``engagement_days`` as of the given run time."""
    days = greatest(
        "longest_ended", whole_days("running_since", timestamp_ntz_lit(as_of))
    )
    return outcomes.withColumn("engagement_days", days)


def build_reportable_outcomes(
    raw: RawTables, settings: Settings, detail: DetailLevel = DetailLevel.LINKS
) -> DataFrame:
    """Compute each pair's outcome from the reportable opportunities in the raw CRM tables."""
    opportunities = build_opportunity_facts(raw, settings, detail)
    return roll_up_outcomes(filter_reportable(opportunities, settings.house_name))


def attribute_requests(
    outcomes: DataFrame, requests: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each hire to its client's earlier requests for the same developer on other jobs.

    A request qualifies if it precedes ``chosen_date`` by at most ``LOOKBACK_DAYS`` whole days.
    Returns the hire's pair key and ``extra_cols``, with ``ssir_id``, ``ssir_date`` and
    ``origin_job_id``.
    """
    touchpoints = requests.select(
        col("company_lower").alias("account_lower"),
        "developer_id",
        col("job_id").alias("origin_job_id"),
        "ssir_id",
        "ssir_date",
    )
    candidates = band_join(
        earlier=touchpoints,
        later=outcomes.select(*HIRE_COLUMNS),
        keys=["account_lower", "developer_id"],
        earlier_time="ssir_date",
        later_time="chosen_date",
        span=_LOOKBACK,
    )
    return candidates.where(
        (col("ssir_date") < col("chosen_date"))
        & (col("origin_job_id") != col("job_id"))
    ).select(*PAIR_KEY, *extra_cols, "ssir_id", "ssir_date", "origin_job_id")


def with_first_attribution(
    outcomes: DataFrame, requests: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Return each outcome's pair key, ``chosen_date`` and earliest attributed request (``link``).

    This avoids generating every ``attribute_requests`` match. Requests are scanned in reverse time
    order per client and developer, tracking the earliest so far and the earliest on a different
    job from that one. At the start of a hire's lookback window, one of the two is its earliest
    candidate, regardless of the hire's job.
    """
    request = struct("ssir_date", "ssir_id", "job_id")
    request_events = requests.select(
        col("company_lower").alias("account_lower"),
        "developer_id",
        (-to_micros("ssir_date")).alias("back"),
        lit(False).alias("is_hire"),
        bitwise_not("ssir_id").alias("id_back"),
        request.alias("nearest"),
    )
    window_start = to_micros("chosen_date") - _LOOKBACK // MICROSECOND
    hire_events = outcomes.select(
        *HIRE_COLUMNS, (-window_start).alias("back"), lit(True).alias("is_hire")
    )

    def attribute_first_request(events: DataFrame, ordering: Ordering) -> DataFrame:
        nearest = col("nearest")
        previous = col("passed")
        events = ordering.running(events, nearest=(F.min, nearest))
        events = ordering.neighbours(events, {"passed": "nearest"})
        job_changed = nearest["job_id"] != previous["job_id"]
        events = ordering.running(events, other=(F.min, when(job_changed, previous)))
        candidate = when(nearest["job_id"] != col("job_id"), nearest).otherwise(
            col("other")
        )
        attribution = when(
            candidate["ssir_date"] < col("chosen_date"), candidate
        ).alias("link")
        return events.where("is_hire").select(*PAIR_KEY, "chosen_date", attribution)

    keys = ["account_lower", "developer_id"]
    timeline = union_by_name(request_events.dropna(subset=[*keys, "back"]), hire_events)
    return apply_in_key_order(
        timeline,
        keys,
        ["back", "is_hire", "id_back"],
        attribute_first_request,
        hot_keys,
    )


def get_earliest_attributed_requests(
    outcomes: DataFrame, requests: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the pair key, ``ssir_date`` and ``ssir_id`` of each hire's first attribution, if any."""
    attributions = with_first_attribution(
        outcomes.dropna(subset="chosen_date"), requests, hot_keys
    )
    return attributions.dropna(subset="link").select(
        *PAIR_KEY, "link.ssir_date", "link.ssir_id"
    )


def find_hot_developers(raw: RawTables, outcomes: DataFrame) -> HotKeys:
    """Find developers with too many requests and outcomes for one task, without using a join."""
    developers = (
        df.select("developer_id") for df in (raw.interview_requests, outcomes)
    )
    return find_hot_keys(union_by_name(*developers).dropna(), ["developer_id"])


def pair_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Aggregate reportable sales opportunities to one outcome per job-developer pair."""
    settings = settings or Settings()
    outcomes = build_reportable_outcomes(
        RawTables(spark, data_dir), settings, DetailLevel.REASONS
    )
    result = outcomes.drop("running_since", "longest_ended")
    return result.withColumnRenamed("developer_id", "dev_id")


def lookback_attribution(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return one row per outcome and attributed request, null-padding outcomes that have none."""
    settings = settings or Settings()
    raw = RawTables(spark, data_dir)
    outcomes, requests = run_concurrently(
        spark,
        lambda: materialize(
            build_reportable_outcomes(raw, settings).select(*HIRE_COLUMNS)
        ),
        lambda: get_client_requests(
            raw.interview_requests, raw.jobs, settings.house_name
        ),
    )
    attributions = materialize(attribute_requests(outcomes, requests, "chosen_date"))
    return padded(attributions, outcomes.select(*PAIR_KEY, "chosen_date")).select(
        "job_id",
        col("developer_id").alias("dev_id"),
        "chosen_date",
        "ssir_id",
        "ssir_date",
    )

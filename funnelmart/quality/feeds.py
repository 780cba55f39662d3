"""Monitor daily raw feed volumes so that outages aren't mistaken for funnel declines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_add,
    datediff,
    explode,
    get,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    to_date,
    weekday,
    when,
)

from funnelmart.functions.logic import case_when
from funnelmart.functions.times import to_naive_utc
from funnelmart.operators.joins import union_by_name
from funnelmart.rules import Settings
from funnelmart.sources.raw import RawTables
from funnelmart.sources.warehouse import Warehouse

REPORT_TABLE = "feed_volumes"

# Timestamp column for each table. The change log is split into one feed per logged table.
FEED_TIME_COLUMNS = {
    "job_changes": "time_changed",
    "job_matches": "created_ts",
    "jobs": "created_date",
    "interactive_packets": "created_date",
    "interview_requests": "created_date",
    "opportunities": "createddate",
    "opportunity_history": "createddate",
}
# Lookback for the same-weekday baseline. Must be odd so that the median is the middle value.
BASELINE_WEEKS = 7
# Below this baseline, random variation alone would trigger alerts.
MIN_BASELINE_ROWS = 10
ALERT_FACTOR = 2


def compute_daily_volumes(raw: RawTables, today: date) -> DataFrame:
    """Return ``row_count`` per ``feed`` and ``day`` before ``today``, omitting empty days."""

    def select_feed_dates(table: str, time_col: str) -> DataFrame:
        name_parts = [
            lit(table),
            *(["changed_table"] if table == "job_changes" else []),
        ]
        return (
            raw[table]
            .select(concat_ws(".", *name_parts), to_date(time_col))
            .toDF("feed", "day")
        )

    raw.open(*FEED_TIME_COLUMNS)
    feed_dates = union_by_name(
        *(select_feed_dates(*feed) for feed in FEED_TIME_COLUMNS.items())
    ).where(col("day") < today)
    return feed_dates.groupBy("feed", "day").agg(count("*").alias("row_count"))


def build_volume_report(volumes: DataFrame, today: date) -> DataFrame:
    """Compare daily volumes with a same-weekday baseline, from each feed's first day to yesterday.

    The baseline is a rolling median, so it is robust to holidays and earlier outages.
    """
    next_day = lead("day").over(Window.partitionBy("feed").orderBy("day"))
    silent_days = col("silent_days")
    row_count = col("row_count")
    baseline = col("usual_count")
    filled_volumes = (
        volumes.withColumn("gap", datediff(coalesce(next_day, lit(today)), "day"))
        .withColumn("silent_days", explode(sequence(lit(0), col("gap") - 1)))
        .select(
            "feed",
            date_add("day", silent_days).alias("report_date"),
            when(silent_days == 0, row_count).otherwise(0).alias("row_count"),
            silent_days.cast("long"),
        )
    )
    weekday_window = Window.partitionBy("feed", weekday("report_date")).orderBy(
        "report_date"
    )
    prior_counts = sort_array(
        collect_list(row_count).over(weekday_window.rowsBetween(-BASELINE_WEEKS, -1))
    )
    median = when(
        size(prior_counts) == BASELINE_WEEKS, get(prior_counts, BASELINE_WEEKS // 2)
    )
    alert_type = case_when(
        [
            (row_count == 0, "silent"),
            (row_count * ALERT_FACTOR < baseline, "low"),
            (row_count > baseline * ALERT_FACTOR, "high"),
        ]
    )
    alert = when(baseline >= MIN_BASELINE_ROWS, coalesce(alert_type, lit("ok")))
    return filled_volumes.withColumn("usual_count", median).withColumn("alert", alert)


def monitor_raw_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish and return daily row counts per raw feed, with alerts for outages, drops and spikes.

    Deleted and duplicate rows are counted because they were also delivered. The run date is
    excluded because its data is incomplete.
    """
    today = to_naive_utc((settings or Settings()).as_of).date()
    report = build_volume_report(
        compute_daily_volumes(RawTables(spark, data_dir), today), today
    )
    return Warehouse(spark, output_dir).publish(REPORT_TABLE, report)

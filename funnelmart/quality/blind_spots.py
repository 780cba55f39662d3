"""Detect raw records that the curated table rules miss or parse incorrectly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from funnelmart.functions.logic import all_not_null
from funnelmart.functions.text import extract_path_id
from funnelmart.operators.dedup import min_structs_per_key, packed
from funnelmart.operators.joins import lookup, union_by_name
from funnelmart.plans.change_log import (
    PAIR_KEY,
    get_interview_changes,
    is_initial_transition,
    is_rejection,
    exclude_deleted,
)
from funnelmart.plans.opportunities import (
    DetailLevel,
    conform,
    build_labelled_opportunities,
    filter_reportable,
)
from funnelmart.plans.packets import get_first_packet_candidates
from funnelmart.rules import LEGACY_PACKET_TABLE, MATCH_TABLE, Settings
from funnelmart.sources.raw import RawTables


def hidden_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected pairs the funnel misses by only tracking changes from an initial status."""
    raw = RawTables(spark, data_dir)
    return (
        get_interview_changes(
            raw.job_changes.where(is_rejection()).distinct(), raw.job_matches
        )
        .where(all_not_null(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("rejections"),
            F.min("time_changed").alias("first_reject_date"),
            bool_or(col("reject_type") == "hard").alias("any_hard"),
            bool_or(is_initial_transition()).alias("is_watched"),
        )
        .where(~col("is_watched"))
        .drop("is_watched")
    )


def _filter_to_funnel_pairs(
    df: DataFrame, raw: RawTables, settings: Settings | None
) -> DataFrame:
    """Keep pairs with a match or an outcome, since the funnel only joins packets to those."""
    house_name = (settings or Settings()).house_name
    opportunities = filter_reportable(
        build_labelled_opportunities(raw, DetailLevel.LINKS), house_name
    )
    pairs = union_by_name(
        exclude_deleted(raw.job_matches).select(*PAIR_KEY),
        opportunities.select("job_id", "dev_id").toDF(*PAIR_KEY),
    )
    return df.join(pairs.distinct(), list(PAIR_KEY), "left_semi")


def hidden_packet_sends(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return pairs with no packet in the funnel because the send is logged under an ignored table.

    Legacy packet log rows are remapped to the match table and run through the same funnel rules.
    """
    raw = RawTables(spark, data_dir)
    legacy_changes = raw.job_changes.where(col("changed_table") == LEGACY_PACKET_TABLE)
    remapped_raw = raw.replace(
        job_changes=legacy_changes.withColumn("changed_table", lit(MATCH_TABLE)),
        interactive_packets=raw.interactive_packets.where(lit(False)),
    )
    first_packets = min_structs_per_key(
        PAIR_KEY,
        packed(get_first_packet_candidates(raw), PAIR_KEY, "seen"),
        packed(get_first_packet_candidates(remapped_raw), PAIR_KEY, "hidden"),
    )
    missed_sends = _filter_to_funnel_pairs(
        first_packets.where(isnull("seen")), raw, settings
    )
    return missed_sends.select(*PAIR_KEY, "hidden.packet_id", "hidden.packet_sent_time")


def hidden_approvals(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return pairs whose approval the funnel misses by only reading the first packet's feedback."""
    raw = RawTables(spark, data_dir)
    events = packed(get_first_packet_candidates(raw), PAIR_KEY, "event")
    approval = struct("event.thumbs_up_date", "event.packet_id")
    missed_approvals = (
        events.where(all_not_null(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(
            F.min("event").alias("first"),
            F.min(when(isnotnull("event.thumbs_up_date"), approval)).alias("approval"),
        )
        .where(isnull("first.thumbs_up_date") & isnotnull("approval"))
        .select(
            *PAIR_KEY,
            col("first.packet_id").alias("first_packet_id"),
            col("approval.packet_id").alias("approved_packet_id"),
            "approval.thumbs_up_date",
        )
    )
    return _filter_to_funnel_pairs(missed_approvals, raw, settings)


def misread_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities with IDs parsed from a URL's host, plus corrected IDs from its path.

    ``has_match`` is true if the corrected pair exists in the matching system, which confirms it.
    """
    raw = RawTables(spark, data_dir)
    match_pairs = (
        raw.job_matches.select(*PAIR_KEY).distinct().withColumn("matched", lit(True))
    )
    corrected = (
        conform(raw.opportunities)
        .select(
            "opportunityid",
            "job_id",
            "dev_id",
            extract_path_id("ms_job_link"),
            extract_path_id("ms_dev_link"),
        )
        .toDF("opportunityid", "read_job_id", "read_dev_id", *PAIR_KEY)
        .where(struct("read_job_id", "read_dev_id") != struct(*PAIR_KEY))
    )
    return lookup(corrected, match_pairs, PAIR_KEY).select(
        *corrected.columns, isnotnull("matched").alias("has_match")
    )

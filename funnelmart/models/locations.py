"""Impute missing or invalid opportunity locations, which the value grid needs for scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    isnull,
    lit,
    substring_index,
    trim,
    when,
)

from funnelmart.functions.logic import case_when, flag, holds, recode, sum_or_zero
from funnelmart.operators.joins import lookup, union_by_name
from funnelmart.plans.opportunities import build_labelled_opportunities
from funnelmart.rules import REGION_LABELS
from funnelmart.sources.raw import RawTables
from funnelmart.sources.scratch import materialize

LOCATIONS = tuple(REGION_LABELS.values())

# Each of an account's opportunities with a valid location gets one vote. The account's own region
# outweighs a single vote, and the global location distribution only breaks ties.
_REGION_PRIOR_WEIGHT = 1.5
_GLOBAL_PRIOR_WEIGHT = 0.25


def _one_hot_encode_location(column: Column) -> list[Column]:
    return [flag(column == location) for location in LOCATIONS]


def infer_locations(opportunities: DataFrame, geo: DataFrame) -> DataFrame:
    """Infer a ``location`` for geography rows without a valid one and opportunities without a row.

    The original labels are returned as ``recorded`` and ``location_ori``. ``evidence`` names the
    source used, in order of precedence: a label with only an incorrect numeric prefix, the first
    recorded location, another row of the opportunity, or a weighted vote within the account.
    ``confidence`` is the winning location's share of the votes, or 1 if no vote was needed.
    """
    location = col("location")
    first_recorded = col("location_ori")
    is_valid = location.isin(*LOCATIONS)
    known_locations = (
        geo.where(is_valid).groupBy("opportunityid").agg(F.min(location).alias("known"))
    )
    opportunity_locations = materialize(
        opportunities.select("opportunityid", "accountid", "account_region").join(
            known_locations, "opportunityid", "left"
        )
    )
    invalid_geo = geo.where(~holds(is_valid)).distinct().withColumn("is_gap", lit(True))
    to_impute = opportunity_locations.join(invalid_geo, "opportunityid", "left").where(
        col("is_gap") | isnull("known")
    )

    location_counts = array(*map(sum_or_zero, _one_hot_encode_location(col("known"))))
    global_counts = [
        count + 1 for count in opportunity_locations.agg(location_counts).first()[0]
    ]
    account_counts = opportunity_locations.groupBy("accountid").agg(
        location_counts.alias("siblings")
    )
    votes = [
        coalesce(col("siblings")[i], lit(0))
        + _REGION_PRIOR_WEIGHT * is_region
        + _GLOBAL_PRIOR_WEIGHT * global_counts[i] / sum(global_counts)
        for i, is_region in enumerate(_one_hot_encode_location(col("account_region")))
    ]
    max_votes = array_max("votes")
    total_votes = aggregate("votes", lit(0.0), lambda acc, x: acc + x)
    top_location = lit(list(LOCATIONS))[
        array_position("votes", max_votes).cast("int") - 1
    ]

    labels_by_name = {label.partition(".")[2]: label for label in LOCATIONS}
    location_rules = {
        "mistyped_label": recode(
            trim(substring_index(location, ".", -1)), labels_by_name
        ),
        "first_recorded": when(first_recorded.isin(*LOCATIONS), first_recorded),
        "other_row": col("known"),
    }
    evidence = case_when(
        [
            *((value.isNotNull(), name) for name, value in location_rules.items()),
            (array_max("siblings") > 0, "account_opportunities"),
            (col("account_region").isin(*LOCATIONS), "account_region"),
        ],
        default="most_common",
    )
    rule_based_location = coalesce(*location_rules.values())
    with_votes = lookup(to_impute, account_counts, ["accountid"]).withColumn(
        "votes", array(*votes)
    )
    return with_votes.select(
        "opportunityid",
        "accountid",
        location.alias("recorded"),
        first_recorded,
        coalesce(rule_based_location, top_location).alias("location"),
        evidence.alias("evidence"),
        when(rule_based_location.isNotNull(), 1.0)
        .otherwise(max_votes / total_votes)
        .alias("confidence"),
    )


def fill_missing_geo(geo: DataFrame, inferred: DataFrame) -> DataFrame:
    """Return the geography table with imputed locations, to replace the raw table in scoring."""
    imputed = inferred.select("opportunityid", "recorded", "location_ori", "location")
    imputed = imputed.toDF(*geo.columns, "inferred")
    missing = imputed.join(
        geo.select("opportunityid").distinct(), "opportunityid", "left_anti"
    )
    filled = union_by_name(lookup(geo, imputed, geo.columns, nulls_match=True), missing)
    return filled.withColumn("location", coalesce("inferred", "location")).select(
        *geo.columns
    )


def fill_opportunity_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a location for each non-deleted opportunity whose geography is missing or invalid."""
    raw = RawTables(spark, data_dir)
    return infer_locations(build_labelled_opportunities(raw), raw.opportunity_geo)

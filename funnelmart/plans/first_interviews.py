"""The first interview per job, which is the only funnel data the sales table needs."""

from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, when

from funnelmart.operators.dedup import min_structs_per_key, packed
from funnelmart.operators.joins import union_by_name
from funnelmart.plans.change_log import PAIR_KEY, get_interview_events, exclude_deleted
from funnelmart.plans.matches import get_client_requests, get_request_events
from funnelmart.plans.outcomes import find_hot_developers, with_first_attribution
from funnelmart.plans.packets import get_first_packet_candidates
from funnelmart.plans.pair_funnel import MATCHING_INPUTS, interview_time
from funnelmart.sources.raw import RawTables


def first_interviews(pairs_df: DataFrame) -> DataFrame:
    """Return each job's earliest interview across all developers as ``job_first_interview``."""
    interviewed_df = pairs_df.where(isnotnull("si_date"))
    return interviewed_df.groupBy("job_id").agg(
        F.min("si_date").alias("job_first_interview")
    )


class InterviewSignals:
    """Interview signals from the matching system. CRM data is only needed when calling ``dated``.

    Most funnel pairs have only a match record, which provides no interview date. A match only
    determines whether a thumbs-up on the pair's first packet counts. Matches, like rejections, are
    therefore excluded from the per-pair aggregation, and a semi-join checks whether one exists.
    """

    def __init__(self, raw: RawTables, house_name: str):
        raw.open(*MATCHING_INPUTS)
        self._raw = raw
        self._requests = get_client_requests(
            raw.interview_requests, raw.jobs, house_name
        )
        sources = {
            "logged": get_interview_events(raw.job_changes, raw.job_matches),
            "request": get_request_events(self._requests),
            "packet": get_first_packet_candidates(raw)
            .drop("feedback_date")
            .dropna(subset=PAIR_KEY),
        }
        self._signs = union_by_name(
            *(packed(df, PAIR_KEY, name) for name, df in sources.items())
        )

    def dated(self, hires_df: DataFrame) -> DataFrame:
        """Return the pair key and ``si_date`` of every interview the full funnel would contain."""
        attributed_df = with_first_attribution(
            hires_df, self._requests, find_hot_developers(self._raw, hires_df)
        )
        pairs_df = min_structs_per_key(
            PAIR_KEY, self._signs, packed(attributed_df, PAIR_KEY, "hire")
        ).alias("pairs")
        join_conditions = (
            col(f"matches.{key}") == col(f"pairs.{key}").outer() for key in PAIR_KEY
        )
        is_matched = (
            exclude_deleted(self._raw.job_matches)
            .alias("matches")
            .where(and_(*join_conditions))
            .exists()
        )
        interview_date = interview_time(
            least("logged.interview_time", "request.ssir_date"),
            when(isnotnull("hire") | is_matched, col("packet.thumbs_up_date")),
            "hire.link.ssir_date",
            "hire.chosen_date",
        )
        return pairs_df.select(*PAIR_KEY, interview_date.alias("si_date"))

"""Streaming jobs whose keys share a few state buckets, restarted for each unordered batch."""

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from funnelmart import RawTables, Warehouse
from funnelmart.plain_sql import statement
from funnelmart.rules import CLOSED_STAGES
from funnelmart.streaming import changes, milestones, stages
from funnelmart.streaming.runner import read_table_stream
from tests.support import assert_equals_sql

NUM_BUCKETS = 3


@pytest.fixture
def streamed(spark, dirty_dir, tmp_path, output_dir):
    """Return a function that runs a job over a raw table in two batches and reads its output."""

    def run_job(job, source_table, target_table):
        source_df = RawTables(spark, dirty_dir)[source_table]
        input_dir = str(tmp_path / "arrivals")
        for batch_index in range(2):
            batch_df = source_df.where(
                pmod(xxhash64(*source_df.columns), lit(2)) == batch_index
            )
            batch_df.write.parquet(input_dir, mode="append")
            job(
                read_table_stream(spark, input_dir, source_table),
                output_dir,
                buckets=NUM_BUCKETS,
            ).awaitTermination()
        state_df = spark.read.load(f"{output_dir}/_stream", "statestore")
        assert state_df.count() == NUM_BUCKETS
        return Warehouse(spark, output_dir).read(target_table)

    return run_job


def test_bucketed_state_isolates_sessions_per_job(streamed, dirty_dir):
    sql = """
        WITH marked AS (
            SELECT *, time_changed > INTERVAL 24 HOUR
                + lag(time_changed) OVER (PARTITION BY job_id ORDER BY time_changed) AS opens
            FROM (SELECT DISTINCT * FROM job_changes)
            WHERE job_id IS NOT NULL AND time_changed IS NOT NULL
        ), numbered AS (
            SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_id ORDER BY time_changed) AS n
            FROM marked
        )
        SELECT job_id, min(time_changed) AS session_start, max(time_changed) AS session_end,
               count(*) AS changes,
               count(*) FILTER (changed_table = 'ms2_job_match') AS match_changes
        FROM numbered GROUP BY job_id, n"""
    sessions_df = streamed(
        changes.track_job_sessions, "job_changes", changes.SESSIONS_TABLE
    )
    assert assert_equals_sql(sessions_df, dirty_dir, sql) > NUM_BUCKETS


def test_bucketed_state_isolates_alerts_per_opportunity(streamed, dirty_dir):
    sql = f"""
        SELECT opportunityid, createddate AS stalled_since, stagename,
               lead(createddate) OVER (PARTITION BY opportunityid ORDER BY createddate, stagename)
                   AS resumed_at
        FROM opportunity_history WHERE stagename IS NOT NULL AND createddate IS NOT NULL
        QUALIFY stagename NOT IN {tuple(CLOSED_STAGES)}
            AND coalesce(resumed_at, TIMESTAMP '2025-01-01') > createddate + INTERVAL 720 HOUR"""
    alerts_df = streamed(
        stages.track_stalls, "opportunity_history", stages.ALERTS_TABLE
    )
    assert assert_equals_sql(alerts_df, dirty_dir, sql) > NUM_BUCKETS


def test_bucketed_state_isolates_milestones_per_opportunity(streamed, dirty_dir):
    job = milestones.track_stage_milestones
    target_table = milestones.MILESTONES_TABLE
    milestones_df = streamed(job, "opportunity_history", target_table)
    assert (
        assert_equals_sql(milestones_df, dirty_dir, statement("stage_milestones"))
        > NUM_BUCKETS
    )

"""Streaming jobs, run one batch at a time and restarted between batches."""

import time
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, to_json, when

from funnelmart import RawTables, Warehouse
from funnelmart.functions.times import from_micros
from funnelmart.operators.pruning import materialize_sorted
from funnelmart.plans.lifecycle import find_milestones
from funnelmart.streaming import changes, interviews, milestones, stages
from funnelmart.streaming.runner import read_table_stream
from tests.support import at, collect_sorted_rows, count_scanned_rows, write_table


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new input file and returns the table's stream."""
    file_ids = count()

    def write_batch(table, *rows):
        input_dir = tmp_path / "arrivals" / table
        write_table(input_dir / f"{next(file_ids)}.parquet", table, rows)
        return read_table_stream(spark, str(input_dir), table)

    return write_batch


@pytest.fixture
def run(spark, output_dir):
    """Return a function that runs a job on all available input and collects an output table."""

    def run_job(job, table, *inputs, **options):
        job(*inputs, output_dir, **options).awaitTermination()
        return collect_sorted_rows(Warehouse(spark, output_dir).read(table))

    return run_job


@pytest.fixture
def matches(spark, tables):
    snapshot = tables(job_matches=[{"id": 1, "job_id": 1, "developer_id": 9}])
    return RawTables(spark, snapshot).job_matches


@pytest.fixture(params=["before", "after"])
def stop_once(request, monkeypatch):
    """Make the next batch fail just before or just after its tables are committed."""
    original_commit = Warehouse.commit

    def failing_commit(warehouse, **metadata):
        monkeypatch.setattr(Warehouse, "commit", original_commit)
        if request.param == "after":
            original_commit(warehouse, **metadata)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Warehouse, "commit", failing_commit)


def change(timestamp, new_value="61", **overrides):
    row = {"table_id": 1, "job_id": 1, "new_value": new_value}
    return {**row, "time_changed": timestamp and at(timestamp), **overrides}


def make_history_row(stage, timestamp, name="O"):
    return {"opportunityid": name, "stagename": stage, "createddate": at(timestamp)}


def test_changes_are_ingested_exactly_once_after_failure(
    spark, deliver, run, output_dir, stop_once
):
    def run_batch(*rows):
        ingested_rows = run(
            changes.land_changes, changes.LANDED_TABLE, deliver("job_changes", *rows)
        )
        return [row[-2:] for row in ingested_rows]

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_batch(change("01-05"), change("01-05"), change("12-01"), change(None))
    assert run_batch(change("01-05"), change("01-02"), change(None)) == [
        (at("01-02"), date(2024, 1, 1)),
        (at("01-05"), date(2024, 1, 1)),
        (at("12-01"), date(2024, 12, 1)),
    ]
    assert Warehouse(spark, output_dir).read(changes.UNTIMED_TABLE).count() == 1


def test_older_change_does_not_overwrite_newer_after_failure(deliver, run, stop_once):
    def run_batch(*rows):
        job = changes.track_current_values
        table = changes.CURRENT_VALUES_TABLE
        return [row[-2:] for row in run(job, table, deliver("job_changes", *rows))]

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_batch(change("02-01", "62"))
    assert run_batch(change("01-01", "99"), change(None, "99")) == [("62", at("02-01"))]
    assert run_batch(change("03-01", None)) == [(None, at("03-01"))]


def test_daily_counts_include_late_rows_and_ignore_duplicates(deliver, run):
    def run_batch(*rows):
        stream = deliver("job_changes", *rows)
        return run(changes.count_daily_statuses, changes.DAILY_COUNTS_TABLE, stream)

    run_batch(change("01-01 10:00"), change("12-31 23:59"))
    assert run_batch(change("01-01 10:00"), change("01-01 11:00", old_value="62")) == [
        (date(2024, 1, 1), "61", 2, 1),
        (date(2024, 12, 31), "61", 1, 1),
    ]


def test_late_change_merges_two_sessions(deliver, run):
    def run_batch(*rows):
        stream = deliver("job_changes", *rows)
        return run(changes.track_job_sessions, changes.SESSIONS_TABLE, stream)

    last_timestamp = "01-04 00:00:00.000001"
    assert len(run_batch(change("01-01"), change("01-03"), change(last_timestamp))) == 3
    assert run_batch(change("01-01"), change("01-02", changed_table="ms2_job")) == [
        (1, at("01-01"), at("01-03"), 3, 2),
        (1, at(last_timestamp), at(last_timestamp), 1, 1),
    ]


def test_late_arriving_earlier_event_updates_first_interview(deliver, run, matches):
    def run_batch(*rows):
        job = interviews.track_first_interviews
        table = interviews.FIRST_INTERVIEWS_TABLE
        return run(job, table, deliver("job_changes", *rows), matches)

    assert run_batch(change("06-01")) == [(1, 9, at("06-01"))]
    assert run_batch(change("01-01"), change("07-01")) == [(1, 9, at("01-01"))]
    assert run_batch(change(None)) == [(1, 9, None)]


def test_requests_join_interviews_regardless_of_arrival_order(deliver, run, matches):
    def run_batch(requests, change_rows):
        request_rows = [
            {
                "id": request_id,
                "job_id": 1,
                "developer_id": 9,
                "created_date": at(timestamp),
            }
            for request_id, timestamp in requests
        ]
        inputs = (
            deliver("interview_requests", *request_rows),
            deliver("job_changes", *change_rows),
            matches,
        )
        return run(
            interviews.track_request_interviews,
            interviews.REQUEST_INTERVIEWS_TABLE,
            *inputs,
        )

    assert run_batch([(1, "01-01")], [change("06-02")]) == [(1, at("01-01"), None)]
    change_rows = [
        change("01-01"),
        change("01-15"),
        change("01-15", "62"),
        change("01-15 00:00:01"),
    ]
    assert run_batch([(1, "01-01"), (2, "06-01"), (3, "12-31")], change_rows) == [
        (1, at("01-01"), at("01-01")),
        (1, at("01-01"), at("01-15")),
        (2, at("06-01"), at("06-02")),
        (3, at("12-31"), None),
    ]


def test_late_row_can_retract_start_milestone(deliver, run):
    def run_batch_and_get_start(*rows):
        stream = deliver("opportunity_history", *rows)
        [row] = run(
            milestones.track_stage_milestones, milestones.MILESTONES_TABLE, stream
        )
        return row[4], row[8]

    first_batch = make_history_row("Interviewing", "01-01"), make_history_row(
        "Paying Customer", "01-03"
    )
    assert run_batch_and_get_start(*first_batch) == (at("01-03"), True)
    assert run_batch_and_get_start(make_history_row(None, "01-02")) == (None, False)


def test_matches_scanned_per_batch_do_not_scale_with_table_size(spark):
    def count_scanned_matches(num_rows):
        matches_df = spark.range(num_rows).withColumns(
            {"job_id": col("id"), "developer_id": lit(9)}
        )
        ids_df = spark.range(0, num_rows, num_rows // 50).toDF("table_id")
        batch_df = ids_df.withColumn("time_changed", from_micros("table_id"))
        joined_df = interviews.paired(
            batch_df, materialize_sorted(matches_df.repartition(3), "id")
        )
        assert collect_sorted_rows(
            joined_df.toArrow(), "job_id"
        ) == collect_sorted_rows(ids_df)
        return count_scanned_rows(joined_df)

    assert (
        50
        < count_scanned_matches(1_000_000)
        < 1.2 * count_scanned_matches(100_000)
        < 10_000
    )


def test_failure_between_chained_queries_loses_no_interviews(
    deliver, run, matches, stop_once
):
    def run_batch(*rows):
        job = interviews.track_first_interviews
        table = interviews.FIRST_INTERVIEWS_TABLE
        return run(job, table, deliver("job_changes", *rows), matches)

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_batch(change("01-01"))
    assert run_batch(change("02-01")) == [(1, 9, at("01-01"))]


def test_failure_in_one_chained_query_stops_both(
    spark, deliver, matches, output_dir, monkeypatch
):
    def raise_error(ids):
        raise RuntimeError("stopped")

    stream = deliver("job_changes", change("01-01"))
    queries = interviews.track_first_interviews(stream, matches, output_dir, "1 second")
    deadline = time.monotonic() + 120
    while not Warehouse(spark, output_dir).release:
        assert time.monotonic() < deadline and not queries.awaitTermination(0.2)
    monkeypatch.setattr(interviews, "covering_ranges", raise_error)
    deliver("job_changes", change("01-02"))
    with pytest.raises(StreamingQueryException, match="stopped"):
        queries.awaitTermination()
    assert not spark.streams.active


def test_state_values_stay_small_for_long_history(spark, tmp_path, run, output_dir):
    def get_max_state_value_size(checkpoint):
        state_df = spark.read.load(f"{output_dir}/{checkpoint}", "statestore")
        return state_df.agg(F.max(length(to_json("value")))).first()[0]

    # One row per minute. The only non-null to paying transition is at the start of day 540.
    stage = lit(["Lost", None, "Paying Customer", "Interviewing"])[
        (col("id") % 4).cast("int")
    ]
    history_df = spark.range(1_000_000).select(
        lit("O").alias("opportunityid"),
        when(col("id") == 540 * 1440, "Paying Customer")
        .otherwise(stage)
        .alias("stagename"),
        from_micros(col("id") * 60_000_000).alias("createddate"),
    )
    history_df.write.parquet(input_dir := str(tmp_path / "long"))
    stream = read_table_stream(spark, input_dir, "opportunity_history")
    actual_rows = run(
        milestones.track_stage_milestones, milestones.MILESTONES_TABLE, stream
    )
    assert (
        actual_rows == collect_sorted_rows(find_milestones(history_df))
        and actual_rows[0][-1]
    )
    assert max(map(get_max_state_value_size, ["_first_stream", "_stream"])) < 300_000


def test_alerts_update_on_clock_advance_and_late_rows(spark, deliver, run, output_dir):
    def run_batch(now, *rows):
        stream = deliver("opportunity_history", *rows)
        return run(
            stages.track_stalls, stages.ALERTS_TABLE, stream, clock=lambda: at(now)
        )

    def make_alert(stalled_since, resumed_at=None):
        return "O", at(stalled_since), "Interviewing", resumed_at and at(resumed_at)

    assert run_batch("01-31", make_history_row("Interviewing", "01-01")) == []
    assert run_batch("02-01", make_history_row("Lost", "01-01", name="other")) == [
        make_alert("01-01")
    ]
    assert run_batch("02-20", make_history_row("Interviewing", "02-20")) == [
        make_alert("01-01", "02-20")
    ]
    assert run_batch("02-21", make_history_row("Interviewing", "01-25")) == []

    warehouse = Warehouse(spark, output_dir)
    stages.raise_due_alerts(warehouse, at("06-01"))
    assert collect_sorted_rows(warehouse.read(stages.ALERTS_TABLE)) == [
        make_alert("02-20")
    ]


def test_running_stream_emits_alerts_without_new_input(spark, deliver, output_dir):
    def wait_for_alerts(min_release):
        deadline = time.monotonic() + 120
        while (warehouse := Warehouse(spark, output_dir)).release < min_release:
            assert time.monotonic() < deadline and not query.awaitTermination(0.2)
        return collect_sorted_rows(
            warehouse.read(stages.ALERTS_TABLE), "stalled_since", "resumed_at"
        )

    rows = (make_history_row("Interviewing", day) for day in ("01-01", "03-01"))
    clock_times = [at("03-02")]
    stream = deliver("opportunity_history", *rows)
    query = stages.track_stalls(
        stream, output_dir, lambda: clock_times[-1], interval="1 second"
    )
    try:
        assert wait_for_alerts(1) == [(at("01-01"), at("03-01"))]
        clock_times.append(at("04-01"))
        assert wait_for_alerts(2) == [(at("01-01"), at("03-01")), (at("03-01"), None)]
    finally:
        query.stop()

"""Stateful operators shared by the streaming jobs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, sha2, to_json, unhex, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from funnelmart.functions.logic import flag
from funnelmart.functions.packing import from_bytes, to_bytes
from funnelmart.functions.times import MICROSECOND, from_micros, time_bucket, to_micros

# Default number of state buckets that a stream's keys are hashed into. A batch rewrites the whole
# bucket of each key it updates, so allow at least one bucket per roughly ten thousand keys.
NUM_BUCKETS = 1024


def pre_aggregate(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Aggregate by ``keys`` within each Arrow batch, e.g. ``time="min"``, without a shuffle.

    Spark applies neither partial aggregation nor skew handling to stateful operators. This map-side
    aggregation reduces a hot key's rows before they are shuffled to a single task.
    """
    projected_df = rows.select(*keys, *aggregates)
    columns = projected_df.columns

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(list(keys), use_threads=False)
            yield from groups.aggregate([*aggregates.items()]).rename_columns(
                columns
            ).to_batches()

    return projected_df.mapInArrow(aggregate_batches, projected_df.schema.toNullable())


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows, no matter how late a duplicate arrives.

    The state stores only each row's SHA-256 digest, so long text values aren't retained forever.
    """
    values = array(
        *(col(name).cast("string").cast("binary") for name in stream.columns)
    )
    digest = unhex(sha2(to_json(values), 256))
    hashed_df = pre_aggregate(stream, stream.columns).withColumn("_digest", digest)
    return hashed_df.dropDuplicates(["_digest"]).drop("_digest")


def _sort_rows(rows: pa.Table, *columns: str) -> pa.Table:
    return rows.sort_by([(name, "ascending") for name in columns]).combine_chunks()


def _opens(rows: pa.Table, *columns: str) -> np.ndarray:
    """Return a mask of the rows that start a run of equal ``columns`` (null-safe equality)."""
    codes = (
        rows[name].combine_chunks().dictionary_encode("encode").indices
        for name in columns
    )
    return np.any(
        [np.diff(indices.to_numpy(), prepend=-1) != 0 for indices in codes], axis=0
    )


def _merge_state_by_key(
    stream: DataFrame,
    keys: Sequence[str],
    merge: Callable[[pa.Table], pa.Table],
    build_output: Callable[[pa.Table], pa.Table],
    output_fields: str,
    buckets: int,
) -> DataFrame:
    """Merge new rows into each key's state, and emit output for the keys in each batch.

    ``merge`` and ``build_output`` both receive the rows of many keys. The output has the key
    columns followed by ``output_fields``. Spark takes milliseconds to pass even a small group and
    its state to Python, so keys are hashed into ``buckets`` and each bucket is one group.

    With a composite key, unchanged keys may be re-emitted along with the updated ones.
    """
    schema = to_arrow_schema(stream.schema.toNullable())

    def update_state(_: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState):
        chunks = (
            [pa.array(pdf[field.name], field.type) for field in schema] for pdf in pdfs
        )
        new_rows = pa.concat_tables(
            pa.table(arrays, schema=schema) for arrays in chunks
        )
        state_rows = (
            pa.table(from_bytes(bytes(state.get[0])))
            if state.exists
            else schema.empty_table()
        )
        is_affected = reduce(
            pc.and_, (pc.is_in(state_rows[key], new_rows[key].unique()) for key in keys)
        )
        merged = merge(pa.concat_tables([state_rows.filter(is_affected), new_rows]))
        state.update(
            (
                to_bytes(
                    pa.concat_tables(
                        [state_rows.filter(pc.invert(is_affected)), merged]
                    )
                ),
            )
        )
        # Object dtype preserves integer precision in columns that contain nulls.
        yield build_output(merged).to_pandas(
            integer_object_nulls=True, use_threads=False
        ).astype(object)

    key_fields = ", ".join(f"{key} {dict(stream.dtypes)[key]}" for key in keys)
    bucketed_df = stream.withColumn("_bucket", pmod(xxhash64(*keys), lit(buckets)))
    return bucketed_df.groupBy("_bucket").applyInPandasWithState(
        update_state,
        f"{key_fields}, {output_fields}",
        "rows binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def get_latest_parts(
    stream: DataFrame, *keys: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """For each key in a batch, emit the latest ``summary`` of every part, ordered by part.

    The stream has a string ``summary`` for each ``version`` of a numbered ``part``. The highest
    version is kept, regardless of arrival order or duplicates. The key's ``version`` is the sum of
    those, so it increases whenever a part changes. ``buckets`` is the number of state buckets.
    """

    def keep_latest_versions(versions: pa.Table) -> pa.Table:
        versions = _sort_rows(versions, *keys, "part", "version", "summary")
        return versions.filter(np.roll(_opens(versions, *keys, "part"), -1))

    def collect_summaries(parts: pa.Table) -> pa.Table:
        start_indices = np.flatnonzero(_opens(parts, *keys))
        versions = np.add.reduceat(
            parts["version"].to_numpy(), start_indices, dtype=np.int64
        )
        offsets = np.append(start_indices, len(parts)).astype(np.int32)
        summaries = pa.ListArray.from_arrays(offsets, parts["summary"].combine_chunks())
        key_columns = {key: parts[key].take(start_indices) for key in keys}
        return pa.table({**key_columns, "version": versions, "summaries": summaries})

    parts_df = stream.select(*keys, "part", "version", "summary")
    output_fields = "version long, summaries array<string>"
    return _merge_state_by_key(
        parts_df, keys, keep_latest_versions, collect_summaries, output_fields, buckets
    )


def _merge_intervals(pieces: pa.Table, key: str, gap: int) -> pa.Table:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, in time order.

    A gap follows a key's n-th earliest end if and only if just n intervals have started by then.
    """
    by_start = _sort_rows(pieces, key, "first")
    by_end = _sort_rows(pieces, key, "last", "label")
    is_start = _opens(by_start, key)
    is_start[1:] |= (
        by_start["first"].to_numpy()[1:] - by_end["last"].to_numpy()[:-1] > gap
    )
    start_indices = np.flatnonzero(is_start)
    end_indices = np.flatnonzero(np.roll(is_start, -1))
    return pa.table(
        {
            **{name: by_start[name].take(start_indices) for name in (key, "first")},
            **{name: by_end[name].take(end_indices) for name in ("last", "label")},
            **{
                name: np.add.reduceat(by_start[name].to_numpy(), start_indices)
                for name in ("events", "marked")
            },
        }
    )


def sessionize(
    stream: DataFrame,
    key: str,
    time_column: str,
    gap: timedelta,
    label: Column,
    is_marked: Column,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """For each key in a batch, emit all its sessions: runs of events at most ``gap`` apart.

    A session has its ``first`` and ``last`` event times, the ``label`` of its last event (the
    greatest, on a tie), counts of all ``events`` and of ``marked`` ones, and the start time of the
    ``next`` session. A late event may extend a session or merge two. The state holds only sessions,
    so it is bounded by a key's time span regardless of its event count. ``buckets`` is the number
    of state buckets. Keys, times and labels must not be null.
    """
    events_df = stream.select(
        key,
        time_bucket(time_column, gap / 2).alias("stretch"),
        label.alias("label"),
        *(to_micros(time_column).alias(name) for name in ("first", "last")),
        lit(1).cast("long").alias("events"),
        flag(is_marked).alias("marked"),
    )
    aggregates = {"first": "min", "last": "max", "events": "sum", "marked": "sum"}
    intervals_df = pre_aggregate(events_df, [key, "stretch", "label"], **aggregates)
    intervals_df = intervals_df.select(
        key, "first", "last", "label", "events", "marked"
    )

    def add_next_start(sessions: pa.Table) -> pa.Table:
        next_starts = np.roll(sessions["first"], -1)
        is_last = np.roll(_opens(sessions, key), -1)
        return sessions.append_column("next", pa.array(next_starts, mask=is_last))

    merge_sessions = partial(_merge_intervals, key=key, gap=gap // MICROSECOND)
    output_fields = (
        "first long, last long, label string, events long, marked long, next long"
    )
    sessions_df = _merge_state_by_key(
        intervals_df, [key], merge_sessions, add_next_start, output_fields, buckets
    )
    return sessions_df.withColumns(
        {name: from_micros(name) for name in ("first", "last", "next")}
    )

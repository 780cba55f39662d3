"""Helpers to read file streams and apply each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock, Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from funnelmart.sources.files import Folder
from funnelmart.sources.schemas import SCHEMAS
from funnelmart.sources.scratch import discarding_intermediates
from funnelmart.sources.warehouse import Warehouse

# A running stream deletes its superseded data after this many releases, giving readers time to
# finish.
RETAINED_RELEASES = 100


def _create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    # By default Spark ignores files a week older than the newest, which could drop late files.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table's Parquet files from ``folder``, using its declared schema."""
    reader = _create_file_stream_reader(spark, SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _get_trigger_options(interval: str | None) -> dict:
    return {"processingTime": interval} if interval else {"availableNow": True}


def _repeat_while_active(
    query: StreamingQuery, seconds: float, action: Callable[[], None]
) -> None:
    try:
        while not query.awaitTermination(seconds):
            action()
    except StreamingQueryException:
        # The caller that started the query sees the failure through its own awaitTermination.
        return
    finally:
        query.stop()


def start_table_updates(
    stream: DataFrame,
    output_dir: str,
    apply_batch: Callable[[Warehouse, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "update",
    between_batches: Callable[[Warehouse], object] | None = None,
) -> StreamingQuery:
    """Start a query that applies every batch of ``stream`` to the tables under ``output_dir``.

    A batch's changes are committed atomically with its batch id. If Spark replays the last batch
    after a restart, it is applied only if that commit is missing. With an ``interval`` such as
    "5 minutes" the query keeps running; without one it processes the available files and stops.

    Spark triggers no batch unless a file arrives. Put time-driven work in ``between_batches``,
    which is called at every interval but never concurrently with a batch. If it fails, the query
    stops.
    """
    spark = stream.sparkSession
    warehouse = Warehouse(spark, output_dir)
    lock = Lock()

    @contextmanager
    def transaction() -> Iterator[None]:
        with lock:
            try:
                yield
            finally:
                warehouse.roll_back()

    @discarding_intermediates()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        position = [
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        with transaction():
            if warehouse.notes.get("stream_position") == position:
                # Stateful operators commit their state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("overwrite").save()
                return
            apply_batch(warehouse, batch_df)
            warehouse.commit(stream_position=position)
            warehouse.expire(RETAINED_RELEASES)

    def run_between_batches() -> None:
        with transaction():
            between_batches(warehouse)

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{output_dir}/_stream")
        .trigger(**_get_trigger_options(interval))
        .start()
    )
    if interval and between_batches:
        trigger = spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            interval
        )
        seconds = max(trigger.intervalMs() / 1000, 1)
        Thread(
            target=_repeat_while_active,
            args=(query, seconds, run_between_batches),
            daemon=True,
        ).start()
    return query


@dataclass(frozen=True)
class ChainedQuery:
    """Two queries that run, fail and stop together, where the second reads the first's output."""

    first: StreamingQuery
    second: "StreamingQuery | Chain"

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait until the second query ends, or for ``timeout`` seconds. Raises if either failed."""
        try:
            while not self.second.awaitTermination(timeout or 1):
                if failure := self.first.exception():
                    raise failure
                if timeout:
                    return False
        except StreamingQueryException:
            self.stop()
            raise
        return True

    def stop(self) -> None:
        """Stop both queries."""
        self.first.stop()
        self.second.stop()


def chain(
    stream: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame],
    schema: str,
    start_downstream: Callable[[DataFrame], StreamingQuery | ChainedQuery],
    output_dir: str,
    interval: str | None = None,
) -> ChainedQuery:
    """Start a query that runs ``transform_batch`` per batch, and a downstream query on its output.

    This lets a batch-only transformation, or another stateful operator, precede keyed state.
    Results are staged under ``output_dir`` in files with the given ``schema``. A restart may write
    some twice, so the downstream query must ignore duplicates. See ``start_table_updates`` for
    ``interval``.
    """
    spark = stream.sparkSession
    staging_dir = f"{output_dir}/handover"
    Folder(spark, staging_dir).create()

    @discarding_intermediates()
    def stage_batch(batch_df: DataFrame, _: int) -> None:
        transform_batch(batch_df).hint("rebalance").write.parquet(
            staging_dir, mode="append"
        )

    upstream = (
        stream.writeStream.outputMode("update")
        .foreachBatch(stage_batch)
        .option("checkpointLocation", f"{output_dir}/_first_stream")
        .trigger(**_get_trigger_options(interval))
        .start()
    )
    try:
        if not interval:
            upstream.awaitTermination()
        return ChainedQuery(
            upstream,
            start_downstream(
                _create_file_stream_reader(spark, schema).parquet(staging_dir)
            ),
        )
    except BaseException:
        upstream.stop()
        raise

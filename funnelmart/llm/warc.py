"""Write pages to ``.warc.gz`` web archives and read archives record by record.

Tasks stream their files through Arrow's file systems, which support local and mounted folders,
HDFS, S3 and GCS. Spark's built-in file sources would load an entire archive into memory.
"""

import io
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from funnelmart.llm.blocks import resolve_file_system
from funnelmart.llm.frames import MEGABYTE, ROW_BYTES, slice_texts
from funnelmart.llm.warc_records import (
    Record,
    compress_record,
    format_digest_header,
    read_records,
)
from funnelmart.operators.dedup import first_per_key
from funnelmart.operators.joins import lookup
from funnelmart.sources.files import Folder
from funnelmart.sources.scratch import materialize

_FILES_SCHEMA = pa.schema(
    {"file": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 8 * MEGABYTE


@dataclass(frozen=True)
class WarcConfig:
    """File rollover size, gzip compression level and minimum payload size for deduplication."""

    file_bytes: int = 1024 * MEGABYTE
    compression_level: int = 3
    min_revisit_bytes: int = 100


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _build_page_record(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    digest = format_digest_header(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    is_revisit = original_id not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(original_id, digest) if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    return compress_record(
        headers, http_header if is_revisit else http_header + payload, level
    )


def _write_files(
    members: Iterator[bytes], folder: str, file_bytes: int
) -> Iterator[dict]:
    """Write a task's gzip members, rolling over at ``file_bytes``, and yield each file's metadata.

    Each file is written to a temporary path and renamed once complete. Final names don't depend on
    the task attempt, so a retry overwrites its earlier output instead of duplicating it.
    """
    fs, root = resolve_file_system(folder)
    for file_index, first_member in enumerate(members):
        name = f"part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        record_count = 0
        size = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=MEGABYTE
        ) as file:
            for member in chain([first_member], members):
                record_count, size = record_count + 1, size + file.write(member)
                if size >= file_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield {"file": f"{folder}/{name}", "records": record_count, "bytes": size}


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the lowest ``page_id`` per duplicate payload of at least ``min_bytes``."""
    hashed_pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    duplicates = (
        hashed_pages.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    # Materialize so Spark knows the table's size and can broadcast it if small, avoiding a shuffle
    # of the payloads.
    return lookup(
        hashed_pages, materialize(duplicates.drop("copies")), ["digest"]
    ).drop("digest")


def write_warc(
    pages: DataFrame,
    folder: str,
    settings: WarcConfig = WarcConfig(),
    *,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
) -> DataFrame:
    """Write one WARC record per row and return a manifest of the files written.

    ``folder`` must not already contain archives. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest integer ``key`` is written as a
    response, and the others as revisits that reference it and omit the payload. Rows tied for the
    lowest key are all responses, and a null key never counts as the lowest.

    A null payload is written as empty and a null URL as ``about:blank``. Other columns are ignored.
    Empty input produces no files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.last_name("*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives")
    target.create()
    full_path = target.full_path()
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_page_record(page, date, settings.compression_level)
            for batch in batches
            for row_slice in slice_texts(batch["payload"], _BATCH_BYTES)
            for page in batch[row_slice].to_pylist()
        )
        files = list(_write_files(members, full_path, settings.file_bytes))
        yield pa.RecordBatch.from_pylist(files, _FILES_SCHEMA)

    normalized_pages = pages.select(
        col(key).cast("long").alias("page_id"),
        col(url).cast("binary").alias("url"),
        coalesce(col(payload).cast("binary"), lit(b"")).alias("payload"),
    )
    pages_with_originals = _with_originals(normalized_pages, settings.min_revisit_bytes)
    return materialize(
        pages_with_originals.mapInArrow(
            write_partition, from_arrow_schema(_FILES_SCHEMA)
        )
    )


def _record_to_row(file: str, record: Record) -> dict:
    get_header, (size, digest, content) = record.headers.get, record.payload or (
        None,
        None,
        None,
    )
    return {
        "file": file,
        "offset": record.offset,
        "length": record.length,
        "problem": record.problem,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": get_header("warc-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": content,
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"] or b"") + 4 * ROW_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)


def read_warc(
    spark: SparkSession, folder: str, *, with_payload: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``folder``, returning one row per record.

    Lengths and digests are verified. An invalid or corrupt record still produces a row, with its
    file offset and a ``problem``. ``payload_digest`` is the SHA-256 of the payload as read.
    Revisits have no payload; use ``resolve_revisits`` to fill it in. With ``with_payload=False``,
    records of any size are verified in constant memory. Otherwise each payload must fit in a row.
    """

    def read_file(file: str) -> Iterator[dict]:
        fs, path = resolve_file_system(file)
        with fs.open_input_file(path) as source:
            stream = io.BufferedReader(source, MEGABYTE)
            for record in read_records(stream, source.size(), with_payload):
                yield _record_to_row(file, record)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch["path"].to_pylist())
        return _to_record_batches(chain.from_iterable(map(read_file, files)))

    # Spark assigns files to partitions by size, even though only their paths are selected.
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    paths = spark.read.load(folder, "binaryFile", **options).select("path")
    records = paths.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    records = records.withColumn("page_id", col("page_id").try_cast("long"))
    return records if with_payload else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload in ``read_warc`` output from the response it references.

    The response's page ID is added as ``refers_to``. A revisit whose response is missing or invalid
    gets a ``problem`` instead. ``records`` is scanned several times, so materialize it first.
    """
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*payload_columns)
    non_revisits = records.where(~is_revisit)
    responses = non_revisits.where(isnull("problem")).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    join_key = ["refers_to_record"]
    referenced = lookup(
        responses, revisits.select(join_key).distinct(), join_key, "left_semi"
    )
    resolved = lookup(
        revisits, first_per_key(referenced, join_key, ["payload_digest"]), join_key
    )
    unresolved_error = when(isnull("payload_digest"), "response not found")
    resolved = resolved.withColumn("problem", coalesce("problem", unresolved_error))
    return non_revisits.unionByName(resolved, allowMissingColumns=True)

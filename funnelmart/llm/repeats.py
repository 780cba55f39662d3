"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

Every occurrence of a byte window after the first is a duplicate, and sorting suffixes makes equal
windows adjacent. A corpus is too large to sort in one task, so suffixes are partitioned by anchor
(see ``anchors``), which is the same for equal windows:

1. Count anchors across all blocks. Most occur only once, so their windows need no sorting.
2. Extract the fragments with shared anchors and deduplicate them within each block. Each block
   emits a window at most once, regardless of how many copies it contains.
3. Shuffle fragments by anchor, sort them, and keep the first occurrence of each window.
4. Send the first occurrences back to their blocks, and remove all other windows from step 2.

A passage quoted by many documents causes skew, because its anchors have many distinct fragments.
Step 3 partitions these fragments by content, then splits the remaining ones into individual windows
and deduplicates them again.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from funnelmart.llm.anchors import Runs, find_anchored_runs
from funnelmart.llm.arrays import (
    factorize,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from funnelmart.llm.blocks import materialize_blocks
from funnelmart.llm.frames import (
    MEGABYTE,
    rename_columns_by_position,
    slice_texts,
    slices_by_size,
)
from funnelmart.llm.suffix_sort import sort_suffixes
from funnelmart.llm.words import Buffer
from funnelmart.operators.joins import union_by_name
from funnelmart.sources.scratch import eager_shuffle_cleanup, materialize

# Sort keys that determine which fragment occurs first. ``start`` is an offset within the block.
_OCCURRENCE_ORDER = ("key", "tie", "block", "start")
_FRAGMENTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*_OCCURRENCE_ORDER, "anchor", "bucket"), pa.int64()),
        "crowded": pa.bool_(),
        "bytes": pa.binary(),
    }
)
_RESULTS_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, rest binary"
_SORTED_BYTES = MEGABYTE


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Matching and partitioning settings for substring deduplication.

    With ``whole_characters``, a character is removed only if all of its bytes are duplicates. An
    anchor is treated as skewed if it occurs more than ``crowded_uses`` times. Neither
    ``crowded_uses`` nor ``block_bytes`` affects the result.
    """

    window_bytes: int = 100
    whole_characters: bool = False
    block_bytes: int = 8 * MEGABYTE
    crowded_uses: int = 8192

    def __post_init__(self):
        if not 0 < self.window_bytes <= MEGABYTE:
            raise ValueError("a window has at least one byte, and a megabyte at most")


def _to_text_buffer(rows: pa.Table, text: str) -> Buffer:
    return Buffer.of(rows[text].combine_chunks(), after=b"\n")


def _extract_substrings(
    buffer: Buffer, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    offsets = lengths_to_offsets(lengths)
    return Buffer(buffer.data[concat_ranges(starts, lengths)], offsets).between(offsets)


def _mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each contiguous run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    lengths = np.diff(np.column_stack((starts, ends)).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _deduplicate_windows(fragments: pa.Table, window_bytes: int) -> pa.Table:
    """Return fragments that contain only the first occurrence of each window.

    Duplicate fragments cannot contain a first occurrence, so they are dropped before the suffix sort.
    """
    fragments = fragments.sort_by([(name, "ascending") for name in _OCCURRENCE_ORDER])
    content_ids = fragments["bytes"].combine_chunks().dictionary_encode().indices
    fragments = fragments.take(np.unique(content_ids, return_index=True)[1])
    buffer = _to_text_buffer(fragments, "bytes")
    suffixes = concat_ranges(
        buffer.offsets[:-1], np.diff(buffer.offsets) - window_bytes
    )
    order, is_duplicate = sort_suffixes(buffer.data, suffixes, window_bytes)
    is_first = np.zeros(len(buffer.data), bool)
    is_first[np.minimum.reduceat(order, np.flatnonzero(~is_duplicate))] = True

    starts, ends = _mask_to_ranges(is_first)
    row_indices = np.searchsorted(buffer.offsets, starts, side="right") - 1
    columns = {
        name: fragments[name].take(row_indices) for name in _FRAGMENTS_SCHEMA.names[:-1]
    }
    columns["start"] = (
        columns["start"].to_numpy() + starts - buffer.offsets[row_indices]
    )
    columns["bytes"] = _extract_substrings(
        buffer, starts, ends - starts + window_bytes - 1
    )
    return pa.table(columns, _FRAGMENTS_SCHEMA)


def _deduplicate_windows_by_bucket(
    chunks: Iterable[pa.Table], window_bytes: int
) -> Iterator[pa.Table]:
    """Apply ``_deduplicate_windows`` one chunk at a time to fragments grouped by bucket.

    The deduplicated rows of each chunk's last bucket carry over into the next chunk, so memory use
    scales with the number of distinct windows in a bucket rather than the total.
    """
    carryover = _FRAGMENTS_SCHEMA.empty_table()
    for chunk in filter(len, chunks):
        deduped = _deduplicate_windows(
            pa.concat_tables([carryover, chunk.cast(_FRAGMENTS_SCHEMA)]), window_bytes
        )
        in_last_bucket = pc.equal(deduped["bucket"], chunk["bucket"][-1])
        carryover = deduped.filter(in_last_bucket)
        yield deduped.filter(pc.invert(in_last_bucket))
    yield carryover


def _find_shared_anchors(texts: DataFrame, settings: SubstringDedupConfig) -> DataFrame:
    """Return each block's anchors that repeat in the corpus, flagging skewed ones as ``crowded``."""

    def count_anchors(rows: pa.Table) -> pa.Table:
        runs = find_anchored_runs(_to_text_buffer(rows, "text"), settings.window_bytes)
        codes, anchors = factorize(runs.anchors)
        block_ids = np.full(len(anchors), rows["block"][0].as_py())
        counts = np.bincount(codes, runs.uses).astype(np.int64)
        return pa.table({"block": block_ids, "anchor": anchors, "uses": counts})

    return (
        texts.groupBy("block")
        .applyInArrow(count_anchors, "block long, anchor long, uses long")
        .withColumn("uses", F.sum("uses").over(Window.partitionBy("anchor")))
        .where(col("uses") > 1)
        .select(
            "block", "anchor", (col("uses") > settings.crowded_uses).alias("crowded")
        )
    )


def _extract_fragments(
    texts: DataFrame, shared_anchors: DataFrame, window_bytes: int
) -> DataFrame:
    """Extract the windows with a shared anchor, deduplicated within each block."""

    def extract_block_fragments(rows: pa.Table, block_anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        buffer = _to_text_buffer(rows, "text")
        skewed_anchors = block_anchors.filter(block_anchors["crowded"])["anchor"]

        def iter_chunks(selected_runs: Runs) -> Iterator[pa.Table]:
            for chunk in map(
                selected_runs.take,
                slices_by_size(selected_runs.counts + window_bytes, _SORTED_BYTES),
            ):
                row_indices = (
                    np.searchsorted(buffer.offsets, chunk.starts, side="right") - 1
                )
                columns = {
                    **{
                        name: rows[name].take(row_indices)
                        for name in ("key", "tie", "block")
                    },
                    "start": chunk.starts,
                    "anchor": chunk.anchors,
                    "bucket": chunk.anchors,
                    "crowded": pc.is_in(chunk.anchors, skewed_anchors),
                    "bytes": _extract_substrings(
                        buffer, chunk.starts, chunk.counts + window_bytes - 1
                    ),
                }
                yield pa.table(columns, _FRAGMENTS_SCHEMA)

        runs = find_anchored_runs(buffer, window_bytes)
        runs = runs.take(np.isin(runs.anchors, block_anchors["anchor"].to_numpy()))
        runs = runs.take(np.argsort(runs.anchors))
        codes, _ = factorize(runs.anchors)
        is_unique_in_block = np.bincount(codes, runs.uses)[codes] == 1
        deduped = _deduplicate_windows_by_bucket(
            iter_chunks(runs.take(~is_unique_in_block)), window_bytes
        )
        return pa.concat_tables([*iter_chunks(runs.take(is_unique_in_block)), *deduped])

    cogrouped = texts.groupBy("block").cogroup(shared_anchors.groupBy("block"))
    return cogrouped.applyInArrow(
        extract_block_fragments, from_arrow_schema(_FRAGMENTS_SCHEMA)
    )


def _bucket_and_deduplicate(fragments: DataFrame, window_bytes: int) -> DataFrame:
    """Repartition fragments by anchor, or by content hash if skewed, and deduplicate their windows."""

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            pa.table(batch[row_slice])
            for batch in batches
            for row_slice in slice_texts(batch["bytes"], _SORTED_BYTES)
        )
        for deduped in _deduplicate_windows_by_bucket(chunks, window_bytes):
            yield from deduped.to_batches()

    bucket = when(col("crowded"), xxhash64("bytes")).otherwise(col("anchor"))
    partitioned = fragments.withColumn("bucket", bucket).repartition("bucket")
    ordered = partitioned.sortWithinPartitions("anchor", "bucket").select(
        _FRAGMENTS_SCHEMA.names
    )
    return ordered.mapInArrow(
        deduplicate_partition, from_arrow_schema(_FRAGMENTS_SCHEMA)
    )


def _find_first_occurrences(fragments: DataFrame, window_bytes: int) -> DataFrame:
    """Return the ``block``, ``start`` and ``end`` of each run of first-occurrence windows."""
    end = col("start") + length("bytes") - window_bytes + 1
    skewed_bytes = when(col("crowded"), col("bytes"))
    first_pass = _bucket_and_deduplicate(fragments, window_bytes).withColumns(
        {"end": end, "bytes": skewed_bytes}
    )
    first_pass = materialize(first_pass)
    offset = col("skipped")
    window_columns = {
        "start": col("start") + offset,
        "bytes": substring("bytes", offset + 1, window_bytes),
    }
    skewed_windows = (
        first_pass.where("crowded")
        .withColumn(
            "skipped", explode(sequence(lit(0), length("bytes") - window_bytes))
        )
        .withColumns(window_columns)
    )
    second_pass = _bucket_and_deduplicate(skewed_windows, window_bytes).withColumn(
        "end", end
    )
    return union_by_name(first_pass.where(~col("crowded")), second_pass).select(
        "block", "start", "end"
    )


def _repeated_byte_mask(
    buffer: Buffer, dedup_info: pa.Table, settings: SubstringDedupConfig
) -> np.ndarray:
    """Return a mask of a block's bytes covered by a shared-anchor window that occurred earlier."""
    size = len(buffer.data)
    window_bytes = settings.window_bytes
    columns = dedup_info.select(["anchor", "start", "end"]).columns
    anchors, starts, ends = (column.drop_null().to_numpy() for column in columns)
    runs = find_anchored_runs(buffer, window_bytes)
    runs = runs.take(np.isin(runs.anchors, anchors))
    has_shared_anchor = _ranges_to_mask(runs.starts, runs.starts + runs.counts, size)
    starts, ends = _mask_to_ranges(
        has_shared_anchor & ~_ranges_to_mask(starts, ends, size)
    )
    is_duplicate = _ranges_to_mask(starts, ends + window_bytes - 1, size)
    if not settings.whole_characters:
        return is_duplicate
    char_starts = np.flatnonzero(np.append(True, ~buffer.continuations()[1:]))
    return np.repeat(
        np.logical_and.reduceat(is_duplicate, char_starts),
        np.diff(char_starts, append=size),
    )


def _with_repeat_results(
    docs: DataFrame, settings: SubstringDedupConfig, key: str, text: str
) -> DataFrame:
    """Return the columns of ``docs``, renamed by position, followed by the ``_RESULTS_SCHEMA`` columns."""
    renamed = rename_columns_by_position(docs)
    key, text = (renamed.columns[docs.columns.index(name)] for name in (key, text))
    indexed = renamed.withColumns(
        {text: col(text).cast("string"), "place": monotonically_increasing_id()}
    )
    blocks = materialize_blocks(indexed, text, settings.block_bytes)
    texts = blocks.select(
        "block",
        "place",
        coalesce(col(key).cast("long"), lit(2**63 - 1)).alias("key"),
        xxhash64(text).alias("tie"),
        col(text).alias("text"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        shared_anchors = materialize(
            _find_shared_anchors(texts.select("block", "text"), settings)
        )
        fragments = _extract_fragments(texts, shared_anchors, settings.window_bytes)
        dedup_info = union_by_name(
            shared_anchors, _find_first_occurrences(fragments, settings.window_bytes)
        )

    def remove_block_repeats(rows: pa.Table, block_dedup_info: pa.Table) -> pa.Table:
        rows = rows.sort_by("place").drop_columns(["place", "block"])
        buffer = _to_text_buffer(rows, text)
        drop_mask = _repeated_byte_mask(buffer, block_dedup_info, settings)
        starts, ends = _mask_to_ranges(drop_mask)
        span_offsets = np.searchsorted(starts, buffer.offsets)
        doc_starts = np.repeat(buffer.offsets[:-1], np.diff(span_offsets))
        spans = to_list_array(
            span_offsets,
            to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
        )
        n_bytes = np.diff(buffer.offsets) - 1
        n_removed = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
        drop_mask[buffer.offsets[1:] - 1] = True
        offsets = lengths_to_offsets(n_bytes - n_removed)
        deduped_texts = Buffer(buffer.data[~drop_mask], offsets).between(offsets)
        return pa.table(
            [*rows.columns, n_bytes, n_removed, spans, deduped_texts], schema.names
        )

    schema = StructType(
        [*blocks.drop("place", "block").schema, *StructType.fromDDL(_RESULTS_SCHEMA)]
    )
    return (
        blocks.groupBy("block")
        .cogroup(dedup_info.groupBy("block"))
        .applyInArrow(remove_block_repeats, schema)
    )


def with_repeats(
    docs: DataFrame,
    settings: SubstringDedupConfig = SubstringDedupConfig(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, the removed ``spans`` and the remaining bytes (``rest``).

    A byte is removed if it falls in a window of ``window_bytes`` bytes that also occurs earlier,
    either in a row with a smaller integer ``key`` or at a lower offset in the same text, overlaps
    included. Matching is always against the original input. ``spans`` are the maximal removed
    ranges, as zero-based, end-exclusive UTF-8 byte offsets.

    Null texts are treated as empty, long texts are not truncated, and null keys sort last. Ties on
    the key are broken by text hash; among identical rows, one counts as the first. Input columns
    with the same names as the result columns are replaced. Empty input gives an empty result.
    """
    result_columns = StructType.fromDDL(_RESULTS_SCHEMA).names
    input_docs = docs.drop(*result_columns)
    return _with_repeat_results(input_docs, settings, key, text).toDF(
        *input_docs.columns, *result_columns
    )


def remove_repeats(
    docs: DataFrame,
    settings: SubstringDedupConfig = SubstringDedupConfig(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Remove the duplicate substrings found by ``with_repeats``, keeping all rows and columns.

    Only whole characters are removed, so texts remain valid UTF-8. Null texts stay null.
    """
    deduped = _with_repeat_results(
        docs, replace(settings, whole_characters=True), key, text
    )
    columns = deduped.columns[: len(docs.columns)]
    text_index = docs.columns.index(text)
    columns[text_index] = when(
        isnotnull(columns[text_index]), col("rest").cast("string")
    )
    return deduped.select(columns).toDF(*docs.columns)

"""Benchmark decontamination: detect n-gram overlap between test items and training documents.

Each task splits its documents into shards, builds an FM-index per shard, and queries it for every
benchmark window. Documents are read and indexed once regardless of benchmark size. They are never
shuffled, so frequent passages and duplicates cause no skew.

A word is a run of letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    col,
    concat_ws,
    explode,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from funnelmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from funnelmart.llm.blocks import (
    Lexicon,
    SideTable,
    build_lexicon,
    build_side_table,
    split_words,
)
from funnelmart.llm.fm_index import FmIndex
from funnelmart.llm.frames import (
    MEGABYTE,
    unique_column_name,
    make_text_udf,
    with_struct_fields,
)
from funnelmart.llm.words import Words, split_normalized_words

# Marks document boundaries and out-of-vocabulary words. Benchmark words use higher symbols.
_GAP_SYMBOL = 1
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Contamination thresholds and batch sizes for indexing and searching.

    A benchmark larger than ``block_bytes`` is split into blocks, which are all queried against the
    same index. Neither ``shard_bytes`` nor ``block_bytes`` affects the result.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    shard_bytes: int = 4 * MEGABYTE
    block_bytes: int = 16 * MEGABYTE


def _merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Merge overlapping or adjacent word ranges into a list of spans per document."""
    max_ends = np.maximum.accumulate(ends)
    doc_indices = np.searchsorted(words.first, starts, "right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]
    byte_offsets = np.stack((words.starts[starts], words.ends[ends - 1]))
    start, end = words.buffer.character_offsets(byte_offsets, doc_indices)
    doc_starts = words.first[doc_indices]
    spans = to_struct_array(
        first_word=starts - doc_starts, end_word=ends - doc_starts, start=start, end=end
    )
    return to_list_array(
        np.searchsorted(doc_indices, np.arange(len(words.first))), spans
    )


class _Windows:
    """The windows of a block of benchmark items, as runs of numbered words."""

    def __init__(self, items: pa.Table, window_words: int):
        words = split_normalized_words(items["text"].combine_chunks())
        self.vocabulary = words.distinct
        self.words = words.ids
        window_lengths = np.minimum(words.counts(), window_words)
        windows_per_item = np.where(
            window_lengths > 0, words.counts() - window_lengths + 1, 0
        )
        self.ends = concat_ranges(
            words.first[:-1] + window_lengths, windows_per_item
        ).astype(np.int32)
        self.lengths = np.repeat(window_lengths, windows_per_item).astype(np.int32)
        self.items = lengths_to_parent_indices(windows_per_item).astype(np.int32)
        self.item_ids = items["id"].combine_chunks()


class _IndexShard:
    """FM-index over a document shard. Each run of out-of-vocabulary words collapses to one symbol."""

    def __init__(self, words: Words, lexicon: Lexicon):
        in_lexicon = lexicon.has(words.distinct)
        word_symbols = np.where(
            in_lexicon, _GAP_SYMBOL + np.cumsum(in_lexicon), _GAP_SYMBOL
        )
        symbols = np.insert(word_symbols[words.ids], words.first[1:], _GAP_SYMBOL)
        word_positions = np.insert(np.arange(len(words.ids)), words.first[1:], -1)
        keep_indices = np.flatnonzero(
            (symbols != _GAP_SYMBOL) | (np.roll(symbols, 1) != _GAP_SYMBOL)
        )
        self._first = words.first
        self._origin = word_positions[keep_indices]
        self._alphabet = words.distinct.filter(in_lexicon)
        self._index = FmIndex(
            symbols[keep_indices], len(self._alphabet) + _GAP_SYMBOL + 1
        )

    def search(self, windows: _Windows) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each match's start and end word offsets, and the matched (text, item) pairs."""
        alphabet_indices = (
            pc.index_in(windows.vocabulary, self._alphabet).fill_null(-1).to_numpy()
        )
        symbols = alphabet_indices[windows.words] + _GAP_SYMBOL + 1
        gap_cumsum = lengths_to_offsets(symbols == _GAP_SYMBOL)
        candidates = np.flatnonzero(
            gap_cumsum[windows.ends] == gap_cumsum[windows.ends - windows.lengths]
        )
        low, high = self._index.search(
            symbols, windows.ends[candidates], windows.lengths[candidates]
        )

        # Deduplicate windows shared by several items so each n-gram is located only once.
        matches = np.column_stack((low, high - low, windows.lengths[candidates]))[
            low < high
        ]
        ngrams, window_ngrams = np.unique(matches, axis=0, return_inverse=True)
        first_rows, occurrences, lengths = ngrams.T
        starts = self._origin[
            self._index.locate(concat_ranges(first_rows, occurrences))
        ]
        match_docs = np.searchsorted(self._first, starts, side="right") - 1

        ngram_item_pairs = np.unique(
            window_ngrams.ravel() << 32 | windows.items[candidates[low < high]]
        )
        offsets = lengths_to_offsets(np.bincount(ngram_item_pairs >> 32))
        texts, ngrams = np.divmod(
            np.unique(match_docs << 32 | lengths_to_parent_indices(occurrences)),
            1 << 32,
        )
        counts = np.diff(offsets)[ngrams]
        items = ngram_item_pairs[concat_ranges(offsets[ngrams], counts)] % (1 << 32)
        texts, items = np.divmod(
            np.unique(np.repeat(texts, counts) << 32 | items), 1 << 32
        )
        doc_item_pairs = to_struct_array(text=texts, item=windows.item_ids.take(items))
        return starts, starts + np.repeat(lengths, occurrences), doc_item_pairs


def _find_contamination(
    lexicon: Lexicon, blocks: SideTable[_Windows], texts: pa.Array
) -> pa.Array:
    """Compute ``n_words`` and the matched ``spans`` and ``items`` for each text."""
    words = split_normalized_words(texts)
    shard = _IndexShard(words, lexicon)
    max_ends = np.zeros(len(words.ids), np.int64)
    doc_item_pairs = [
        pa.array([], pa.struct({"text": pa.int64(), "item": pa.string()}))
    ]
    for starts, ends, block_pairs in map(shard.search, blocks):
        np.maximum.at(max_ends, starts, ends)
        doc_item_pairs.append(block_pairs)
    doc_indices, items = pa.concat_arrays(doc_item_pairs).sort(by="text").flatten()
    return to_struct_array(
        n_words=words.counts(),
        spans=_merge_spans(words, np.flatnonzero(max_ends), max_ends[max_ends > 0]),
        items=to_list_array(
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)), items
        ),
    )


def _with_contamination_struct(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationConfig,
    text: str,
    result_col: str,
) -> DataFrame:
    """Add the ``with_contamination`` results as a single struct column named ``result_col``."""
    items = items.toDF("id", "text")
    items = items.select(
        *(col(name).cast("string") for name in items.columns)
    ).distinct()
    words = items.select(split_words("text").alias("words")).select(
        explode("words").alias("word")
    )
    row_size = octet_length(concat_ws("", "id", "text"))
    build_windows = partial(_Windows, window_words=settings.window_words)
    blocks = build_side_table(items, row_size, settings.block_bytes, build_windows)
    search_udf = make_text_udf(
        partial(
            _find_contamination, build_lexicon(words, settings.block_bytes), blocks
        ),
        f"n_words long, spans {_SPANS_TYPE}, items array<string>",
        settings.shard_bytes,
    )

    matches = col(result_col)
    n_hit = aggregate(
        matches["spans"],
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= settings.min_hit_percent * matches["n_words"]
    )
    result = struct(
        matches["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        sort_array(array_compact(array_distinct(matches["items"]))).alias("items"),
        matches["spans"].alias("spans"),
        is_contaminated.alias("contaminated"),
    )
    return docs.withColumn(result_col, search_udf(text)).withColumn(result_col, result)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated`` to every row.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. A document word is a hit if any matching window covers it. ``items`` holds the distinct
    ids of the matched items as sorted strings. ``spans`` holds the maximal runs of hits as
    zero-based, end-exclusive word and character offsets. A document is contaminated if it has at
    least one hit and hits make up at least ``min_hit_percent`` of its words.

    Null and empty texts have no words in either input. An item with a null id produces hits but is
    omitted from ``items``. Duplicate rows get identical results, and input columns with the same
    names as the output columns are replaced.
    """
    result_col = unique_column_name(docs, "found")
    annotated = _with_contamination_struct(
        docs, benchmark.select(item_key, item_text), settings, text, result_col
    )
    return with_struct_fields(annotated, col(result_col)).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Drop the rows that ``with_contamination`` flags as contaminated, leaving the rest unchanged."""
    result_col = unique_column_name(docs, "found")
    annotated = _with_contamination_struct(
        docs, benchmark.select(item_key, item_text), settings, text, result_col
    )
    return annotated.where(~col(result_col)["contaminated"]).drop(result_col)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` found by ``with_contamination`` from ``text``. Null text returns null."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(text).cast("long"))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return when(text.isNotNull(), array_join(clean_segments, ""))

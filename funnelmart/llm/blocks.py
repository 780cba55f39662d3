"""Two strategies for joining data to documents without shuffling the text.

Documents bucketed by block can be cogrouped with only the rows each block needs. Alternatively, a
side table, such as a set of queries, is scanned in full by every task.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from operator import itemgetter
from typing import Generic, TypeVar
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    length,
    octet_length,
    shiftleft,
    spark_partition_id,
)

from funnelmart.llm.arrays import to_list_array, lengths_to_offsets
from funnelmart.llm.frames import ROW_BYTES, make_text_udf
from funnelmart.llm.words import split_normalized_words
from funnelmart.sources.scratch import materialize, materialize_bucketed

Block = TypeVar("Block")


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def materialize_blocks(docs: DataFrame, text: str, block_bytes: int) -> DataFrame:
    """Materialize ``docs`` bucketed by a new ``block`` column, so grouping on it needs no shuffle.

    Consecutive rows share a block id until the block is full. Adjacent partitions get adjacent ids.
    """

    @arrow_udf("long")
    def assign_block_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total_bytes = 0
        for batch in batches:
            offsets = total_bytes + lengths_to_offsets(
                batch.fill_null(0).to_numpy() + ROW_BYTES
            )
            total_bytes = offsets[-1]
            yield pa.array(offsets[:-1] // block_bytes)

    block_index = assign_block_indices.asNondeterministic()(octet_length(text))
    docs_with_block = docs.withColumn(
        "block", shiftleft(block_index, 32) + spark_partition_id()
    )
    return materialize_bucketed(docs_with_block, "block")


@dataclass(frozen=True)
class SideTable(Generic[Block]):
    """A side input that tasks scan one block at a time, each preprocessed by ``prepare``."""

    prepare: Callable[[pa.Table], Block]
    held: Sequence[Block] = ()
    files: Sequence[str] = ()

    def __iter__(self) -> Iterator[Block]:
        yield from self.held
        for file in self.files:
            fs, path = resolve_file_system(unquote(file))
            with fs.open_input_file(path) as source:
                yield self.prepare(pq.ParquetFile(source).read(use_threads=False))


def build_side_table(
    df: DataFrame,
    row_size: Column,
    block_bytes: int,
    prepare: Callable[[pa.Table], Block],
) -> SideTable[Block]:
    """Make ``df`` readable by every task, loading at most one block at a time per task or driver.

    If the total ``row_size`` fits in ``block_bytes``, the rows are serialized in the task closure.
    Larger tables are written once to the shared scratch directory.
    """
    df = materialize(df)
    num_blocks = ceil(
        (df.agg(F.sum(row_size + ROW_BYTES)).first()[0] or 0) / block_bytes
    )
    if num_blocks > 1:
        return SideTable(
            prepare, files=materialize(df.repartition(num_blocks)).inputFiles()
        )
    return SideTable(prepare, held=[prepare(df.toArrow())] if num_blocks else [])


def split_words(text: Column | str) -> Column:
    """Tokenize a text column with ``split_normalized_words`` into an array of binary values."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        return to_list_array(words.first, words.distinct.take(words.ids))

    return make_text_udf(tokenize, "array<binary>")(text)


@dataclass(frozen=True)
class Lexicon:
    """An arbitrarily large word set for membership lookups inside tasks."""

    blocks: SideTable[pa.ChunkedArray]

    def has(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the ``words`` that are in the lexicon."""
        mask = np.zeros(len(words), bool)
        for block in self.blocks:
            mask |= pc.is_in(words, block).to_numpy(zero_copy_only=False)
        return mask


def build_lexicon(df: DataFrame, block_bytes: int) -> Lexicon:
    """Build a lexicon from the distinct values of the ``word`` column."""
    distinct_words = df.select("word").distinct()
    return Lexicon(
        build_side_table(
            distinct_words, length("word"), block_bytes, itemgetter("word")
        )
    )

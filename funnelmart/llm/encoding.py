"""Corpus-scale SentencePiece encoding and decoding.

A corpus has far fewer distinct words than total words, so the lattice is solved once per distinct
word. To join the results back without shuffling the text or a row per word occurrence, documents
are bucketed into blocks of several megabytes. Each block emits its distinct words, is cogrouped
with only their token ids, and concatenates them per document. Neither the corpus vocabulary nor
the occurrences of a frequent word are ever collected in one place.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    get,
    length,
    lit,
    make_valid_utf8,
    sequence,
    shiftleft,
    shiftright,
    split,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from funnelmart.llm.arrays import to_list_array
from funnelmart.llm.blocks import materialize_blocks
from funnelmart.llm.frames import MEGABYTE, rename_columns_by_position, slice_texts
from funnelmart.llm.lattice import encode_words
from funnelmart.llm.pieces import Pieces
from funnelmart.sources.scratch import eager_shuffle_cleanup, materialize

_SLICE_BYTES = 2 * MEGABYTE
# A word's lattice edges take about 150x its size. This limit lets a task group them in memory.
_WORD_BYTES_PER_TASK = MEGABYTE // 2


def _build_word_block_bitmaps(blocks: DataFrame, pieces: Pieces) -> DataFrame:
    """Build a ``users`` bitmap of the blocks containing each ``word``, per 64-block ``shelf``."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["block"], block))
                slices = slice_texts(texts, _SLICE_BYTES)
                word_chunks = [
                    pieces.pre_tokens(texts[text_slice]).distinct
                    for text_slice in slices
                ]
                words = pa.chunked_array(word_chunks).unique()
                yield pa.record_batch(
                    {"word": words, "block": np.full(len(words), block)}
                )

    block_bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("block") % 64).cast("int")
    )
    return (
        blocks.mapInArrow(extract_distinct_words, "word binary, block long")
        .groupBy("word", shiftright("block", 6).alias("shelf"))
        .agg(bit_or(block_bit).alias("users"))
    )


def _encode_block_words(word_bitmaps: DataFrame, pieces: Pieces) -> DataFrame:
    """Encode the words and return one (``block``, ``ids``) row per distinct word in each block."""
    word_bytes = word_bitmaps.agg(F.sum(length("word"))).first()[0] or 0
    parallelism = word_bitmaps.sparkSession.sparkContext.defaultParallelism
    by_word = word_bitmaps.repartition(
        max(ceil(word_bytes / _WORD_BYTES_PER_TASK), parallelism), "word"
    )
    encodings = encode_words(
        by_word.select("word").distinct().sortWithinPartitions("word"), pieces
    )
    return (
        materialize(by_word.join(encodings.hint("merge"), "word").drop("word"))
        .withColumn("place", explode(sequence(lit(0), lit(63))))
        .where(bit_get("users", "place") == 1)
        .select((shiftleft("shelf", 6) + col("place")).alias("block"), "ids")
    )


def with_token_ids(
    docs: DataFrame,
    pieces: Pieces,
    text: str = "text",
    block_bytes: int = 16 * MEGABYTE,
) -> DataFrame:
    """Add ``token_ids``, each text's optimal segmentation into ``pieces``, without special tokens.

    A null or empty text has no tokens. Long texts are not truncated, duplicate rows each get their
    ids, and an existing ``token_ids`` column is replaced. A task holds one block in memory at a
    time: about ``block_bytes`` of text plus the other columns of those rows.
    """
    input_docs = docs.drop("token_ids")
    renamed_docs = rename_columns_by_position(input_docs)
    text_col = renamed_docs.columns[input_docs.columns.index(text)]
    blocks = materialize_blocks(renamed_docs, text_col, block_bytes)
    with eager_shuffle_cleanup(docs.sparkSession):
        word_bitmaps = materialize(
            _build_word_block_bitmaps(
                blocks.select("block", col(text_col).alias("text")), pieces
            )
        )
        block_encodings = _encode_block_words(word_bitmaps, pieces)

    def assemble_token_ids(block_docs: pa.Table, encoded_words: pa.Table) -> pa.Table:
        encodings = encoded_words["ids"].combine_chunks()
        vocabulary = pieces.spell(encodings)
        token_chunks = []
        for texts in block_docs[text_col].chunks:
            for text_slice in slice_texts(texts, _SLICE_BYTES):
                words = pieces.pre_tokens(texts[text_slice])
                word_tokens = encodings.take(words.places_in(vocabulary))
                token_chunks.append(
                    to_list_array(
                        word_tokens.offsets.to_numpy()[words.first], word_tokens.values
                    )
                )
        return block_docs.drop_columns("block").append_column(
            "token_ids", pa.chunked_array(token_chunks)
        )

    schema = (
        blocks.drop("block")
        .withColumn("token_ids", lit(None).cast("array<int>"))
        .schema
    )
    cogrouped = blocks.groupBy("block").cogroup(block_encodings.groupBy("block"))
    return cogrouped.applyInArrow(assemble_token_ids, schema).toDF(
        *input_docs.columns, "token_ids"
    )


def decode(token_ids: Column | str, pieces: Pieces) -> Column:
    """Decode an array of token ids to text. A null array returns null.

    Special tokens, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 sequences are
    replaced with U+FFFD.
    """
    hex_pieces = split(
        lit(",".join(piece.hex() for piece in pieces.spellings.to_pylist())), ","
    )
    decoded_bytes = unhex(
        array_join(transform(token_ids, lambda token_id: get(hex_pieces, token_id)), "")
    )

    def strip_leading_space(text: Column) -> Column:
        return substr(text, when(substring(text, 1, 1) == b" ", 2).otherwise(1))

    # Bind the bytes through transform() so they are decoded once despite being referenced twice.
    return make_valid_utf8(
        transform(array(decoded_bytes), strip_leading_space)[0].cast("string")
    )

"""Ranked lexical search: retrieve the top-k documents for each query by BM25 score.

The first pass computes corpus statistics and the document frequency of each query term. In the
second, each task splits its documents into shards, indexes their query-term vectors in an
``FpTree``, and runs every query against it. Documents and postings are never shuffled, so frequent
terms and duplicates cause no skew. Each task emits only its local top-k for a query, and its later
shards must beat those scores.

Scores are integers, so scores and ties are reproducible on any cluster.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    isnull,
    length,
    lit,
    log,
    row_number,
    struct,
)
from pyspark.sql.types import LongType, StructType

from funnelmart.llm.arrays import lengths_to_offsets
from funnelmart.llm.blocks import Lexicon, build_lexicon, build_side_table, split_words
from funnelmart.llm.fp_tree import Vectors, frequency_ranks, build_fp_trees
from funnelmart.llm.frames import MEGABYTE, slice_texts
from funnelmart.llm.words import split_normalized_words
from funnelmart.operators.joins import lookup
from funnelmart.sources.scratch import materialize

_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class RankingConfig:
    """Scoring parameters and batch sizes for BM25 search.

    ``saturation_tenths`` and ``length_percent`` are BM25's k1 and b. The size settings don't affect
    the result: each tree serves ``queries_per_tree`` queries over one shard, and is split if it
    would exceed ``tree_counts`` counts. Queries beyond ``block_bytes`` are read from shared storage.
    """

    results: int = 10
    saturation_tenths: int = 8
    length_percent: int = 90
    shard_bytes: int = 8 * MEGABYTE
    block_bytes: int = 16 * MEGABYTE
    queries_per_tree: int = 256
    tree_counts: int = 1 << 24

    def __post_init__(self):
        if (
            self.results < 1
            or self.saturation_tenths < 0
            or not 0 <= self.length_percent <= 100
        ):
            raise ValueError(
                "ask for a result or more, with k1 from 0 up and b from 0 to 100"
            )


class _IndexShard:
    """Document ``lengths`` and term-frequency ``vectors`` over the query ``terms`` in one shard."""

    def __init__(self, texts: pa.Array, lexicon: Lexicon):
        words = split_normalized_words(texts)
        is_query_term = lexicon.has(words.distinct)
        hits = np.flatnonzero(is_query_term[words.ids])
        term_ids = (np.cumsum(is_query_term) - 1)[words.ids[hits]]
        doc_term_keys, counts = np.unique(
            words.owners()[hits] << 32 | term_ids, return_counts=True
        )
        offsets = np.searchsorted(doc_term_keys >> 32, np.arange(len(texts) + 1))
        self.lengths = words.counts()
        self.terms = words.distinct.filter(is_query_term)
        self.vectors = Vectors(offsets, doc_term_keys % (1 << 32), counts)

    def search(
        self,
        queries: pa.RecordBatch,
        length_norms: np.ndarray,
        top_scores: np.ndarray,
        tree_counts: int,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query indices, document indices and scores for hits that enter ``top_scores``."""
        term_lists = queries["weighted"]
        term_ids = (
            pc.index_in(term_lists.flatten().field("word"), self.terms)
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(term_ids >= 0)
        ranks = frequency_ranks(
            self.vectors, np.isin(np.arange(len(self.terms)), term_ids)
        )
        split_points = np.searchsorted(
            matched, lengths_to_offsets(term_lists.value_lengths().to_numpy())[1:-1]
        )
        weights = np.split(
            term_lists.flatten().field("weight").to_numpy()[matched], split_points
        )
        query_term_ranks = np.split(ranks[term_ids[matched]], split_points)
        for tree in build_fp_trees(
            self.vectors.renumbered(ranks), length_norms, tree_counts
        ):
            doc_indices, scores = zip(
                *map(tree.search, query_term_ranks, weights, top_scores)
            )
            query_indices = np.repeat(
                np.arange(len(queries)), list(map(len, doc_indices))
            )
            yield query_indices, np.concatenate(doc_indices), np.concatenate(scores)


def _count_document_frequencies(
    docs: DataFrame, lexicon: Lexicon, settings: RankingConfig
) -> DataFrame:
    """Count the ``documents`` that contain each query ``word``.

    The row with a null word holds the corpus totals: the number of documents with at least one
    term, and their combined ``length``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], settings.shard_bytes // 4 + 1):
                shard = _IndexShard(batch["text"][row_slice], lexicon)
                doc_freqs = np.bincount(shard.vectors.terms)
                columns = {
                    "word": pa.concat_arrays([shard.terms, pa.nulls(1, pa.binary())]),
                    "documents": np.append(doc_freqs, np.count_nonzero(shard.lengths)),
                    "length": np.append(np.zeros_like(doc_freqs), shard.lengths.sum()),
                }
                yield pa.record_batch(columns)

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, documents long, length long"
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def _weight_query_terms(
    query_terms: DataFrame, doc_freqs: DataFrame, num_docs: int
) -> DataFrame:
    """Collect the terms with a positive IDF weight, and their weights, for each query ``item``."""
    idf = log(lit(2.0 * num_docs + 2) / (2 * col("documents") + 1))
    weights = doc_freqs.select("word", floor(_WEIGHT_SCALE * idf).alias("weight"))
    weighted_terms = lookup(
        query_terms.distinct(), weights.where(col("weight") > 0), ["word"], "inner"
    )
    return weighted_terms.groupBy("item").agg(
        collect_list(struct("word", "weight")).alias("weighted"),
        F.sum(length("word") + 12).alias("size"),
    )


def retrieve_top_documents(
    docs: DataFrame,
    queries: DataFrame,
    settings: RankingConfig = RankingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return the ``item_id``, ``rank``, ``doc_id`` and ``score`` of each query's top documents.

    A term is a run of letters, digits and non-ASCII characters, with A to Z lowercased. Let N be the
    document count, L the corpus length in terms, df a query term's document frequency, and tf its
    frequency in a document of n terms. Using floor division, each distinct query term contributes::

        floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + k * m))

    where k is ``saturation_tenths``, b is ``length_percent`` and ``m = 100 - b + b * n * N // L``.
    Only positive scores are returned. Ties are broken by ascending key, with nulls first.

    Null and empty texts have no terms and are excluded from N. Long texts are not truncated.
    Duplicate rows count as separate documents, whereas rows that share an item key, including null,
    form one query. Other columns are ignored. If either input is empty, the result is empty.
    """
    docs = docs.select(col(key).alias("doc_id"), col(text).cast("string").alias("text"))
    tokenized_queries = queries.select(
        col(item_key).alias("item"), split_words(item_text).alias("words")
    )
    query_terms = materialize(
        tokenized_queries.select("item", explode("words").alias("word"))
    )
    lexicon = build_lexicon(query_terms, settings.block_bytes)
    doc_freqs = materialize(_count_document_frequencies(docs, lexicon, settings))
    _, num_docs, total_length = doc_freqs.where(isnull("word")).first() or (None, 0, 0)

    def batch_queries(block: pa.Table) -> list[pa.RecordBatch]:
        return block.combine_chunks().to_batches(settings.queries_per_tree)

    def compute_length_norm(doc_length: int) -> int:
        relative_length = (
            settings.length_percent * doc_length * num_docs // max(total_length, 1)
        )
        return settings.saturation_tenths * (
            100 - settings.length_percent + relative_length
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = defaultdict(
            lambda: np.zeros((settings.queries_per_tree, settings.results), int)
        )
        for batch in batches:
            for row_slice in slice_texts(batch["text"], settings.shard_bytes):
                rows = batch[row_slice]
                rows = rows.take(
                    pc.array_sort_indices(rows["doc_id"], null_placement="at_start")
                )
                shard = _IndexShard(rows["text"], lexicon)
                length_norms = np.array(
                    list(map(compute_length_norm, shard.lengths.tolist())), np.int64
                )
                for batch_id, query_batch in enumerate(
                    query_batch for block in query_blocks for query_batch in block
                ):
                    hits = shard.search(
                        query_batch,
                        length_norms,
                        top_scores[batch_id],
                        settings.tree_counts,
                    )
                    for query_indices, doc_indices, scores in hits:
                        keys = query_batch["item"].take(query_indices), rows[
                            "doc_id"
                        ].take(doc_indices)
                        yield pa.record_batch([*keys, scores], schema.names)

    weighted_queries = _weight_query_terms(query_terms, doc_freqs, num_docs)
    query_blocks = build_side_table(
        weighted_queries, col("size"), settings.block_bytes, batch_queries
    )
    schema = (
        StructType()
        .add("item_id", query_terms.schema["item"].dataType)
        .add("doc_id", docs.schema["doc_id"].dataType)
        .add("score", LongType())
    )
    rank_window = Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    return (
        docs.mapInArrow(search_partition, schema)
        .select(
            "item_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        .where(col("rank") <= settings.results)
    )

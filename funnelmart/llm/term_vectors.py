"""Exact term counts per language and source, computed from ``CountVectorizer`` sparse vectors.

Vectorizers are fitted per language, with a minimum document frequency and no vocabulary size limit.
A fitted vocabulary is collected to the driver and broadcast, so it must stay small. The terms of a
large language are therefore hash-partitioned into shards (the ``share`` column), with one
vectorizer per shard. Terms are filtered independently, so the shard count does not affect results.
A small language alone would underutilize the cluster, so small languages run concurrently within
the same memory budget.

As in ``Summarizer``, vectors are summed within each task and then across tasks. Here, however, the
sums stay sparse and integer-valued, and are split into stripes of terms to bound memory per task.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    split,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_struct_array,
)
from funnelmart.llm.frames import MEGABYTE, slice_texts, slices_by_size, make_text_udf
from funnelmart.llm.words import Buffer, split_words
from funnelmart.operators.joins import lookup
from funnelmart.session import run_concurrently
from funnelmart.sources.files import TemporaryFolder
from funnelmart.sources.scratch import (
    eager_shuffle_cleanup,
    materialize,
    create_scratch_folder,
    get_shared_folder,
)

# Lowercases A-Z and maps every non-letter ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_INT = 2**31 - 1
# Memory overhead per vocabulary term, and the vocabulary bytes that each sampled term represents.
_TERM_BYTES, _SAMPLED_BYTES = 100, 8192
_SLICE_BYTES = MEGABYTE // 4
_LANGUAGE_BATCH_SIZE = 8
_SPARSE_VECTOR_SCHEMA = "stripe long, places array<int>, counts array<long>"


class _TermOccurrences:
    """Term occurrences in a batch of texts, with each one's text, hash and space-terminated bytes."""

    def __init__(self, texts: pa.Array):
        raw = Buffer.of(texts, after=b" " * 8)
        buffer = Buffer(
            np.frombuffer(raw.data.tobytes().translate(_NORMALIZATION_TABLE), "u1"),
            raw.offsets,
        )
        boundaries = np.flatnonzero(np.diff(buffer.data == 32, prepend=True))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        boundaries[1::2] += 1
        self._spaced = buffer.between(boundaries)
        self.sizes = ends - starts
        self.first = np.searchsorted(starts, buffer.offsets)

        # Hashing only the first and last eight bytes of a term is good enough for partitioning.
        uint64_view = np.ndarray(
            max(len(buffer.data) - 7, 0), "<u8", buffer.data, strides=1
        )
        pad_bits = (8 * np.maximum(8 - self.sizes, 0)).astype(np.uint64)
        head, tail = (
            uint64_view[np.stack((starts, np.maximum(starts, ends - 8)))]
            << pad_bits
            >> pad_bits
        )
        self.hashes = (
            (head * _HASH_MULTIPLIER + tail) * _HASH_MULTIPLIER >> np.uint64(32)
        ).view(np.int64)

    def spaced(self, indices: np.ndarray) -> pa.Array:
        return self._spaced.take(2 * indices)


def _sample_terms(texts: pa.Array) -> pa.Array:
    """Sample terms by hash, weighted by size, and return all occurrences of the sampled terms."""
    terms = _TermOccurrences(texts)
    sampled = np.flatnonzero(
        terms.hashes * _SAMPLED_BYTES >> 32 < terms.sizes + _TERM_BYTES
    )
    return to_list_array(np.searchsorted(sampled, terms.first), terms.spaced(sampled))


def _plan_vocabularies(
    docs: DataFrame, min_doc_freq: int, max_vocab_bytes: int
) -> DataFrame:
    """Return a ``folder`` ID, shard count and estimated ``size`` for each eligible ``lang``."""
    sample_udf = make_text_udf(_sample_terms, "array<binary>", _SLICE_BYTES)
    vocab_sizes = (
        docs.withColumn("terms", sample_udf("text"))
        .select("lang", explode("terms").alias("term"))
        .groupBy("lang", "term")
        .count()
        .where(col("count") >= min_doc_freq)
        .groupBy("lang")
        .agg(
            F.sum(greatest(length("term") + _TERM_BYTES, lit(_SAMPLED_BYTES))).alias(
                "size"
            )
        )
    )
    eligible_languages = (
        docs.groupBy("lang").count().where(col("count") >= min_doc_freq)
    )
    return eligible_languages.join(vocab_sizes, "lang", "left").select(
        "lang",
        monotonically_increasing_id().alias("folder"),
        greatest(F.ceil(col("size") / max_vocab_bytes), lit(1)).alias("shares"),
        coalesce("size", lit(_SAMPLED_BYTES)).alias("size"),
    )


def batch_languages(
    languages: Iterable[Row], max_vocab_bytes: int
) -> Iterator[list[Row]]:
    """Yield small batches whose total ``size`` fits the budget; oversized languages run alone."""
    batch = []
    for language in languages:
        total_size = language.size + sum(other.size for other in batch)
        if batch and (
            total_size > max_vocab_bytes or len(batch) == _LANGUAGE_BATCH_SIZE
        ):
            yield batch
            batch = []
        batch.append(language)
    if batch:
        yield batch


def _partition_terms(texts: pa.Array, shares: pa.Array) -> pa.Array:
    """Hash-partition each text into space-delimited ``terms``, one entry per non-empty shard."""
    terms = _TermOccurrences(texts)
    text_indices = lengths_to_parent_indices(np.diff(terms.first))
    shard_ids = terms.hashes * shares.to_numpy()[text_indices] >> 32
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    keys = (text_indices << 32 | shard_ids)[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    _, term_offsets, data = terms.spaced(order).buffers()
    group_offsets = np.frombuffer(term_offsets, np.int32)[
        np.append(group_starts, len(order))
    ]
    joined = pa.StringArray.from_buffers(
        len(group_starts), pa.py_buffer(group_offsets), data
    )
    parts = to_struct_array(share=keys[group_starts] % (1 << 32), terms=joined)
    offsets = lengths_to_offsets(
        np.bincount(keys[group_starts] >> 32, minlength=len(texts))
    )
    return to_list_array(offsets, parts.take(np.argsort(keys[group_starts])))


def _partition_terms_column(text: Column, shares: Column | str) -> Column:
    partition_udf = make_text_udf(
        _partition_terms, "array<struct<share: long, terms: string>>", _SLICE_BYTES
    )
    return partition_udf(text, shares).alias("parts")


def _build_surrogate_documents(
    batches: Iterator[pa.RecordBatch], min_doc_freq: int
) -> Iterator[pa.Array]:
    """Reduce each slice of documents to at most ``min_doc_freq`` surrogate documents.

    Each term keeps its document frequency, capped at ``min_doc_freq``, so the same terms qualify.
    """
    for texts in (batch["terms"] for batch in batches):
        for text_slice in slice_texts(texts, 8 * MEGABYTE):
            terms = split_words(texts[text_slice], b" \n")
            pairs = np.sort(terms.owners() << 32 | terms.ids)
            doc_freqs = np.bincount(
                pairs[np.diff(pairs, prepend=-1) > 0].astype(np.uint32)
            )
            surrogate_ids, term_ids = np.nonzero(
                doc_freqs > np.arange(min_doc_freq)[:, None]
            )
            surrogate_terms = terms.distinct.take(term_ids).cast(pa.string())
            del terms, pairs
            yield to_list_array(
                lengths_to_offsets(np.bincount(surrogate_ids)), surrogate_terms
            )


def _condense_documents(docs: DataFrame, min_doc_freq: int) -> DataFrame:
    """Condense ``docs`` into surrogate documents, each an array of ``terms``."""

    def condense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for surrogates in _build_surrogate_documents(batches, min_doc_freq):
            yield pa.record_batch([surrogates], ["terms"])

    return docs.select("terms").mapInArrow(condense, "terms array<string>")


def _condense_and_partition_terms(
    docs: DataFrame, min_doc_freq: int, shares: int
) -> DataFrame:
    """Build surrogate documents and hash-partition each into space-delimited ``terms`` per shard.

    The two steps are fused because each Python operator in a task needs its own process and memory.
    """

    def condense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for surrogates in _build_surrogate_documents(batches, min_doc_freq):
            texts = pc.binary_join(surrogates, " ")
            for i in range(len(texts)):
                parts = _partition_terms(texts[i : i + 1], pa.array([shares]))
                yield pa.RecordBatch.from_struct_array(parts.flatten())

    return docs.select("terms").mapInArrow(condense, "share long, terms string")


def _fit_vectorizer(
    docs: DataFrame, min_doc_freq: int, shares: int
) -> CountVectorizerModel:
    """Fit a vectorizer on one of ``shares`` shards, keeping terms that meet ``min_doc_freq``.

    ``CountVectorizer`` is slow and uses 32-bit counts, so the documents are condensed twice first:
    within their existing partitions, and again after a shuffle that co-locates identical terms.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = _condense_and_partition_terms(
        docs, min_doc_freq, min(4 * num_partitions * shares, _MAX_INT)
    )
    repartitioned = parts.repartition("share").sortWithinPartitions("share")
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="vector", minDF=min_doc_freq, vocabSize=_MAX_INT
    )
    return vectorizer.fit(_condense_documents(repartitioned, min_doc_freq))


def _compute_partial_sums(
    docs: DataFrame, model: CountVectorizerModel, num_stripes: int
) -> DataFrame:
    """Sum the sparse count vectors by ``source`` and ``stripe`` within each slice of documents."""

    def sum_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sources = batch["source"].dictionary_encode()
        indices = batch["indices"]
        position, stripe = np.divmod(indices.flatten().to_numpy(), num_stripes)
        group_key = np.repeat(
            sources.indices.to_numpy() * np.int64(num_stripes), indices.value_lengths()
        )
        entries = pa.table(
            {"key": group_key + stripe << 24 | position, "n": batch["values"].flatten()}
        )
        summed = entries.group_by("key", use_threads=False).aggregate([("n", "sum")])
        keys = summed["key"].to_numpy()
        counts = summed["n_sum"].to_numpy().astype(np.int64)
        group_key, position = np.divmod(keys[order := np.argsort(keys)], 1 << 24)
        offsets = np.flatnonzero(np.diff(group_key, prepend=-1, append=-2))
        source, stripe = np.divmod(group_key[offsets[:-1]], num_stripes)
        list_columns = to_list_array(offsets, position.astype(np.int32)), to_list_array(
            offsets, counts[order]
        )
        columns = [sources.dictionary.take(source), stripe, *list_columns]
        return pa.record_batch(columns, ["source", "stripe", "places", "counts"])

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["indices"].value_lengths().to_numpy()
            yield from (
                sum_batch(batch[part])
                for part in slices_by_size(8 * sizes, 8 * MEGABYTE)
            )

    vectors = model.transform(docs.withColumn("terms", split("terms", " ")))
    unwrapped = vectors.withColumn("vector", unwrap_udt("vector"))
    entries = unwrapped.select("source", "vector.indices", "vector.values")
    return entries.mapInArrow(sum_slices, f"source string, {_SPARSE_VECTOR_SCHEMA}")


def _merge_partial_sums(partial_sums: DataFrame, stripe_size: int) -> DataFrame:
    """Aggregate ``partial_sums`` by language, source and stripe."""

    def merge(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(stripe_size, np.int64)
        for batch in batches:
            np.add.at(
                sums,
                *(batch[name].flatten().to_numpy() for name in ("places", "counts")),
            )
        indices = np.flatnonzero(sums).astype(np.int32)
        row = [*(value.as_py() for value in key), indices, sums[indices], sums.sum()]
        yield pa.record_batch([[value] for value in row], to_arrow_schema(schema))

    schema = StructType.fromDDL(
        f"lang string, source string, {_SPARSE_VECTOR_SCHEMA}, total long"
    )
    return materialize(
        partial_sums.groupBy("lang", "source", "stripe").applyInArrow(merge, schema)
    )


def count_terms(
    docs: DataFrame, min_doc_freq: int, max_vocab_bytes: int, stripe_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each language's vocabulary and its term counts, both per source and overall.

    ``docs`` has ``lang``, ``source`` and ``text`` columns; only ``text`` is nullable. A term is a
    run of letters and non-ASCII characters, with A-Z lowercased. The first DataFrame lists the
    ``terms`` found in at least ``min_doc_freq`` documents of a ``lang``, with up to ``stripe_size``
    terms per zero-based ``stripe``. The second holds a sparse vector per ``source`` and stripe:
    term indices (``places``), their ``counts`` and the ``total``. Rows with a null source aggregate
    all sources.

    The vectorizers in memory at any one time total about ``max_vocab_bytes``. Each takes a few
    Spark jobs, so this scales to hundreds of languages, not millions.
    """
    spark = docs.sparkSession
    languages = materialize(_plan_vocabularies(docs, min_doc_freq, max_vocab_bytes))
    parts = _partition_terms_column(make_valid_utf8("text"), "shares")
    sharded_df = lookup(docs, languages, ["lang"], "inner").select(
        "folder", "source", parts
    )
    sharded_df = sharded_df.select("folder", "source", inline("parts")).hint(
        "rebalance", "folder", "share"
    )
    staging = TemporaryFolder(spark, get_shared_folder(spark), "funnelmart-terms")
    with eager_shuffle_cleanup(spark):
        sharded_df.write.parquet(
            staging.path, mode="append", partitionBy=["folder", "share"]
        )

    vocab_path = create_scratch_folder(spark, "vocabulary")
    sums_path = create_scratch_folder(spark, "sums")

    def count_language(language: Row) -> None:
        stripe_offset = 0
        for shard in range(language.shares):
            if not staging.exists(
                partition := f"folder={language.folder}/share={shard}"
            ):
                continue
            shard_df = spark.read.schema("source string, terms string").parquet(
                f"{staging.path}/{partition}"
            )
            model = _fit_vectorizer(shard_df, min_doc_freq, language.shares)
            terms = model.vocabulary
            if not (num_stripes := ceil(len(terms) / stripe_size)):
                continue
            term_lists = [terms[i::num_stripes] for i in range(num_stripes)]
            stripes_df = spark.createDataFrame(
                pa.table({"stripe": range(num_stripes), "terms": term_lists})
            )
            key_columns = {
                "lang": lit(language.lang),
                "stripe": col("stripe") + stripe_offset,
            }
            for df, path in (stripes_df, vocab_path), (
                _compute_partial_sums(shard_df, model, num_stripes),
                sums_path,
            ):
                df.withColumns(key_columns).write.parquet(f"{path}/{partition}")
            stripe_offset += num_stripes

    def read_shards(path: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)

    for batch in batch_languages(
        languages.orderBy("size").toLocalIterator(), max_vocab_bytes
    ):
        run_concurrently(
            spark, *(partial(count_language, language) for language in batch)
        )
    staging.remove()
    vocab_df = read_shards(vocab_path, "lang string, stripe long, terms array<string>")
    by_source = _merge_partial_sums(
        read_shards(sums_path, f"lang string, source string, {_SPARSE_VECTOR_SCHEMA}"),
        stripe_size,
    )
    by_language = _merge_partial_sums(
        by_source.withColumn("source", lit(None).cast("string")), stripe_size
    )
    return vocab_df, by_source.union(by_language)

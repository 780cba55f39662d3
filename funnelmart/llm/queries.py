"""Queries that run each corpus operator on a data directory with its production settings.

The directory holds these Parquet tables: ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic) for a subset of the documents, ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnull,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from funnelmart.llm import quality, toxicity, url_filter, warc
from funnelmart.llm.decontamination import with_contamination
from funnelmart.llm.divergence import audit_sources
from funnelmart.llm.encoding import decode, with_token_ids
from funnelmart.llm.licenses import with_licenses
from funnelmart.llm.pieces import Pieces
from funnelmart.llm.repeats import with_repeats
from funnelmart.llm.search import retrieve_top_documents
from funnelmart.llm.sharding import assign_shards, write_shards
from funnelmart.llm.simhash import near_duplicate_groups
from funnelmart.llm.token_counts import with_token_counts
from funnelmart.llm.url_examples import build_weakly_labelled_examples
from funnelmart.llm.url_filter import ALLOW, BLOCK, Rule
from funnelmart.sources.scratch import materialize, create_scratch_folder

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SHARDS = 16


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return a predicate for the third of documents held out to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_rules(spark: SparkSession, data_dir: str) -> quality.QualityRules:
    """Train quality rules on the labelled documents."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return quality.train_quality_rules(_read_texts(spark, data_dir), labels_df)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels_df = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return toxicity.train_toxicity_model(_read_texts(spark, data_dir), labels_df)


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to a URL model.

    The model is trained on ``labelled_df`` (``url``, ``blocked``). If that is omitted, it is trained
    on weak labels derived from the pages themselves.
    """
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(
        build_weakly_labelled_examples(pages_df) if labelled_df is None else labelled_df
    )
    classified_df = url_filter.classify_urls(pages_df, model, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shards and return each document's shard and slot, with a size and checksum to verify it.

    Shards are written to the new directory ``output_dir``, or to a scratch directory, and read back
    to build the manifest. The size includes a trailing separator byte, and a null text is treated as
    empty. The ``law`` column records that shards are balanced by row count. Adding a shard would
    reassign most rows, so ``grown_shard`` is null.
    """
    shard_dir = output_dir or f"{create_scratch_folder(spark, 'shards')}/documents"
    sharded_df = assign_shards(_read_texts(spark, data_dir), SHARDS)
    write_shards(sharded_df, shard_dir)
    stored_df = spark.read.schema(sharded_df.schema).parquet(shard_dir)
    text = coalesce("text", lit(""))
    return stored_df.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic and flag those in the holdout set."""
    scored_df = toxicity.with_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "worst_window",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest doc id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's tokens using the SentencePiece model at ``model_path``."""
    return with_token_counts(
        _read_texts(spark, data_dir), Pieces.load(model_path)
    ).drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's governing license and all matches of license names or text."""
    return with_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "license",
        "license_category",
        size("license_matches").cast("long").alias("n_matches"),
        "license_matches",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back the record metadata. Fails on any invalid record."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records_df = warc.resolve_revisits(
        materialize(warc.read_warc(spark, archive_dir, with_payload=False))
    )
    error_message = concat_ws(" ", "problem", lit("at"), "file", "offset")
    validated_df = records_df.where(
        isnull(assert_true(isnull("problem"), error_message))
    )
    return validated_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, with a digest of which items those are."""
    overlap_df = with_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    return quality.with_quality(
        _read_texts(spark, data_dir), quality_rules(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as token ids. ``restores`` flags whether the text round-trips."""
    pieces = Pieces.load(model_path)
    return with_token_ids(_read_texts(spark, data_dir), pieces).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        (decode("token_ids", pieces) == coalesce("text", lit(""))).alias("restores"),
        "token_ids",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language, and its distinctive terms."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are lexically closest to each benchmark item."""
    return retrieve_top_documents(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passage metrics and a digest of its deduplicated bytes."""
    return with_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("rest", 256).alias("kept_sha256"),
    )

"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes a session, the previous stage's output, and the input directory, from which it
reads labelled examples or the benchmark. The first four stages only filter rows, preserving all
columns and values. Null or empty texts are dropped in the first stage, and duplicate rows in the
third. All stages accept an empty DataFrame. Every stage processes each text in full, without
truncation, so memory usage is proportional to the longest document.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from funnelmart import build_session
from funnelmart.llm.decontamination import drop_contaminated
from funnelmart.llm.encoding import with_token_ids
from funnelmart.llm.pieces import Pieces
from funnelmart.llm.quality import drop_low_quality
from funnelmart.llm.queries import read_corpus_table, quality_rules, toxicity_model
from funnelmart.llm.simhash import drop_near_duplicates
from funnelmart.llm.toxicity import drop_toxic
from funnelmart.sources.files import TemporaryFolder
from funnelmart.sources.scratch import (
    discarding_intermediates,
    eager_shuffle_cleanup,
    get_shared_folder,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and junk documents."""
    return drop_low_quality(docs, quality_rules(spark, sf_dir))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic passage."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and add the token count as ``n_tokens``.

    Existing columns with these two names are overwritten. A null or empty text has no tokens.
    """
    encoded = with_token_ids(docs, Pieces.load()).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet.

    Checkpoints go to the shared checkpoint directory. Each is deleted once the next is complete.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(
            spark, get_shared_folder(spark), f"funnelmart-{name}"
        )
        with discarding_intermediates(), eager_shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(f"{stage_dir.path}/rows")
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()

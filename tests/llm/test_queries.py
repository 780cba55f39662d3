"""Table-level tests for the corpus queries and pipeline."""

import hashlib
import math
import random
import re
import zlib

import duckdb
import pytest
import xxhash
from pyspark.sql.functions import array_contains, col, lit

import corpus_pipeline
from funnelmart.llm import queries
from funnelmart.llm.encoding import decode
from funnelmart.llm.pieces import Pieces
from funnelmart.llm.sharding import assign_shards
from funnelmart.llm.url_examples import SUSPECT_TERMS
from funnelmart.plain_sql import statement
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, collect_by_key, make_df, collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose("benchmark item", 30)
CLEAN_DOCS = {doc_id: prose(doc_id, 80 + doc_id) for doc_id in range(150)} | {
    150: f"{prose(150, 20_000)} {BENCHMARK_ITEM}"
}
# Documents that each stage should drop. "snarf" is a placeholder for a toxic word.
REJECTED_DOCS_BY_STAGE = {
    "quality_rules": {200 + i: prose(200 + i).replace(" ", " ### ") for i in range(40)}
    | dict(enumerate(EDGE_CASE_TEXTS, 250)),
    "toxicity": {
        doc_id: f"{prose(doc_id)} snarf {prose(-doc_id, 9)} snarf"
        for doc_id in range(300, 360)
    },
    "simhash_near_dedup": {
        400: CLEAN_DOCS[5],
        401: CLEAN_DOCS[6].replace(" ", "\t"),
        402: f"{CLEAN_DOCS[150]} x",
    },
    "benchmark_decontamination": {500: f"{prose(500)} {BENCHMARK_ITEM}"},
}


def generate_url(seed):
    rng = random.Random(seed)
    parts = (
        ["http://", "HTTPS://", "x://", "//"],
        ["", "", "www.", "my", "É."],
        ["example.net", "EXAMPLE.com", "net", "a.org", "org:80"],
        [
            "",
            "/",
            "/en/",
            "/en/",
            "/en",
            "/de/",
            "/de/",
            "/fr/",
            "/fr/",
            "/FR/",
            "?/en/",
        ],
        ["", "x", "#/de/", "?a=http://b.net/"],
    )
    return "".join(map(rng.choice, parts)) if seed % 50 else None


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = [
        pair
        for group in (CLEAN_DOCS, *REJECTED_DOCS_BY_STAGE.values())
        for pair in group.items()
    ]
    labels = [
        (doc_id, int(doc_id // 100 != 2), int(doc_id // 100 == 3))
        for doc_id, _ in texts
        if doc_id % 5
    ]
    pages = [(doc_id, generate_url(doc_id), text) for doc_id, text in texts]
    docs = [
        (doc_id, text, None, f"site {doc_id % 3}", None)
        for doc_id, text in texts + texts[:3]
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (DOCS_SCHEMA, docs),
        "labels": ("doc_id long, quality int, toxic int", labels),
        "benchmark": (
            "item_id long, text string",
            [(9, BENCHMARK_ITEM), (10, BENCHMARK_ITEM), (11, "Two words")],
        ),
        "pages": ("page_id long, url string, html string", pages),
    }
    for name, (schema, rows) in tables.items():
        make_df(spark, schema, rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.benchmark_overlap,
        queries.benchmark_neighbours,
        queries.source_divergence,
    ],
)
def test_exact_queries_match_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.sql(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet/*.parquet'"
            )
        expected = conn.sql(statement(query.__name__)).to_arrow_table()
    actual = query(spark, corpus_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_manifest_records_text_size_and_checksum(spark, corpus_dir):
    texts = collect_sorted_rows(
        queries.read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    manifest = collect_sorted_rows(
        queries.shard_manifest(spark, corpus_dir), "doc_id", "size", "text_crc32"
    )
    assert manifest == [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded
    ]


def test_manifest_and_written_shards_match_shard_assignment(
    spark, corpus_dir, output_dir
):
    docs = queries.read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "text"
    )
    sharded_df = assign_shards(docs, queries.SHARDS)
    assignment_cols = ("doc_id", "row_number", "shard", "slot")
    assert collect_sorted_rows(
        queries.shard_manifest(spark, corpus_dir), *assignment_cols
    ) == collect_sorted_rows(sharded_df, *assignment_cols)
    queries.shard_manifest(spark, corpus_dir, output_dir)
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), *sharded_df.columns
    ) == collect_sorted_rows(sharded_df)


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` for values already encoded as bytes."""
    seed = 42
    for value in values:
        seed = seed if value is None else xxhash.xxh64_intdigest(value, seed)
    return (seed + 2**63) % 2**64 - 2**63


def test_shard_assignment_matches_reference_numbering_and_feistel_permutation(
    spark, corpus_dir
):
    def permute(index):
        high, low = divmod(index, radix)
        for round_number in range(1, 9):
            round_hash = spark_hash(
                bytes(8), round_number.to_bytes(4, "little"), low.to_bytes(8, "little")
            )
            high, low = low, (high + round_hash) % radix
        index = high * radix + low
        return index if index < len(docs) else permute(index)

    docs = collect_sorted_rows(
        queries.read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    encoded = (
        (doc_id, None if text is None else text.encode()) for doc_id, text in docs
    )
    hash_order = sorted(
        (spark_hash(doc_id.to_bytes(8, "little"), data), doc_id)
        for doc_id, data in encoded
    )
    radix = math.ceil(len(docs) ** 0.5)
    expected = (
        (doc_id, *divmod(permute(row_number), 16))
        for row_number, (_, doc_id) in enumerate(hash_order)
    )
    manifest_df = queries.shard_manifest(spark, corpus_dir)
    assert collect_sorted_rows(
        manifest_df, "doc_id", "slot", "shard"
    ) == collect_sorted_rows(expected)


def test_archived_pages_match_reference_deduplication(spark, corpus_dir):
    pages = queries.read_corpus_table(spark, corpus_dir, "pages")
    first_id_by_payload = {}
    expected = []
    for page_id, html in collect_sorted_rows(pages, "page_id", "html"):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert collect_sorted_rows(queries.archived_pages(spark, corpus_dir)) == expected


def test_url_parsing_and_rule_verdicts_match_reference(spark, corpus_dir):
    def substring_before(text, delimiters):
        return text[
            : min(f"{text}{delimiter}".index(delimiter) for delimiter in delimiters)
        ]

    def classify_url(url):
        host_and_path = substring_before((url or "").partition("://")[2], "?#")
        host = re.sub(
            "[A-Z]",
            lambda match: match[0].lower(),
            substring_before(host_and_path, "/"),
        )
        path = host_and_path[len(host) :]
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]

    pages = queries.read_corpus_table(spark, corpus_dir, "pages")
    verdicts_df = queries.url_verdicts(
        spark, corpus_dir, pages.withColumn("blocked", lit(0))
    )
    expected = [
        (page_id, *classify_url(url))
        for page_id, url in collect_sorted_rows(pages, "page_id", "url")
    ]
    assert collect_sorted_rows(verdicts_df.drop("block_score")) == expected
    assert len({rule for *_, rule, _ in expected}) == len(queries.URL_RULES) + 1


def test_manifest_is_empty_for_empty_corpus(spark, tmp_path):
    make_df(spark, DOCS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.shard_manifest(spark, str(tmp_path))) == []


def test_fingerprints_are_sixteen_hex_digits(spark, corpus_dir):
    groups = collect_sorted_rows(queries.simhash_groups(spark, corpus_dir))
    assert (251, "0" * 16, 250) in groups
    assert all(
        f"{int(fingerprint, 16):016x}" == fingerprint for _, fingerprint, _ in groups
    )


def test_toxicity_predictions_are_accurate_on_holdout_set(spark, sample_dir):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    scored_df = queries.toxicity_scores(spark, sample_dir).join(labels, "doc_id")
    rows = collect_sorted_rows(scored_df, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    outcomes = [tuple(outcome) for _, held_out, *outcome in rows if held_out]
    assert outcomes.count((1, 1)) >= 4 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )


def test_quality_verdicts_agree_with_sample_labels(spark, sample_dir):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, sample_dir).where("NOT base_failed")
    rows = collect_sorted_rows(verdicts_df.join(labels, "doc_id"), "kept", "quality")
    assert sum(predicted == label for predicted, label in rows) >= 0.99 * len(rows) > 0


def test_sample_token_counts_match_encoded_lengths(spark, sample_dir):
    encoded_df = queries.encoded_documents(spark, sample_dir).where("restores")
    counts_df = queries.document_token_counts(spark, sample_dir)
    assert collect_sorted_rows(encoded_df, "doc_id", "n_tokens") == collect_sorted_rows(
        counts_df, "doc_id", "n_tokens"
    )


def test_sample_license_detection_matches_substring_search(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    expected = collect_sorted_rows(
        docs.where(col("text").contains("Apache License, Version 2.0")), "doc_id"
    )
    licenses_df = queries.document_licenses(spark, sample_dir)
    apache_df = licenses_df.where(
        array_contains("license_matches.license", "Apache-2.0")
    )
    assert expected and collect_sorted_rows(apache_df, "doc_id") == expected


def test_url_model_blocks_only_suspect_sample_hosts(spark, sample_dir):
    unmatched_df = queries.url_verdicts(spark, sample_dir).where("rule IS NULL")
    for host, verdict in collect_sorted_rows(unmatched_df, "host", "verdict"):
        assert (verdict == "allow") == set(re.split("[.-]", host)).isdisjoint(
            SUSPECT_TERMS
        ), host


def test_each_stage_drops_expected_documents_and_preserves_the_rest(
    spark, corpus_dir, tmp_path
):
    conflicting_cols = {
        name: lit("mine") for name in ("kept", "score", "member", "found", "token_ids")
    }
    docs = queries.read_corpus_table(spark, corpus_dir, "documents").withColumns(
        conflicting_cols
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus_dir).write.parquet(path := str(tmp_path / name))
        expected = {
            row
            for row in collect_sorted_rows(docs)
            if row[0] not in REJECTED_DOCS_BY_STAGE[name]
        }
        docs = spark.read.parquet(path)
        assert set(collect_sorted_rows(docs)) == expected, name
    encoded_df = corpus_pipeline.encode(spark, docs, corpus_dir)
    assert encoded_df.where("n_tokens > 0").count() == len(CLEAN_DOCS)


def test_pipeline_encodes_only_clean_documents(spark, corpus_dir):
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    decoded_by_id = collect_by_key(
        encoded_df.withColumn("text", decode("token_ids", Pieces.load())), "doc_id"
    )
    assert {doc_id: row["text"] for doc_id, row in decoded_by_id.items()} == CLEAN_DOCS


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["no rows", "null rows"])
def test_all_stages_handle_empty_and_null_input(spark, corpus_dir, rows):
    docs = make_df(spark, DOCS_SCHEMA, rows)
    counts = [
        stage(spark, docs, corpus_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([0, 2, 1, 2, 2] if rows else [0] * 5)

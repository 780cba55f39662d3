"""Source divergence: compare term distributions between sources in the same language.

The metric is the chi-squared divergence between smoothed term distributions, in integer arithmetic.
The distributions are sparse, and every term absent from both sources of a pair contributes the same
amount. Each pair is therefore computed from only the terms present in its sources, in tiles that
cover a subset of terms and sources. A tile emits one partial sum per pair, so (pair, term) rows are
never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from funnelmart.llm.term_vectors import count_terms
from funnelmart.operators.joins import lookup, union_by_name
from funnelmart.session import configured
from funnelmart.sources.scratch import materialize

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "stripe", "low", "high"]
_VALUES_SCHEMA = pa.schema(
    {**dict.fromkeys([*_GROUP_KEYS, "part", "item"], pa.string()), "value": pa.int64()}
)
# Limit the Arrow batch size: the JVM and Python hold several off-heap copies of each text batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


@dataclass(frozen=True)
class AuditConfig:
    """Term filtering, smoothing, output limit and batch sizes for the source audit.

    ``vocabulary_bytes`` is the approximate vocabulary size and defaults to 1/64 of the driver heap.
    A tile covers ``tile_terms`` terms and two blocks of about ``tile_sources`` sources. None of
    these three sizes affects the result.
    """

    min_documents: int = 3
    smoothing: int = 1
    listed_terms: int = 200
    vocabulary_bytes: int | None = None
    tile_terms: int = 8192
    tile_sources: int = 128

    def __post_init__(self):
        if self.min_documents < 1 or self.smoothing < 0:
            raise ValueError(
                "a term needs a document or more, and smoothing can't be negative"
            )


def _compute_group_totals(
    docs: DataFrame, vocabulary: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Compute ``total`` per source or language, with per-language ``size``, ``stripes``, ``sources``."""
    partial_totals = union_by_name(
        docs.select(*_GROUP_KEYS, lit(0).alias("total")), term_counts
    )
    totals = partial_totals.groupBy(_GROUP_KEYS).agg(F.sum("total").alias("total"))
    language_stats = (
        union_by_name(totals, vocabulary)
        .groupBy("lang")
        .agg(
            coalesce(F.sum(array_size("terms")), lit(0)).alias("size"),
            greatest(count("stripe"), lit(1)).alias("stripes"),
            count("source").alias("sources"),
        )
    )
    return lookup(totals, language_stats, ["lang"], "inner")


def _assign_tiles(
    groups: DataFrame, vocabulary: DataFrame, term_counts: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each group's term counts to every tile of its ``block``, even if they are empty.

    Language-level counts and ``terms`` go to the diagonal tiles, which pair a block with itself.
    """
    num_blocks = ceil(col("sources") / block_size)
    is_lang_total = isnull("source")
    striped = groups.withColumn("stripe", explode(sequence(lit(0), col("stripes") - 1)))
    joined = lookup(
        striped, term_counts.drop("total"), [*_GROUP_KEYS, "stripe"], nulls_match=True
    )
    return (
        union_by_name(
            joined.where(~is_lang_total),
            joined.where(is_lang_total).join(vocabulary, ["lang", "stripe"]),
        )
        .withColumn("block", when(~is_lang_total, pmod(xxhash64("source"), num_blocks)))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )


def _parts_per_billion(numerator: np.ndarray, denominator: int) -> np.ndarray:
    """Compute ``10**9 * numerator // denominator`` by long division to avoid int64 overflow."""
    quotient = np.zeros_like(numerator)
    for _ in range(3):
        digits, numerator = np.divmod(1000 * numerator, max(denominator, 1))
        quotient = 1000 * quotient + digits
    return quotient


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class _TermDistribution:
    """Sparse smoothed term frequencies: ``shares`` at the indices ``places``, ``absent`` elsewhere."""

    def __init__(self, row: pa.StructScalar, smoothing: int):
        self.source = row["source"].as_py()
        self.block = row["block"].as_py()
        self.places, counts = (
            np.array(row[name].values or [], int) for name in ("places", "counts")
        )
        smoothed_total = row["total"].as_py() + smoothing * row["size"].as_py()
        freqs = 1 + _parts_per_billion(np.append(counts, 0) + smoothing, smoothed_total)
        self.shares = freqs[:-1]
        self.absent = freqs[-1]
        self.terms = row["terms"].values

    def dense(self, width: int) -> np.ndarray:
        freqs = np.full(width, self.absent)
        freqs[self.places] = self.shares
        return freqs


def _pairwise_divergence(
    sources: list[_TermDistribution], width: int, vocab_size: int
) -> np.ndarray:
    """Compute partial divergences for all source pairs from a baseline of ``vocab_size`` absent terms.

    Each term present in a source corrects the baseline. Where that source is second in the pair,
    the correction assumes the first lacks the term. Where it is first, the correction uses the
    second source's actual frequency.
    """
    absent = np.array([source.absent for source in sources])
    freqs = np.column_stack([source.dense(width) for source in sources])
    divergences = vocab_size * _chi_square_term(absent[:, None], absent)
    for i, source in enumerate(sources):
        source_freqs = source.shares[:, None]
        other_freqs = freqs[source.places]
        divergences[:, i] += (
            _chi_square_term(absent, source_freqs)
            - _chi_square_term(absent, source.absent)
        ).sum(axis=0)
        divergences[i] += (
            _chi_square_term(source_freqs, other_freqs)
            - _chi_square_term(source.absent, other_freqs)
        ).sum(axis=0)
    return divergences


def _top_distinctive_terms(
    source: _TermDistribution, language: _TermDistribution, limit: int
) -> tuple[pa.Array, pa.Array]:
    """Return the terms most overrepresented in a source relative to its language, with their scores."""
    language_freqs = language.shares[source.places]
    overrepresented = source.shares > language_freqs
    scores = _chi_square_term(source.shares, language_freqs)[overrepresented]
    terms = language.terms.take(source.places[overrepresented])
    scored_terms = pa.table([terms, scores], ["item", "value"])
    return scored_terms.sort_by([("value", "descending"), ("item", "ascending")])[
        :limit
    ].columns


def _evaluate_tile(tile: pa.Table, settings: AuditConfig) -> pa.Table:
    """Compute a tile's partial divergence per pair and, for diagonal tiles, top terms per source."""
    lang, stripe, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
    distributions = [
        _TermDistribution(row, settings.smoothing) for row in tile.to_struct_array()
    ]
    if not (sources := [dist for dist in distributions if dist.source is not None]):
        return _VALUES_SCHEMA.empty_table()

    def iter_results() -> Iterator[tuple]:
        names = pa.array([source.source for source in sources])
        group_ids = (
            np.arange(len(sources))
            if low == high
            else np.array([s.block for s in sources])
        )
        vocab_size = tile["size"][0].as_py() if stripe == 0 else 0
        divergences = _pairwise_divergence(sources, settings.tile_terms, vocab_size)
        for source, group_id, values in zip(sources, group_ids, divergences):
            yield source, "pair", names.filter(group_ids != group_id), values[
                group_ids != group_id
            ]
            for language in (dist for dist in distributions if dist.source is None):
                yield source, "term", *_top_distinctive_terms(
                    source, language, settings.listed_terms
                )

    def to_table(
        source: _TermDistribution, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        keys = (pa.repeat(key, len(items)) for key in (lang, source.source, part))
        return pa.table([*keys, items, values], _VALUES_SCHEMA)

    return pa.concat_tables(to_table(*result) for result in iter_results())


def _rank_values(scores: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return scores.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(
    docs: DataFrame,
    settings: AuditConfig = AuditConfig(),
    *,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Report divergence per ``lang`` and ``source`` as ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the V terms with a document frequency of at least ``min_documents``.
    In a source or language with N total occurrences of those terms, a term with count c has the
    smoothed frequency ``1 + 10**9 * (c + s) // (N + s * V)``, where s is ``smoothing``. The
    divergence of a source's frequency p from another frequency q is ``(p - q)**2 // q``.

    In part ``pair``, the items are the other sources in the language, and the value is the
    divergence summed over the vocabulary. In part ``term``, the items are the top ``listed_terms``
    terms by divergence among those more frequent in the source than in the language. Rows are
    ranked by descending value, with ties broken by item in byte order.

    A null text, language or source is treated as an empty string. A source with no terms is still
    compared, and a language with an empty vocabulary has values of 0. Long texts are not truncated,
    and duplicate rows are all counted. Other columns are ignored, and empty input produces empty
    output.
    """
    filled_cols = (
        coalesce(col(name).cast("string"), lit("")) for name in (lang, source, text)
    )
    docs = docs.select(*filled_cols).toDF(*_GROUP_KEYS, "text")
    heap_bytes = docs.sparkSession._jvm.Runtime.getRuntime().maxMemory()
    vocab_bytes = settings.vocabulary_bytes or heap_bytes // 64
    with configured(docs.sparkSession, _ARROW_BATCH_CONF):
        vocabulary, term_counts = count_terms(
            docs, settings.min_documents, vocab_bytes, settings.tile_terms
        )
    groups = materialize(_compute_group_totals(docs, vocabulary, term_counts))
    tiles = _assign_tiles(
        groups, vocabulary, term_counts, settings.tile_sources
    ).groupBy(_TILE_KEYS)
    scores = tiles.applyInArrow(
        lambda tile: _evaluate_tile(tile, settings), from_arrow_schema(_VALUES_SCHEMA)
    )
    scores = materialize(scores)
    is_pair = col("part") == "pair"
    pairs = (
        scores.where(is_pair)
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )
    terms = _rank_values(scores.where(~is_pair), "term").where(
        col("rank") <= settings.listed_terms
    )
    return _rank_values(pairs, "pair").union(terms)

"""URL filtering with hand-written rules, falling back to boosted trees on lexical features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
)

from funnelmart.llm.boosting import BoostingConfig, Forest, fit_forest
from funnelmart.llm.frames import bounded_sample, unique_column_name
from funnelmart.operators.joins import lookup, union_by_name
from funnelmart.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Pseudo-count that smooths each suffix's block rate towards the global rate.
_PRIOR_URLS = 20
# Word rates are computed out of fold, grouped by host, so training features match unseen hosts.
_NUM_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class WordRates:
    """Target encoding that maps each word seen in a blocked host to its block rate.

    Rates are smoothed with one extra allowed example, so a single blocked example is weak evidence.
    """

    words: pa.Array
    rates: np.ndarray

    @classmethod
    def count(cls, host_words: pa.Array, labels: np.ndarray) -> "WordRates":
        """Compute block rates from ``host_words``, which holds one list of words per example."""
        words = host_words.flatten().dictionary_encode()
        blocked = np.bincount(words.indices, labels[host_words.value_parent_indices()])
        rates = blocked / (np.bincount(words.indices) + 1)
        return cls(words.dictionary.filter(blocked > 0), rates[blocked > 0])

    def highest(self, host_words: pa.Array) -> np.ndarray:
        """Return the maximum block rate among each host's words, or 0 if all are unknown."""
        indices = pc.index_in(host_words.flatten(), self.words).fill_null(-1)
        max_rates = np.zeros(len(host_words))
        np.maximum.at(
            max_rates,
            host_words.value_parent_indices(),
            np.append(self.rates, 0)[indices],
        )
        return max_rates


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees with their word block rates and ``suffix`` to ``statistics`` lookup table."""

    forest: Forest
    words: WordRates
    suffixes: DataFrame
    block_rate: float


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _host_suffix(host: Column) -> Column:
    return substring_index(substring_index(host, ".", -1), ":", 1)


def _host_words(host: Column) -> Column:
    return array_distinct(regexp_extract_all(host, lit("[a-z]+"), 0))


def _count_chars(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's character distribution, in bits per character."""

    def accumulate(acc: Column, character: Column) -> Column:
        probability = 1 - try_divide(length(replace(text, character)), length(text))
        return acc - coalesce(probability * log2(probability), lit(0.0))

    return aggregate(array_distinct(split(text, "")), lit(0.0), accumulate)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return a URL's lexical feature columns, keyed by name. All are 0 for a null URL."""
    url = coalesce(url, lit(""))
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": _count_chars(host, "."),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": _count_chars(host, "-"),
        "digit_ratio": _count_chars(url, string.digits) / greatest(length(url), lit(1)),
        "host_digit_ratio": _count_chars(host, string.digits)
        / greatest(length(host), lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": regexp_count(query, lit("[^&]+")),
        "suffix_length": length(_host_suffix(host)),
        "extension_length": length(regexp_extract(path, r"\.([^./]*+)$", 1)),
    }


def _with_features(
    df: DataFrame, url: str, suffix_stats: DataFrame, block_rate: float, output_col: str
) -> DataFrame:
    """Add ``host``, ``path`` and a feature vector column named by ``output_col``."""
    suffix_col = unique_column_name(df, "suffix")
    host = col("host")
    path = col("path")
    parsed = df.withColumns({"host": url_host(col(url)), "path": url_path(col(url))})
    keyed = parsed.withColumn(suffix_col, _host_suffix(host))
    joined = lookup(keyed, suffix_stats.toDF(suffix_col, output_col), [suffix_col])
    lexical = array(*lexical_features(col(url), host, path).values())
    suffix_features = coalesce(col(output_col), array(lit(block_rate), lit(0.0)))
    return joined.withColumn(output_col, concat(lexical, suffix_features)).drop(
        suffix_col
    )


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), -1) if len(vectors) else np.empty((0, 1))


def train_url_model(
    labelled_df: DataFrame,
    *,
    url: str = "url",
    label: str = "blocked",
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> UrlModel:
    """Train boosted trees on URLs that ``label`` marks as blocked (1) or allowed (0).

    Each suffix's block rate and relative frequency are computed over all labelled rows. The trees
    and host word rates are fitted on at most ``max_examples`` rows, up to half per label. Rows with
    a null URL or label are ignored. With no training rows, the model scores every URL 0.5.
    """
    selected = labelled_df.select(url, col(label).cast("int")).toDF("url", "label")
    valid_df = materialize(selected.dropna())
    total, blocked = valid_df.agg(F.count("*"), F.sum("label")).first()
    block_rate = blocked / total if total else 0.0
    smoothed_rate = (F.sum("label") + _PRIOR_URLS * block_rate) / (
        F.count("*") + _PRIOR_URLS
    )
    suffix_stats = materialize(
        valid_df.groupBy(_host_suffix(url_host(col("url"))).alias("suffix")).agg(
            array(smoothed_rate, F.count("*") / max(total, 1)).alias("statistics")
        )
    )
    samples = (
        bounded_sample(valid_df.where(valid_df.label == v), max_examples // 2)
        for v in (0, 1)
    )
    examples = _with_features(
        union_by_name(*samples), "url", suffix_stats, block_rate, "features"
    ).select(
        xxhash64("url", "label").alias("order"),
        "features",
        _host_words(col("host")).alias("words"),
        pmod(xxhash64("host"), lit(_NUM_FOLDS)).alias("fold"),
        "label",
    )
    table = examples.toArrow().sort_by("order")
    host_words = table["words"].combine_chunks()
    labels = table["label"].to_numpy()
    max_word_rates = np.zeros(len(table))
    for in_fold in (table["fold"].to_numpy() == fold for fold in range(_NUM_FOLDS)):
        out_of_fold_rates = WordRates.count(
            host_words.filter(~in_fold), labels[~in_fold]
        )
        max_word_rates[in_fold] = out_of_fold_rates.highest(host_words.filter(in_fold))
    features = np.column_stack(
        (_to_feature_matrix(table["features"].combine_chunks()), max_word_rates)
    )
    forest = fit_forest(features, labels, settings=boosting)
    return UrlModel(
        forest, WordRates.count(host_words, labels), suffix_stats, block_rate
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""

    def match_rule(rule: Rule) -> Column:
        host_matches = (host == rule.host.lower()) | host.endswith(
            f".{rule.host.lower()}"
        )
        result = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & path.startswith(rule.path), result)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_match)


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    *,
    url: str = "url",
    max_score: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_score``, ``rule`` and ``verdict`` to every row.

    The longest matching rule takes precedence. If none matches, ``rule`` is null and the URL is
    blocked if it scores above ``max_score``. Rules are inlined into the query plan, which suits a
    hand-written list. A null URL, or one without ``://``, has an empty host and path and is scored
    normally. Duplicate rows get the same verdict. Existing columns with these names are overwritten.
    """
    forest = model.forest
    word_rates = model.words
    features_col = unique_column_name(df, "features")

    @arrow_udf("double")
    def score(vectors: pa.Array, host_words: pa.Array) -> pa.Array:
        features = np.column_stack(
            (_to_feature_matrix(vectors), word_rates.highest(host_words))
        )
        return pa.array(forest.probability(features))

    features_df = _with_features(
        df, url, model.suffixes, model.block_rate, features_col
    )
    block_score = score(features_col, _host_words(col("host")))
    scored_df = features_df.withColumn("block_score", block_score).drop(features_col)
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    model_verdict = when(col("block_score") > max_score, BLOCK).otherwise(ALLOW)
    return scored_df.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], model_verdict)}
    )


def validate_url_model(
    labelled_df: DataFrame,
    *,
    url: str = "url",
    label: str = "blocked",
    site: str | None = None,
) -> DataFrame:
    """Return a confusion matrix (``urls`` by ``label`` and ``verdict``) on a 20% holdout of sites.

    URLs from the same site are highly similar, so the split is grouped by site to avoid leakage.
    The site is the URL's host unless ``site`` names a column to group by.
    """
    group_key = col(site) if site else url_host(col(url))
    is_held_out = pmod(xxhash64(group_key, lit("held out")), lit(5)) == 0
    split_df = labelled_df.select(url, col(label).cast("int"), is_held_out).toDF(
        "url", "label", "held_out"
    )
    model = train_url_model(split_df.where(~col("held_out")), label="label")
    predictions = classify_urls(split_df.where("held_out").dropna(), model)
    return predictions.groupBy("label", "verdict").agg(F.count("*").alias("urls"))

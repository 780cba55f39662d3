"""Weakly labelled URLs for bootstrapping a classifier on a crawl with no manual labels.

A keyword list flags only a few sites, so a model would overfit to spurious features that they
share, such as hyphens or length. URLs are therefore augmented with variants that have rewritten
hostnames, so that examples with different labels differ only in the relevant features.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    lit,
    md5,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    xxhash64,
)

from funnelmart.llm.frames import bounded_sample
from funnelmart.llm.url_filter import url_host
from funnelmart.sources.scratch import materialize

# Hostname keywords that indicate gambling, adult content, drug sales, tracking or spam.
SUSPECT_TERMS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "tracker"),
    *("malware", "phishing", "spam", "warez"),
)
# Words and short numbers that are common in benign hostnames.
ORDINARY_TERMS = (
    *(
        "art",
        "city",
        "club",
        "daily",
        "garden",
        "health",
        "journal",
        "kitchen",
        "library",
    ),
    *("museum", "news", "photography", "school", "science", "travel", "university"),
    *("1", "24", "365", "2020"),
)


def label_by_terms(
    df: DataFrame, terms: Sequence[str] = SUSPECT_TERMS, url: str = "url"
) -> DataFrame:
    """Add ``blocked``: 1 if the host contains any of ``terms`` as a whole word, otherwise 0."""
    pattern = f"(?<![a-z])({'|'.join(map(re.escape, terms))})(?![a-z])"
    return df.withColumn("blocked", url_host(col(url)).rlike(pattern).cast("int"))


def _generate_url_variants(url: Column, terms: Sequence[str]) -> Column:
    """Return (``url``, ``machine_made``) variants of a URL with its first DNS label replaced."""

    def sample_term(choices: Sequence[str], salt: int) -> Column:
        index = pmod(xxhash64(url, lit(salt)), lit(len(choices)))
        return get(lit(list(choices)), index.cast("int"))

    def build_variant(name: Column, is_random: bool = False) -> Column:
        rewritten_url = regexp_replace(
            url, lit("^(.*?://)[^./?#]*"), concat(lit("$1\\"), name)
        )
        return struct(rewritten_url.alias("url"), lit(is_random).alias("machine_made"))

    # Apply the same patterns to benign and suspect terms: standalone, hyphenated and dotted.
    host_prefix = regexp_extract(url_host(url), "^[a-z0-9]*", 0)
    term_variants = [
        build_variant(name)
        for words in (ORDINARY_TERMS, terms)
        for name in (
            sample_term(words, 0),
            concat_ws("-", sample_term(words, 1), sample_term(ORDINARY_TERMS, 2)),
            concat_ws(
                "-", sample_term(ORDINARY_TERMS, 3), host_prefix, sample_term(words, 4)
            ),
            concat_ws(".", host_prefix, sample_term(words, 5)),
        )
    ]
    random_name = substring(
        md5(url), 1, (12 + pmod(xxhash64(url), lit(20))).cast("int")
    )
    return array(*term_variants, build_variant(random_name, is_random=True))


def build_weakly_labelled_examples(
    df: DataFrame,
    terms: Sequence[str] = SUSPECT_TERMS,
    url: str = "url",
    max_urls_to_augment: int = 5000,
) -> DataFrame:
    """Return weakly labelled ``url`` and ``blocked`` rows, each with its originating ``site``.

    The result has every non-null URL in ``df``, plus nine variants each for up to
    ``max_urls_to_augment`` of them. A URL is labelled blocked if its host contains one of ``terms``
    as a whole word, or was rewritten with a pseudo-random alphanumeric name.
    """
    urls = (
        df.select(col(url).alias("url"))
        .dropna()
        .withColumn("site", url_host(col("url")))
    )
    sampled = materialize(
        bounded_sample(urls.where(col("site") != "").distinct(), max_urls_to_augment)
    )
    variants = sampled.select("site", inline(_generate_url_variants(col("url"), terms)))
    labelled_df = label_by_terms(
        variants.unionByName(urls.withColumn("machine_made", lit(False))), terms
    )
    blocked = greatest("blocked", col("machine_made").cast("int"))
    return labelled_df.select("url", blocked.alias("blocked"), "site")

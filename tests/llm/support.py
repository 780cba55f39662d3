"""Synthetic texts and helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé wö".split()

# Edge-case inputs that the operators must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  spaces   at\tboth ends  ",
    "École ÉCOLE İ ß 漢字 😀 no\xa0break\u2003wide",
    "nul\x00byte and\x1fseparator, a ▁mark",
    "same line\nsame line\nsame line\r\n\n \nsame line",
    "#1 *a* $5 100% b&c x|y <z>!",
    "a" * 3000,
    "la " * 400,
]


def prose(seed: object, words: int = 120) -> str:
    """Generate synthetic sentences deterministically from ``seed``."""
    rng = random.Random(str(seed))

    def random_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=words)
    return "".join(random_word() + separator for separator in separators).strip()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with a sequential ``doc_id`` starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def column(df: DataFrame, column_name: str) -> list:
    """Collect one column as a list, ordered by ``doc_id``."""
    return (
        df.select("doc_id", column_name)
        .toArrow()
        .sort_by("doc_id")
        .column(1)
        .to_pylist()
    )

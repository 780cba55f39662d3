"""SimHash near-duplicate detection (Charikar, 2002): group texts by fingerprint Hamming distance.

Texts are scanned once, and only ids and fingerprints are passed downstream. Fingerprints are
deduplicated before comparison, so a text that makes up a third of the corpus costs no more than any
other.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from funnelmart.llm.frames import unique_column_name, make_text_udf
from funnelmart.llm.popcount_grid import find_spanning_edges
from funnelmart.operators.graphs import connected_components
from funnelmart.operators.joins import lookup
from funnelmart.sources.scratch import materialize

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprint settings and the maximum Hamming distance between near-duplicates."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42

    def _bits(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(self.seed))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(batch)
        return 2 * bit_counts > num_shingles

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        bits = [self._bits(text or b"") for text in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.packbits(np.array(bits, bool)).view("<i8"))

    def fingerprint(self, text: Column | str) -> Column:
        """Return the SimHash as a long: the bits set in more than half of the XXH64 shingle hashes.

        Words are split on ASCII whitespace, with A to Z lowercased, and joined by spaces to form
        shingles. A text with too few words forms one shingle. Nulls and texts with no words give 0.
        """
        return make_text_udf(lambda texts: self._fingerprints(texts), "long")(text)


def _find_component_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` to the smallest ``member`` of its connected component, as ``leader``."""
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    components = connected_components(find_spanning_edges(fingerprints, max_distance))
    component_members = materialize(
        fingerprints.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = component_members.groupBy("component").agg(
        F.min("member").alias("leader")
    )
    assignments = lookup(component_members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    representative = coalesce("leader", "member").alias("leader")
    return fingerprints.join(assignments, "fingerprint", "left").select(
        "fingerprint", representative
    )


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ``key``, ``fingerprint`` and ``component_id`` of every row, dropping other columns.

    ``component_id`` is the smallest key in the row's connected component, including its own. Nulls
    and texts with no words share fingerprint 0 and are matched like any other text. Rows with
    duplicate keys are each grouped by their own text. ``component_id`` is null only if every key in
    the component is null.
    """
    fingerprint = settings.fingerprint(text).alias("fingerprint")
    members = materialize(docs.select(col(key).alias("member"), fingerprint))
    assignments = lookup(
        members,
        _find_component_representatives(members, settings.max_distance),
        ["fingerprint"],
    )
    return assignments.select("member", "fingerprint", "leader").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with its columns unchanged.

    The row with the smallest key is kept, with nulls sorted last. Ties are broken by hashes of the
    text and the other columns. Among identical rows, only one is kept.
    """
    member_col = unique_column_name(docs, "member")
    row_number_col = unique_column_name(docs, "place")
    member_key = struct(
        isnull(key).alias("unnamed"),
        col(key).alias("key"),
        xxhash64(text).alias("text"),
    )
    members = docs.select(
        member_key.alias("member"), settings.fingerprint(text).alias("fingerprint")
    )
    representatives = (
        _find_component_representatives(members, settings.max_distance)
        .select("leader")
        .distinct()
        .toDF(member_col)
    )

    other_columns = struct(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns if name != text)
    )
    dedup_window = Window.partitionBy(member_col).orderBy(
        xxhash64(other_columns.cast("string"))
    )
    # An inner join with identical join key types can reuse the window's shuffle.
    keyed = docs.withColumn(
        member_col, member_key.cast(representatives.schema[member_col].dataType)
    )
    numbered = keyed.withColumn(row_number_col, row_number().over(dedup_window))
    return (
        numbered.where(col(row_number_col) == 1)
        .join(representatives, member_col)
        .drop(member_col, row_number_col)
    )

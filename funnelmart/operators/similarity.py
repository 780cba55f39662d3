"""Exact similarity joins that use inexpensive signatures to prune candidate pairs."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from funnelmart.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    lookup,
    union_by_name,
)
from funnelmart.operators.ordering import with_row_number
from funnelmart.sources.scratch import materialize

MAX_EDITS = 2

_NUM_SEGMENTS = 8
_MIN_HOT_BUCKET_SIZE = 16
# Prevents floating-point error from excluding a pair that is exactly on the threshold.
_FLOAT_TOLERANCE = 1e-9


def _can_meet_threshold(
    overlap: Column, total_size: Column, threshold: float
) -> Column:
    """Check whether two sets sharing ``overlap`` members can meet the Jaccard threshold."""
    return overlap * (1 + threshold) >= total_size * threshold * (1 - _FLOAT_TOLERANCE)


def _build_set_signatures(
    shareable: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Build the join keys that match each set to candidates, as either the smaller or larger set.

    A ``signature`` encodes the size class of the smaller set and the rarest shared members,
    initially just one. Signatures shared by many sets are extended with the next shared member, as
    long as a similar pair is guaranteed to have one. ``most`` is the maximum possible overlap for
    a signature.
    """
    ranked_df = with_row_number(shareable, ["owner"], ["rarity", "member"], "room")
    ranked_df = materialize(ranked_df.select("owner", "size", "member", "room"))
    size = col("size")
    class_min_size = col("least")
    min_match_size = greatest(
        ceil(size * threshold * (1 - _FLOAT_TOLERANCE)), lit(min_size)
    )
    size_classes = sequence(length(F.bin(min_match_size)) - 1, length(F.bin(size)) - 1)
    can_match = _can_meet_threshold(
        col("most"), size + greatest(class_min_size, size * threshold), threshold
    )
    can_match_as_smaller = (size < 2 * col("class")) & _can_meet_threshold(
        col("most"), 2 * size, threshold
    )
    signatures_df = (
        ranked_df.withColumn("class", explode(size_classes))
        .withColumn("class", F.pow(lit(2), "class").cast("long"))
        .withColumns(
            {"least": greatest("class", lit(min_size)), "signature": col("class")}
        )
    )
    next_members_df = ranked_df.select(
        "owner", "member", col("room").alias("later_room")
    )

    finalized_dfs = []
    while True:
        # "room" is the suffix length: this member plus the more frequent members of its set.
        signatures_df = signatures_df.withColumn(
            "most", col("room") + len(finalized_dfs)
        ).where(can_match)
        signatures_df = signatures_df.withColumn(
            "signature", xxhash64("signature", "member")
        ).drop("member")
        signatures_df = materialize(
            signatures_df.withColumn("as_smaller", can_match_as_smaller)
        )
        needs_more_overlap = ~_can_meet_threshold(
            lit(len(finalized_dfs) + 1), 2 * class_min_size, threshold
        )
        bucket_sizes_df = (
            signatures_df.where(col("as_smaller") & needs_more_overlap)
            .groupBy("signature", "class")
            .count()
        )
        # Extending a signature adds about one row per set member, so only do it for large buckets.
        is_hot_bucket = col("count") > _MIN_HOT_BUCKET_SIZE + col("class")
        hot_buckets_df = materialize(
            bucket_sizes_df.where(is_hot_bucket).select("signature")
        )
        if hot_buckets_df.isEmpty():
            return union_by_name(*finalized_dfs, signatures_df)
        finalized_dfs.append(null_safe_anti_join(signatures_df, hot_buckets_df))
        signatures_df = (
            null_safe_semi_join(signatures_df, hot_buckets_df)
            .join(next_members_df, "owner")
            .where("later_room < room")
        )
        signatures_df = signatures_df.drop("room").withColumnRenamed(
            "later_room", "room"
        )


def _candidate_pairs(
    shareable: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return (``small``, ``large``) owner pairs whose shared signature can meet the threshold."""
    signatures_df = _build_set_signatures(shareable, threshold, min_size)
    columns = ("signature", "owner", "size", "most")
    small_df = signatures_df.where("as_smaller").select(*columns)
    large_df = signatures_df.select(*columns).toDF(
        "signature", "large", "large_size", "large_most"
    )
    total_size = col("small_size") + col("large_size")
    return (
        small_df.toDF("signature", "small", "small_size", "small_most")
        .join(large_df, "signature")
        .where(struct("small_size", "small") < struct("large_size", "large"))
        .where(
            _can_meet_threshold(
                least("small_most", "large_most"), total_size, threshold
            )
        )
        .select("small", "large", total_size.alias("both_sizes"))
        .distinct()
    )


def find_similar_sets(
    df: DataFrame, owner_col: str, member_col: str, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find pairs of owners whose member sets have a Jaccard similarity of at least ``threshold``.

    Returns ``owner_a`` < ``owner_b``, ``shared`` and ``similarity``. With each set sorted by
    ascending member frequency, a similar pair's first shared member must occur early enough in both
    sets to allow the required overlap (prefix and positional filtering; Xiao et al., 2008). If that
    member occurs in many sets, subsequent shared members must also match. There are no false
    negatives. Sets are stored as one row per member, so they can be of any size.
    """
    members_df = materialize(
        df.select(owner_col, member_col).distinct().toDF("owner", "member")
    )
    sizes_df = (
        members_df.groupBy("owner")
        .agg(count("*").alias("size"))
        .where(col("size") >= min_size)
    )
    shared_members_df = members_df.groupBy("member").count().where(col("count") > 1)
    rarity_df = shared_members_df.select("member", (-col("count")).alias("rarity"))
    shareable = materialize(
        lookup(
            lookup(members_df, rarity_df, ["member"], "inner"),
            sizes_df,
            ["owner"],
            "inner",
        )
    )
    overlap = col("count")
    return (
        _candidate_pairs(shareable, threshold, min_size)
        .join(shareable.select(col("owner").alias("small"), "member"), "small")
        .join(
            shareable.select(col("owner").alias("large"), "member"), ["large", "member"]
        )
        .groupBy("small", "large", "both_sizes")
        .count()
        .select(
            least("small", "large").alias("owner_a"),
            greatest("small", "large").alias("owner_b"),
            overlap.alias("shared"),
            (overlap / (col("both_sizes") - overlap)).alias("similarity"),
        )
        .where(col("similarity") >= threshold)
    )


def _repartition_texts(df: DataFrame) -> DataFrame:
    """Repartition even small inputs across all shuffle partitions, as each text is exploded."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _build_segment_signatures(
    df: DataFrame, text: str, length_deltas: list[list[int]]
) -> DataFrame:
    """Build signatures by hashing each text with every pair of segments removed.

    Segment boundaries are based on the text's original length, assuming that edits changed the
    lengths of the two removed segments by the amounts in ``length_deltas``.
    """
    segment_pairs = [list(pair) for pair in combinations(range(_NUM_SEGMENTS), 2)]
    first, second = col("cut")[0], col("cut")[1]
    shift = col("growth")[0]
    total_shift = col("growth")[0] + col("growth")[1]

    def get_offset(segment: Column) -> Column:
        return floor(segment * col("length") / _NUM_SEGMENTS).cast("int")

    prefix = substr(text, lit(1), get_offset(first))
    middle = substr(
        text,
        get_offset(first + 1) + shift + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = substr(text, get_offset(second + 1) + total_shift + 1)
    return (
        _repartition_texts(df)
        .withColumn("growth", explode(lit(length_deltas)))
        .withColumn("length", length(text) - total_shift)
        .withColumn("cut", explode(lit(segment_pairs)))
        .select(
            text,
            xxhash64("length", first, second, prefix, middle, suffix).alias(
                "signature"
            ),
        )
    )


def _build_deletion_signatures(df: DataFrame, text: str) -> DataFrame:
    """Build signatures by hashing every variant of each text with up to two characters deleted."""
    first = col("first")
    second = col("second")
    past_end = length(text) + 1
    variant = concat(
        substr(text, lit(1), first - 1),
        substr(text, first + 1, second - first - 1),
        substr(text, second + 1),
    )
    return (
        _repartition_texts(df.select(text).distinct())
        .withColumn("first", explode(sequence(lit(1), past_end)))
        .withColumn(
            "second", explode(sequence(first + 1, greatest(first + 1, past_end)))
        )
        .select(text, xxhash64(variant).alias("signature"))
    )


def _join_on_signature(query_df: DataFrame, known: DataFrame) -> DataFrame:
    # Force a sort-merge join: size estimates ignore the exploded rows, so a broadcast is unsafe.
    return query_df.join(known.hint("merge"), "signature").drop("signature")


def edit_distance_join(query_df: DataFrame, known: DataFrame) -> DataFrame:
    """Return text pairs within two edits of each other, with their Levenshtein ``distance``.

    Both inputs must be single-column DataFrames of distinct texts.

    Two edits affect at most two of a known text's eight segments, so the other six appear unchanged
    in the query text, shifted by at most two positions. Candidates are found by an equi-join on
    those six segments, using the same number of signatures regardless of text length.

    Many known texts may share six segments, for example through a long common suffix. These hot
    buckets are joined on deletion signatures instead, which requires more signatures per text but
    only matches texts within four edits.
    """
    (query_col,), (known_col,) = query_df.columns, known.columns
    deltas = range(-MAX_EDITS, MAX_EDITS + 1)
    length_deltas = [
        [a, b] for a in deltas for b in deltas if abs(a) + abs(b) <= MAX_EDITS
    ]
    query_df = _build_segment_signatures(query_df, query_col, length_deltas)
    known = _build_segment_signatures(known, known_col, [[0, 0]])

    bucket_sizes_df = known.groupBy(
        "signature", length(known_col).alias("length")
    ).count()
    is_deletion_cheaper = (
        col("count") > _MIN_HOT_BUCKET_SIZE + col("length") ** 2 / _NUM_SEGMENTS
    )
    hot_buckets_df = materialize(
        bucket_sizes_df.where(is_deletion_cheaper).select("signature")
    )
    if hot_buckets_df.isEmpty():
        pairs_df = _join_on_signature(query_df, known)
    else:
        hot_pairs_df = _join_on_signature(
            _build_deletion_signatures(
                null_safe_semi_join(query_df, hot_buckets_df), query_col
            ),
            _build_deletion_signatures(
                null_safe_semi_join(known, hot_buckets_df), known_col
            ),
        )
        pairs_df = union_by_name(
            hot_pairs_df,
            _join_on_signature(query_df, null_safe_anti_join(known, hot_buckets_df)),
        )
    distance = levenshtein(query_col, known_col, MAX_EDITS).cast("long")
    return (
        pairs_df.withColumn("distance", distance).where(col("distance") >= 0).distinct()
    )

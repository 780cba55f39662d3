"""Sharding: a deterministic shuffle that derives each row's shard and slot from its row number.

Row numbers go through a keyed permutation, a Feistel network with cycle walking (Black and Rogaway,
2002). The resulting positions are assigned round-robin, so shard sizes differ by at most one row
and slots are contiguous. Only built-in Spark expressions are used.
"""

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    reverse,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from funnelmart.llm.frames import MEGABYTE, rename_columns_by_position
from funnelmart.session import configured
from funnelmart.sources.scratch import (
    discarding_intermediates,
    eager_shuffle_cleanup,
    materialize,
)

_FEISTEL_ROUNDS = 8
# Rows are numbered within 2**16 hash ranges, which bounds the size of the range-count table.
_RANGE_BITS = 16
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def _feistel_permute(number: Column, radix: int, seed: int, inverse: bool) -> Column:
    """Permute the integers below ``radix`` squared, treating each as two base-``radix`` digits."""

    def pack_digits(high: Column, low: Column) -> Column:
        return struct(high.alias("high"), low.alias("low"))

    def hash_digit(digit: Column, round_num: Column) -> Column:
        return pmod(xxhash64(lit(seed).cast("long"), round_num, digit), lit(radix))

    def apply_round(pair: Column, round_num: Column) -> Column:
        return pack_digits(
            pair["low"],
            pmod(pair["high"] + hash_digit(pair["low"], round_num), lit(radix)),
        )

    def invert_round(pair: Column, round_num: Column) -> Column:
        return pack_digits(
            pmod(pair["low"] - hash_digit(pair["high"], round_num), lit(radix)),
            pair["high"],
        )

    rounds = sequence(lit(1), lit(_FEISTEL_ROUNDS))
    return aggregate(
        reverse(rounds) if inverse else rounds,
        pack_digits(call_function("div", number, lit(radix)), number % radix),
        invert_round if inverse else apply_round,
        lambda pair: pair["high"] * radix + pair["low"],
    )


def _cycle_walk(
    number: Column, total: int, permute: Callable[[Column, int], Column]
) -> Column:
    """Apply ``permute`` repeatedly until the result is below ``total``.

    The domain size is ``total`` rounded up to a perfect square. A walk visits each out-of-range
    value at most once, which bounds its length. Only about ``2 * sqrt(total)`` rows need a second
    step.
    """
    radix = isqrt(max(total, 1) - 1) + 1

    def permute_if_out_of_range(value: Column, _: Column) -> Column:
        return when(value < total, value).otherwise(permute(value, radix))

    permuted = permute(number.cast("long"), radix)
    extra_steps = array_repeat(lit(0), when(permuted >= total, radix * radix - total))
    return when(permuted < total, permuted).otherwise(
        aggregate(extra_steps, permuted, permute_if_out_of_range)
    )


def shuffled_position(row_number: Column, total: int, seed: int) -> Column:
    """Map a row number from 0 to ``total - 1`` to its shuffled position for ``seed``."""
    return _cycle_walk(
        row_number,
        total,
        lambda value, radix: _feistel_permute(value, radix, seed, False),
    )


def row_number_at(
    shard: Column, slot: Column, num_shards: int, total: int, seed: int
) -> Column:
    """Return the row number at the given shard and slot without reading any data."""
    position = slot.cast("long") * num_shards + shard
    return _cycle_walk(
        position, total, lambda value, radix: _feistel_permute(value, radix, seed, True)
    )


def _number_duplicate_rows(
    df: DataFrame, sort_keys: list[Column], chunk_size: int
) -> DataFrame:
    """Assign row numbers in hash ranges that are skewed by heavily duplicated rows.

    Duplicates are collapsed to counts before the shuffle, then expanded in chunks across many tasks.
    """
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    spans = row_counts.withColumn(
        "last", col("first") + F.sum("copies").over(running_window) - 1
    )
    chunk_starts = sequence(
        col("last") - col("copies") + 1, "last", lit(chunk_size).cast("long")
    )
    chunks = spans.withColumn("start", explode(chunk_starts))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_numbers = sequence("start", least("last", col("start") + chunk_size - 1))
    return chunks.repartition(num_partitions, "start").withColumn(
        "row_number", explode(row_numbers)
    )


def number_rows(df: DataFrame, skew_threshold: int = 100_000) -> tuple[DataFrame, int]:
    """Return ``df`` with a contiguous, zero-based ``row_number``, along with the row count.

    Rows are ordered by a hash of all columns, so numbering is independent of storage layout.
    Identical rows get consecutive numbers. ``df`` is scanned twice. A hash range is split across
    tasks if its row count exceeds both ``skew_threshold`` and four times the average; this does not
    affect the numbering.
    """
    input_df = df.drop("row_number")
    renamed = rename_columns_by_position(input_df)
    hash_inputs = [
        to_json(name) if "map<" in dtype else col(name)
        for name, dtype in renamed.dtypes
    ]
    hashed = renamed.withColumn("hash", xxhash64(*hash_inputs))
    hashed = hashed.withColumn("range", shiftright("hash", 64 - _RANGE_BITS))
    range_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    range_counts = materialize(
        hashed.groupBy("range").count().withColumn("first", range_offset)
    )
    total, max_range_count = (
        value or 0 for value in range_counts.agg(F.sum("count"), F.max("count")).first()
    )

    with_offsets = hashed.join(broadcast(range_counts), "range")
    sort_keys = [col("hash"), *hash_inputs]
    output_columns = [*renamed.columns, "row_number"]
    limit = max(skew_threshold, 4 * total >> _RANGE_BITS)
    range_window = Window.partitionBy("range").orderBy(*sort_keys)
    row_number = col("first") + F.row_number().over(range_window) - 1
    numbered = (
        with_offsets.where(col("count") <= limit)
        .withColumn("row_number", row_number)
        .select(output_columns)
    )
    if max_range_count > limit:
        skewed_rows = _number_duplicate_rows(
            with_offsets.where(col("count") > limit), sort_keys, skew_threshold
        )
        numbered = numbered.union(skewed_rows.select(output_columns))
    return numbered.toDF(*input_df.columns, "row_number"), total


def assign_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, replacing any existing columns with those names.

    Assignments are deterministic for the same rows and seed. A different seed changes the shuffle
    but not the row numbers. Nulls, empty texts and long texts get no special handling, and each
    duplicate row gets its own slot. With fewer rows than shards, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, total = number_rows(df.drop("shard", "slot"))
    shuffled = numbered.withColumn(
        "slot", shuffled_position(col("row_number"), total, seed)
    )
    return shuffled.withColumns(
        {
            "shard": (col("slot") % num_shards).cast("int"),
            "slot": call_function("div", col("slot"), lit(num_shards)),
        }
    )


def _estimate_rows_per_file(materialized: DataFrame, file_bytes: int) -> int:
    """Estimate how many rows fit in ``file_bytes`` from the table's average row size on disk."""
    file_stats = materialized.groupBy(
        "_metadata.file_path", "_metadata.file_size"
    ).count()
    total_rows, total_bytes = file_stats.agg(F.sum("count"), F.sum("file_size")).first()
    return max(file_bytes * total_rows // total_bytes, 1) if total_rows else 1


@discarding_intermediates()
def write_shards(
    placed: DataFrame,
    folder: str,
    rows_per_file: int | None = None,
    file_bytes: int = 64 * MEGABYTE,
) -> int:
    """Write the output of ``assign_shards`` to a new folder as ``shard=S/part=P``, sorted by slot.

    Slot ``n`` is row ``n % rows_per_file`` of part ``n // rows_per_file``, so readers can resume
    from any slot and no task has to write a whole shard. If ``rows_per_file`` is omitted, it is
    estimated to give files of about ``file_bytes``. Returns the ``rows_per_file`` used.

    All columns are kept. If ``part`` already exists, the partition column is named ``part_`` instead.
    """
    spark, part_col = placed.sparkSession, "part"
    while part_col in map(str.lower, placed.columns):
        part_col += "_"
    with eager_shuffle_cleanup(spark), configured(spark, _COMPRESSION_CONF):
        # Materialize to release the row-numbering shuffle before the output shuffle starts.
        materialized = materialize(rename_columns_by_position(placed))
        rows_per_file = rows_per_file or _estimate_rows_per_file(
            materialized, file_bytes
        )
        part_number = call_function("div", col("slot"), lit(rows_per_file))
        with_parts = materialized.toDF(*placed.columns).withColumn(
            part_col, part_number
        )
        ordered = with_parts.repartition("shard", part_col).sortWithinPartitions(
            "shard", part_col, "slot"
        )
        ordered.write.partitionBy("shard", part_col).parquet(folder)
    return rows_per_file

"""Spark helpers shared by the corpus operators: batched UDFs and training data sampling."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from funnelmart.functions.logic import as_column

MEGABYTE = 1 << 20
# Per-row overhead added to the text size, so that a slice of tiny texts is also bounded.
ROW_BYTES = 256


def slices_by_size(sizes: np.ndarray, target_bytes: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``target_bytes`` by at most their last row."""
    sizes = sizes.astype(np.int64) + ROW_BYTES
    slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_texts(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split texts into contiguous slices exceeding ``target_bytes`` by at most their last text."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = MEGABYTE
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of about ``slice_bytes``.

    The UDF's first argument is the text column. Spark sizes batches mostly by row count, whereas
    the memory usage of ``func`` scales with bytes.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_texts(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    # Mark as nondeterministic so the optimizer doesn't re-evaluate it for each downstream filter.
    udf = arrow_udf(apply_in_slices, return_type).asNondeterministic()
    return lambda text, *args: udf(as_column(text).cast("string"), *args)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_col = unique_column_name(df, "fields_to_add")
    struct_df = df.withColumn(temp_col, struct_col)
    columns = {
        field: col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(columns).drop(temp_col)


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position so that they can't collide with temporary columns."""
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))


def limit_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows ordered by row hash."""
    return df.orderBy(xxhash64(*df.columns)).limit(limit)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` rows with the lowest hashes, regardless of row order or partitioning."""
    # Pre-filter on the hash so that each task doesn't send ``limit`` rows to the final merge.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return limit_by_hash(
        df.where(xxhash64(*df.columns) / 2.0**64 + 0.5 <= fraction), limit
    )


def join_labelled_examples(
    docs: DataFrame, sample: DataFrame, inputs: Column
) -> DataFrame:
    """Return the distinct ``id``, ``inputs`` and ``label`` of the documents in ``sample``.

    ``sample`` is a bounded DataFrame of document ids and labels. It is broadcast so that documents
    are filtered in the scan stage.
    """
    join_key = sample.columns[0]
    label_col = unique_column_name(docs, "label")
    labelled_df = docs.join(broadcast(sample.toDF(join_key, label_col)), join_key)
    examples_df = labelled_df.select(
        col(join_key).alias("id"), inputs.alias("inputs"), label_col
    )
    return examples_df.toDF("id", "inputs", "label").distinct()


def collect_examples(
    docs: DataFrame, sample: DataFrame, inputs: Column, limit: int
) -> pa.Table:
    """Collect at most ``limit`` training examples from ``join_labelled_examples``."""
    return limit_by_hash(join_labelled_examples(docs, sample, inputs), limit).toArrow()

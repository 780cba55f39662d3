"""Skew-aware window operations over the ordered rows of each key.

A window sends all rows of a key to one task. ``SlicedOrdering`` computes the same results from
consecutive slices of the key: slices are processed in parallel, and only one or two rows per slice
are combined to propagate results across slices. ``apply_in_key_order`` selects the strategy for
each key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from funnelmart.functions.logic import ColumnOrName, as_column
from funnelmart.operators.joins import union_by_name
from funnelmart.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.funnelmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_SAMPLED_ROWS_PER_HOT_KEY = 200
_SMALL_INPUT_BYTES = 1 << 20

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Ordering:
    """Window operations partitioned by ``keys`` and sorted by ``order``.

    Rows sort ascending with nulls first, or descending with nulls last.
    """

    keys: Sequence[str]
    order: Sequence[str]
    descending: bool = field(default=False, kw_only=True)

    def backward(self) -> "Ordering":
        """Return the reversed ordering, which requires a sort but no additional shuffle."""
        return replace(self, descending=not self.descending)

    def neighbours(
        self,
        rows: DataFrame,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add lag and lead columns, each specified as {output column: source column}."""
        return rows.withColumns(
            self._shifted(self._window(), previous or {}, following or {})
        )

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add cumulative aggregates that include the current row, e.g. ``total=(F.sum, "n")``."""
        window = _cumulative_window(self._window())
        return rows.withColumns(
            {
                name: agg_fn(value).over(window)
                for name, (agg_fn, value) in aggregates.items()
            }
        )

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.running(rows, **{output_col: (F.sum, lit(1))})

    def _window(self, *extra_keys: ColumnOrName) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self._sorting())

    def _sorting(self) -> list[Column]:
        return list(map(desc if self.descending else asc, self.order))

    @staticmethod
    def _shifted(
        window: WindowSpec, previous: Mapping[str, str], following: Mapping[str, str]
    ) -> dict[str, Column]:
        return {
            **{name: lag(value).over(window) for name, value in previous.items()},
            **{name: lead(value).over(window) for name, value in following.items()},
        }


@dataclass(frozen=True)
class SlicedOrdering(Ordering):
    """An ordering that splits each key into slices for parallel processing.

    The sort order must have no ties, and ``slice`` must be non-decreasing within each key.
    """

    slice: Column

    def backward(self) -> "SlicedOrdering":
        """Return the ordering with both the slices and the rows within them reversed."""
        return replace(self, descending=not self.descending, slice=-self.slice)

    def neighbours(
        self,
        rows: DataFrame,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Compute lag and lead values within each slice, then across slice boundaries."""
        previous, following = previous or {}, following or {}
        slice_window = self._window("_slice")
        sliced_df = rows.withColumn("_slice", self.slice).withColumns(
            {
                **self._shifted(slice_window, previous, following),
                "_opens": lag(lit(False), default=True).over(slice_window),
                "_closes": lead(lit(False), default=True).over(slice_window),
            }
        )
        is_interior = ~col("_opens") & ~col("_closes")
        boundary_window = self._window(when(is_interior, struct("_slice")))
        corrected_cols = {
            name: when(
                col("_opens" if name in previous else "_closes"), value
            ).otherwise(col(name))
            for name, value in self._shifted(
                boundary_window, previous, following
            ).items()
        }
        return sliced_df.withColumns(corrected_cols).drop("_slice", "_opens", "_closes")

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add cumulative aggregates, seeding each slice with the result of all preceding slices."""

        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }

        input_cols = {name: as_column(value) for name, (_, value) in aggregates.items()}
        sliced_df = rows.withColumns(
            {**input_cols, "_slice": self.slice, "_is_row": lit(True)}
        )
        preceding_slices_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seeds_df = (
            sliced_df.groupBy(*self.keys, "_slice")
            .agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
            )
            .withColumns(
                {**aggregate_over(preceding_slices_window), "_is_row": lit(False)}
            )
        )
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            "_is_row", *self._sorting()
        )
        return (
            union_by_name(sliced_df, seeds_df)
            .withColumns(aggregate_over(_cumulative_window(slice_window)))
            .where("_is_row")
            .drop("_slice", "_is_row")
        )


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the key values in ``columns`` that have too many rows for one task."""

    columns: Sequence[str]
    hashes: Sequence[int]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def test(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return xxhash64(*self.columns).isin(list(self.hashes))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys in ``rows`` that have too many rows for one task.

    Row counts are estimated in one pass over the key columns; the estimate only selects between two
    exact strategies. Returns at most one key per shuffle partition, largest first. Any remaining
    key has no more rows than an average partition and does not need splitting.

    Unless a threshold is configured, the scan is skipped when the entire input fits in one task.
    """
    conf = rows.sparkSession.conf
    rows = rows.select(*keys)
    configured_threshold = conf.get(HOT_KEY_ROWS_SETTING, None)
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if configured_threshold is None and int(str(size_bytes)) <= _SMALL_INPUT_BYTES:
        return HotKeys(keys, [])
    threshold = int(configured_threshold or DEFAULT_HOT_KEY_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    hot_key_counts = (
        rows.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
        .where(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .take(int(conf.get("spark.sql.shuffle.partitions")))
    )
    return HotKeys(keys, [row.key_hash for row in hot_key_counts])


def apply_in_key_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, Ordering], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply ``transform`` using the ordering strategy suited to each key's row count.

    Regular keys need a single shuffle, regardless of how many windows ``transform`` uses. Hot keys
    are range-partitioned evenly, even when their rows tie or are duplicates. In both cases
    ``transform`` receives every row and must explicitly select its output columns. If ``keys`` is
    empty, all rows are treated as one key.

    Detecting hot keys scans ``rows``, so pass ``hot_keys`` if they are available from a cheaper
    source. They may be defined on a subset of the key columns.
    """
    if not keys:
        rows = rows.withColumn("_all", lit(0))
        keys = ["_all"]
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return transform(rows, Ordering(keys, order_by))
    # Tie-breakers and range bounds are nondeterministic, so materialize each before use.
    hot_df = materialize(
        rows.where(hot_keys.test()).withColumn("_tie", monotonically_increasing_id())
    )
    partitioned_df = hot_df.repartitionByRange(*keys, *order_by, "_tie")
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    hot_result_df = transform(
        partitioned_df, SlicedOrdering(keys, [*order_by, "_tie"], col("_range"))
    )
    return transform(
        rows.where(~hot_keys.test()), Ordering(keys, order_by)
    ).unionByName(hot_result_df)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, or globally without keys, breaking ties arbitrarily."""

    def add_row_number(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.numbered(df, output_col).select(*rows.columns, output_col)

    return apply_in_key_order(rows, keys, order_by, add_row_number)

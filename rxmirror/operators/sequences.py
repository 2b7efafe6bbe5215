"""Skew-resistant window functions over each key's ordered rows.

A regular window sorts all rows of a key in one task. This module samples the data to find hot
keys and splits each of them into contiguous ranges called *slices*. The window runs within each
slice, and values that depend on the key's other slices come from one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from rxmirror.scratch import Saved, checkpoint_with_metrics
from rxmirror.session import max_rows_per_slice

_SAMPLES_PER_SLICE = 16
_SAMPLE_SEED = 1


@dataclass(frozen=True)
class WindowMeasure:
    """A window computation that can be evaluated per slice and then merged.

    ``across`` applies it over a window, ``summarise`` aggregates a slice to a single summary
    value, and ``combine`` merges the within-slice result with the cross-slice result.
    """

    value: Column
    across: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_measure(value: Column, offset: int, summarise: Callable) -> WindowMeasure:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from no row.
    return WindowMeasure(
        struct(value.alias("value")),
        lambda wrapped, window: lag(wrapped, offset).over(window),
        summarise,
        lambda within_slice, cross_slice: coalesce(within_slice, cross_slice)["value"],
    )


def lag_value(value: Column) -> WindowMeasure:
    """Return the value from the key's previous row, or null for the first row."""
    return _offset_measure(value, 1, max_by)


def lead_value(value: Column) -> WindowMeasure:
    """Return the value from the key's next row, or null for the last row."""
    return _offset_measure(value, -1, min_by)


def max_before(value: Column) -> WindowMeasure:
    """Return the maximum non-null value over the key's preceding rows."""
    return WindowMeasure(
        value,
        lambda column, window: F.max(column).over(_preceding_frame(window)),
        lambda column, _: F.max(column),
        greatest,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return the sum of an integer column over the key's preceding rows, or 0 for the first row."""
    return WindowMeasure(
        value,
        lambda column, window: F.sum(column).over(_preceding_frame(window)),
        lambda column, _: F.sum(column),
        lambda within_slice, cross_slice: coalesce(within_slice, lit(0))
        + coalesce(cross_slice, lit(0)),
    )


def count_before() -> WindowMeasure:
    return sum_before(lit(1))


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted by ``order``, which is non-null and unique per key."""

    sliced: DataFrame
    keys: list[str]
    order: list[str]
    cuts: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame | Saved, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Slice ``df``, whose keys must be non-null. With no keys, all rows form one sequence.

        The input is scanned several times, so it should come directly from storage. Sampling
        only balances the load; it never affects the results.
        """
        keys, order = list(keys), list(order)
        df, row_count = (
            (df.rows, df.count) if isinstance(df, Saved) else (df, df.count())
        )
        boundaries_df, max_boundaries = _find_slice_boundaries(
            df, row_count, keys, order[0]
        )
        if boundaries_df is None:
            return cls(df.withColumn("_slice", lit(0)), keys, order, None)
        return cls(
            _assign_slice_ids(df, keys, order[0], boundaries_df, max_boundaries),
            keys,
            order,
            boundaries_df,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> "Sequences":
        """Filter rows. Later measures see only the remaining rows and need no extra shuffle."""
        return replace(self, sliced=self.sliced.where(condition))

    def measure(self, **measures: WindowMeasure) -> "Sequences":
        """Add one column per measure."""
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        df = self.sliced.withColumns(
            {n: m.across(m.value, slice_window) for n, m in measures.items()}
        )
        if self.cuts is None:
            df = df.withColumns({f"_far_{name}": lit(None) for name in measures})
        else:
            cross_slice_df = self._across_slices(measures)
            df = df.join(broadcast(cross_slice_df), [*self.keys, "_slice"], "left")
        combined_cols = {
            n: m.combine(col(n), col(f"_far_{n}")) for n, m in measures.items()
        }
        return replace(
            self,
            sliced=df.withColumns(combined_cols).drop(*(f"_far_{n}" for n in measures)),
        )

    def _across_slices(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Return cross-slice results, one row per hot-key slice (at most twice the boundary count)."""
        hot_rows_df = self.sliced
        if self.keys:
            hot_rows_df = hot_rows_df.join(
                broadcast(self.cuts.select(self.keys)), self.keys, "left_semi"
            )
        sort_key = struct(*self.order)
        summaries_df = hot_rows_df.groupBy(*self.keys, "_slice").agg(
            *(
                m.summarise(m.value, sort_key).alias(name)
                for name, m in measures.items()
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy("_slice")
        cross_slice_cols = (
            m.across(col(n), key_window).alias(f"_far_{n}") for n, m in measures.items()
        )
        return summaries_df.select(*self.keys, "_slice", *cross_slice_cols)


def _find_slice_boundaries(
    df: DataFrame, row_count: int, keys: list[str], sort_col: str
) -> tuple[DataFrame | None, int]:
    """Find each hot key's boundaries (``_cuts``): the sorted ``sort_col`` values that start a slice.

    Also returns the maximum number of boundaries per key. The sample size, and hence the boundary
    count, is a fixed multiple of the number of shuffle partitions, regardless of table size.
    """
    spark = df.sparkSession
    rows_per_slice = max_rows_per_slice(spark, row_count)
    if row_count < 2 * rows_per_slice:
        return None, 0

    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundary_values = F.filter("sampled", lambda _, i: (i > 0) & (i % stride == 0))
    # Checkpoint the boundaries so that a retried task assigns its rows to the same slices.
    boundaries = checkpoint_with_metrics(
        df.select(*keys, sort_col)
        .sample(stride / rows_per_slice, _SAMPLE_SEED)
        .groupBy(*keys)
        .agg(sort_array(collect_list(sort_col)).alias("sampled"))
        .where(size("sampled") >= 2 * stride)
        .select(*keys, array_distinct(boundary_values).alias("_cuts")),
        most=F.max(size("_cuts")),
    )
    return (
        (boundaries.rows, boundaries.totals["most"]) if boundaries.count else (None, 0)
    )


def _assign_slice_ids(
    df: DataFrame,
    keys: list[str],
    sort_col: str,
    boundaries_df: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Add ``_slice``, the number of the key's boundaries <= ``sort_col``, using binary search."""
    if keys:
        df = df.join(broadcast(boundaries_df), keys, "left")
    else:
        df = df.withColumn("_cuts", boundaries_df.scalar())
    df = df.withColumn("_slice", lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col("_slice") + (1 << bit)
        reaches_boundary = get("_cuts", candidate_slice - 1) <= col(sort_col)
        df = df.withColumn(
            "_slice", when(reaches_boundary, candidate_slice).otherwise(col("_slice"))
        )
    return df.drop("_cuts")

"""Exact quantiles computed from a histogram, so only each group's distinct values are sorted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when


def cumulative_histogram(
    rows: DataFrame, keys: Sequence[str], value: str, **aggregates: Column
) -> DataFrame:
    """Return one row per key and value, including null, with a ``rows`` count and ``aggregates``.

    ``last_rank`` is the cumulative count of the key's non-null values up to and including this
    one, and ``measured`` is the key's total non-null count.
    """
    histogram_df = rows.groupBy(*keys, value).agg(
        count("*").alias("rows"), *(agg.alias(name) for name, agg in aggregates.items())
    )
    non_null_count = F.sum(when(isnotnull(value), col("rows")))
    key_window = Window.partitionBy(*keys)
    return histogram_df.withColumns(
        {
            "last_rank": non_null_count.over(key_window.orderBy(value)),
            "measured": non_null_count.over(key_window),
        }
    )


def percentile(value: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to its nearest-rank percentile (``percent`` is 0-100)."""
    return F.min(when(col("last_rank") * 100 >= col("measured") * percent, col(value)))


def median(value: str) -> Column:
    """Aggregate a cumulative histogram to its median; even counts average the two middle values."""
    upper_median = F.min(when(col("last_rank") * 2 > col("measured"), col(value)))
    return (percentile(value, 50) + upper_median) / 2

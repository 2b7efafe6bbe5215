"""Uniqueness and completeness metrics for table keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from rxmirror.functions.rows import any_of


def compute_key_statistics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count``, ``distinct_keys``, ``null_keys`` and ``repeated_keys``.

    ``null_keys`` counts rows with a null in any key column. ``repeated_keys`` counts non-null keys
    that occur in more than one row.
    """
    has_null_key = any_of(isnull(key) for key in keys)
    rows_per_key = col("_rows")
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .agg(
            coalesce(F.sum(rows_per_key), lit(0)).alias("row_count"),
            count_if(~has_null_key).alias("distinct_keys"),
            coalesce(F.sum(when(has_null_key, rows_per_key)), lit(0)).alias(
                "null_keys"
            ),
            count_if(~has_null_key & (rows_per_key > 1)).alias("repeated_keys"),
        )
    )


def key_report(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``compute_key_statistics`` per ``table_name``. Inputs must contain only key columns."""
    table_stats = (
        compute_key_statistics(df, df.columns).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in keys_by_table.items()
    )
    return reduce(lambda acc, df: acc.union(df), table_stats)

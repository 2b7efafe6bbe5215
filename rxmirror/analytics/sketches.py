"""Approximate staging metrics that use a single scan and shuffle only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rxmirror.functions.times import seconds_between
from rxmirror.layout import RecordLayout

_HLL_BITS = 15  # a standard error of 0.6%
_QUANTILE_ACCURACY = 2000  # a rank error of at most 0.05%
_MAX_TRACKED_VALUES = 3000  # a count error of at most 0.1% of all rows
_MERGE_GROUPS = 256


def _staged_date() -> Column:
    return col("staged_at").cast("date").alias("staged_date")


def distinct_keys(staged: DataFrame, layout: RecordLayout, days: int = 7) -> DataFrame:
    """Count rows per date and estimate distinct keys for that date and the trailing ``days``."""
    # Hash the keys first, because the HLL sketch ignores empty strings.
    daily_df = staged.groupBy(_staged_date()).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64(layout.key), _HLL_BITS).alias("keys"),
    )
    is_same_day = col("days_later") == 0
    return (
        daily_df.withColumn("days_later", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("staged_date", "days_later").alias("staged_date"))
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("staged_rows"),
            F.max(when(is_same_day, hll_sketch_estimate("keys"))).alias("keys_day"),
            hll_sketch_estimate(hll_union_agg("keys")).alias(f"keys_{days}_days"),
        )
        .where(isnotnull("staged_rows"))
    )


def compute_ingest_lag(
    staged: DataFrame, layout: RecordLayout, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily percentiles of the lag from modification to staging, in whole seconds."""
    lag = floor(seconds_between(col(layout.version), col("staged_at"))).cast("long")
    quantiles = percentile_approx(
        lag, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        staged.where(isnotnull(layout.version))
        .groupBy(_staged_date())
        .agg(count("*").alias("measured_rows"), quantiles.alias("lags"))
        .withColumns(
            {f"p{p}_seconds": col("lags")[i] for i, p in enumerate(percentiles)}
        )
        .drop("lags")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's non-null values that occur in at least ``min_share`` of all rows.

    Counts are approximate, so the threshold is lowered by 25% to avoid false negatives.
    """
    threshold = 0.75 * min_share
    # Merge sketches in two stages so that no single task has to merge one per input partition.
    partial_sketches_df = df.groupBy(
        pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    ).agg(
        count("*").alias("rows"),
        *(
            expr(f"approx_top_k_accumulate(string({c}), {_MAX_TRACKED_VALUES}) AS {c}")
            for c in columns
        ),
    )
    combine_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})"
    top_k_sql = f"approx_top_k_estimate({combine_sql}, {int(2 / threshold)})"
    return (
        partial_sketches_df.unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), expr(top_k_sql).alias("leaders"))
        .select(
            "column_name",
            inline("leaders").alias("hot_value", "estimated_rows"),
            "total_rows",
        )
        .where(
            isnotnull("hot_value")
            & (col("estimated_rows") >= threshold * col("total_rows"))
        )
    )

"""Similarity joins that find similar strings without an all-pairs comparison."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    overlay,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
)

from rxmirror.operators.joins import lookup_join
from rxmirror.scratch import checkpoint_with_metrics
from rxmirror.session import get_salt_factor

# Groups with more rows than this are split into tiles to spread their self-join across tasks.
TILE_ROWS = 1000


def find_one_edit_pairs(words_df: DataFrame, word_col: str) -> DataFrame:
    """Find row pairs whose ``word_col`` differs by one inserted, deleted or substituted code point.

    The words must be distinct. Returns both rows as the structs ``a`` and ``b``, in word order.

    Each word is indexed by all of its single-character deletion variants. Two words with the
    same variant at the same position differ by a substitution, and a variant that is itself a
    word indicates a deletion. The joins therefore produce no false positives to filter out.
    """
    keyed_df = words_df.select(
        col(word_col).alias("rest"), struct(*words_df.columns).alias("row")
    )
    variants_df = keyed_df.withColumn(
        "place", explode(sequence(lit(1), length("rest")))
    ).select(overlay("rest", lit(""), "place", 1).alias("rest"), "place", "row")
    row, other = col("row"), col("other")

    def as_right_side(df: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark's size estimate ignores the explode, so it would
        # broadcast a side that isn't small.
        return df.withColumnRenamed("row", "other").hint("merge")

    substitutions_df = variants_df.join(as_right_side(variants_df), ["rest", "place"])
    # Deleting any character of a run such as "ll" gives the same variant; keep only the last.
    is_last_in_run = substring(row[word_col], "place", 1) != substring(
        "rest", "place", 1
    )
    deletions_df = variants_df.where(is_last_in_run).join(
        as_right_side(keyed_df), "rest"
    )
    is_ordered = row[word_col] < other[word_col]
    return (
        substitutions_df.where(is_ordered)
        .select(row, other)
        .union(deletions_df.select(row, other))
        .select(
            when(is_ordered, row).otherwise(other).alias("a"),
            when(is_ordered, other).otherwise(row).alias("b"),
        )
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two non-empty arrays without duplicates."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)


def bit_signature(members: Column | str) -> Column:
    """Build an array's signature: its ``size`` and ``bits``, a 64-bit XOR bitmap.

    Each element flips one bit, chosen by its hash. See ``may_reach_threshold``.
    """

    def flip_bit(acc: Column, element: Column) -> Column:
        one = lit(1).cast("long")
        return acc.bitwiseXOR(
            call_function("shiftleft", one, pmod(F.hash(element), lit(64)))
        )

    bits = aggregate(members, lit(0).cast("long"), flip_bit)
    return struct(size(members).alias("size"), bits.alias("bits"))


def may_reach_threshold(left: Column, right: Column, threshold: float) -> Column:
    """Compare two bit signatures; false only if their arrays can't reach the Jaccard ``threshold``.

    Each bit that differs between the signatures implies an element found in only one array.
    """
    min_symmetric_diff = greatest(
        bit_count(left["bits"].bitwiseXOR(right["bits"])),
        F.abs(left["size"] - right["size"]),
    )
    total_size = left["size"] + right["size"]
    return (total_size - min_symmetric_diff) / (
        total_size + min_symmetric_diff
    ) >= threshold


def required_band_count(threshold: float, hashes_per_band: int, recall: float) -> int:
    """Return the LSH band count needed to find a pair at ``threshold`` with probability ``recall``."""
    if threshold >= 1:
        return 1
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**hashes_per_band))


def minhash_buckets(hashes_per_column: Mapping[str, int], num_bands: int) -> Column:
    """Compute one LSH bucket ID per band, from the given number of MinHash values per array column.

    The arrays must be non-empty and contain 64-bit hashes.

    The probability that two rows collide in a band is the product of their arrays' Jaccard
    similarities, each raised to its number of hashes. Rows must therefore be similar in all arrays.
    """
    hash_counts = list(hashes_per_column.values())

    @arrow_udf("array<bigint>")
    def compute_buckets(*arrays: pa.Array) -> pa.Array:
        rng = np.random.default_rng(0)

        def draw_odd_multiplier():
            return rng.integers(1 << 64, dtype=np.uint64) | np.uint64(1)

        columns = []
        for array in arrays:
            sizes = array.value_lengths().to_numpy()
            columns.append(
                (array.flatten().to_numpy().view(np.uint64), np.cumsum(sizes) - sizes)
            )
        bucket_ids = np.zeros((num_bands, len(arrays[0])), dtype=np.uint64)
        for band in bucket_ids:
            for (values, starts), num_hashes in zip(columns, hash_counts, strict=True):
                for _ in range(num_hashes):
                    band += (
                        np.minimum.reduceat(values * draw_odd_multiplier(), starts)
                        * draw_odd_multiplier()
                    )
        offsets = np.arange(len(arrays[0]) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, bucket_ids.T.ravel().view(np.int64))

    return compute_buckets(*hashes_per_column)


def tile_count(members: Column) -> Column:
    return ceil(members / TILE_ROWS).cast("int")


def explode_tile_ids(tiles: Column | str) -> Column:
    return explode(sequence(lit(1), tiles))


def assign_tile_id(id_col: str, tiles: Column | str) -> Column:
    return pmod(F.hash(id_col), tiles) + 1


def add_column_suffix(
    rows: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    return rows.toDF(
        *(name if name in exclude else name + suffix for name in rows.columns)
    )


def find_candidate_pairs(rows: DataFrame, prefilter: Column) -> DataFrame:
    """Find distinct pairs (``id_a`` < ``id_b``) of rows (``id``, ``buckets``) that share a bucket.

    ``prefilter``, a cheap predicate on the rows' other columns suffixed with ``_a`` and ``_b``,
    drops pairs before they are shuffled. Skewed buckets are neither capped nor skipped: their
    self-join is split into tiles.
    """
    exploded_df = rows.withColumn("bucket", explode("buckets")).drop("buckets")
    # The sample only determines the number of tiles per bucket.
    sample_rate = min(1.0, 20 / TILE_ROWS)
    sample_df = rows.sample(sample_rate, 1).select(explode("buckets").alias("bucket"))
    skewed_buckets = checkpoint_with_metrics(
        sample_df.groupBy("bucket")
        .agg(tile_count(count("*") / sample_rate).alias("tiles"))
        .where(col("tiles") > 1)
    )
    join_sides, join_keys = [exploded_df, exploded_df], ["bucket"]
    if skewed_buckets.count:
        tiled_df = lookup_join(
            exploded_df, skewed_buckets, ["bucket"], spread_by="id"
        ).fillna({"tiles": 1})
        assigned_tile = assign_tile_id("id", "tiles")
        all_tiles = explode_tile_ids("tiles")
        join_keys = ["bucket", "across", "down"]
        # AQE would coalesce partitions by input size, but this join's cost is driven by its output.
        join_sides = [
            tiled_df.select(
                *exploded_df.columns, tile_x.alias("across"), tile_y.alias("down")
            ).repartition(get_salt_factor(rows.sparkSession), *join_keys)
            for tile_x, tile_y in (
                (assigned_tile, all_tiles),
                (all_tiles, assigned_tile),
            )
        ]
    left_df = add_column_suffix(join_sides[0], "_a", join_keys)
    right_df = add_column_suffix(join_sides[1], "_b", join_keys)
    return (
        left_df.join(right_df.hint("merge"), join_keys)
        .where((col("id_a") < col("id_b")) & prefilter)
        .select("id_a", "id_b")
        .distinct()
    )

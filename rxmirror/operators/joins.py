"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from rxmirror.scratch import Saved, checkpoint_with_metrics
from rxmirror.session import get_salt_factor


def salt(df: DataFrame, *spread_by: Column | str) -> Column:
    """Return a deterministic salt that distributes a key's rows across all shuffle partitions."""
    return pmod(xxhash64(*spread_by), lit(get_salt_factor(df.sparkSession)))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Saved,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have at most one row per key.

    The lookup table is checkpointed to measure its size, and broadcast if small. Otherwise ``df``
    is salted by ``spread_by``, a column that varies within a key, and each lookup row is replicated
    only to the salts that occur with its key. The replicated table is broadcast if it is small.
    """
    keys = list(keys)
    if not isinstance(lookup, Saved):
        lookup = checkpoint_with_metrics(lookup)
    if lookup.is_small:
        return df.join(lookup.join_side, keys, how)
    salted_df = df.withColumn("_salt", salt(df, spread_by))
    salted_keys = checkpoint_with_metrics(salted_df.select(*keys, "_salt").distinct())
    replicated = lookup.rows.join(salted_keys.join_side, keys)
    replicated = (
        checkpoint_with_metrics(replicated).join_side
        if salted_keys.is_small
        else replicated.hint("merge")
    )
    return salted_df.join(replicated, [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df``. A small key set avoids shuffling ``df``."""
    distinct_keys = checkpoint_with_metrics(keys_df.select(*keys).distinct())
    return df.join(distinct_keys.join_side, list(keys), "left_semi")

"""Select the top-ranked rows per key.

A *rank* is a list of columns: rows are compared column by column in descending order, with nulls
last. Each task reduces its own rows before the shuffle, so a hot key shuffles only a few rows
per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, max_by, row_number, struct, when

from rxmirror.operators.joins import salt

Rank = Sequence[Column | str]


def rank_by_version(version_col: str, *tiebreakers: str, undated_wins: bool) -> Rank:
    """Rank by version, then ``tiebreakers``. Null versions rank first if ``undated_wins``, else last."""
    return [*([isnull(version_col)] if undated_wins else []), version_col, *tiebreakers]


def top_row_per_key(rows: DataFrame, keys: Sequence[str], rank: Rank) -> DataFrame:
    """Return the highest-ranking row for each key."""
    rank_window = Window.partitionBy(*keys).orderBy(*(desc(column) for column in rank))
    ranked_df = rows.withColumn("_place", row_number().over(rank_window))
    return ranked_df.where(col("_place") == 1).drop("_place")


def top_row_with_aggregates(
    rows: DataFrame, keys: Sequence[str], rank: Rank, **aggregates: Column
) -> DataFrame:
    """Return the highest-ranking row for each key, with ``aggregates`` over all of the key's rows."""
    non_key_struct = struct(*(column for column in rows.columns if column not in keys))
    return (
        rows.groupBy(*keys)
        .agg(
            max_by(non_key_struct, struct(*rank)).alias("_best"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
        .select(*keys, "_best.*", *aggregates)
    )


def top_k_with_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    weight: Column,
    salt_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, sorted by ``order_by``, in one pass over ``rows``.

    Adds ``place`` (1-based) and ``total``, the sum of ``weight`` over all of the key's rows. Each
    key is salted by ``salt_col`` and ranked per salt; only those top rows enter the final ranking.
    """
    salted_window = Window.partitionBy(*keys, "_salt")
    partial_top_k_df = (
        rows.withColumn("_salt", salt(rows, salt_col))
        .withColumns(
            {
                "place": row_number().over(salted_window.orderBy(*order_by)),
                "total": F.sum(weight).over(salted_window),
            }
        )
        .where(col("place") <= k)
    )
    key_window = Window.partitionBy(*keys)
    total = F.sum(when(col("place") == 1, col("total"))).over(key_window)
    return (
        partial_top_k_df.withColumns(
            {"place": row_number().over(key_window.orderBy(*order_by)), "total": total}
        )
        .where(col("place") <= k)
        .drop("_salt")
    )

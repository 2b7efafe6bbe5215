"""Prefilter joins with a bitmap to avoid shuffling rows that have no match on the other side.

The bitmap is capped at ``SLOTS`` bits (16 MiB) regardless of table size, so it is always safe to
broadcast. As it saturates, the false positive rate increases, but results are unaffected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    getbit,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from rxmirror.functions.rows import unique_column_name
from rxmirror.scratch import Saved

SLOTS = 1 << 27
_SLOTS_PER_KEY = 64


def split_by_slot(
    rows: DataFrame, build_df: DataFrame, slot: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``slot`` occurs in ``build_df`` and the rest.

    ``slot`` must evaluate to a long below ``SLOTS``.
    """
    page_col = unique_column_name(rows, "page")
    words_col = unique_column_name(rows, "words")
    page_number = shiftright(slot, 12).alias(page_col)
    word_idx, bit_idx = (
        shiftright(slot, shift).bitwiseAND(63).cast("int") for shift in (6, 0)
    )
    sparse_words = map_from_entries(collect_list(struct("word", "bits")))
    dense_words = transform(
        sequence(lit(0), lit(63)), lambda i: zeroifnull(col("sparse")[i])
    )
    bitmap_df = (
        build_df.groupBy(page_number, word_idx.alias("word"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx)).alias(
                "bits"
            )
        )
        .groupBy(page_col)
        .agg(sparse_words.alias("sparse"))
        .select(page_col, dense_words.alias(words_col))
    )
    joined_df = rows.select("*", page_number).join(
        broadcast(bitmap_df), page_col, "left"
    )
    is_set = getbit(zeroifnull(get(words_col, word_idx)), bit_idx) == 1
    return joined_df.where(is_set).drop(page_col, words_col), joined_df.where(
        ~is_set
    ).drop(page_col, words_col)


def split_by_key(
    rows: DataFrame, lookup: Saved, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``lookup`` and definite non-matches."""
    num_slots = min(_SLOTS_PER_KEY * max(lookup.count, 1), SLOTS)
    return split_by_slot(rows, lookup.rows, pmod(xxhash64(key), lit(num_slots)))


def prefiltered_join(
    rows: DataFrame, lookup: Saved, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide ``rows`` to a narrow, selective ``lookup``, shuffling only candidate matches."""
    if lookup.is_small:
        return rows.join(lookup.join_side, key, how)
    candidates_df, unmatched_df = split_by_key(rows, lookup, key)
    joined_df = candidates_df.join(lookup.join_side, key, how)
    if how in ("left", "left_anti"):
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df

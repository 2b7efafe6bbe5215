"""Shared column expressions and deduplication helpers for document tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from rxmirror.functions.rows import unique_column_name
from rxmirror.llm.sieve import split_by_key
from rxmirror.scratch import written


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(column, lit(""))


def valid_utf8_text(column: Column | str = "text") -> Column:
    """Like ``text_or_empty``, but safe for Python UDFs: invalid UTF-8 is replaced with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def document_key() -> Column:
    """Build a compact document key that sorts by ``doc_id``, nulls first.

    The key is never null, and distinguishes different texts even if their ids are null or equal.
    """
    return struct("doc_id", xxhash64(text_or_empty()).alias("content"))


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per value of ``keys``, chosen by content hash so that it is deterministic."""
    row_num_col = unique_column_name(df, "place")
    window = Window.partitionBy(*keys).orderBy(xxhash64(struct("*").cast("string")))
    return (
        df.withColumn(row_num_col, row_number().over(window))
        .where(f"{row_num_col} = 1")
        .drop(row_num_col)
    )


def filter_retained_docs(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` retained after deduplication, with all their columns.

    ``keep_flags`` has the ``key`` (see ``document_key``) and ``kept`` flag of every row that has a
    duplicate. Each kept key yields one row, however often that row is repeated. No row is shuffled
    twice, and unique rows are shuffled only if they are false positives of the prefilter.
    """
    key_col = unique_column_name(docs, "key")
    kept_col = unique_column_name(docs, "kept")
    flags = written(keep_flags.select("key", "kept").toDF(key_col, kept_col))
    # Cast to the stored key type up front; an implicit cast in the join would lose partitioning.
    keyed = docs.withColumn(
        key_col, document_key().cast(flags.rows.schema[key_col].dataType)
    )
    if flags.is_small:
        unique = keyed.join(flags.join_side, key_col, "left_anti")
        kept_docs = keyed.join(
            flags.where(col(kept_col)).join_side, key_col, "left_semi"
        )
        deduplicated = deduplicate_by_key(kept_docs, key_col)
    else:
        candidates, unique = split_by_key(keyed, flags, key_col)
        flags_by_key = flags.rows.groupBy(key_col).agg(
            bool_or(kept_col).alias(kept_col)
        )
        # Duplicate rows are dropped before the shuffle, and the join reuses the key partitioning.
        flagged = deduplicate_by_key(candidates, key_col).join(
            flags_by_key.hint("merge"), key_col, "left"
        )
        deduplicated = flagged.where(coalesce(kept_col, lit(True))).drop(kept_col)
    return unique.drop(key_col).union(deduplicated.drop(key_col))

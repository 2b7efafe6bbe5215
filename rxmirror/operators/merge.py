"""Merge changes into a table. Keys must be unique on both sides; updates replace the entire row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from rxmirror.functions.rows import first_matching_name, matching_names
from rxmirror.operators.joins import filter_by_keys
from rxmirror.scratch import checkpoint_with_metrics


def _null_safe_join(
    target: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    conditions = [col(f"target.{key}").eqNullSafe(col(f"other.{key}")) for key in keys]
    return target.alias("target").join(other.alias("other"), conditions, how)


def semi_join(target: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``target`` whose key is in ``other``, using null-safe equality."""
    return _null_safe_join(target, other, keys, "left_semi")


def anti_join(target: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``target`` whose key is not in ``other``, using null-safe equality."""
    return _null_safe_join(target, other, keys, "left_anti")


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite existing rows, even with older versions or null values."""
    return anti_join(target, changes, keys).unionByName(changes)


def drop_superseded_changes(
    changes: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    rank_columns: Sequence[str],
    keep_ties: bool,
) -> DataFrame:
    """Keep changes that have no target row or outrank it (or tie, with ``keep_ties``).

    Nulls rank lowest.
    """
    rank = struct(*rank_columns)
    target_rank = col("_held")
    target_ranks = checkpoint_with_metrics(
        filter_by_keys(target, changes, keys).select(*keys, rank.alias("_held"))
    )
    should_apply = target_rank.isNull() | (
        rank >= target_rank if keep_ties else rank > target_rank
    )
    return (
        changes.join(target_ranks.join_side, list(keys), "left")
        .where(should_apply)
        .drop("_held")
    )


def _join_old_and_new(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys``, packing other columns into ``old`` (target) and ``new`` (changes)."""
    values = struct(*(column for column in target.columns if column not in keys))
    return changes.select(*keys, values.alias("new")).join(
        target.select(*keys, values.alias("old")), list(keys), how
    )


def _is_stale(version_column: str) -> Column:
    return struct(f"new.{version_column}") < struct(f"old.{version_column}")


def upsert_with_actions(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    newer_only_by: str | None = None,
) -> DataFrame:
    """Upsert ``changes`` and record the outcome for each key in an ``action`` column.

    The action is ``inserted``, ``updated`` or ``untouched``. If ``newer_only_by`` is set, a change
    whose value in that column is lower than the target row's is ``skipped``. Nulls rank lowest.
    """
    action_conditions = {"inserted": isnull("old"), "untouched": isnull("new")}
    if newer_only_by:
        action_conditions["skipped"] = _is_stale(newer_only_by)
    should_apply = col("action").isin("inserted", "updated")
    return (
        _join_old_and_new(target, changes, keys, "full")
        .withColumn(
            "action", first_matching_name(action_conditions, otherwise="updated")
        )
        .withColumn("kept", when(should_apply, col("new")).otherwise(col("old")))
        .select(*keys, "kept.*", "action")
    )


def build_change_feed(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Report how an upsert would affect each key in ``changes``, without applying it.

    ``change`` is ``insert``, ``update`` or ``same``. ``changed_fields`` and ``nulled_fields`` list
    the columns that would change or become null. ``stale`` flags changes older than the target row.
    """
    value_columns = sorted(column for column in target.columns if column not in keys)
    in_target = isnotnull("old")
    changed = {
        c: in_target & ~equal_null(f"old.{c}", f"new.{c}") for c in value_columns
    }
    nulled = {c: isnotnull(f"old.{c}") & isnull(f"new.{c}") for c in value_columns}
    old_version = col(f"old.{version_column}")
    new_version = col(f"new.{version_column}")
    change_type = first_matching_name(
        {"insert": ~in_target, "same": size("changed_fields") == 0}, otherwise="update"
    )
    return (
        _join_old_and_new(target, changes, keys, "left")
        .withColumn("changed_fields", matching_names(changed))
        .select(
            *keys,
            change_type.alias("change"),
            "changed_fields",
            matching_names(nulled).alias("nulled_fields"),
            old_version.alias("old_version"),
            new_version.alias("new_version"),
            coalesce(new_version < old_version, lit(False)).alias("stale"),
        )
    )

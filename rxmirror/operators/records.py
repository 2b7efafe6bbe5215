"""Flatten the portal's nested items into typed records."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import cache, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from rxmirror.functions.casts import parse_integer, parse_time
from rxmirror.functions.rows import count_true
from rxmirror.layout import Field, RecordLayout

# Edits can appear on the portal later than their timestamp, so each run looks back this far.
DEFAULT_LOOKBACK = timedelta(days=1)


def flatten_fields(
    layout: RecordLayout, get_field: Callable[[str], Column] = col
) -> dict[str, Column]:
    """Map each record column to its string expression.

    ``get_field`` looks up an item's top-level field by its lowercase name.
    """
    raw_values = {}
    for field in layout.raw_fields:
        root, *nested_path = (name.lower() for name in field.raw_path)
        raw_values[field.column] = reduce(getitem, nested_path, get_field(root))
    return {
        f.column: f.derive(raw_values) if f.derive else raw_values[f.column]
        for f in layout.fields
    }


def flatten(
    items_df: DataFrame, layout: RecordLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by each item's record fields as raw strings."""
    return items_df.select(
        *keep, *(expr.alias(name) for name, expr in flatten_fields(layout).items())
    )


def cast_field(field: Field, raw_value: Column, source_zone: str = "UTC") -> Column:
    """Cast a field's string value to its stored type, or to null if it can't be parsed."""
    if field.is_time:
        return parse_time(raw_value, source_zone)
    if field.is_number:
        return parse_integer(raw_value).cast(field.stored_type)
    return raw_value


@cache
def _build_cast_expressions(
    layout: RecordLayout, source_zone: str
) -> dict[str, Column]:
    fields = (field for field in layout.fields if field.is_time or field.is_number)
    return {
        field.column: cast_field(field, col(field.column), source_zone)
        for field in fields
    }


def cast_types(
    records_df: DataFrame, layout: RecordLayout, source_zone: str = "UTC"
) -> DataFrame:
    """Cast the numeric and time columns from strings to their stored types."""
    return records_df.withColumns(_build_cast_expressions(layout, source_zone))


def cast_types_with_failure_count(
    records_df: DataFrame,
    layout: RecordLayout,
    count_col: str,
    source_zone: str = "UTC",
) -> DataFrame:
    """Like ``cast_types``, but add ``count_col``, the number of failed casts in each row."""
    columns = list(_build_cast_expressions(layout, source_zone))
    non_null_count = count_true(isnotnull(column) for column in columns)
    typed_df = cast_types(
        records_df.withColumn(count_col, non_null_count), layout, source_zone
    )
    return typed_df.withColumn(count_col, col(count_col) - non_null_count)


def is_modified_since(version: Column, cursor: Column, lookback: timedelta) -> Column:
    """Check whether a version is strictly later than the cursor minus the lookback; never null.

    A null version never matches. A null cursor matches every non-null version.
    """
    return version.isNotNull() & (cursor.isNull() | (version > cursor - lit(lookback)))


def version_error_reason(raw_version: Column, parsed_version: Column) -> Column:
    """Return the reason ``raw_version`` failed to parse, or null if it parsed."""
    return when(raw_version.isNull(), "null_version").when(
        parsed_version.isNull(), "bad_version"
    )

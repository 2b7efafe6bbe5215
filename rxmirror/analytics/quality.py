"""Data quality checks and profiling for raw items and stored tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    when,
)

from rxmirror.analytics.terms import (
    CREATED,
    DRUG_ID,
    EXPIRY,
    FORMER_NUMBER,
    ISSUED,
    KEY,
    MANUFACTURER_ADDRESS,
    MANUFACTURER_COUNTRY,
    RENEWED,
    VERSION,
)
from rxmirror.functions.casts import parse_time
from rxmirror.functions.rows import any_of, matching_names
from rxmirror.functions.text import WHITESPACE_PATTERN, is_non_empty, strip
from rxmirror.functions.times import timestamp_ntz_literal
from rxmirror.layout import DRUG_RECORD, RecordLayout
from rxmirror.operators.joins import lookup_join
from rxmirror.scratch import written


def find_invalid_items(archive: DataFrame) -> DataFrame:
    """Return raw items with missing or malformed required fields, listing all ``reasons``."""
    manufacturer = col(DRUG_RECORD[MANUFACTURER_ADDRESS].parent.lower())
    checks = {
        "null_object": any_of(isnull(parent.lower()) for parent in DRUG_RECORD.parents),
        "null_address": manufacturer.isNotNull()
        & manufacturer[MANUFACTURER_ADDRESS].isNull(),
        "null_country": manufacturer.isNotNull()
        & manufacturer[MANUFACTURER_COUNTRY].isNull(),
        "null_key": isnull(KEY),
        "null_version": isnull(VERSION),
        "bad_version": isnotnull(VERSION) & parse_time(col(VERSION)).isNull(),
    }
    return archive.where(any_of(checks.values())).withColumn(
        "reasons", matching_names(checks)
    )


def _profile_columns(
    table_name: str, df: DataFrame, columns: list[str], is_text: bool
) -> DataFrame:
    """Profile ``columns``, which must all have the same type."""
    unpivoted_df = df.select(
        posexplode(array(*columns)).alias("place", "value"), lit(1).alias("rows")
    )
    # Add a zero-count row per column so that empty tables are profiled too.
    zero_df = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id)", "NULL", "0"
    )
    value, count = col("value"), col("rows")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return (
        unpivoted_df.union(zero_df)
        .groupBy("place", value)
        .agg(F.sum(count).alias("rows"))
        .groupBy(
            lit(table_name).alias("table_name"),
            get(lit(columns), "place").alias("column_name"),
        )
        .agg(
            F.sum(count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_values"),
            (count_rows_where(value == "") if is_text else lit(None))
            .cast("long")
            .alias("empty_count"),
            (F.max(length(value)) if is_text else lit(None))
            .cast("int")
            .alias("max_length"),
        )
    )


def profile_tables(tables: Mapping[str, DataFrame], layout: RecordLayout) -> DataFrame:
    """Compute row, null and exact distinct counts and text lengths per table and record column.

    Each column is read once. Grouping by value first means that frequent values are partially
    aggregated before the shuffle and high-cardinality columns are distributed across all tasks.
    """
    numeric_columns = [field.column for field in layout.fields if field.is_number]
    time_columns = [field.column for field in layout.fields if field.is_time]
    text_columns = [
        column
        for column in layout.columns
        if column not in numeric_columns + time_columns
    ]
    profiles = (
        _profile_columns(table_name, df, columns, is_text=columns is text_columns)
        for table_name, df in tables.items()
        for columns in (text_columns, numeric_columns, time_columns)
        if columns
    )
    return reduce(lambda left, right: left.union(right), profiles)


def find_rule_violations(registry: DataFrame, now: datetime) -> DataFrame:
    """Return one row per registration and violated ``rule``."""
    row_level_rules = {
        "blank_key": strip(KEY) == "",
        "expiry_before_issue": col(EXPIRY) < col(ISSUED),
        "renewal_before_issue": col(RENEWED) < col(ISSUED),
        "modified_before_created": col(VERSION) < col(CREATED),
        "modified_in_future": col(VERSION) > timestamp_ntz_literal(now),
    }
    # Uniqueness and referential integrity rules each compare one value across rows.
    cross_row_values = {
        "key_variant": regexp_replace(lower(KEY), WHITESPACE_PATTERN, ""),
        "repeated_drug_id": col(DRUG_ID).cast("string"),
        "unknown_former_number": when(is_non_empty(FORMER_NUMBER), col(FORMER_NUMBER)),
    }
    checked_df = registry.withColumns(
        {"broken": matching_names(row_level_rules), **cross_row_values}
    )
    materialized_df = written(checked_df.select(KEY, "broken", *cross_row_values)).rows
    values_df = materialized_df.unpivot(
        KEY, list(cross_row_values), "rule", "value"
    ).where(isnotnull("value"))

    counts_df = values_df.groupBy("rule", "value").count()
    is_reference = col("rule") == "unknown_former_number"
    keys_df = materialized_df.select(col(KEY).alias("value"))
    unmatched_df = counts_df.where(is_reference).join(keys_df, "value", "left_anti")
    invalid_values_df = counts_df.where(~is_reference & (col("count") > 1)).unionByName(
        unmatched_df
    )
    cross_row_violations_df = lookup_join(
        values_df, invalid_values_df, ["rule", "value"], KEY, "left_semi"
    ).select(KEY, "rule")
    return materialized_df.select(KEY, explode("broken").alias("rule")).union(
        cross_row_violations_df
    )

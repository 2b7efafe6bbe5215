"""Detect schema drift by profiling the fields and JSON types in the portal's responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    count,
    explode,
    flatten,
    from_json,
    isnotnull,
    lit,
    map_entries,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

from rxmirror.functions.rows import first_matching_name
from rxmirror.layout import RecordLayout
from rxmirror.operators.pages import with_item_count, with_parsed_items
from rxmirror.scratch import checkpoint_with_metrics

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Matches everything up to and including the next string or number value, skipping object keys.
_NEXT_VALUE = (
    rf'\G((?:"{_STRING_BODY}"\s*+:|[^"\d-]++)*+)'
    rf'(?:("){_STRING_BODY}(")|[\d-][\d.eE+-]*+)'
)
_ANY_STRING, _ANY_NUMBER = " 0", "0"


def _mask_json_values(json_text: Column) -> Column:
    """Replace every string value in valid JSON with ``" 0"`` and every number with ``0``."""
    return regexp_replace(json_text, _NEXT_VALUE, f"$1$2{_ANY_STRING}$3")


def _infer_json_type(masked_value: Column) -> Column:
    type_conditions = {
        "null": masked_value.isNull(),
        "string": masked_value == _ANY_STRING,
        "number": masked_value == _ANY_NUMBER,
        "object": masked_value.startswith("{"),
        "array": masked_value.startswith("["),
    }
    return first_matching_name(type_conditions, otherwise="boolean")


def _parse_object_entries(masked_value: Column) -> Column:
    """Return a JSON object's (``key``, ``value``) entries, or an empty array for a non-object."""
    object_json = when(masked_value.startswith("{"), masked_value).otherwise("{}")
    return map_entries(from_json(object_json, "map<string,string>"))


def _extract_typed_paths(shape: Column) -> Column:
    """Return an item's distinct (``path``, ``json_type``) pairs, up to two levels deep."""

    def build_typed_path(path: Column, entry: Column) -> Column:
        return struct(
            path.alias("path"), _infer_json_type(entry["value"]).alias("json_type")
        )

    def expand_entry(entry: Column) -> Column:
        children = transform(
            _parse_object_entries(entry["value"]),
            lambda child: build_typed_path(
                concat(entry["key"], lit("."), child["key"]), child
            ),
        )
        return concat(array(build_typed_path(entry["key"], entry)), children)

    return array_distinct(
        flatten(transform(_parse_object_entries(shape), expand_entry))
    )


def detect_schema_drift(fetches: DataFrame, layout: RecordLayout) -> DataFrame:
    """Count the items with each path and JSON type, and the items missing that path.

    ``known`` indicates whether the layout defines the path. Items are first grouped by *shape*:
    their JSON with string and number values masked. There are far fewer shapes than items, and
    only the distinct shapes are expanded into paths.
    """
    non_empty_pages = with_item_count(fetches).where(col("item_count") > 0)
    shapes = checkpoint_with_metrics(
        with_parsed_items(non_empty_pages, _mask_json_values(col("body")), StringType())
        .select("fetch_id", explode("items").alias("shape"))
        .where(isnotnull("shape"))
        .groupBy("shape")
        .agg(count("*").alias("items"), F.min("fetch_id").alias("fetch_id")),
        all_items=F.sum("items"),
    )
    # An item can have the same path with two types; count it only once in the path's total.
    is_first_occurrence = (
        array_position("paths.path", col("entry.path")) == col("place") + 1
    )
    type_counts = (
        shapes.rows.withColumn("paths", _extract_typed_paths(col("shape")))
        .select("*", posexplode("paths").alias("place", "entry"))
        .groupBy("entry.path", "entry.json_type")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum(when(is_first_occurrence, col("items"))).alias("with_path"),
            F.min("fetch_id").alias("first_fetch_id"),
        )
    )
    items_with_path = F.sum("with_path").over(Window.partitionBy("path"))
    known_paths = [
        *layout.parents,
        *(".".join(field.raw_path) for field in layout.raw_fields),
    ]
    return type_counts.select(
        "path",
        "json_type",
        "item_count",
        ((shapes.totals["all_items"] or 0) - items_with_path).alias(
            "items_without_path"
        ),
        "first_fetch_id",
        col("path").isin(known_paths).alias("known"),
    )

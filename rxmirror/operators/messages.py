"""Encode and decode messages. A message's ``payload`` is a UTF-8 JSON array of flat records.

A payload is *readable* if it is such an array of objects or nulls, or a single object, which is
treated as one record. All functions support batch and streaming input, except ``encode_pages``.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    ltrim,
    posexplode,
    regexp_substr,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from rxmirror.functions.json_text import (
    nesting_depth_delta,
    parse_json_once,
    split_after_brackets,
    to_json_text,
)
from rxmirror.functions.rows import any_of, first_matching_name
from rxmirror.functions.text import WHITESPACE_CHARS, is_non_empty
from rxmirror.layout import RecordLayout
from rxmirror.operators.records import cast_types, cast_field

MESSAGE_LEVEL_POS = -1


def build_record_struct(
    layout: RecordLayout, values: Mapping[str, Column] | None = None
) -> Column:
    """Build a record struct with JSON field names, from ``values`` or from the row's columns."""
    values = values or {column: col(column) for column in layout.columns}
    return struct(
        *(values[field.column].alias(field.json_name) for field in layout.fields)
    )


def encode_pages(
    records_df: DataFrame,
    layout: RecordLayout,
    page: Sequence[str],
    order: str,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per page with ``record_count``, ``aggregates`` and the JSON ``payload``.

    Records are grouped by the ``page`` columns and sorted by ``order`` within each payload.
    """
    entry = struct(order, to_json_text(build_record_struct(layout)).alias("json"))
    json_records = sort_array(collect_list("_entry"))["json"]
    return (
        records_df.withColumn("_entry", entry)
        .groupBy(*page)
        .agg(
            count("*").alias("record_count"),
            *(agg.alias(name) for name, agg in aggregates.items()),
            concat(lit("["), array_join(json_records, ","), lit("]")).alias("payload"),
        )
    )


@cache
def _parse_payload(layout: RecordLayout, exact_leaves: bool) -> tuple[Column, Column]:
    """Return expressions that parse a payload and check that a single object yields one record."""
    text = col("payload").cast("string")
    is_object = ltrim(text, lit(WHITESPACE_CHARS)).startswith("{")
    array_text = when(is_object, concat(lit("["), text, lit("]"))).otherwise(text)
    parsed = parse_json_once(
        when(is_valid_utf8(text), array_text),
        ArrayType(layout.message_schema),
        exact_leaves,
    )
    return parsed, when(~is_object | (array_size("records") == 1), col("records"))


def with_parsed_records(
    messages: DataFrame, layout: RecordLayout, exact_leaves: bool = True
) -> DataFrame:
    """Add ``records``, the payload as an array of string-typed records, or null if unreadable.

    Callers that only check whether values are present can disable ``exact_leaves``. Messages that
    already have a ``records`` column aren't parsed again, here or by the functions below.
    """
    if "records" in messages.columns:
        return messages
    parsed, validated = _parse_payload(layout, exact_leaves)
    return messages.withColumn("records", parsed).withColumn("records", validated)


def explode_records(
    messages: DataFrame, layout: RecordLayout, keep: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Return one row per record with ``keep``, the zero-based ``pos`` and its fields as strings."""
    return (
        with_parsed_records(messages, layout)
        .select(*keep, posexplode("records").alias("pos", "record"))
        .select(*keep, "pos", "record.*")
        .toDF(*keep, "pos", *layout.columns)
    )


def decode(
    messages: DataFrame,
    layout: RecordLayout,
    keep: Sequence[str] = ("message_id",),
    source_zone: str = "UTC",
) -> DataFrame:
    """Explode messages into typed records. Pass ``layout.only(...)`` to parse fewer fields."""
    return cast_types(explode_records(messages, layout, keep), layout, source_zone)


def decode_keyed(
    messages: DataFrame,
    layout: RecordLayout,
    keep: Sequence[str] = ("message_id",),
    source_zone: str = "UTC",
) -> DataFrame:
    """Like ``decode``, but drop records with a null key."""
    return decode(messages, layout, keep, source_zone).where(isnotnull(layout.key))


@cache
def message_faults(layout: RecordLayout) -> Column:
    """Build the ``faults`` column of ``find_invalid_messages`` from ``payload`` and ``records``."""

    def build_fault(pos: Column, reason: Column) -> Column:
        return struct(pos.alias("pos"), reason.alias("reason"))

    def validate_record(record: Column, pos: Column) -> Column:
        def has_cast_failure(fields):
            raw_values = {field: record[field.json_name] for field in fields}
            return any_of(
                v.isNotNull() & cast_field(f, v).isNull() for f, v in raw_values.items()
            )

        reasons = {
            "null_record": record.isNull(),
            "null_key": record[layout[layout.key].json_name].isNull(),
            "bad_number": has_cast_failure(
                field for field in layout.fields if field.is_number
            ),
            "bad_time": has_cast_failure(
                field for field in layout.fields if field.is_time
            ),
        }
        return build_fault(pos, first_matching_name(reasons))

    record_faults = F.filter(
        transform("records", validate_record), lambda f: f["reason"].isNotNull()
    )
    message_reason = when(is_non_empty("payload"), "unreadable").otherwise("empty")
    return coalesce(
        record_faults, array(build_fault(lit(MESSAGE_LEVEL_POS), message_reason))
    )


def find_invalid_messages(messages: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return messages that lose data when decoded, with ``faults``: (``pos``, ``reason``) pairs.

    A message-level fault (``pos`` -1) is ``empty`` or ``unreadable``. A record gets the first
    matching reason of ``null_record``, ``null_key``, ``bad_number`` and ``bad_time``. Only the
    fields in ``layout`` are validated.
    """
    # Filtering inside the generator validates each record once; a separate filter would repeat it.
    non_empty_faults = explode(
        F.filter(array(message_faults(layout)), lambda faults: size(faults) > 0)
    )
    has_numeric_fields = any(field.is_number for field in layout.fields)
    parsed_df = with_parsed_records(messages, layout, exact_leaves=has_numeric_fields)
    return parsed_df.withColumn("faults", non_empty_faults).drop("records")


def _complete_records_prefix_length(text: Column) -> Column:
    """Return the length of the JSON array prefix of complete objects (of any depth) and nulls."""

    def build_state(depth: Column, length: Column, valid_length: Column) -> Column:
        return struct(
            depth.alias("depth"), length.alias("length"), valid_length.alias("sound")
        )

    def scan_chunk(acc: Column, chunk: Column) -> Column:
        depth = acc["depth"] + nesting_depth_delta(chunk)
        length = acc["length"] + F.length(chunk)
        # Only commas and nulls may separate objects. The first element has no leading comma.
        comma = when(acc["sound"] == 0, ",").otherwise("")
        prefixed_chunk = concat(comma, chunk)
        null_pattern = r"\A(?:\s*+,\s*+null)"
        nulls_end = acc["length"] + F.length(
            regexp_substr(prefixed_chunk, lit(f"{null_pattern}++"))
        )
        in_array = acc["depth"] == 1
        should_continue = (
            when(acc["depth"] == 0, chunk.rlike(r"\A\s*+\["))
            .when(in_array, prefixed_chunk.rlike(rf"{null_pattern}*+\s*+,\s*+\{{"))
            .otherwise(True)
        )
        ends_object = (acc["depth"] == 2) & (depth == 1)
        valid_length = when(in_array, nulls_end - F.length(comma)).when(
            ends_object, length
        )
        return build_state(
            when(should_continue, depth), length, coalesce(valid_length, acc["sound"])
        )

    zero = lit(0)
    return aggregate(
        split_after_brackets(text), build_state(zero, zero, zero), scan_chunk
    )["sound"]


def recover_truncated_messages(messages: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return unreadable messages that start with complete records, trimming ``payload`` to those.

    Decoding yields no records from a truncated payload, even if most of it is valid.
    """
    parsed_df = with_parsed_records(messages, layout.only(), exact_leaves=False)
    # Truncation may split a multi-byte character. Latin-1 is lossless: one character per byte.
    prefix_length = _complete_records_prefix_length(F.decode("payload", "ISO-8859-1"))
    # A filter on the result would be pushed down and run the prefix scan on every message.
    positive_length = explode(F.filter(array(prefix_length), lambda length: length > 0))
    repaired_payload = concat(substring("payload", 1, col("sound")), lit(b"]"))
    recoverable_df = parsed_df.where(isnull("records")).withColumn(
        "sound", positive_length
    )
    return recoverable_df.withColumn("payload", repaired_payload).drop(
        "records", "sound"
    )

"""Strict JSON parsing and lossless JSON serialization."""

import re
from collections.abc import Callable, Collection, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

# Matches a field whose value is negative zero, or a number with a fraction or an exponent. A quote
# that follows a letter or digit always closes a string, so this can't match inside one.
_INEXACT_MEMBER_PATTERN = (
    r'"(?<=\w")(\s*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,}])"
)
# These match what follows the colon of such a field, and what follows a closing bracket that
# could let the input escape its wrapper object.
_INEXACT_VALUE_PATTERN = r"\s*+(?:-?\d++[.eE][\deE+-]*+|-0)\s*+[,}]"
_WRAPPER_ESCAPE_PATTERN = r'(?<=\])\s*+,\s*+"'


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def split_after_brackets(text: Column) -> Column:
    """Split JSON after each bracket that is outside a string, keeping any trailing text.

    Splitting stops before an unterminated string.
    """
    chunk_pattern = r'(?s)\G(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+[\[\]{}]?'
    return regexp_extract_all(text, lit(chunk_pattern), 0)


def nesting_depth_delta(chunk: Column) -> Column:
    """Return the change in nesting depth (1, -1 or 0) for a ``split_after_brackets`` chunk."""
    last_char = substring(chunk, -1, 1)
    return (
        when(last_char.isin("[", "{"), 1)
        .when(last_char.isin("]", "}"), -1)
        .otherwise(0)
    )


def _matches_after_delimiter(text: Column, *patterns: str) -> Column:
    """Check whether any of ``patterns`` matches right after a colon or a closing square bracket.

    The regex skips from one delimiter to the next, with a fast path for string and null values.
    """
    alternation = "|".join(patterns)
    return text.rlike(
        rf'\A(?:[^:\]]*+[:\]](?: ?+["n]|(?!{alternation})))*+[^:\]]*+[:\]]'
    )


def _parse_wrapped(
    text: Column, wrapper_schema: StructType, brackets: str = "[]"
) -> Column:
    prefix = f'{{"values":{brackets[:1]}'
    suffix = f'{brackets[1:]},"frame_closed":true}}'
    schema = (
        StructType([*wrapper_schema])
        .add("frame_closed", BooleanType())
        .add("complaint", StringType())
    )
    return from_json(concat(lit(prefix), text, lit(suffix)), schema, _READ_OPTIONS)


def _is_well_formed(text: Column, brackets: str = "[]") -> Column:
    return _parse_wrapped(text, StructType(), brackets)["complaint"].isNull()


def _iter_nested_fields(data_type: DataType) -> Iterator[StructField]:
    while isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    for field in data_type if isinstance(data_type, StructType) else ():
        yield field
        yield from _iter_nested_fields(field.dataType)


def _get_leaf_name_patterns(data_type: DataType) -> list[str]:
    """Return the regex-escaped field names that are only ever used for string fields."""
    string_names, other_names = set(), set()
    for field in _iter_nested_fields(data_type):
        (string_names if field.dataType == StringType() else other_names).add(
            re.escape(field.name)
        )
    return sorted(string_names - other_names)


def _quote_numbers(text: Column) -> Column:
    return regexp_replace(text, _INEXACT_MEMBER_PATTERN, '"$1"$2"')


def _quote_containers(text: Column, leaf_patterns: Collection[str]) -> Column:
    """Encode object and array values as JSON strings, for fields matching ``leaf_patterns``."""

    def make_state(output: Column, buffer: Column | str, depth: Column | int) -> Column:
        return struct(
            output.alias("done"), lit(buffer).alias("held"), lit(depth).alias("depth")
        )

    def merge_chunk(acc: Column, chunk: Column) -> Column:
        output = acc["done"]
        buffer = concat(acc["held"], chunk)
        outside_leaf = acc["depth"] == 0
        depth = acc["depth"] + nesting_depth_delta(chunk)
        opens_leaf = chunk.rlike(rf'"(?:{"|".join(leaf_patterns)})"\s*+:\s*+[\[{{]\z')
        prefix = left(chunk, length(chunk) - 1)
        bracket = substring(chunk, -1, 1)
        quoted = btrim(to_json(array(buffer)), lit("[]"))
        return (
            when(
                outside_leaf & opens_leaf,
                make_state(concat(output, prefix), bracket, 1),
            )
            .when(outside_leaf, make_state(concat(output, chunk), "", 0))
            .when(depth > 0, make_state(output, buffer, depth))
            .otherwise(make_state(concat(output, quoted), "", 0))
        )

    return aggregate(
        split_after_brackets(text), make_state(lit(""), "", 0), merge_chunk
    )["done"]


def _preprocess_json(text: Column, leaf_patterns: Collection[str]) -> Column:
    """Quote leaf values so Spark won't reformat them; return null if the text escapes its wrapper.

    Anything that can follow a value in an array is a syntax error in an object, and vice versa, so
    only a single value is well-formed in both wrappers. Few inputs need this extra check.
    """
    is_single_value = _is_well_formed(text) & _is_well_formed(text, brackets="")
    if not leaf_patterns:
        return when(
            ~_matches_after_delimiter(text, _WRAPPER_ESCAPE_PATTERN) | is_single_value,
            text,
        )
    leaf_lookbehind = "|".join(f'(?<="{name}":)' for name in leaf_patterns)
    container_pattern = rf"(?=\s*+[\[{{])(?:{leaf_lookbehind}|(?<=\s:))"
    return (
        when(
            ~_matches_after_delimiter(
                text, _INEXACT_VALUE_PATTERN, container_pattern, _WRAPPER_ESCAPE_PATTERN
            ),
            text,
        )
        .when(
            ~_matches_after_delimiter(text, container_pattern, _WRAPPER_ESCAPE_PATTERN),
            _quote_numbers(text),
        )
        .when(is_single_value, _quote_numbers(_quote_containers(text, leaf_patterns)))
    )


def parse_json_once(
    text: Column, value_type: DataType, preserve_raw_text: bool = True
) -> Column:
    """Parse ``text`` as ``value_type``, returning null unless it is exactly one valid JSON value.

    A field with a type mismatch becomes null without affecting other fields. A string field with a
    non-string value gets that value's JSON text. With ``preserve_raw_text`` that text is kept
    verbatim; Spark would otherwise turn ``1.50`` into ``1.5`` and ``[2e3]`` into ``[2000.0]``.

    ``from_json`` accepts trailing garbage and returns partial results for truncated input. To
    detect both, the text is embedded in a wrapper object whose final sentinel field is only reached
    if the text ends where its value does. If the parser reports a corrupt record, a second,
    syntax-only parse distinguishes a type mismatch from malformed JSON.

    The result is a single-row generator expression, so select it with an alias. The generator stops
    the optimizer from inlining the parse into every filter and projection that uses it.
    """

    def parse(preprocessed: Column) -> Column:
        def unwrap_if_valid(wrapper: Column) -> Column:
            is_complete = wrapper["frame_closed"] & (size(wrapper["values"]) == 1)
            is_valid = wrapper["complaint"].isNull() | _is_well_formed(preprocessed)
            return when(is_complete & is_valid, wrapper["values"][0])

        wrapper_schema = StructType().add("values", ArrayType(value_type))
        return let(_parse_wrapped(preprocessed, wrapper_schema), unwrap_if_valid)

    leaf_patterns = _get_leaf_name_patterns(value_type) if preserve_raw_text else []
    return explode(
        transform(
            transform(array(text), lambda t: _preprocess_json(t, leaf_patterns)), parse
        )
    )


def to_json_text(value: Column) -> Column:
    """Serialize a struct or array to JSON, preserving nulls, accented letters and microseconds."""
    return to_json(value, _WRITE_OPTIONS)

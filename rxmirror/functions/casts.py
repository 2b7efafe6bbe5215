"""Lenient parsing of the portal's numbers and timestamps. Invalid input yields null, not errors."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index, when

from rxmirror.functions.text import WHITESPACE_PATTERN
from rxmirror.functions.times import to_utc_ntz

_NUMBER_PATTERN = rf"{WHITESPACE_PATTERN}*[+-]?\d+(?:\.\d+)?{WHITESPACE_PATTERN}*"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_integer(text: Column) -> Column:
    """Parse a signed 32-bit integer, ignoring surrounding whitespace and truncating decimals."""
    return when(
        _matches_fully(text, _NUMBER_PATTERN),
        substring_index(text, ".", 1).try_cast("int"),
    )


def parse_time(text: Column, source_zone: str = "UTC") -> Column:
    """Parse an ISO 8601 date or datetime as a UTC ``timestamp_ntz``, truncated to microseconds.

    ``source_zone``, a region ID or an offset, applies only to values without ``Z`` or an offset.
    """
    text_with_zone = (
        when(
            _matches_fully(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            text,
        )
        .when(
            _matches_fully(text, _DATE_PATTERN + _TIME_PATTERN),
            concat(text, lit(f" {source_zone}")),
        )
        .when(
            _matches_fully(text, _DATE_PATTERN),
            concat(text, lit(f"T00:00:00 {source_zone}")),
        )
    )
    return to_utc_ntz(text_with_zone.try_cast("timestamp_ltz"))

"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Built-ins such as ``date_trunc`` and ``timestampdiff`` convert through the session time zone and
give wrong results around daylight saving transitions. These functions avoid that conversion.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, unix_micros

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive ``datetime``."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(_EPOCH) + lit(timedelta(microseconds=1)) * unix_micros(
        timestamp
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_microseconds(timestamp: Column) -> Column:
    return (seconds_between(timestamp_ntz_literal(_EPOCH), timestamp) * 1_000_000).cast(
        "long"
    )


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to an epoch-aligned multiple of ``interval`` (in whole seconds)."""
    epoch_seconds = floor(seconds_between(timestamp_ntz_literal(_EPOCH), timestamp))
    floored_seconds = epoch_seconds - pmod(
        epoch_seconds, lit(int(interval.total_seconds()))
    )
    return timestamp_ntz_literal(_EPOCH) + lit(timedelta(seconds=1)) * floored_seconds


def hour_start(timestamp: Column) -> Column:
    return floor_time(timestamp, timedelta(hours=1))

"""Row-wise expressions over multiple columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, coalesce, expr, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true. The conditions must not be null."""
    return reduce(add, (condition.cast("int") for condition in conditions), lit(0))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the mapping's order."""
    names = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(*names), "")


def first_matching_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first name whose condition is true, or ``otherwise`` if there is none."""
    names = (when(condition, name) for name, condition in conditions.items())
    return coalesce(*names, lit(otherwise).cast("string"))


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash of ``columns``, to compare wide rows without shuffling them.

    Null hashes differently from any value. The probability of a collision among a trillion distinct
    rows is below 1e-14.
    """
    # xxhash64 skips nulls, so include a null mask in its input.
    null_mask = ", ".join(f"{column} IS NULL" for column in columns)
    hash_args = ", ".join([f"array({null_mask})", *columns])
    return expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name

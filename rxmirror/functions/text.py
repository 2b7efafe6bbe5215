"""Normalization and tokenization of free text."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

WHITESPACE_CHARS = " \t\r\n"
WHITESPACE_PATTERN = r"[ \t\r\n]"

# Every letter that decomposes to a-z lies below this code point.
_LATIN_CODE_POINT_LIMIT = 0x2200


def strip(text: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE_CHARS))


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. The result is never null."""
    return coalesce(octet_length(text) > 0, lit(False))


def normalize_label(text: Column | str) -> Column:
    """Strip and lowercase a label for use as a grouping key. Blank labels become null."""
    stripped = strip(text)
    return when(stripped != "", lower(stripped))


def split_list(text: Column | str) -> Column:
    """Split on semicolons into stripped, non-empty items. Null yields an empty array."""
    items = split(
        strip(coalesce(text, lit(""))), f"{WHITESPACE_PATTERN}*;{WHITESPACE_PATTERN}*"
    )
    return array_remove(items, "")


def first_word(text: Column | str) -> Column:
    return regexp_extract(text, r"[^ \t\r\n]+", 0)


def address_with_country(address: Column, country: Column) -> Column:
    """Append the country unless the address contains it. If either is null, return the other."""
    return coalesce(
        when(~address.contains(country), concat(address, lit(", "), country)),
        address,
        country,
    )


@cache
def _build_ascii_fold_map() -> dict[str, str]:
    """Map each uppercase or accented Latin letter to its a-z base letter."""
    fold_map = {}
    for letter in map(chr, range(_LATIN_CODE_POINT_LIMIT)):
        base = unicodedata.normalize("NFD", letter)[0].lower().replace("đ", "d")
        if base != letter and re.fullmatch("[a-z]", base):
            fold_map[letter] = base
    return fold_map


def fold_to_ascii(text: Column | str) -> Column:
    """Fold Latin letters to a-z, regardless of case, accents or Unicode form; đ becomes d."""
    fold_map = _build_ascii_fold_map()
    without_marks = regexp_replace(text, r"\p{M}+", "")
    return translate(without_marks, "".join(fold_map), "".join(fold_map.values()))


def normalized_words(text: Column | str) -> Column:
    """Fold the text to ASCII and split it into alphanumeric tokens."""
    return regexp_extract_all(fold_to_ascii(text), lit("[a-z0-9]+"), 0)


def normalize_name(text: Column | str) -> Column:
    """Fold the text to ASCII and keep only a-z and 0-9, so that comparisons also ignore spacing."""
    return regexp_replace(fold_to_ascii(text), "[^a-z0-9]+", "")


def shingles(text: Column, width: int) -> Column:
    """Return the distinct character n-grams of ``width`` code points."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{width}}}))."), 1))

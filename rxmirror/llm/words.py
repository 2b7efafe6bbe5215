"""Split UTF-8 text into words in chunks, since a full word list is many times the text's size."""

import re
from collections.abc import Iterator

_STRETCH_BYTES = 1 << 16
_ASCII_SPACE = re.compile(rb"\s")


def split_at_word_boundaries(data: bytes) -> Iterator[bytes]:
    """Yield all of ``data`` in one or more chunks, without splitting any word."""
    start = 0
    while match := _ASCII_SPACE.search(data, start + _STRETCH_BYTES):
        yield data[start : match.end()]
        start = match.end()
    yield data[start:]


def words_of(stretch: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return stretch.lower().split()

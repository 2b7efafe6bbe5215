"""Fingerprint texts with content-defined chunking and measure containment between them.

A gear hash of the last 32 bytes determines chunk boundaries, so an insertion shifts only nearby
boundaries and the other chunks keep their digests. Chunking is *normalised* as in FastCDC
(Xia et al., 2016): the boundary condition is strict below the target size and loose above it.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from rxmirror.llm.documents import text_or_empty
from rxmirror.llm.workers import add_columns_by_row

# Gear table: a fixed pseudorandom number for each byte value.
GEAR = np.array([xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32)
# Each fingerprint entry is a long: 47 bits of the chunk's digest, then 16 bits for its length.
_LENGTH_MASK = (1 << 16) - 1
_DIGEST_MASK = (1 << 63) - 1 - _LENGTH_MASK
_WINDOW_BYTES = 32
_BYTES_AT_ONCE = 1 << 16


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute the 32-bit ``hash = 2 * hash + GEAR[byte]`` at each byte, by window doubling."""
    hashes = GEAR.take(np.frombuffer(data, np.uint8))
    for window in (1, 2, 4, 8, 16):
        hashes[window:] += hashes[:-window] << window
    return hashes


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum, target and maximum chunk sizes in bytes. The boundary probability ``1 / usual`` is
    divided by ``normalisation`` below the target size and multiplied by it from there on.
    """

    shortest: int = 16
    usual: int = 64
    longest: int = 256
    normalisation: int = 2

    def __post_init__(self):
        if not 0 < self.shortest <= self.usual <= self.longest <= _LENGTH_MASK:
            raise ValueError(f"chunk sizes must rise from 1 to at most {_LENGTH_MASK}")

    def _possible_ends(self, data: bytes) -> tuple[list[int], list[int]]:
        """Return the strict (below the target size) and loose candidate chunk boundaries."""
        strict_ends = []
        loose_ends = []
        threshold = (1 << 32) // self.usual
        for start in range(0, len(data), _BYTES_AT_ONCE):
            overlap = min(start, _WINDOW_BYTES)
            hashes = compute_gear_hashes(
                data[start - overlap : start + _BYTES_AT_ONCE]
            )[overlap:]
            loose_idx = np.flatnonzero(hashes < threshold * self.normalisation)
            ends = loose_idx + (start + 1)
            strict_ends += ends[
                hashes[loose_idx] < threshold // self.normalisation
            ].tolist()
            loose_ends += ends.tolist()
        return [*strict_ends, len(data)], [*loose_ends, len(data)]

    def chunks(self, data: bytes) -> Iterator[bytes]:
        strict_ends, loose_ends = self._possible_ends(data)
        start = 0
        while start < len(data):
            end = strict_ends[
                bisect_left(strict_ends, start + self.shortest, hi=len(strict_ends) - 1)
            ]
            if end > start + self.usual:
                end = min(
                    loose_ends[bisect_left(loose_ends, start + self.usual)],
                    start + self.longest,
                )
            yield data[start:end]
            start = end

    def fingerprint(self, data: bytes) -> list[int]:
        chunks = self.chunks(data)
        return sorted(
            {xxh3_64_intdigest(chunk) & _DIGEST_MASK | len(chunk) for chunk in chunks}
        )


def add_fingerprint(
    docs: DataFrame,
    text: Column | str = "text",
    name: str = "fingerprint",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add column ``name`` with the text's sorted distinct chunks, each packed as digest and length.

    Every row is chunked independently and in full, regardless of its length, id or duplicates, and
    equal texts get equal fingerprints. Null and empty texts get an empty array. An existing column
    called ``name`` is replaced; all other columns are preserved.
    """

    def compute_fingerprint(data: bytes) -> tuple[list[int]]:
        return (chunking.fingerprint(data),)

    text_bytes = text_or_empty(text).cast("binary")
    return add_columns_by_row(
        docs, f"`{name}` array<long>", lambda: compute_fingerprint, text_bytes
    )


def weight(fingerprint: Column | str) -> Column:
    """Return the total size in bytes of a fingerprint's distinct chunks."""
    return aggregate(
        fingerprint,
        lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
    )


def containment(part: Column | str, whole: Column | str) -> Column:
    """Return the fraction (0 to 1) of ``part``, by bytes, in chunks shared with ``whole``.

    An empty text scores 1 against another empty text, and 0 against any other.
    """
    shared_fraction = try_divide(weight(array_intersect(part, whole)), weight(part))
    return coalesce(shared_fraction, (size(whole) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string of 16 hexadecimal digits per chunk."""
    hex_chunks = transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0"))
    return lower(array_join(hex_chunks, ""))

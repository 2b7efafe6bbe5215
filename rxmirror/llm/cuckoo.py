"""Cuckoo filter (Fan et al., 2014): approximate set membership with deletion, in a few bytes a key.

Each digest is stored as a 16-bit tag in one of two buckets. Either bucket can be derived from the
other and the tag, so a tag can be relocated without its digest. The false positive rate is about
1 in 10,000.
"""

from array import array
from collections.abc import Collection

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_INITIAL_LOAD_FACTOR = 0.8
_EMPTY_SLOT = 0
# Odd multiplier that distributes tags across the buckets.
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """A cuckoo filter over uniformly random digests. Only the last eight bytes are used."""

    def __init__(self, table: bytes):
        self._tags = array("H", table)
        self._last_bucket = len(self._tags) // _SLOTS_PER_BUCKET - 1

    @classmethod
    def of(cls, digests: Collection[bytes], room_for: int = 0) -> "CuckooFilter":
        """Build a filter from distinct ``digests``, sized for at least ``room_for`` keys."""
        num_buckets = (
            1
            << int(
                max(len(digests), room_for) / _SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR
            ).bit_length()
        )
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
            if all(map(cuckoo_filter.add, digests)):
                return cuckoo_filter
            num_buckets *= 2

    @property
    def capacity(self) -> int:
        return len(self._tags)

    def __bytes__(self) -> bytes:
        return self._tags.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        tag, buckets = self._places(digest)
        return any(tag in self._bucket(bucket) for bucket in buckets)

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow: a tag was lost, so a rebuild is required."""
        tag, buckets = self._places(digest)
        if any(self._replace(bucket, _EMPTY_SLOT, tag) for bucket in buckets):
            return True
        bucket = buckets[0]
        for kick in range(_MAX_KICKS):
            slot = bucket * _SLOTS_PER_BUCKET + (tag + kick) % _SLOTS_PER_BUCKET
            tag, self._tags[slot] = self._tags[slot], tag
            bucket = self._other(bucket, tag)
            if self._replace(bucket, _EMPTY_SLOT, tag):
                return True
        return False

    def remove(self, digest: bytes) -> None:
        """Delete a digest, which must have been inserted."""
        tag, buckets = self._places(digest)
        if not any(self._replace(bucket, tag, _EMPTY_SLOT) for bucket in buckets):
            raise KeyError(digest.hex())

    def _places(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        tag = int.from_bytes(digest[-2:]) or 1
        bucket = int.from_bytes(digest[-8:-2]) & self._last_bucket
        return tag, (bucket, self._other(bucket, tag))

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ tag * _HASH_MULTIPLIER) & self._last_bucket

    def _bucket(self, bucket: int) -> array:
        return self._tags[bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET]

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self._bucket(bucket)
        if old_tag in tags:
            self._tags[bucket * _SLOTS_PER_BUCKET + tags.index(old_tag)] = new_tag
        return old_tag in tags

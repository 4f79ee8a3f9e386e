"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher 2014) over cryptographic digests."""

import random
import struct
from collections.abc import Collection
from typing import Self

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
EMPTY_SLOT = 0


class CuckooFilter:
    """Store a 16-bit fingerprint of each digest in one of two candidate buckets of four slots.

    There are no false negatives, and the false positive rate is at most 1 in 8,000.
    """

    def __init__(self, slots: list[int]):
        self.slots = slots
        self._mask = len(slots) // SLOTS_PER_BUCKET - 1
        self._choices = random.Random(0)

    @classmethod
    def of(cls, digests: Collection[bytes], num_buckets: int = 16) -> Self:
        """Build a filter, doubling `num_buckets` (a power of two) until all digests fit."""
        while True:
            candidate = cls([EMPTY_SLOT] * (num_buckets * SLOTS_PER_BUCKET))
            if len(digests) <= len(candidate.slots) and all(
                map(candidate.add, digests)
            ):
                return candidate
            num_buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter from the output of `to_bytes`."""
        return cls(np.frombuffer(data, "<u2").tolist())

    def to_bytes(self) -> bytes:
        """Serialize the filter using two bytes per slot."""
        return np.array(self.slots, "<u2").tobytes()

    @property
    def buckets(self) -> int:
        """The number of buckets."""
        return self._mask + 1

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, buckets = self._locate(digest)
        return self._find(fingerprint, buckets) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow, after which the filter must be rebuilt."""
        fingerprint, buckets = self._locate(digest)
        for _ in range(MAX_KICKS):
            if (slot := self._find(EMPTY_SLOT, buckets)) is not None:
                self.slots[slot] = fingerprint
                return True
            slot = buckets[0] * SLOTS_PER_BUCKET + self._choices.randrange(
                SLOTS_PER_BUCKET
            )
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            buckets = (self._other(buckets[0], fingerprint),)
        return False

    def remove(self, digest: bytes) -> None:
        """Delete a digest. It must have been added, or a colliding fingerprint may be removed."""
        self.slots[self._find(*self._locate(digest))] = EMPTY_SLOT

    def _locate(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        bucket_hash, fingerprint = struct.unpack_from("<IH", digest)
        bucket = bucket_hash & self._mask
        fingerprint = fingerprint or 1
        return fingerprint, (bucket, self._other(bucket, fingerprint))

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 8)) & self._mask

    def _find(self, fingerprint: int, buckets: tuple[int, ...]) -> int | None:
        for bucket in buckets:
            entries = self.slots[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if fingerprint in entries:
                return bucket * SLOTS_PER_BUCKET + entries.index(fingerprint)
        return None

"""Words, word shingles and min-hashes of texts, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio, odd


def words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z lower-cased; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    x = (x ^ (x >> np.uint64(29))) * _MULTIPLIER
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles; fewer words form one shingle, none an empty set."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(size, len(hashes))
    count = len(hashes) - width + 1
    shingles = np.full(count, width, np.uint64)
    for k in range(width):
        shingles = mix(shingles + hashes[k : k + count])
    return np.unique(shingles)


class MinHasher:
    """Signatures of ``size`` min-hashes, each kept as one byte."""

    _CHUNK = 2048

    def __init__(self, size: int, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self._factor = draw.integers(0, 2**31, (size, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self._shift = draw.integers(0, 2**32, (size, 1), dtype=np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self._factor), 2**32 - 1, np.uint32)
        for at in range(0, len(values), self._CHUNK):
            hashed = self._factor * values[at : at + self._CHUNK]
            hashed += self._shift
            np.minimum(least, hashed.min(axis=1), out=least)
        return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)

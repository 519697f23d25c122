"""Texts of an Arrow batch as one array of UTF-8 bytes, cut into pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in a row, and where each text starts and ends: one offset more than texts. Null is empty."""
    filled = texts.cast(pa.string()).fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(filled.buffers()[1], np.int64, len(filled) + 1, 8 * filled.offset)
    data = np.frombuffer(filled.buffers()[2], np.uint8) if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs_of_texts(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive texts, ``first`` to before ``last``, that hold about ``size`` bytes together; a longer text stands alone."""
    first, texts = 0, len(offsets) - 1
    while first < texts:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last

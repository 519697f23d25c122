"""CRC-32 of all runs of consecutive words at once, from a table of what each byte adds at each distance from the end.

CRC-32 is linear: a text's checksum is the exclusive or of one value for each
byte, which depends only on the byte and on how many bytes follow it, and of
one value for the text's length.  A run's checksum is so put together from what
each of its words adds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

REACH = 256  # distances from the end that the table covers; longer runs are folded in blocks of this many bytes
SLICE = 1 << 17  # bytes of words looked up at a time


def _position_table() -> np.ndarray:
    # With an empty register, a byte's value is its checksum without the length's own part.
    first = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    table = np.empty((REACH, 256), np.uint32)
    table[0] = first
    for distance in range(1, REACH):
        table[distance] = (table[distance - 1] >> 8) ^ first[table[distance - 1] & 255]
    return table


TABLE = _position_table()
# One row more in front, for the space behind a run, which adds nothing.
FLAT = np.concatenate([np.zeros(256, np.uint32), TABLE.ravel()])
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits, lower-case letters and every byte of a character beyond ASCII.
_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts, A-Z lower-cased and one space apart: bytes, starts, ends and the text each word is in."""
    low = _LOWER[data]
    word = _WORD[low]
    # A text may begin with a word right after another's last: cut there too.
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[cuts] = word[cuts]
    at = np.flatnonzero(begins)
    text = np.searchsorted(offsets, at, "right") - 1
    lengths = np.add.reduceat(word, at, dtype=np.int64) if len(at) else np.empty(0, np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    spaced = np.full(int(lengths.sum()) + len(at), 32, np.uint8)
    spaced[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(at)), lengths)] = low[word]
    return spaced, starts, starts + lengths, text


def run_checksums(data: np.ndarray, offsets: np.ndarray, longest: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Checksums of all runs of 1 to ``longest`` words, joined by one space, with the text each is in; in slices."""
    spaced, starts, ends, text = words_of(data, offsets)
    first = 0
    while first < len(starts):
        # A slice also holds the words before its first that runs may begin with.
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE)))
        lead = max(0, first - longest + 1)
        found = _checksums(spaced, starts[lead:last], ends[lead:last], longest)
        for n, sums in enumerate(found):
            at = np.arange(max(first, n), last)
            at = at[text[at - n] == text[at]]
            yield sums[at - lead], text[at]
        first = last


def _checksums(spaced: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each n below ``longest``, the checksums of the runs that end with each word and begin n words before it."""
    count = len(starts)
    sizes = ends - starts + 1  # with the space after the word
    place = np.arange(starts[0], ends[-1] + 1)
    low = spaced[starts[0] : ends[-1] + 1] - (place << 8)
    total = np.zeros(count, np.uint32)
    out = []
    for n in range(min(longest, count)):
        # What the bytes of each word add to the run that ends n words later.
        index = np.repeat(ends[n:] << 8, sizes[: count - n])
        index += low[: len(index)]
        total[n:] ^= np.bitwise_xor.reduceat(FLAT.take(index, mode="clip"), starts[: count - n] - starts[0])
        length = ends[n:] - starts[: count - n]
        sums = total.copy()
        sums[n:] ^= LENGTHS[np.minimum(length, REACH)]
        for k in np.flatnonzero(length > REACH):
            sums[k + n] = folded_checksum(spaced[starts[k] : ends[k + n]])
        out.append(sums)
    return out


def folded_checksum(data: np.ndarray) -> int:
    """CRC-32 of a text of any length, one block of the table's reach after the other."""
    state = 0
    head = len(data) % REACH
    for start, stop in [(0, head), *((at, at + REACH) for at in range(head, len(data), REACH))]:
        block = data[start:stop]
        if len(block) == REACH:
            # What the register holds moves on as if its four bytes stood at the block's start.
            carried = [int(TABLE[REACH - 1 - j, state >> 8 * j & 255]) for j in range(4)]
            state = carried[0] ^ carried[1] ^ carried[2] ^ carried[3]
        if len(block):
            state ^= int(np.bitwise_xor.reduce(TABLE[np.arange(len(block))[::-1], block]))
    return state ^ zlib.crc32(bytes(len(data)))

"""Pack tokenised documents into fixed-length sequences by minimum bin slack."""

from __future__ import annotations

import os
import sys
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

PART = 10_000  # pieces of one length that are numbered in one part, about


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a word-level BPE file that every executor can read.  A
    document is its ids and ``end_id``; only longer ones are cut, into full
    pieces and a rest.  Returns one row per piece: ``doc_id``, ``piece``,
    ``start`` (ids before it in its document), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (its place there).  Null and empty texts
    are pieces of one token.  Rows without an id or with a repeated one are
    packed like any other.  Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    cut = rows.select("doc_id", F.explode(_cutter(tokenizer, capacity, end_id)("text")).alias("p")).select("doc_id", "p.*")
    pieces = materialize(cut, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    return _placed(pieces, counts, Runs(fill_sequences(counts, capacity)))


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fill sequences one after another, each with the longest piece left and the best match for the gap.

    ``counts`` says how many pieces of each length there are.  For every
    sequence, bit sets of reachable sums find the fullest combination.  The
    same one is then used as often as the counts allow, so the work depends on
    the number of different lengths, not of pieces.  Returns combinations of
    lengths with how many sequences are filled that way.
    """
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
    filled = []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = [longest, *_fullest(left, capacity - longest)]
        left[longest] += 1
        used = {n: chosen.count(n) for n in set(chosen)}
        times = min(left[n] // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
        filled.append((chosen, times))
    return filled


def _fullest(left: dict[int, int], gap: int) -> list[int]:
    """Lengths out of ``left`` whose sum comes nearest to ``gap`` from below."""
    within, reach, steps = (1 << (gap + 1)) - 1, 1, []
    for length, count in left.items():
        most, size = min(count, gap // length), 1
        while most > 0:  # 1, 2, 4, ... copies and the rest make any number of copies
            size = min(size, most)
            steps.append((reach, length, size))
            reach |= (reach << (length * size)) & within
            most, size = most - size, size * 2
        if reach >> gap & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for before, length, size in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * size
            total -= length * size
    return chosen


class Runs:
    """Where the n-th piece of a length goes: runs of pieces that fill the same place in sequence after sequence."""

    def __init__(self, filled: list[tuple[list[int], int]]) -> None:
        used: dict[int, int] = {}
        runs, sequence = [], 0
        for lengths, times in filled:
            offset = 0
            for length in lengths:
                first = used.get(length, 0)
                runs.append((length, first, sequence, offset))
                used[length] = first + times
                offset += length
            sequence += times
        runs.sort()
        columns = np.array(runs, np.int64).reshape(-1, 4).T
        self._key = (columns[0] << 44) + columns[1]
        self._first, self._sequence, self._offset = columns[1:]

    def place(self, length: np.ndarray, number: np.ndarray) -> pd.DataFrame:
        run = np.searchsorted(self._key, (length << 44) + number, side="right") - 1
        return pd.DataFrame({"sequence_id": self._sequence[run] + number - self._first[run], "offset": self._offset[run]})


def _placed(pieces: DataFrame, counts: dict[int, int], runs: Runs) -> DataFrame:
    """Number the pieces of each length from 0 on and look their places up.

    A length with many pieces is numbered in as many parts as its ``counts`` ask for.
    """
    parts = F.broadcast(pieces.sparkSession.createDataFrame([(n, c // PART + 1) for n, c in counts.items()], "length long, parts long"))  # a row per length
    salted = pieces.join(parts, "length").withColumn("salt", F.expr("pmod(xxhash64(doc_id, piece, ids_crc32), parts)")).drop("parts")
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy("length", "salt").count().select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    numbered = salted.withColumn("inside", F.row_number().over(inside) - 1).join(starts, ["length", "salt"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        return runs.place(length.to_numpy(), number.to_numpy())

    found = numbered.withColumn("at", place("length", F.col("base") + F.col("inside")))
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def _cutter(tokenizer: str, capacity: int, end_id: int) -> Callable:
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = WordEncoder(tokenizer)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encode(text) + end
                parts = [ids[at : at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
                rows.append([{"piece": k, "start": k * capacity, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for k, p in enumerate(parts)])
            yield pd.Series(rows)

    return cut


class WordEncoder:
    """Ids of a text as little-endian 32-bit bytes, remembered for each word and each piece of a word.

    For tokenizers that fold case, drop white space and merge bytes within
    runs of letters, single digits and runs of other signs.  The library's own
    encoder prepares a text far slower than it merges, so plain words are
    split here and only merged there; words with anything unusual go through
    it whole.
    """

    REMEMBERED = 250_000
    PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._pieces = regex.compile(self.PIECE).findall
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        self._signs = {b: 0x100 + k for k, b in enumerate(sorted({*range(256)} - {*plain}))}
        self._words, self._known = _Memory(self._word), _Memory(self._piece)

    def __call__(self, text: str) -> bytes:
        for memory in (self._words, self._known):
            if len(memory) > self.REMEMBERED:
                memory.clear()
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))

    def _word(self, word: str) -> bytes:
        if not word.isprintable() or "<|" in word or "\u03a3" in word:  # control signs, special tokens, final sigma
            return _bytes(self._tokenizer.encode(word, add_special_tokens=False).ids)
        if not unicodedata.is_normalized("NFC", word):  # Python may know newer marks than the tokenizer does
            return _bytes(self._tokenizer.encode(word, add_special_tokens=False).ids)
        word = word.lower()
        return self._known[word] if word.isalpha() else b"".join(map(self._known.__getitem__, self._pieces(word)))

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self._signs)
        return _bytes([t.id for t in self._merge(piece)])


class _Memory(dict):
    """Results of a function, worked out on first use."""

    def __init__(self, work: Callable[[str], bytes]) -> None:
        super().__init__()
        self._work = work

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self._work(key)
        return value


def _bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()

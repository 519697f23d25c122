"""Remove text that an earlier document already has, byte by byte, by distributed prefix doubling.

1. Texts are cut into blocks where their content says so, some 256 bytes long.
   A block that an earlier document also has is settled as a whole; this
   takes care of copies and of the inside of long passages.
2. The other strings of the wanted length are named in two steps, each a sort
   by Spark.  Strings of half the length are ranked first.  Only some
   positions take part: the half with the smallest name in each full string.
   Equal strings choose the same half, so a string whose half stands alone is
   unique and drops out.  That is most of the text.
3. What is left gets the pair of the names of its two halves, which ranks it
   at the full length.  Equal pairs are the repeats; the smallest document
   keeps them.

Strings that follow each other and chose the same half travel as one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text_bytes import runs_of_texts, utf8_bytes
from marquee.session import materialize

PIECE = 1 << 20  # bytes of text named at a time
BLOCK = 256  # mean bytes of a block
CROWDED = 10_000  # where about this many documents chose the same half, strings are dealt out by their own names
SAMPLED = 10  # documents out of CROWDED that are read to find such halves
_ODD = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9], np.uint64)


def remove_repeats(docs: DataFrame, length: int = 50, crowded: int = CROWDED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: what is left of its text after its repeats are removed.

    A byte is removed if a string of ``length`` bytes covers it that also
    starts in a document with a smaller id; strings are those of the input,
    and may overlap.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the bytes that are left.

    Null is an empty text.  Shorter texts stay whole.  Repeated rows keep the same bytes.
    Rows without an id stay whole and remove nothing.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    settled = materialize(_settled_blocks(texts, length), "settled-blocks").groupBy("doc").agg(F.collect_list(F.struct("version", "at", "until")).alias("settled"))
    crowds = _crowded_marks(texts, length, crowded)

    # Left joins without a filter, so that one shuffle of the texts serves all three uses.
    rest = texts.repartition("doc").join(settled.hint("merge"), "doc", "left").select("doc", "text", "settled")
    marks = _shared_marks(rest, length).groupBy("doc").agg(F.collect_list("mark").alias("marks"))
    strings = rest.join(marks.hint("merge"), "doc", "left").select("doc", "text", "settled", "marks").mapInArrow(_candidates(length, crowds), "key long, doc long, version int, at int, until int, data binary")
    place = F.when(F.col("data").isNull(), F.xxhash64("doc", "at")).otherwise(F.col("key"))
    found = strings.repartition(place).sortWithinPartitions("key").mapInArrow(_repeats(length), "doc long, version int, at int, until int")
    spans = found.groupBy("doc").agg(F.collect_list(F.struct("version", "at", "until")).alias("spans"))
    cut = rest.join(spans.hint("merge"), "doc", "left").select("doc", "text", "settled", "spans")
    return cut.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def half_names(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for the ``size`` bytes from each position on, made of the names of shorter strings."""
    if size == 1:
        return (data.astype(np.uint64) + np.uint64(1)) * _ODD[0]
    half = half_names(data, size // 2)
    names = pair_names(half[: len(half) - size // 2], half[size // 2 :])
    if size % 2:
        names = pair_names(names[:-1], half_names(data[size - 1 :], 1))
    return names


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    names = left * _ODD[1]
    names += right
    names ^= names >> np.uint64(32)
    names *= _ODD[2]
    names ^= names >> np.uint64(29)
    return names


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


class Strings:
    """All strings of ``length`` bytes that start and end in one text: ``text``, ``at`` in all bytes, ``name`` and ``mark``.

    ``settled`` tells for each byte whether the string that starts there is left out.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, settled: np.ndarray | None = None) -> None:
        sizes = np.diff(offsets)
        counts = np.maximum(sizes - length + 1, 0)
        self.text = np.repeat(np.arange(len(sizes)), counts)
        self.at = np.arange(int(counts.sum())) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
        if settled is not None and settled.any():
            left = ~settled[self.at]
            self.text, self.at = self.text[left], self.at[left]
        if not len(self.at):
            self.half = self.name = self.mark = np.empty(0, np.uint64)
            return
        half = length // 2
        names = half_names(data, half)
        self.half = names[self.at]
        self.name = pair_names(self.half, names[self.at + length - half])
        self.mark = _smallest(names, length - half + 1)[self.at]

    def starts(self, change: np.ndarray) -> np.ndarray:
        """Where a row begins: at each ``change``, and where a string does not follow the one before in its text."""
        change = change.copy()
        change[:1] = True
        change[1:] |= (self.text[1:] != self.text[:-1]) | (self.at[1:] != self.at[:-1] + 1)
        return np.flatnonzero(change)

    def runs(self) -> np.ndarray:
        """Rows of strings with the same mark."""
        return self.starts(np.append(True, self.mark[1:] != self.mark[:-1])[: len(self.mark)])

    def contents(self, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two numbers for the strings from each ``start`` to before ``stop``, in their order."""
        counts = stop - start
        place = np.cumsum(counts) - counts
        turn = np.arange(int(counts.sum())) - np.repeat(place, counts)
        name, turn = self.name[turn + np.repeat(start, counts)], turn.astype(np.uint64)
        return np.add.reduceat(pair_names(name, turn), place), np.add.reduceat(pair_names(turn, name), place)


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[int, int, pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, Strings]]:
    """Texts in pieces of bounded size with their ids and the strings that are not settled."""
    for batch in batches:
        data, offsets = utf8_bytes(batch.column("text"))
        ids = batch.column("doc").fill_null(0).to_numpy()
        missing = batch.column("doc").is_null().to_numpy(zero_copy_only=False)
        for first, last in runs_of_texts(offsets, PIECE):
            piece, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            settled = np.zeros(len(piece), bool)
            for k in range(first, last):
                start, stop = bounds[k - first], bounds[k - first + 1]
                if missing[k]:
                    settled[start:stop] = True
                elif "settled" in batch.schema.names and batch.column("settled")[k].is_valid:
                    settled[start:stop] = _covered(piece[start:stop], [batch.column("settled")[k]], length - 1)
            strings = Strings(piece, bounds, length, settled)
            if len(strings.at):
                yield first, last, batch, ids[first:last], piece, bounds, strings


def _covered(text: np.ndarray, lists: list[pa.ListScalar], less: int = 0) -> np.ndarray:
    """Which bytes of ``text`` lie in spans, each shorter by ``less`` at its end."""
    step = np.zeros(len(text) + 1, np.int64)
    mine = None
    for spans in lists:
        if spans.is_valid:
            mine = _version(text) if mine is None else mine
            version, at, until = (spans.values.field(c).to_numpy() for c in range(3))
            np.add.at(step, at[version == mine], 1)
            np.add.at(step, until[version == mine] - less, -1)
    return np.cumsum(step[:-1]) > 0


def _versions(piece: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.array([_version(piece[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], np.int32)


def _first_of_equals(doc: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """For each row the smallest ``doc`` among those equal in all of ``same``."""
    order = np.lexsort((doc, *same))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in same:
        new[1:] |= column[order][1:] != column[order][:-1]
    smallest = np.empty(len(order), np.int64)
    smallest[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return smallest


def _settled_blocks(texts: DataFrame, length: int) -> DataFrame:
    """Spans whose strings all start in one block of an earlier document too."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, ids, piece, bounds, strings in _pieces(batches, length):
            start = strings.starts(strings.half % np.uint64(BLOCK) == 0)
            stop = np.append(start[1:], len(strings.at))
            key, check = (x.view(np.int64) for x in strings.contents(start, stop))
            text = strings.text[start]
            doc = ids[text]
            known = doc > _first_of_equals(doc, check, key)
            at, until = strings.at[start] - bounds[text], strings.at[stop - 1] - bounds[text] + length
            columns = [key, check, doc, _versions(piece, bounds)[text], at.astype(np.int32), until.astype(np.int32), known]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "check", "doc", "version", "at", "until", "known"])

    cut = texts.where("doc is not null").mapInArrow(blocks, "key long, check long, doc long, version int, at int, until int, known boolean")
    # Blocks known to be repeated need no partner, so they are spread.
    place = F.when(F.col("known"), F.xxhash64("doc", "at")).otherwise(F.col("key"))
    first = F.min("doc").over(Window.partitionBy("place", "check", "known"))
    return cut.withColumn("place", place).withColumn("first", first).where("known or doc > first").select("doc", "version", "at", "until")


def _crowded_marks(texts: DataFrame, length: int, crowded: int) -> np.ndarray:
    """Marks of very many documents, from a sample: at most a million, sorted.

    They only decide how rows are dealt out, not what is found.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, ids, _, _, strings in _pieces(batches, length):
            at = strings.runs()
            pairs = np.unique(np.stack([strings.mark[at].view(np.int64), ids[strings.text[at]]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0])], ["mark"])

    sample = texts.where(F.pmod(F.xxhash64("doc"), F.lit(max(1, crowded // SAMPLED))) == 0)
    counts = materialize(sample.mapInArrow(choose, "mark long").groupBy("mark").count().where(F.col("count") >= SAMPLED), "crowded-halves")
    least = max(SAMPLED, (counts.agg(F.sum("count")).head()[0] or 0) // 1_000_000)
    return np.sort(np.array([r["mark"] for r in counts.where(F.col("count") >= least).collect()], np.int64))


def _shared_marks(texts: DataFrame, length: int) -> DataFrame:
    """``doc`` and ``mark`` where several documents have strings that chose the same half.

    Where documents read together share a mark, only the smallest goes where
    the mark is looked up; so no task gets all rows of a frequent one.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, ids, _, _, strings in _pieces(batches, length):
            at = strings.runs()
            mark, doc = strings.mark[at].view(np.int64), ids[strings.text[at]]
            order = np.lexsort((doc, mark))
            same = np.zeros(len(mark) + 1, bool)
            same[1:-1] = mark[order][1:] == mark[order][:-1]
            again = same[:-1].copy()
            again[1:] &= doc[order][1:] == doc[order][:-1]
            found = np.empty(len(mark), np.int8)
            found[order] = np.where(again, 3, np.where(same[:-1], 2, np.where(same[1:], 1, 0)))
            # In the order of the texts, as equal ids in a row take less room.
            yield pa.RecordBatch.from_arrays([pa.array(x[found < 3]) for x in (mark, doc, found)], ["mark", "doc", "found"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            mark, doc, found = (batch.column(k).to_numpy() for k in range(3))
            if before is not None:
                mark, doc, found = (np.concatenate([b, x]) for b, x in zip(before, (mark, doc, found), strict=True))
            if not len(mark):
                continue
            same = (mark[1:] == mark[:-1]) & (found[1:] < 2) & (found[:-1] < 2)
            keep = found > 0
            keep[1:] |= same
            keep[:-1] |= same
            # The last row waits for the next batch, and remembers a partner that it had.
            before = (mark[-1:], doc[-1:], np.maximum(found[-1:], keep[-1:].astype(np.int8)))
            yield pa.RecordBatch.from_arrays([pa.array(doc[:-1][keep[:-1]]), pa.array(mark[:-1][keep[:-1]])], ["doc", "mark"])
        if before is not None and before[2][0]:
            yield pa.RecordBatch.from_arrays([pa.array(before[1]), pa.array(before[0])], ["doc", "mark"])

    chosen = texts.mapInArrow(choose, "mark long, doc long, found byte")
    place = F.when(F.col("found") == 2, F.xxhash64("mark", "doc")).otherwise(F.col("mark"))
    return chosen.repartition(place).sortWithinPartitions(F.col("found") == 2, "mark").mapInArrow(shared, "doc long, mark long")


def _candidates(length: int, crowds: np.ndarray) -> Callable:
    """Strings with a shared mark, in rows to be compared by ``key``; or, without ``data``, spans known to be repeated.

    Of equal rows read together only that of the smallest document is compared further.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, last, batch, ids, piece, bounds, strings in _pieces(batches, length):
            marks = np.unique(batch.column("marks").slice(first, last - first).flatten().to_numpy())
            start = strings.runs()
            stop = np.append(start[1:], len(strings.at))
            mark = strings.mark[start].view(np.int64)
            use = _among(mark, marks)
            start, stop, mark = start[use], stop[use], mark[use]
            crowd = _among(mark, crowds)
            if crowd.any():
                # One row for each string, placed by its name.
                counts = (stop - start)[crowd]
                single = np.arange(int(counts.sum())) + np.repeat(start[crowd] - np.cumsum(counts) + counts, counts)
                start, stop = np.append(start[~crowd], single), np.append(stop[~crowd], single + 1)
                mark = np.append(mark[~crowd], pair_names(strings.name[single], strings.mark[single]).view(np.int64))
            if not len(start):
                continue
            text, at, until = strings.text[start], strings.at[start], strings.at[stop - 1] + length
            doc = ids[text]
            later = doc > _first_of_equals(doc, strings.contents(start, stop)[0], mark)
            size = np.where(later, 0, until - at)
            ends = np.cumsum(size)
            sent = piece[np.arange(int(size.sum())) + np.repeat(at - ends + size, size)]
            until = np.where(later, until - bounds[text], 0)
            columns = [pa.array(mark, mask=later), doc, _versions(piece, bounds)[text], (at - bounds[text]).astype(np.int32), until.astype(np.int32), _binary(sent, ends, later)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["key", "doc", "version", "at", "until", "data"])

    return pick


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur in sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _binary(data: np.ndarray, ends: np.ndarray, missing: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    present = pa.array(~missing).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(ends), [present, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _version(text: np.ndarray) -> int:
    """Tells different texts with one id apart."""
    return int.from_bytes(hashlib.md5(text.tobytes()).digest()[:4], "little", signed=True)


def _repeats(length: int) -> Callable:
    """Spans of documents whose strings also start in a smaller document, from rows sorted by key."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column("key").fill_null(0).to_numpy()
            # Rows with the last key wait for the next batch, which may have more of them.
            cut = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1]) if len(keys) else 0
            if cut:
                yield from _spans(pa.Table.from_batches([*waiting, batch.slice(0, cut)]), length)
                waiting = []
            elif waiting and len(keys) and waiting[-1].column("key")[-1].as_py() != batch.column("key")[0].as_py():
                yield from _spans(pa.Table.from_batches(waiting), length)
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield from _spans(pa.Table.from_batches(waiting), length)

    return compare


def _spans(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    names = ["doc", "version", "at", "until"]
    known = rows.filter(rows["data"].is_null())
    yield from known.select(names).to_batches()
    rows = rows.filter(rows["data"].is_valid()).combine_chunks()
    if not len(rows):
        return
    key, doc, version, begin = (rows[c].to_numpy() for c in ("key", "doc", "version", "at"))
    binary = rows["data"].combine_chunks().cast(pa.large_binary())
    binary = binary.chunk(0) if isinstance(binary, pa.ChunkedArray) else binary
    offsets = np.frombuffer(binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset)
    data = np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    strings = Strings(data, offsets, length)
    row = strings.text
    repeated = doc[row] > _first_of_equals(doc[row], strings.name, key[row])
    # Repeated strings that follow each other make one span.
    edge = np.ones(len(row) + 1, bool)
    edge[1:-1] = (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])
    start = np.flatnonzero(edge[:-1])
    stop = np.flatnonzero(edge[1:])
    start, stop = start[repeated[start]], stop[repeated[start]]
    of = row[start]
    at = begin[of] + strings.at[start] - offsets[of]
    until = begin[of] + strings.at[stop] - offsets[of] + length
    yield pa.RecordBatch.from_arrays([pa.array(doc[of]), pa.array(version[of]), pa.array(at.astype(np.int32)), pa.array(until.astype(np.int32))], names)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated spans."""
    for batch in batches:
        data, offsets = utf8_bytes(batch.column("text"))
        out = []
        for k in range(len(batch)):
            text = data[offsets[k] : offsets[k + 1]]
            gone = _covered(text, [batch.column("settled")[k], batch.column("spans")[k]])
            starts = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((len(text), int(gone.sum()), starts, text[~gone].tobytes()))
        sizes, removed, runs, kept = zip(*out, strict=True) if out else ([], [], [], [])
        columns = [batch.column("doc"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

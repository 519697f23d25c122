"""Compress vectors to short codes: each part of a vector becomes the number of the nearest entry in a small codebook.

Codebooks are refined in rounds, as in k-means, all in integers.  Finding the
nearest entry follows LAESA: every part's distances to a few fixed pivots are
computed once and stored.  In a round only the entries' distances to the
pivots are new.  The difference of the two distances is a lower bound of the
distance between part and entry; entries are tried by rising bound until the
bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize

SCALE = 256  # integer steps per unit
PIVOTS = 6  # fixed pivots for each part position
ROWS = 2048  # vectors compared at a time
LARGEST = 1 << 26  # components beyond this many steps would leave 64-bit squared distances


@dataclass
class Codebooks:
    """``entries[part, number]`` are integer components; ``pivots`` are the fixed points that distances are stored to."""

    entries: np.ndarray
    pivots: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable ``vectors`` and the codebooks they refer to.

    Codebooks start as the parts of the vectors with the ``entries`` smallest
    ids (all, if fewer), and each of ``rounds`` replaces an entry by the mean
    of the parts nearest to it, rounded down.  Returns ``vec_id``, ``label``,
    ``code`` (two hex digits for each part) and ``error``, the squared
    distance between the vector and its code in integer steps.

    Vectors that are null or hold null, infinite or NaN components are left
    out.  All others must have one length that ``parts`` divides, and
    components below 2**26 steps; anything else raises an error.  Ties go to the entry with
    the lower number, repeated rows are coded one by one, rows without an id
    come last when the codebooks start, and an empty table gives no codes.
    """
    steps = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    kept = vectors.where(_usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), steps.alias("steps"))
    first = [r["steps"] for r in kept.orderBy(F.col("vec_id").asc_nulls_last(), "steps").limit(entries).select("steps").collect()]
    if not first:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), Codebooks(np.empty((parts, 0, 0), np.int64), np.empty((parts, 0, 0), np.int64))
    if len({len(steps) for steps in first}) > 1:
        raise ValueError("the vectors differ in length")
    if len(first[0]) % parts or not first[0]:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
    start = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = Codebooks(start, np.array([farthest_points(part, PIVOTS) for part in start]))
    stored = materialize(_with_pivot_distances(kept, books.pivots), "vector-parts")
    for _ in range(rounds):
        books = Codebooks(_refined(stored, books), books.pivots)
    return _coded(stored, books), books


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of ``points``, each as far as can be from those before it."""
    chosen = [0]
    nearest = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def whole_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all points of ``a`` and of ``b``, rounded down to integers."""
    squares = ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)
    roots = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    roots -= roots * roots > squares
    return roots + ((roots + 1) ** 2 <= squares)


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each point the number of its nearest entry, their squared distance, and how many distances were computed in all.

    ``to_pivots`` holds the points' distances to ``pivots``, rounded down.
    """
    between = whole_distances(entries, pivots)
    # Both distances are rounded down, so their true difference is above the integer one less 1.
    bound = np.zeros((len(points), len(entries)), np.int64)
    for k in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, k, None] - between[None, :, k]) - 1, out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    bound = np.take_along_axis(bound, order, axis=1) ** 2
    number = order[:, 0].copy()
    best = ((points - entries[number]) ** 2).sum(axis=1)
    open_rows, computed = np.arange(len(points)), len(points)
    for turn in range(1, len(entries)):
        # An equal bound may still hide an equal distance to an entry with a lower number.
        open_rows = open_rows[bound[open_rows, turn] <= best[open_rows]]
        if not len(open_rows):
            break
        tried = order[open_rows, turn]
        distance = ((points[open_rows] - entries[tried]) ** 2).sum(axis=1)
        better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (tried < number[open_rows]))
        best[open_rows[better]], number[open_rows[better]] = distance[better], tried[better]
        computed += len(open_rows)
    return number, best, computed


def _matrix(column: pa.Array, *shape: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(values) != len(column) * int(np.prod(shape)):
        raise ValueError("the vectors differ in length")
    return values.reshape(len(column), *shape)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _with_pivot_distances(kept: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, integer ``steps`` and the distances of all parts to their pivots."""
    parts, _, width = pivots.shape

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                points = _matrix(batch.column("steps"), parts, width)
                if np.abs(points).max() >= LARGEST:
                    raise ValueError("a vector component is too large for 64-bit distances")
                if (batch.column("steps").value_lengths().to_numpy() != parts * width).any():
                    raise ValueError("the vectors differ in length")
                far = np.stack([whole_distances(points[:, p], pivots[p]) for p in range(parts)], axis=1)
                columns = [batch.column("vec_id"), batch.column("label"), _lists(points.reshape(len(batch), -1)), _lists(far.reshape(len(batch), -1))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "steps", "far"])

    return kept.mapInArrow(measure, f"vec_id long, label {kept.schema['label'].dataType.simpleString()}, steps array<long>, far array<long>")


def _assigned(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with their parts, the number of each part's nearest entry and the squared distance to it."""
    parts, _, width = books.entries.shape
    for whole in batches:
        for start in range(0, len(whole), ROWS):
            batch = whole.slice(start, ROWS)
            points = _matrix(batch.column("steps"), parts, width)
            far = _matrix(batch.column("far"), parts, books.pivots.shape[1])
            found = [nearest_entries(points[:, p], far[:, p], books.entries[p], books.pivots[p])[:2] for p in range(parts)]
            yield batch, points, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _refined(stored: DataFrame, books: Codebooks) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it; entries without parts stay.

    Tasks add up their own parts, so at most one row for each entry and task is shuffled, and one for each entry returns.
    """
    parts, entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for _, points, numbers, _ in _assigned(batches, books):
            slot = (numbers + np.arange(parts) * entries).ravel()
            np.add.at(sums, slot, points.reshape(-1, width))
            counts += np.bincount(slot, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), _lists(sums[used])], ["slot", "n", "sums"])

    added = stored.select("steps", "far").mapInArrow(add_up, "slot long, n long, sums array<long>")
    totals = added.groupBy("slot").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
    refined = books.entries.reshape(-1, width).copy()
    for row in totals.collect():
        refined[row["slot"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return refined.reshape(books.entries.shape)


def _coded(stored: DataFrame, books: Codebooks) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, numbers, squares in _assigned(batches, books):
            codes = pa.array(["".join(f"{n:02x}" for n in row) for row in numbers.tolist()])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), codes, pa.array(squares.sum(axis=1))], ["vec_id", "label", "code", "error"])

    return stored.mapInArrow(code, f"vec_id long, label {stored.schema['label'].dataType.simpleString()}, code string, error long")


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over equal ``group``s, nulls together, as column ``total``.

    Groups with more than a thousandth of all rows, a thousand at most, are joined by broadcast, so
    that no task gets a frequent group; the others are shuffled.
    """
    rows = materialize(rows, "group-rows")
    sums = materialize(rows.groupBy(F.col(group).alias("__group")).agg(F.sum(value).alias(total), F.count("*").alias("__n")), "group-totals")
    often = F.broadcast(sums.where(F.col("__n") > rows.count() / 1000).drop("__n"))
    same = F.col(group).eqNullSafe(F.col("__group"))
    frequent = rows.join(often, same).drop("__group")
    rare = rows.join(often, same, "left_anti").join(sums.drop("__n"), same).drop("__group")
    return frequent.unionByName(rare)

"""Nearest neighbours by inner product, from forests of sorted hash strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 24
BITS = 32  # length of a hash string
SHARE = 0.7  # of a block's different vectors become candidates; enough for vectors without any clusters
ROWS, QUERIES = 8192, 32768  # rows in one block, queries that visit it at once


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, its own id left out.

    Rows are dealt over blocks by id, and each block is indexed by a forest,
    in whose trees rows are sorted by a long string of hash bits.
    A query descends in all trees to its longest matching prefixes, then ascends in all of them
    at once, bit by bit, until ``share`` of the block's different vectors, and more than ``k``,
    are candidates.  Only those and their copies are scored, in double precision.
    A ``share`` of 1 scores every row, so that the result is exact.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores rank by id.  Vectors that are null, empty or zero, or that hold a null,
    NaN or infinite component, take no part, nor do rows without an id.  Only
    vectors of the same length meet.  Other columns are not read.
    """
    base, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    blocks = _parts(base.count(), ROWS)
    groups = _parts(asked.count(), QUERIES)
    dealt = base.withColumn("block", F.expr(f"cast(pmod(xxhash64(id), {blocks}) as int)")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    visits = asked.withColumn("part", F.expr(f"cast(pmod(xxhash64(id), {groups}) as int)")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = [
            search_block(*_arrays(rows[rows["size"] == size]), *_arrays(part), k, share)
            for size, part in wanted.groupby("size")
            if (rows["size"] == size).any()
        ]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["block", "part"]
    local = dealt.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> pd.DataFrame:
    """Search one block of rows; the best ``k`` candidates of each query."""
    distinct, copy_of = np.unique(rows, axis=0, return_inverse=True)
    need = min(len(distinct), max(k + 1, int(np.ceil(share * len(distinct)))))
    if need == len(distinct):
        hits = ((at, np.ones(need, bool)) for at in range(len(queries)))
    else:
        hits = _ascend(*_forest(distinct, queries), need)
    found = []
    for at, hit in hits:
        candidates = np.flatnonzero(hit[copy_of] & (ids != query_ids[at]))
        scores = (rows[candidates] * queries[at]).sum(axis=1)
        if len(scores) > k:
            least = np.partition(scores, -k)[-k]
            candidates, scores = candidates[scores >= least], scores[scores >= least]
        best = np.lexsort((ids[candidates], -scores))[:k]
        found.append((np.full(len(best), query_ids[at]), ids[candidates[best]], scores[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _forest(rows: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted hash strings of each tree, the rows in that order, and the queries' strings."""
    draw = np.random.default_rng(5)
    planes = draw.standard_normal((rows.shape[1], TREES * BITS))
    # Rows of different length get one more component that makes all equally long, so that
    # the angle to a query, whose extra component is zero, ranks them by inner product.
    norms = (rows * rows).sum(axis=1)
    level = np.sqrt(np.maximum(0, norms.max() - norms))
    hashed = _strings(rows @ planes + level[:, None] * draw.standard_normal(TREES * BITS))
    order = np.argsort(hashed, axis=0, kind="stable")
    return np.take_along_axis(hashed, order, axis=0), order, _strings(queries @ planes)


def _ascend(arrays: np.ndarray, order: np.ndarray, asked: np.ndarray, need: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, which rows are on the longest prefixes at which all trees together hold ``need`` different rows."""
    waiting = np.arange(len(asked))
    for free in range(BITS + 1):  # bits at the end that may differ
        low = (asked[waiting] >> np.uint64(free)) << np.uint64(free)
        high = low + np.uint64((1 << free) - 1)
        first = np.column_stack([np.searchsorted(arrays[:, t], low[:, t]) for t in range(TREES)])
        end = np.column_stack([np.searchsorted(arrays[:, t], high[:, t], side="right") for t in range(TREES)])
        done = np.zeros(len(waiting), bool)
        for at in np.flatnonzero((end - first).sum(axis=1) >= need):
            hit = np.zeros(len(order), bool)
            for tree in range(TREES):
                hit[order[first[at, tree] : end[at, tree], tree]] = True
            if np.count_nonzero(hit) >= need:
                done[at] = True
                yield waiting[at], hit
        waiting = waiting[~done]
        if not len(waiting):
            return


def _strings(projected: np.ndarray) -> np.ndarray:
    bits = (projected > 0).reshape(len(projected), TREES, BITS)
    return bits @ (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where("id is not null").where(sound).withColumn("size", F.size("vector"))


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy())


def _parts(count: int, size: int) -> int:
    return max(1, -(-count // size))

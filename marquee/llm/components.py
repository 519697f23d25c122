"""Connected components of a graph given as an edge table, by repeated star contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hot_keys import join_facts
from marquee.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Nodes of ``edges`` with the smallest node reachable from each: columns ``node`` and ``component``.

    Each partition first replaces its own edges by stars.  Then every node is
    hung under the smallest of its neighbours, over and over, until all
    components are stars.  A round is stored, so lineage stays short and a
    lost executor costs one round at most.  The links of a hub with very many
    neighbours stay spread over the tasks.  Edges with a null end and loops are ignored; an empty table gives an empty one.
    """
    pairs = edges.select(F.col(a).cast("long").alias("high"), F.col(b).cast("long").alias("low")).where("high <> low")
    links = materialize(pairs.mapInPandas(_local_stars, "high long, low long").distinct(), "component-links")
    count, tangled = _shape(links)
    while tangled:
        links = materialize(_small_star(_large_star(links, count)), "component-links")
        count, tangled = _shape(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def stars(pairs: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Each node of ``pairs`` with the smallest node it is connected to."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for x, y in pairs:
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return {x: root(x) for x in list(parent)}


def _local_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = stars(p for batch in batches for p in zip(batch["high"].tolist(), batch["low"].tolist(), strict=True))
    rows = [(x, top) for x, top in found.items() if x != top]
    yield pd.DataFrame(rows, columns=["high", "low"], dtype="int64")


def _large_star(links: DataFrame, count: int) -> DataFrame:
    """Hang each node's larger neighbours under the smallest node of its neighbourhood."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("size"))
    return (
        join_facts(both, least, ["node"], 2 * count)
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours under the smallest of them.

    After the large star few nodes have more than one smaller neighbour, so a plain join does.
    """
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _shape(links: DataFrame) -> tuple[int, int]:
    """How many links there are, and how many nodes hang under another without being the end of a star."""
    ends = F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up")), F.struct(F.col("low").alias("node"), F.lit(0).alias("up")))
    nodes = links.select(F.inline(ends)).groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("links"))
    row = nodes.agg(F.coalesce(F.sum("up"), F.lit(0)), F.count_if((F.col("up") > 0) & (F.col("links") > 1))).head()
    return row[0], row[1]

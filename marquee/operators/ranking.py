"""Sorting, top-k and global rankings.

Rankings by position filter a window directly on the rank, so Spark plans a
partial ``WindowGroupLimit`` in every task: the final partition receives at
most about k rows per task, not the whole input.  Where all ties stay,
``rank_with_ties`` ranks distinct values instead of rows.  Top-k without ranks uses ``orderBy().limit()``, planned as
``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize


def numbered_rows(df: DataFrame, order: Sequence[Column], number: str = "number", name: str = "numbered-rows") -> DataFrame:
    """``df`` with a ``number`` from 0 on, without gaps, in the given order; no task sorts or counts all rows.

    Each range of a distributed sort counts its rows, and the counts of the
    ranges before it (one row per range) are added to the place within it.
    The sorted rows are stored first, because range bounds are sampled and a
    second run could cut them differently.
    """
    part = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    sorted_rows = materialize(df.orderBy(*order).select("*", part.alias("_part"), place.alias("_place")), name)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return sorted_rows.join(F.broadcast(starts), "_part").select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_start") + F.col("_place")).alias(number))


def rank_top(
    df: DataFrame,
    value: str,
    k: int,
    method: str = "rank",
    tiebreak: Sequence[Column] = (),
    rank_col: str = "rank",
    group: str | None = None,
) -> DataFrame:
    """Rows ranked ``k`` or better by ``value`` descending (NULL values rank last), in each ``group`` if given.

    ``method`` is ``rank`` (gaps after ties), ``dense_rank`` (no gaps; all ties
    kept) or ``row_number`` (positions, ties broken by ``tiebreak``).  A
    tie-breaker given to ``rank`` or ``dense_rank`` splits ties, so leave it
    empty there unless that is intended.
    """
    order = [F.col(value).desc_nulls_last(), *tiebreak]
    w = (Window.partitionBy(group) if group else Window).orderBy(*order)
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= k)


def rank_with_ties(df: DataFrame, group: str, value: str, k: int, dense: Sequence[str] = ()) -> DataFrame:
    """Rows of each ``group`` ranked ``k`` or better by ``value`` descending, all ties kept; adds ``rank``.

    Ranks have gaps after ties, except in the groups listed in ``dense``.  They
    are found on the ``k`` highest different values of a group and how often
    each occurs, so no task sorts the rows, however many share a value.  NULL ranks last.
    """
    counts = df.groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("_group").orderBy(F.col("_value").desc_nulls_last())
    top = counts.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k)
    above = F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    rank = F.when(F.col("_group").isin(list(dense)), F.col("_place")).otherwise(above + 1).cast("int")
    ranked = top.withColumn("rank", rank).where(F.col("rank") <= k).drop("_n", "_place")
    return df.join(ranked, F.col(group).eqNullSafe(F.col("_group")) & F.col(value).eqNullSafe(F.col("_value"))).drop("_group", "_value")


def top_by_avg(df: DataFrame, key: str, measure: str, k: int = 20) -> DataFrame:
    """At most ``k`` groups with the highest mean ``measure``; ties by key ascending, NULL last."""
    means = df.groupBy(key).agg(F.avg(measure).alias("avg"), F.count(F.lit(1)).alias("n"))
    return means.orderBy(F.col("avg").desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)

"""Joins that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000  # a key with at least one in so many rows is hot, so there are at most so many hot keys


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row for each key and counts the key's rows in ``size``.

    ``total`` is the number of ``rows``.  Facts of hot keys, at most
    ``HOT_SHARE`` of them, go to the rows by broadcast, so that those rows
    stay spread; all others meet by shuffle.  Null keys match nothing.
    """
    hot = F.broadcast(facts.where(F.col("size") * HOT_SHARE >= total))
    spread = rows.join(hot, keys)
    return spread.unionByName(rows.join(hot.select(*keys), keys, "left_anti").join(facts, keys)).drop("size")

"""Equi-joins used to assemble the movie tables.

No join here hints a broadcast of a side whose size grows with the data;
adaptive execution turns a sort-merge join into a broadcast join at run time
when a side proves small (``spark.sql.adaptive.autoBroadcastJoinThreshold``),
and splits skewed partitions when one key dominates.  The one explicit
broadcast is of a top-k list, whose size is bounded by k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import top_by_avg


NULL_KEY_BUCKETS = 1024


def join_spreading_nulls(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left", buckets: int = NULL_KEY_BUCKETS, spread_by: str | None = None
) -> DataFrame:
    """Outer or anti equi-join whose NULL left keys are spread over ``buckets`` partitions.

    A NULL key never matches, yet every such row hashes to the same shuffle
    partition; when many rows lack a key (titles without a lead credit) that
    one task gets them all.  Here NULL keys are replaced by a salt derived from
    another column of the row (``spread_by``, by default the first besides the key), and the condition also requires the real key to be
    present, so the salted rows are spread evenly and still match nothing.
    """
    salt = F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(*([spread_by] if spread_by else [c for c in left.columns if c != left_key][:1])), F.lit(buckets)).cast("string"))
    keyed = left.withColumn("_spread_key", F.coalesce(F.col(left_key).cast("string"), salt))
    cond = (keyed["_spread_key"] == right[right_key]) & keyed[left_key].isNotNull()
    return keyed.join(right, cond, how).drop("_spread_key")


def rows_of_top_groups(df: DataFrame, key: str, measure: str, k: int = 20) -> DataFrame:
    """All rows of the ``k`` groups with the highest mean ``measure`` (ties by key ascending).

    The top list holds at most ``k`` rows, so broadcasting it for the semi join
    is bounded whatever the input size.
    """
    top = top_by_avg(df, key, measure, k).select(F.col(key).alias("_top_key"))
    return df.join(F.broadcast(top), df[key].eqNullSafe(top["_top_key"]), "left_semi")


def pairs_within_groups(rows: DataFrame, group: str, item: str, block: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct items that share a group: one row per group and pair.

    A group's items are dealt over blocks of about ``block``, and each pair of
    blocks meets in its own join key, so that a group with very many items
    spreads over many tasks.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("_blocks"))
    placed = rows.join(sizes.where("_blocks > 0"), group).withColumn("_block", F.pmod(F.xxhash64(item), "_blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = placed.select(group, F.col(item).alias("a"), F.col("_block").alias("_a"), other.alias("_b"))
    right = placed.select(group, F.col(item).alias("b"), F.col("_block").alias("_b"), other.alias("_a"))
    return left.join(right, [group, "_a", "_b"]).where("a < b").select(group, "a", "b")

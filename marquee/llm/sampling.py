"""Bounded, repeatable samples of labelled rows, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(rows: DataFrame, label: str, draw: Column, each: int) -> DataFrame:
    """About ``each`` rows per value of ``label``, and never more than twice that of any.

    ``draw`` is a 64-bit hash that decides which rows are taken, so a rerun takes the same.
    The labels must be few: their counts come to the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, each / n))])
    # All bits that a double can hold, so that shares of a billionth are still met.
    drawn = F.shiftrightunsigned(draw, 11).cast("double") / float(1 << 53)
    # Copies are drawn together; the bound for each label keeps them from crowding out another.
    place = F.row_number().over(Window.partitionBy(label).orderBy(draw))
    return rows.where(drawn < shares[F.col(label)]).withColumn("__place", place).where(F.col("__place") <= 2 * each).drop("__place")

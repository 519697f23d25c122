"""Grouped and global aggregations.

All are algebraic or combinable aggregates, so Spark runs a partial aggregate
in every task before the shuffle: a key that holds a third of the rows costs
one buffered row per task, not a third of the data in one task.  Several
statistics over one input share a single ``agg`` (one scan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.fields import plain_fields
from marquee.operators.quantiles import lower_medians


def long_form(wide: DataFrame, rows: Sequence[dict[str, Column]]) -> DataFrame:
    """Turn a (usually one-row) wide aggregate into rows, one per dict of named columns."""
    return wide.select(F.inline(F.array(*[F.struct(*[v.alias(k) for k, v in r.items()]) for r in rows])))


def keyword_line_counts(lines: DataFrame, keywords: Sequence[str], col: str = "line") -> DataFrame:
    """Per keyword, the lines containing it as a case-insensitive substring; zeros kept.

    One scan: a ``count_if`` per keyword in a single aggregate, then one row per keyword.
    """
    text = F.lower(F.col(col))
    wide = lines.agg(*[F.count_if(text.contains(kw.lower())).alias(f"k{i}") for i, kw in enumerate(keywords)])
    return long_form(
        wide, [{"keyword": F.lit(kw), "n_lines": F.col(f"k{i}")} for i, kw in enumerate(keywords)]
    )


# Token separators: hyphen, any whitespace character, comma and colon.
TOKEN_SEPARATORS = r"[-\s,:]"


def line_tokens(c: Column, pattern: str = TOKEN_SEPARATORS) -> Column:
    """Distinct, non-empty lower-cased tokens of a line."""
    return F.array_distinct(F.filter(F.split(F.lower(c), pattern, -1), lambda t: t != ""))


def token_line_counts(
    lines: DataFrame, col: str = "line", vocabulary: Sequence[str] = (), pattern: str = TOKEN_SEPARATORS
) -> DataFrame:
    """Per whole token, the number of lines containing it; vocabulary words appear even at zero.

    A line counts once per token however often the token repeats in it.  The
    vocabulary rows are added with weight 0 before the single aggregation, so
    there is no join.
    """
    tokens = lines.where(F.col(col).isNotNull()).select(F.explode(line_tokens(F.col(col), pattern)).alias("token"))
    weighted = tokens.select("token", F.lit(1).alias("w"))
    if vocabulary:
        spark = lines.sparkSession
        vocab = spark.createDataFrame([(v.lower(),) for v in vocabulary], "token string").select("token", F.lit(0).alias("w"))
        weighted = weighted.unionByName(vocab)
    return weighted.groupBy("token").agg(F.sum("w").cast("bigint").alias("n_lines"))


def record_shape_counts(lines: DataFrame, expected: int = 16, col: str = "line") -> DataFrame:
    """Counts of all, short, good and long lines against ``expected`` fields, in one scan."""
    n = F.size(plain_fields(F.col(col)))
    return lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(n < expected).alias("n_short"),
        F.count_if(n == expected).alias("n_good"),
        F.count_if(n > expected).alias("n_long"),
    )


def distinct_lines_total(lines: DataFrame, col: str = "line") -> DataFrame:
    """Each distinct line with its count, plus a total row (``is_total``) counting repeats.

    One ``rollup`` aggregation gives both levels; ``grouping`` tells the total
    apart from a NULL line.  A row of weight 0 keeps the total when there are
    no lines.
    """
    nothing = lines.sparkSession.range(1).select(F.lit(None).cast("string").alias(col), F.lit(0).alias("_w"))
    return (
        lines.select(col, F.lit(1).alias("_w"))
        .unionByName(nothing)
        .rollup(col)
        .agg(F.sum("_w").alias("n"), F.grouping(col).alias("_g"))
        .where("_g = 1 or n > 0")
        .select((F.col("_g") == 1).alias("is_total"), F.col(col).alias("line"), "n")
    )


def value_counts(df: DataFrame, col: str, drop_null: bool = False, alias: str = "n") -> DataFrame:
    """Frequency table of one column; the NULL group is kept unless ``drop_null``."""
    src = df.where(F.col(col).isNotNull()) if drop_null else df
    return src.groupBy(col).agg(F.count(F.lit(1)).alias(alias))


def group_collect_set(df: DataFrame, key: str, value: str, alias: str = "values") -> DataFrame:
    """Sorted distinct non-null values per key.

    Distinct (key, value) pairs are found by a partially aggregated
    ``groupBy`` first, so repeats of a hot key collapse in each task before
    any list is built; only the final list of distinct values is held.
    """
    pairs = df.where(F.col(value).isNotNull()).select(key, value).distinct()
    return pairs.groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(alias))


def group_mean_median(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Mean and exact lower median of several measures per non-null ``key``.

    Reads ``df`` twice: once for the medians, once for the means.
    """
    found = lower_medians(df, measures, [key])
    medians = found.groupBy(key).agg(*[F.max(F.when(F.col("column_name") == m, F.col("median"))).alias(f"median_{m}") for m in measures])
    return df.groupBy(key).agg(*[F.avg(m).alias(f"avg_{m}") for m in measures]).join(medians, key, "left")


def conditional_counts(
    df: DataFrame, key: str, groups: Sequence[str], measure: str, threshold: float, counted: str, alias: str = "n"
) -> DataFrame:
    """Per listed group value, rows with non-null ``counted`` and ``measure`` above ``threshold``.

    One scan with a ``count_if`` per group; every listed group appears, zeros included.
    """
    base = F.col(counted).isNotNull() & (F.col(measure) > threshold)
    wide = df.agg(*[F.count_if(base & (F.col(key) == g)).alias(f"g{i}") for i, g in enumerate(groups)])
    return long_form(wide, [{key: F.lit(g), alias: F.col(f"g{i}")} for i, g in enumerate(groups)])


def key_cardinality(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count beside distinct-key count; a NULL key counts as one value."""
    keys = list(keys)
    if len(keys) == 1:
        k = F.col(keys[0])
        distinct = F.count_distinct(k) + F.coalesce(F.max(F.when(k.isNull(), 1).otherwise(0)), F.lit(0))
    else:
        distinct = F.count_distinct(F.struct(*keys))
    return df.agg(F.count(F.lit(1)).alias("n_rows"), distinct.cast("bigint").alias("n_distinct_keys"))

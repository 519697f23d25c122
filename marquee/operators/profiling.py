"""Column profiles and statistics, returned as small long-format DataFrames.

Each profile computes all its columns in one aggregate (one scan), then
unpivots the single wide row into one row per column.  Per-value statistics
(modes, distinct counts, top values) unpivot the input first and aggregate in
two partially combined levels, so no column's values are gathered in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from marquee.functions.stats import approx_quantile, pearson
from marquee.operators.aggregates import key_cardinality, long_form
from marquee.operators.quantiles import fit_medians, fit_quartiles


def _stack(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """(column_name, value) rows, one per input row and listed column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols])
    return df.select(F.inline(pairs))


def _name_rows(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """One zero-weight (column_name, NULL) row per column, so every column has a group."""
    spark = df.sparkSession
    names = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(None).cast(value_type).alias("value")) for c in cols])
    return spark.range(1).select(F.inline(names)).withColumn("w", F.lit(0))


def _value_counts_by_column(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """Count of every (column, value) pair, NULL values included; zero-count NULL rows for empty input."""
    stacked = _stack(df, cols, value_type).withColumn("w", F.lit(1))
    return (
        stacked.unionByName(_name_rows(df, cols, value_type))
        .groupBy("column_name", "value")
        .agg(F.sum("w").cast("bigint").alias("n"))
    )


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-null count and mean (NULL when there are no values)."""
    wide = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)], *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)])
    return long_form(wide, [{"column_name": F.lit(c), "n_values": F.col(f"n{i}"), "mean": F.col(f"m{i}")} for i, c in enumerate(cols)])


def mean_over_all_rows(df: DataFrame, col: str) -> DataFrame:
    """Sum over all rows divided by all rows (NULL weighs as 0), beside the ordinary mean."""
    s = F.sum(col)
    n_rows = F.count(F.lit(1))
    n_vals = F.count(col)
    return df.agg(
        n_rows.alias("n_rows"),
        n_vals.alias("n_values"),
        s.alias("sum"),
        F.try_divide(s.cast("double"), n_rows).alias("mean_over_all_rows"),
        F.try_divide(s.cast("double"), n_vals).alias("mean_non_null"),
    )


def median_exact(df: DataFrame, cols: Sequence[str], out_type: str | None = None) -> DataFrame:
    """Exact lower median of each column (relative error 0), cast back to the input type."""
    medians = fit_medians(df, cols)
    return long_form(
        df.sparkSession.range(1),
        [
            {"column_name": F.lit(c), "median": F.lit(medians[c]).cast(out_type or df.schema[c].dataType.simpleString())}
            for c in cols
        ],
    )


def median_approx(df: DataFrame, cols: Sequence[str], rel_error: float = 0.01, out_type: str | None = None) -> DataFrame:
    """Median within ``rel_error`` rank error from a bounded-size quantile sketch per column."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    wide = df.agg(*[approx_quantile(c, 0.5, accuracy).alias(f"m{i}") for i, c in enumerate(cols)])
    return long_form(
        wide,
        [
            {"column_name": F.lit(c), "median": F.col(f"m{i}").cast(out_type or df.schema[c].dataType.simpleString())}
            for i, c in enumerate(cols)
        ],
    )


def mode_with_nulls(df: DataFrame, cols: Sequence[str], value_type: str = "bigint") -> DataFrame:
    """Most frequent value per column, NULL counting as a value; ties to the smallest, NULL losing ties."""
    counts = _value_counts_by_column(df, cols, value_type)
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").isNull().alias("is_null"), F.col("value").alias("value"), F.col("n").alias("n")))
    return counts.groupBy("column_name").agg(best.alias("b")).select(
        "column_name",
        F.col("b.value").alias("mode"),
        F.col("b.is_null").alias("mode_is_null"),
        F.col("b.n").alias("n"),
    )


def mode_non_null(df: DataFrame, cols: Sequence[str], value_type: str = "bigint") -> DataFrame:
    """Most frequent non-null value per column and its count; NULL and 0 when the column is empty."""
    counts = _value_counts_by_column(df, cols, value_type)
    best = F.min(F.struct(F.col("value").isNull().alias("is_null"), (-F.col("n")).alias("neg_n"), F.col("value").alias("value"), F.col("n").alias("n")))
    return counts.groupBy("column_name").agg(best.alias("b")).select(
        "column_name",
        F.col("b.value").alias("mode"),
        F.when(~F.col("b.is_null"), F.col("b.n")).otherwise(F.lit(0)).cast("bigint").alias("n"),
    )


def dispersion(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample standard deviation and variance per column (NULL when fewer than two values)."""
    wide = df.agg(*[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)], *[F.var_samp(c).alias(f"v{i}") for i, c in enumerate(cols)])
    return long_form(wide, [{"column_name": F.lit(c), "stddev": F.col(f"s{i}"), "variance": F.col(f"v{i}")} for i, c in enumerate(cols)])


def missing_counts(df: DataFrame, markers: Sequence[str] = ("", r"\N")) -> DataFrame:
    """Per column, values that are NULL, one of the text ``markers``, or NaN (floating columns)."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        cond = c.isNull()
        if isinstance(f.dataType, StringType):
            cond = cond | c.isin(list(markers))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            cond = cond | F.isnan(c)
        aggs.append(F.count_if(cond).alias(f"c{i}"))
    wide = df.agg(*aggs)
    return long_form(wide, [{"column_name": F.lit(f.name), "n_missing": F.col(f"c{i}")} for i, f in enumerate(df.schema.fields)])


def _prepare_nulls(df: DataFrame, cols: Sequence[str], nulls: str) -> DataFrame:
    if nulls == "zero":
        return df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    if nulls == "listwise":
        return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop(how="any")
    if nulls == "pairwise":
        return df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    raise ValueError(f"nulls must be pairwise, listwise or zero, not {nulls!r}")


def corr_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]], nulls: str = "pairwise") -> DataFrame:
    """Pearson r (and rows used) for named column pairs, all in one aggregate.

    ``nulls``: ``pairwise`` uses rows where both are present, ``listwise``
    drops rows with a NULL in any listed column first, ``zero`` reads NULL as 0.
    r is NULL with fewer than two rows or a constant column.
    """
    cols = list(dict.fromkeys([c for p in pairs for c in p]))
    src = _prepare_nulls(df, cols, nulls)
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs.append(F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"n{i}"))
        aggs.append(pearson(a, b).alias(f"r{i}"))
    wide = src.agg(*aggs)
    return long_form(
        wide,
        [{"col_a": F.lit(a), "col_b": F.lit(b), "n_rows": F.col(f"n{i}"), "r": F.col(f"r{i}")} for i, (a, b) in enumerate(pairs)],
    )


def corr_matrix(df: DataFrame, cols: Sequence[str], nulls: str = "pairwise") -> DataFrame:
    """All-pairs Pearson matrix as (col_a, col_b, r) over the upper triangle, in column order.

    With ``pairwise`` NULL handling every pair has its own rows, so each pair
    is its own guarded aggregate.  With ``listwise`` or ``zero`` all pairs share
    the same rows and the matrix comes from Spark ML's correlation: one pass
    for the means and one BLAS pass accumulating the centered Gramian (k² sums
    per task, combined in a tree).  Only the k×k matrix reaches the driver.
    """
    cols = list(cols)
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    if nulls == "pairwise":
        return corr_pairs(df, pairs, nulls).select("col_a", "col_b", "r")
    src = _prepare_nulls(df, cols, nulls)
    spark = df.sparkSession
    schema = "col_a string, col_b string, r double"
    vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(src).select("_v")
    if vectors.limit(2).count() < 2:
        return spark.createDataFrame([(a, b, None) for a, b in pairs], schema)
    matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    position = {c: i for i, c in enumerate(cols)}

    def value(a: str, b: str) -> float | None:
        r = float(matrix[position[a], position[b]])
        return None if math.isnan(r) else max(-1.0, min(1.0, r))

    return spark.createDataFrame([(a, b, value(a, b)) for a, b in pairs], schema)


def column_summary(df: DataFrame, cols: Sequence[str], n_rows: str | None = None) -> DataFrame:
    """Max, min, mean, sample variance and non-zero count per column, one scan.

    The column ``n_rows``, if named, says how many rows each row counts for.
    The means then take a scan of their own, and variances are taken about them.
    """
    values = [F.col(c).cast("double") for c in cols]
    if n_rows:
        weights = [F.when(x.isNotNull(), F.col(n_rows)) for x in values]
        counts = [F.sum(w) for w in weights]
        means = df.agg(*[F.sum(w * x) / n for w, x, n in zip(weights, values, counts, strict=True)]).first()
        stats = [
            (F.first(F.lit(m).cast("double")), F.when(n > 1, F.sum(w * (x - F.lit(m)) * (x - F.lit(m))) / (n - 1)), F.coalesce(F.sum(F.when(x != 0, w)), F.lit(0)))
            for w, x, n, m in zip(weights, values, counts, means, strict=True)
        ]
    else:
        stats = [(F.avg(x), F.var_samp(x), F.count_if(x != 0)) for x in values]
    aggs = []
    for i, (x, (mean, variance, nonzero)) in enumerate(zip(values, stats, strict=True)):
        aggs += [F.max(x).alias(f"mx{i}"), F.min(x).alias(f"mn{i}"), mean.alias(f"av{i}"), variance.alias(f"vr{i}"), nonzero.alias(f"nz{i}")]
    wide = df.agg(*aggs)
    return long_form(
        wide,
        [
            {"column_name": F.lit(c), "max": F.col(f"mx{i}"), "min": F.col(f"mn{i}"), "mean": F.col(f"av{i}"), "variance": F.col(f"vr{i}"), "n_nonzero": F.col(f"nz{i}")}
            for i, c in enumerate(cols)
        ],
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Reads ``df`` twice: once for the quartiles, once for the rest.
    """
    quarters, missing = fit_quartiles(df, cols), [None] * 3
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"av{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"mn{i}"),
            F.max(x).alias(f"mx{i}"),
        ]
    wide = df.agg(*aggs)
    return long_form(
        wide,
        [
            {
                "column_name": F.lit(c),
                "count": F.col(f"n{i}"),
                "mean": F.col(f"av{i}"),
                "std": F.col(f"sd{i}"),
                "min": F.col(f"mn{i}"),
                "q25": F.lit(quarters.get(c, missing)[0]).cast("double"),
                "q50": F.lit(quarters.get(c, missing)[1]).cast("double"),
                "q75": F.lit(quarters.get(c, missing)[2]).cast("double"),
                "max": F.col(f"mx{i}"),
            }
            for i, c in enumerate(cols)
        ],
    )


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value (ties to the smallest) and its count."""
    counts = _value_counts_by_column(df, cols, "string")
    present = F.col("value").isNotNull() & (F.col("n") > 0)
    best = F.min(F.struct(F.col("value").isNull().alias("is_null"), (-F.col("n")).alias("neg_n"), F.col("value").alias("value"), F.col("n").alias("n")))
    return counts.groupBy("column_name").agg(
        F.sum(F.when(present, F.col("n")).otherwise(0)).cast("bigint").alias("count"),
        F.count_if(present).alias("n_distinct"),
        best.alias("b"),
    ).select(
        "column_name",
        "count",
        "n_distinct",
        F.when(~F.col("b.is_null"), F.col("b.value")).alias("top"),
        F.when(~F.col("b.is_null"), F.col("b.n")).otherwise(F.lit(0)).cast("bigint").alias("freq"),
    )


def column_info(df: DataFrame) -> DataFrame:
    """1-based position, name, type and non-null count of every column, one scan."""
    fields = df.schema.fields
    wide = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    return long_form(
        wide,
        [
            {"position": F.lit(i + 1), "column_name": F.lit(f.name), "data_type": F.lit(f.dataType.simpleString()), "n_non_null": F.col(f"c{i}")}
            for i, f in enumerate(fields)
        ],
    )


def histogram(df: DataFrame, col: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Equal-width bin counts over ``[lo, hi]``; ``hi`` falls in the last bin; every bin listed.

    Values outside the range and NULLs are ignored.  The counts hold at most
    ``bins`` rows, so joining them onto the generated bin list is bounded.
    """
    width = (hi - lo) / bins
    x = F.col(col)
    integral = float(lo).is_integer() and float(width).is_integer() and df.schema[col].dataType.simpleString() in ("int", "bigint", "smallint", "tinyint")
    if integral:
        raw_bin = F.expr(f"(`{col}` - {int(lo)}) div {int(width)}")
    else:
        raw_bin = F.floor((x.cast("double") - F.lit(float(lo))) / F.lit(width))
    b = F.when(x == hi, F.lit(bins - 1)).otherwise(raw_bin).cast("int")
    counts = df.where(x.isNotNull() & (x >= lo) & (x <= hi)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def profile_table(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    target: str | None = None,
    key: str | None = None,
    approx_rel_error: float = 0.001,
) -> DataFrame:
    """One long report (section, column_name, statistic, value, text) of a table.

    Numeric columns: mean and count, exact and approximate medians, modes with
    and without NULL, sample deviation and variance, and (with ``target``)
    Pearson r with the target reading NULL as 0.  Text columns: count,
    distinct count, top value and its count.  With ``key``: rows beside
    distinct keys.  Each section is one aggregate; pass a stored table when
    the input is expensive to recompute.
    """
    num = list(numeric)

    def rows(part: DataFrame, section: str, stats: dict[str, Column]) -> DataFrame:
        out = None
        for name, expr in stats.items():
            piece = part.select(
                F.lit(section).alias("section"),
                "column_name",
                F.lit(name).alias("statistic"),
                expr.cast("double").alias("value"),
                F.lit(None).cast("string").alias("text"),
            )
            out = piece if out is None else out.unionByName(piece)
        return out

    parts = [
        rows(column_means(df, num), "center", {"mean": F.col("mean"), "n_values": F.col("n_values")}),
        rows(median_exact(df, num), "center", {"median": F.col("median")}),
        rows(median_approx(df, num, approx_rel_error), "center", {"median_approx": F.col("median")}),
        rows(mode_with_nulls(df, num), "mode", {"mode_with_nulls": F.col("mode"), "mode_with_nulls_count": F.col("n")}),
        rows(mode_non_null(df, num), "mode", {"mode": F.col("mode"), "mode_count": F.col("n")}),
        rows(dispersion(df, num), "spread", {"stddev": F.col("stddev"), "variance": F.col("variance")}),
    ]
    if target is not None:
        others = [c for c in num if c != target]
        corr = corr_pairs(df, [(c, target) for c in others], nulls="zero").select(F.col("col_a").alias("column_name"), "r")
        parts.append(rows(corr, "correlation", {"r_with_target": F.col("r")}))
    if categorical:
        cats = describe_categorical(df, list(categorical))
        parts.append(rows(cats, "text", {"count": F.col("count"), "n_distinct": F.col("n_distinct"), "top_count": F.col("freq")}))
        parts.append(
            cats.select(
                F.lit("text").alias("section"),
                "column_name",
                F.lit("top").alias("statistic"),
                F.lit(None).cast("double").alias("value"),
                F.col("top").alias("text"),
            )
        )
    if key is not None:
        audit = key_cardinality(df, [key]).withColumn("column_name", F.lit(key))
        parts.append(rows(audit, "keys", {"n_rows": F.col("n_rows"), "n_distinct": F.col("n_distinct_keys")}))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

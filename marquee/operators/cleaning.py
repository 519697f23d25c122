"""Type conversion, missing markers, de-duplication by key and date parts.

Every function takes and returns a DataFrame and builds only declarative
expressions, so Catalyst can push filters and column pruning down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from marquee.functions.numbers import DECIMAL_TEXT, lenient_int, lenient_integer


def sentinel_to_null(df: DataFrame, sentinel: str = r"\N", columns: Sequence[str] | None = None) -> DataFrame:
    """Turn the exact text ``sentinel`` into NULL in every (or the listed) string column."""
    targets = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) != sentinel, F.col(c)) for c in targets})


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns without ever failing: bad text gives NULL, fractions truncate for ints.

    ``types`` maps a column to ``int``, ``bigint``, ``double`` or ``string``.
    """
    exprs = {}
    for name, target in types.items():
        c = F.col(name)
        src = df.schema[name].dataType
        if isinstance(src, StringType):
            if target == "int":
                exprs[name] = lenient_int(c)
            elif target == "bigint":
                exprs[name] = lenient_integer(c, "bigint")
            elif target == "double":
                t = F.trim(c)
                exprs[name] = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
            else:
                exprs[name] = c.cast(target)
        elif target in ("int", "bigint") and isinstance(src, (DoubleType, FloatType)):
            exprs[name] = F.when(~F.isnan(c), c.try_cast(target))
        else:
            exprs[name] = c.try_cast(target)
    return df.withColumns(exprs)


def numeric_coercion_report(df: DataFrame, missing_marker: str | None = r"\N") -> DataFrame:
    """Per string column: present values, values that are not decimal numbers, and the decision.

    One aggregate pass computes all columns; the result has one row per column:
    ``column_name, n_present, n_unconvertible, is_numeric``.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = []
    for i, n in enumerate(names):
        c = F.col(n)
        present = c.isNotNull() if missing_marker is None else (c.isNotNull() & (c != missing_marker))
        aggs.append(F.count_if(present).alias(f"p{i}"))
        aggs.append(F.count_if(present & ~F.trim(c).rlike(DECIMAL_TEXT)).alias(f"u{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), F.col(f"p{i}").alias("n_present"), F.col(f"u{i}").alias("n_unconvertible"))
            for i, n in enumerate(names)
        ]
    )
    return (
        wide.select(F.inline(rows))
        .withColumn("is_numeric", F.col("n_unconvertible") == 0)
    )


def coerce_numeric(df: DataFrame, missing_marker: str | None = r"\N") -> DataFrame:
    """Make each string column double when every present value is a number; leave the others.

    Needs one small aggregate (one row) to decide, then a single projection.
    """
    decisions = numeric_coercion_report(df, missing_marker).collect()
    numeric = {r["column_name"] for r in decisions if r["is_numeric"]}
    return df.withColumns({n: F.when(F.trim(F.col(n)).rlike(DECIMAL_TEXT), F.trim(F.col(n)).try_cast("double")) for n in numeric})


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | tuple[str, str]] = ()) -> DataFrame:
    """One row per key: the first row under ``order``, then all remaining columns ascending.

    ``order`` lists column names or ``(name, 'asc'|'desc')`` pairs; NULLs sort
    last in every key, and ``desc`` is supported for numeric columns.  The
    survivor is found with ``min`` over a struct, an aggregate that combines
    partially on the map side, so a key holding a large share of the rows is
    reduced in every task before the shuffle instead of being sorted in one.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    fields: list[Column] = []
    for i, spec in enumerate(order):
        name, direction = spec if isinstance(spec, tuple) else (spec, "asc")
        c = F.col(name)
        fields.append(c.isNull().alias(f"_on{i}"))
        fields.append((-c if direction == "desc" else c).alias(f"_ov{i}"))
    for j, name in enumerate(others):
        fields.append(F.col(name).isNull().alias(f"_pn{j}"))
        fields.append(F.col(name).alias(f"_pv{j}"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    position = {name: j for j, name in enumerate(others)}
    return best.select(
        *[F.col(c) if c in keys else F.col(f"_best._pv{position[c]}").alias(c) for c in df.columns]
    )


def split_date_parts(df: DataFrame, col: str, year: str = "releaseYear", month: str = "releaseMonth") -> DataFrame:
    """Year and month from a hyphenated date text; an absent or non-numeric part is NULL.

    The source column is dropped.  ``'2011-01-27'`` gives 2011 and 1,
    ``'1995'`` gives 1995 and NULL.
    """
    parts = F.split(F.col(col), "-", -1)

    def part(i: int) -> Column:
        p = F.get(parts, i)
        return F.when(p.rlike(r"^[0-9]+$"), p.try_cast("int"))

    return df.withColumns({year: part(0), month: part(1)}).drop(col)

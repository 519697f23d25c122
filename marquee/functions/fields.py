"""Splitting text lines into fields, as column expressions.

Three layouts occur in the raw exports:

* fixed-width records, cut at known character positions;
* plain comma lists, split on every comma with trailing empty fields dropped
  (the classic ``String.split`` behaviour of line-oriented jobs);
* CSV with double quotes, where commas inside quotes do not split and a doubled
  quote inside a quoted field stands for one quote.

All of them are built from ``substring``, ``split`` and ``regexp_extract_all``
so they run vectorised in the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- fixed width


def fixed_slice(c, start: int, end: int) -> Column:
    """Characters ``[start, end)`` (zero-based) of the text; shorter text gives less."""
    return F.substring(_col(c), start + 1, end - start)


def fixed_field(c, start: int, end: int, pattern: str) -> Column:
    """Characters ``[start, end)`` when the text reaches ``end`` and they match ``pattern``."""
    col = _col(c)
    piece = fixed_slice(col, start, end)
    return F.when((F.length(col) >= end) & piece.rlike(pattern), piece)


def parse_fixed_width(lines, layout: dict, col: str = "line"):
    """Lines to typed columns from a layout ``{name: (start, end, pattern, type)}``.

    Positions are zero-based ``[start, end)``; a field shorter than ``end`` or
    not matching its pattern is NULL, never an error.
    """
    line = F.col(col)
    return lines.select(
        line.alias(col),
        *[fixed_field(line, start, end, pattern).cast(kind).alias(name) for name, (start, end, pattern, kind) in layout.items()],
    )


# ---------------------------------------------------------------- plain split


def plain_fields(c) -> Column:
    """Split on every comma, ignoring quotes, then drop trailing empty fields.

    ``'a,b,,'`` gives two fields, ``',,,'`` none, and an empty line one empty
    field -- the field counts that line audits are defined by.
    """
    col = _col(c)
    trimmed = F.regexp_replace(col, r",+\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ",", -1))
    )


def parse_delimited(lines, positions: dict, col: str = "line"):
    """Lines to ``n_fields`` and positional columns ``{name: index}`` with plain comma splitting."""
    fields = plain_fields(F.col(col))
    return lines.select(
        F.col(col).alias(col),
        F.size(fields).alias("n_fields"),
        *[F.get(fields, i).alias(name) for name, i in positions.items()],
    )


# ---------------------------------------------------------------- quoted CSV

# A field and the comma before it (a comma is put in front of the line): commas
# between double quotes do not split, wherever the quotes stand in the field.  A
# quote that is never closed is an ordinary character.
_QUOTED_FIELD = r',((?:[^,"]++|"[^"]*+"|")*+)'
_WHOLE_QUOTED = r'^"[^"]*(?:""[^"]*)*"\z'


def quoted_fields(c) -> Column:
    """Split on commas outside double quotes; unquote quoted fields.

    A field in quotes loses them and each doubled quote inside
    becomes one quote.  Field count equals ``size`` of the result; an empty
    line yields one empty field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(_QUOTED_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(_WHOLE_QUOTED),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def field_at(fields: Column, index: int) -> Column:
    """Zero-based field, NULL when absent (never an index error)."""
    return F.get(fields, index)


def nonempty_field_at(fields: Column, index: int) -> Column:
    """Zero-based field, NULL when absent or empty."""
    f = F.get(fields, index)
    return F.when(f != "", f)


def parse_quoted(lines, names, col: str = "line"):
    """Lines to ``n_fields`` and the named leading fields (empty as NULL), honouring double quotes."""
    fields = quoted_fields(F.col(col))
    return lines.select(
        F.col(col).alias(col),
        F.size(fields).alias("n_fields"),
        *[nonempty_field_at(fields, i).alias(name) for i, name in enumerate(names)],
    )

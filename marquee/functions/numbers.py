"""Lenient number parsing that never fails a job, whatever the ANSI setting.

Raw exports carry numbers as text with stray spaces, fractions where integers
are expected, units (``90 min``) and words.  These expressions turn such text
into typed values or NULL, using ``try_cast`` and regular expressions so that
the whole job stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Only ASCII digits, as used for chart ranks, grosses and years.
DIGITS_ONLY = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Text to int: trim spaces, parse a decimal number, truncate toward zero.

    ``'6.9'`` gives 6, ``'-6.9'`` gives -6, ``' 12 '`` gives 12; ``'90 min'``
    and values outside the int range give NULL.
    """
    return lenient_integer(c, "int")


def lenient_integer(c, target: str) -> Column:
    """Text to ``int`` or ``bigint`` as ``lenient_int`` does.

    The fraction is cut off the text, so no number of decimals can round up.
    Only text with an exponent goes through a double, whose cast truncates.
    """
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)
    plain = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast(target))
    return F.when(t.rlike(DECIMAL_TEXT), F.when(t.rlike("[eE]"), t.try_cast("double").try_cast(target)).otherwise(plain))


def lenient_double(c) -> Column:
    """Text holding a decimal number, with spaces around it or not, to double; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def digits_to_long(c) -> Column:
    """Text made only of ASCII digits to bigint; anything else (or overflow) is NULL."""
    col = _col(c)
    return F.when(col.rlike(DIGITS_ONLY), col.try_cast("bigint"))


def digits_to_int(c) -> Column:
    """Text made only of ASCII digits to int; anything else (or overflow) is NULL."""
    col = _col(c)
    return F.when(col.rlike(DIGITS_ONLY), col.try_cast("int"))


def truncate_to_int(c) -> Column:
    """Double to int, truncating toward zero; NaN, infinities and overflow give NULL."""
    col = _col(c)
    return F.when(~F.isnan(col), col.try_cast("int"))


def round_half_up(c, scale: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal form (1.005 -> 1.01)."""
    return F.round(_col(c), scale)

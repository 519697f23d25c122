"""Aggregate expressions for statistics that must not fail on degenerate input.

Spark's ``corr`` divides by zero on a constant column, which raises under ANSI
mode.  The guarded forms here return NULL instead, and all of them are plain
declarative aggregates, so many can share one scan and partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x, y) -> Column:
    """Pearson r over rows where both are non-null; NULL when n < 2 or either is constant."""
    xc, yc = _col(x), _col(y)
    sxy = F.regr_sxy(yc, xc)
    denom = F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc))
    r = F.try_divide(sxy, F.when(denom > 0, denom))
    # Clamp rounding excess into [-1, 1]; greatest/least skip NULLs, so guard NULL first.
    return F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def approx_quantile(c, fraction: float, accuracy: int = 10000) -> Column:
    """Quantile within a rank error of ``n / accuracy`` from a bounded-size sketch."""
    return F.percentile_approx(_col(c), fraction, accuracy)

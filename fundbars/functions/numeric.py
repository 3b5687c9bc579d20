"""Exact decimal arithmetic and guarded statistics.

Prices are ``decimal(12,4)`` and stay decimal: means are a decimal sum divided
by a count, percentages multiply before dividing, and every result is rounded
once, half away from zero (``round``, never ``bround``).  Statistics that are
inherently floating point (standard deviation, correlation) are cast to nine
decimals before the final four-place rounding, so float noise cannot move a
value across a rounding boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PCT = "decimal(18,4)"


def pct_of(numerator: Column, denominator: Column, scale: int = 4) -> Column:
    """``100 * numerator / denominator`` rounded once, half away from zero; NULL on a zero divisor.

    With a ``decimal(13,4)`` numerator and a ``decimal(12,4)`` divisor the
    quotient is computed at 17 decimals without precision loss, so the single
    final rounding is exact.
    """
    scaled = numerator.cast("decimal(13,4)") * F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(scaled, F.nullif(denominator, F.lit(0))), scale).cast(PCT)


def exact_mean(col: Column | str, scale: int = 4, sum_type: str = "decimal(24,4)") -> Column:
    """Mean of the non-NULL values as a decimal quotient, rounded once.

    Spark's ``avg`` on decimals rounds intermediate results and on integers
    returns a double.  Here the decimal sum (cast to ``sum_type``) is divided
    by the count as ``decimal(12,0)``; the quotient keeps at least ten more
    decimals than the result, so the final half-away-from-zero rounding is
    the exact one for groups below 10^9 rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    return mean_of_sums(F.sum(c), F.count(c), scale, sum_type)


def mean_of_sums(total: Column, count: Column, scale: int = 4, sum_type: str = "decimal(24,4)") -> Column:
    """The mean of :func:`exact_mean` from a decimal sum and a count."""
    return F.round(F.try_divide(total.cast(sum_type), count.cast("decimal(12,0)")), scale)


def exact_long_mean(col: Column | str, scale: int = 0) -> Column:
    """Mean of an integer column (decimal sum / count), rounded once."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_mean(c.cast("decimal(20,0)"), scale, sum_type="decimal(28,0)")


def round_stat(stat: Column, scale: int = 4) -> Column:
    """Round a double statistic via ``decimal(28,9)`` to ``scale`` places."""
    return F.round(stat.cast("decimal(28,9)"), scale).cast(PCT)


def sample_stddev(col: Column | str) -> Column:
    """Sample standard deviation (NULL under two values) as an unrounded double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.stddev_samp(c.cast("double"))


def stddev_of_sums(count: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from a count and the decimal sums of values and of their squares.

    Such sums merge exactly, so only the root is rounded.  Sums too large for
    exact products (above 10^14 and 10^16) are taken as doubles.
    """
    n, t = count.try_cast("decimal(12,0)"), total.try_cast("decimal(18,4)")
    exact = (squares.try_cast("decimal(24,8)") * n - t * t).cast("double")
    rough = squares.cast("double") * count - total.cast("double") * total.cast("double")
    spread = F.greatest(F.coalesce(exact, rough), F.lit(0.0))
    return F.when(count > 1, F.sqrt(spread / count.cast("double") / (count - 1)))


def guarded_pearson(x: Column, y: Column) -> Column:
    """Pearson's r over rows where both values are non-NULL.

    NULL unless each side takes at least two distinct values among those
    complete pairs.  The guard compares the exact decimal inputs, so a
    constant series never yields a spurious r from float noise, and the
    built-in ``corr`` (which raises on zero variance under ANSI) is avoided.
    """
    both = x.isNotNull() & y.isNotNull()
    xp = F.when(both, x)
    yp = F.when(both, y)
    varies = (F.min(xp) < F.max(xp)) & (F.min(yp) < F.max(yp))
    xd = xp.cast("double")
    yd = yp.cast("double")
    r = F.try_divide(F.regr_sxy(yd, xd), F.sqrt(F.regr_sxx(yd, xd) * F.regr_syy(yd, xd)))
    return F.when(varies, r)


# Lower bounds and labels of correlation bands (Polish, as the dashboards show them:
# very high, high, moderate, low; negative below them all).
CORRELATION_BANDS = ((0.9, "Bardzo wysoka"), (0.7, "Wysoka"), (0.5, "Umiarkowana"), (0.0, "Niska"), (None, "Ujemna"))


def correlation_label(r: Column, bands: Sequence[tuple[float | None, str]] = CORRELATION_BANDS) -> Column:
    """Label of the highest band whose lower bound is below an unrounded correlation.

    The band without a bound takes all that is left, NULL included.
    """
    bounded = sorted(((low, name) for low, name in bands if low is not None), reverse=True)
    rest = next((name for low, name in bands if low is None), None)
    label = F.when(F.lit(False), F.lit(rest))
    for low, name in bounded:
        label = label.when(r > low, F.lit(name))
    return label.otherwise(F.lit(rest))

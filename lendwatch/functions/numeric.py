"""Ratios, decimal typing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num), _col(den))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Cast to ``DECIMAL(precision, scale)``, rounding half away from zero.

    A double is first taken at its shortest decimal form, so 1.4175 becomes
    1.418. A value too large for the type raises an error under ANSI mode."""
    return _col(c).cast(f"decimal({precision},{scale})")


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero; exact when the input is a decimal."""
    return F.round(_col(c), digits)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(_col(c), digits)


def exact_mean(c: Column | str, digits: int) -> Column:
    """Mean of a decimal column rounded once, half away from zero.

    The sum stays an exact decimal and the division keeps far more digits
    than the result, so no value is rounded twice."""
    c = _col(c)
    total = F.sum(c)
    n = F.count(c).cast("decimal(20,0)")
    return F.round(F.try_divide(total, n), digits)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the correlation of two columns that are NULL in the same
    rows; NULL if either never varies, where ``corr`` fails under ANSI mode."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))

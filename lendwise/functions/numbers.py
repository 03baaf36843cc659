"""Numeric expressions: exact rounding, safe ratios and relative change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def round_ratio(num: Column, den: Column, places: int, scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` are exact values (integers or decimals with at most
    ``scale`` fraction digits). Both are lifted to integers and the quotient is
    rounded with integer arithmetic, so a tie such as 1.005 rounds up even
    though its nearest double lies below it. NULL or zero ``den`` gives NULL.
    """
    factor = F.lit(10 ** scale).cast(_INT)
    n = (num * factor).cast(_INT)
    d = (den * factor).cast(_INT)
    sign = F.signum(n) * F.signum(d)
    an, ad = F.abs(n), F.abs(d)
    doubled = an * F.lit(2 * 10 ** places).cast(_INT) + ad
    step = ad * F.lit(2).cast(_INT)
    quotient = (doubled - F.pmod(doubled, step)) / step
    rounded = (quotient / F.lit(10 ** places).cast(_INT)).cast("double") * sign
    return F.when(d != 0, rounded)


def round_half_away(c: Column, places: int) -> Column:
    """Half-away-from-zero rounding of a double (on its shortest decimal form)."""
    return F.round(c.cast("double"), places)


def safe_ratio(a: Column, b: Column) -> Column:
    """``a / b`` as a double; NULL when ``b`` is NULL or 0."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def relative_change(first: Column, last: Column, eps: float = 1e-8) -> Column:
    """``(last - first) / first``; NULL when ``first`` is within ``eps`` of 0."""
    return F.when(F.abs(first) > F.lit(eps), (last - first) / first)


def share(flag: Column) -> Column:
    """Mean of a boolean condition over all rows; NULL conditions count as 0."""
    return F.avg(F.when(flag, 1.0).otherwise(0.0))



def mean(name: str) -> Column:
    """Mean of a column as a double, NULLs skipped.

    Decimal inputs are averaged as doubles: Spark's decimal average rounds to
    a fixed scale, which would lose digits of the mean.
    """
    return F.avg(F.col(name).cast("double"))

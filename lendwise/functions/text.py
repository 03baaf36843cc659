"""Text expressions for free-text source columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_code(c: Column) -> Column:
    """Canonical spelling of a code: surrounding blanks removed, upper-cased."""
    return F.upper(strip_space(c))


def whole_months(c: Column, max_months: int = 120) -> Column:
    """Read text as a whole number of months (ASCII digits only, at most ``max_months``)."""
    text = strip_space(c)
    digits = F.regexp_like(text, F.lit(r"^[0-9]+$"))
    # Leading zeros dropped and length bounded first, so the cast cannot overflow.
    significant = F.regexp_replace(text, r"^0+(?=[0-9])", "")
    short = F.length(significant) <= 9
    value = F.when(digits & short, significant.cast("long"))
    return F.when(value <= max_months, value.cast("int"))

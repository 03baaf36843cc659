"""Date expressions: the source's zero-date sentinel and warehouse date keys.

The source database allowed a "zero date" that it exports as 0001-01-01. It
means an invalid date and differs from NULL: a NULL decision date keeps a loan
in the warehouse, a zero date drops it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_DATE_TEXT = "0001-01-01"


def zero_date() -> Column:
    """The sentinel as a date literal (built from text: Python's date(1, 1, 1) is rejected)."""
    return F.lit(ZERO_DATE_TEXT).cast("date")


def is_valid_date(c: Column) -> Column:
    """Not NULL and after the sentinel; NULL input gives NULL, which filters out."""
    return c > zero_date()


def is_zero_date(c: Column) -> Column:
    """The exported zero date (or anything earlier)."""
    return c <= zero_date()


def is_valid_or_null(c: Column) -> Column:
    """Accepts NULL; rejects only the zero date."""
    return c.isNull() | (c > zero_date())


def date_key(c: Column) -> Column:
    """``YYYYMMDD`` as an int; NULL stays NULL."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")

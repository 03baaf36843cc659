"""Status classes, grade classes, income brackets, DTI bands and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan grades counted as high risk.
HIGH_RISK_GRADES = ("D", "E", "F", "G")
# Statuses of loans that perform well.
GOOD_STATUSES = ("Fully Paid", "Current")
# Statuses of loans behind on payments.
DELINQUENT_STATUSES = ("Late (16-30 days)", "Late (31-120 days)", "Default", "In Grace Period")
# Statuses of loans written off.
DEFAULT_STATUSES = ("Charged Off", "Default")
# Delinquent or written off.
RISKY_STATUSES = ("Late (16-30 days)", "Late (31-120 days)", "Default", "In Grace Period", "Charged Off")

# Defaults given to a missing code in the wide loan frame.
UNKNOWN_STATUS = "Unspecified"
UNKNOWN_GRADE = "NA"
UNKNOWN_PURPOSE = "other"
UNKNOWN_EMP_LENGTH = "Sin dato"
UNKNOWN_HOME = "UNSPECIFIED"
UNKNOWN_STATE = "NA"
NO_INCOME = "Sin dato"


def in_class(c: Column, members) -> Column:
    """Membership that is False, never NULL, for a NULL value."""
    return F.coalesce(c.isin(list(members)), F.lit(False))


# Income brackets: lower bound (inclusive, US dollars) and label.
INCOME_BRACKETS = [
    (0, "<40k"),
    (40000, "40-60k"),
    (60000, "60-80k"),
    (80000, "80-120k"),
    (120000, "120-150k"),
    (150000, ">150k"),
]


def income_bracket(annual_inc: Column) -> Column:
    """Bracket label of an annual income; 'Sin dato' when it is missing."""
    expr = F.when(annual_inc.isNull(), F.lit(NO_INCOME))
    bounds = INCOME_BRACKETS[1:]
    for (_, label), (upper, _) in zip(INCOME_BRACKETS, bounds):
        expr = expr.when(annual_inc < upper, F.lit(label))
    return expr.otherwise(F.lit(INCOME_BRACKETS[-1][1]))


# Debt-to-income band edges: [0,5), [5,10), ... [40,45), then [45,100).
DTI_EDGES = list(range(0, 46, 5)) + [100]


def dti_band_low(dti: Column) -> Column:
    """Lower edge of the DTI band holding ``dti``; NULL below 0, from 100 up, or NULL."""
    expr = None
    for low, high in zip(DTI_EDGES, DTI_EDGES[1:]):
        cond = (dti >= low) & (dti < high)
        expr = F.when(cond, F.lit(low)) if expr is None else expr.when(cond, F.lit(low))
    return expr


def dti_band_label(low: Column) -> Column:
    """'lo-hi' label of a band, from its lower edge."""
    high = F.when(low == DTI_EDGES[-2], F.lit(DTI_EDGES[-1])).otherwise(low + 5)
    return F.concat(low.cast("string"), F.lit("-"), high.cast("string"))

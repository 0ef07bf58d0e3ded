"""Derived applicant columns: ages, affordability ratios and business bands.

Bands are first-match ``CASE`` expressions whose edges are closed on different
sides (``< 100000``, ``between 3 and 6``, ``> 6``), so they are written with
``when`` rather than ``Bucketizer``, whose buckets are all ``[lo, hi)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfold.functions.columns import as_column

DAYS_PER_YEAR = 365

# Income segment labels and edges: below 100000, below 200000, the rest.
LOW_INCOME, MEDIUM_INCOME, HIGH_INCOME = "Low Income", "Medium Income", "High Income"
INCOME_EDGES = (100000, 200000)

# Credit-to-income burden: above 6 high, 3 to 6 inclusive medium, else low.
CREDIT_BURDEN_LABELS = ("High Credit Burden", "Medium Credit Burden", "Low Credit Burden")
CREDIT_BURDEN_EDGES = (3, 6)

# Annuity-to-income (repayment) burden: above 0.3 high, 0.15 to 0.3 inclusive medium, else low.
REPAYMENT_BURDEN_LABELS = ("High Repayment Burden", "Medium Repayment Burden", "Low Repayment Burden")
REPAYMENT_BURDEN_EDGES = (0.15, 0.3)

# Loan size: below 300000 low, 300000 to 800000 inclusive medium, else high.
CREDIT_AMOUNT_LABELS = ("Low Credit", "Medium Credit", "High Credit")
CREDIT_AMOUNT_EDGES = (300000, 800000)

# Age groups on fractional age; 45 < age < 46 falls through to "Above 60".
AGE_GROUP_LABELS = ("Below 30", "30-45", "46-60", "Above 60")

UNKNOWN = "Unknown"


def years_from_days(days) -> Column:
    """``-days / 365`` truncated toward zero; positive day offsets give negative years."""
    return (-as_column(days) / F.lit(DAYS_PER_YEAR)).cast("int")


def fractional_age(days) -> Column:
    """``-days / 365`` as a double."""
    return -as_column(days) / F.lit(DAYS_PER_YEAR)


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator``; null when the denominator is 0 or null."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def income_segment(income) -> Column:
    """Low below 100000, medium below 200000, otherwise high."""
    c = as_column(income)
    low, high = INCOME_EDGES
    return (
        F.when(c < low, F.lit(LOW_INCOME))
        .when((c >= low) & (c < high), F.lit(MEDIUM_INCOME))
        .otherwise(F.lit(HIGH_INCOME))
    )


def burden_band(value, edges, labels, null_label: str | None = None) -> Column:
    """Three-way band: ``> hi`` high, ``[lo, hi]`` medium, otherwise low.

    With ``null_label`` a null value gets that label; without it null falls
    through to the low band, as a plain SQL ``CASE`` would.
    """
    c = as_column(value)
    lo, hi = edges
    high, medium, low = labels
    cases = [(c > hi, high), (c.between(lo, hi), medium)]
    if null_label is not None:
        cases.insert(0, (c.isNull(), null_label))
    band = None
    for condition, label in cases:
        band = F.when(condition, F.lit(label)) if band is None else band.when(condition, F.lit(label))
    return band.otherwise(F.lit(low))


def credit_burden_band(credit_income_ratio, null_label: str | None = UNKNOWN) -> Column:
    return burden_band(credit_income_ratio, CREDIT_BURDEN_EDGES, CREDIT_BURDEN_LABELS, null_label)


def repayment_burden_band(annuity_income_ratio, null_label: str | None = UNKNOWN) -> Column:
    return burden_band(annuity_income_ratio, REPAYMENT_BURDEN_EDGES, REPAYMENT_BURDEN_LABELS, null_label)


def credit_amount_band(credit) -> Column:
    """Low below 300000, medium 300000 to 800000 inclusive, otherwise (null too) high."""
    c = as_column(credit)
    lo, hi = CREDIT_AMOUNT_EDGES
    low, medium, high = CREDIT_AMOUNT_LABELS
    return F.when(c < lo, F.lit(low)).when(c.between(lo, hi), F.lit(medium)).otherwise(F.lit(high))


def age_group(days_birth) -> Column:
    """Age group on fractional age, keeping the gap: 45 < age < 46 is "Above 60"."""
    a = fractional_age(days_birth)
    below_30, from_30, from_46, above_60 = AGE_GROUP_LABELS
    return (
        F.when(a < 30, F.lit(below_30))
        .when(a.between(30, 45), F.lit(from_30))
        .when(a.between(46, 60), F.lit(from_46))
        .otherwise(F.lit(above_60))
    )


def age_group_contiguous(days_birth) -> Column:
    """Gap-free variant of :func:`age_group`: [30, 46) is "30-45", [46, 60] is "46-60"."""
    a = fractional_age(days_birth)
    below_30, from_30, from_46, above_60 = AGE_GROUP_LABELS
    return (
        F.when(a < 30, F.lit(below_30))
        .when(a < 46, F.lit(from_30))
        .when(a <= 60, F.lit(from_46))
        .otherwise(F.lit(above_60))
    )

"""Default-rate expressions.

``round(100 x mean, 2)`` with halves away from zero is evaluated from integer
counts: the number of hundredths of a percent is
``floor((20000 * defaults + n) / (2 * n))``, computed with exact long
arithmetic, so a rate sitting exactly on a half is never lost to binary
floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfold.functions.columns import as_column


def percent_2dp(successes, trials) -> Column:
    """``round(100 * successes / trials, 2)``, halves away from zero; null when ``trials`` is 0.

    Both arguments are non-negative integer columns.
    """
    s = as_column(successes).cast("long")
    n = as_column(trials).cast("long")
    numerator = s * F.lit(20000) + n
    denominator = n * F.lit(2)
    hundredths = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(n > 0, hundredths / F.lit(100.0))


def rate_aggregates(label: str = "TARGET") -> list[Column]:
    """``total_customers`` (rows) and ``default_rate_percent`` for one group."""
    return [
        F.count(F.lit(1)).alias("total_customers"),
        percent_2dp(F.sum(label), F.count(label)).alias("default_rate_percent"),
    ]


# Sums for exact rounded means are taken in decimal: a double converts to the
# decimal of its shortest printed form (0.123 -> 0.123), and decimal sums are exact.
EXACT_SUM_TYPE = "decimal(38,12)"


def exact_sum(c) -> Column:
    """Sum of a non-negative double column, exactly, as a decimal."""
    return F.sum(as_column(c).cast(EXACT_SUM_TYPE))


def rounded_mean(sum_name: str, count_name: str, digits: int = 2, factor: int = 1) -> Column:
    """``round(factor x sum / count, digits)``, halves away from zero, for a non-negative exact sum.

    ``sum_name`` and ``count_name`` name columns of an aggregated frame (the sum
    from :func:`exact_sum`); integral division keeps every digit exact.  Null
    when the count is 0.
    """
    scale = 2 * factor * 10 ** digits
    s, n = f"`{sum_name}`", f"`{count_name}`"
    units = F.expr(f"({s} * {scale} + {n}) div ({n} * 2)")
    return F.when(F.col(count_name) > 0, units / F.lit(float(10 ** digits)))

"""Upper tails of Student's t and chi-square distributions, evaluated on the JVM.

Spark SQL has no distribution functions, but Spark ships Apache Commons Math.
``try_reflect`` calls its regularized incomplete beta and gamma functions on an
aggregate row, so p-values are computed inside the plan with no Python UDF.
``try_reflect`` yields null for a null argument; the string result is cast back
to double (Java prints the shortest string that round-trips).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfold.functions.columns import as_column

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b)."""
    return F.try_reflect(
        F.lit(_BETA), F.lit("regularizedBeta"),
        as_column(x).cast("double"), as_column(a).cast("double"), as_column(b).cast("double"),
    ).cast("double")


def regularized_gamma_q(a, x) -> Column:
    """Q(a, x) = 1 - P(a, x), the upper regularized incomplete gamma function."""
    return F.try_reflect(
        F.lit(_GAMMA), F.lit("regularizedGammaQ"),
        as_column(a).cast("double"), as_column(x).cast("double"),
    ).cast("double")


def student_t_two_sided_p(t, df) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom: I_{df/(df+t^2)}(df/2, 1/2)."""
    t = as_column(t)
    df = as_column(df)
    x = df / (df + t * t)
    return regularized_beta(x, df / 2.0, F.lit(0.5))


def chi_square_upper_p(statistic, dof) -> Column:
    """P(X >= statistic) for chi-square with ``dof`` degrees of freedom; 1 when dof is 0."""
    stat = as_column(statistic)
    dof = as_column(dof)
    return F.when(dof == 0, F.lit(1.0)).otherwise(regularized_gamma_q(dof / 2.0, stat / 2.0))

"""Significance tests of default against applicant attributes.

* Welch's unequal-variance t-test (Welch 1947): one aggregate of conditional
  counts, means and sample variances; several measures share that scan.
* Pearson's chi-square test of independence (Pearson 1900) over a complete
  category x label grid, zero cells included, with Yates' continuity
  correction when there is one degree of freedom.

P-values come from the regularized incomplete beta and gamma functions
evaluated on the JVM (:mod:`riskfold.functions.distributions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.columns import quote
from riskfold.functions.distributions import chi_square_upper_p, student_t_two_sided_p

ALPHA = 0.05
SIGNIFICANT = "Statistically significant"
NOT_SIGNIFICANT = "Not statistically significant"


def _welch_moments(measure: str, label: str, prefix: str) -> list[Column]:
    x = F.col(quote(measure))
    out = []
    for k in (0, 1):
        xk = F.when(F.col(label) == k, x)
        out += [
            F.count(xk).alias(f"{prefix}n{k}"),
            F.avg(xk).alias(f"{prefix}mean{k}"),
            F.var_samp(xk).alias(f"{prefix}var{k}"),
        ]
    return out


def _welch_columns(prefix: str = "") -> dict[str, Column]:
    n0, n1 = F.col(f"{prefix}n0"), F.col(f"{prefix}n1")
    m0, m1 = F.col(f"{prefix}mean0"), F.col(f"{prefix}mean1")
    v0, v1 = F.col(f"{prefix}var0"), F.col(f"{prefix}var1")
    a, b = v0 / n0, v1 / n1
    valid = (n0 >= 2) & (n1 >= 2) & ((v0 > 0) | (v1 > 0))
    t = F.when(valid, (m0 - m1) / F.sqrt(a + b))
    dof = F.when(valid, (a + b) * (a + b) / (a * a / (n0 - 1) + b * b / (n1 - 1)))
    return {
        "n0": n0, "n1": n1, "mean0": m0, "mean1": m1,
        "t_statistic": t, "df": dof, "p_value": student_t_two_sided_p(t, dof),
    }


def welch_ttest(df: DataFrame, measure: str, label: str = "TARGET") -> DataFrame:
    """One row ``(n0, n1, mean0, mean1, t_statistic, df, p_value)``; sample 0 minus sample 1.

    Null measures are skipped.  t, df and p are null when a sample has fewer
    than two values or both variances are 0.
    """
    moments = df.agg(*_welch_moments(measure, label, ""))
    cols = _welch_columns("")
    return moments.select(*[c.alias(name) for name, c in cols.items()])


def welch_ttests(df: DataFrame, measures: dict[str, str], label: str = "TARGET") -> DataFrame:
    """Several Welch tests from one scan: one row per ``name`` with statistic and p-value."""
    aggs = []
    for i, measure in enumerate(measures.values()):
        aggs += _welch_moments(measure, label, f"m{i}_")
    moments = df.agg(*aggs)
    rows = []
    for i, name in enumerate(measures):
        cols = _welch_columns(f"m{i}_")
        rows.append(F.struct(
            F.lit(name).alias("Test"), cols["t_statistic"].alias("statistic"), cols["p_value"].alias("p_value")
        ))
    return moments.select(F.inline(F.array(*rows)))


def label_values(df: DataFrame, label: str = "TARGET") -> list:
    """Distinct non-null label values, sorted (a bounded action: labels are few)."""
    return sorted(r[0] for r in df.select(label).where(F.col(label).isNotNull()).distinct().collect())


def contingency_table(df: DataFrame, category_columns, label: str = "TARGET", labels: list | None = None) -> DataFrame:
    """``(category_column, category, TARGET, observed)`` with every category x label cell, zeros included.

    One scan: rows are fanned out to one pair per category column, counted with
    a pivot on the label, and the pivoted row is turned back into cells so that
    missing cells become explicit zeros.
    """
    labels = label_values(df, label) if labels is None else labels
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("category_column"), F.col(quote(c)).cast("string").alias("category"))
        for c in category_columns
    ]))
    long = df.select(F.col(label), pairs).where(F.col("category").isNotNull() & F.col(label).isNotNull())
    wide = long.groupBy("category_column", "category").pivot(label, labels).count()
    cells = F.inline(F.array(*[
        F.struct(F.lit(v).cast("int").alias(label), F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias("observed"))
        for v in labels
    ]))
    return wide.select("category_column", "category", cells)


def expected_frequencies(table: DataFrame, label: str = "TARGET") -> DataFrame:
    """Adds ``expected = row total x column total / grand total`` to every contingency cell.

    The label margins hold one row per (category column, label), a size bounded
    by the label count, so they are broadcast; the category margin is an
    aggregate joined on its key.
    """
    rows = table.groupBy("category_column", "category").agg(F.sum("observed").alias("__row"))
    cols = table.groupBy("category_column", label).agg(F.sum("observed").alias("__col"))
    grand = cols.groupBy("category_column").agg(F.sum("__col").alias("__all"))
    margins = F.broadcast(cols.join(grand, "category_column"))
    out = table.join(rows, ["category_column", "category"]).join(margins, ["category_column", label])
    expected = F.col("__row").cast("double") * F.col("__col") / F.col("__all")
    return out.select("category_column", "category", label, "observed", expected.alias("expected"))


def chi_square(expected: DataFrame, label: str = "TARGET") -> DataFrame:
    """``(category_column, chi2, dof, p_value)`` from the full expected-frequency grid.

    ``dof = (levels - 1)(labels - 1)``; at dof 1 each ``|o - e|`` is reduced by
    0.5 (floored at 0); dof 0 gives chi2 0 and p 1.
    """
    o, e = F.col("observed"), F.col("expected")
    diff = F.abs(o - e)
    stats = expected.groupBy("category_column").agg(
        F.count_distinct("category").alias("__levels"),
        F.count_distinct(label).alias("__labels"),
        F.sum(diff * diff / e).alias("__plain"),
        F.sum(F.pow(F.greatest(diff - 0.5, F.lit(0.0)), 2) / e).alias("__yates"),
    )
    dof = ((F.col("__levels") - 1) * (F.col("__labels") - 1)).cast("int")
    chi2 = F.when(dof == 0, F.lit(0.0)).when(dof == 1, F.col("__yates")).otherwise(F.col("__plain"))
    return stats.select(
        "category_column", chi2.alias("chi2"), dof.alias("dof"), chi_square_upper_p(chi2, dof).alias("p_value")
    )


def verdict(p_value: Column, alpha: float = ALPHA) -> Column:
    """"Statistically significant" when p < alpha; an undefined (null) p is never significant."""
    return F.when(p_value < alpha, F.lit(SIGNIFICANT)).otherwise(F.lit(NOT_SIGNIFICANT))


def hypothesis_summary(mart: DataFrame, alpha: float = ALPHA, label: str = "TARGET") -> DataFrame:
    """The four tests: income and credit (Welch), education and occupation (chi-square)."""
    t_tests = welch_ttests(mart, {
        "Income vs Default": "AMT_INCOME_TOTAL",
        "Credit Amount vs Default": "AMT_CREDIT",
    }, label).withColumn("Method", F.lit("T-test"))
    names = {"NAME_EDUCATION_TYPE": "Education vs Default", "OCCUPATION_TYPE": "Occupation vs Default"}
    table = contingency_table(mart, list(names), label)
    chi = chi_square(expected_frequencies(table, label), label)
    test_name = F.when(F.col("category_column") == "NAME_EDUCATION_TYPE", names["NAME_EDUCATION_TYPE"]) \
        .otherwise(names["OCCUPATION_TYPE"])
    chi_rows = chi.select(
        test_name.alias("Test"), F.col("chi2").alias("statistic"), "p_value", F.lit("Chi-square").alias("Method")
    )
    both = t_tests.unionByName(chi_rows)
    return both.select("Test", "Method", verdict(F.col("p_value"), alpha).alias("Result"), "statistic", "p_value")

"""Default-rate reports and other small aggregates over applications.

Every report is a hash aggregate on a low-cardinality key: Spark combines
partial counts on the map side, so the shuffle carries a few rows per task no
matter how large the table is or how skewed its segments are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions import bands
from riskfold.functions.columns import as_column
from riskfold.functions.rates import exact_sum, percent_2dp, rate_aggregates, rounded_mean
from riskfold.operators.features import FILTER_DIMENSIONS


def rate_report(df: DataFrame, key, name: str | None = None, label: str = "TARGET") -> DataFrame:
    """``(key, total_customers, default_rate_percent)``, highest rate first, ties by key, null last."""
    key_col = as_column(key)
    if name is not None:
        key_col = key_col.alias(name)
    out = df.groupBy(key_col).agg(*rate_aggregates(label))
    key_name = out.columns[0]
    return out.orderBy(F.desc("default_rate_percent"), F.asc_nulls_last(key_name))


def ranked_top(report: DataFrame, k: int, order: list[Column], rank_name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of ``report`` in ``order`` with a 1-based rank column in front."""
    top = report.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_name, *[c for c in report.columns])


def top_rate_groups(df: DataFrame, key: str, k: int = 15, label: str = "TARGET") -> DataFrame:
    """The ``k`` groups with the highest rounded default rate, ranked; null key is a group."""
    report = df.groupBy(key).agg(*rate_aggregates(label))
    return ranked_top(report, k, [F.desc("default_rate_percent"), F.asc_nulls_last(key)])


def target_distribution(df: DataFrame, label: str = "TARGET") -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("total_customers"))


def average_by_target(df: DataFrame, measure: str = "AMT_INCOME_TOTAL", label: str = "TARGET",
                      name: str = "avg_income") -> DataFrame:
    return df.groupBy(label).agg(F.avg(measure).alias(name))


def fraction_rate(df: DataFrame, key: str, label: str = "TARGET") -> DataFrame:
    """Unrounded default rate as a fraction per key, highest first, ties by key."""
    return (
        df.groupBy(key).agg(F.avg(label).alias("default_rate"))
        .orderBy(F.desc("default_rate"), F.asc_nulls_last(key))
    )


# The SQL report set over raw rows: (report name, segment expression, needs positive income).
def _raw_report_segments() -> list[tuple[str, Column, bool]]:
    credit_ratio = bands.ratio("AMT_CREDIT", "AMT_INCOME_TOTAL")
    annuity_ratio = bands.ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL")
    return [
        ("occupation", F.col("OCCUPATION_TYPE"), False),
        ("income_type", F.col("NAME_INCOME_TYPE"), False),
        ("gender", F.col("CODE_GENDER"), False),
        ("credit_amount", bands.credit_amount_band("AMT_CREDIT"), False),
        ("credit_burden", bands.credit_burden_band(credit_ratio, None), True),
        ("repayment_burden", bands.repayment_burden_band(annuity_ratio, None), True),
        ("age_group", bands.age_group("DAYS_BIRTH"), False),
    ]


def raw_report_suite(raw: DataFrame, top_occupations: int = 15, label: str = "TARGET") -> DataFrame:
    """All seven raw reports from one scan and one shuffle.

    Each row is fanned out into one ``(report, segment)`` pair per report inside
    the scan stage, then a single partial/final aggregate computes every report.
    The two burden reports only see rows with positive income.
    """
    positive_income = F.col("AMT_INCOME_TOTAL") > 0
    pairs = []
    for name, segment, needs_income in _raw_report_segments():
        pair = F.struct(F.lit(name).alias("report"), segment.cast("string").alias("segment"))
        pairs.append(F.when(positive_income, pair) if needs_income else pair)
    exploded = raw.select(F.col(label), F.inline(F.array_compact(F.array(*pairs))))
    report = exploded.groupBy("report", "segment").agg(*rate_aggregates(label))
    order = Window.partitionBy("report").orderBy(F.desc("default_rate_percent"), F.asc_nulls_last("segment"))
    ranked = report.withColumn("__rank", F.row_number().over(order))
    keep = (F.col("report") != F.lit("occupation")) | (F.col("__rank") <= top_occupations)
    return ranked.where(keep).drop("__rank")


def positive_income(df: DataFrame, income: str = "AMT_INCOME_TOTAL") -> DataFrame:
    """Rows with income above 0 (null income is dropped too)."""
    return df.where(F.col(income) > 0)


def segment_filter(mart: DataFrame, choices: dict | None = None, dimensions=FILTER_DIMENSIONS) -> DataFrame:
    """Dashboard filter: each dimension's value must be in its chosen list.

    A dimension missing from ``choices`` allows every non-null value; an empty
    list selects nothing.  Values compare exactly.
    """
    choices = choices or {}
    condition = F.lit(True)
    for d in dimensions:
        if d in choices:
            values = [v for v in choices[d] if v is not None]
            condition = condition & (F.col(d).isin(values) if values else F.lit(False))
        else:
            condition = condition & F.col(d).isNotNull()
    return mart.where(condition)


def filter_options(mart: DataFrame, dimensions=FILTER_DIMENSIONS) -> DataFrame:
    """Distinct non-null ``(dimension, value)`` pairs of the filter columns, sorted."""
    pairs = F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions
    ]))
    return (
        mart.select(pairs).where(F.col("value").isNotNull())
        .distinct().orderBy("dimension", "value")
    )


def segment_cross_rates(mart: DataFrame, label: str = "TARGET") -> DataFrame:
    """Default rate for each (income segment, credit band) pair, each margin and the total (a cube)."""
    gid = F.grouping_id("INCOME_SEGMENT", "CREDIT_RISK_BAND")
    out = mart.cube("INCOME_SEGMENT", "CREDIT_RISK_BAND").agg(
        gid.alias("__gid"), *rate_aggregates(label)
    )
    level = (
        F.when(F.col("__gid") == 0, "pair").when(F.col("__gid") == 1, "income")
        .when(F.col("__gid") == 2, "credit").otherwise("all")
    )
    return out.select(
        level.alias("level"), "INCOME_SEGMENT", "CREDIT_RISK_BAND", "total_customers", "default_rate_percent"
    )


def portfolio_kpis(df: DataFrame, label: str = "TARGET", credit: str = "AMT_CREDIT") -> DataFrame:
    """Customers, defaults, default rate % and mean credit (both to 2 places, halves up) in one row."""
    totals = df.agg(
        F.count(F.lit(1)).alias("Total_Customers"),
        F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("Default_Customers"),
        percent_2dp(F.sum(label), F.count(label)).alias("Default_Rate_Percent"),
        exact_sum(credit).alias("__credit"),
        F.count(credit).alias("__credit_n"),
    )
    return totals.select(
        "Total_Customers", "Default_Customers", "Default_Rate_Percent",
        rounded_mean("__credit", "__credit_n", 2).alias("Average_Credit"),
    )


def status_distribution(df: DataFrame, label: str = "TARGET") -> DataFrame:
    status = F.when(F.col(label) == 1, "Default").otherwise("Non-Default")
    return df.groupBy(status.alias("Customer_Status")).agg(F.count(F.lit(1)).alias("Count"))


def preview_rows(df: DataFrame, n: int = 5, columns=None, order=("SK_ID_CURR", "RECEIVED_AT")) -> DataFrame:
    """The ``n`` rows first by ``order`` and then by the columns shown; a top-k, not a full sort.

    Only these columns are read.
    """
    cols = list(columns) if columns else df.columns
    wanted = [*order, *(c for c in cols if c not in order)]
    return df.select(*wanted).orderBy(*[F.asc_nulls_last(c) for c in wanted]).limit(n).select(*cols)

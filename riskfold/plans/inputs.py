"""Shared inputs of the jobs: the raw tables and the dashboard mart, read from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators.features import MART_INPUTS, build_mart
from riskfold.operators.quality import CleaningPlan, apply_cleaning, plan_cleaning
from riskfold.sources import tables

# Cleaning plans of the mart's input columns, per table version.  A plan is a
# pure function of the table's files, so each version is profiled once per
# application instead of once per report.
_MART_PLANS: dict[tuple, CleaningPlan] = {}


def table_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Bytes, files and modification time of a table: changes when the data does.

    Two calls to the file system, however many files the table has.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime()


def raw_applications(spark: SparkSession, folder: str) -> DataFrame:
    return tables.loan_applications(spark, folder)


def _plan(spark: SparkSession, folder: str, columns: tuple[str, ...] | None) -> CleaningPlan:
    path = tables.table_path(folder, "loan_applications")
    key = (spark.sparkContext.applicationId, path, table_fingerprint(spark, path), columns)
    if key not in _MART_PLANS:
        raw = tables.loan_applications(spark, folder)
        wanted = None if columns is None else [c for c in columns if c in raw.columns]
        _MART_PLANS[key] = plan_cleaning(raw, columns=wanted)
    return _MART_PLANS[key]


def mart_input_plan(spark: SparkSession, folder: str) -> CleaningPlan:
    """The cleaning plan of the mart's input columns for the current version of the table."""
    return _plan(spark, folder, tuple(MART_INPUTS))


def cleaning_plan(spark: SparkSession, folder: str) -> CleaningPlan:
    """The cleaning plan of every column for the current version of the table."""
    return _plan(spark, folder, None)


def clean_applications(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Cleaned applications: sparse columns dropped, numeric and string nulls filled.

    With ``columns``, only these are read, to profile as well as to clean them.
    """
    raw = tables.loan_applications(spark, folder)
    if not columns:
        return apply_cleaning(raw, cleaning_plan(spark, folder))
    return apply_cleaning(raw.select(*columns), _plan(spark, folder, columns))


def risk_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard mart over every application row in ``folder``."""
    return build_mart(tables.loan_applications(spark, folder), mart_input_plan(spark, folder))


# Reference SQL (DuckDB) for the mart over a ``loan_applications`` view, used
# by the tests to check the Spark jobs.  Filling: null and NaN numbers become
# 0, null strings "Unknown"; ratios are null when income is 0.
RISK_MART_SQL = """
SELECT
  SK_ID_CURR, TARGET, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY,
  CAST(trunc(-DAYS_BIRTH / 365) AS INTEGER) AS AGE_YEARS,
  CAST(trunc(-DAYS_EMPLOYED / 365) AS INTEGER) AS EMPLOYMENT_YEARS,
  CREDIT_INCOME_RATIO, ANNUITY_INCOME_RATIO,
  CASE WHEN AMT_INCOME_TOTAL < 100000 THEN 'Low Income'
       WHEN AMT_INCOME_TOTAL < 200000 THEN 'Medium Income' ELSE 'High Income' END AS INCOME_SEGMENT,
  CASE WHEN CREDIT_INCOME_RATIO IS NULL THEN 'Unknown'
       WHEN CREDIT_INCOME_RATIO > 6 THEN 'High Credit Burden'
       WHEN CREDIT_INCOME_RATIO BETWEEN 3 AND 6 THEN 'Medium Credit Burden'
       ELSE 'Low Credit Burden' END AS CREDIT_RISK_BAND,
  CASE WHEN ANNUITY_INCOME_RATIO IS NULL THEN 'Unknown'
       WHEN ANNUITY_INCOME_RATIO > 0.3 THEN 'High Repayment Burden'
       WHEN ANNUITY_INCOME_RATIO BETWEEN 0.15 AND 0.3 THEN 'Medium Repayment Burden'
       ELSE 'Low Repayment Burden' END AS ANNUITY_RISK_BAND,
  NAME_EDUCATION_TYPE, OCCUPATION_TYPE, CODE_GENDER
FROM (
  SELECT *,
    CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_CREDIT / AMT_INCOME_TOTAL END AS CREDIT_INCOME_RATIO,
    CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_ANNUITY / AMT_INCOME_TOTAL END AS ANNUITY_INCOME_RATIO
  FROM (
    SELECT
      SK_ID_CURR,
      coalesce(TARGET, 0) AS TARGET,
      coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 0) AS AMT_INCOME_TOTAL,
      coalesce(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END, 0) AS AMT_CREDIT,
      coalesce(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END, 0) AS AMT_ANNUITY,
      coalesce(DAYS_BIRTH, 0) AS DAYS_BIRTH,
      coalesce(DAYS_EMPLOYED, 0) AS DAYS_EMPLOYED,
      coalesce(NAME_EDUCATION_TYPE, 'Unknown') AS NAME_EDUCATION_TYPE,
      coalesce(OCCUPATION_TYPE, 'Unknown') AS OCCUPATION_TYPE,
      coalesce(CODE_GENDER, 'Unknown') AS CODE_GENDER
    FROM loan_applications
  ) filled
) ratios
"""


def rate_sql(source: str, key: str, where: str = "", order: bool = True) -> str:
    """Reference SQL of a rate report: rows and round(100 x mean TARGET, 2) from integer counts."""
    filter_clause = f"WHERE {where}" if where else ""
    order_clause = "ORDER BY default_rate_percent DESC, 1 ASC NULLS LAST" if order else ""
    return f"""
SELECT {key}, CAST(count(*) AS BIGINT) AS total_customers,
       CAST((20000 * sum(TARGET) + count(TARGET)) // (2 * count(TARGET)) AS DOUBLE) / 100 AS default_rate_percent
FROM {source} {filter_clause}
GROUP BY 1 {order_clause}
"""

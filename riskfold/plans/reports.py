"""Report jobs over the applications table: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions import bands
from riskfold.operators import reports
from riskfold.plans.inputs import RISK_MART_SQL, clean_applications, raw_applications, rate_sql, risk_mart


def default_rate_by_income_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and default rate per income segment of the mart."""
    return reports.rate_report(risk_mart(spark, folder), "INCOME_SEGMENT")


def default_rate_by_credit_band(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and default rate per credit-to-income burden band of the mart."""
    return reports.rate_report(risk_mart(spark, folder), "CREDIT_RISK_BAND")


def default_rate_by_annuity_band(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and default rate per repayment burden band of the mart."""
    return reports.rate_report(risk_mart(spark, folder), "ANNUITY_RISK_BAND")


def default_rate_by_income_type(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and default rate per source of income over raw rows."""
    return reports.rate_report(raw_applications(spark, folder), "NAME_INCOME_TYPE")


def default_rate_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and default rate per gender code over raw rows."""
    return reports.rate_report(raw_applications(spark, folder), "CODE_GENDER")


def default_rate_by_credit_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and default rate per loan-size band over raw rows."""
    raw = raw_applications(spark, folder)
    return reports.rate_report(raw, bands.credit_amount_band("AMT_CREDIT"), "credit_amount_band")


def raw_credit_burden_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Credit-burden report over raw rows with positive income; a null ratio is "Low"."""
    raw = raw_applications(spark, folder).where(F.col("AMT_INCOME_TOTAL") > 0)
    band = bands.credit_burden_band(bands.ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"), None)
    return reports.rate_report(raw, band, "credit_income_band")


def raw_repayment_burden_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Repayment-burden report over raw rows with positive income; null annuity is "Low"."""
    raw = raw_applications(spark, folder).where(F.col("AMT_INCOME_TOTAL") > 0)
    band = bands.repayment_burden_band(bands.ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"), None)
    return reports.rate_report(raw, band, "repayment_burden_band")


def default_rate_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and default rate per age group over raw rows (45 < age < 46 is "Above 60")."""
    raw = raw_applications(spark, folder)
    return reports.rate_report(raw, bands.age_group("DAYS_BIRTH"), "age_group")


def top_occupations(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen occupations with the highest rounded default rate; null is a group."""
    return reports.top_rate_groups(raw_applications(spark, folder), "OCCUPATION_TYPE", k=15)


def raw_sql_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The seven raw reports in one scan: ``(report, segment, total_customers, default_rate_percent)``."""
    return reports.raw_report_suite(raw_applications(spark, folder))


def target_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per default label over raw rows."""
    return reports.target_distribution(raw_applications(spark, folder))


def avg_income_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Mean income per label in the cleaned table (filled zeros count)."""
    return reports.average_by_target(clean_applications(spark, folder, "TARGET", "AMT_INCOME_TOTAL"))


def default_rate_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded default fraction per education level of the cleaned table."""
    return reports.fraction_rate(clean_applications(spark, folder, "TARGET", "NAME_EDUCATION_TYPE"), "NAME_EDUCATION_TYPE")


def default_rate_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded default fraction per occupation of the cleaned table, "Unknown" included."""
    return reports.fraction_rate(clean_applications(spark, folder, "TARGET", "OCCUPATION_TYPE"), "OCCUPATION_TYPE")


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null values of the four dashboard filter columns."""
    return reports.filter_options(risk_mart(spark, folder))


def segment_cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per income segment x credit band, with margins and the grand total."""
    return reports.segment_cross_rates(risk_mart(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 5, columns=None) -> DataFrame:
    """The first ``n`` applications by id (then arrival time), chosen columns."""
    cols = columns or ("SK_ID_CURR", "TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT", "DAYS_BIRTH")
    return reports.preview_rows(raw_applications(spark, folder), n, cols)


def high_leverage_sample(spark: SparkSession, folder: str, min_ratio: float = 5.0, n: int = 10) -> DataFrame:
    """Ten applications with credit above five times income, smallest ids first."""
    clean = clean_applications(spark, folder, "SK_ID_CURR", "AMT_CREDIT", "AMT_INCOME_TOTAL", "RECEIVED_AT")
    ratio = bands.ratio("AMT_CREDIT", "AMT_INCOME_TOTAL")
    picked = clean.withColumn("CREDIT_INCOME_RATIO", ratio).where(F.col("CREDIT_INCOME_RATIO") > min_ratio)
    return (
        picked.orderBy(F.asc("SK_ID_CURR"), F.asc_nulls_last("RECEIVED_AT"))
        .limit(n)
        .select("SK_ID_CURR", "AMT_CREDIT", "AMT_INCOME_TOTAL", "CREDIT_INCOME_RATIO", "RECEIVED_AT")
    )


# Reference SQL (DuckDB) over views named after the tables; the tests compare each job with it.
MART_CTE = f"WITH mart AS ({RISK_MART_SQL})"

DEFAULT_RATE_BY_INCOME_SEGMENT_SQL = MART_CTE + rate_sql("mart", "INCOME_SEGMENT")
DEFAULT_RATE_BY_CREDIT_BAND_SQL = MART_CTE + rate_sql("mart", "CREDIT_RISK_BAND")
DEFAULT_RATE_BY_ANNUITY_BAND_SQL = MART_CTE + rate_sql("mart", "ANNUITY_RISK_BAND")
DEFAULT_RATE_BY_INCOME_TYPE_SQL = rate_sql("loan_applications", "NAME_INCOME_TYPE")
DEFAULT_RATE_BY_GENDER_SQL = rate_sql("loan_applications", "CODE_GENDER")

CREDIT_AMOUNT_BAND_SQL = """CASE WHEN AMT_CREDIT < 300000 THEN 'Low Credit'
  WHEN AMT_CREDIT BETWEEN 300000 AND 800000 THEN 'Medium Credit' ELSE 'High Credit' END"""
CREDIT_BURDEN_BAND_SQL = """CASE WHEN AMT_CREDIT / AMT_INCOME_TOTAL > 6 THEN 'High Credit Burden'
  WHEN AMT_CREDIT / AMT_INCOME_TOTAL BETWEEN 3 AND 6 THEN 'Medium Credit Burden' ELSE 'Low Credit Burden' END"""
REPAYMENT_BURDEN_BAND_SQL = """CASE WHEN AMT_ANNUITY / AMT_INCOME_TOTAL > 0.3 THEN 'High Repayment Burden'
  WHEN AMT_ANNUITY / AMT_INCOME_TOTAL BETWEEN 0.15 AND 0.3 THEN 'Medium Repayment Burden'
  ELSE 'Low Repayment Burden' END"""
AGE_GROUP_SQL = """CASE WHEN -DAYS_BIRTH / 365 < 30 THEN 'Below 30'
  WHEN -DAYS_BIRTH / 365 BETWEEN 30 AND 45 THEN '30-45'
  WHEN -DAYS_BIRTH / 365 BETWEEN 46 AND 60 THEN '46-60' ELSE 'Above 60' END"""

DEFAULT_RATE_BY_CREDIT_AMOUNT_SQL = rate_sql("loan_applications", f"{CREDIT_AMOUNT_BAND_SQL} AS credit_amount_band")
RAW_CREDIT_BURDEN_RATE_SQL = rate_sql(
    "loan_applications", f"{CREDIT_BURDEN_BAND_SQL} AS credit_income_band", "AMT_INCOME_TOTAL > 0"
)
RAW_REPAYMENT_BURDEN_RATE_SQL = rate_sql(
    "loan_applications", f"{REPAYMENT_BURDEN_BAND_SQL} AS repayment_burden_band", "AMT_INCOME_TOTAL > 0"
)
DEFAULT_RATE_BY_AGE_GROUP_SQL = rate_sql("loan_applications", f"{AGE_GROUP_SQL} AS age_group")

TOP_OCCUPATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY default_rate_percent DESC, OCCUPATION_TYPE ASC NULLS LAST) AS INTEGER) AS rank_no,
       OCCUPATION_TYPE, total_customers, default_rate_percent
FROM ({rate_sql("loan_applications", "OCCUPATION_TYPE", order=False)}) r
ORDER BY rank_no LIMIT 15
"""

RAW_SQL_REPORT_SUITE_SQL = f"""
WITH reports AS (
  SELECT 'occupation' AS report, * FROM ({rate_sql("loan_applications", "OCCUPATION_TYPE AS segment", order=False)})
  UNION ALL SELECT 'income_type', * FROM ({rate_sql("loan_applications", "NAME_INCOME_TYPE AS segment", order=False)})
  UNION ALL SELECT 'gender', * FROM ({rate_sql("loan_applications", "CODE_GENDER AS segment", order=False)})
  UNION ALL SELECT 'credit_amount', * FROM ({rate_sql("loan_applications", f"{CREDIT_AMOUNT_BAND_SQL} AS segment", order=False)})
  UNION ALL SELECT 'credit_burden', * FROM ({rate_sql("loan_applications", f"{CREDIT_BURDEN_BAND_SQL} AS segment", "AMT_INCOME_TOTAL > 0", order=False)})
  UNION ALL SELECT 'repayment_burden', * FROM ({rate_sql("loan_applications", f"{REPAYMENT_BURDEN_BAND_SQL} AS segment", "AMT_INCOME_TOTAL > 0", order=False)})
  UNION ALL SELECT 'age_group', * FROM ({rate_sql("loan_applications", f"{AGE_GROUP_SQL} AS segment", order=False)})
)
SELECT report, segment, total_customers, default_rate_percent FROM (
  SELECT *, row_number() OVER (PARTITION BY report ORDER BY default_rate_percent DESC, segment ASC NULLS LAST) AS rn
  FROM reports
) WHERE report <> 'occupation' OR rn <= 15
"""

TARGET_DISTRIBUTION_SQL = """
SELECT TARGET, CAST(count(*) AS BIGINT) AS total_customers FROM loan_applications GROUP BY TARGET
"""

AVG_INCOME_BY_TARGET_SQL = """
SELECT TARGET, avg(coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 0)) AS avg_income
FROM loan_applications GROUP BY TARGET
"""

DEFAULT_RATE_BY_EDUCATION_SQL = """
SELECT coalesce(NAME_EDUCATION_TYPE, 'Unknown') AS NAME_EDUCATION_TYPE, avg(TARGET) AS default_rate
FROM loan_applications GROUP BY 1 ORDER BY default_rate DESC, 1
"""

DEFAULT_RATE_BY_OCCUPATION_SQL = """
SELECT coalesce(OCCUPATION_TYPE, 'Unknown') AS OCCUPATION_TYPE, avg(TARGET) AS default_rate
FROM loan_applications GROUP BY 1 ORDER BY default_rate DESC, 1
"""

FILTER_OPTIONS_SQL = MART_CTE + """
SELECT DISTINCT dimension, value FROM (
  SELECT 'INCOME_SEGMENT' AS dimension, INCOME_SEGMENT AS value FROM mart
  UNION ALL SELECT 'CODE_GENDER', CODE_GENDER FROM mart
  UNION ALL SELECT 'CREDIT_RISK_BAND', CREDIT_RISK_BAND FROM mart
  UNION ALL SELECT 'ANNUITY_RISK_BAND', ANNUITY_RISK_BAND FROM mart
) WHERE value IS NOT NULL ORDER BY dimension, value
"""

SEGMENT_CROSS_RATES_SQL = MART_CTE + """
SELECT CASE grouping(INCOME_SEGMENT, CREDIT_RISK_BAND) WHEN 0 THEN 'pair' WHEN 1 THEN 'income'
            WHEN 2 THEN 'credit' ELSE 'all' END AS level,
       INCOME_SEGMENT, CREDIT_RISK_BAND, CAST(count(*) AS BIGINT) AS total_customers,
       CAST((20000 * sum(TARGET) + count(TARGET)) // (2 * count(TARGET)) AS DOUBLE) / 100 AS default_rate_percent
FROM mart GROUP BY CUBE (INCOME_SEGMENT, CREDIT_RISK_BAND)
"""

PREVIEW_ROWS_SQL = """
SELECT SK_ID_CURR, TARGET, AMT_INCOME_TOTAL, AMT_CREDIT, DAYS_BIRTH
FROM loan_applications ORDER BY SK_ID_CURR, RECEIVED_AT NULLS LAST LIMIT 5
"""

HIGH_LEVERAGE_SAMPLE_SQL = """
SELECT SK_ID_CURR, AMT_CREDIT, AMT_INCOME_TOTAL, CREDIT_INCOME_RATIO, RECEIVED_AT FROM (
  SELECT SK_ID_CURR, AMT_CREDIT, AMT_INCOME_TOTAL, RECEIVED_AT,
         CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_CREDIT / AMT_INCOME_TOTAL END AS CREDIT_INCOME_RATIO
  FROM (SELECT SK_ID_CURR, RECEIVED_AT,
          coalesce(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END, 0) AS AMT_CREDIT,
          coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 0) AS AMT_INCOME_TOTAL
        FROM loan_applications)
) WHERE CREDIT_INCOME_RATIO > 5 ORDER BY SK_ID_CURR, RECEIVED_AT NULLS LAST LIMIT 10
"""

"""Saved-selection jobs over the mart and ``filter_selections``: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import selections as sel
from riskfold.plans.inputs import RISK_MART_SQL, risk_mart
from riskfold.sources import tables


def _inputs(spark: SparkSession, folder: str):
    return risk_mart(spark, folder), tables.filter_selections(spark, folder)


def dashboard_selection_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, defaults, default rate and average credit for every saved selection."""
    return sel.selection_kpis(*_inputs(spark, folder))


def selection_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Matching mart rows per selection counted as Non-Default and Default."""
    return sel.selection_status_distribution(*_inputs(spark, folder))


def selection_segment_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded default rate per selection for five segment columns."""
    return sel.selection_segment_rates(*_inputs(spark, folder))


def selection_top_occupations(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen riskiest occupations per selection (unrounded rate)."""
    return sel.selection_top_groups(*_inputs(spark, folder), "OCCUPATION_TYPE", 15)


def selection_filtered_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart rows each saved selection lets through."""
    return sel.selection_rows(*_inputs(spark, folder))


# Reference SQL (DuckDB): selections matched row by row, the plain way; the tests compare the jobs with it.
SELECTION_MATCHES_SQL = f"""
WITH mart AS ({RISK_MART_SQL}),
rules AS (SELECT DISTINCT SELECTION_ID, DIMENSION, VALUE FROM filter_selections
          WHERE DIMENSION IN ('INCOME_SEGMENT', 'CODE_GENDER', 'CREDIT_RISK_BAND', 'ANNUITY_RISK_BAND')),
ids AS (SELECT DISTINCT SELECTION_ID FROM filter_selections),
allowed AS (
  SELECT i.SELECTION_ID, d.DIMENSION, d.VALUE
  FROM ids i JOIN (
    SELECT DISTINCT 'INCOME_SEGMENT' AS DIMENSION, INCOME_SEGMENT AS VALUE FROM mart
    UNION SELECT DISTINCT 'CODE_GENDER', CODE_GENDER FROM mart
    UNION SELECT DISTINCT 'CREDIT_RISK_BAND', CREDIT_RISK_BAND FROM mart
    UNION SELECT DISTINCT 'ANNUITY_RISK_BAND', ANNUITY_RISK_BAND FROM mart
  ) d ON NOT EXISTS (SELECT 1 FROM rules r WHERE r.SELECTION_ID = i.SELECTION_ID AND r.DIMENSION = d.DIMENSION)
  WHERE d.VALUE IS NOT NULL
  UNION SELECT SELECTION_ID, DIMENSION, VALUE FROM rules WHERE VALUE IS NOT NULL
),
matched AS (
  SELECT i.SELECTION_ID, m.*
  FROM ids i JOIN mart m ON
        EXISTS (SELECT 1 FROM allowed a WHERE a.SELECTION_ID = i.SELECTION_ID AND a.DIMENSION = 'INCOME_SEGMENT' AND a.VALUE = m.INCOME_SEGMENT)
    AND EXISTS (SELECT 1 FROM allowed a WHERE a.SELECTION_ID = i.SELECTION_ID AND a.DIMENSION = 'CODE_GENDER' AND a.VALUE = m.CODE_GENDER)
    AND EXISTS (SELECT 1 FROM allowed a WHERE a.SELECTION_ID = i.SELECTION_ID AND a.DIMENSION = 'CREDIT_RISK_BAND' AND a.VALUE = m.CREDIT_RISK_BAND)
    AND EXISTS (SELECT 1 FROM allowed a WHERE a.SELECTION_ID = i.SELECTION_ID AND a.DIMENSION = 'ANNUITY_RISK_BAND' AND a.VALUE = m.ANNUITY_RISK_BAND)
)
"""

SELECTION_FILTERED_MART_SQL = SELECTION_MATCHES_SQL + "SELECT * FROM matched"

DASHBOARD_SELECTION_KPIS_SQL = SELECTION_MATCHES_SQL + """
SELECT i.SELECTION_ID, CAST(count(m.TARGET) AS BIGINT) AS Total_Customers,
  CAST(coalesce(sum(m.TARGET), 0) AS BIGINT) AS Default_Customers,
  CAST((20000 * sum(m.TARGET) + count(m.TARGET)) // nullif(2 * count(m.TARGET), 0) AS DOUBLE) / 100 AS Default_Rate_Percent,
  CAST((2 * sum(CAST(round(m.AMT_CREDIT * 100) AS BIGINT)) + count(m.AMT_CREDIT))
       // nullif(2 * count(m.AMT_CREDIT), 0) AS DOUBLE) / 100 AS Average_Credit
FROM ids i LEFT JOIN matched m USING (SELECTION_ID) GROUP BY i.SELECTION_ID
"""

SELECTION_STATUS_DISTRIBUTION_SQL = SELECTION_MATCHES_SQL + """
SELECT SELECTION_ID, CASE WHEN TARGET = 1 THEN 'Default' ELSE 'Non-Default' END AS Customer_Status,
  CAST(count(*) AS BIGINT) AS Count
FROM matched GROUP BY 1, 2
"""

SELECTION_SEGMENT_RATES_SQL = SELECTION_MATCHES_SQL + """
SELECT SELECTION_ID, group_column, group_value, 100.0 * avg(TARGET) AS Default_Rate_Percent FROM (
  SELECT SELECTION_ID, 'INCOME_SEGMENT' AS group_column, INCOME_SEGMENT AS group_value, TARGET FROM matched
  UNION ALL SELECT SELECTION_ID, 'CREDIT_RISK_BAND', CREDIT_RISK_BAND, TARGET FROM matched
  UNION ALL SELECT SELECTION_ID, 'ANNUITY_RISK_BAND', ANNUITY_RISK_BAND, TARGET FROM matched
  UNION ALL SELECT SELECTION_ID, 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE, TARGET FROM matched
  UNION ALL SELECT SELECTION_ID, 'OCCUPATION_TYPE', OCCUPATION_TYPE, TARGET FROM matched
) GROUP BY 1, 2, 3
"""

SELECTION_TOP_OCCUPATIONS_SQL = SELECTION_MATCHES_SQL + """
SELECT SELECTION_ID, CAST(row_number() OVER (PARTITION BY SELECTION_ID ORDER BY rate DESC, OCCUPATION_TYPE) AS INTEGER)
         AS rank_no, OCCUPATION_TYPE, rate AS Default_Rate_Percent
FROM (SELECT SELECTION_ID, OCCUPATION_TYPE, 100.0 * avg(TARGET) AS rate FROM matched GROUP BY 1, 2)
QUALIFY rank_no <= 15
"""

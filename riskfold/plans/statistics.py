"""Hypothesis-test jobs over the dashboard mart: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import hypothesis
from riskfold.plans.inputs import RISK_MART_SQL, risk_mart

CATEGORY_COLUMNS = ["NAME_EDUCATION_TYPE", "OCCUPATION_TYPE"]


def welch_ttest_income(spark: SparkSession, folder: str) -> DataFrame:
    """Welch t-test of income between non-defaulters and defaulters."""
    return hypothesis.welch_ttest(risk_mart(spark, folder), "AMT_INCOME_TOTAL")


def welch_ttest_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Welch t-test of loan amount between non-defaulters and defaulters."""
    return hypothesis.welch_ttest(risk_mart(spark, folder), "AMT_CREDIT")


def contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Education and occupation by default label, zero cells included."""
    return hypothesis.contingency_table(risk_mart(spark, folder), CATEGORY_COLUMNS)


def expected_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Expected counts under independence for every contingency cell."""
    return hypothesis.expected_frequencies(contingency_table(spark, folder))


def _chi_square(spark: SparkSession, folder: str, column: str) -> DataFrame:
    mart = risk_mart(spark, folder)
    table = hypothesis.contingency_table(mart, [column])
    return hypothesis.chi_square(hypothesis.expected_frequencies(table)).select("chi2", "dof", "p_value")


def chi_square_education(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of independence between education level and default."""
    return _chi_square(spark, folder, "NAME_EDUCATION_TYPE")


def chi_square_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of independence between occupation (exact spellings) and default."""
    return _chi_square(spark, folder, "OCCUPATION_TYPE")


def hypothesis_test_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The four tests with verdicts at alpha 0.05."""
    return hypothesis.hypothesis_summary(risk_mart(spark, folder))


# Reference SQL (DuckDB) for the contingency grid; the tests compare the jobs with it.

CONTINGENCY_TABLE_SQL = f"""
WITH mart AS ({RISK_MART_SQL}),
cells AS (
  SELECT 'NAME_EDUCATION_TYPE' AS category_column, NAME_EDUCATION_TYPE AS category, TARGET FROM mart
  UNION ALL SELECT 'OCCUPATION_TYPE', OCCUPATION_TYPE, TARGET FROM mart
),
grid AS (
  SELECT c.category_column, c.category, l.TARGET
  FROM (SELECT DISTINCT category_column, category FROM cells WHERE category IS NOT NULL) c
  JOIN (SELECT DISTINCT TARGET FROM mart WHERE TARGET IS NOT NULL) l ON TRUE
)
SELECT g.category_column, g.category, CAST(g.TARGET AS INTEGER) AS TARGET, CAST(count(c.TARGET) AS BIGINT) AS observed
FROM grid g LEFT JOIN cells c USING (category_column, category, TARGET)
GROUP BY ALL
"""

EXPECTED_FREQUENCIES_SQL = f"""
SELECT category_column, category, TARGET, observed,
  CAST(sum(observed) OVER (PARTITION BY category_column, category) AS DOUBLE)
    * sum(observed) OVER (PARTITION BY category_column, TARGET)
    / sum(observed) OVER (PARTITION BY category_column) AS expected
FROM ({CONTINGENCY_TABLE_SQL})
"""

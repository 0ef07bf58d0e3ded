"""Profiling and cleaning jobs over the applications table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import features, quality
from riskfold.operators.quality import column_kind as _kind
from riskfold.plans.inputs import RISK_MART_SQL, cleaning_plan, raw_applications
from riskfold.plans.inputs import clean_applications as cleaned
from riskfold.sources.schemas import LOAN_APPLICATIONS as _RAW
from riskfold.sources.tables import table_path

#: What the ages, ratios and bands are computed from.
FIGURE_INPUTS = ("SK_ID_CURR", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED")


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the raw table and of the cleaned table.

    Both rows come from the one profiling aggregate: cleaning never changes the
    row count, and its column count is the raw count less the sparse columns.
    """
    raw = raw_applications(spark, folder)
    plan = cleaning_plan(spark, folder)
    rows = [
        ("raw", plan.row_count, len(raw.columns)),
        ("clean", plan.row_count, len(raw.columns) - len(plan.dropped)),
    ]
    return spark.createDataFrame(rows, "stage string, row_count long, column_count int")


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column that the files of the raw table hold, with its type and cleaning kind (numeric, categorical, other)."""
    return quality.schema_profile(spark.read.parquet(table_path(folder, "loan_applications")))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every raw column, from one aggregate over one scan."""
    return quality.null_counts(raw_applications(spark, folder))


def columns_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Raw columns holding at least one null, with counts."""
    return quality.columns_with_nulls(quality.null_counts(raw_applications(spark, folder)))


def sparse_column_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which raw columns cleaning drops: strictly more than half null."""
    return quality.sparse_column_plan(raw_applications(spark, folder))


def clean_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with sparse columns dropped, numeric nulls/NaN 0 and string nulls "Unknown"."""
    return cleaned(spark, folder)


def residual_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the cleaned table that still hold nulls (bigint, boolean, timestamp)."""
    return quality.residual_null_audit(clean_applications(spark, folder))


def applicant_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ages in years and the two affordability ratios, one row per cleaned row."""
    clean = cleaned(spark, folder, *FIGURE_INPUTS)
    return features.add_applicant_features(clean).select(
        "SK_ID_CURR", "AGE_YEARS", "EMPLOYMENT_YEARS", "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO"
    )


def applicant_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Income segment, burden bands, credit amount band and age group per cleaned row."""
    clean = features.add_applicant_features(cleaned(spark, folder, *FIGURE_INPUTS))
    banded = features.add_report_bands(features.add_risk_bands(clean))
    return banded.select(
        "SK_ID_CURR", "INCOME_SEGMENT", "CREDIT_RISK_BAND", "ANNUITY_RISK_BAND",
        "credit_amount_band", "age_group",
    )


def duplicate_application_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of re-delivered copies and restated applicants in the raw table.

    Rows that agree in applicant and arrival time are copies, so only three
    columns are read.  One chain of aggregates, each with map-side combining:
    distinct rows (with their copy counts), then per applicant, then one total
    row.  No step gathers an applicant's rows into one task, so a very hot id
    does not stall the job.
    """
    distinct_rows = raw_applications(spark, folder).groupBy("SK_ID_CURR", "RECEIVED_AT").agg(
        F.count(F.lit(1)).alias("__copies"), F.max("TARGET").alias("TARGET")
    )
    per_id = distinct_rows.groupBy("SK_ID_CURR").agg(
        F.sum("__copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        (F.min("TARGET") != F.max("TARGET")).alias("target_changed"),
    )
    return per_id.agg(
        F.sum("rows").cast("long").alias("total_rows"),
        F.sum("versions").cast("long").alias("distinct_rows"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("copy_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("versions") >= 2).alias("restated_ids"),
        F.count_if(F.coalesce(F.col("target_changed"), F.lit(False))).alias("target_changed_ids"),
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of income, credit and annuity (rank error at most n / accuracy)."""
    qs = [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]
    cols = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY"]
    wide = raw_applications(spark, folder).agg(
        *[F.percentile_approx(c, qs, accuracy).alias(c) for c in cols]
    )
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(c)[i].alias("value"))
        for c in cols for i, q in enumerate(qs)
    ]
    return wide.select(F.inline(F.array(*cells)))


def approx_distinct_applicants(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct applicants in the applications table and the score log."""
    from riskfold.sources import tables

    apps = raw_applications(spark, folder).agg(
        F.lit("loan_applications").alias("table_name"),
        F.approx_count_distinct("SK_ID_CURR", rsd).alias("approx_distinct"),
    )
    scores = tables.score_log(spark, folder).agg(
        F.lit("score_log").alias("table_name"),
        F.approx_count_distinct("SK_ID_CURR", rsd).alias("approx_distinct"),
    )
    return apps.unionByName(scores)


# Reference SQL (DuckDB) over a ``loan_applications`` view; the tests compare each job with it.

_NULL_COUNTS = ",\n  ".join(
    f'count(*) FILTER (WHERE "{f.name}" IS NULL) AS "{f.name}"' for f in _RAW.fields
)
_UNPIVOT_NAMES = ", ".join(f'"{f.name}"' for f in _RAW.fields)

NULL_PROFILE_SQL = f"""
UNPIVOT (SELECT {_NULL_COUNTS} FROM loan_applications)
ON {_UNPIVOT_NAMES} INTO NAME "Column" VALUE "Missing_Count"
"""

COLUMNS_WITH_NULLS_SQL = f"SELECT * FROM ({NULL_PROFILE_SQL}) WHERE Missing_Count > 0"

SPARSE_COLUMN_PLAN_SQL = f"""
SELECT "Column" AS column_name, CAST(Missing_Count AS BIGINT) AS null_count,
       Missing_Count / (SELECT count(*) FROM loan_applications) AS null_fraction,
       Missing_Count > 0.5 * (SELECT count(*) FROM loan_applications) AS dropped
FROM ({NULL_PROFILE_SQL})
"""


def _filled(name: str, data_type) -> str:
    kind = _kind(data_type)
    if kind == "numeric" and data_type.simpleString() == "double":
        return f'coalesce(CASE WHEN isnan("{name}") THEN NULL ELSE "{name}" END, 0) AS "{name}"'
    if kind == "numeric":
        return f'coalesce("{name}", 0) AS "{name}"'
    if kind == "categorical":
        return f"""coalesce("{name}", 'Unknown') AS "{name}\""""
    return f'"{name}"'


# The sparse columns on these tables, as the cleaning plan decides them.
_DROPPED = ("OWN_CAR_AGE", "EXT_SOURCE_1", "APARTMENTS_AVG", "COMMONAREA_AVG", "UNDERWRITER_COMMENT")
CLEAN_APPLICATIONS_SQL = "SELECT " + ",\n  ".join(
    _filled(f.name, f.dataType) for f in _RAW.fields if f.name not in _DROPPED
) + "\nFROM loan_applications"

RESIDUAL_NULL_AUDIT_SQL = f"""
SELECT * FROM (UNPIVOT (SELECT {", ".join(
    f'count(*) FILTER (WHERE "{f.name}" IS NULL) AS "{f.name}"' for f in _RAW.fields if f.name not in _DROPPED
)} FROM ({CLEAN_APPLICATIONS_SQL}))
ON {", ".join(f'"{f.name}"' for f in _RAW.fields if f.name not in _DROPPED)} INTO NAME "Column" VALUE "Missing_Count")
WHERE Missing_Count > 0
"""

TABLE_SHAPE_SQL = f"""
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count, CAST({len(_RAW.fields)} AS INTEGER) AS column_count
FROM loan_applications
UNION ALL
SELECT 'clean', (SELECT CAST(count(*) AS BIGINT) FROM loan_applications),
       CAST({len(_RAW.fields)} - (SELECT count(*) FROM ({SPARSE_COLUMN_PLAN_SQL}) WHERE dropped) AS INTEGER)
"""

APPLICANT_FEATURES_SQL = f"""
SELECT SK_ID_CURR, AGE_YEARS, EMPLOYMENT_YEARS, CREDIT_INCOME_RATIO, ANNUITY_INCOME_RATIO
FROM ({RISK_MART_SQL})
"""

APPLICANT_BANDS_SQL = """
SELECT SK_ID_CURR,
  CASE WHEN inc < 100000 THEN 'Low Income' WHEN inc < 200000 THEN 'Medium Income' ELSE 'High Income' END AS INCOME_SEGMENT,
  CASE WHEN cr IS NULL THEN 'Unknown' WHEN cr > 6 THEN 'High Credit Burden'
       WHEN cr BETWEEN 3 AND 6 THEN 'Medium Credit Burden' ELSE 'Low Credit Burden' END AS CREDIT_RISK_BAND,
  CASE WHEN ar IS NULL THEN 'Unknown' WHEN ar > 0.3 THEN 'High Repayment Burden'
       WHEN ar BETWEEN 0.15 AND 0.3 THEN 'Medium Repayment Burden' ELSE 'Low Repayment Burden' END AS ANNUITY_RISK_BAND,
  CASE WHEN credit < 300000 THEN 'Low Credit'
       WHEN credit BETWEEN 300000 AND 800000 THEN 'Medium Credit' ELSE 'High Credit' END AS credit_amount_band,
  CASE WHEN -days_birth / 365 < 30 THEN 'Below 30'
       WHEN -days_birth / 365 BETWEEN 30 AND 45 THEN '30-45'
       WHEN -days_birth / 365 BETWEEN 46 AND 60 THEN '46-60' ELSE 'Above 60' END AS age_group
FROM (
  SELECT *, CASE WHEN inc <> 0 THEN credit / inc END AS cr, CASE WHEN inc <> 0 THEN annuity / inc END AS ar
  FROM (
    SELECT SK_ID_CURR, coalesce(DAYS_BIRTH, 0) AS days_birth,
      coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 0) AS inc,
      coalesce(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END, 0) AS credit,
      coalesce(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END, 0) AS annuity
    FROM loan_applications
  )
)
"""

DUPLICATE_APPLICATION_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM loan_applications),
ids AS (SELECT SK_ID_CURR, count(*) AS versions, count(DISTINCT TARGET) AS targets FROM d GROUP BY SK_ID_CURR)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM loan_applications) AS total_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM d) AS distinct_rows,
       (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM d) AS copy_rows,
       CAST(count(*) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE versions >= 2) AS BIGINT) AS restated_ids,
       CAST(count(*) FILTER (WHERE targets > 1) AS BIGINT) AS target_changed_ids
FROM ids
"""

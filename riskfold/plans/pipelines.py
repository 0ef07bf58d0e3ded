"""Batch pipelines that publish outputs: the mart job, CSV export and the current-state upsert."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfold.functions.rates import percent_2dp
from riskfold.operators import features, quality
from riskfold.operators.upsert import LatestRows
from riskfold.plans.inputs import RISK_MART_SQL
from riskfold.session import run_id, work_path
from riskfold.sources import csv_ingest, schemas, snapshots, tables


#: The catalog table that always holds the newest mart.
MART_TABLE = "risk_mart"


@dataclass
class MartRun:
    """What one run of the mart job did."""

    path: str
    profile: dict[str, int]
    dropped: tuple[str, ...]
    residual_nulls: dict[str, int]


def run_mart_job(raw: DataFrame, out_base: str, table: str = MART_TABLE) -> MartRun:
    """Profile every raw column, drop sparse columns, fill, derive, and publish the mart as the catalog table ``table``.

    One aggregate over one scan yields the null count of every column and the
    row count.  The residual-null audit follows from the same numbers: filling
    replaces every null in int, float, double and string columns, and leaves
    the others untouched, so a kept column still holds nulls exactly when it
    is of another type and had nulls.  The mart write then reads only the
    mart's input columns.
    """
    plan = quality.plan_cleaning(raw)
    features.check_mart_inputs(raw, plan)
    filled = set(plan.numeric) | set(plan.categorical)
    residual = {c: n for c, n in plan.null_counts.items() if c in plan.kept and c not in filled and n > 0}
    mart = features.mart_from_clean(quality.apply_cleaning(raw, plan))
    path = snapshots.publish_table(mart, out_base, table)
    return MartRun(path, plan.null_counts, plan.dropped, residual)


def build_risk_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Raw applications to the 15-column dashboard mart, published and read back."""
    base = work_path(spark, "risk_mart")
    run = run_mart_job(tables.loan_applications(spark, folder), base)
    return spark.read.schema(schemas.MART).parquet(run.path)


# Whitespace is data (labels may carry tabs or no-break spaces), so nothing is trimmed.
# Values with line breaks are quoted; null is an empty field, the empty string a quoted one.
CSV_OPTIONS = {
    "header": "true", "nullValue": "", "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


#: How others read these files under their catalog names.
CSV_TABLE_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": ""}


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported folder back with its declared schema, every value as it was written."""
    return csv_ingest.restore_empty(spark.read.schema(schema).options(**csv_ingest.READ_OPTIONS).csv(path))


def export_mart_csv(mart: DataFrame, out_base: str, table: str = "risk_mart_csv") -> str:
    """Publish the mart as a headered CSV folder (null as an empty field), also readable as the catalog table ``table``."""
    return snapshots.publish_table(mart.select(*schemas.MART.names), out_base, table, "csv", CSV_TABLE_OPTIONS, **CSV_OPTIONS)


def read_mart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported mart back with the declared mart schema."""
    return read_csv_export(spark, path, schemas.MART)


def load_mart(spark: SparkSession, base: str, persist: bool = True) -> DataFrame:
    """The newest published mart under ``base``, persisted for repeated dashboard queries.

    The caller releases it with ``unpersist()`` when the session of queries ends.
    """
    mart = snapshots.read_latest(spark, base, schemas.MART)
    return mart.persist() if persist else mart


def offer_clean_applications(raw: DataFrame, view: str = "credit_data") -> DataFrame:
    """Clean raw applications, add features and bands, and offer them to SQL under the name ``view``."""
    clean = quality.apply_cleaning(raw, quality.plan_cleaning(raw))
    banded = features.add_risk_bands(features.add_applicant_features(clean))
    banded.createOrReplaceTempView(view)
    return banded


def register_clean_view(spark: SparkSession, folder: str, view: str = "credit_data") -> DataFrame:
    """Offer the cleaned applications of a folder to SQL."""
    return offer_clean_applications(tables.loan_applications(spark, folder), view)


#: The reports on the cleaned applications and the column that each groups by.
CATALOG_REPORTS = {
    "target": "TARGET", "education": "NAME_EDUCATION_TYPE", "occupation": "OCCUPATION_TYPE",
    "income_segment": "INCOME_SEGMENT", "credit_burden": "CREDIT_RISK_BAND", "repayment_burden": "ANNUITY_RISK_BAND",
}


def catalog_reports(spark: SparkSession, table: str) -> DataFrame:
    """All reports on the raw applications in a catalog table, from one scan of the view ``credit_data``.

    ``target`` reports the mean income, ``education`` and ``occupation`` the
    default rate as a fraction, the others the default rate in percent.
    """
    offer_clean_applications(tables.catalog_table(spark, table))
    keys = F.inline(F.array(*[
        F.struct(F.lit(report).alias("report"), F.col(column).cast("string").alias("segment"))
        for report, column in CATALOG_REPORTS.items()]))
    sums = spark.table("credit_data").select("TARGET", "AMT_INCOME_TOTAL", keys).groupBy("report", "segment").agg(
        F.count(F.lit(1)).alias("total_customers"), F.sum("TARGET").alias("defaults"), F.avg("AMT_INCOME_TOTAL").alias("income"))
    result = (F.when(F.col("report") == "target", F.col("income"))
              .when(F.col("report").isin("education", "occupation"), F.col("defaults") / F.col("total_customers"))
              .otherwise(percent_2dp("defaults", "total_customers")))
    return sums.select("report", "segment", "total_customers", result.alias("result"))


def export_predictions_csv(predictions: DataFrame, out_base: str, table: str = "default_predictions_csv") -> str:
    """Publish a predictions table as a headered CSV folder, also readable as the catalog table ``table``."""
    rows = predictions.select(*schemas.PREDICTIONS.names)
    return snapshots.publish_table(rows, out_base, table, "csv", CSV_TABLE_OPTIONS, **CSV_OPTIONS)


def mart_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the mart as CSV and read it back with the declared schema."""
    mart = features.build_mart(tables.loan_applications(spark, folder))
    path = export_mart_csv(mart, work_path(spark, "mart_csv"))
    return read_mart_csv(spark, path)


def current_applications_table(spark: SparkSession, base: str) -> LatestRows:
    """The current-state table of applications: latest RECEIVED_AT per SK_ID_CURR."""
    return LatestRows(spark, base, schemas.LOAN_APPLICATIONS, ["SK_ID_CURR"], "RECEIVED_AT")


def current_applications_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every application record into a new current-state table; one row per applicant."""
    table = current_applications_table(spark, work_path(spark, "current_applications", run_id()))
    table.merge(tables.loan_applications(spark, folder))
    return table.read()


# Reference SQL (DuckDB); the tests compare the jobs with it.
BUILD_RISK_MART_SQL = RISK_MART_SQL
MART_CSV_EXPORT_SQL = RISK_MART_SQL
CURRENT_APPLICATIONS_SQL = """
SELECT * FROM loan_applications
QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY RECEIVED_AT DESC) = 1
"""

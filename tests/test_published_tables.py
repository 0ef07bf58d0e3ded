"""Published output replaces earlier output, and reports scan only the columns that they use."""

from __future__ import annotations

import re

import pytest

from riskfold.plans import pipelines, quality, reports
from riskfold.sources import schemas, tables


def test_the_mart_and_its_csv_export_are_replaced(spark, sf001, tmp_folder):
    raw = tables.loan_applications(spark, sf001)
    for rows in (raw, raw.filter("TARGET = 1")):
        run = pipelines.run_mart_job(rows, f"{tmp_folder}/mart", "test_mart")
        mart = spark.read.schema(schemas.MART).parquet(run.path)
        pipelines.export_mart_csv(mart, f"{tmp_folder}/csv", "test_mart_csv")
    for name in ("test_mart", "test_mart_csv"):
        found = spark.table(name)
        assert found.columns == schemas.MART.names
        assert found.count() == found.filter("TARGET = 1").count() == raw.filter("TARGET = 1").count()


@pytest.mark.parametrize(("job", "columns"), [
    (reports.avg_income_by_target, {"TARGET", "AMT_INCOME_TOTAL"}),
    (reports.default_rate_by_education, {"TARGET", "NAME_EDUCATION_TYPE"}),
    (reports.default_rate_by_occupation, {"TARGET", "OCCUPATION_TYPE"}),
    (reports.high_leverage_sample, {"SK_ID_CURR", "AMT_CREDIT", "AMT_INCOME_TOTAL", "RECEIVED_AT"}),
    (reports.preview_rows, {"SK_ID_CURR", "TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT", "DAYS_BIRTH", "RECEIVED_AT"}),
    (quality.duplicate_application_audit, {"SK_ID_CURR", "TARGET", "RECEIVED_AT"}),
    (quality.applicant_features, {"SK_ID_CURR", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED"}),
])
def test_reports_read_only_what_they_use(spark, sf001, job, columns):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = [set(re.findall(r"(\w+):", schema)) for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)]
    assert read and set().union(*read) <= columns

"""Smaller entry points: ad-hoc dashboard filter, KPIs, views, catalog and CSV readers."""

from __future__ import annotations

import os

from riskfold.operators import reports
from riskfold.plans import pipelines
from riskfold.sources import tables


def _mart(spark):
    rows = [
        (1, 0, 100.0, "Low Income", "F", "Low Credit Burden", "Low Repayment Burden"),
        (2, 1, 300.0, "Low Income", "M", "High Credit Burden", "Unknown"),
        (3, 1, 200.0, "High Income", None, "Low Credit Burden", "Low Repayment Burden"),
    ]
    return spark.createDataFrame(
        rows, "SK_ID_CURR long, TARGET int, AMT_CREDIT double, INCOME_SEGMENT string, CODE_GENDER string, "
              "CREDIT_RISK_BAND string, ANNUITY_RISK_BAND string")


def test_segment_filter_and_kpis(spark):
    mart = _mart(spark)
    assert sorted(r[0] for r in reports.segment_filter(mart).select("SK_ID_CURR").collect()) == [1, 2]
    assert reports.segment_filter(mart, {"CODE_GENDER": []}).count() == 0
    picked = reports.segment_filter(mart, {"INCOME_SEGMENT": ["Low Income"], "CODE_GENDER": ["M"]})
    assert [r[0] for r in picked.select("SK_ID_CURR").collect()] == [2]
    kpi = reports.portfolio_kpis(reports.segment_filter(mart)).first()
    assert tuple(kpi) == (2, 1, 50.0, 200.0)
    empty = reports.portfolio_kpis(reports.segment_filter(mart, {"CODE_GENDER": []})).first()
    assert tuple(empty) == (0, 0, None, None)
    status = {r[0]: r[1] for r in reports.status_distribution(mart).collect()}
    assert status == {"Default": 2, "Non-Default": 1}


def test_positive_income_drops_zero_and_null(spark):
    df = spark.createDataFrame([(0.0,), (None,), (5.0,)], "AMT_INCOME_TOTAL double")
    assert reports.positive_income(df).count() == 1


def test_views_catalog_and_inferred_csv(spark, sf001, tmp_folder):
    tables.register_views(spark, sf001)
    n = spark.sql("SELECT count(*) FROM loan_applications").first()[0]
    assert n == tables.catalog_table(spark, "loan_applications").count()
    view = pipelines.register_clean_view(spark, sf001)
    assert spark.sql("SELECT count(*) FROM credit_data").first()[0] == n
    assert "CREDIT_RISK_BAND" in view.columns
    path = os.path.join(tmp_folder, "small.csv")
    with open(path, "w") as f:
        f.write("a,b\n1,x\n2,y\n")
    inferred = tables.read_csv_inferred(spark, path)
    assert dict(inferred.dtypes) == {"a": "int", "b": "string"}

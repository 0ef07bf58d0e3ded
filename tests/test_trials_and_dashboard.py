"""Model trials, saved forests and the dashboard's figures, which SQL cannot state in full."""

from __future__ import annotations

import functools
import os
import threading

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from riskfold.plans import dashboard, pipelines, training
from riskfold.sources import schemas
from tests.reference import assert_matches


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_saved_forest_scores_without_training(spark, small, tmp_folder, monkeypatch):
    path = os.path.join(tmp_folder, "saved")
    training.save_forest(spark, small, path)
    expected = {r["SK_ID_CURR"]: r["Default_Probability"] for r in training.score_current_applications(spark, small).collect()}
    monkeypatch.setattr(training, "trained_forest", None)
    got = training.score_current_applications(spark, small, path).collect()
    assert {r["SK_ID_CURR"]: r["Default_Probability"] for r in got} == expected


def test_predictions_survive_csv_to_the_last_bit(spark, small):
    back, written = training.predictions_csv_export(spark, small), training.train_default_model(spark, small)
    assert back.schema == written.schema and back.count() == written.count()
    assert back.exceptAll(written).count() == 0


def test_dashboard_figures(spark, sf001):
    figures = dashboard.dashboard_refresh(spark, sf001).cache()
    assert_matches(figures.where(~F.col("panel").isin("significance", "predictions")), sf001, dashboard.MART_FIGURES_SQL)
    rest = {(r["panel"], r["item"]): r["value"] for r in figures.where(F.col("panel").isin("significance", "predictions")).collect()}
    assert len(rest) == 5 and rest["predictions", "available"] == 0


def test_dashboard_reads_predictions(spark, tmp_folder):
    path = os.path.join(tmp_folder, "predictions")
    columns = {f: F.lit(1) for f in training.schemas.PREDICTIONS.names}
    rows = spark.createDataFrame([(0.25, 0), (0.75, 1)], "p double, y int").select(*[
        {"Default_Probability": F.col("p"), "Predicted_TARGET": F.col("y")}.get(f.name, columns[f.name]).cast(f.dataType).alias(f.name)
        for f in training.schemas.PREDICTIONS])
    rows.write.parquet(path)
    assert {r["item"]: r["value"] for r in dashboard.prediction_figures(spark, path).collect()} == {
        "available": 1, "Prediction Records": 2, "Predicted Defaulters": 1, "Avg Default Probability (%)": 50}


def test_missing_catalog_table_is_named(spark):
    with pytest.raises(AnalysisException, match="no_such_table"):
        pipelines.catalog_reports(spark, "default.no_such_table")

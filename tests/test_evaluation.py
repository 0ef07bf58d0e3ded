"""Model-quality operators against brute force, on scored rows built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskfold.operators import evaluation as ev

GROUP = ["MODEL_VERSION"]


def _rows(spark, labels, scores, version="m"):
    data = [(version, i, y, s) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(data, "MODEL_VERSION string, SCORE_ID long, ACTUAL_TARGET int, DEFAULT_PROBABILITY double")


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_confusion_and_auc_small_case(spark):
    labels, scores = [0, 0, 1, 0, 1, 1], [0.1, 0.4, 0.4, 0.55, 0.55, 0.9]
    hist = ev.score_histogram(_rows(spark, labels, scores), GROUP)
    conf = ev.confusion_from_histogram(hist, GROUP, 0.55).first()
    assert (conf["TN"], conf["FP"], conf["FN"], conf["TP"]) == (2, 1, 1, 2)
    auc = ev.exact_auc(hist, GROUP).first()
    assert auc["auc"] == pytest.approx(7 / 9)
    metrics = ev.metrics_from_confusion(ev.confusion_from_histogram(hist, GROUP, 0.55), GROUP).first()
    assert metrics["precision"] == pytest.approx(2 / 3) and metrics["f1"] == pytest.approx(2 / 3)


def test_exact_auc_matches_brute_force_across_partitions(spark):
    rng = random.Random(7)
    data = []
    for version in ("a", "b", "c"):
        for _ in range(400):
            y = 1 if rng.random() < 0.2 else 0
            s = round(min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * y, 0.2))), 2)
            data.append((version, y, s))
    df = spark.createDataFrame(
        [(v, i, y, s) for i, (v, y, s) in enumerate(data)],
        "MODEL_VERSION string, SCORE_ID long, ACTUAL_TARGET int, DEFAULT_PROBABILITY double",
    ).repartition(7)
    got = {r["MODEL_VERSION"]: r["auc"] for r in ev.exact_auc(ev.score_histogram(df, GROUP), GROUP).collect()}
    binned = {r["MODEL_VERSION"]: r["auc"] for r in ev.quantile_auc(df, GROUP).collect()}
    for version in ("a", "b", "c"):
        labels = [y for v, y, _ in data if v == version]
        scores = [s for v, _, s in data if v == version]
        assert got[version] == pytest.approx(_brute_auc(labels, scores), abs=1e-12)
        assert abs(binned[version] - got[version]) <= 0.01


def test_auc_is_null_without_both_classes(spark):
    hist = ev.score_histogram(_rows(spark, [0, 0], [0.2, 0.3]), GROUP)
    row = ev.exact_auc(hist, GROUP).first()
    assert row["auc"] is None and row["positives"] == 0


def test_best_threshold_when_every_f1_is_zero(spark):
    hist = ev.score_histogram(_rows(spark, [1, 0, 1], [0.1, 0.2, 0.25]), GROUP)
    best = ev.best_threshold(ev.threshold_sweep_from_histogram(hist, GROUP), GROUP).first()
    assert (best["threshold"], best["f1"]) == (0.0, 0.0)


def test_sweep_grid_is_exact_and_ties_go_low(spark):
    assert ev.SWEEP_THRESHOLDS[5] == 0.55
    hist = ev.score_histogram(_rows(spark, [1, 0], [0.9, 0.1]), GROUP)
    sweep = ev.threshold_sweep_from_histogram(hist, GROUP)
    assert sweep.count() == 8
    best = ev.best_threshold(sweep, GROUP).first()
    assert (best["threshold"], best["f1"]) == (0.3, 1.0)


def test_classification_report_rows(spark):
    hist = ev.score_histogram(_rows(spark, [0, 0, 1, 0, 1, 1], [0.1, 0.4, 0.4, 0.55, 0.55, 0.9]), GROUP)
    conf = ev.confusion_from_histogram(hist, GROUP, 0.55)
    rows = {r["label"]: r for r in ev.classification_report_from_confusion(conf, GROUP).collect()}
    assert rows["0"]["support"] == 3 and rows["1"]["support"] == 3
    assert rows["accuracy"]["precision"] is None and rows["accuracy"]["f1_score"] == pytest.approx(4 / 6)
    assert rows["macro avg"]["recall"] == pytest.approx(2 / 3)


def test_dedupe_counts_redeliveries_once(spark):
    df = _rows(spark, [1, 1, 0], [0.7, 0.7, 0.2]).withColumn("SCORE_ID", F.when(F.col("SCORE_ID") == 1, 0).otherwise(F.col("SCORE_ID")))
    rows = ev.evaluation_rows(df.withColumn("SK_ID_CURR", F.lit(1)).withColumn("SCORED_AT", F.current_timestamp()))
    assert rows.count() == 2


def test_quantile_auc_follows_crowded_scores(spark):
    """Scores that all lie within a thousandth of each other still give the right area."""
    df = spark.range(20000).selectExpr(
        "'m' AS MODEL_VERSION", "cast(pmod(hash(id), 10) = 0 AS int) AS ACTUAL_TARGET",
        "0.08 + 0.001 * (pmod(xxhash64(id), 1000) / 1000 + if(pmod(hash(id), 10) = 0, 0.4, 0)) AS DEFAULT_PROBABILITY")
    exact = ev.exact_auc(ev.score_histogram(df, GROUP), GROUP).first()["auc"]
    assert 0.7 < exact < 0.95
    assert abs(ev.quantile_auc(df, GROUP).first()["auc"] - exact) <= 0.01

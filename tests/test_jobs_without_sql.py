"""Jobs whose result SQL cannot state, checked at sf0.01 by held-out accuracy, brute force or
independent formulas."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.operators import evaluation as ev
from riskfold.operators.features import MART_CATEGORICALS, MODEL_FEATURES
from riskfold.plans import quality, scoring, statistics, training
from riskfold.plans.inputs import risk_mart
from riskfold.sources import tables


def _auc(df, label, score):
    rows = df.select(F.lit("all").alias("g"), F.col(label).alias(ev.LABEL), F.col(score).alias(ev.SCORE))
    return ev.exact_auc(ev.score_histogram(rows, ["g"]), ["g"]).first()["auc"]


# Independent tails: Lentz continued fraction for the incomplete beta, series/fraction for gamma.
def _betacf(a, b, x):
    tiny, c, d = 1e-300, 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        for num in (m * (b - m) * x / ((a + m2 - 1) * (a + m2)), -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
        if abs(d * c - 1.0) < 1e-15:
            break
    return h


def _reg_beta(x, a, b):
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1 - x) / b


def _gamma_q(a, x):
    if x < a + 1:
        term = total = 1.0 / a
        for n in range(1, 100000):
            term *= x / (a + n)
            total += term
            if term < total * 1e-16:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    tiny, b = 1e-300, x + 1.0 - a
    c, d = 1.0 / tiny, 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = b + an / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        if abs(d * c - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def test_train_default_model_split_sizes_and_accuracy(spark, sf001):
    mart_rows = risk_mart(spark, sf001).groupBy("TARGET").count().collect()
    counts = {r[0]: r[1] for r in mart_rows}
    n = sum(counts.values())
    preds = training.train_default_model(spark, sf001)
    assert preds.count() == math.ceil(0.2 * n)
    from riskfold.operators.preparation import stratified_quotas

    quotas = stratified_quotas(counts)
    got = {r[0]: r[1] for r in preds.groupBy("Actual_TARGET").count().collect()}
    assert got == quotas
    assert preds.where((F.col("Default_Probability") >= 0.55).cast("int") != F.col("Predicted_TARGET")).count() == 0
    assert preds.where((F.col("Default_Probability") < 0) | (F.col("Default_Probability") > 1)).count() == 0
    assert _auc(preds, "Actual_TARGET", "Default_Probability") >= 0.60


def test_feature_importance_shape(spark, sf001):
    rows = training.feature_importance(spark, sf001).orderBy("rank_no").collect()
    assert [r["rank_no"] for r in rows] == list(range(1, 11))
    values = [r["importance"] for r in rows]
    assert all(0 <= v <= 1 for v in values) and values == sorted(values, reverse=True) and sum(values) <= 1 + 1e-12
    assert set(r["feature"] for r in rows) <= set(MODEL_FEATURES)


def test_score_current_applications(spark, sf001):
    scores = training.score_current_applications(spark, sf001)
    apps = tables.loan_applications(spark, sf001)
    assert scores.count() == apps.select("SK_ID_CURR").distinct().count() == scores.select("SK_ID_CURR").distinct().count()
    current = scoring.current_rows(apps.select("SK_ID_CURR", "TARGET", "RECEIVED_AT"))
    joined = scores.join(current, "SK_ID_CURR")
    assert _auc(joined, "TARGET", "Default_Probability") >= 0.60


def test_logistic_baseline_accuracy(spark, sf001):
    out = training.logistic_regression_baseline(spark, sf001)
    assert out.where((F.col("Default_Probability") > 0.5).cast("int") != F.col("Predicted_TARGET")).count() == 0
    assert _auc(out, "Actual_TARGET", "Default_Probability") > 0.55


def test_logistic_fit_is_the_penalised_minimiser(spark, sf001):
    coef = {r["term"]: r["coefficient"] for r in training.logistic_regression_fit(spark, sf001).collect()}
    encoded, _ = training.encoded_mart(spark, sf001)
    pdf = encoded.select(*MODEL_FEATURES, "TARGET").toPandas()
    x = pdf[list(MODEL_FEATURES)].to_numpy(float)
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    y = pdf["TARGET"].to_numpy(float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    xi = np.hstack([np.ones((n, 1)), x])
    beta = np.array([coef["(intercept)"]] + [coef[f] for f in MODEL_FEATURES])
    p = 1 / (1 + np.exp(-xi @ beta))
    penalty = np.eye(len(beta))
    penalty[0, 0] = 0
    grad = xi.T @ (w * (p - y)) + penalty @ beta
    assert np.max(np.abs(grad)) < 1e-6
    assert set(coef) == set(MODEL_FEATURES) | {"(intercept)"} and len(MART_CATEGORICALS) == 6


def test_approximate_quantiles_and_distinct(spark, sf001):
    pdf = tables.loan_applications(spark, sf001).select("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY").toPandas()
    for r in quality.approx_amount_quantiles(spark, sf001).collect():
        values = np.sort(pdf[r["column_name"]].dropna().to_numpy())
        n = len(values)
        target = math.ceil(r["q"] * n)
        ranks = np.nonzero(values == r["value"])[0] + 1
        assert ranks.size and np.min(np.abs(ranks - target)) <= 0.001 * n + 1
    exact = {
        "loan_applications": tables.loan_applications(spark, sf001).select("SK_ID_CURR").distinct().count(),
        "score_log": tables.score_log(spark, sf001).select("SK_ID_CURR").distinct().count(),
    }
    for r in quality.approx_distinct_applicants(spark, sf001).collect():
        assert abs(r["approx_distinct"] - exact[r["table_name"]]) <= 0.05 * exact[r["table_name"]]


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {r["MODEL_VERSION"]: r["auc"] for r in scoring.roc_auc(spark, sf001).collect() if r["auc"] is not None}
    binned = {r["MODEL_VERSION"]: r["auc"] for r in scoring.binned_roc_auc(spark, sf001).collect()}
    assert set(binned) == set(exact)
    assert all(abs(binned[v] - exact[v]) <= 0.01 for v in exact)


def test_welch_tests_against_independent_formula(spark, sf001):
    pdf = risk_mart(spark, sf001).select("TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT").toPandas()
    for job, col in ((statistics.welch_ttest_income, "AMT_INCOME_TOTAL"), (statistics.welch_ttest_credit, "AMT_CREDIT")):
        row = job(spark, sf001).first()
        x0, x1 = pdf[pdf.TARGET == 0][col].to_numpy(), pdf[pdf.TARGET == 1][col].to_numpy()
        a, b = x0.var(ddof=1) / len(x0), x1.var(ddof=1) / len(x1)
        t = (x0.mean() - x1.mean()) / math.sqrt(a + b)
        df = (a + b) ** 2 / (a * a / (len(x0) - 1) + b * b / (len(x1) - 1))
        p = _reg_beta(df / (df + t * t), df / 2, 0.5)
        assert row["t_statistic"] == pytest.approx(t, rel=1e-9)
        assert row["df"] == pytest.approx(df, rel=1e-9)
        assert row["p_value"] == pytest.approx(p, rel=1e-6)


def test_chi_square_against_independent_formula(spark, sf001):
    pdf = risk_mart(spark, sf001).select("TARGET", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE").toPandas()
    for job, col in ((statistics.chi_square_education, "NAME_EDUCATION_TYPE"),
                     (statistics.chi_square_occupation, "OCCUPATION_TYPE")):
        row = job(spark, sf001).first()
        table = pdf.groupby([col, "TARGET"]).size().unstack(fill_value=0).to_numpy(float)
        expected = table.sum(axis=1, keepdims=True) * table.sum(axis=0, keepdims=True) / table.sum()
        dof = (table.shape[0] - 1) * (table.shape[1] - 1)
        diff = np.abs(table - expected)
        if dof == 1:
            diff = np.maximum(diff - 0.5, 0)
        chi2 = float((diff ** 2 / expected).sum())
        assert row["dof"] == dof
        assert row["chi2"] == pytest.approx(chi2, rel=1e-9)
        assert row["p_value"] == pytest.approx(_gamma_q(dof / 2, chi2 / 2), rel=1e-6)
    summary = {r["Test"]: r for r in statistics.hypothesis_test_summary(spark, sf001).collect()}
    edu = statistics.chi_square_education(spark, sf001).first()
    assert summary["Education vs Default"]["statistic"] == pytest.approx(edu["chi2"])

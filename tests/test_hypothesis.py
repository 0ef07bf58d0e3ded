"""Welch and chi-square tests against worked values; rows built here."""

from __future__ import annotations

import pytest

from riskfold.operators import hypothesis


def _samples(spark, x0, x1):
    rows = [(0, float(v)) for v in x0] + [(1, float(v)) for v in x1]
    return spark.createDataFrame(rows, "TARGET int, x double")


def test_welch_small_case(spark):
    row = hypothesis.welch_ttest(_samples(spark, [1, 2, 3, 4], [2, 4, 6, 8, 10]), "x").first()
    assert row["n0"] == 4 and row["n1"] == 5
    assert row["t_statistic"] == pytest.approx(-2.251436, abs=1e-6)
    assert row["df"] == pytest.approx(5.520788, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.069134, abs=1e-6)


def test_welch_undefined_when_too_few_or_constant(spark):
    row = hypothesis.welch_ttest(_samples(spark, [1], [2, 3]), "x").first()
    assert row["t_statistic"] is None and row["p_value"] is None
    row = hypothesis.welch_ttest(_samples(spark, [5, 5], [5, 5, 5]), "x").first()
    assert row["t_statistic"] is None and row["df"] is None


def test_welch_skips_null_measures(spark):
    df = spark.createDataFrame([(0, 1.0), (0, None), (0, 3.0), (1, 2.0), (1, 6.0)], "TARGET int, x double")
    row = hypothesis.welch_ttest(df, "x").first()
    assert (row["n0"], row["n1"]) == (2, 2)


def _table(spark, cells):
    rows = []
    for category, counts in cells.items():
        for label, n in enumerate(counts):
            rows += [(category, label)] * n
    return spark.createDataFrame(rows, "c string, TARGET int")


def _chi(spark, cells):
    df = _table(spark, cells)
    table = hypothesis.contingency_table(df, ["c"])
    return hypothesis.chi_square(hypothesis.expected_frequencies(table)).first()


def test_chi_square_two_by_two_uses_yates(spark):
    row = _chi(spark, {"a": [10, 20], "b": [30, 15]})
    assert row["dof"] == 1
    assert row["chi2"] == pytest.approx(6.752232, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.009363, abs=1e-6)


def test_chi_square_three_by_two_with_a_zero_cell(spark):
    row = _chi(spark, {"a": [10, 0], "b": [5, 5], "c": [5, 15]})
    assert row["dof"] == 2
    assert row["chi2"] == pytest.approx(15.0, abs=1e-9)
    assert row["p_value"] == pytest.approx(0.000553, abs=1e-6)


def test_chi_square_single_level_has_no_dof(spark):
    row = _chi(spark, {"a": [3, 4]})
    assert (row["chi2"], row["dof"], row["p_value"]) == (0.0, 0, 1.0)


def test_contingency_fills_zero_cells(spark):
    table = hypothesis.contingency_table(_table(spark, {"a": [2, 0], "b": [0, 1]}), ["c"])
    cells = {(r["category"], r["TARGET"]): r["observed"] for r in table.collect()}
    assert cells == {("a", 0): 2, ("a", 1): 0, ("b", 0): 0, ("b", 1): 1}


def test_summary_verdicts(spark):
    rows = [(0, 100.0 + i, 1000.0 + 10 * i, "E1" if i % 2 else "E2", "O1") for i in range(40)]
    rows += [(1, 100.0 + i, 5000.0 + 10 * i, "E1", "O1" if i % 3 else "O2") for i in range(20)]
    mart = spark.createDataFrame(
        rows, "TARGET int, AMT_INCOME_TOTAL double, AMT_CREDIT double, NAME_EDUCATION_TYPE string, OCCUPATION_TYPE string"
    )
    out = {r["Test"]: r for r in hypothesis.hypothesis_summary(mart).collect()}
    assert out["Credit Amount vs Default"]["Result"] == hypothesis.SIGNIFICANT
    assert out["Income vs Default"]["Method"] == "T-test"
    assert out["Education vs Default"]["Method"] == "Chi-square"
    assert set(out) == {"Income vs Default", "Credit Amount vs Default", "Education vs Default", "Occupation vs Default"}

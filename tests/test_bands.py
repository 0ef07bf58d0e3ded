"""Edge cases of the derived columns and bands, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskfold.functions import bands


def _one_column(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def _apply(spark, values, type_name, expr):
    df = _one_column(spark, values, type_name)
    return [r[0] for r in df.select(expr).collect()]


def test_years_truncate_toward_zero(spark):
    assert _apply(spark, [-10949, -10950], "int", bands.years_from_days("x")) == [29, 30]
    assert _apply(spark, [-364, 364, 365243], "int", bands.years_from_days("x")) == [0, 0, -1000]


def test_ratio_is_null_for_zero_or_null_income(spark):
    df = spark.createDataFrame([(100.0, 0.0), (100.0, None), (300.0, 100.0)], "c double, i double")
    out = [r[0] for r in df.select(bands.ratio("c", "i")).collect()]
    assert out == [None, None, 3.0]


def test_income_segment_edges(spark):
    got = _apply(spark, [99999.0, 100000.0, 199999.0, 200000.0], "double", bands.income_segment("x"))
    assert got == ["Low Income", "Medium Income", "Medium Income", "High Income"]


def test_credit_burden_edges_and_unknown(spark):
    got = _apply(spark, [2.99, 3.0, 6.0, 6.01, None], "double", bands.credit_burden_band("x"))
    assert got == ["Low Credit Burden", "Medium Credit Burden", "Medium Credit Burden", "High Credit Burden", "Unknown"]
    raw = _apply(spark, [None], "double", bands.credit_burden_band("x", None))
    assert raw == ["Low Credit Burden"]


def test_repayment_burden_edges(spark):
    got = _apply(spark, [0.149, 0.15, 0.3, 0.301], "double", bands.repayment_burden_band("x"))
    assert got == ["Low Repayment Burden", "Medium Repayment Burden", "Medium Repayment Burden", "High Repayment Burden"]


def test_credit_amount_band_null_is_high(spark):
    got = _apply(spark, [299999.0, 300000.0, 800000.0, 800001.0, None], "double", bands.credit_amount_band("x"))
    assert got == ["Low Credit", "Medium Credit", "Medium Credit", "High Credit", "High Credit"]


def test_age_group_keeps_the_gap_between_45_and_46(spark):
    days = [-10949, -10950, -16425, -16426, -16790, -21900, -21901]
    got = _apply(spark, days, "int", bands.age_group("x"))
    assert got == ["Below 30", "30-45", "30-45", "Above 60", "46-60", "46-60", "Above 60"]
    contiguous = _apply(spark, days, "int", bands.age_group_contiguous("x"))
    assert contiguous[3] == "30-45"


def test_rate_rounds_halves_away_from_zero(spark):
    from riskfold.functions.rates import percent_2dp

    # 1 of 8 is exactly 12.5 %; 1 of 80000 is 0.00125 %, a half at the second decimal.
    df = spark.createDataFrame([(1, 8), (1, 80000), (0, 5), (3, 0)], "s long, n long")
    got = [r[0] for r in df.select(percent_2dp(F.col("s"), F.col("n"))).collect()]
    assert got == [12.5, 0.0, 0.0, None]
    df = spark.createDataFrame([(1, 800)], "s long, n long")
    assert df.select(percent_2dp("s", "n")).first()[0] == 0.13


def test_rounded_mean_is_exact_on_ties(spark):
    from riskfold.functions.rates import exact_sum, rounded_mean

    # 1.005 is stored as 1.00499999...; its printed value is a tie that rounds up.
    df = spark.createDataFrame([("a", 1.005), ("b", 0.0025), ("b", 0.0)], "g string, x double")
    agg = df.groupBy("g").agg(exact_sum("x").alias("s"), F.count("x").alias("n"))
    got = {r["g"]: r["v"] for r in agg.select("g", rounded_mean("s", "n", 2).alias("v")).collect()}
    assert got["a"] == 1.01
    pct = {r["g"]: r["v"] for r in agg.select("g", rounded_mean("s", "n", 2, 100).alias("v")).collect()}
    assert pct["b"] == 0.13

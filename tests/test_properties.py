"""Properties that must hold for any input, checked on generated small tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskfold.functions import bands
from riskfold.operators import evaluation as ev
from riskfold.operators import preparation, quality

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

money = st.one_of(st.none(), st.floats(min_value=0, max_value=2e6, allow_nan=False), st.just(float("nan")))
label = st.integers(min_value=0, max_value=1)


@SETTINGS
@given(st.lists(st.tuples(money, money, label), min_size=1, max_size=40))
def test_band_counts_sum_to_rows_and_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "AMT_INCOME_TOTAL double, AMT_CREDIT double, TARGET int")
    clean = quality.clean_applications(df)
    again = quality.clean_applications(clean)
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, again.collect()))
    # Bands are taken on the filled columns; cleaning may drop a column that is mostly null.
    filled = quality.fill_nulls(df, ["AMT_INCOME_TOTAL", "AMT_CREDIT"], [])
    banded = filled.select(
        bands.income_segment("AMT_INCOME_TOTAL").alias("s"),
        bands.credit_burden_band(bands.ratio("AMT_CREDIT", "AMT_INCOME_TOTAL")).alias("c"),
    )
    for col in ("s", "c"):
        counts = banded.groupBy(col).count().collect()
        assert sum(r["count"] for r in counts) == len(rows)
        assert all(r[col] is not None for r in counts)


scored = st.lists(st.tuples(label, st.integers(min_value=0, max_value=20).map(lambda k: k / 20)), min_size=1, max_size=60)


@SETTINGS
@given(scored)
def test_confusion_cells_sum_to_rows_and_auc_matches_pairs(spark, rows):
    df = spark.createDataFrame(
        [("m", i, y, s) for i, (y, s) in enumerate(rows)],
        "MODEL_VERSION string, SCORE_ID long, ACTUAL_TARGET int, DEFAULT_PROBABILITY double",
    )
    hist = ev.score_histogram(df, ["MODEL_VERSION"])
    conf = ev.confusion_from_histogram(hist, ["MODEL_VERSION"], 0.55).first()
    assert conf["TN"] + conf["FP"] + conf["FN"] + conf["TP"] == len(rows)
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    auc = ev.exact_auc(hist, ["MODEL_VERSION"]).first()["auc"]
    if pos and neg:
        want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
        assert math.isclose(auc, want, abs_tol=1e-12)
    else:
        assert auc is None


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=30), label), min_size=1, max_size=80))
def test_split_is_disjoint_complete_and_exact(spark, rows):
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int")
    out, sizes = preparation.stratified_split_with_sizes(df, seed=11)
    got = out.collect()
    assert len(got) == len(rows)
    assert sorted((r["SK_ID_CURR"], r["TARGET"]) for r in got) == sorted(rows)
    assert sum(1 for r in got if r["split"] == "test") == math.ceil(0.2 * len(rows))
    for c, k in sizes.test.items():
        assert sum(1 for r in got if r["split"] == "test" and r["TARGET"] == c) == k

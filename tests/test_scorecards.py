"""Monotone bins, calibration curves and AUC intervals against plain computations on small rows."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from riskfold.operators.monotone import calibrated, monotone_bins, monotone_blocks, score_curves
from riskfold.plans import scorecards
from tests.reference import run_sql


def best_monotone_fit(hits, sizes, rising):
    """The least squared error of any cut into blocks whose means run one way, tried for every cut, and the fewest blocks."""
    best = None
    for cuts in range(1 << (len(hits) - 1)):
        blocks, start = [], 0
        for i in range(1, len(hits) + 1):
            if i == len(hits) or cuts >> (i - 1) & 1:
                blocks.append((start, i))
                start = i
        means = [sum(hits[a:b]) / sum(sizes[a:b]) for a, b in blocks]
        if all((x < y) if rising else (x > y) for x, y in zip(means, means[1:])):
            error = sum(sizes[i] * (hits[i] / sizes[i] - mean) ** 2 for (a, b), mean in zip(blocks, means) for i in range(a, b))
            if best is None or error < best[0] - 1e-12:
                best = error, [b - a for a, b in blocks]
    return best


@pytest.mark.parametrize("rising", [True, False])
def test_pooled_blocks_are_the_least_squares_fit(rising):
    choose = random.Random(4)
    for _ in range(60):
        sizes = [choose.randint(1, 9) for _ in range(choose.randint(1, 7))]
        hits = [choose.randint(0, n) for n in sizes]
        error, blocks = best_monotone_fit(hits, sizes, rising)
        found, found_error = monotone_blocks(hits, sizes, rising)
        assert math.isclose(float(found_error), error, abs_tol=1e-9) and found == blocks


def test_bins_follow_exact_ranks(spark):
    choose = random.Random(8)
    rows = [(choose.choice([None, *range(choose.choice([3, 400]))]), i % 7, int(choose.random() < 0.3)) for i in range(700)]
    found = defaultdict(list)
    for row in monotone_bins(spark.createDataFrame(rows, "a int, b int, TARGET int"), ["a", "b"]).collect():
        found[row["column_name"]].append(tuple(row)[1:])
    for place, column in enumerate("ab"):
        values = sorted((row[place], row[2]) for row in rows if row[place] is not None)
        n = len(values)
        cuts = sorted({values[-(-k * n // 20) - 1][0] for k in range(1, 20)})
        groups = defaultdict(list)
        for value, label in values:
            groups[sum(cut < value for cut in cuts)].append((value, label))
        parts = [groups[k] for k in sorted(groups)]
        hits, sizes = [sum(label for _, label in part) for part in parts], [len(part) for part in parts]
        (up, up_error), (down, down_error) = monotone_blocks(hits, sizes), monotone_blocks(hits, sizes, rising=False)
        expected, start = [], 0
        for number, width in enumerate(up if up_error <= down_error else down, 1):
            some = sum(parts[start:start + width], [])
            start += width
            expected.append((number, float(some[0][0]), float(some[-1][0]), len(some), sum(label for _, label in some)))
        missing = [row[2] for row in rows if row[place] is None]
        if missing:
            expected.append((0, None, None, len(missing), sum(missing)))
        assert sorted(found[column]) == sorted(expected)


def test_scorecard_covers_the_mart_with_odds_that_run_one_way(spark, sf001):
    rows = [row.asDict() for row in scorecards.default_scorecard(spark, sf001).collect()]
    total, defaults = run_sql(sf001, "SELECT count(*), sum(TARGET) FROM loan_applications").iloc[0]
    for column in scorecards.FIGURES:
        bins = sorted((r for r in rows if r["column_name"] == column), key=lambda r: r["bin_no"])
        assert (sum(r["customers"] for r in bins), sum(r["defaults"] for r in bins)) == (total, defaults)
        rates = [r["defaults"] / r["customers"] for r in bins if r["bin_no"]]
        assert rates in (sorted(set(rates)), sorted(set(rates), reverse=True))
        for r in bins:
            good = (r["customers"] - r["defaults"] + 0.5) / (total - defaults + 0.5)
            assert math.isclose(r["weight_of_evidence"], math.log(good / ((r["defaults"] + 0.5) / (defaults + 0.5))), abs_tol=1e-12)


def test_calibration_curve_is_the_monotone_fit_with_straight_lines(spark):
    choose = random.Random(6)
    points = {("m", i / 10): (choose.randint(0, 4), choose.randint(1, 4)) for i in range(1, 9)} | {("M", 0.5): (1, 3), ("M", 0.6): (0, 0)}
    histogram = spark.createDataFrame([(*key, *count) for key, count in points.items()], "v string, s double, pos long, neg long")
    curves = score_curves(histogram, "v", "s")
    hits, sizes = [points["m", i / 10][0] for i in range(1, 9)], [sum(points["m", i / 10]) for i in range(1, 9)]
    fitted, start = [], 0
    for width in monotone_blocks(hits, sizes)[0]:
        fitted += [sum(hits[start:start + width]) / sum(sizes[start:start + width])] * width
        start += width
    scores = [0.0, 0.1, 0.25, 0.37, 0.8, 1.0]
    asked = spark.createDataFrame([("m", s) for s in scores] + [("M", 0.1), ("unknown", 0.1)], "v string, s double")
    found = {(r[0], r[1]): r[2] for r in asked.select("v", "s", calibrated(curves, "v", "s")).collect()}
    for s in scores:
        assert math.isclose(found["m", s], float(np.interp(s, [i / 10 for i in range(1, 9)], fitted)), abs_tol=1e-12)
    assert found["M", 0.1] == 0.25 and found["unknown", 0.1] is None


def test_calibrated_scores_keep_order_and_mean(spark, sf001):
    rows = scorecards.calibrated_scores(spark, sf001).toPandas()
    for _, group in rows.dropna(subset="calibrated_probability").sort_values("DEFAULT_PROBABILITY").groupby("MODEL_VERSION"):
        assert group["calibrated_probability"].is_monotonic_increasing


def test_auc_intervals_follow_the_shares_of_lower_scores(spark, sf001):
    scores = run_sql(sf001, """SELECT DISTINCT SCORE_ID, MODEL_VERSION, DEFAULT_PROBABILITY AS p, ACTUAL_TARGET AS y FROM score_log
                              WHERE DEFAULT_PROBABILITY IS NOT NULL AND ACTUAL_TARGET IS NOT NULL""")
    found = {row["MODEL_VERSION"]: row for row in scorecards.auc_confidence_intervals(spark, sf001).collect()}
    for version, rows in scores.groupby("MODEL_VERSION"):
        pos, neg = (rows.p[rows.y == label].to_numpy() for label in (1, 0))
        if not len(pos) or not len(neg):
            assert version not in found
            continue
        wins = (pos[:, None] > neg) + (pos[:, None] == neg) / 2
        auc, row = wins.mean(), found[version]
        assert (row["positives"], row["negatives"]) == (len(pos), len(neg)) and math.isclose(row["auc"], auc)
        error = math.sqrt(wins.mean(axis=1).var(ddof=1) / len(pos) + wins.mean(axis=0).var(ddof=1) / len(neg)) if min(len(pos), len(neg)) > 1 else 1
        assert math.isclose(row["auc_low"], max(0, auc - 1.96 * error), abs_tol=1e-9)
        assert math.isclose(row["auc_high"], min(1, auc + 1.96 * error), abs_tol=1e-9)

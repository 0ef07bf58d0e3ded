"""Merged spellings, attribute combinations, bursts and rolling reach against plain computations."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

from riskfold.operators.features import MART_CATEGORICALS
from riskfold.plans import segments, timelines
from riskfold.plans.inputs import RISK_MART_SQL
from riskfold.session import work_root
from riskfold.sources import schemas
from tests.reference import run_sql


def test_spellings_merge_over_chains_but_not_when_short(spark):
    work_root(spark)
    # Invented spellings: case, spaces, composed letters, and one or two mistyped characters.
    rows = [("Drivers", 1), ("Drivers", 0), (" drivers ", 0), ("Driverz", 1), ("Drivrz", 0), ("Dribrz", 1), ("Pilot", 1), ("Pilots", 0),
            ("Pilotss", 0), ("Café staff", 1), ("Café  Staff", 0), ("Cooks", 0), ("Cook", 1), (None, 1), (None, 0), ("", 0), ("abcdefg", 0),
            ("abcdefxy", 1), ("abcdeyfg", 0), ("abcdexfg", 0)]
    found = segments.merge_spellings(spark.createDataFrame(rows, "o string, y int"), "o", "y").collect()
    got = {tuple(row["spellings"]): (row["value"], row["rows"], row["hits"]) for row in found}
    assert got == {
        (" drivers ", "Dribrz", "Drivers", "Driverz", "Drivrz"): ("Drivers", 6, 3), ("Pilot",): ("Pilot", 1, 1),
        ("Pilots", "Pilotss"): ("Pilots", 2, 0), ("Café  Staff", "Café staff"): ("Café  Staff", 2, 1), ("Cooks",): ("Cooks", 1, 0),
        ("Cook",): ("Cook", 1, 1), (): (None, 2, 1), ("",): ("", 1, 0), ("abcdefg", "abcdexfg", "abcdeyfg"): ("abcdefg", 3, 0), ("abcdefxy",): ("abcdefxy", 1, 1)}


def test_merged_occupations_cover_all_rows(spark, sf001):
    rows = segments.merged_occupation_rates(spark, sf001).collect()
    raw = dict(run_sql(sf001, "SELECT OCCUPATION_TYPE, count(*) FROM loan_applications WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY 1").values.tolist())
    assert sum(row["total_customers"] for row in rows) == run_sql(sf001, "SELECT count(*) AS n FROM loan_applications")["n"][0]
    assert sorted(s for row in rows for s in row["spellings"]) == sorted(raw)
    assert all(row["total_customers"] == sum(raw[s] for s in row["spellings"]) for row in rows if row["occupation"] is not None)


def test_common_combinations_are_complete(spark, sf001):
    mart = run_sql(sf001, RISK_MART_SQL)
    customers, defaults = Counter(), Counter()
    for *values, target in mart[[*MART_CATEGORICALS, "TARGET"]].itertuples(index=False):
        named = [f"{c}={v}" for c, v in zip(MART_CATEGORICALS, values)]
        for size in range(2, 7):
            for some in combinations(named, size):
                customers[tuple(sorted(some))] += 1
                defaults[tuple(sorted(some))] += target
    least = mart["TARGET"].sum() * 5 / 100
    expected = {some: (customers[some], n) for some, n in defaults.items() if n >= least}
    rows = segments.defaulter_attribute_combinations(spark, sf001).collect()
    assert {tuple(row["attributes"]): (row["customers"], row["defaults"]) for row in rows} == expected
    for row in rows:
        assert abs(row["default_rate_percent"] - 100 * row["defaults"] / row["customers"]) < 1e-9
        assert abs(row["lift"] - row["defaults"] / row["customers"] / mart["TARGET"].mean()) < 1e-9


def score_log(spark, rows, folder):
    """Invented scores (id, applicant, model, time, probability) as a table."""
    full = [(i, a, m, at, p, None, "batch") for i, a, m, at, p in rows]
    spark.createDataFrame(full, schemas.SCORE_LOG).write.parquet(f"{folder}/score_log.parquet")


def test_a_new_burst_begins_after_exactly_seven_days(spark, tmp_folder):
    start, week = dt.datetime(2024, 3, 1, 12), dt.timedelta(days=7)
    tick = dt.timedelta(microseconds=1)
    times = [start, start + week - tick, start + 2 * week - tick, start + 2 * week - tick]
    rows = [(i, 1, "m", at, p) for i, (at, p) in enumerate(zip(times, [0.2, 0.6, 0.3, 0.4]))]
    score_log(spark, rows + [rows[0], (9, 2, "m", start, 0.1), (10, 2, "m", start + tick, None)], tmp_folder)
    found = sorted(map(tuple, timelines.repeated_scoring_bursts(spark, tmp_folder).collect()))
    assert found == [(1, "m", times[0], times[1], 2, 0.2, 0.6, True), (1, "m", times[2], times[3], 2, 0.3, 0.4, False)]


def test_rolling_reach_is_near_the_exact_count(spark, sf001):
    scored = defaultdict(set)
    for day, applicant in run_sql(sf001, """SELECT CAST(SCORED_AT AS DATE) AS day, SK_ID_CURR FROM score_log
                                            WHERE DEFAULT_PROBABILITY IS NOT NULL""").itertuples(index=False):
        scored[day.date() if hasattr(day, "date") else day].add(applicant)
    rows = timelines.rolling_scored_applicants(spark, sf001).collect()
    assert len(rows) == (max(scored) - min(scored)).days + 1
    for day, *counts in rows:
        for period, count in zip(timelines.PERIODS, counts):
            exact = len(set().union(*(scored.get(day - dt.timedelta(days=i), set()) for i in range(period))))
            assert abs(count - exact) <= max(1, 0.05 * exact)


def test_any_range_of_days_comes_from_the_stored_summaries(spark, tmp_folder):
    start = dt.datetime(2024, 3, 1, 23)
    score_log(spark, [(i, i % 5, "m", start + dt.timedelta(days=i // 5), 0.5) for i in range(20)], tmp_folder)
    timelines.store_daily_sketches(spark.read.parquet(f"{tmp_folder}/score_log.parquet"), os.path.join(tmp_folder, "days"))
    days = spark.read.parquet(os.path.join(tmp_folder, "days"))
    assert timelines.distinct_between(days, "2024-03-02", "2024-03-04").first()[0] == 5
    assert timelines.distinct_between(days, "2025-01-01", "2025-02-01").first()[0] == 0

"""Label codes, the exact stratified split, scaling and class weights; rows built here."""

from __future__ import annotations

import math

import pytest

from riskfold.operators import preparation


def test_label_codes_follow_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("Unknown",), ("a",), ("B",), ("a",), (" a",)], "c string")
    codes = {r["value"]: r["code"] for r in preparation.label_codes(df, ["c"]).collect()}
    assert codes == {" a": 0, "B": 1, "Unknown": 2, "a": 3, "b": 4}


def test_encode_replaces_strings(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a")], "id int, c string")
    codes = preparation.label_codes(df, ["c"])
    out = {r["id"]: r["c"] for r in preparation.encode(df, codes, ["c"]).collect()}
    assert out == {1: 1, 2: 0}


def test_quotas_use_largest_remainder():
    assert preparation.stratified_quotas({0: 11241, 1: 1029}) == {0: 2248, 1: 206}
    quotas = preparation.stratified_quotas({0: 5, 1: 5})
    assert sum(quotas.values()) == 2 and quotas == {0: 1, 1: 1}
    quotas = preparation.stratified_quotas({0: 3, 1: 3, 2: 1})
    assert sum(quotas.values()) == math.ceil(0.2 * 7)


def test_split_is_exact_complete_and_partition_independent(spark):
    rows = [(i, 1 if i % 13 == 0 else 0, float(i % 7)) for i in range(3000)]
    rows += [rows[5], rows[5]]  # exact copies are separate rows
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, x double")
    a = preparation.stratified_split(df, seed=42)
    b = preparation.stratified_split(df.repartition(11), seed=42)
    counts = {(r["TARGET"], r["split"]): r["count"] for r in a.groupBy("TARGET", "split").count().collect()}
    quotas = preparation.stratified_quotas({0: sum(1 for r in rows if r[1] == 0), 1: sum(1 for r in rows if r[1] == 1)})
    assert counts[(0, "test")] == quotas[0] and counts[(1, "test")] == quotas[1]
    assert a.count() == len(rows)
    key = ["SK_ID_CURR", "TARGET", "x", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))
    other_seed = preparation.stratified_split(df, seed=7).where("split = 'test'").select("SK_ID_CURR").collect()
    assert set(other_seed) != set(a.where("split = 'test'").select("SK_ID_CURR").collect())


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    params = {r["feature"]: r for r in preparation.scaling_parameters(df, ["x", "k"]).collect()}
    assert params["x"]["mean"] == 2.0
    assert (1.0 - 2.0) / params["x"]["scale"] == pytest.approx(-1.224745, abs=1e-6)
    assert params["k"]["scale"] == 1.0


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "TARGET int")
    w = {r["TARGET"]: r["weight"] for r in preparation.balanced_class_weights(df).collect()}
    assert w == {0: 8 / 12, 1: 2.0}


def test_split_handles_a_huge_group_of_copies(spark):
    # Made-up input: one row repeated 2,000 times next to 500 distinct rows, so the
    # copies sit in a single hash bucket that straddles the test quota.
    rows = [(7, 0, 1.0)] * 2000 + [(i, i % 2, float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, x double").repartition(6)
    out, sizes = preparation.stratified_split_with_sizes(df, seed=3)
    got = {(r["TARGET"], r["split"]): r["count"] for r in out.groupBy("TARGET", "split").count().collect()}
    assert got[(0, "test")] == sizes.test[0] and got[(1, "test")] == sizes.test[1]
    assert out.count() == len(rows)
    again = preparation.stratified_split(df.repartition(3), seed=3)
    key = ["SK_ID_CURR", "TARGET", "x", "split"]
    assert sorted(map(tuple, out.select(key).collect())) == sorted(map(tuple, again.select(key).collect()))

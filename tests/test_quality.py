"""Profiling and cleaning on small tables built here."""

from __future__ import annotations

import math

from riskfold.operators import quality


def test_sparse_plan_keeps_exactly_half(spark):
    df = spark.createDataFrame(
        [(1, None, None), (2, None, None), (3, 1.0, None), (4, 2.0, 5.0)], "id long, half double, most double"
    )
    plan = quality.plan_cleaning(df)
    assert plan.dropped == ("most",)
    assert plan.null_counts == {"id": 0, "half": 2, "most": 3}
    rows = {r["column_name"]: r for r in quality.sparse_column_plan(df).collect()}
    assert rows["half"]["dropped"] is False and rows["most"]["dropped"] is True
    assert rows["most"]["null_fraction"] == 0.75


def test_nan_is_not_null_but_is_filled(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.5,)], "x double")
    profile = {r["Column"]: r["Missing_Count"] for r in quality.null_counts(df).collect()}
    assert profile == {"x": 1}
    cleaned = [r[0] for r in quality.clean_applications(df).collect()]
    assert cleaned == [0.0, 0.0, 1.5]


def test_cleaning_fills_by_type_and_leaves_others(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None), (1, 2.0, "a", 7, True)],
        "i int, d double, s string, b bigint, f boolean",
    )
    kinds = {r["column_name"]: r["kind"] for r in quality.schema_profile(df).collect()}
    assert kinds == {"i": "numeric", "d": "numeric", "s": "categorical", "b": "other", "f": "other"}
    plan = quality.plan_cleaning(df)
    assert plan.dropped == ()
    rows = quality.apply_cleaning(df, plan).collect()
    assert tuple(rows[0]) == (0, 0.0, "Unknown", None, None)
    residual = {r["Column"]: r["Missing_Count"] for r in quality.residual_null_audit(quality.apply_cleaning(df, plan)).collect()}
    assert residual == {"b": 1, "f": 1}


def test_strings_are_never_trimmed_or_folded(spark):
    df = spark.createDataFrame([(" Laborers",), ("laborers\t",), (None,)], "s string")
    assert [r[0] for r in quality.clean_applications(df).collect()] == [" Laborers", "laborers\t", "Unknown"]


def test_table_shape(spark):
    df = spark.createDataFrame([(1, 2.0)] * 3, "a int, b double")
    row = quality.table_shape(df).first()
    assert (row["row_count"], row["column_count"]) == (3, 2)
    assert not math.isnan(row["row_count"])

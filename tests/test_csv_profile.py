"""Inferred column types and missing values of CSV files written for the test."""

from __future__ import annotations

from pyspark.sql import types as T

from riskfold.sources.csv_profile import profile_csv


def test_types_missing_values_and_declared_columns(spark, tmp_path):
    # Invented values, among them a quoted line break, a quoted empty field and numbers of several sizes.
    (tmp_path / "a.csv").write_text(
        'n,big,part,yes,at,word,none,mixed\n1,1,1,true,2024-01-02T03:04:05.000006Z,"a, ""b""\nc",,1\n,5000000000,NaN,,,"",,\n')
    (tmp_path / "b.csv").write_text("n,big,part,yes,at,word,none,mixed\n-7,2,2.5,FALSE,2024-01-02T03:04:05.000006Z,,,x\n")
    declared = T.StructType().add("n", T.IntegerType()).add("big", T.IntegerType()).add("at", T.TimestampType()).add("WORD", T.StringType())
    found = profile_csv(spark, str(tmp_path), declared)
    assert (found.row_count, found.column_count) == (3, 8)
    assert [tuple(row) for row in found.columns.orderBy("ordinal").collect()] == [
        (1, "n", "int", 1, True), (2, "big", "bigint", 0, False), (3, "part", "double", 0, False), (4, "yes", "boolean", 1, False),
        (5, "at", "timestamp", 1, True), (6, "word", "string", 1, False), (7, "none", "string", 3, False), (8, "mixed", "string", 1, False)]

"""How jobs look at a table before they run: its real columns, and its version in a fixed number of calls."""

from __future__ import annotations

from riskfold.plans import quality
from riskfold.plans.inputs import table_fingerprint
from riskfold.sources.tables import table_path


def test_schema_profile_reports_the_files_as_they_are(spark, tmp_folder):
    spark.createDataFrame([("1", "x", 2.5)], "SK_ID_CURR string, EXTRA string, AMT_CREDIT double").select(
        "EXTRA", "SK_ID_CURR", "AMT_CREDIT").write.parquet(table_path(tmp_folder, "loan_applications"), mode="errorifexists")
    rows = quality.schema_profile(spark, tmp_folder).collect()
    assert [(row["column_name"], row["data_type"]) for row in rows] == [
        ("EXTRA", "string"), ("SK_ID_CURR", "string"), ("AMT_CREDIT", "double")]


def test_fingerprint_changes_with_the_table(spark, tmp_folder):
    path = f"{tmp_folder}/table"
    spark.range(10).repartition(5).write.parquet(path)
    before = table_fingerprint(spark, path)
    assert len(before) == 3 and before == table_fingerprint(spark, path)
    spark.range(1).write.mode("append").parquet(path)
    assert table_fingerprint(spark, path) != before

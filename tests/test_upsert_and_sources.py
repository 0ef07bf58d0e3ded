"""Keyed upsert, snapshots, CSV quarantine and the optional predictions load; inputs built here."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException

from riskfold.operators.upsert import LatestRows, latest_per_key
from riskfold.sources import csv_ingest
from riskfold.sources.predictions import load_predictions
from riskfold.sources.schemas import PREDICTIONS

SCHEMA = "id long, received timestamp, amount double, note string"


def _ts(day):
    return dt.datetime(2024, 1, day)


ROWS = [
    (1, _ts(1), 10.0, "first"),
    (1, _ts(5), 12.0, "restated"),
    (1, _ts(5), 12.0, "restated"),  # exact copy
    (2, _ts(2), 7.0, None),
    (3, _ts(3), float("nan"), "nan amount"),
    (1, _ts(3), 11.0, "late and older"),
]


def _table(spark, folder):
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(SCHEMA)
    return LatestRows(spark, os.path.join(folder, "current"), schema, ["id"], "received")


def _state(df):
    return sorted((r["id"], r["received"], r["note"]) for r in df.collect())


def test_latest_per_key_keeps_newest(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _state(latest_per_key(df, ["id"], "received")) == [
        (1, _ts(5), "restated"), (2, _ts(2), None), (3, _ts(3), "nan amount")
    ]


@pytest.mark.parametrize("split", [[6], [1, 5], [3, 3], [1, 1, 1, 1, 1, 1]])
def test_batches_in_any_split_and_reruns_give_one_table(spark, tmp_folder, split):
    table = _table(spark, tmp_folder)
    start = 0
    for size in split:
        batch = spark.createDataFrame(ROWS[start:start + size], SCHEMA)
        table.merge(batch)
        table.merge(batch)  # rerunning a merged batch changes nothing
        start += size
    once = latest_per_key(spark.createDataFrame(ROWS, SCHEMA), ["id"], "received")
    assert _state(table.read()) == _state(once)


def test_older_row_never_replaces_newer(spark, tmp_folder):
    table = _table(spark, tmp_folder)
    table.merge(spark.createDataFrame([ROWS[1]], SCHEMA))
    table.merge(spark.createDataFrame([ROWS[0], ROWS[5]], SCHEMA))
    assert _state(table.read()) == [(1, _ts(5), "restated")]


def test_writers_at_once_lose_nothing(spark, tmp_folder):
    batches = [spark.createDataFrame([row, (10 + i, _ts(1), 1.0, "own")], SCHEMA) for i, row in enumerate(ROWS)]
    with ThreadPoolExecutor(len(batches)) as writers:
        list(writers.map(lambda batch: _table(spark, tmp_folder).merge(batch), batches))
    expected = latest_per_key(spark.createDataFrame(ROWS, SCHEMA), ["id"], "received")
    assert _state(_table(spark, tmp_folder).read()) == _state(expected) + [(10 + i, _ts(1), "own") for i in range(len(ROWS))]


def test_compacting_keeps_the_rows_and_goes_on(spark, tmp_folder):
    table = _table(spark, tmp_folder)
    assert table.read().count() == 0
    for row in ROWS:
        table.merge(spark.createDataFrame([row], SCHEMA))
    smaller = table.compact(os.path.join(tmp_folder, "compacted"))
    assert _state(smaller.read()) == _state(table.read())
    smaller.merge(spark.createDataFrame([(2, _ts(9), 7.5, "newer")], SCHEMA))
    assert _state(smaller.read())[1] == (2, _ts(9), "newer")


def test_csv_ingest_quarantines_bad_lines(spark, tmp_folder):
    src = os.path.join(tmp_folder, "csv")
    os.makedirs(src)
    # Made-up delivery: two good records (one spans two lines), one short line, one bad number.
    with open(os.path.join(src, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write('id,received,amount,note\n')
        f.write('1,2024-01-01T10:00:00.123456Z,1.5,"a, ""quoted""\nline"\n')
        f.write('2,2024-01-02T00:00:00+00:00,NaN, Drivers\t\n')
        f.write('3,2024-01-03T00:00:00Z\n')
        f.write('4,2024-01-04T00:00:00Z,abc,x\n')
    from pyspark.sql.types import StructType

    result = csv_ingest.ingest_csv(spark, src, StructType.fromDDL(SCHEMA), os.path.join(tmp_folder, "q"))
    rows = sorted(result.rows.collect())
    assert [r["id"] for r in rows] == [1, 2]
    assert rows[0]["note"] == 'a, "quoted"\nline' and rows[1]["note"] == " Drivers\t"
    assert rows[0]["received"] == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert rows[1]["amount"] != rows[1]["amount"]  # NaN survives
    assert (result.loaded, result.quarantined) == (2, 2)
    bad = spark.read.parquet(result.quarantine_path).collect()
    assert sorted(r["line_text"].split(",")[0] for r in bad) == ["3", "4"]
    assert all(r["file_name"].endswith("part-0.csv") for r in bad)


def test_predictions_optional(spark, tmp_folder):
    missing, available = load_predictions(spark, os.path.join(tmp_folder, "nothing-here"))
    assert available is False and missing.count() == 0
    assert missing.columns == ["SK_ID_CURR", "Actual_TARGET", "Predicted_TARGET", "Default_Probability", "available"]
    path = os.path.join(tmp_folder, "preds")
    row = (1, 1.0, 2.0, 3.0, 30, 1, 2.0, 3.0, 0, 1, 2, 3, 4, 5, 1, 1, 0.9)
    spark.createDataFrame([row], PREDICTIONS).write.parquet(path)
    found, available = load_predictions(spark, path)
    assert available is True and [tuple(r) for r in found.collect()] == [(1, 1, 1, 0.9, True)]
    broken = os.path.join(tmp_folder, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("not parquet")  # made-up corrupt file
    with pytest.raises(Exception) as err:
        load_predictions(spark, broken)[0].collect()
    assert not isinstance(err.value, AnalysisException) or err.value.getCondition() != "PATH_NOT_FOUND"

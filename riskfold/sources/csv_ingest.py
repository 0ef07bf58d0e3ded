"""Headered CSV ingest with a declared schema and a quarantine for lines that do not parse.

The reader runs in PERMISSIVE mode with a corrupt-record column: a record with
the wrong number of fields, or a value that does not parse in a typed column,
keeps its raw text there.  Such records go whole to the quarantine together
with the file they came from (``_metadata.file_path``); all other records are
the output, typed by the schema.  Quoted fields may hold commas, quotes and
line breaks (``multiLine``), so each file is read by one task: deliver many
files rather than one huge one.

An empty field is null, and a quoted empty field ``""`` is an empty string.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.columns import quote
from riskfold.sources import snapshots

CORRUPT = "__corrupt_record"

#: Stands for a quoted empty field while Spark reads, which would otherwise take it for null.
EMPTY = f"empty {uuid.uuid4().hex}"

READ_OPTIONS = {
    "emptyValue": EMPTY,
    "header": "true",
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "escape": '"',
    "nanValue": "NaN",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass
class IngestResult:
    rows: DataFrame
    quarantine_path: str
    loaded: int
    quarantined: int


def restore_empty(df: DataFrame) -> DataFrame:
    """Empty strings in the place of the mark that ``READ_OPTIONS`` gives them."""
    return df.select(*[
        F.when(F.col(quote(f.name)) == EMPTY, "").otherwise(F.col(quote(f.name))).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(quote(f.name)) for f in df.schema
    ])


def read_csv_with_quarantine(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(rows, bad)``: typed rows, and ``(file_name, line_text)`` for records that did not parse."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = (
        spark.read.schema(with_corrupt).options(**READ_OPTIONS)
        .option("columnNameOfCorruptRecord", CORRUPT).csv(path)
        .withColumn("__file", F.col("_metadata.file_path"))
    )
    # Materialise once: Spark does not allow a query over the corrupt-record column alone.
    parsed = raw.checkpoint(eager=True)
    rows = restore_empty(parsed.where(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields]))
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select(
        F.col("__file").alias("file_name"), F.col(CORRUPT).alias("line_text")
    )
    return rows, bad


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, quarantine_base: str) -> IngestResult:
    """Load CSV files under ``path``; publish unparsable lines under ``quarantine_base``."""
    rows, bad = read_csv_with_quarantine(spark, path, schema)
    counts = rows.agg(F.count(F.lit(1))).first()[0], bad.agg(F.count(F.lit(1))).first()[0]
    where = snapshots.publish(bad, quarantine_base)
    return IngestResult(rows, where, int(counts[0]), int(counts[1]))

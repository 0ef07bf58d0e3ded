"""A first look at CSV files whose schema nobody declared."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.columns import quote
from riskfold.sources.csv_ingest import READ_OPTIONS
from riskfold.sources.tables import read_csv_inferred

#: What Spark may infer, by the names of the report; whole numbers beyond 64 bits count as fractions, plain dates as text.
TYPES = {"int": "int", "bigint": "bigint", "double": "double", "boolean": "boolean", "timestamp": "timestamp",
         "timestamp_ntz": "timestamp", "decimal": "double"}


@dataclass(frozen=True)
class CsvProfile:
    """One row per column (ordinal, column_name, inferred_type, missing_count, as_declared), and the table's size."""

    columns: DataFrame
    row_count: int
    column_count: int


def profile_csv(spark: SparkSession, path: str, declared: T.StructType) -> CsvProfile:
    """Infer the type of every column of headered CSV files and count its missing values.

    A value is missing when its field is empty and not quoted.  ``as_declared``
    says whether ``declared`` has a column of exactly that name and type.  A
    column without values is text.  The files are read twice: for the types, and
    for the counts.
    """
    inferred = read_csv_inferred(spark, path).schema
    names = inferred.names
    as_text = T.StructType([T.StructField(name, T.StringType()) for name in names])
    text = spark.read.schema(as_text).options(**READ_OPTIONS).csv(path)
    counts = text.agg(F.count(F.lit(1)), *[F.count(quote(name)) for name in names]).first()
    known = {field.name: field.dataType.simpleString() for field in declared}
    rows = []
    for place, (field, present) in enumerate(zip(inferred, counts[1:]), 1):
        kind = TYPES.get(field.dataType.simpleString().split("(")[0], "string")
        rows.append((place, field.name, kind, counts[0] - present, known.get(field.name) == kind))
    columns = spark.createDataFrame(rows, "ordinal int, column_name string, inferred_type string, missing_count bigint, as_declared boolean")
    return CsvProfile(columns, counts[0], len(names))

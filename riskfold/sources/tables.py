"""Readers for the input tables.

Each table is a Parquet file or folder ``<folder>/<name>.parquet`` read with its
declared schema, so a scan never pays for schema inference and every later
filter and projection reaches the Parquet reader (``PushedFilters`` and a pruned
``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def loan_applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_applications")


def score_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_log")


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_versions")


def filter_selections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "filter_selections")


def catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog, by (qualified) name."""
    return spark.table(name)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV read with schema inference (an extra pass over the data; prefer a declared schema)."""
    return spark.read.options(header="true", inferSchema="true", multiLine="true", escape='"').csv(path)


def register_views(spark: SparkSession, folder: str, names=("loan_applications", "score_log",
                                                            "model_versions", "filter_selections")) -> None:
    """Expose the input tables to SQL as temporary views named after the tables."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)

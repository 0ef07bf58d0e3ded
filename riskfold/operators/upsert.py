"""A table with one row per key, fed by appended batches.

Batches are written as they come; the latest row of each key is chosen when the
table is read.  That choice does not depend on order or repetition, so late
batches, a batch written again after a crash, and several writers at once all
lead to the same table.  ``compact`` writes the reduced rows to a new table when
the batches have grown many.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfold.sources import files


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (then greatest other values).

    A ``max`` over a struct led by ``order`` is an ordinary aggregate with
    map-side combining: a key holding a large share of the rows is reduced in
    every map task before the shuffle, never gathered into one task.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    reduced = df.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("__l"))
    return reduced.select(*keys, *[F.col(f"__l.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)


class LatestRows:
    """The latest row (greatest ``order``) of each key among all batches under the folder ``base``."""

    def __init__(self, spark: SparkSession, base: str, schema: StructType, keys: list[str], order: str):
        self.spark, self.base, self.schema, self.keys, self.order = spark, base.rstrip("/"), schema, keys, order

    def merge(self, batch: DataFrame) -> None:
        """Add a batch, reduced to the latest row of each of its keys."""
        rows = latest_per_key(batch.select(*self.schema.names), self.keys, self.order)
        rows.write.parquet(f"{self.base}/batch={uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """The table as of now; empty before the first batch."""
        if not files.exists(self.spark, self.base):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(self.base).select(*self.schema.names)
        return latest_per_key(rows, self.keys, self.order)

    def compact(self, base: str) -> LatestRows:
        """The same table under a new folder, as a single batch."""
        compacted = LatestRows(self.spark, base, self.schema, self.keys, self.order)
        compacted.merge(self.read())
        return compacted

"""Join helpers.

``stored_lookup`` writes a small side (an aggregate, a lookup list) to the
shared work folder and reads it back.  It is computed once, its lineage is cut,
and Spark knows its size in bytes: a side within
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, a larger one is joined
by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskfold.session import run_id, work_path


def stored_lookup(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, so that joins with it are planned by its size in bytes."""
    path = work_path(df.sparkSession, "lookups", run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

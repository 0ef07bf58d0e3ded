"""Exact ranks of values in tables of any size.

Values are counted first, so a value with many rows is one row.  The counts are
dealt out by range, summed within each range, and shifted by the totals of the
ranges before it; no group is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.columns import quote
from riskfold.functions.joins import stored_lookup
from riskfold.session import work_root


def running_totals(counts: DataFrame, group: list[str], value: str, totals: dict[str, str]) -> DataFrame:
    """``counts`` with, for each column of ``totals``, its sum over the smaller values of the same group.

    ``counts`` has one row for each group and value; ``totals`` maps its columns
    to the names of the sums.
    """
    work_root(counts.sparkSession)
    ranged = counts.repartitionByRange(*group, value).withColumn("__part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(*group, "__part").agg(*[F.sum(c).alias(f"__{c}") for c in totals])
    shifts = parts.select(*group, "__part", *[F.coalesce(F.sum(f"__{c}").over(before), F.lit(0)).alias(f"__{c}") for c in totals])
    within = Window.partitionBy("__part", *group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({name: F.coalesce(F.sum(c).over(within), F.lit(0)) for c, name in totals.items()})
    return local.join(stored_lookup(shifts), [*group, "__part"]).select(
        *counts.columns, *[(F.col(name) + F.col(f"__{c}")).alias(name) for c, name in totals.items()])


def column_values(rows: DataFrame, columns, **sums) -> DataFrame:
    """One row for each column and value of it: column_name, value, rows, and a sum for each of ``sums``."""
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).cast("double").alias("value")) for c in columns]))
    kept = rows.select(pairs, *[column.alias(name) for name, column in sums.items()])
    return kept.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(name).alias(name) for name in sums])

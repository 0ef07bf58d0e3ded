"""Profiling and cleaning of the raw applications table.

The null profile of every column is one aggregate over one scan (``count_if``
per column), not one job per column.  Cleaning is split in two: computing a
:class:`CleaningPlan` runs that one aggregate; applying the plan is a pure
projection that Catalyst fuses into whatever reads the cleaned table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.columns import quote

NUMERIC = "numeric"
CATEGORICAL = "categorical"
OTHER = "other"

# Types cleaning fills with 0 (nulls and NaN) and with "Unknown".  bigint, boolean,
# decimal and timestamp columns are deliberately left alone.
NUMERIC_TYPES = (T.IntegerType, T.FloatType, T.DoubleType)
CATEGORICAL_TYPES = (T.StringType,)
DEFAULT_MAX_NULL_FRACTION = 0.5
UNKNOWN = "Unknown"


def column_kind(data_type: T.DataType) -> str:
    if isinstance(data_type, NUMERIC_TYPES):
        return NUMERIC
    if isinstance(data_type, CATEGORICAL_TYPES):
        return CATEGORICAL
    return OTHER


def schema_profile(df: DataFrame) -> DataFrame:
    """``(ordinal, column_name, data_type, kind)`` for every column; metadata only, no scan."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), column_kind(f.dataType))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, kind string"
    )


def table_shape(df: DataFrame) -> DataFrame:
    """``(row_count, column_count)`` of a table in one aggregate."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int")
    )


def _null_count_row(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = df.columns if columns is None else columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(quote(c)).isNull()).alias(c) for c in cols]
    return df.agg(*aggs)


def null_counts(df: DataFrame) -> DataFrame:
    """``(Column, Missing_Count)`` for every column, in column order.  NaN is not null."""
    cols = df.columns
    wide = _null_count_row(df).drop("__rows")
    return _unpivot_counts(wide, cols)


def _unpivot_counts(wide: DataFrame, cols: list[str]) -> DataFrame:
    stack = F.inline(
        F.array(*[
            F.struct(F.lit(c).alias("Column"), F.col(quote(c)).cast("long").alias("Missing_Count"))
            for c in cols
        ])
    )
    return wide.select(stack)


def columns_with_nulls(profile: DataFrame) -> DataFrame:
    """Profile rows with at least one null."""
    return profile.where(F.col("Missing_Count") > 0)


def sparse_column_plan(df: DataFrame, max_null_fraction: float = DEFAULT_MAX_NULL_FRACTION) -> DataFrame:
    """``(column_name, null_count, null_fraction, dropped)``.

    A column is dropped when its null count is strictly greater than
    ``max_null_fraction`` of the rows, so a column exactly half null stays.
    """
    cols = df.columns
    wide = _null_count_row(df)
    stack = F.inline(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).cast("long").alias("null_count"))
            for c in cols
        ])
    )
    return (
        wide.select(F.col("__rows"), stack)
        .withColumn("null_fraction", F.try_divide(F.col("null_count").cast("double"), F.col("__rows")))
        .withColumn("dropped", F.col("null_count") > F.col("__rows") * F.lit(max_null_fraction))
        .drop("__rows")
    )


@dataclass(frozen=True)
class CleaningPlan:
    """What cleaning does to a table: columns dropped and columns filled."""

    row_count: int
    null_counts: dict[str, int]
    dropped: tuple[str, ...]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def kept(self) -> tuple[str, ...]:
        return tuple(c for c in self.null_counts if c not in self.dropped)


def plan_cleaning(
    df: DataFrame,
    max_null_fraction: float = DEFAULT_MAX_NULL_FRACTION,
    columns: list[str] | None = None,
) -> CleaningPlan:
    """Profile ``df`` (one aggregate, one scan) and decide what cleaning drops and fills.

    ``columns`` limits the profile to those columns, so a job that reads only a
    few columns pays for a pruned scan.
    """
    cols = df.columns if columns is None else list(columns)
    row = _null_count_row(df, cols).first()
    total = int(row["__rows"])
    counts = {c: int(row[c]) for c in cols}
    dropped = tuple(c for c in cols if counts[c] > total * max_null_fraction)
    types = {f.name: f.dataType for f in df.schema.fields}
    kept = [c for c in cols if c not in dropped]
    numeric = tuple(c for c in kept if column_kind(types[c]) == NUMERIC)
    categorical = tuple(c for c in kept if column_kind(types[c]) == CATEGORICAL)
    return CleaningPlan(total, counts, dropped, numeric, categorical)


def fill_nulls(df: DataFrame, numeric: list[str] | tuple[str, ...], categorical: list[str] | tuple[str, ...],
               numeric_value: float = 0, categorical_value: str = UNKNOWN) -> DataFrame:
    """Nulls and NaN in ``numeric`` become 0; nulls in ``categorical`` become ``"Unknown"``."""
    out = df
    if numeric:
        out = out.fillna(numeric_value, subset=list(numeric))
    if categorical:
        out = out.fillna(categorical_value, subset=list(categorical))
    return out


def numeric_and_categorical(df: DataFrame, columns: list[str] | None = None) -> tuple[list[str], list[str]]:
    """Column names of ``df`` (or of ``columns``) that cleaning fills, by kind."""
    wanted = None if columns is None else set(columns)
    numeric, categorical = [], []
    for f in df.schema.fields:
        if wanted is not None and f.name not in wanted:
            continue
        kind = column_kind(f.dataType)
        if kind == NUMERIC:
            numeric.append(f.name)
        elif kind == CATEGORICAL:
            categorical.append(f.name)
    return numeric, categorical


def apply_cleaning(df: DataFrame, plan: CleaningPlan) -> DataFrame:
    """Drop the plan's sparse columns and fill the rest; a projection, no scan."""
    return fill_nulls(df.drop(*plan.dropped), plan.numeric, plan.categorical)


def clean_applications(df: DataFrame, max_null_fraction: float = DEFAULT_MAX_NULL_FRACTION) -> DataFrame:
    """Profile, drop sparse columns and fill nulls.  Runs the one profiling aggregate."""
    return apply_cleaning(df, plan_cleaning(df, max_null_fraction))


def residual_null_audit(clean: DataFrame) -> DataFrame:
    """Columns of a cleaned table that still hold nulls, with counts."""
    return columns_with_nulls(null_counts(clean))

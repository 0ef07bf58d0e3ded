"""Monotone fits: the rising (or falling) function nearest to observed rates, and what follows from it.

``score_curves`` calibrates model scores with Spark ML's isotonic regression.
``monotone_bins`` cuts a numeric column into bins whose default rates run one way.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.operators.ranks import column_values, running_totals

GROUPS = 20


def monotone_blocks(hits: list[int], sizes: list[int], rising: bool = True) -> tuple[list[int], Fraction]:
    """Pool neighbouring groups until their rates run one way: groups in each block, and the squared error.

    This is the monotone least-squares fit of the rates, weighted by size.  Equal
    fitted rates make one block.  The error leaves out what no fit can change.
    """
    blocks: list[list[int]] = []  # hits, size, groups
    for hit, size in zip(hits, sizes):
        blocks.append([hit, size, 1])
        while len(blocks) > 1:
            (a, n, _), (b, m, _) = blocks[-2:]
            if (a * m < b * n) if rising else (a * m > b * n):
                break
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last)]
    error = sum(Fraction(h * h, n) for h, n in zip(hits, sizes)) - sum(Fraction(h * h, n) for h, n, _ in blocks)
    return [groups for _, _, groups in blocks], error


def monotone_bins(rows: DataFrame, columns, label: str = "TARGET", groups: int = GROUPS) -> DataFrame:
    """Bins of each numeric column whose default rates rise or fall all along.

    Returns column_name, bin_no, lower_bound, upper_bound, customers, defaults.
    The values are first cut into up to ``groups`` groups of equal size, equal
    values staying together; neighbours are then merged as in the better of the
    rising and the falling fit.  Null values form bin 0.  Only the groups, at
    most ``groups`` for each column, reach the driver.
    """
    values = column_values(rows, columns, defaults=F.col(label).cast("long"))
    known = running_totals(values.filter("value is not null"), ["column_name"], "value", {"rows": "below"})
    sizes = values.filter("value is not null").groupBy("column_name").agg(F.sum("rows").alias("all_rows"))
    place = F.least(F.lit(groups - 1), F.expr(f"({groups} * below) div all_rows"))
    cut = known.join(F.broadcast(sizes), "column_name").groupBy("column_name", place.alias("place"))
    found = cut.agg(F.min("value"), F.max("value"), F.sum("rows"), F.sum("defaults")).orderBy("column_name", "place").collect()
    missing = values.filter("value is null").select("column_name", "rows", "defaults").collect()
    bins = [(name, 0, None, None, count, defaults) for name, count, defaults in missing]
    for column in columns:
        parts = [tuple(row)[2:] for row in found if row["column_name"] == column]
        hits, sizes_ = [part[3] for part in parts], [part[2] for part in parts]
        (up, up_error), (down, down_error) = monotone_blocks(hits, sizes_), monotone_blocks(hits, sizes_, rising=False)
        start = 0
        for number, width in enumerate(up if up_error <= down_error else down, 1):
            some = parts[start:start + width]
            start += width
            bins.append((column, number, some[0][0], some[-1][1], sum(p[2] for p in some), sum(p[3] for p in some)))
    return rows.sparkSession.createDataFrame(
        bins, "column_name string, bin_no int, lower_bound double, upper_bound double, customers bigint, defaults bigint")


def score_curves(histogram: DataFrame, group: str, score: str) -> dict[str, tuple[list[float], list[float]]]:
    """For each value of ``group`` its calibration curve: scores in ascending order and the probability at each.

    ``histogram`` has one row for each group and score, with the columns pos and
    neg.  Each curve comes from Spark ML's isotonic regression, which pools the
    scores where they lie; only the corners of the fitted curve reach the driver.
    """
    size = F.col("pos") + F.col("neg")
    points = histogram.filter(size > 0).select(
        group, F.col(score).alias("score"), (F.col("pos") / size).alias("rate"), size.cast("double").alias("size")).persist()
    curves = {}
    try:
        for (name,) in points.select(group).distinct().collect():
            fitted = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="size").fit(points.filter(F.col(group) == name))
            curves[name] = (fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist())
    finally:
        points.unpersist()
    return curves


def calibrated(curves: dict[str, tuple[list[float], list[float]]], group: str, score: str) -> Column:
    """The curve's value at each score: straight lines between its corners, level beyond its ends, null without a curve."""
    def values(groups: pd.Series, scores: pd.Series) -> pd.Series:
        result = pd.Series(np.nan, index=scores.index)
        for name, some in scores.groupby(groups):
            if name in curves:
                result[some.index] = np.interp(some, *curves[name])
        return result.astype(object).where(result.notna(), None)

    values.__annotations__ = {"groups": pd.Series, "scores": pd.Series, "return": pd.Series}
    return F.pandas_udf(values, "double")(F.col(group), F.col(score))

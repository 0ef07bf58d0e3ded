"""The dashboard's figures, all from a mart that is stored once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions.joins import stored_lookup
from riskfold.functions.rates import exact_sum, percent_2dp, rounded_mean
from riskfold.operators.hypothesis import SIGNIFICANT, hypothesis_summary
from riskfold.operators.selections import SEGMENT_COLUMNS
from riskfold.plans.inputs import RISK_MART_SQL
from riskfold.plans.pipelines import build_risk_mart
from riskfold.sources.predictions import load_predictions

TOP_OCCUPATIONS = 15


def _named(figures: dict[str, Column]) -> Column:
    """One row for each figure of an aggregated row."""
    return F.inline(F.array(*[
        F.struct(F.lit(item).alias("item"), value.cast("double").alias("value")) for item, value in figures.items()]))


def mart_figures(mart: DataFrame) -> DataFrame:
    """``(panel, item, value)``: portfolio figures, status counts and default rates per segment, from one scan."""
    status = F.when(F.col("TARGET") == 1, "Default").otherwise("Non-Default")
    keys = {"portfolio": F.lit("all"), "status": status, **{c: F.col(c) for c in SEGMENT_COLUMNS}}
    pairs = F.inline(F.array(*[F.struct(F.lit(p).alias("panel"), k.alias("item")) for p, k in keys.items()]))
    sums = stored_lookup(mart.select("TARGET", "AMT_CREDIT", pairs).groupBy("panel", "item").agg(
        F.count(F.lit(1)).alias("n"), F.sum("TARGET").alias("defaults"), exact_sum("AMT_CREDIT").alias("credit")))
    portfolio = sums.where("panel = 'portfolio'").select("panel", _named({
        "Total Customers": F.col("n"), "Default Customers": F.col("defaults"), "Default Rate (%)": percent_2dp("defaults", "n"),
        "Average Credit": rounded_mean("credit", "n"),
    }))
    counts = sums.where("panel = 'status'").select("panel", "item", F.col("n").cast("double").alias("value"))
    rates = sums.where(~F.col("panel").isin("portfolio", "status")).select(
        "panel", "item", (F.lit(100.0) * F.col("defaults") / F.col("n")).alias("value"))
    place = F.row_number().over(Window.partitionBy("panel").orderBy(F.desc("value"), "item"))
    rates = rates.withColumn("place", place).where(
        (F.col("panel") != "OCCUPATION_TYPE") | (F.col("place") <= TOP_OCCUPATIONS)).drop("place")
    return portfolio.unionByName(counts).unionByName(rates)


def prediction_figures(spark: SparkSession, path: str | None) -> DataFrame:
    """Whether a predictions folder exists, and if so its records, predicted defaulters and mean probability."""
    rows, available = load_predictions(spark, path) if path else (None, False)
    known = spark.createDataFrame([("predictions", "available", float(available))], "panel string, item string, value double")
    if not available:
        return known
    sums = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("Predicted_TARGET"), F.lit(0)).alias("defaulters"),
                    exact_sum("Default_Probability").alias("total"))
    return known.unionByName(sums.select(F.lit("predictions").alias("panel"), _named({
        "Prediction Records": F.col("n"), "Predicted Defaulters": F.col("defaulters"),
        "Avg Default Probability (%)": rounded_mean("total", "n", 2, 100),
    })))


def dashboard_refresh(spark: SparkSession, folder: str, predictions: str | None = None) -> DataFrame:
    """Store the mart of the applications in a folder and take every figure of the dashboard from it."""
    mart = build_risk_mart(spark, folder)
    tests = hypothesis_summary(mart).select(
        F.lit("significance").alias("panel"), F.col("Test").alias("item"),
        (F.col("Result") == SIGNIFICANT).cast("double").alias("value"))
    return mart_figures(mart).unionByName(tests).unionByName(prediction_figures(spark, predictions))


# Reference SQL (DuckDB) of the figures that need no test of significance; the tests compare the job with it.
MART_FIGURES_SQL = f"""
WITH mart AS ({RISK_MART_SQL})
SELECT 'portfolio' AS panel, 'Total Customers' AS item, CAST(count(*) AS DOUBLE) AS value FROM mart
UNION ALL SELECT 'portfolio', 'Default Customers', sum(TARGET) FROM mart
UNION ALL SELECT 'portfolio', 'Default Rate (%)', round(100 * avg(TARGET), 2) FROM mart
UNION ALL SELECT 'portfolio', 'Average Credit', round(avg(AMT_CREDIT), 2) FROM mart
UNION ALL SELECT 'status', CASE TARGET WHEN 1 THEN 'Default' ELSE 'Non-Default' END, count(*) FROM mart GROUP BY 2
""" + "".join(f"""UNION ALL SELECT '{c}', {c}, 100 * avg(TARGET) FROM mart GROUP BY {c}
""" for c in SEGMENT_COLUMNS if c != "OCCUPATION_TYPE") + f"""
UNION ALL (SELECT 'OCCUPATION_TYPE', OCCUPATION_TYPE, 100 * avg(TARGET) FROM mart GROUP BY OCCUPATION_TYPE
           ORDER BY 3 DESC, 2 LIMIT {TOP_OCCUPATIONS})
"""

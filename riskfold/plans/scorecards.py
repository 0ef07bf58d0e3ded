"""Scores made readable: a scorecard of the application figures, calibrated probabilities, confidence in a model's AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import evaluation as ev
from riskfold.operators.monotone import calibrated, monotone_bins, score_curves
from riskfold.operators.ranks import running_totals
from riskfold.plans.inputs import risk_mart
from riskfold.plans.scoring import latest_scores
from riskfold.sources import tables

FIGURES = ("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AGE_YEARS", "EMPLOYMENT_YEARS",
           "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO")
#: Standard errors on each side of a 95 % confidence interval.
WIDTH_95 = 1.96


def default_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Bins of each numeric mart column whose default odds run one way, with each bin's weight of evidence.

    The weight compares the bin's share of repaid loans with its share of
    defaults: above 0 the bin is safer than the portfolio, below 0 riskier.
    """
    mart = risk_mart(spark, folder)
    bins = monotone_bins(mart, FIGURES)
    whole = bins.filter(F.col("column_name") == FIGURES[0]).agg(
        F.sum("customers").alias("all_customers"), F.sum("defaults").alias("all_defaults")).first()
    if whole["all_customers"] is None:
        return bins.withColumn("weight_of_evidence", F.lit(None).cast("double"))
    good = (F.col("customers") - F.col("defaults") + 0.5) / (whole["all_customers"] - whole["all_defaults"] + 0.5)
    bad = (F.col("defaults") + 0.5) / (whole["all_defaults"] + 0.5)
    return bins.withColumn("weight_of_evidence", F.log(good / bad))


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every applicant's latest score under each model, with the share of defaults to expect at that score.

    Each model has its own curve: the non-decreasing one nearest to the observed
    outcomes.  A model without known outcomes has none.
    """
    outcomes = ev.score_histogram(ev.evaluation_rows(tables.score_log(spark, folder)), ["MODEL_VERSION"])
    curves = score_curves(outcomes, "MODEL_VERSION", ev.SCORE)
    return latest_scores(spark, folder).select(
        "SK_ID_CURR", "MODEL_VERSION", "SCORE_ID", ev.SCORE,
        calibrated(curves, "MODEL_VERSION", ev.SCORE).alias("calibrated_probability"))


def auc_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's ROC area with its 95 % confidence interval.

    For every defaulter, take the share of other applicants who score lower; for
    every other applicant, the share of defaulters who score higher.  How much
    these shares vary tells how far the area may be off.  A class with a single
    row says nothing about that, so the interval is then the whole range.
    """
    counts = ev.score_histogram(ev.evaluation_rows(tables.score_log(spark, folder)), ["MODEL_VERSION"])
    ranked = running_totals(counts, ["MODEL_VERSION"], ev.SCORE, {"pos": "pos_below", "neg": "neg_below"})
    sizes = counts.groupBy("MODEL_VERSION").agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    rows = ranked.join(F.broadcast(sizes), "MODEL_VERSION").filter("positives > 0 and negatives > 0")
    lower = (F.col("neg_below") + F.col("neg") / 2) / F.col("negatives")
    higher = (F.col("positives") - F.col("pos_below") - F.col("pos") / 2) / F.col("positives")
    sums = rows.groupBy("MODEL_VERSION", "positives", "negatives").agg(
        F.sum(F.col("pos") * lower).alias("a"), F.sum(F.col("pos") * lower * lower).alias("aa"),
        F.sum(F.col("neg") * higher).alias("b"), F.sum(F.col("neg") * higher * higher).alias("bb"))

    def variance(total: str, squares: str, size: str):
        """Of the mean, from sums; null for one row."""
        n = F.col(size)
        return F.greatest(F.try_divide(F.col(squares) - F.col(total) * F.col(total) / n, n - 1), F.lit(0.0)) / n

    area = F.col("a") / F.col("positives")
    known = sums.select("MODEL_VERSION", "positives", "negatives", area.alias("auc"), "a",
                        F.when((F.col("positives") > 1) & (F.col("negatives") > 1), WIDTH_95 * F.sqrt(
                            variance("a", "aa", "positives") + variance("b", "bb", "negatives"))).otherwise(1.0).alias("reach"))
    return known.select("MODEL_VERSION", "positives", "negatives", "auc",
                        F.greatest(F.col("auc") - F.col("reach"), F.lit(0.0)).alias("auc_low"),
                        F.least(F.col("auc") + F.col("reach"), F.lit(1.0)).alias("auc_high"))

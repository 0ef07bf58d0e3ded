"""Jobs that judge the registered models' decisions: swaps between two models, and fairness between groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions import bands
from riskfold.functions.rates import exact_sum
from riskfold.operators import evaluation as ev
from riskfold.plans.scoring import LATEST_SCORES_SQL, current_rows, latest_scores
from riskfold.sources import tables


def decisions(spark: SparkSession, folder: str) -> DataFrame:
    """``(SK_ID_CURR, MODEL_VERSION, flagged)``: each registered model's decision on its latest score of an applicant."""
    limits = tables.model_versions(spark, folder).select("MODEL_VERSION", "DECISION_THRESHOLD")
    return latest_scores(spark, folder).join(limits, "MODEL_VERSION").select(
        "SK_ID_CURR", "MODEL_VERSION", (F.col(ev.SCORE) >= F.col("DECISION_THRESHOLD")).alias("flagged"))


def challenger_swap_sets(spark: SparkSession, folder: str) -> DataFrame:
    """For every two models, the applicants that both, one or neither would flag, and how they turned out.

    Applicants are first counted by the pattern of all their decisions.  There
    are few patterns, and only those are taken apart into pairs of models.
    """
    applications = tables.loan_applications(spark, folder).select("SK_ID_CURR", "TARGET", "AMT_CREDIT", "RECEIVED_AT")
    outcome = current_rows(applications).select("SK_ID_CURR", "TARGET", "AMT_CREDIT", F.lit(1).alias("known"))
    patterns = decisions(spark, folder).groupBy("SK_ID_CURR").agg(
        F.sort_array(F.collect_list(F.struct(F.col("MODEL_VERSION").alias("version"), "flagged"))).alias("pattern"))
    counted = patterns.where(F.size("pattern") > 1).join(outcome, "SK_ID_CURR", "left").groupBy("pattern").agg(
        F.count(F.lit(1)).alias("applicants"), F.count("known").alias("known"),
        F.count_if(F.col("TARGET") == 1).alias("defaults"), exact_sum("AMT_CREDIT").alias("credit"))
    pairs = (counted.withColumn("a", F.explode("pattern")).withColumn("b", F.explode("pattern"))
             .where(F.col("a.version") < F.col("b.version")))
    swap = (F.when(F.col("a.flagged") & F.col("b.flagged"), "both").when(F.col("a.flagged"), "only_a")
            .when(F.col("b.flagged"), "only_b").otherwise("neither"))
    sums = pairs.groupBy(F.col("a.version").alias("version_a"), F.col("b.version").alias("version_b"), swap.alias("swap_set")).agg(
        *[F.sum(c).alias(c) for c in ("applicants", "known", "defaults", "credit")])
    return sums.select(
        "version_a", "version_b", "swap_set", "applicants", "known", "defaults",
        F.try_divide(F.lit(100.0) * F.col("defaults"), F.col("known")).alias("default_rate_percent"),
        F.col("credit").cast("double").alias("total_credit"))


def fair_lending_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each model, how often it clears and misjudges the applicants of each gender and age group."""
    applications = tables.loan_applications(spark, folder).select(
        "SK_ID_CURR", "TARGET", "CODE_GENDER", "DAYS_BIRTH", "RECEIVED_AT")
    people = current_rows(applications).select(
        "SK_ID_CURR", "TARGET", F.col("CODE_GENDER").alias("gender"), bands.age_group("DAYS_BIRTH").alias("age"))
    counted = decisions(spark, folder).join(people, "SK_ID_CURR").groupBy(
        "MODEL_VERSION", "gender", "age", "TARGET", "flagged").agg(F.count(F.lit(1)).alias("n"))
    groups = F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("group_value")) for d in ("gender", "age")]))

    def total(condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    flagged, repaid, defaulted = F.col("flagged"), F.col("TARGET") == 0, F.col("TARGET") == 1
    rates = counted.select("MODEL_VERSION", "TARGET", "flagged", "n", groups).groupBy(
        "MODEL_VERSION", "dimension", "group_value").agg(
        total().alias("applicants"), total(flagged).alias("flagged"),
        (total(~flagged) / total()).alias("clear_rate"),
        F.try_divide(total(flagged & repaid), total(repaid)).alias("false_flag_rate"),
        F.try_divide(total(~flagged & defaulted), total(defaulted)).alias("missed_rate"))
    best = F.max("clear_rate").over(Window.partitionBy("MODEL_VERSION", "dimension"))
    return rates.select("MODEL_VERSION", "dimension", "group_value", "applicants", "flagged", "clear_rate",
                        F.try_divide("clear_rate", best).alias("clear_ratio"), "false_flag_rate", "missed_rate")


# Reference SQL (DuckDB); the tests compare the jobs with it.
DECISIONS_SQL = f"""
decided AS (
  SELECT SK_ID_CURR, MODEL_VERSION, DEFAULT_PROBABILITY >= DECISION_THRESHOLD AS flagged
  FROM ({LATEST_SCORES_SQL}) JOIN model_versions USING (MODEL_VERSION)
),
cur AS (
  SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY RECEIVED_AT DESC) = 1
)"""

CHALLENGER_SWAP_SETS_SQL = f"""
WITH {DECISIONS_SQL}
SELECT a.MODEL_VERSION AS version_a, b.MODEL_VERSION AS version_b,
  CASE WHEN a.flagged AND b.flagged THEN 'both' WHEN a.flagged THEN 'only_a' WHEN b.flagged THEN 'only_b' ELSE 'neither' END AS swap_set,
  count(*) AS applicants, count(cur.SK_ID_CURR) AS known, count(*) FILTER (WHERE TARGET = 1) AS defaults,
  CASE WHEN count(cur.SK_ID_CURR) > 0 THEN 100.0 * count(*) FILTER (WHERE TARGET = 1) / count(cur.SK_ID_CURR) END AS default_rate_percent,
  sum(AMT_CREDIT) AS total_credit
FROM decided a JOIN decided b ON a.SK_ID_CURR = b.SK_ID_CURR AND a.MODEL_VERSION < b.MODEL_VERSION
LEFT JOIN cur ON a.SK_ID_CURR = cur.SK_ID_CURR GROUP BY 1, 2, 3
"""

FAIR_LENDING_AUDIT_SQL = f"""
WITH {DECISIONS_SQL},
people AS (
  SELECT MODEL_VERSION, flagged, TARGET, 'gender' AS dimension, CODE_GENDER AS group_value FROM decided JOIN cur USING (SK_ID_CURR)
  UNION ALL
  SELECT MODEL_VERSION, flagged, TARGET, 'age',
    CASE WHEN -DAYS_BIRTH / 365 < 30 THEN 'Below 30' WHEN -DAYS_BIRTH / 365 BETWEEN 30 AND 45 THEN '30-45'
         WHEN -DAYS_BIRTH / 365 BETWEEN 46 AND 60 THEN '46-60' ELSE 'Above 60' END
  FROM decided JOIN cur USING (SK_ID_CURR)
),
rates AS (
  SELECT MODEL_VERSION, dimension, group_value, count(*) AS applicants, count(*) FILTER (WHERE flagged) AS flagged,
    avg(CAST(NOT flagged AS INTEGER)) AS clear_rate,
    avg(CAST(flagged AS INTEGER)) FILTER (WHERE TARGET = 0) AS false_flag_rate,
    avg(CAST(NOT flagged AS INTEGER)) FILTER (WHERE TARGET = 1) AS missed_rate
  FROM people GROUP BY 1, 2, 3
)
SELECT MODEL_VERSION, dimension, group_value, applicants, flagged, clear_rate,
  clear_rate / nullif(max(clear_rate) OVER (PARTITION BY MODEL_VERSION, dimension), 0) AS clear_ratio, false_flag_rate, missed_rate
FROM rates
"""

"""Model-monitoring reports beyond the per-version metrics: calibration and drift by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions import bands
from riskfold.functions.rates import exact_sum, rounded_mean
from riskfold.operators import evaluation as ev
from riskfold.operators import features, selections
from riskfold.plans import scoring
from riskfold.operators.upsert import latest_per_key
from riskfold.plans.inputs import RISK_MART_SQL
from riskfold.plans.scoring import EVALUATION_ROWS_SQL, LATEST_SCORES_SQL
from riskfold.plans.selections import SELECTION_MATCHES_SQL
from riskfold.sources import tables

CALIBRATION_BINS = 10


def score_calibration(spark: SparkSession, folder: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Per model version and equal-width score bin: rows, mean score and observed default rate.

    A well-calibrated model has a mean score close to the observed rate in every
    bin.  The evaluation rows are the distinct scores with a known outcome; the
    aggregate is keyed by (version, bin), so it combines on the map side.
    """
    rows = ev.evaluation_rows(tables.score_log(spark, folder))
    b = F.least(F.floor(F.col(ev.SCORE) * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy("MODEL_VERSION", b.alias("score_bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ev.SCORE).alias("mean_score"),
        F.avg(ev.LABEL).alias("observed_default_rate"),
    ).withColumns({
        "bin_low": F.col("score_bin") / F.lit(float(bins)),
        "bin_high": (F.col("score_bin") + 1) / F.lit(float(bins)),
    }).select("MODEL_VERSION", "score_bin", "bin_low", "bin_high", "n", "mean_score", "observed_default_rate")


def segment_score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per version, UTC month of scoring and the applicant's current income segment: volume, mean
    score and observed default rate, to see in which segment a model drifts.

    Scores are first summed per (version, month, applicant), so an applicant
    scored very often contributes one row per version and month to the join;
    the current version of each applicant is reduced to one row per id with a
    map-side-combining aggregate.  Applicants without an application form the
    segment null.
    """
    rows = ev.evaluation_rows(tables.score_log(spark, folder)).withColumn("month", ev.utc_month("SCORED_AT"))
    apps = tables.loan_applications(spark, folder).select("SK_ID_CURR", "AMT_INCOME_TOTAL", "RECEIVED_AT")
    current = latest_per_key(apps, ["SK_ID_CURR"], "RECEIVED_AT").select(
        "SK_ID_CURR", bands.income_segment(F.coalesce(F.nanvl("AMT_INCOME_TOTAL", F.lit(0.0)), F.lit(0.0))).alias("INCOME_SEGMENT")
    )
    per_applicant = rows.groupBy("MODEL_VERSION", "month", "SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(ev.SCORE).alias("score_sum"),
        F.sum(ev.LABEL).alias("label_sum"),
    )
    joined = per_applicant.join(current, "SK_ID_CURR", "left")
    out = joined.groupBy("MODEL_VERSION", "month", "INCOME_SEGMENT").agg(
        F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum"), F.sum("label_sum").alias("label_sum")
    )
    return out.select(
        "MODEL_VERSION", "month", "INCOME_SEGMENT", F.col("n").cast("long").alias("n"),
        (F.col("score_sum") / F.col("n")).alias("mean_score"),
        (F.col("label_sum") / F.col("n")).alias("observed_default_rate"),
    )


def selection_prediction_kpis(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Per saved selection and model version: prediction KPIs of the matching applicants.

    An applicant matches a selection when its current application, cleaned and
    banded as in the mart, passes the selection's filters.  Each applicant's
    latest score under each version counts once.  Scores are joined to the
    applicants' filter columns once and summed per filter combination and
    version; selections are then matched against those few combinations.
    One row per selection and version with at least one record.
    """
    apps = tables.loan_applications(spark, folder).select(*features.MART_INPUTS, "RECEIVED_AT")
    current = features.fill_mart_inputs(latest_per_key(apps, ["SK_ID_CURR"], "RECEIVED_AT").drop("RECEIVED_AT"))
    dims = features.add_risk_bands(features.add_applicant_features(current)).select(
        "SK_ID_CURR", *features.FILTER_DIMENSIONS
    )
    latest = scoring.latest_score_rows(tables.score_log(spark, folder))
    scored = latest.join(dims, "SK_ID_CURR")
    stats = scored.groupBy(*features.FILTER_DIMENSIONS, "MODEL_VERSION").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(ev.SCORE) >= threshold).alias("defaulters"),
        exact_sum(ev.SCORE).alias("score_sum"),
    )
    matched = selections.matched_stats(stats, tables.filter_selections(spark, folder))
    per = matched.groupBy(selections.ID, "MODEL_VERSION").agg(
        F.sum("records").alias("records"), F.sum("defaulters").alias("defaulters"), F.sum("score_sum").alias("score_sum")
    )
    return per.select(
        selections.ID, "MODEL_VERSION",
        F.col("records").cast("long").alias("Prediction_Records"),
        F.col("defaulters").cast("long").alias("Predicted_Defaulters"),
        rounded_mean("score_sum", "records", 2, 100).alias("Avg_Default_Probability_Percent"),
    )


# Reference SQL (DuckDB); the tests compare the jobs with it.
SCORE_CALIBRATION_SQL = f"""
SELECT MODEL_VERSION, CAST(least(floor(p * 10), 9) AS INTEGER) AS score_bin,
  least(floor(p * 10), 9) / 10.0 AS bin_low, (least(floor(p * 10), 9) + 1) / 10.0 AS bin_high,
  CAST(count(*) AS BIGINT) AS n, avg(p) AS mean_score, avg(y) AS observed_default_rate
FROM ({EVALUATION_ROWS_SQL}) GROUP BY 1, 2, 3, 4
"""

SEGMENT_SCORE_DRIFT_SQL = f"""
WITH cur AS (
  SELECT SK_ID_CURR,
    CASE WHEN coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 0) < 100000 THEN 'Low Income'
         WHEN coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 0) < 200000 THEN 'Medium Income'
         ELSE 'High Income' END AS INCOME_SEGMENT
  FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY RECEIVED_AT DESC) = 1
),
e AS (SELECT DISTINCT SCORE_ID, MODEL_VERSION, SK_ID_CURR, SCORED_AT, DEFAULT_PROBABILITY AS p, ACTUAL_TARGET AS y
      FROM score_log WHERE DEFAULT_PROBABILITY IS NOT NULL AND ACTUAL_TARGET IS NOT NULL)
SELECT MODEL_VERSION, strftime(SCORED_AT AT TIME ZONE 'UTC', '%Y-%m') AS month, cur.INCOME_SEGMENT,
  CAST(count(*) AS BIGINT) AS n, avg(p) AS mean_score, avg(y) AS observed_default_rate
FROM e LEFT JOIN cur USING (SK_ID_CURR) GROUP BY 1, 2, 3
"""

_CURRENT_MART_SQL = RISK_MART_SQL.replace("FROM loan_applications", "FROM current_applications")

SELECTION_PREDICTION_KPIS_SQL = SELECTION_MATCHES_SQL.replace(
    f"WITH mart AS ({RISK_MART_SQL})",
    "WITH current_applications AS (SELECT * FROM loan_applications "
    "QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY RECEIVED_AT DESC) = 1), "
    f"mart AS ({_CURRENT_MART_SQL})",
) + f"""
SELECT m.SELECTION_ID, s.MODEL_VERSION, CAST(count(*) AS BIGINT) AS Prediction_Records,
  CAST(count(*) FILTER (WHERE s.DEFAULT_PROBABILITY >= 0.55) AS BIGINT) AS Predicted_Defaulters,
  CAST((20 * sum(CAST(round(s.DEFAULT_PROBABILITY * 1000) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
    AS Avg_Default_Probability_Percent
FROM matched m JOIN ({LATEST_SCORES_SQL}) s USING (SK_ID_CURR)
GROUP BY 1, 2
"""

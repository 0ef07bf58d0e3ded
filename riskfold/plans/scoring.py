"""Model-quality and score-log jobs: ``(spark, folder) -> DataFrame``.

The score log holds one row per delivered score.  Re-deliveries are exact
copies that share a SCORE_ID; every job below counts each SCORE_ID once and
treats rescoring of the same applicant as separate evaluation rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions.joins import stored_lookup
from riskfold.functions.rates import exact_sum, rounded_mean
from riskfold.operators import evaluation as ev
from riskfold.operators import features
from riskfold.operators.upsert import latest_per_key
from riskfold.sources import tables

VERSION = ["MODEL_VERSION"]


def _eval_histogram(spark: SparkSession, folder: str, group=None) -> DataFrame:
    rows = ev.evaluation_rows(tables.score_log(spark, folder))
    return ev.score_histogram(rows, group or VERSION)


def apply_threshold(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Each distinct score turned into a 0/1 decision at ``threshold`` (null score stays null)."""
    deduped = ev.dedupe_scores(tables.score_log(spark, folder), keep=[ev.SCORE])
    return deduped.select(
        "SCORE_ID", "MODEL_VERSION", ev.SCORE, ev.predicted(ev.SCORE, threshold).alias("Predicted_TARGET")
    )


def predicted_distribution(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Per version, distinct scored records counted as predicted default or non-default."""
    deduped = ev.dedupe_scores(tables.score_log(spark, folder), keep=[ev.SCORE]).where(F.col(ev.SCORE).isNotNull())
    status = F.when(F.col(ev.SCORE) >= threshold, "Predicted Default").otherwise("Predicted Non-Default")
    return deduped.groupBy("MODEL_VERSION", status.alias("Prediction_Status")).agg(F.count(F.lit(1)).alias("Count"))


def confusion_matrix(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """TN, FP, FN and TP of each version's decisions against observed outcomes."""
    return ev.confusion_from_histogram(_eval_histogram(spark, folder), VERSION, threshold)


def binary_metrics(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Accuracy, precision, recall and F1 of each version at ``threshold``."""
    conf = ev.confusion_from_histogram(_eval_histogram(spark, folder), VERSION, threshold)
    return ev.metrics_from_confusion(conf, VERSION)


def classification_report(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages, per version."""
    conf = ev.confusion_from_histogram(_eval_histogram(spark, folder), VERSION, threshold)
    return ev.classification_report_from_confusion(conf, VERSION)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each version's scores (ties count one half)."""
    return ev.exact_auc(_eval_histogram(spark, folder), VERSION)


def binned_roc_auc(spark: SparkSession, folder: str, thresholds: int = 1000) -> DataFrame:
    """ROC AUC from at most ``thresholds`` score quantiles, per version with both classes."""
    return ev.quantile_auc(ev.evaluation_rows(tables.score_log(spark, folder)), VERSION, thresholds)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """F1 of each version at 0.30, 0.35, ..., 0.65."""
    return ev.threshold_sweep_from_histogram(_eval_histogram(spark, folder), VERSION)


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The sweep threshold with the highest F1 per version."""
    return ev.best_threshold(threshold_sweep(spark, folder), VERSION)


def monthly_model_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC, default rate and mean score per version and UTC month of scoring."""
    rows = ev.evaluation_rows(tables.score_log(spark, folder)).withColumn("month", ev.utc_month("SCORED_AT"))
    group = ["MODEL_VERSION", "month"]
    hist = ev.score_histogram(rows, group)
    stats = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(ev.LABEL) == 1).alias("pos_n"),
        F.avg(ev.SCORE).alias("mean_score"),
    )
    auc = ev.exact_auc(hist, group).select(*group, "auc")
    return stats.join(auc, group, "left").select(
        *group, "n", F.col("pos_n").alias("positives"),
        (F.col("pos_n") / F.col("n")).alias("observed_default_rate"), "mean_score", "auc",
    )


def model_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every registered version at its own decision threshold, side by side."""
    registered = tables.model_versions(spark, folder).select("MODEL_VERSION", "ALGORITHM", "DECISION_THRESHOLD")
    registered = stored_lookup(registered)
    hist = _eval_histogram(spark, folder)
    at_own = hist.join(registered.select("MODEL_VERSION", "DECISION_THRESHOLD"), VERSION)
    conf = ev.confusion_from_histogram(at_own, VERSION, F.col("DECISION_THRESHOLD"))
    metrics = ev.metrics_from_confusion(conf, VERSION)
    auc = ev.exact_auc(hist.join(registered.select("MODEL_VERSION"), VERSION, "left_semi"), VERSION)
    out = registered.join(metrics, VERSION, "left").join(auc.select(*VERSION, "auc"), VERSION, "left")
    return out.select(
        "MODEL_VERSION", "ALGORITHM", "DECISION_THRESHOLD",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("accuracy", "precision", "recall", "f1")],
        "auc",
    )


def prediction_review_kpis(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Per version: distinct scored records, predicted defaulters and mean score in percent."""
    deduped = ev.dedupe_scores(tables.score_log(spark, folder), keep=[ev.SCORE])
    s = F.col(ev.SCORE)
    per = deduped.groupBy("MODEL_VERSION").agg(
        F.count(s).alias("Prediction_Records"),
        F.count_if(s >= threshold).alias("Predicted_Defaulters"),
        exact_sum(s).alias("__sum"),
    )
    return per.select(
        "MODEL_VERSION", "Prediction_Records", "Predicted_Defaulters",
        rounded_mean("__sum", "Prediction_Records", 2, 100).alias("Avg_Default_Probability_Percent"),
    )


def latest_score_rows(score_log: DataFrame) -> DataFrame:
    """The latest non-null score per (applicant, version): greatest SCORED_AT, then SCORE_ID.

    ``max`` over a struct ordered (SCORED_AT, SCORE_ID, ...) is an ordinary
    aggregate with map-side combining, so an applicant scored very often never
    piles up in one task the way a window would.
    """
    latest = score_log.where(F.col(ev.SCORE).isNotNull()).groupBy("SK_ID_CURR", "MODEL_VERSION").agg(
        F.max(F.struct("SCORED_AT", "SCORE_ID", ev.SCORE, ev.LABEL)).alias("l")
    )
    return latest.select(
        "SK_ID_CURR", "MODEL_VERSION", "l.SCORE_ID", "l.SCORED_AT", f"l.{ev.SCORE}", f"l.{ev.LABEL}"
    )


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid score of every applicant under every model version."""
    return latest_score_rows(tables.score_log(spark, folder))


def score_log_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per version: rows, re-deliveries, failed scores, unknown outcomes, orphans, registration."""
    per_score = ev.dedupe_scores(tables.score_log(spark, folder), keep=["SK_ID_CURR", ev.SCORE, ev.LABEL])
    per_applicant = per_score.groupBy("MODEL_VERSION", "SK_ID_CURR").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("scores"),
        F.count_if(F.col(ev.SCORE).isNull()).alias("null_scores"),
        F.count_if(F.col(ev.LABEL).isNull()).alias("unknown_outcomes"),
    )
    known = tables.loan_applications(spark, folder).select("SK_ID_CURR").distinct().withColumn("__known", F.lit(True))
    flagged = per_applicant.join(known, "SK_ID_CURR", "left")
    per_version = flagged.groupBy("MODEL_VERSION").agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("rows") - F.sum("scores")).cast("long").alias("redelivered_rows"),
        F.sum("null_scores").cast("long").alias("null_scores"),
        F.sum("unknown_outcomes").cast("long").alias("unknown_outcomes"),
        F.sum(F.when(F.col("__known").isNull(), F.col("scores")).otherwise(0)).cast("long").alias("orphan_scores"),
    )
    registered = stored_lookup(
        tables.model_versions(spark, folder).select("MODEL_VERSION").distinct().withColumn("__reg", F.lit(True))
    )
    return per_version.join(registered, VERSION, "left").select(
        *per_version.columns, F.coalesce("__reg", F.lit(False)).alias("registered")
    )


WATCHLIST_DETAIL = (
    "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AGE_YEARS", "EMPLOYMENT_YEARS",
    "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO",
)


def current_rows(apps: DataFrame) -> DataFrame:
    """The latest version of each applicant's record."""
    return latest_per_key(apps, ["SK_ID_CURR"], "RECEIVED_AT")


def high_risk_watchlist(spark: SparkSession, folder: str, threshold: float = ev.DEFAULT_THRESHOLD,
                        k: int = 50) -> DataFrame:
    """The ``k`` highest latest scores at or above ``threshold`` per version, with applicant details.

    The per-version top-k is a ``row_number() <= k`` filter, which Spark plans
    with a partial group limit before the shuffle, so each task sends at most
    ``k`` rows per version.  Details are computed only for the listed
    applicants: the applications table is semi-joined to that short id list
    before the latest version of each applicant is taken.
    """
    latest = latest_score_rows(tables.score_log(spark, folder)).where(F.col(ev.SCORE) >= threshold)
    order = Window.partitionBy("MODEL_VERSION").orderBy(F.desc(ev.SCORE), F.asc("SK_ID_CURR"))
    top = latest.withColumn("watch_rank", F.row_number().over(order).cast("int")).where(F.col("watch_rank") <= k)
    top = top.checkpoint(eager=True)
    ids = stored_lookup(top.select("SK_ID_CURR").distinct())
    apps = tables.loan_applications(spark, folder).select(*features.MART_INPUTS, "RECEIVED_AT")
    listed = apps.join(ids, "SK_ID_CURR", "left_semi")
    current = current_rows(listed).drop("RECEIVED_AT")
    detail = features.add_applicant_features(features.fill_mart_inputs(current)).select("SK_ID_CURR", *WATCHLIST_DETAIL)
    return top.join(detail, "SK_ID_CURR", "left").select(
        "MODEL_VERSION", "watch_rank", "SK_ID_CURR",
        F.col(ev.LABEL).alias("Actual_TARGET"), F.lit(1).alias("Predicted_TARGET"),
        F.round(F.col(ev.SCORE) * 100, 2).alias("Default_Probability_Percent"),
        *WATCHLIST_DETAIL,
    )


# Reference SQL (DuckDB) over views named after the tables; the tests compare each job with it.
EVALUATION_ROWS_SQL = """
SELECT DISTINCT SCORE_ID, MODEL_VERSION, SCORED_AT, DEFAULT_PROBABILITY AS p, ACTUAL_TARGET AS y
FROM score_log WHERE DEFAULT_PROBABILITY IS NOT NULL AND ACTUAL_TARGET IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
SELECT MODEL_VERSION,
  CAST(count(*) FILTER (WHERE y = 0 AND p < 0.55) AS BIGINT) AS TN,
  CAST(count(*) FILTER (WHERE y = 0 AND p >= 0.55) AS BIGINT) AS FP,
  CAST(count(*) FILTER (WHERE y = 1 AND p < 0.55) AS BIGINT) AS FN,
  CAST(count(*) FILTER (WHERE y = 1 AND p >= 0.55) AS BIGINT) AS TP
FROM ({EVALUATION_ROWS_SQL}) GROUP BY MODEL_VERSION
"""

BINARY_METRICS_SQL = f"""
SELECT MODEL_VERSION, TN + FP + FN + TP AS n,
  coalesce((TP + TN) / nullif(TN + FP + FN + TP, 0), 0) AS accuracy,
  coalesce(TP / nullif(TP + FP, 0), 0) AS precision,
  coalesce(TP / nullif(TP + FN, 0), 0) AS recall,
  coalesce(2 * TP / nullif(2 * TP + FP + FN, 0), 0) AS f1
FROM ({CONFUSION_MATRIX_SQL})
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT MODEL_VERSION, CAST(TN AS DOUBLE) tn, CAST(FP AS DOUBLE) fp, CAST(FN AS DOUBLE) fn,
                  CAST(TP AS DOUBLE) tp FROM ({CONFUSION_MATRIX_SQL})),
k AS (SELECT *, tn + fp + fn + tp AS n, tn + fp AS s0, fn + tp AS s1,
        coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
        coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f0,
        coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM c)
SELECT MODEL_VERSION, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support FROM k
UNION ALL SELECT MODEL_VERSION, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM k
UNION ALL SELECT MODEL_VERSION, 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(n, 0), 0), CAST(n AS BIGINT) FROM k
UNION ALL SELECT MODEL_VERSION, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM k
UNION ALL SELECT MODEL_VERSION, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, CAST(n AS BIGINT) FROM k
"""

_HISTOGRAM_SQL = f"""
SELECT MODEL_VERSION, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
FROM ({EVALUATION_ROWS_SQL}) GROUP BY MODEL_VERSION, p
"""

ROC_AUC_SQL = f"""
SELECT MODEL_VERSION, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY MODEL_VERSION ORDER BY p
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM ({_HISTOGRAM_SQL}))
GROUP BY MODEL_VERSION
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT MODEL_VERSION, t AS threshold,
  coalesce(2 * count(*) FILTER (WHERE y = 1 AND p >= t)
    / nullif(2 * count(*) FILTER (WHERE y = 1 AND p >= t) + count(*) FILTER (WHERE y = 0 AND p >= t)
             + count(*) FILTER (WHERE y = 1 AND p < t), 0), 0) AS f1
FROM ({EVALUATION_ROWS_SQL}) e, (SELECT CAST(k AS DOUBLE) / 100 AS t FROM range(30, 70, 5) r(k)) grid
GROUP BY MODEL_VERSION, t
"""

BEST_THRESHOLD_SQL = f"""
SELECT MODEL_VERSION, CASE WHEN f1 > 0 THEN threshold ELSE 0.0 END AS threshold,
       CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1
FROM ({THRESHOLD_SWEEP_SQL})
QUALIFY row_number() OVER (PARTITION BY MODEL_VERSION ORDER BY f1 DESC, threshold) = 1
"""

# Scores carry three decimals, so sums are exact in integer thousandths.
PREDICTION_REVIEW_KPIS_SQL = """
SELECT MODEL_VERSION, CAST(count(p) AS BIGINT) AS Prediction_Records,
  CAST(count(*) FILTER (WHERE p >= 0.55) AS BIGINT) AS Predicted_Defaulters,
  CAST((20 * sum(CAST(round(p * 1000) AS BIGINT)) + count(p)) // nullif(2 * count(p), 0) AS DOUBLE) / 100
    AS Avg_Default_Probability_Percent
FROM (SELECT DISTINCT SCORE_ID, MODEL_VERSION, DEFAULT_PROBABILITY AS p FROM score_log)
GROUP BY MODEL_VERSION
"""

PREDICTED_DISTRIBUTION_SQL = """
SELECT MODEL_VERSION,
  CASE WHEN DEFAULT_PROBABILITY >= 0.55 THEN 'Predicted Default' ELSE 'Predicted Non-Default' END AS Prediction_Status,
  CAST(count(*) AS BIGINT) AS Count
FROM (SELECT DISTINCT SCORE_ID, MODEL_VERSION, DEFAULT_PROBABILITY FROM score_log WHERE DEFAULT_PROBABILITY IS NOT NULL)
GROUP BY 1, 2
"""

APPLY_THRESHOLD_SQL = """
SELECT DISTINCT SCORE_ID, MODEL_VERSION, DEFAULT_PROBABILITY,
  CAST(CASE WHEN DEFAULT_PROBABILITY IS NOT NULL THEN DEFAULT_PROBABILITY >= 0.55 END AS INTEGER) AS Predicted_TARGET
FROM score_log
"""

LATEST_SCORES_SQL = """
SELECT SK_ID_CURR, MODEL_VERSION, SCORE_ID, SCORED_AT, DEFAULT_PROBABILITY, ACTUAL_TARGET
FROM score_log WHERE DEFAULT_PROBABILITY IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR, MODEL_VERSION ORDER BY SCORED_AT DESC, SCORE_ID DESC) = 1
"""

MODEL_VERSION_COMPARISON_SQL = f"""
WITH conf AS (
  SELECT v.MODEL_VERSION,
    count(e.p) FILTER (WHERE y = 0 AND p < v.DECISION_THRESHOLD) AS tn,
    count(e.p) FILTER (WHERE y = 0 AND p >= v.DECISION_THRESHOLD) AS fp,
    count(e.p) FILTER (WHERE y = 1 AND p < v.DECISION_THRESHOLD) AS fn,
    count(e.p) FILTER (WHERE y = 1 AND p >= v.DECISION_THRESHOLD) AS tp
  FROM model_versions v LEFT JOIN ({EVALUATION_ROWS_SQL}) e ON e.MODEL_VERSION = v.MODEL_VERSION
  GROUP BY v.MODEL_VERSION
)
SELECT v.MODEL_VERSION, v.ALGORITHM, v.DECISION_THRESHOLD, CAST(tn + fp + fn + tp AS BIGINT) AS n,
  coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
  a.auc
FROM model_versions v JOIN conf USING (MODEL_VERSION) LEFT JOIN ({ROC_AUC_SQL}) a USING (MODEL_VERSION)
"""

MONTHLY_MODEL_AUC_SQL = f"""
WITH e AS (SELECT *, strftime(SCORED_AT AT TIME ZONE 'UTC', '%Y-%m') AS month FROM ({EVALUATION_ROWS_SQL})),
h AS (SELECT MODEL_VERSION, month, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
      FROM e GROUP BY ALL),
a AS (SELECT MODEL_VERSION, month,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0
             THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
      FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY MODEL_VERSION, month ORDER BY p
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM h)
      GROUP BY ALL)
SELECT MODEL_VERSION, month, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS positives,
  count(*) FILTER (WHERE y = 1) / count(*) AS observed_default_rate, avg(p) AS mean_score, any_value(a.auc) AS auc
FROM e JOIN a USING (MODEL_VERSION, month) GROUP BY MODEL_VERSION, month
"""

SCORE_LOG_QUALITY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_log),
apps AS (SELECT DISTINCT SK_ID_CURR FROM loan_applications),
r AS (SELECT MODEL_VERSION, count(*) AS rows FROM score_log GROUP BY 1)
SELECT d.MODEL_VERSION, CAST(any_value(r.rows) AS BIGINT) AS rows,
  CAST(any_value(r.rows) - count(*) AS BIGINT) AS redelivered_rows,
  CAST(count(*) FILTER (WHERE DEFAULT_PROBABILITY IS NULL) AS BIGINT) AS null_scores,
  CAST(count(*) FILTER (WHERE ACTUAL_TARGET IS NULL) AS BIGINT) AS unknown_outcomes,
  CAST(count(*) FILTER (WHERE d.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM apps)) AS BIGINT) AS orphan_scores,
  d.MODEL_VERSION IN (SELECT MODEL_VERSION FROM model_versions) AS registered
FROM d JOIN r USING (MODEL_VERSION) GROUP BY d.MODEL_VERSION
"""

HIGH_RISK_WATCHLIST_SQL = f"""
WITH top AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY MODEL_VERSION ORDER BY DEFAULT_PROBABILITY DESC, SK_ID_CURR) AS INTEGER)
            AS watch_rank
  FROM ({LATEST_SCORES_SQL}) WHERE DEFAULT_PROBABILITY >= 0.55
  QUALIFY watch_rank <= 50
),
cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY RECEIVED_AT DESC) = 1
),
detail AS (
  SELECT SK_ID_CURR, inc AS AMT_INCOME_TOTAL, credit AS AMT_CREDIT, annuity AS AMT_ANNUITY,
    CAST(trunc(-days_birth / 365) AS INTEGER) AS AGE_YEARS, CAST(trunc(-days_employed / 365) AS INTEGER) AS EMPLOYMENT_YEARS,
    CASE WHEN inc <> 0 THEN credit / inc END AS CREDIT_INCOME_RATIO,
    CASE WHEN inc <> 0 THEN annuity / inc END AS ANNUITY_INCOME_RATIO
  FROM (SELECT SK_ID_CURR, coalesce(DAYS_BIRTH, 0) AS days_birth, coalesce(DAYS_EMPLOYED, 0) AS days_employed,
          coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 0) AS inc,
          coalesce(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END, 0) AS credit,
          coalesce(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END, 0) AS annuity
        FROM cur)
)
SELECT MODEL_VERSION, watch_rank, SK_ID_CURR, ACTUAL_TARGET AS Actual_TARGET, 1 AS Predicted_TARGET,
  round(100 * DEFAULT_PROBABILITY, 2) AS Default_Probability_Percent,
  AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AGE_YEARS, EMPLOYMENT_YEARS, CREDIT_INCOME_RATIO, ANNUITY_INCOME_RATIO
FROM top LEFT JOIN detail USING (SK_ID_CURR)
"""

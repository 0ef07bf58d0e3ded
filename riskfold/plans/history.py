"""Jobs over the versions of an application: its history, past month ends, and what a score was based on.

An application is corrected by a later record with the same applicant id.
Records that agree in the id and in RECEIVED_AT are copies of one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions import bands
from riskfold.functions.rates import exact_sum
from riskfold.operators import evaluation as ev
from riskfold.operators import features
from riskfold.operators.upsert import LatestRows, latest_per_key
from riskfold.plans.inputs import RISK_MART_SQL
from riskfold.session import run_id, work_path
from riskfold.sources import schemas, tables

APPLICANT, RECEIVED = "SK_ID_CURR", "RECEIVED_AT"
VERSION_KEY = [APPLICANT, RECEIVED]
COMPARED = [c for c in schemas.LOAN_APPLICATIONS.names if c not in VERSION_KEY]


def versions_table(spark: SparkSession, base: str) -> LatestRows:
    """The stored versions of all applications, one row for each; merge batches into it in any order."""
    return LatestRows(spark, base, schemas.LOAN_APPLICATIONS, VERSION_KEY, "APPLIED_AT")


def version_history(versions: DataFrame) -> DataFrame:
    """Each version's number, when it was valid, and the columns in which it differs from the one before."""
    by_time = Window.partitionBy(APPLICANT).orderBy(RECEIVED)
    seen = versions.select(
        "*", F.row_number().over(by_time).alias("version_no"), F.lead(RECEIVED).over(by_time).alias("valid_to"),
        F.lag(F.struct(*COMPARED)).over(by_time).alias("previous"),
    )
    changes = F.array_compact(F.array(*[
        F.when((F.col("version_no") > 1) & ~F.col(c).eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in COMPARED
    ]))
    return seen.select(
        APPLICANT, "version_no", F.col(RECEIVED).alias("valid_from"), "valid_to", changes.alias("changed_columns"), "TARGET"
    )


def application_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of the applications in a folder and return their history."""
    table = versions_table(spark, work_path(spark, "application_versions", run_id()))
    table.merge(tables.loan_applications(spark, folder))
    return version_history(table.read())


def _month_number(ts: str):
    """Months since year 0 of a timestamp in UTC."""
    utc = F.to_utc_timestamp(F.col(ts), F.current_timezone())
    return F.year(utc) * 12 + F.month(utc) - 1


def month_end_portfolio_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants, defaults and credit per income segment, as known at each month's end (UTC).

    A version enters the portfolio in the month it arrives and leaves it in the
    month its successor arrives.  These moves are summed by month and segment,
    and only the few sums are carried forward to the later months.
    """
    versions = latest_per_key(
        tables.loan_applications(spark, folder).select(*VERSION_KEY, "TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT"),
        VERSION_KEY, "TARGET")
    income = F.coalesce(F.nanvl("AMT_INCOME_TOTAL", F.lit(0.0)), F.lit(0.0))
    spans = versions.select(
        bands.income_segment(income).alias("INCOME_SEGMENT"), "TARGET", "AMT_CREDIT", _month_number(RECEIVED).alias("enters"),
        F.lead(_month_number(RECEIVED)).over(Window.partitionBy(APPLICANT).orderBy(RECEIVED)).alias("leaves"),
    )
    sums = spans.groupBy("INCOME_SEGMENT", "enters", "leaves").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("TARGET") == 1).alias("defaults"),
        exact_sum("AMT_CREDIT").alias("credit"),
    )
    last = F.max("enters").over(Window.partitionBy(F.lit(0)))
    until = F.coalesce(F.col("leaves") - 1, F.col("last"))
    months = sums.withColumn("last", last).where(until >= F.col("enters")).select(
        "*", F.explode(F.sequence("enters", until)).alias("number"))
    label = F.format_string("%04d-%02d", F.floor(F.col("number") / 12), F.col("number") % 12 + 1)
    out = months.groupBy(label.alias("month"), "INCOME_SEGMENT").agg(
        F.sum("customers").alias("customers"), F.sum("defaults").alias("defaults"), F.sum("credit").alias("credit"))
    return out.select(
        "month", "INCOME_SEGMENT", "customers", "defaults",
        (F.lit(100.0) * F.col("defaults") / F.col("customers")).alias("default_rate_percent"),
        F.col("credit").cast("double").alias("total_credit"),
    )


SCORE_COLUMNS = ("SCORE_ID", APPLICANT, "MODEL_VERSION", "SCORED_AT", ev.SCORE)
FEATURES = features.MODEL_FEATURES


def score_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged score with the application version in force when it was given.

    Versions and scores are put in one order of time per applicant, and every
    score takes the last version before it.  No score meets more than one
    version, however often an applicant was scored or corrected.
    """
    raw = latest_per_key(tables.loan_applications(spark, folder).select(*features.MART_INPUTS, RECEIVED), VERSION_KEY, "TARGET")
    mart = features.mart_from_clean(features.fill_mart_inputs(raw, (RECEIVED,)), (RECEIVED,))
    versions = mart.select(APPLICANT, F.col(RECEIVED).alias("at"), F.struct(RECEIVED, "TARGET", *FEATURES).alias("version"))
    scores = ev.dedupe_scores(tables.score_log(spark, folder), [APPLICANT, "SCORED_AT", ev.SCORE])
    scores = scores.select(APPLICANT, F.col("SCORED_AT").alias("at"), F.struct(*SCORE_COLUMNS).alias("score"))
    # At the same moment a version (whose score is null) comes before a score.
    by_time = Window.partitionBy(APPLICANT).orderBy("at", F.col("score").isNotNull())
    before = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.max(F.struct(f"version.{RECEIVED}", "version.TARGET")).over(Window.partitionBy(APPLICANT))
    lines = versions.unionByName(scores, allowMissingColumns=True).select(
        "score", F.last("version", ignorenulls=True).over(before).alias("version"), newest.alias("newest"))
    return lines.where(F.col("score").isNotNull()).select(
        "score.*", F.col(f"version.{RECEIVED}").alias("application_received_at"), *[f"version.{c}" for c in FEATURES],
        F.coalesce(F.col(f"newest.{RECEIVED}") > F.col("score.SCORED_AT"), F.lit(False)).alias("corrected_since"),
        F.col("newest.TARGET").alias("current_target"),
    )


# Reference SQL (DuckDB); the tests compare the jobs with it.
VERSIONS_SQL = "SELECT DISTINCT ON (SK_ID_CURR, RECEIVED_AT) * FROM loan_applications"

APPLICATION_VERSION_HISTORY_SQL = f"""
SELECT SK_ID_CURR, CAST(row_number() OVER w AS INTEGER) AS version_no, RECEIVED_AT AS valid_from,
  lead(RECEIVED_AT) OVER w AS valid_to,
  list_filter([{", ".join(
      f"CASE WHEN lag(1) OVER w = 1 AND {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in COMPARED)}],
    lambda c: c IS NOT NULL) AS changed_columns, TARGET
FROM ({VERSIONS_SQL}) WINDOW w AS (PARTITION BY SK_ID_CURR ORDER BY RECEIVED_AT)
"""

MONTH_END_PORTFOLIO_SNAPSHOTS_SQL = """
WITH records AS (SELECT *, RECEIVED_AT AT TIME ZONE 'UTC' AS received FROM loan_applications),
months AS (
  SELECT unnest(generate_series(min(date_trunc('month', received)), max(date_trunc('month', received)), INTERVAL 1 MONTH)) AS m
  FROM records
),
known AS (
  SELECT m, SK_ID_CURR, arg_max(TARGET, received) AS TARGET, max(received) AS received FROM months
  JOIN records ON received < m + INTERVAL 1 MONTH GROUP BY 1, 2
),
portfolio AS (
  SELECT DISTINCT m, SK_ID_CURR, TARGET, AMT_CREDIT,
    coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 0) AS income
  FROM known JOIN records USING (SK_ID_CURR, received, TARGET)
)
SELECT strftime(m, '%Y-%m') AS month,
  CASE WHEN income < 100000 THEN 'Low Income' WHEN income < 200000 THEN 'Medium Income' ELSE 'High Income' END AS INCOME_SEGMENT,
  CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS defaults,
  100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate_percent, sum(AMT_CREDIT) AS total_credit
FROM portfolio GROUP BY 1, 2
"""

SCORE_TIME_FEATURES_SQL = f"""
WITH versions AS ({VERSIONS_SQL}),
mart AS (
  SELECT * FROM ({RISK_MART_SQL.replace("SELECT\n  SK_ID_CURR,", "SELECT RECEIVED_AT,\n  SK_ID_CURR,", 1)
      .replace("SELECT\n      SK_ID_CURR,", "SELECT RECEIVED_AT,\n      SK_ID_CURR,", 1)
      .replace("FROM loan_applications", "FROM versions")}) m
),
scores AS (SELECT DISTINCT SCORE_ID, SK_ID_CURR, MODEL_VERSION, SCORED_AT, DEFAULT_PROBABILITY FROM score_log),
newest AS (SELECT SK_ID_CURR, max(RECEIVED_AT) AS received, arg_max(TARGET, RECEIVED_AT) AS target FROM versions GROUP BY 1)
SELECT s.*, m.RECEIVED_AT AS application_received_at, {", ".join(f"m.{c}" for c in FEATURES)},
  coalesce(n.received > s.SCORED_AT, false) AS corrected_since, n.target AS current_target
FROM scores s
ASOF LEFT JOIN mart m ON s.SK_ID_CURR = m.SK_ID_CURR AND s.SCORED_AT >= m.RECEIVED_AT
LEFT JOIN newest n ON s.SK_ID_CURR = n.SK_ID_CURR
"""

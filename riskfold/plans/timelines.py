"""What happens over time: defaults that become known late, applicants scored again and again, reach of the scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions import bands
from riskfold.operators.evaluation import DEFAULT_THRESHOLD, dedupe_scores
from riskfold.operators.features import fill_mart_inputs
from riskfold.session import run_id, work_path
from riskfold.sources import tables

#: A score this long after the one before begins a new burst; session windows would still join one at the exact gap.
BURST_GAP = "167 hours 59 minutes 59 seconds 999999 microseconds"
PERIODS = (1, 7, 28)
#: 2**14 cells in a sketch: a standard error of 0.6 %.
SKETCH_BITS = 14


def default_discovery_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The share of seemingly good applicants whose default has become known, by income segment and days since arrival.

    This is one minus the Kaplan-Meier survival curve: applicants without a known
    default count as long as they were watched, until the last record of the table.
    """
    raw = tables.loan_applications(spark, folder)
    rows = fill_mart_inputs(raw, keep=("RECEIVED_AT",))
    first = F.min_by(F.struct(F.col("RECEIVED_AT").alias("start"), F.col("TARGET").alias("label"),
                              bands.income_segment("AMT_INCOME_TOTAL").alias("INCOME_SEGMENT")), "RECEIVED_AT")
    applicants = rows.groupBy("SK_ID_CURR").agg(
        first.alias("first"), F.min(F.when(F.col("TARGET") == 1, F.col("RECEIVED_AT"))).alias("known")).filter("first.label != 1")
    last = raw.agg(F.max("RECEIVED_AT").alias("last"))
    days = F.floor((F.unix_micros(F.coalesce("known", "last")) - F.unix_micros("first.start")) / (86_400 * 1_000_000)).cast("int")
    counts = applicants.join(F.broadcast(last)).groupBy("first.INCOME_SEGMENT", days.alias("day")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("known").alias("new_defaults"))
    later = Window.partitionBy("INCOME_SEGMENT").orderBy(F.desc("day"))
    so_far = Window.partitionBy("INCOME_SEGMENT").orderBy("day")
    at_risk = counts.withColumn("at_risk", F.sum("leaving").over(later)).filter("new_defaults > 0")
    stay = F.product(1 - F.col("new_defaults") / F.col("at_risk")).over(so_far)
    return at_risk.select("INCOME_SEGMENT", "day", "at_risk", "new_defaults", (1 - stay).alias("known_share"))


def repeated_scoring_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants whom one model scored again within seven days, and whether that turned the decision."""
    scores = dedupe_scores(tables.score_log(spark, folder), keep=["SK_ID_CURR", "SCORED_AT", "DEFAULT_PROBABILITY"])
    score, flagged = F.col("DEFAULT_PROBABILITY"), F.col("DEFAULT_PROBABILITY") >= DEFAULT_THRESHOLD
    bursts = scores.filter(score.isNotNull()).groupBy(
        "SK_ID_CURR", "MODEL_VERSION", F.session_window("SCORED_AT", BURST_GAP).alias("burst")).agg(
        F.min("SCORED_AT").alias("burst_start"), F.max("SCORED_AT").alias("burst_end"), F.count(F.lit(1)).alias("scores"),
        F.min(score).alias("lowest_probability"), F.max(score).alias("highest_probability"),
        (F.max(flagged) != F.min(flagged)).alias("decision_changed"))
    return bursts.filter("scores > 1").drop("burst")


def store_daily_sketches(scores: DataFrame, path: str) -> None:
    """One small summary of the applicants scored on each UTC day: day, applicants."""
    day = F.to_date(F.to_utc_timestamp("SCORED_AT", F.current_timezone())).alias("day")
    (scores.filter("DEFAULT_PROBABILITY is not null").groupBy(day)
     .agg(F.hll_sketch_agg("SK_ID_CURR", SKETCH_BITS).alias("applicants")).write.parquet(path))


def distinct_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """About how many applicants were scored from one day to another, from the stored summaries alone: applicants."""
    merged = sketches.filter(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(
        F.hll_union_agg("applicants").alias("all"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).alias("applicants"))


def rolling_scored_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """About how many applicants were scored in the 1, 7 and 28 days up to each day; the score log is read once."""
    path = work_path(spark, "daily_applicants", run_id())
    store_daily_sketches(tables.score_log(spark, folder), path)
    sketches = spark.read.parquet(path)
    days = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first is not null").select(
        "last", F.explode(F.sequence("first", "last")).alias("day"))
    reached = sketches.select("applicants", F.posexplode(F.sequence("day", F.date_add("day", max(PERIODS) - 1))).alias("age", "day"))
    merged = reached.groupBy("day").agg(*[
        F.hll_union_agg(F.when(F.col("age") < period, F.col("applicants"))).alias(f"within_{period}") for period in PERIODS])
    return days.join(merged, "day", "left").select("day", *[
        F.coalesce(F.hll_sketch_estimate(f"within_{period}"), F.lit(0)).alias(f"applicants_{period}_day{'s' if period > 1 else ''}")
        for period in PERIODS])


# Reference SQL (DuckDB); the tests compare the jobs with it.
DEFAULT_DISCOVERY_CURVE_SQL = """
WITH firsts AS (
  SELECT SK_ID_CURR, min(RECEIVED_AT) AS start, min(CASE WHEN TARGET = 1 THEN RECEIVED_AT END) AS known,
         arg_min(TARGET, RECEIVED_AT) AS label,
         arg_min(coalesce(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END, 0), RECEIVED_AT) AS income
  FROM loan_applications GROUP BY SK_ID_CURR
), watched AS (
  SELECT CASE WHEN income < 100000 THEN 'Low Income' WHEN income < 200000 THEN 'Medium Income' ELSE 'High Income' END AS INCOME_SEGMENT,
         CAST(floor((epoch_us(coalesce(known, (SELECT max(RECEIVED_AT) FROM loan_applications))) - epoch_us(start)) / 86400000000) AS INTEGER) AS day,
         known
  FROM firsts WHERE label <> 1
), days AS (SELECT INCOME_SEGMENT, day, count(*) AS leaving, count(known) AS new_defaults FROM watched GROUP BY ALL),
risks AS (SELECT *, sum(leaving) OVER (PARTITION BY INCOME_SEGMENT ORDER BY day DESC) AS at_risk FROM days)
SELECT INCOME_SEGMENT, day, CAST(at_risk AS BIGINT) AS at_risk, new_defaults,
       1 - product(1 - new_defaults / at_risk) OVER (PARTITION BY INCOME_SEGMENT ORDER BY day) AS known_share
FROM risks WHERE new_defaults > 0
"""
REPEATED_SCORING_BURSTS_SQL = """
WITH scores AS (SELECT DISTINCT SCORE_ID, SK_ID_CURR, MODEL_VERSION, SCORED_AT, DEFAULT_PROBABILITY AS p
                FROM score_log WHERE DEFAULT_PROBABILITY IS NOT NULL),
gaps AS (SELECT *, coalesce(SCORED_AT - lag(SCORED_AT) OVER w >= INTERVAL 168 HOUR, true) AS new
         FROM scores WINDOW w AS (PARTITION BY SK_ID_CURR, MODEL_VERSION ORDER BY SCORED_AT)),
bursts AS (SELECT *, sum(new::INT) OVER (PARTITION BY SK_ID_CURR, MODEL_VERSION ORDER BY SCORED_AT RANGE UNBOUNDED PRECEDING) AS burst FROM gaps)
SELECT SK_ID_CURR, MODEL_VERSION, min(SCORED_AT) AS burst_start, max(SCORED_AT) AS burst_end, count(*) AS scores,
       min(p) AS lowest_probability, max(p) AS highest_probability, bool_or(p >= 0.55) AND bool_or(p < 0.55) AS decision_changed
FROM bursts GROUP BY SK_ID_CURR, MODEL_VERSION, burst HAVING count(*) > 1
"""

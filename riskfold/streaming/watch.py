"""Streams that watch the scoring service: applications left without a score, and models whose scores drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskfold.functions.rates import exact_sum
from riskfold.sources import schemas, snapshots
from riskfold.streaming.jobs import read_stream, _start

#: An application should have a score within this time.
DUE = "48 hours"
#: Rows may come so much later than the newest one before them.
LATE = "1 day"
UNSCORED = T.StructType([
    T.StructField("SK_ID_CURR", T.LongType()),
    T.StructField("RECEIVED_AT", T.TimestampType()),
    T.StructField("due_at", T.TimestampType()),
])

BASELINE_DAYS = 30
#: What a day's mean may be off, in standard errors, without adding to the drift; and the drift that raises the alarm.
SLACK = 0.5
ALARM = 5.0
DRIFT = T.StructType([
    T.StructField("MODEL_VERSION", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("scored", T.LongType()),
    T.StructField("mean_score", T.DoubleType()),
    T.StructField("drift_up", T.DoubleType()),
    T.StructField("drift_down", T.DoubleType()),
    T.StructField("alarm", T.BooleanType()),
])


def unscored_applications(applications: DataFrame, scores: DataFrame) -> DataFrame:
    """Application records without any score from their arrival until they are due; both inputs are streams.

    An outer join over time: a record without a score is reported once, as soon
    as both streams have passed its due time.  State is kept for about three
    days of either stream.
    """
    records = (applications.select("SK_ID_CURR", "RECEIVED_AT").withWatermark("RECEIVED_AT", LATE)
               .dropDuplicates(["SK_ID_CURR", "RECEIVED_AT"]))
    given = scores.filter("DEFAULT_PROBABILITY is not null").select(
        F.col("SK_ID_CURR").alias("scored_id"), "SCORED_AT").withWatermark("SCORED_AT", LATE)
    due = F.col("RECEIVED_AT") + F.expr(f"interval {DUE}")
    in_time = (F.col("SK_ID_CURR") == F.col("scored_id")) & (F.col("SCORED_AT") >= F.col("RECEIVED_AT")) & (F.col("SCORED_AT") <= due)
    return records.join(given, in_time, "left_outer").filter("scored_id is null").select("SK_ID_CURR", "RECEIVED_AT", due.alias("due_at"))


def start_unscored_applications(spark: SparkSession, applications: str, scores: str, checkpoint: str, out: str,
                                available_now: bool = True) -> StreamingQuery:
    """Append unscored records to Parquet files in ``out``; the sink's own log keeps a restart from repeating any."""
    found = unscored_applications(read_stream(spark, applications, schemas.LOAN_APPLICATIONS),
                                  read_stream(spark, scores, schemas.SCORE_LOG))
    writer = found.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", out)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def daily_scores(scores: DataFrame) -> DataFrame:
    """Per version and UTC day of scoring, over distinct scores: count, exact sums, least and greatest."""
    score = F.col("DEFAULT_PROBABILITY")
    valid = scores.filter(score.isNotNull()).dropDuplicates(["SCORE_ID"])
    day = F.to_date(F.to_utc_timestamp("SCORED_AT", F.current_timezone()))
    return valid.groupBy("MODEL_VERSION", day.alias("day")).agg(
        F.count(F.lit(1)).alias("scored"), exact_sum(score).alias("total"), exact_sum(score * score).alias("squares"),
        F.min(score).alias("least"), F.max(score).alias("greatest"))


def score_drift(daily: DataFrame) -> DataFrame:
    """A running test of each day's mean score against the model's first 30 days (two one-sided cumulative sums).

    The drift of a day is what is left of the sum of deviations since it last
    fell to zero: the running sum less its least value so far.
    """
    whole = Window.partitionBy("MODEL_VERSION")
    along = whole.orderBy("day")
    early = F.col("day") < F.date_add(F.min("day").over(whole), BASELINE_DAYS)

    def baseline(function, column: str):
        return function(F.when(F.col("early"), F.col(column))).over(whole)

    marked = daily.withColumn("early", early)
    count, total = baseline(F.sum, "scored"), baseline(F.sum, "total").cast("double")
    spread = F.sqrt((baseline(F.sum, "squares").cast("double") - total * total / count) / count)
    later = marked.select("*", (total / count).alias("mean"), spread.alias("spread"),
                          (baseline(F.max, "greatest") > baseline(F.min, "least")).alias("varied")).filter("varied and not early")
    mean = F.col("total").cast("double") / F.col("scored")
    z = (mean - F.col("mean")) * F.sqrt("scored") / F.col("spread")
    sums = later.select("MODEL_VERSION", "day", "scored", mean.alias("mean_score"),
                        F.sum(z - SLACK).over(along).alias("up"), F.sum(-z - SLACK).over(along).alias("down"))
    drift = sums.select("MODEL_VERSION", "day", "scored", "mean_score", *[
        (F.col(side) - F.least(F.min(side).over(along), F.lit(0.0))).alias(f"drift_{side}") for side in ("up", "down")])
    return drift.withColumn("alarm", F.greatest("drift_up", "drift_down") > ALARM)


def start_score_drift_alarm(spark: SparkSession, source: str, checkpoint: str, out_base: str,
                            available_now: bool = True) -> StreamingQuery:
    """Publish every model's drift anew after each micro-batch; late scores correct the days they belong to."""
    daily = daily_scores(read_stream(spark, source, schemas.SCORE_LOG))
    return _start(daily, checkpoint, "complete", lambda df, _: snapshots.publish(score_drift(df), out_base), available_now)


def latest_score_drift(spark: SparkSession, out_base: str) -> DataFrame:
    return snapshots.read_latest(spark, out_base, DRIFT)

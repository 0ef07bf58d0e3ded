"""How the applicants are spread: extreme amounts taken out of the mart, and shifts since a model was trained."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions.joins import stored_lookup
from riskfold.operators.features import MART_CATEGORICALS, MART_COLUMNS, MART_INPUTS, fill_mart_inputs, mart_from_clean
from riskfold.operators.ranks import column_values, running_totals
from riskfold.operators.upsert import latest_per_key
from riskfold.plans.inputs import RISK_MART_SQL, risk_mart
from riskfold.session import work_path
from riskfold.sources import schemas, snapshots, tables

AMOUNTS = ("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY")
#: An amount is extreme when it lies further outside the quartiles than so many times their distance.
REACH = 3
SHIFT_BINS = 10
#: Empty bins count as this share, so that the index stays finite.
LEAST_SHARE = 0.0001


@dataclass(frozen=True)
class OutlierRun:
    """Where the kept and the removed rows are, and rows and default rate in percent before and after."""

    kept_path: str
    removed_path: str
    rows_before: int
    rows_after: int
    default_percent_before: float | None
    default_percent_after: float | None


def amount_limits(mart: DataFrame, columns=AMOUNTS) -> dict[str, tuple[float, float]]:
    """The least and the greatest value of each column that is not extreme, from its exact quartiles."""
    counts = column_values(mart, columns)
    sizes = counts.groupBy("column_name").agg(F.sum("rows").alias("all_rows"))
    ranked = running_totals(counts, ["column_name"], "value", {"rows": "below"}).join(F.broadcast(sizes), "column_name")

    def at(quarter: int):
        """The value at rank ceil(quarter n / 4): the first that has at least so many rows up to it."""
        return F.min(F.when((F.col("below") + F.col("rows")) * 4 >= F.col("all_rows") * quarter, F.col("value")))

    return {row[0]: (row[1] - REACH * (row[2] - row[1]), row[2] + REACH * (row[2] - row[1]))
            for row in ranked.groupBy("column_name").agg(at(1), at(3)).collect()}


def remove_outliers(mart: DataFrame, kept_base: str, removed_base: str) -> OutlierRun:
    """Publish the mart without rows that hold an extreme amount, and those rows apart with the columns at fault."""
    spark, limits = mart.sparkSession, amount_limits(mart)
    faults = F.array_compact(F.array(*[
        F.when((F.col(c) < low) | (F.col(c) > high), F.lit(c)) for c, (low, high) in limits.items()])).cast("array<string>")
    marked = mart.withColumn("extreme_columns", faults)
    kept = snapshots.publish(marked.filter("size(extreme_columns) = 0").drop("extreme_columns"), kept_base)
    removed = snapshots.publish(marked.filter("size(extreme_columns) > 0"), removed_base)

    def totals(path: str) -> tuple[int, int]:
        return tuple(spark.read.schema(schemas.MART).parquet(path).agg(F.count(F.lit(1)), F.coalesce(F.sum("TARGET"), F.lit(0))).first())

    (left, left_defaults), (gone, gone_defaults) = totals(kept), totals(removed)
    before, defaults = left + gone, left_defaults + gone_defaults
    return OutlierRun(kept, removed, before, left, 100 * defaults / before if before else None,
                      100 * left_defaults / left if left else None)


def outlier_free_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart without applications whose income, credit or annuity is extreme."""
    run = remove_outliers(risk_mart(spark, folder), work_path(spark, "outlier_free_mart"), work_path(spark, "outliers"))
    return spark.read.schema(schemas.MART).parquet(run.kept_path)


def training_population_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How far applicants since each model's training differ from those before, feature by feature.

    The population stability index compares the shares of ten bins (or of each
    exact value of a text column) before and after.  Applications are counted by
    value once; models only add up these counts.
    """
    features = [c for c in MART_COLUMNS if c not in ("SK_ID_CURR", "TARGET")]
    raw = tables.loan_applications(spark, folder)
    current = latest_per_key(raw.select(*MART_INPUTS, "APPLIED_AT", "RECEIVED_AT"), ["SK_ID_CURR"], "RECEIVED_AT")
    mart = mart_from_clean(fill_mart_inputs(current, keep=("APPLIED_AT",)), keep=("APPLIED_AT",))
    models = stored_lookup(tables.model_versions(spark, folder).select("MODEL_VERSION", "TRAINED_AT", "FEATURES"))
    dates = F.array_sort(F.array_distinct(F.collect_list("TRAINED_AT")))
    dated = mart.join(F.broadcast(models.agg(dates.alias("dates"))))
    # How many models were trained by the time of the application; its place among the training dates.
    era = F.size(F.filter("dates", lambda date: date <= F.col("APPLIED_AT")))
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), (F.lit(None) if c in MART_CATEGORICALS else F.col(c)).cast("double").alias("number"),
                 (F.col(c) if c in MART_CATEGORICALS else F.lit(None)).cast("string").alias("word")) for c in features]))
    counts = stored_lookup(dated.select(era.alias("era"), pairs).groupBy("era", "feature", "number", "word").agg(
        F.count(F.lit(1)).alias("rows")))

    eras = models.join(F.broadcast(models.agg(dates.alias("dates")))).select(
        "MODEL_VERSION", F.array_position("dates", F.col("TRAINED_AT")).alias("trained"), F.explode(F.array_distinct("FEATURES")).alias("feature"))
    wanted = eras.filter(F.col("feature").isin(features))
    later = F.col("era") >= F.col("trained")
    values = counts.join(F.broadcast(wanted), "feature").groupBy("MODEL_VERSION", "feature", "number", "word").agg(
        F.sum(F.when(~later, F.col("rows")).otherwise(0)).alias("before"), F.sum(F.when(later, F.col("rows")).otherwise(0)).alias("after"))
    group = ["MODEL_VERSION", "feature"]
    ranked = running_totals(values.filter("number is not null"), group, "number", {"before": "below"})
    known = Window.partitionBy(*group)
    place = F.least(F.lit(SHIFT_BINS - 1), F.expr(f"({SHIFT_BINS} * below) div all_before"))
    numeric = ranked.join(stored_lookup(values.filter("number is not null").groupBy(*group).agg(F.sum("before").alias("all_before"))), group)
    binned = numeric.select(*group, F.when(F.col("all_before") > 0, place).cast("string").alias("bin"), "before", "after").unionByName(
        values.filter("number is null").select(*group, F.concat(F.lit("="), "word").alias("bin"), "before", "after"))
    bins = binned.groupBy(*group, "bin").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    shares = bins.select(*group, F.sum("before").over(known).alias("before_rows"), F.sum("after").over(known).alias("after_rows"), "before", "after")
    p = F.greatest(F.try_divide("before", "before_rows"), F.lit(LEAST_SHARE))
    q = F.greatest(F.try_divide("after", "after_rows"), F.lit(LEAST_SHARE))
    index = F.sum((q - p) * F.log(q / p))
    found = shares.groupBy(*group, "before_rows", "after_rows").agg(index.alias("index"))
    return found.select(*group, "before_rows", "after_rows",
                        F.when((F.col("before_rows") > 0) & (F.col("after_rows") > 0), F.col("index")).alias("stability_index"))


# Reference SQL (DuckDB); the tests compare the jobs with it.
OUTLIER_FREE_MART_SQL = f"WITH mart AS ({RISK_MART_SQL}) SELECT * FROM mart WHERE " + " AND ".join(
    f"{c} BETWEEN (SELECT q[1] - {REACH} * (q[2] - q[1]) FROM (SELECT quantile_disc({c}, [0.25, 0.75]) AS q FROM mart)) "
    f"AND (SELECT q[2] + {REACH} * (q[2] - q[1]) FROM (SELECT quantile_disc({c}, [0.25, 0.75]) AS q FROM mart))" for c in AMOUNTS)

STABILITY_COLUMNS = {c: c in MART_CATEGORICALS for c in MART_COLUMNS if c not in ("SK_ID_CURR", "TARGET")}
TRAINING_POPULATION_SHIFT_SQL = f"""
WITH current_rows AS (SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY RECEIVED_AT DESC) = 1),
mart AS ({RISK_MART_SQL.replace("FROM loan_applications", "FROM current_rows")}),
dated AS (SELECT mart.*, APPLIED_AT FROM mart JOIN (SELECT SK_ID_CURR, APPLIED_AT FROM current_rows) USING (SK_ID_CURR)),
pairs AS ({" UNION ALL ".join(
    f"SELECT APPLIED_AT, '{c}' AS feature, {'NULL::DOUBLE' if text else f'CAST({c} AS DOUBLE)'} AS number, {c if text else 'NULL'} AS word FROM dated"
    for c, text in STABILITY_COLUMNS.items())}),
models AS (SELECT DISTINCT MODEL_VERSION, TRAINED_AT, unnest(FEATURES) AS feature FROM model_versions),
cuts AS (SELECT MODEL_VERSION, feature, quantile_disc(number, [{", ".join(f"{k / SHIFT_BINS}" for k in range(1, SHIFT_BINS))}])
                  FILTER (WHERE APPLIED_AT < TRAINED_AT) AS cut FROM pairs JOIN models USING (feature) GROUP BY ALL),
bins AS (SELECT MODEL_VERSION, feature, CASE WHEN number IS NOT NULL THEN CAST(len(list_filter(list_distinct(cut), lambda x: x < number)) AS VARCHAR) ELSE word END AS bin,
                count(*) FILTER (WHERE APPLIED_AT < TRAINED_AT) AS before, count(*) FILTER (WHERE APPLIED_AT >= TRAINED_AT) AS after
         FROM pairs JOIN models USING (feature) JOIN cuts USING (MODEL_VERSION, feature) GROUP BY ALL),
shares AS (SELECT *, sum(before) OVER w AS n, sum(after) OVER w AS m FROM bins WINDOW w AS (PARTITION BY MODEL_VERSION, feature))
SELECT MODEL_VERSION, feature, CAST(any_value(n) AS BIGINT) AS before_rows, CAST(any_value(m) AS BIGINT) AS after_rows,
       CASE WHEN any_value(n) > 0 AND any_value(m) > 0 THEN
         sum((greatest(after / m, {LEAST_SHARE}) - greatest(before / n, {LEAST_SHARE})) * ln(greatest(after / m, {LEAST_SHARE}) / greatest(before / n, {LEAST_SHARE}))) END AS stability_index
FROM shares GROUP BY MODEL_VERSION, feature
"""

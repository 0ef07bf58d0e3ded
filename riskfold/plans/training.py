"""Model preparation, training and scoring jobs: ``(spark, folder) -> DataFrame``.

The final model is a class-weighted random forest on the 13 mart features
(strings label-encoded); the baseline is a class-weighted L2 logistic
regression on standardised features.  Training frames are checkpointed into
the shared work folder before fitting, so an executor lost mid-fit re-reads
its partition instead of recomputing the scan, cleaning, encoding and split.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.joins import stored_lookup
from riskfold.operators import evaluation as ev
from riskfold.operators import models, preparation
from riskfold.operators.features import (
    MART_CATEGORICALS,
    MART_INPUTS,
    MODEL_FEATURES,
    fill_mart_inputs,
    mart_from_clean,
    model_frame,
)
from riskfold.plans.inputs import RISK_MART_SQL, risk_mart, table_fingerprint
from riskfold.plans.scoring import current_rows
from riskfold.plans.pipelines import export_predictions_csv, read_csv_export
from riskfold.session import work_path, work_root
from riskfold.sources import schemas, snapshots, tables

THRESHOLD = 0.55
SEED = 42


def encoded_mart(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The model frame (null ratios read as 0) with strings encoded, and the code table."""
    mart = model_frame(risk_mart(spark, folder))
    work_root(spark)
    # The code table is reused to encode current applications later.
    codes = stored_lookup(preparation.label_codes(mart, MART_CATEGORICALS))
    return preparation.encode(mart, codes, MART_CATEGORICALS), codes


def label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes of the six mart string columns, by code-point order of their values."""
    return preparation.label_codes(risk_mart(spark, folder), MART_CATEGORICALS)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the mart with exact per-class test counts."""
    split = preparation.stratified_split(risk_mart(spark, folder), seed=SEED)
    return split.select("SK_ID_CURR", "TARGET", "split")


def scaling_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population standard deviation of each encoded model feature."""
    encoded, _ = encoded_mart(spark, folder)
    return preparation.scaling_parameters(encoded, MODEL_FEATURES)


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class weights n / (classes x class count) over the mart."""
    return preparation.balanced_class_weights(risk_mart(spark, folder))


def _scale_and_weigh(fit_rows: DataFrame, apply_to: list[DataFrame]) -> list[DataFrame]:
    """Scale with constants from ``fit_rows`` and add its balanced class weights (one aggregate)."""
    params, counts = preparation.feature_moments(fit_rows, MODEL_FEATURES)
    weights = models.balanced_weights(counts)
    return [models.with_class_weights(models.scale_columns(df, params), weights) for df in apply_to]


def logistic_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the weighted L2 logistic regression over every mart row."""
    encoded, _ = encoded_mart(spark, folder)
    encoded = encoded.checkpoint(eager=True)
    (ready,) = _scale_and_weigh(encoded, [encoded])
    model = models.fit_logistic_regression(ready, MODEL_FEATURES)
    return models.coefficients_frame(spark, model, MODEL_FEATURES)


def _split_encoded(spark: SparkSession, folder: str):
    """Encoded mart (checkpointed once), split into train and test; also the class sizes."""
    encoded, codes = encoded_mart(spark, folder)
    encoded = models.spread(encoded, tables.loan_applications(spark, folder).count()).checkpoint(eager=True)
    split, sizes = preparation.stratified_split_with_sizes(encoded, seed=SEED)
    split = split.checkpoint(eager=True)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return train, test, codes, sizes


_BASELINES: dict = {}


def baseline_model(spark: SparkSession, folder: str):
    """The baseline logistic regression on the training split, fitted once per application.

    Returns ``(model, scaled test rows)``.
    """
    key = _folder_key(spark, folder)
    if key not in _BASELINES:
        train, test, _, _ = trained_forest_inputs(spark, folder)
        ready_train, ready_test = _scale_and_weigh(train, [train, test])
        _BASELINES[key] = (models.fit_logistic_regression(ready_train, MODEL_FEATURES), ready_test)
    return _BASELINES[key]


def logistic_regression_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline logistic regression fitted on the training split, scored on the test split."""
    model, ready_test = baseline_model(spark, folder)
    scored = models.positive_probability(model, ready_test, MODEL_FEATURES)
    return scored.select(
        "SK_ID_CURR", F.col("TARGET").alias("Actual_TARGET"), "Default_Probability",
        (F.col("Default_Probability") > 0.5).cast("int").alias("Predicted_TARGET"),
    )


_FORESTS: dict = {}
_SPLITS: dict = {}


def _folder_key(spark: SparkSession, folder: str) -> str:
    """Memo key: the application, the folder and the current version of its applications table."""
    version = table_fingerprint(spark, tables.table_path(folder, "loan_applications"))
    return hashlib.sha1(f"{spark.sparkContext.applicationId}|{folder}|{version}".encode()).hexdigest()[:16]


def trained_forest_inputs(spark: SparkSession, folder: str):
    """``(train, test, codes, sizes)`` of the encoded, split mart, computed once per application."""
    key = _folder_key(spark, folder)
    if key not in _SPLITS:
        _SPLITS[key] = _split_encoded(spark, folder)
    return _SPLITS[key]


def trained_forest(spark: SparkSession, folder: str):
    """The final forest for ``folder``, fitted once per application and reused by later jobs.

    Returns ``(model, codes, train, test)``.
    """
    key = _folder_key(spark, folder)
    if key not in _FORESTS:
        train, test, codes, sizes = trained_forest_inputs(spark, folder)
        ready = models.with_class_weights(train, models.balanced_weights(sizes.train))
        model = models.fit_random_forest(ready, MODEL_FEATURES, seed=SEED)
        _FORESTS[key] = (model, codes, train, test)
    return _FORESTS[key]


def _prediction_rows(model, test: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    scored = models.positive_probability(model, test, MODEL_FEATURES)
    return scored.select(
        "SK_ID_CURR", *[c for c in MODEL_FEATURES],
        F.col("TARGET").alias("Actual_TARGET"),
        (F.col("Default_Probability") >= threshold).cast("int").alias("Predicted_TARGET"),
        "Default_Probability",
    )


def train_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """Encode, split, fit the forest, score the test rows and publish the predictions as the table ``default_predictions``."""
    model, _, _, test = trained_forest(spark, folder)
    predictions = _prediction_rows(model, test)
    base = work_path(spark, "predictions")
    return spark.read.schema(schemas.PREDICTIONS).parquet(snapshots.publish_table(predictions, base, "default_predictions"))


def predictions_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The final forest's test predictions as headered CSV files, read back with their declared types."""
    model, _, _, test = trained_forest(spark, folder)
    path = export_predictions_csv(_prediction_rows(model, test), work_path(spark, "predictions_csv"))
    return read_csv_export(spark, path, schemas.PREDICTIONS)


def save_forest(spark: SparkSession, folder: str, path: str) -> None:
    """Train the final forest and save it with its label codes in a new folder."""
    model, codes, _, _ = trained_forest(spark, folder)
    model.save(f"{path}/forest")
    codes.write.parquet(f"{path}/codes")


def load_forest(spark: SparkSession, path: str) -> tuple[RandomForestClassificationModel, DataFrame]:
    """A saved forest and its label codes."""
    return RandomForestClassificationModel.load(f"{path}/forest"), spark.read.parquet(f"{path}/codes")


def score_applications(applications: DataFrame, model, codes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each raw application's default probability and decision, with its id and the columns ``keep``.

    A text value that the codes lack gets a code of its own, below all others.
    """
    mart = model_frame(mart_from_clean(fill_mart_inputs(applications, keep), keep))
    encoded = preparation.encode(mart, codes, MART_CATEGORICALS).fillna(-1, subset=list(MART_CATEGORICALS))
    return models.positive_probability(model, encoded, MODEL_FEATURES).select(
        "SK_ID_CURR", *keep, "Default_Probability",
        (F.col("Default_Probability") >= THRESHOLD).cast("int").alias("Predicted_TARGET"),
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest impurity importances of the final forest."""
    model = trained_forest(spark, folder)[0]
    return models.importance_frame(spark, model, MODEL_FEATURES, 10)


def trained_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline logistic regression, forest at 0.30 and forest at 0.55 on the same test split."""
    model, _, train, test = trained_forest(spark, folder)
    lr, ready_test = baseline_model(spark, folder)
    lr_scores = models.positive_probability(lr, ready_test, MODEL_FEATURES)
    # Both thresholds and every figure read the forest's scores, which are dear, so they are stored.
    rf_scores = models.positive_probability(model, test, MODEL_FEATURES).select("TARGET", "Default_Probability").checkpoint()
    rows = lr_scores.select(
        F.lit("logistic_regression").alias("model"), F.lit(0.5).alias("threshold"),
        F.col("TARGET").alias(ev.LABEL), F.col("Default_Probability").alias(ev.SCORE), F.lit(True).alias("__strict"),
    )
    for t in (0.30, 0.55):
        rows = rows.unionByName(rf_scores.select(
            F.lit(f"random_forest@{t:.2f}").alias("model"), F.lit(t).alias("threshold"),
            F.col("TARGET").alias(ev.LABEL), F.col("Default_Probability").alias(ev.SCORE), F.lit(False).alias("__strict"),
        ))
    above = F.when(F.col("__strict"), F.col(ev.SCORE) > F.col("threshold")).otherwise(F.col(ev.SCORE) >= F.col("threshold"))
    decided = rows.withColumn(ev.SCORE, F.col(ev.SCORE)).withColumn("__pred", above)
    group = ["model", "threshold"]
    conf = decided.groupBy(*group).agg(
        F.count_if(~F.col("__pred") & (F.col(ev.LABEL) == 0)).alias("TN"),
        F.count_if(F.col("__pred") & (F.col(ev.LABEL) == 0)).alias("FP"),
        F.count_if(~F.col("__pred") & (F.col(ev.LABEL) == 1)).alias("FN"),
        F.count_if(F.col("__pred") & (F.col(ev.LABEL) == 1)).alias("TP"),
    )
    metrics = ev.metrics_from_confusion(conf, group)
    auc = ev.exact_auc(ev.score_histogram(rows, group), group).select(*group, "auc")
    return metrics.join(auc, group).orderBy("model")


def score_current_applications(spark: SparkSession, folder: str, saved: str | None = None) -> DataFrame:
    """Score every applicant's current application and publish the scores as the table ``current_application_scores``.

    ``saved`` names the folder of a saved forest; without it the final forest
    is trained first.
    """
    model, codes = load_forest(spark, saved) if saved else trained_forest(spark, folder)[:2]
    current = current_rows(tables.loan_applications(spark, folder).select(*MART_INPUTS, "RECEIVED_AT"))
    out = score_applications(current, model, codes)
    return spark.read.schema(out.schema).parquet(snapshots.publish_table(
        out, work_path(spark, "current_scores"), "current_application_scores"))


# Reference SQL (DuckDB) for the deterministic preparation steps; the tests compare the jobs with it.

LABEL_ENCODING_SQL = f"""
WITH mart AS ({RISK_MART_SQL}),
v AS (
  SELECT DISTINCT 'INCOME_SEGMENT' AS column_name, INCOME_SEGMENT AS value FROM mart
  UNION SELECT DISTINCT 'CREDIT_RISK_BAND', CREDIT_RISK_BAND FROM mart
  UNION SELECT DISTINCT 'ANNUITY_RISK_BAND', ANNUITY_RISK_BAND FROM mart
  UNION SELECT DISTINCT 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE FROM mart
  UNION SELECT DISTINCT 'OCCUPATION_TYPE', OCCUPATION_TYPE FROM mart
  UNION SELECT DISTINCT 'CODE_GENDER', CODE_GENDER FROM mart
)
SELECT column_name, value,
  CAST(dense_rank() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v WHERE value IS NOT NULL
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT TARGET, CAST(count(*) AS BIGINT) AS class_count,
  sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({RISK_MART_SQL}) GROUP BY TARGET
"""

_ENCODED_SQL = f"""
WITH mart AS ({RISK_MART_SQL}), codes AS ({LABEL_ENCODING_SQL})
SELECT m.AMT_INCOME_TOTAL, m.AMT_CREDIT, m.AMT_ANNUITY, m.AGE_YEARS, m.EMPLOYMENT_YEARS,
  coalesce(m.CREDIT_INCOME_RATIO, 0) AS CREDIT_INCOME_RATIO, coalesce(m.ANNUITY_INCOME_RATIO, 0) AS ANNUITY_INCOME_RATIO,
  c1.code AS INCOME_SEGMENT, c2.code AS CREDIT_RISK_BAND, c3.code AS ANNUITY_RISK_BAND,
  c4.code AS NAME_EDUCATION_TYPE, c5.code AS OCCUPATION_TYPE, c6.code AS CODE_GENDER
FROM mart m
JOIN codes c1 ON c1.column_name = 'INCOME_SEGMENT' AND c1.value = m.INCOME_SEGMENT
JOIN codes c2 ON c2.column_name = 'CREDIT_RISK_BAND' AND c2.value = m.CREDIT_RISK_BAND
JOIN codes c3 ON c3.column_name = 'ANNUITY_RISK_BAND' AND c3.value = m.ANNUITY_RISK_BAND
JOIN codes c4 ON c4.column_name = 'NAME_EDUCATION_TYPE' AND c4.value = m.NAME_EDUCATION_TYPE
JOIN codes c5 ON c5.column_name = 'OCCUPATION_TYPE' AND c5.value = m.OCCUPATION_TYPE
JOIN codes c6 ON c6.column_name = 'CODE_GENDER' AND c6.value = m.CODE_GENDER
"""

SCALING_PARAMETERS_SQL = "SELECT feature, mean, CASE WHEN sd > 0 THEN sd ELSE 1.0 END AS scale FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, avg(\"{f}\") AS mean, stddev_pop(\"{f}\") AS sd FROM ({_ENCODED_SQL})"
    for f in MODEL_FEATURES
) + "\n)"

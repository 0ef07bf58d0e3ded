"""Declared schemas.  Jobs never infer types: a schema is part of each table's definition."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _schema(columns: str) -> T.StructType:
    """A nullable schema from ``"name type, name type, ..."`` with the simple types above."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


LOAN_APPLICATIONS = _schema(
    "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
    "FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN int, AMT_INCOME_TOTAL double, "
    "AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, "
    "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, "
    "NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, DAYS_BIRTH int, DAYS_EMPLOYED int, "
    "DAYS_REGISTRATION double, DAYS_ID_PUBLISH int, OWN_CAR_AGE double, FLAG_MOBIL int, FLAG_EMAIL int, "
    "OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, REGION_RATING_CLIENT int, "
    "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START int, ORGANIZATION_TYPE string, "
    "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, APARTMENTS_AVG double, "
    "COMMONAREA_AVG double, OBS_30_CNT_SOCIAL_CIRCLE double, DAYS_LAST_PHONE_CHANGE double, "
    "AMT_REQ_CREDIT_BUREAU_YEAR double, EXT_BUREAU_REF bigint, IS_ONLINE_APPLICATION boolean, "
    "UNDERWRITER_COMMENT string, APPLIED_AT timestamp, RECEIVED_AT timestamp"
)

SCORE_LOG = _schema(
    "SCORE_ID bigint, SK_ID_CURR bigint, MODEL_VERSION string, SCORED_AT timestamp, "
    "DEFAULT_PROBABILITY double, ACTUAL_TARGET int, SCORING_CHANNEL string"
)

MODEL_VERSIONS = _schema(
    "MODEL_VERSION string, ALGORITHM string, TRAINED_AT timestamp, DECISION_THRESHOLD double, "
    "N_TREES int, MAX_DEPTH int, CLASS_WEIGHT string, RANDOM_SEED int, FEATURES array<string>, NOTES string"
)

FILTER_SELECTIONS = _schema(
    "SELECTION_ID bigint, SAVED_AT timestamp, SAVED_BY string, DIMENSION string, VALUE string"
)

# The dashboard mart: fifteen columns in this order.
MART = _schema(
    "SK_ID_CURR bigint, TARGET int, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, "
    "AGE_YEARS int, EMPLOYMENT_YEARS int, CREDIT_INCOME_RATIO double, ANNUITY_INCOME_RATIO double, "
    "INCOME_SEGMENT string, CREDIT_RISK_BAND string, ANNUITY_RISK_BAND string, "
    "NAME_EDUCATION_TYPE string, OCCUPATION_TYPE string, CODE_GENDER string"
)

# Test-row predictions written by the training job: mart features with encoded strings.
PREDICTIONS = _schema(
    "SK_ID_CURR bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, "
    "AGE_YEARS int, EMPLOYMENT_YEARS int, CREDIT_INCOME_RATIO double, ANNUITY_INCOME_RATIO double, "
    "INCOME_SEGMENT int, CREDIT_RISK_BAND int, ANNUITY_RISK_BAND int, NAME_EDUCATION_TYPE int, "
    "OCCUPATION_TYPE int, CODE_GENDER int, Actual_TARGET int, Predicted_TARGET int, "
    "Default_Probability double"
)

TABLE_SCHEMAS = {
    "loan_applications": LOAN_APPLICATIONS,
    "score_log": SCORE_LOG,
    "model_versions": MODEL_VERSIONS,
    "filter_selections": FILTER_SELECTIONS,
}

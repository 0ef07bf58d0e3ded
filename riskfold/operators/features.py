"""Applicant features, business bands and the 15-column dashboard mart.

All of these are projections: they add columns with built-in expressions and
stay inside whole-stage code generation, fused with the scan and with whatever
aggregate reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskfold.functions import bands
from riskfold.operators.quality import (
    CleaningPlan,
    fill_nulls,
    numeric_and_categorical,
    plan_cleaning,
)

# Raw columns the mart is built from.
MART_INPUTS = (
    "SK_ID_CURR", "TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY",
    "DAYS_BIRTH", "DAYS_EMPLOYED", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "CODE_GENDER",
)

# The dashboard mart, in column order.
MART_COLUMNS = (
    "SK_ID_CURR", "TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY",
    "AGE_YEARS", "EMPLOYMENT_YEARS", "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO",
    "INCOME_SEGMENT", "CREDIT_RISK_BAND", "ANNUITY_RISK_BAND",
    "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "CODE_GENDER",
)

# The four columns dashboard filters select on.
FILTER_DIMENSIONS = ("INCOME_SEGMENT", "CODE_GENDER", "CREDIT_RISK_BAND", "ANNUITY_RISK_BAND")

# String columns of the mart, encoded as integers for the models.
MART_CATEGORICALS = (
    "INCOME_SEGMENT", "CREDIT_RISK_BAND", "ANNUITY_RISK_BAND",
    "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "CODE_GENDER",
)

# Model features: every mart column except the id and the label.
MODEL_FEATURES = tuple(c for c in MART_COLUMNS if c not in ("SK_ID_CURR", "TARGET"))


class MissingMartInput(ValueError):
    """A column the mart needs is absent from the raw table or dropped by cleaning."""


def add_applicant_features(df: DataFrame) -> DataFrame:
    """AGE_YEARS, EMPLOYMENT_YEARS, CREDIT_INCOME_RATIO and ANNUITY_INCOME_RATIO."""
    return df.withColumns({
        "AGE_YEARS": bands.years_from_days("DAYS_BIRTH"),
        "EMPLOYMENT_YEARS": bands.years_from_days("DAYS_EMPLOYED"),
        "CREDIT_INCOME_RATIO": bands.ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
        "ANNUITY_INCOME_RATIO": bands.ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    })


def add_risk_bands(df: DataFrame, null_label: str | None = bands.UNKNOWN) -> DataFrame:
    """INCOME_SEGMENT, CREDIT_RISK_BAND and ANNUITY_RISK_BAND (ratios must exist)."""
    return df.withColumns({
        "INCOME_SEGMENT": bands.income_segment("AMT_INCOME_TOTAL"),
        "CREDIT_RISK_BAND": bands.credit_burden_band("CREDIT_INCOME_RATIO", null_label),
        "ANNUITY_RISK_BAND": bands.repayment_burden_band("ANNUITY_INCOME_RATIO", null_label),
    })


def add_report_bands(df: DataFrame) -> DataFrame:
    """credit_amount_band and age_group, as used by the SQL report set."""
    return df.withColumns({
        "credit_amount_band": bands.credit_amount_band("AMT_CREDIT"),
        "age_group": bands.age_group("DAYS_BIRTH"),
    })


def check_mart_inputs(raw: DataFrame, plan: CleaningPlan | None = None) -> None:
    """Fail, naming the columns, when a mart input is absent or dropped as sparse."""
    missing = [c for c in MART_INPUTS if c not in raw.columns]
    if plan is not None:
        missing += [c for c in MART_INPUTS if c in plan.dropped]
    if missing:
        raise MissingMartInput("mart input columns missing after cleaning: " + ", ".join(missing))


def fill_mart_inputs(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The mart's input columns, cleaned exactly as the full cleaning step would, and the columns ``keep`` as they are."""
    numeric, categorical = numeric_and_categorical(raw, list(MART_INPUTS))
    return fill_nulls(raw.select(*MART_INPUTS, *keep), numeric, categorical)


def mart_from_clean(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derive features and bands from cleaned applications and project the mart, followed by the columns ``keep``."""
    return add_risk_bands(add_applicant_features(clean)).select(*MART_COLUMNS, *keep)


def build_mart(raw: DataFrame, plan: CleaningPlan | None = None) -> DataFrame:
    """The dashboard mart from raw applications.

    Without a ``plan`` this profiles only the mart's input columns (one pruned
    aggregate) to make sure none of them would be dropped as sparse; the mart
    itself is then a lazy projection of the scan.
    """
    check_mart_inputs(raw)
    if plan is None:
        plan = plan_cleaning(raw, columns=list(MART_INPUTS))
    check_mart_inputs(raw, plan)
    return mart_from_clean(fill_mart_inputs(raw))


def model_frame(mart: DataFrame) -> DataFrame:
    """Mart rows ready for the models: null ratios read as 0."""
    return mart.fillna(0.0, subset=["CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO"])

"""Reports on groups of applicants that the raw columns do not name: merged spellings, attribute combinations."""

from __future__ import annotations

import re
import unicodedata
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.rates import percent_2dp
from riskfold.operators.features import MART_CATEGORICALS
from riskfold.operators.linking import linked_groups, near_spellings
from riskfold.plans.inputs import risk_mart
from riskfold.sources import tables

#: Shorter spellings belong together only when their plain forms are equal.
SHORTEST_NEAR = 6
#: A combination is common when so many percent of the defaulters have it.
COMMON_PERCENT = 5


def _plain(values: pd.Series) -> pd.Series:
    return values.map(lambda value: value and re.sub(r"\s+", " ", unicodedata.normalize("NFC", value).lower()).strip())


def plain_form(column: str) -> Column:
    """Composed characters, lower case, single spaces inside and none around."""
    return F.pandas_udf(_plain, "string")(column)


def merge_spellings(rows: DataFrame, column: str, label: str) -> DataFrame:
    """Rows and label sum for each group of spellings: value (the most frequent one), spellings, rows, hits.

    Null is a group of its own without spellings.  Only distinct spellings are
    compared, never rows.
    """
    counts = rows.groupBy(F.col(column).alias("spelling")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(label).alias("hits")).withColumn("form", plain_form("spelling")).checkpoint()
    groups = linked_groups(near_spellings(counts.filter("form is not null"), "form", SHORTEST_NEAR))
    merged = counts.join(groups, counts["form"] == groups["value"], "left").withColumn("group", F.coalesce("group", "form"))
    best = F.min(F.struct(-F.col("rows"), "spelling"))["spelling"]
    return merged.groupBy("group").agg(best.alias("value"), F.array_sort(F.collect_list("spelling")).alias("spellings"),
                                       F.sum("rows").alias("rows"), F.sum("hits").alias("hits")).drop("group")


def merged_occupation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per occupation over all raw rows, whatever the spelling.

    Case, spaces and a single mistyped character do not make a new occupation.
    """
    from riskfold.session import work_root

    work_root(spark)
    merged = merge_spellings(tables.loan_applications(spark, folder), "OCCUPATION_TYPE", "TARGET")
    return merged.select(F.col("value").alias("occupation"), "spellings", F.col("rows").alias("total_customers"),
                         percent_2dp("hits", "rows").alias("default_rate_percent"))


def common_combinations(rows: DataFrame, columns, label: str, percent: int) -> DataFrame:
    """Sets of two or more attributes that ``percent`` of the rows with label 1 share: attributes, customers, defaults.

    An attribute is ``column=value``.  Rows are first reduced to their distinct
    combinations over all columns, so the subsets are taken of few rows.
    """
    distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("customers"), F.sum(label).cast("long").alias("defaults"))
    named = {c: F.concat(F.lit(f"{c}="), F.col(c)) for c in columns}
    subsets = [F.array_sort(F.array(*[named[c] for c in some])) for size in range(2, len(columns) + 1)
               for some in combinations(columns, size)]
    found = (distinct.select(F.explode(F.array(*subsets)).alias("attributes"), "customers", "defaults")
             .groupBy("attributes").agg(F.sum("customers").alias("customers"), F.sum("defaults").alias("defaults")))
    whole = distinct.agg(F.sum("defaults").alias("all_defaults"), F.sum("customers").alias("all_customers"))
    return found.join(F.broadcast(whole), (F.col("defaults") * 100 >= F.col("all_defaults") * percent) & (F.col("all_defaults") > 0))


def defaulter_attribute_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Every combination of attributes that at least 5 % of the defaulters share, with its default rate and lift."""
    found = common_combinations(risk_mart(spark, folder), MART_CATEGORICALS, "TARGET", COMMON_PERCENT)
    rate = F.col("defaults") / F.col("customers")
    return found.select("attributes", "customers", "defaults", (F.col("defaults") * 100 / F.col("customers")).alias("default_rate_percent"),
                        (rate / (F.col("all_defaults") / F.col("all_customers"))).alias("lift"))

"""Saved dashboard filter selections applied to the mart.

A selection is a set of ``(SELECTION_ID, DIMENSION, VALUE)`` rows.  A mart row
matches when, for each of the four filter dimensions, its value is in the
selection's list; a dimension the selection does not mention allows every
non-null value; a list of only null values allows nothing.

Matching is done on *combinations*, not rows: the mart is first aggregated by
its four filter columns (a few hundred combinations at most, whatever the row
count), selections are resolved to the combinations they allow with equi-joins
on ``(dimension, value)``, and only then are the per-combination statistics
summed per selection.  Row-level output joins the mart once against the short
list of combinations with their selections, broadcast behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions.joins import stored_lookup
from riskfold.functions.rates import exact_sum
from riskfold.operators.features import FILTER_DIMENSIONS

ID = "SELECTION_ID"


def selection_ids(selections: DataFrame) -> DataFrame:
    return selections.select(ID).distinct()


def dimension_values(combos: DataFrame, dimensions=FILTER_DIMENSIONS) -> DataFrame:
    """Distinct non-null ``(DIMENSION, VALUE)`` pairs present in a combination table."""
    pairs = F.inline(F.array(*[
        F.struct(F.lit(d).alias("DIMENSION"), F.col(d).cast("string").alias("VALUE")) for d in dimensions
    ]))
    return combos.select(pairs).where(F.col("VALUE").isNotNull()).distinct()


def allowed_values(selections: DataFrame, values: DataFrame, dimensions=FILTER_DIMENSIONS) -> DataFrame:
    """``(SELECTION_ID, DIMENSION, VALUE)``: every value each selection allows on each dimension.

    Listed values are taken as given; an unlisted dimension is expanded to the
    values present in the data by an equi-join on the dimension name.
    """
    rules = selections.where(F.col("DIMENSION").isin(list(dimensions))).select(ID, "DIMENSION", "VALUE").distinct()
    listed = rules.where(F.col("VALUE").isNotNull())
    mentioned = rules.select(ID, "DIMENSION").distinct()
    every = selection_ids(selections).select(ID, F.explode(F.array(*[F.lit(d) for d in dimensions])).alias("DIMENSION"))
    unmentioned = every.join(mentioned, [ID, "DIMENSION"], "left_anti")
    expanded = unmentioned.join(values, "DIMENSION")
    return listed.unionByName(expanded.select(ID, "DIMENSION", "VALUE"))


def match_combinations(combos: DataFrame, allowed: DataFrame, dimensions=FILTER_DIMENSIONS) -> DataFrame:
    """``(SELECTION_ID, combination columns...)`` for every combination a selection lets through."""
    def on(d: str) -> DataFrame:
        return allowed.where(F.col("DIMENSION") == d).select(ID, F.col("VALUE").alias(f"__v_{d}"))

    first, *rest = dimensions
    matched = combos.join(on(first), F.col(first) == F.col(f"__v_{first}")).drop(f"__v_{first}")
    for d in rest:
        a = on(d)
        matched = matched.join(a, (matched[ID] == a[ID]) & (matched[d] == a[f"__v_{d}"]), "left_semi")
    return matched


def combination_stats(mart: DataFrame, extra_keys: list[Column] | None = None, label: str = "TARGET") -> DataFrame:
    """The mart aggregated by the four filter columns (plus ``extra_keys``)."""
    keys = [F.col(d) for d in FILTER_DIMENSIONS] + list(extra_keys or [])
    return mart.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(label).alias("label_sum"),
        F.count(label).alias("label_count"),
        exact_sum("AMT_CREDIT").alias("credit_sum"),
        F.count("AMT_CREDIT").alias("credit_count"),
    )


def matched_stats(stats: DataFrame, selections: DataFrame) -> DataFrame:
    """Per-combination statistics tagged with each selection that matches the combination.

    ``stats`` is an aggregate (a few rows per combination); it is materialised
    once so the mart is scanned a single time.
    """
    from riskfold.session import work_root

    work_root(stats.sparkSession)
    stats = stats.checkpoint(eager=True)
    combos = stored_lookup(stats.select(*FILTER_DIMENSIONS).distinct())
    allowed = allowed_values(selections, dimension_values(combos))
    matches = stored_lookup(match_combinations(combos, allowed))
    return stats.join(matches, list(FILTER_DIMENSIONS))


def selection_kpis(mart: DataFrame, selections: DataFrame) -> DataFrame:
    """One KPI row per selection: customers, defaults, default rate % and mean credit."""
    from riskfold.functions.rates import percent_2dp, rounded_mean

    per_selection = matched_stats(combination_stats(mart), selections).groupBy(ID).agg(
        F.sum("rows").alias("rows"), F.sum("label_sum").alias("label_sum"),
        F.sum("label_count").alias("label_count"), F.sum("credit_sum").alias("credit_sum"),
        F.sum("credit_count").alias("credit_count"),
    )
    out = selection_ids(selections).join(per_selection, ID, "left")
    return out.select(
        ID,
        F.coalesce("rows", F.lit(0)).cast("long").alias("Total_Customers"),
        F.coalesce("label_sum", F.lit(0)).cast("long").alias("Default_Customers"),
        percent_2dp(F.coalesce("label_sum", F.lit(0)), F.coalesce("label_count", F.lit(0))).alias("Default_Rate_Percent"),
        rounded_mean("credit_sum", "credit_count", 2).alias("Average_Credit"),
    )


def selection_status_distribution(mart: DataFrame, selections: DataFrame, label: str = "TARGET") -> DataFrame:
    """Matching rows per selection counted as "Non-Default" (0) and "Default" (1)."""
    stats = combination_stats(mart, [F.col(label).alias("__label")], label)
    status = F.when(F.col("__label") == 1, "Default").otherwise("Non-Default")
    return matched_stats(stats, selections).groupBy(ID, status.alias("Customer_Status")).agg(
        F.sum("rows").cast("long").alias("Count")
    )


SEGMENT_COLUMNS = ("INCOME_SEGMENT", "CREDIT_RISK_BAND", "ANNUITY_RISK_BAND", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE")


def _segment_stats(mart: DataFrame, group_columns, label: str) -> DataFrame:
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("group_column"), F.col(c).cast("string").alias("group_value")) for c in group_columns
    ]))
    fanned = mart.select(*FILTER_DIMENSIONS, label, "AMT_CREDIT", pairs)
    return combination_stats(fanned, [F.col("group_column"), F.col("group_value")], label)


def selection_segment_rates(mart: DataFrame, selections: DataFrame, group_columns=SEGMENT_COLUMNS,
                            label: str = "TARGET") -> DataFrame:
    """Unrounded default rate in percent per selection, segment column and value."""
    stats = matched_stats(_segment_stats(mart, group_columns, label), selections)
    return stats.groupBy(ID, "group_column", "group_value").agg(
        (F.sum("label_sum") * 100.0 / F.sum("label_count")).alias("Default_Rate_Percent")
    )


def selection_top_groups(mart: DataFrame, selections: DataFrame, column: str = "OCCUPATION_TYPE", k: int = 15,
                         label: str = "TARGET") -> DataFrame:
    """Per selection, the ``k`` values of ``column`` with the highest unrounded default rate."""
    from pyspark.sql import Window

    rates = selection_segment_rates(mart, selections, [column], label).select(
        ID, F.col("group_value").alias(column), "Default_Rate_Percent"
    )
    order = Window.partitionBy(ID).orderBy(F.desc("Default_Rate_Percent"), F.asc(column))
    ranked = rates.withColumn("rank_no", F.row_number().over(order).cast("int")).where(F.col("rank_no") <= k)
    return ranked.select(ID, "rank_no", column, "Default_Rate_Percent")


def selection_rows(mart: DataFrame, selections: DataFrame) -> DataFrame:
    """Every (selection, matching mart row) pair, mart values unchanged.

    A mart row is looked up once, whatever the number of selections that let it through.
    """
    combos = stored_lookup(mart.select(*FILTER_DIMENSIONS).distinct())
    allowed = allowed_values(selections, dimension_values(combos))
    matches = match_combinations(combos, allowed).groupBy(*FILTER_DIMENSIONS).agg(F.collect_list(ID).alias("__selections"))
    joined = mart.join(stored_lookup(matches), list(FILTER_DIMENSIONS))
    return joined.select(F.explode("__selections").alias(ID), *mart.columns)

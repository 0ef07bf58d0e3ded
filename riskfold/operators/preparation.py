"""Model inputs: label codes, an exact stratified split, scaling constants, class weights."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.columns import quote
from riskfold.functions.joins import stored_lookup


def label_codes(df: DataFrame, columns) -> DataFrame:
    """``(column_name, value, code)``: each distinct value's 0-based rank in code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order, so
    upper case sorts before lower case and a leading space before a letter.
    Ranking happens per column over its distinct values only.
    """
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).cast("string").alias("value")) for c in columns
    ]))
    distinct = df.select(pairs).where(F.col("value").isNotNull()).distinct()
    rank = F.dense_rank().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return distinct.withColumn("code", rank.cast("int"))


def encode(df: DataFrame, codes: DataFrame, columns) -> DataFrame:
    """Replace each string column by its code; a value without one becomes null."""
    out = df
    for c in columns:
        one = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__code_{c}")
        )
        out = out.join(one, out[c] == one[f"__v_{c}"], "left").drop(c, f"__v_{c}").withColumnRenamed(f"__code_{c}", c)
    return out.select(*df.columns)


def stratified_quotas(counts: dict, test_fraction: float = 0.2) -> dict:
    """Test rows per class: ``ceil(fraction x n)`` shared in proportion to class size.

    Floors first, then the remaining rows go to the largest fractional parts,
    ties to the smaller label.  Exact rational arithmetic throughout.
    """
    from fractions import Fraction

    n = sum(counts.values())
    frac = Fraction(str(test_fraction))
    total = math.ceil(frac * n)
    shares = {c: Fraction(k * total, n) if n else Fraction(0) for c, k in counts.items()}
    quotas = {c: math.floor(s) for c, s in shares.items()}
    left = total - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda c: (-(shares[c] - quotas[c]), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


@dataclass(frozen=True)
class SplitSizes:
    """Rows per class in the input and in the test side of a split."""

    counts: dict
    test: dict

    @property
    def train(self) -> dict:
        return {c: n - self.test.get(c, 0) for c, n in self.counts.items()}


# Hash buckets per class for the split: about n / 2^20 rows in the one bucket that gets ranked.
SPLIT_BUCKET_BITS = 20


def stratified_split_with_sizes(df: DataFrame, label: str = "TARGET", test_fraction: float = 0.2, seed: int = 42,
                                split_col: str = "split") -> tuple[DataFrame, SplitSizes]:
    """``df`` with ``split`` = 'test' or 'train': exact per-class test quotas, seeded, partition-independent.

    Each row gets a 64-bit hash of its values and the seed; a class's test rows
    are the quota rows with the smallest hashes (a second hash breaks ties).  One aggregate counts rows per
    class and hash bucket (the hash's top bits); the class sizes, the quotas and
    the one bucket per class that straddles its quota all follow from that small
    histogram.  Only the straddling bucket's rows are ranked; every other row is
    decided by comparing its bucket.  Identical rows hash alike and are
    interchangeable.
    """
    from riskfold.session import work_root

    work_root(df.sparkSession)
    value_cols = [F.col(quote(c)) for c in df.columns]
    h = F.xxhash64(F.lit(seed), *value_cols)
    marked = df.withColumns({"__h": h, "__b": F.shiftright(h, 64 - SPLIT_BUCKET_BITS)})

    hist = marked.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumns({
        "__before": F.coalesce(F.sum("__n").over(before), F.lit(0)),
        "__class_n": F.sum("__n").over(Window.partitionBy(label)),
    }).checkpoint(eager=True)
    counts = {r[0]: int(r[1]) for r in hist.select(label, "__class_n").distinct().collect()}
    quotas = stratified_quotas(counts, test_fraction)
    quota_col = F.lit(None).cast("long")
    for c, q in quotas.items():
        quota_col = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota_col)
    cuts = hist.withColumn("__quota", quota_col).where(
        (F.col("__before") < F.col("__quota")) & (F.col("__before") + F.col("__n") >= F.col("__quota"))
    ).select(label, "__b", (F.col("__quota") - F.col("__before")).alias("__need")).collect()
    cut = {r[0]: (int(r[1]), int(r[2])) for r in cuts}

    in_cut = F.lit(False)
    below_cut = F.lit(False)
    need = F.lit(0).cast("long")
    for c in counts:
        if c in cut:
            b, k = cut[c]
            is_c = F.col(label) == F.lit(c)
            in_cut = in_cut | (is_c & (F.col("__b") == b))
            below_cut = below_cut | (is_c & (F.col("__b") < b))
            need = F.when(is_c, F.lit(k)).otherwise(need)

    plain = marked.where(~in_cut).withColumn(split_col, F.when(below_cut, "test").otherwise("train"))
    straddling = _split_straddling(marked.where(in_cut), df.columns, label, need, split_col, seed)
    return plain.unionByName(straddling).drop("__h", "__b"), SplitSizes(counts, quotas)


def _split_straddling(rows: DataFrame, columns: list[str], label: str, need, split_col: str, seed: int) -> DataFrame:
    """Give the first ``need`` rows (by hash order) of each class's straddling bucket to test.

    Rows are ordered by two independent 64-bit hashes of their values.  Rows
    that agree on both (identical rows) are collapsed and counted first, with
    map-side combining, so the ranking touches distinct rows only.  At most one
    such group per class is split between test and train; its members are
    numbered by a prefix sum over partitions, so even a group holding a large
    share of the table is never gathered into one task.  The test count is
    exact whatever the hashes do: only the choice between rows that agree on
    both hashes is arbitrary.
    """
    keys = [label, "__b", "__h", "__h2"]
    second = F.xxhash64(F.lit(seed), F.lit("second"), *[F.col(quote(c)) for c in columns])
    rows = rows.withColumns({"__h2": second, "__pid": F.spark_partition_id()}).checkpoint(eager=True)
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies"))
    order = Window.partitionBy(label, "__b").orderBy("__h", "__h2")
    before = F.coalesce(F.sum("__copies").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = groups.withColumn("__take", F.least(F.greatest(need - before, F.lit(0)), F.col("__copies")))
    tagged = rows.join(stored_lookup(groups), keys)
    whole = tagged.where((F.col("__take") == 0) | (F.col("__take") == F.col("__copies")))
    whole = whole.withColumn(split_col, F.when(F.col("__take") > 0, "test").otherwise("train"))
    partial = tagged.where((F.col("__take") > 0) & (F.col("__take") < F.col("__copies")))
    per_part = partial.groupBy(label, "__pid").agg(F.count(F.lit(1)).alias("__in_part"))
    offsets = per_part.withColumn("__offset", F.coalesce(F.sum("__in_part").over(
        Window.partitionBy(label).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = Window.partitionBy(label, "__pid").orderBy("__h", "__h2")
    numbered = partial.withColumn("__local", F.row_number().over(local)).join(
        F.broadcast(offsets.select(label, "__pid", "__offset")), [label, "__pid"])
    numbered = numbered.withColumn(
        split_col, F.when(F.col("__offset") + F.col("__local") <= F.col("__take"), "test").otherwise("train")
    )
    out_cols = [*columns, "__h", "__b", split_col]
    return whole.select(*out_cols).unionByName(numbered.select(*out_cols))


def stratified_split(df: DataFrame, label: str = "TARGET", test_fraction: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """See :func:`stratified_split_with_sizes`."""
    return stratified_split_with_sizes(df, label, test_fraction, seed, split_col)[0]


def feature_moments(df: DataFrame, features, label: str = "TARGET") -> tuple[dict, dict]:
    """``({feature: (mean, scale)}, {label: rows})`` from one aggregate.

    ``scale`` is the population standard deviation, or 1 when it is 0.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(quote(f)).alias(f"{f}__mean"), F.stddev_pop(quote(f)).alias(f"{f}__sd")]
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"), *aggs)
    rows = per_class.collect()
    counts = {r[label]: int(r["__n"]) for r in rows}
    n = sum(counts.values())
    params = {}
    for f in features:
        # Pool the per-class moments: mean of means and the law of total variance.
        mean = sum(r[f"{f}__mean"] * r["__n"] for r in rows) / n
        var = sum(r["__n"] * (r[f"{f}__sd"] ** 2 + (r[f"{f}__mean"] - mean) ** 2) for r in rows) / n
        sd = math.sqrt(var) if var > 0 else 0.0
        params[f] = (mean, sd if sd > 0 else 1.0)
    return params, counts


def scaling_parameters(df: DataFrame, features) -> DataFrame:
    """``(feature, mean, scale)``: mean and population standard deviation (1 when it is 0)."""
    aggs = []
    for f in features:
        aggs += [F.avg(quote(f)).alias(f"{f}__mean"), F.stddev_pop(quote(f)).alias(f"{f}__sd")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("mean"),
            F.when(F.col(f"{f}__sd") > 0, F.col(f"{f}__sd")).otherwise(F.lit(1.0)).alias("scale"),
        )
        for f in features
    ]
    return wide.select(F.inline(F.array(*rows)))


def balanced_class_weights(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """``(TARGET, class_count, weight)`` with ``weight = n / (classes x class_count)``."""
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("class_count"))
    everything = Window.partitionBy(F.lit(1))
    n = F.sum("class_count").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return per_class.select(label, "class_count", (n / (k * F.col("class_count"))).alias("weight"))

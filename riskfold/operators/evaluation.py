"""Model-quality operators over scored rows ``(group..., score, label)``.

Everything reduces first to a score histogram: one row per group and distinct
score with its positive and negative counts.  Confusion counts at any
threshold, the threshold sweep and both AUCs are aggregates over that
histogram, so the full scored table is scanned and shuffled once.

The exact AUC needs, for every distinct score, the number of negatives scoring
lower.  That running sum is computed as a distributed prefix sum: the histogram
is range-partitioned by (group, score) so partitions hold contiguous, balanced
score ranges; each partition sums its own rows; a small table of per-partition
totals gives every partition its offset.  No group is ever gathered into a
single task, however many distinct scores it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.joins import stored_lookup

SCORE = "DEFAULT_PROBABILITY"
LABEL = "ACTUAL_TARGET"
DEFAULT_THRESHOLD = 0.55
# The F1 sweep grid: 0.30 to 0.65 in steps of 0.05, built from integers so 0.55 is exactly 0.55.
SWEEP_THRESHOLDS = tuple(k / 100 for k in range(30, 70, 5))


def dedupe_scores(score_log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (MODEL_VERSION, SCORE_ID).  Re-deliveries are exact copies, so any copy will do.

    Grouping by the version as well as the id keeps every aggregate buffer
    fixed-width (a hash aggregate, combined map-side).
    """
    keep = keep or ["SK_ID_CURR", "SCORED_AT", SCORE, LABEL]
    return score_log.groupBy("MODEL_VERSION", "SCORE_ID").agg(
        *[F.max(c).alias(c) for c in keep], F.count(F.lit(1)).alias("copies")
    )


def evaluation_rows(score_log: DataFrame) -> DataFrame:
    """Distinct scores with both a probability and an observed outcome."""
    deduped = dedupe_scores(score_log)
    return deduped.where(F.col(SCORE).isNotNull() & F.col(LABEL).isNotNull())


def predicted(score: Column | str = SCORE, threshold=DEFAULT_THRESHOLD) -> Column:
    """1 when score >= threshold, 0 below, null for a null score."""
    s = F.col(score) if isinstance(score, str) else score
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(s.isNotNull(), (s >= t).cast("int"))


def score_histogram(rows: DataFrame, group: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """``(group..., score, pos, neg)``: one row per group and distinct score."""
    return rows.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def confusion_from_histogram(hist: DataFrame, group: list[str], threshold=DEFAULT_THRESHOLD,
                             score: str = SCORE) -> DataFrame:
    """``(group..., TN, FP, FN, TP)``; ``threshold`` may be a literal or a column of ``hist``."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    above = F.col(score) >= t
    return hist.groupBy(*group).agg(
        F.sum(F.when(~above, F.col("neg")).otherwise(0)).cast("long").alias("TN"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).cast("long").alias("FP"),
        F.sum(F.when(~above, F.col("pos")).otherwise(0)).cast("long").alias("FN"),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).cast("long").alias("TP"),
    )


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f1_expr(tp: Column, fp: Column, fn: Column) -> Column:
    return _safe_ratio(tp * 2, tp * 2 + fp + fn)


def metrics_from_confusion(conf: DataFrame, group: list[str]) -> DataFrame:
    """``(group..., n, accuracy, precision, recall, f1)``; each rate 0 when undefined."""
    tn, fp, fn, tp = (F.col(c) for c in ("TN", "FP", "FN", "TP"))
    n = tn + fp + fn + tp
    return conf.select(
        *group,
        n.cast("long").alias("n"),
        _safe_ratio(tp + tn, n).alias("accuracy"),
        _safe_ratio(tp, tp + fp).alias("precision"),
        _safe_ratio(tp, tp + fn).alias("recall"),
        f1_expr(tp, fp, fn).alias("f1"),
    )


def classification_report_from_confusion(conf: DataFrame, group: list[str]) -> DataFrame:
    """Per group: rows '0', '1', 'accuracy', 'macro avg', 'weighted avg'."""
    tn, fp, fn, tp = (F.col(c) for c in ("TN", "FP", "FN", "TP"))
    n = tn + fp + fn + tp
    s0, s1 = tn + fp, fn + tp
    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    f1_1 = f1_expr(tp, fp, fn)
    f1_0 = f1_expr(tn, fn, fp)
    acc = _safe_ratio(tp + tn, n)

    def weighted(a: Column, b: Column) -> Column:
        return _safe_ratio(a * s0 + b * s1, n)

    def row(label: str, p, r, f, support) -> Column:
        return F.struct(
            F.lit(label).alias("label"), p.cast("double").alias("precision"),
            r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
            support.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
    )
    return conf.select(*group, F.inline(rows))


def threshold_sweep_from_histogram(hist: DataFrame, group: list[str], thresholds=SWEEP_THRESHOLDS,
                                   score: str = SCORE) -> DataFrame:
    """``(group..., threshold, f1)`` for each threshold; the histogram is fanned out in-stage."""
    grid = F.array(*[F.lit(float(t)) for t in thresholds])
    fanned = hist.select(*group, score, "pos", "neg", F.explode(grid).alias("threshold"))
    conf = confusion_from_histogram(fanned, [*group, "threshold"], F.col("threshold"), score)
    return conf.select(*group, "threshold", f1_expr(F.col("TP"), F.col("FP"), F.col("FN")).alias("f1"))


def best_threshold(sweep: DataFrame, group: list[str]) -> DataFrame:
    """The highest-F1 threshold per group, the lowest winning ties; (0, 0) when every F1 is 0."""
    best = sweep.groupBy(*group).agg(
        F.min(F.struct((-F.col("f1")).alias("neg_f1"), F.col("threshold").alias("threshold"))).alias("b")
    )
    f1 = -F.col("b.neg_f1")
    return best.select(
        *group,
        F.when(f1 > 0, F.col("b.threshold")).otherwise(F.lit(0.0)).alias("threshold"),
        F.when(f1 > 0, f1).otherwise(F.lit(0.0)).alias("f1"),
    )


def exact_auc(hist: DataFrame, group: list[str], score: str = SCORE) -> DataFrame:
    """``(group..., positives, negatives, auc)`` from a score histogram; ties count one half.

    ``auc = sum over scores of pos * (negatives below + neg / 2) / (P * N)``,
    null when a group lacks a class.  The negatives-below running sum is a
    range-partitioned prefix sum (see the module docstring).  The partitioned
    histogram is checkpointed so partition ids stay fixed if tasks are retried.
    """
    spark = hist.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    from riskfold.session import work_root

    work_root(spark)
    ranged = (
        hist.repartitionByRange(parts, *[F.col(g) for g in group], F.col(score))
        .withColumn("__part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    part_totals = ranged.groupBy(*group, "__part").agg(F.sum("neg").alias("__part_neg"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        *group, "__part", F.coalesce(F.sum("__part_neg").over(before), F.lit(0)).alias("__offset")
    )
    within = Window.partitionBy("__part", *group).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__below", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    joined = local.join(stored_lookup(offsets), [*group, "__part"])
    below = F.col("__offset") + F.col("__below")
    sums = joined.groupBy(*group).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (below.cast("double") + F.col("neg") / 2.0)).alias("__num"),
    )
    den = F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("__num") / den)
    return sums.select(*group, "positives", "negatives", auc.alias("auc"))


def quantile_auc(rows: DataFrame, group: list[str], thresholds: int = 1000, score: str = SCORE,
                 label: str = LABEL) -> DataFrame:
    """ROC area from at most ``thresholds`` scores, for each group that has both classes.

    Half of the thresholds are quantiles of the positives' scores and half of
    the negatives', so they lie where the scores do.  Each stands for an equal
    share of its class, which keeps the area within about two shares of the
    exact one.  Both come from one aggregate that combines before the shuffle.
    """
    share = thresholds // 2
    points = F.array(*[F.lit((i + 0.5) / share) for i in range(share)])

    def quantiles(value: int) -> Column:
        return F.percentile_approx(F.when(F.col(label) == value, F.col(score)), points, F.lit(20 * share))

    def lower(p: Column) -> Column:
        """Negatives scoring below ``p``; a tie counts one half."""
        return (F.size(F.filter("__neg", lambda n: n < p)) + F.size(F.filter("__neg", lambda n: n <= p))) / 2.0

    ends = rows.groupBy(*group).agg(quantiles(1).alias("__pos"), quantiles(0).alias("__neg"))
    ends = ends.where(F.col("__pos").isNotNull() & F.col("__neg").isNotNull())
    area = F.aggregate("__pos", F.lit(0.0), lambda total, p: total + lower(p)) / float(share * share)
    return ends.select(*group, area.alias("auc"))


def utc_month(ts: str) -> Column:
    """'YYYY-MM' of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(F.col(ts), F.current_timezone()), "yyyy-MM")

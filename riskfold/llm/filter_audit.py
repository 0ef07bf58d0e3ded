"""What each of several quality filters removes, for every order in which they can be applied.

A row is known by the set of filters it fails, and rows with equal sets share
their fate, so only a count of each set is needed.  In a given order the first
filter of the set removes the row.  All orders that begin in the same way have
neighbouring places in the alphabetical list of orders.  A set's removals at one
step thus fill whole intervals of places: its count is added where an interval
starts and taken away where it ends, and running sums over the places give the
removals of every order at once.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.llm import texts
from riskfold.llm.exact_dedup import digest

FEWEST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NAMES = "ABCDE"


def place_of(start: tuple[int, ...], size: int) -> int:
    """The place, from 0, of the first order of ``size`` filters that begins with ``start`` (a Lehmer code's value)."""
    return sum(sum(other not in start[:i] for other in range(chosen)) * factorial(size - 1 - i)
               for i, chosen in enumerate(start))


def removal_intervals(size: int) -> list[tuple[int, int, int, int]]:
    """Where each set of failed filters is removed: mask, step from 1, first place, first place after.

    Bit i of ``mask`` stands for filter i.  The row passes the filters before
    the step and fails the one at it.
    """
    found = []
    for mask in range(1, 1 << size):
        failed = [i for i in range(size) if mask >> i & 1]
        passed = [i for i in range(size) if not mask >> i & 1]
        for step in range(1, len(passed) + 2):
            for before in permutations(passed, step - 1):
                for last in failed:
                    start = place_of((*before, last), size)
                    found.append((mask, step, start, start + factorial(size - step)))
    return found


def audit(rows: DataFrame, filters: dict[str, Column | str], part: str, lost: dict[str, Column | str]) -> DataFrame:
    """Counts for each part, each order of the filters and each of its steps.

    ``filters`` maps one-letter names, in alphabetical order, to a boolean
    column that is true where a row fails.  ``lost`` maps result columns to a
    boolean column that marks rows worth counting when they are removed.  Null
    counts as false in both.  The result has one row for each value of ``part``
    (null is one), order and step: part, filter_order, step, kept, removed,
    redundant (failing this step's filter, but removed before it), unique_fails
    (failing no other filter), the columns of ``lost``, shapley (the removals of
    this step's filter, summed over all orders) and filter (its name).  No rows give
    no result.  The number of orders is the factorial of the number of filters,
    so take at most seven.
    """
    spark, size, names = rows.sparkSession, len(filters), "".join(filters)
    weights = ["removed", *lost]

    def marked(condition: Column | str) -> Column:
        return F.coalesce(F.col(condition) if isinstance(condition, str) else condition, F.lit(False)).cast("long")

    mask = reduce(add, [marked(condition) * (1 << i) for i, condition in enumerate(filters.values())])
    sets = (rows.select(F.col(part).alias("part"), mask.alias("mask"), F.lit(1).cast("long").alias("removed"),
                        *[marked(condition).alias(name) for name, condition in lost.items()])
            .groupBy("part", "mask").agg(*[F.sum(name).alias(name) for name in weights])).checkpoint()

    intervals = spark.createDataFrame(removal_intervals(size), "mask long, step int, start int, stop int")
    ends = F.array(F.struct(F.col("start").alias("place"), F.lit(1).alias("sign")),
                   F.struct(F.col("stop").alias("place"), F.lit(-1).alias("sign")))
    changes = (sets.join(F.broadcast(intervals), "mask").withColumn("end", F.explode(ends))
               .select("part", "step", "end.place", *[(F.col(name) * F.col("end.sign")).alias(name) for name in weights]))
    everywhere = (sets.select("part").distinct()
                  .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(factorial(size) - 1))))
                  .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(size)))))
    along = Window.partitionBy("part", "step").orderBy("place")
    removals = (changes.unionByName(everywhere, allowMissingColumns=True)
                .groupBy("part", "step", "place").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in weights])
                .select("part", "step", "place", *[F.sum(name).over(along).alias(name) for name in weights])
                .filter(F.col("place") < factorial(size)))

    orders = spark.createDataFrame([(i, "".join(order)) for i, order in enumerate(permutations(names))],
                                   "place int, filter_order string")
    failed = F.explode(F.array(*[
        F.struct(F.lit(name).alias("filter"),
                 F.when(F.col("mask").bitwiseAND(F.lit(1 << i)) != 0, F.col("removed")).otherwise(0).alias("fails"),
                 F.when(F.col("mask") == 1 << i, F.col("removed")).otherwise(0).alias("unique_fails"))
        for i, name in enumerate(names)]))
    single = (sets.select(F.col("part").alias("_part"), "removed", failed.alias("one"))
              .groupBy("_part", F.col("one.filter").alias("_filter"))
              .agg(F.sum("removed").alias("rows"), F.sum("one.fails").alias("fails"), F.sum("one.unique_fails").alias("unique_fails")))
    whole = removals.join(F.broadcast(orders), "place").withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return (whole.join(single, F.col("part").eqNullSafe(F.col("_part")) & (F.col("filter") == F.col("_filter")))
            .select("part", "filter_order", "step", (F.col("rows") - F.sum("removed").over(so_far)).alias("kept"),
                    "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", *lost,
                    F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"), "filter"))


def text_checks(text: str) -> dict[str, Column]:
    """Conditions that a text fails: too few words, too few distinct ones, too many capitals, any of a few symbols."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, SPACE), lambda word: word != "")
    capitals = F.length(whole) - F.length(F.translate(whole, CAPITALS, ""))
    return {
        "short": F.size(words) < FEWEST_WORDS,
        "repetitive": F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT_PERCENT,
        "loud": capitals * 100 > F.length(whole) * MOST_CAPITALS_PERCENT,
        "symbols": whole.rlike(SYMBOLS),
    }


def audit_texts(documents: DataFrame, marks: DataFrame, key: str = "doc_id", text: str = "text",
                part: str = "source") -> DataFrame:
    """The audit of five filters over texts: the four of ``text_checks`` and E, a copy of a text with a smaller id.

    ``marks`` (key, quality, toxic) says which texts are good and which are
    toxic; of several marks for one id, one that says so is enough.  A null text
    counts as empty, and a null part as the empty string.  A row with a null id
    is no one's copy and has no marks; rows that share an id are no copies of
    each other.
    """
    checks = text_checks(text)
    facts = documents.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                             digest(text).alias("digest"), *[check.alias(name) for name, check in checks.items()]).checkpoint()
    firsts = facts.groupBy("digest").agg(F.min("id").alias("first"))
    known = marks.groupBy(F.col(key).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                      F.max(F.col("toxic") == 1).alias("toxic"))
    rows = texts.join_groups(facts, firsts, "digest").join(known, "id", "left")
    return audit(rows, dict(zip(NAMES, [*checks, F.col("id") > F.col("first")])), "part",
                 {"good_lost": "good", "toxic_lost": "toxic"})


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source's documents, in each of the 120 orders."""
    texts.checkpoints(spark)
    return audit_texts(texts.documents(spark, folder), texts.labels(spark, folder))

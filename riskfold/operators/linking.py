"""Groups of linked values, and links between spellings that differ by one character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.session import work_root

#: Stands for any one character in a pattern.
ANY = "\u0001"


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest value that each value reaches over any number of links: value, group.

    ``links`` has two columns of one type, a and b.  Every round hands the
    smallest known value on to all neighbours and ends in a checkpoint, so rounds
    grow with the longest chain; meant for values that mostly link directly.
    """
    work_root(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("value")).agg(F.least(F.min("b"), F.col("a")).alias("group")).checkpoint()
    while True:
        handed = both.join(groups, both["b"] == groups["value"]).select(F.col("a").alias("value"), "group")
        new = groups.unionByName(handed).groupBy("value").agg(F.min("group").alias("group")).checkpoint()
        if new.join(groups, ["value", "group"], "left_anti").isEmpty():
            return new
        groups = new


def near_spellings(spellings: DataFrame, column: str, shortest: int) -> DataFrame:
    """Links (a, b) that connect spellings differing by one character added, dropped or replaced.

    Spellings need ``shortest`` characters each.  Those that differ by a replaced
    character meet at a pattern with a gap in its place, so no two spellings are
    ever compared and a group of many variants stays cheap.
    """
    long = spellings.select(F.col(column).alias("a")).filter(F.length("a") >= shortest).distinct()
    places = long.select("a", F.explode(F.sequence(F.lit(1), F.length("a"))).alias("place"))
    before, after = F.expr("substring(a, 1, place - 1)"), F.expr("substring(a, place + 1)")
    replaced = places.select("a", F.concat(before, F.lit(ANY), after).alias("b"))
    dropped = places.select("a", F.concat(before, after).alias("b")).join(long.select(F.col("a").alias("b")), "b", "left_semi")
    return replaced.unionByName(dropped)

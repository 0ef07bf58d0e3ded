"""Connected components of a graph given as pairs, for graphs far larger than one machine.

Every round replaces the edges of a node by edges to its smallest neighbour:
first for its larger neighbours, then for its smaller ones.  Stars grow and merge
until each component is one star around its smallest node, after a number of
rounds that grows with the logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm import texts


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and the node itself, to the smallest of them all."""
    if larger:
        pairs = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    else:
        pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    centres = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("centre"))
    linked = texts.join_groups(pairs, centres, "node")
    if larger:
        links = linked.filter("other > node").select(F.col("other").alias("a"), F.col("centre").alias("b"))
    else:
        links = linked.select(F.col("other").alias("a"), F.col("centre").alias("b")).unionByName(
            centres.select(F.col("node").alias("a"), F.col("centre").alias("b")))
    return links.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: node, component.  ``edges`` has two columns of one type, a and b.

    Nodes without an edge to another one do not appear.  Each round ends in a
    checkpoint in the shared folder.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now

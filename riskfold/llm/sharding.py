"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a row's hash to shards.  It starts with one
shard for all rows; a shard that holds more bytes than allowed splits in two on
the next bit, and all others stay as they are.  Splitting works on a histogram
of hash prefixes, never on the rows themselves.

A node of the tree of prefixes has the number whose binary digits are a 1 and
then the prefix: the root is 1, and halving a number gives the node above.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import texts

DEFAULT_LIMIT = 16 << 20
#: The histogram has about 2**SPARE cells for each full shard.
SPARE = 4
#: Prefixes end here; rows that share so many bits stay together.
DEEPEST = 60


def _node(hashed: str, depth: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - depth) + F.lit(1 << depth)


def directories(sized: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """The directory of shards for rows (hashed, size), as one table for each depth it is indexed by.

    A table maps each node ``cell`` of its depth to its ``shard``, with the
    shard's ``shard_rows`` and ``shard_bytes``.  The first table covers all rows
    but those in cells that are over the limit themselves; the next one splits these.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    step = max(1, math.ceil(math.log2(max(1.0, total / limit)))) + SPARE
    tables, depth = [], 0
    while True:
        top, depth = depth, min(depth + step, DEEPEST)
        cells = (sized.groupBy(_node("hashed", depth).alias("cell"))
                 .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")))
        above = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth - top))).alias("up")).select(
            "cell", "rows", "bytes", F.expr("shiftright(cell, up)").alias("node")).checkpoint()
        tree = above.groupBy("node").agg(F.sum("rows").alias("shard_rows"), F.sum("bytes").alias("shard_bytes"))
        full = (F.col("shard_bytes") > limit) & (F.col("node") < F.lit(1 << DEEPEST))
        split = tree.filter(full).select(F.col("node").alias("parent")).checkpoint()
        shards = tree.filter(~full).join(split, F.shiftright("node", 1) == F.col("parent"), "left_semi").unionByName(
            tree.filter(~full & (F.col("node") == 1)))
        tables.append((depth, above.select("cell", "node").join(shards, "node").withColumnRenamed("node", "shard")))
        over = split.filter(F.col("parent") >= F.lit(1 << depth))
        if over.isEmpty():
            return tables
        sized = sized.join(over, _node("hashed", depth) == F.col("parent"), "left_semi")


def assign_shards(rows: DataFrame, limit: int = DEFAULT_LIMIT, key: str = "doc_id", text: str = "text",
                  carry: Column | None = None) -> DataFrame:
    """A struct of the row and its shard: row, shard (its hash prefix as binary digits), shard_rows, shard_bytes.

    ``carry`` is a struct to return in place of the whole row; without the text in
    it, no text is moved.

    No shard holds more than ``limit`` bytes of text, unless a single text does
    or rows repeat both key and text; such rows stay together.  A null text has
    no bytes.  The empty prefix is the only shard of a small table.
    """
    placed = rows.select((F.struct("*") if carry is None else carry).alias("row"), F.xxhash64(key, text).alias("hashed"))
    sized = rows.select(F.xxhash64(key, text).alias("hashed"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size"))
    found = [F.lit(None)]
    for depth, table in directories(sized, limit):
        entry = F.struct("shard", "shard_rows", "shard_bytes")
        name = f"entry_{depth}"
        placed = placed.withColumn("cell", _node("hashed", depth)).join(
            table.select("cell", entry.alias(name)), "cell", "left").drop("cell")
        found.append(F.col(name))
    return placed.select("row", F.coalesce(*found[1:]).alias("entry")).select(
        "row", F.expr("substring(bin(entry.shard), 2)").alias("shard"), "entry.shard_rows", "entry.shard_bytes")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, such that no shard holds more than 16 MB of text."""
    texts.checkpoints(spark)
    placed = assign_shards(texts.documents(spark, folder),
                           carry=F.struct("doc_id", F.octet_length("text").alias("n_bytes")))
    return placed.select("row.doc_id", "row.n_bytes", "shard", "shard_rows", "shard_bytes")

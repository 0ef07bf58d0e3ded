"""Exact duplicates with two passes over a Bloom filter, so that unique rows never shuffle.

The first pass sets places of a filter for each text's digest and keeps those
that two or more rows set.  The second pass sends only rows whose places were
all set twice to a shuffle that groups equal digests; all other rows are unique
for certain and go straight through.  A false alarm costs a row its shortcut and
never changes a result.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import texts

#: Bits in the filter for each row.  Each row sets two of them, on the same page.
BITS_PER_ROW = 16
PAGE_BITS = 15
#: The filter never takes more than 2**28 bits (32 MB), however many rows there are; as it fills, more rows shuffle.
MOST_BITS = 28


def digest(text: str) -> Column:
    """SHA-256 of a text in lower-case hex; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text).cast("binary"), F.lit(b"")), 256)


def filter_bits(rows: int) -> int:
    """The logarithm of the filter's size for so many rows."""
    return min(MOST_BITS, max(PAGE_BITS + 1, math.ceil(math.log2(max(1, rows) * BITS_PER_ROW))))


def _page(hashed: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - (bits - PAGE_BITS))


def _places(hashed: Column) -> list[Column]:
    size = 1 << PAGE_BITS
    return [F.pmod(F.shiftrightunsigned(hashed, PAGE_BITS * i), F.lit(size)) for i in range(2)]


def repeated_places(digests: DataFrame, column: str, bits: int) -> DataFrame:
    """The filter after the first pass: page, and a bitmap of the places in it that two or more rows set."""
    hashed = digests.select(F.xxhash64(column).alias("hashed"))
    places = hashed.select(_page(F.col("hashed"), bits).alias("page"),
                           F.explode(F.array_distinct(F.array(*_places(F.col("hashed"))))).alias("place"))
    return (places.groupBy("page", "place").count().filter("count > 1")
            .groupBy("page").agg(F.bitmap_construct_agg("place").alias("places")))


def mark_repeats(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """``rows`` (with a column ``digest``) with a boolean ``repeat``: false only where a digest occurs once in ``digests``."""
    bits = filter_bits(digests.count())
    pages = F.broadcast(repeated_places(digests, "digest", bits))  # at most 2**MOST_BITS bits

    def is_set(place: Column) -> Column:
        byte = F.conv(F.hex(F.substring("places", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (place % 8).cast("int")) == 1

    hashed = F.xxhash64("digest")
    first, second = _places(hashed)
    repeat = F.col("places").isNotNull() & is_set(first) & is_set(second)
    return (rows.withColumn("page", _page(hashed, bits)).join(pages, "page", "left")
            .withColumn("repeat", F.coalesce(repeat, F.lit(False))).drop("page", "places"))


def duplicate_groups(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its group of equal texts: key, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest key is kept; a null key counts as
    the smallest.  Rows that repeat both text and key are one choice: all of them
    are marked.  A null text equals an empty one.
    """
    digests = rows.select(F.col(key).alias("key"), digest(text).alias("digest")).checkpoint()
    marked = mark_repeats(digests, digests)
    single = marked.filter(~F.col("repeat")).select(
        "key", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    repeats = marked.filter("repeat")
    groups = repeats.groupBy("digest").agg(F.max("key").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = texts.join_groups(repeats, groups, "digest").select("key", "keep_id", "group_size", "digest")
    return single.unionByName(grouped).select(
        F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_duplicates(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all of its columns: the one with the largest key.

    Of several such rows exactly one stays.  Only possible repeats shuffle, at
    most one for each group and task.
    """
    whole = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), digest(text).alias("digest"))
    marked = mark_repeats(whole, whole.select("digest"))
    kept = (marked.filter("repeat").groupBy("digest").agg(F.max_by("row", F.struct("key")).alias("row")))
    return marked.filter(~F.col("repeat")).select("row").unionByName(kept.select("row")).select("row.*")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of exact copies it belongs to, and whether it is the copy to keep."""
    texts.checkpoints(spark)
    return duplicate_groups(texts.documents(spark, folder))

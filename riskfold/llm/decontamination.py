"""Benchmark passages in training documents, by a prefix-filtered join of word shingles.

A benchmark item is cut into windows of consecutive words.  A document contains
a window only if it contains every shingle of it, so it is enough to look for
one: the shingle that is rarest in the documents.  Where it occurs, the window
must fit into the document around it, and its words must be the same.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import texts
from riskfold.llm.word_hashes import HashFilter, SequenceHasher

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Letters and digits are kept, in lower case for A-Z; every other ASCII character ends a word.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8; a null text has none."""
    return (text or b"").translate(_WORD_BYTES).split()


def _windows_of(width: int) -> Callable[[bytes | None], tuple[list[str]]]:
    def windows(text: bytes | None) -> tuple[list[str]]:
        found = [word.decode("utf-8", "replace") for word in words(text)]
        size = min(width, len(found))
        return ([" ".join(found[i:i + size]) for i in range(len(found) - size + 1)] if found else [],)

    return windows


def _shingles(window: bytes) -> tuple[list[int], int]:
    found = window.split()
    size = min(SHINGLE_WORDS, len(found))
    return SequenceHasher(found).windows(size).view(np.int64).tolist(), size


def item_windows(items: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """The windows of all items with their shingles: item, window, length, shingles, shingle_words."""
    cut, hashed = texts.per_text(lambda: _windows_of(width), "windows array<string>", raw=True), texts.per_text(
        lambda: _shingles, "shingles array<long>, shingle_words int", raw=True)
    windows = items.select(F.col(item).alias("item"), F.explode(cut(text)["windows"]).alias("window")).distinct()
    return (windows.withColumn("hashed", hashed("window")).withColumn("length", F.size(F.split("window", " ")))
            .select("item", "window", "length", "hashed.shingles", "hashed.shingle_words"))


def _occurring(wanted: HashFilter, sizes: list[int]) -> Callable[[bytes | None], tuple[list[int]]]:
    """A function of a text: the distinct shingles in it that pass the filter."""
    def find(text: bytes | None) -> tuple[list[int]]:
        hasher = SequenceHasher(words(text))
        hashes = [h[wanted.passes(h)] for h in map(hasher.windows, sizes)]
        return (np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)])).view(np.int64).tolist(),)

    return find


def _surroundings(wanted: HashFilter, sizes: list[int], reach: int) -> Callable:
    """A function of a text: its number of words, and each shingle that passes the filter with ``reach`` words around it."""
    def find(text: bytes | None) -> tuple[int, list[int], list[int], list[str]]:
        found = words(text)
        hasher = SequenceHasher(found)
        shingles, places, around = [], [], []
        for size in sizes:
            hashes = hasher.windows(size)
            for place in np.flatnonzero(wanted.passes(hashes)).tolist():
                shingles.append(int(hashes[place].view(np.int64)))
                places.append(place)
                around.append(b" ".join(found[max(0, place - reach):place + size + reach]).decode("utf-8", "replace"))
        return len(found), shingles, places, around

    return find


def rarest_shingles(windows: DataFrame, documents: DataFrame, text: str) -> DataFrame:
    """The windows that may occur in the documents, each with its rarest shingle there and the place of it in the window."""
    each = windows.select("item", "window", "length", "shingle_words", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = sorted(row[0] for row in windows.select("shingle_words").distinct().collect())
    wanted = HashFilter.of(each.select("shingle").distinct(), "shingle")
    count = texts.per_text(lambda: _occurring(wanted, sizes), "shingles array<long>", raw=True)
    spread = (documents.select(F.explode(count(text)["shingles"]).alias("shingle"))
              .groupBy("shingle").agg(F.count("*").alias("documents")))
    best = F.min(F.struct("documents", "shingle", "offset"))
    complete = F.count("*") == F.first("length") - F.first("shingle_words") + 1  # one that is nowhere rules out the window
    return (each.join(spread, "shingle").groupBy("item", "window")
            .agg(best.alias("best"), F.first("length").alias("length"), F.first("shingle_words").alias("shingle_words"),
                 complete.alias("complete")).filter("complete")
            .select("item", "window", "length", "shingle_words", "best.shingle", "best.offset"))


def _covered(spans: Column) -> Column:
    """How many places some (start, stop) spans cover together."""
    state = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.array_sort(spans), state, lambda done, span: F.struct(
        F.greatest(done["end"], span["stop"]).alias("end"),
        (done["total"] + F.greatest(F.lit(0), span["stop"] - F.greatest(done["end"], span["start"]))).alias("total")),
        lambda done: done["total"])


def contamination(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """For each document the benchmark words in it: key, n_words, n_hit, items.

    A word is hit when it lies in an occurrence of a window, which is ``width``
    consecutive words of an item, or all of a shorter one.  ``items`` lists the
    items that have such a window, sorted as text.  Every row is a document of its
    own, whether or not it has a key or shares it.
    """
    windows = item_windows(items, item, item_text, width).checkpoint()
    rarest = rarest_shingles(windows, documents, text).checkpoint()
    sizes = sorted(row[0] for row in rarest.select("shingle_words").distinct().collect())
    wanted, reach = HashFilter.of(rarest.select("shingle").distinct(), "shingle"), width - 1
    search = texts.per_text(lambda: _surroundings(wanted, sizes, reach),
                            "n_words long, shingles array<long>, places array<long>, around array<string>", raw=True)
    scanned = documents.select(F.col(key).alias("key"), search(text).alias("found")).select(
        "key", F.monotonically_increasing_id().alias("row"), "found.*").checkpoint()  # which also fixes the numbers
    places = (scanned.select("row", F.explode(F.arrays_zip("shingles", "places", "around")).alias("at"))
              .select("row", F.col("at.shingles").alias("shingle"), F.col("at.places").alias("place"),
                      F.split("at.around", " ").alias("around")))
    before = F.least("place", F.lit(reach)) - F.col("offset")  # words of the surroundings before the window
    hits = (places.join(rarest, "shingle")
            .filter((before >= 0) & (before + F.col("length") <= F.size("around")))
            .filter(F.array_join(F.slice("around", before.cast("int") + 1, F.col("length")), " ") == F.col("window"))
            .select("row", F.lit(0).cast("long").alias("n_words"), F.col("item").cast("string").alias("item"),
                    F.struct((F.col("place") - F.col("offset")).alias("start"),
                             (F.col("place") - F.col("offset") + F.col("length")).alias("stop")).alias("span")))
    every = scanned.select("row", "key", "n_words", F.lit(None).cast("string").alias("item"),
                           F.lit(None).cast("struct<start: bigint, stop: bigint>").alias("span"))
    return every.unionByName(hits, allowMissingColumns=True).groupBy("row").agg(
        F.first("key", ignorenulls=True).alias(key), F.max("n_words").alias("n_words"),
        _covered(F.collect_set("span")).alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")).drop("row")


def check_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that stand in benchmark passages, and which items these are from."""
    texts.checkpoints(spark)
    found = contamination(texts.documents(spark, folder), texts.benchmark(spark, folder))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))

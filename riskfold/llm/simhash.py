"""Near-duplicates by SimHash fingerprints, found with multi-index hashing.

A fingerprint has 64 bits; each is set when it is set in over half of the hashes
of the text's word shingles.  Two texts are linked when their fingerprints
differ in few bits.  Each fingerprint is filed under every key that a small
Hamming ball within one of its segments gives, the other segment unchanged.
Fingerprints that meet under a key are close; each is verified against the
smallest of them over all 64 bits, so a dense group costs a few rows for each
member, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskfold.llm import texts
from riskfold.llm.components import connected_components

BITS = 64
SEGMENTS = 2
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Shingles hashed at a time, which bounds memory on long texts.
PIECE = 1 << 16


def fingerprint(words_per_shingle: int = SHINGLE_WORDS) -> Callable[[bytes | None], tuple[int]]:
    """A function of a text's bytes: its fingerprint as a signed 64-bit integer; 0 for a text without words."""
    def of(text: bytes | None) -> tuple[int]:
        words = (text or b"").lower().split()
        if not words:
            return (0,)
        whole = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        width = min(words_per_shingle, len(words))
        count, votes, hashed = len(words) - width + 1, np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
        for first in range(0, count, PIECE):
            last = min(count, first + PIECE)
            spans = zip(starts[first:last].tolist(), ends[first + width - 1:last + width - 1].tolist())
            hashes = np.array([hashed(whole[a:b], SEED) for a, b in spans], ">u8")
            votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        bits = np.packbits(votes * 2 > count)
        return (int(bits.view(">i8")[0]),)

    return of


def fingerprints(text: str = "text", words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long."""
    return texts.per_text(lambda: fingerprint(words_per_shingle), "value long", raw=True)(text)["value"]


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints within ``max_distance`` (up to 2) bits of one another.

    Two fingerprints at distance 2 share the keys that differ from each in one
    bit, and one at distance 1 is such a key of the other.  At most 65
    fingerprints can meet under one key.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("the keys reach fingerprints that differ in 0 to 2 bits")
    width = BITS // SEGMENTS
    balls = [F.array(*[F.lit(0)] * (segment == 0), *[F.lit(_signed(1 << (segment * width + i))) for i in range(width)])
             for segment in range(SEGMENTS)] if max_distance else [F.array(F.lit(0))]
    filed = (prints.select(F.col("print"), F.explode(F.concat(*[ball.cast("array<bigint>") for ball in balls])).alias("change"))
             .select("print", F.col("print").bitwiseXOR(F.col("change")).alias("key")))
    smallest = F.min("print").over(Window.partitionBy("key"))
    return (filed.select(F.col("print").alias("a"), smallest.alias("b")).filter("a != b")
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).distinct())


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicates(rows: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each row its fingerprint and the smallest key it reaches over links: key, fingerprint, component_id.

    The fingerprint is in 16 lower-case hex digits.  Texts without words, null
    ones among them, have fingerprint zero and link like any other.
    """
    marked = rows.select(F.col(key).alias("key"), fingerprints(text, words_per_shingle).alias("print")).checkpoint()
    classes = marked.groupBy("print").agg(F.min("key").alias("least")).checkpoint()
    linked = connected_components(close_pairs(classes, max_distance))
    joined = classes.join(linked.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    components = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = texts.join_groups(joined, components, "component").select("print", "component_id")
    return texts.join_groups(marked, named, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group, over shingles of three words and two differing bits."""
    texts.checkpoints(spark)
    return near_duplicates(texts.documents(spark, folder))

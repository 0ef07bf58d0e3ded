"""Removal of long passages that occur more than once, by seed and extend.

Seeds are winnowed anchors: of the short word sequences in each window of the
shortest passage length, the one with the smallest hash.  Equal windows choose
equal anchors, so a window can only repeat where its anchor does.  Around a
repeated anchor the match is extended both ways over all windows that chose it.
Where every occurrence of the anchor has the same surroundings, one hash stands for the
whole stretch; elsewhere each window is compared, which finds the exact ends of
the maximal repeats.

Documents are never paired with each other: occurrences are counted by hash, so
a passage in a third of all documents costs one row for each of its occurrences.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import texts
from riskfold.llm.exact_dedup import digest
from riskfold.llm.word_hashes import HashFilter, SequenceHasher

WINDOW_WORDS = 35
#: Longer anchors are more in number, but repeat less often where no window does.
ANCHOR_WORDS = 20
#: Words of a text handled at a time; pieces overlap by a window, so none is lost.
PIECE = 1 << 20


class _Stretches:
    """The runs of consecutive windows of some words that chose the same anchor."""

    def __init__(self, words: list[bytes], width: int) -> None:
        self.hasher, self.width = SequenceHasher(words), width
        anchor_words = min(ANCHOR_WORDS, width)
        hashes, choices = self.hasher.windows(anchor_words), width - anchor_words + 1
        place_bits = PIECE.bit_length() + 1
        ranked = (hashes >> np.uint64(place_bits) << np.uint64(place_bits)) | np.arange(len(hashes), dtype=np.uint64)
        reach = 1
        while reach < choices:  # smallest of 1, 2, 4, ... neighbours
            step = min(reach, choices - reach)
            ranked = np.minimum(ranked[:-step], ranked[step:])
            reach += step
        chosen = (ranked & np.uint64((1 << place_bits) - 1)).astype(np.int64)
        self.starts = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        self.counts = np.diff(np.concatenate([self.starts, [len(chosen)]]))
        self.anchors = hashes[chosen[self.starts]]
        self.whole = self.hasher.runs(self.starts, self.starts + self.counts + width - 1)


def _pieces(text: bytes | None, width: int):
    """The words of a text in pieces that overlap by a window less a word, with the place of each piece."""
    words = (text or b"").split()
    for first in range(0, max(0, len(words) - width + 1), PIECE):
        yield first, _Stretches(words[first:first + PIECE + width - 1], width)


def _anchors(width: int) -> Callable:
    def find(text: bytes | None) -> tuple[list[int], list[int]]:
        found = [(s.anchors.view(np.int64).tolist(), s.whole.view(np.int64).tolist()) for _, s in _pieces(text, width)]
        return sum((a for a, _ in found), []), sum((w for _, w in found), [])

    return find


def _candidates(width: int, repeated: HashFilter, varied: HashFilter) -> Callable:
    """A function of a text: what may repeat in it, as (anchor, hash, first window, number of windows).

    Half of the anchor's hash and the hash of the windows are 96 bits to compare.
    """
    def find(text: bytes | None) -> tuple[list[int], list[int], list[int], list[int]]:
        parts = []
        for first, s in _pieces(text, width):
            possible = repeated.passes(s.anchors)
            single = possible & varied.passes(s.anchors)
            same = possible & ~single
            counts = s.counts[single]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.repeat(s.starts[single], counts) + within
            parts.append((
                np.concatenate([s.anchors[same], np.repeat(s.anchors[single], counts)]).astype(np.uint32).view(np.int32),
                np.concatenate([s.whole[same], s.hasher.runs(starts, starts + width)]).view(np.int64),
                np.concatenate([s.starts[same], starts]) + first,
                np.concatenate([s.counts[same], np.ones(len(starts), np.int64)])))
        return tuple(np.concatenate([part[i] for part in parts]).tolist() if parts else [] for i in range(4))

    return find


def _without(width: int) -> Callable:
    """A function of a text and the windows to remove: numbers of words and removed words, and the kept text."""
    def cut(text: bytes | None, starts: list[int] | None, counts: list[int] | None) -> tuple[int, int, bytes]:
        words = (text or b"").split()
        if not starts:
            return len(words), 0, b" ".join(words)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, np.asarray(starts) + np.asarray(counts) + width - 1, -1)
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept.tolist()])

    return cut


def repeated_windows(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """The windows of ``width`` words that start at more than one place: key, start, windows (how many in a row)."""
    anchors = texts.per_text(lambda: _anchors(width), "anchors array<long>, whole array<long>", raw=True)
    seeds = (documents.select(anchors(text).alias("found"))
             .select(F.explode(F.arrays_zip("found.anchors", "found.whole")).alias("at"))
             .groupBy(F.col("at.anchors").alias("anchor"))
             .agg(F.count("*").alias("times"), F.min("at.whole").alias("least"), F.max("at.whole").alias("most"))
             .filter("times > 1").select("anchor", (F.col("least") != F.col("most")).alias("varied")).checkpoint())
    repeated, varied = HashFilter.of(seeds, "anchor"), HashFilter.of(seeds.filter("varied"), "anchor")
    search = texts.per_text(lambda: _candidates(width, repeated, varied),
                            "anchors array<int>, hashes array<long>, starts array<int>, counts array<int>", raw=True)
    searched = documents.select(F.col(key).alias("key"), search(text).alias("found")).select("key", "found.*").checkpoint()
    candidates = (searched.select("key", F.explode(F.arrays_zip("anchors", "hashes", "starts", "counts")).alias("at"))
                  .select("key", F.col("at.anchors").alias("anchor"), F.col("at.hashes").alias("hashed"),
                          F.col("at.starts").alias("start"), F.col("at.counts").alias("windows")))
    twice = candidates.groupBy("anchor", "hashed").agg(F.count("*").alias("times")).filter("times > 1").drop("times")
    return texts.join_groups(candidates, twice, ["anchor", "hashed"]).select("key", "start", "windows")


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the passages of ``width`` or more words that also start elsewhere: key, n_words, n_removed, kept.

    Every occurrence is removed, the first one too, and repeats within a document
    count.  ``kept`` has the remaining words joined by single spaces, in UTF-8.
    A null text has no words.  Equal texts repeat in the same places, so places are
    looked up by text, and keys may be null or shared.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"),
                            F.unhex(F.substring(digest(text), 1, 32)).alias("digest"))
    places = F.collect_set(F.struct("start", "windows"))
    spans = repeated_windows(rows, "digest", "text", width).groupBy(F.col("key").alias("digest")).agg(places.alias("places"))
    cut = texts.per_text(lambda: _without(width), "n_words long, n_removed long, kept binary", raw=True)
    return (texts.join_groups(rows, spans, "digest", "left")
            .select(F.col("key").alias(key), cut("text", F.col("places.start"), F.col("places.windows")).alias("found"))
            .select(key, "found.*"))


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many stand in passages of 35 or more words that repeat, and a digest of the rest."""
    texts.checkpoints(spark)
    return remove_repeats(texts.documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Phrases whose words stand together more often than chance would have it, for each language of a corpus.

Every task counts what follows each prefix in its texts: a prefix keys a stripe,
a counter for every next word.  Stripes of equal prefixes are merged counter by
counter.  A merged counter is the frequency of the phrase that prefix and next
word make, and that phrase keys the stripes of the next pass.  A frequent phrase
has only frequent parts, so later passes skip nearly everything.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.llm import texts
from riskfold.llm.word_hashes import HashFilter

MOST_WORDS = 3
LEAST_COUNT = 10
#: A phrase goes when a longer one around it has so many percent of its occurrences.
SUBSUMED_PERCENT = 50
SCORE_UNIT = 1_000_000
REPORTED = 2000
UNKNOWN = "und"
#: Words that a task counts before it hands on its stripes.
BLOCK = 1 << 20
#: Prefixes with over a thousandth of all words, at most a thousand of them, have their stripes cut by next word.
COMMON_SHARE = 1000
SLICES = 64
BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" ")
_BORDER = re.compile(rb"[\x20\t" + BREAKS + b"]")
END, SKIP = 0, 1
STRIPE = "lang string, prefix binary, slice int, nexts array<binary>, counts array<long>"


class _Numbers(dict):
    """Numbers words as they come; a break is the number END, and no word is SKIP."""

    def __init__(self) -> None:
        super().__init__({b"\n": END, b"": SKIP})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(word, 42) for word in words), np.uint64, len(words))


def _longer_hashes(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of phrases from those of their prefixes and of their last words.  A language comes before all words."""
    return (prefixes << np.uint64(21) | prefixes >> np.uint64(43)) ^ words


def _hash_column(lang: str, phrase: str, size: int) -> Column:
    """The same hash for a column of phrases of ``size`` words."""
    hashed = F.xxhash64(F.col(lang).cast("binary"))
    for place in range(1, size + 1):
        word = F.substring_index(F.substring_index(F.col(phrase).cast("string"), " ", place), " ", -1)
        hashed = (F.shiftleft(hashed, 21).bitwiseOR(F.shiftrightunsigned(hashed, 43))
                  .bitwiseXOR(F.xxhash64(word.cast("binary"))))
    return hashed


def _stripes(lang: str, words: np.ndarray, starts: np.ndarray, names: pa.Array, word_hashes: np.ndarray, size: int,
             frequent: HashFilter | None, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The stripes for prefixes of ``size`` words in one block of one language.

    ``words`` are numbers for ``names`` and their hashes, with breaks; ``starts`` are the places
    where a phrase may begin.  Only phrases whose parts are frequent count, and
    stripes of common prefixes (by their hashes) are cut into slices by next word.
    """
    padded = np.append(words, np.full(size + 1, END))
    inside = padded != END  # whether a phrase of the present length begins here
    prefix, spelled = (padded, names) if size else (np.zeros(len(padded), np.int64), pa.array([b""]))
    hashes = _longer_hashes(_hashes([lang.encode()]), word_hashes)
    for step in range(1, size):
        word = np.append(padded[step:], np.full(step, END))
        inside &= word != END
        keys, prefix = np.unique(np.where(inside, prefix << 32 | word, 0), return_inverse=True)
        spelled = pc.binary_join_element_wise(spelled.take(pa.array(keys >> 32)), names.take(pa.array(keys & 0xFFFFFFFF)), b" ")
        hashes = _longer_hashes(hashes[keys >> 32], word_hashes[keys & 0xFFFFFFFF])
    chosen, long = starts[inside[starts]], np.array([True])
    if frequent is not None:
        good, long = inside & frequent.passes(hashes)[prefix], np.isin(hashes, common)
        chosen = chosen[good[chosen] & good[chosen + 1]]
    keys, counts = np.unique(prefix[chosen] << 32 | padded[chosen + size], return_counts=True)
    prefixes, nexts = keys >> 32, keys & 0xFFFFFFFF
    slices, cut = np.zeros(len(keys), np.int64), long[prefixes]
    slices[cut] = [xxhash.xxh32_intdigest(word) % SLICES for word in names.take(pa.array(nexts[cut])).to_pylist()]
    order = np.lexsort((slices, prefixes))
    prefixes, nexts, counts, slices = prefixes[order], nexts[order], counts[order], slices[order]
    firsts = np.flatnonzero(np.append(True, (np.diff(prefixes) != 0) | (np.diff(slices) != 0))) if len(order) else order
    ends = np.append(firsts, len(order))
    for at in range(0, len(firsts), 10 * texts.ROWS_AT_A_TIME):
        some = ends[at:at + 10 * texts.ROWS_AT_A_TIME + 1]
        borders = pa.array(some - some[0], pa.int32())
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * (len(some) - 1), pa.string()), spelled.take(pa.array(prefixes[some[:-1]])),
            pa.array(slices[some[:-1]], pa.int32()),
            pa.ListArray.from_arrays(borders, names.take(pa.array(nexts[some[0]:some[-1]]))),
            pa.ListArray.from_arrays(borders, pa.array(counts[some[0]:some[-1]], pa.int64()))],
            names=["lang", "prefix", "slice", "nexts", "counts"])


def _count(size: int, frequent: HashFilter | None, common: np.ndarray, block: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, total = _Numbers(), defaultdict(list), 0

        def hand_on() -> Iterator[pa.RecordBatch]:
            names = pa.array(list(numbers), pa.binary())
            hashes = _hashes(list(numbers)) if size else np.zeros(1, np.uint64)
            for lang, parts in held.items():
                words = np.concatenate([words for words, _ in parts])
                shifts = np.cumsum([0, *[len(words) for words, _ in parts]])
                starts = np.concatenate([shift + np.arange(starts) for shift, (_, starts) in zip(shifts, parts)])
                yield from _stripes(lang, words, starts, names, hashes, size, frequent, common)
            held.clear()
            numbers.clear()
            numbers.update(_Numbers())

        for batch in batches:
            for start in range(0, len(batch), texts.ROWS_AT_A_TIME):
                joined = defaultdict(list)
                for lang, text in zip(*(column.to_pylist() for column in batch.slice(start, texts.ROWS_AT_A_TIME).columns)):
                    joined[lang].append(text)
                for lang, some in joined.items():
                    before: list[bytes] = []
                    for part in texts.parts(b"\n".join(some) + b"\n", _BORDER, min(block, 1 << 20)):
                        words = before + part.lower().translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
                        found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                        places = np.flatnonzero(found != SKIP)
                        before = [words[i] for i in places[max(0, len(places) - size):]] if size else []
                        held[lang].append((np.append(found[places], END), len(places) - len(before)))
                        total += len(places)
                        if total >= block:
                            yield from hand_on()
                            total = 0
        yield from hand_on()

    return count


def phrase_counts(documents: DataFrame, lang: str = "lang", text: str = "text", most: int = MOST_WORDS,
                  least: int = LEAST_COUNT, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """How often each phrase of up to ``most`` words occurs, if at least ``least`` times, and each language's words.

    Returns two tables: lang, phrase, f; and lang, n.  Letters A to Z count as
    lower case.  Phrases do not cross punctuation or the end of a line.  A null
    language counts as ``und``, a null text as empty.
    """
    rows = documents.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"),
                            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    frequent, common, levels, sizes, total = None, np.zeros(0, np.uint64), [], None, 0
    for size in range(most):
        stripes = rows.mapInArrow(_count(size, frequent, common, block), STRIPE).repartition("lang", "prefix", "slice")
        counters = stripes.select("lang", "prefix", "slice", F.explode(F.arrays_zip("nexts", "counts")).alias("one"))
        merged = counters.groupBy("lang", "prefix", "slice", F.col("one.nexts").alias("next")).agg(F.sum("one.counts").alias("f"))
        phrase = F.concat("prefix", F.lit(b" "), "next") if size else F.col("next")
        if not size:
            merged = merged.checkpoint()
            sizes = merged.groupBy("lang").agg(F.sum("f").alias("n")).checkpoint()
            total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        found = merged.filter(F.col("f") >= least).select("lang", phrase.alias("phrase"), "f")
        levels.append(found.checkpoint() if size else found)
        if size + 1 < most:
            hashed = levels[-1].select(_hash_column("lang", "phrase", size + 1).alias("hash"), "f")
            frequent = HashFilter.of(hashed, "hash")
            common = np.array([row["hash"] for row in hashed.filter(F.col("f") * COMMON_SHARE > total).collect()], np.int64).view(np.uint64)
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    return counts.withColumn("phrase", F.col("phrase").cast("string")), sizes


def score(a: str, l: str, r: str) -> Column:
    """The whole part of 1,000,000 a a / (l r), by exact arithmetic."""
    return F.expr(f"(cast({SCORE_UNIT} as decimal(7, 0)) * {a} * {a}) div (cast({l} as decimal(19, 0)) * {r})")


def collocations(documents: DataFrame, lang: str = "lang", text: str = "text", most: int = MOST_WORDS,
                 least: int = LEAST_COUNT, reported: int = REPORTED, block: int = BLOCK) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times is cut in two, whose parts occur ``l`` and
    ``r`` times; its score is the whole part of 1,000,000 a a / (l r) at the cut
    where that is least, the first such cut.  ``n`` is the number of words in the
    language.  Phrases that mostly occur inside a longer one are left out.  Ties
    go by ``a``, then by phrase.  Languages without a phrase have no rows.
    """
    counts, sizes = phrase_counts(documents, lang, text, most, least, block)
    words = F.split("phrase", " ")
    found = counts.filter(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))

    def piece(start: str, length: str) -> str:
        return f"array_join(slice(words, {start}, {length}), ' ')"

    cuts = found.select("lang", "phrase", "a", "words", F.expr("explode(sequence(1, size(words) - 1)) as cut")).select(
        "lang", "phrase", "a", "cut", F.expr(piece("1", "cut")).alias("first"), F.expr(piece("cut + 1", "size(words)")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = texts.join_groups(cuts, counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    scored = (cuts.select("lang", "phrase", "a", F.struct(score("a", "l", "r").alias("score"), "cut", "l", "r").alias("worst"))
              .groupBy("lang", "phrase", "a").agg(F.min("worst").alias("worst")))

    longer = (found.filter("size(words) > 2")
              .select("lang", "a", "words", F.expr("explode(sequence(2, size(words) - 1)) as length"))
              .select("lang", "a", "words", "length", F.expr("explode(sequence(1, size(words) - length + 1)) as start"))
              .groupBy("lang", F.expr(piece("start", "length")).alias("phrase")).agg(F.max("a").alias("around")))
    scored = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("around") * 100 < F.col("a") * SUBSUMED_PERCENT, F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= reported).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score"))


def mine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of two and three words of each language in the documents."""
    texts.checkpoints(spark)
    return collocations(texts.documents(spark, folder))

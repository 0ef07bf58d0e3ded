"""Hashes of words and word sequences, and a small filter of hashes that scans can test against."""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED = 200_000
PAGE_BITS = 15
_STEP = 0x5851F42D4C957F2D
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Memory(dict):
    """Word hashes by word, forgotten all at once when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class SequenceHasher:
    """Hashes any run of words of a text in constant time, after one pass over the text.

    Runs get equal hashes in all texts when their words are equal.  ``seed``
    gives an independent family of hashes.
    """

    _words = _Memory()
    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, words: list[bytes], seed: int = 0) -> None:
        hashes = np.fromiter(map(self._words.__getitem__, words), np.uint64, len(words))
        powers, self._inverse = self._powers_for(seed, len(words) + 1)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(hashes * powers[:len(words)], out=self._sums[1:])

    @classmethod
    def _powers_for(cls, seed: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of an odd number and of its inverse modulo 2**64."""
        known = cls._powers.get(seed)
        if known is None or len(known[0]) < count:
            size = 1 << max(12, count.bit_length())
            base = (_STEP + 8 * seed) | 1
            known = cls._powers[seed] = tuple(
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, number, np.uint64))])
                for number in (base, pow(base, -1, 1 << 64)))
        return known

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The hashes of the runs ``words[start:stop]``."""
        mixed = (self._sums[stops] - self._sums[starts]) * self._inverse[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
        return mixed ^ (mixed >> np.uint64(29))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of ``width`` words, in order."""
        starts = np.arange(max(0, len(self._sums) - width))
        return self.runs(starts, starts + width)


class HashFilter:
    """A bitmap of hashes: it lets all of them pass, and few others.

    It never takes more than 2**most_bits bits; a fuller filter lets more hashes
    pass, so what it feeds must check them exactly.
    """

    def __init__(self, bits: int, pages: dict[int, bytes]) -> None:
        self.last = np.uint64((1 << bits) - 1)
        self.places = np.zeros(1 << (bits - 3), np.uint8)
        for page, places in pages.items():
            start = page << (PAGE_BITS - 3)
            self.places[start:start + len(places)] = np.frombuffer(places, np.uint8)

    @classmethod
    def of(cls, hashes: DataFrame, column: str, most_bits: int = 27) -> HashFilter:
        """The filter of a column of 64-bit hashes, with 16 bits for each of them or as many as it may take."""
        bits = min(most_bits, max(PAGE_BITS + 1, math.ceil(math.log2(16 * max(1, hashes.count())))))
        place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))  # the last bits are even where small hashes were chosen
        pages = (hashes.select(place.alias("place")).groupBy(F.shiftright("place", PAGE_BITS).alias("page"))
                 .agg(F.bitmap_construct_agg(F.col("place") % (1 << PAGE_BITS)).alias("places")))
        return cls(bits, {row["page"]: bytes(row["places"]) for row in pages.collect()})

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & self.last
        return (self.places[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

"""Byte-level BPE: a text's token ids by tree reduction, and its bytes back from the ids.

A vocabulary is a file of byte strings with ranks.  A pattern splits a text
into matches, and pairs of neighbouring parts of a match are merged, the pair
with the lowest rank first.  A long text is halved until the parts are small.
Two encoded neighbours are joined by encoding a window around their border
again; the window grows until the tokens beyond it can no longer change.
Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text, and bytes of one match of the pattern, that are encoded without halving.
LEAF = 1024
MATCH_LEAF = 64
#: Tokens that may move behind a run of equal ones at once.
TAIL = 8
#: Bytes from which merging keeps its candidates in a heap.
LONG = 512
#: No alternative of the pattern looks further than so many characters from where a match starts, or one past its end.
SHORT_REACH = 3
#: Matches whose ids a worker remembers; beyond so many it starts afresh.
REMEMBERED = 200_000
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


#: The rank of a pair that is no token.
NEVER = float("inf")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass
class Codec:
    """Encoder and decoder for one vocabulary."""

    ranks: dict[bytes, int]
    split: str = SPLIT
    _known: dict[str, bytes] = field(default_factory=dict)

    # Only what a task uses is built: decoding needs no pattern.

    @cached_property
    def _matches(self) -> regex.Pattern:
        return regex.compile(self.split)

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    # One match of the pattern: a long one is halved, and its halves' tokens are joined.

    def _merge(self, data: bytes) -> list[bytes]:
        """The tokens of a byte string, by merging the pair of lowest rank over and over."""
        if len(data) > LONG:
            return self._merge_long(data)
        rank, parts = self.ranks.get, [data[i:i + 1] for i in range(len(data))]
        ranked = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranked:
            lowest = min(ranked)
            if lowest == NEVER:
                break
            at = ranked.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranked[at]
            if at:
                ranked[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
            if at < len(ranked):
                ranked[at] = rank(parts[at] + parts[at + 1], NEVER)
        return parts

    def _merge_long(self, data: bytes) -> list[bytes]:
        """The same with a heap of pairs, in time that grows little faster than the length."""
        size, rank = len(data), self.ranks.get
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the part that starts at each place
        pairs = [(found, i, i + 2) for i in range(size - 1) if (found := rank(data[i:i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, stop = heappop(pairs)
            middle = ends[start]
            if middle in (0, stop, size) or ends[middle] != stop:
                continue  # one of the two parts has been merged since
            ends[start], ends[middle] = stop, 0
            if stop < size:
                before[stop] = start
                if (found := rank(data[start:ends[stop]])) is not None:
                    heappush(pairs, (found, start, ends[stop]))
            if start and (found := rank(data[before[start]:stop])) is not None:
                heappush(pairs, (found, before[start], stop))
        parts, start = [], 0
        while start < size:
            parts.append(data[start:ends[start]])
            start = ends[start]
        return parts

    def _settled(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring tokens stay apart: so they do when the two alone are not merged otherwise."""
        return self._merge(left + right) == [left, right]

    def _join_tokens(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two concatenated byte strings, from the tokens of each.

        A tokenisation is the right one when every two neighbours in it are
        settled, so only the two borders of the window need a check.  In a run of
        equal tokens the window's last tokens may only have to move behind the
        run; then they do so at once.
        """
        size = 1
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            window = self._merge(b"".join(left[a:] + right[:b]))
            done = b
            while b < len(right) and (moved := self._moving(window, right[b])):
                run = next((i for i in range(b, len(right)) if right[i] != right[b]), len(right)) - b
                window[-moved:] = [right[b]] * run + window[-moved:]
                b += run
            begun = a == 0 or self._settled(left[a - 1], window[0])
            if begun and (b == len(right) or self._settled(window[-1], right[b])):
                return left[:a] + window + right[b:]
            if begun and b > done:  # all is settled up to here; the border now lies behind the run
                left, right, size = left[:a] + window, right[b:], 1
            else:
                size *= 2

    def _moving(self, window: list[bytes], token: bytes) -> int:
        """How many of the window's last tokens, few at most, end up unchanged behind ``token`` when it follows them."""
        if self._settled(window[-1], token):
            return 0
        for count in range(1, min(len(window), TAIL) + 1):
            tail = window[-count:]
            if self._merge(b"".join([*tail, token])) == [token, *tail] and (
                    count == len(window) or self._settled(window[-count - 1], token)):
                return count
        return 0

    def tokens(self, data: bytes, seen: dict[int, tuple[bytes, list[bytes]]] | None = None) -> list[bytes]:
        """The tokens of one match of the pattern.

        ``seen`` holds the last part of each length with its tokens, so that a
        run of equal characters is worked out once for each length only.
        """
        if data in self.ranks:
            return [data]
        if len(data) <= MATCH_LEAF:
            return self._merge(data)
        seen = {} if seen is None else seen
        known, found = seen.get(len(data), (b"", []))
        if known != data:
            half = len(data) // 2
            found = self._join_tokens(self.tokens(data[:half], seen), self.tokens(data[half:], seen))
            seen[len(data)] = data, found
        return found

    # A text: matches of the pattern, found in halves.

    def _ends(self, text: str, start: int, stop: int) -> list[int]:
        """Where the matches of ``text[start:stop]`` end."""
        if stop - start <= LEAF:
            return [start + match.end() for match in self._matches.finditer(text[start:stop])]
        half = (start + stop) // 2
        return self._join_ends(text, start, self._ends(text, start, half), half, self._ends(text, half, stop), stop)

    def _join_ends(self, text: str, start: int, left: list[int], half: int, right: list[int], stop: int) -> list[int]:
        """The match ends of a range from those of its two halves.

        Matches of the left half that cannot see the border stay.  From the
        first one that can, matches are found anew until one ends, out of sight
        of the window's end, where one of the right half's does: from there on
        both go the same way.
        """
        keep = len(left)
        while keep and max(left[keep - 1] + 1, (left[keep - 2] if keep > 1 else start) + SHORT_REACH) > half:
            keep -= 1
        begin, size = left[keep - 1] if keep else start, 64
        while True:
            end = min(stop, half + size)
            found = []
            at = begin
            for match in self._matches.finditer(text[begin:end]):
                if end < stop and max(begin + match.end() + 1, at + SHORT_REACH) > end:
                    break
                at = begin + match.end()
                found.append(at)
                if at >= half:
                    place = bisect_left(right, at)
                    if at == half or place < len(right) and right[place] == at:
                        return left[:keep] + found + right[place + (at != half):]
            if end == stop:
                return left[:keep] + found
            size *= 4

    def _match_ids(self, match: str) -> bytes:
        ids = _packed([self.ranks[token] for token in self.tokens(match.encode("utf-8", "replace"))])
        if len(match) <= MATCH_LEAF:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[match] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers; none for a null text."""
        text = text or ""
        known, ends = self._known, self._ends(text, 0, len(text))
        matches = (text[a:b] for a, b in zip([0, *ends], ends))
        return b"".join([known.get(match) or self._match_ids(match) for match in matches])

    def _bytes(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self._bytes(ids[:half]) + self._bytes(ids[half:])

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that packed token ids stand for."""
        return self._bytes(np.frombuffer(ids or b"", "<u4"))


_KEPT: dict[str, Codec] = {}


def _codec(name: str, ranks: dict[bytes, int]) -> Codec:
    """The codec of a vocabulary, kept from one task of a worker to the next."""
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = Codec(ranks)
    return _KEPT[name]


def _name(ranks: dict[bytes, int]) -> str:
    return xxhash.xxh128_hexdigest(repr(sorted(ranks.items())))


def encode(ranks: dict[bytes, int]):
    """A column function: text -> struct(ids binary, n_tokens long), the ids packed as ``Codec.encode`` gives them."""
    name = _name(ranks)

    def make() -> Callable:
        codec = _codec(name, ranks)

        def run(text: str | None) -> tuple[bytes, int]:
            ids = codec.encode(text)
            return ids, len(ids) // 4

        return run

    return texts.per_text(make, "ids binary, n_tokens long")


def decode(ranks: dict[bytes, int]):
    """A column function: packed ids -> struct(bytes binary)."""
    name = _name(ranks)

    def make() -> Callable:
        codec = _codec(name, ranks)
        return lambda ids: (codec.decode(ids),)

    return texts.per_text(make, "bytes binary", raw=True)


def default_ranks() -> dict[bytes, int]:
    """The 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens and digests of the ids and of the decoded bytes."""
    ranks = default_ranks()
    encoded = texts.documents(spark, folder).select("doc_id", encode(ranks)("text").alias("encoded"))
    return (encoded.select("doc_id", "encoded.n_tokens", "encoded.ids", decode(ranks)("encoded.ids").alias("decoded"))
            .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded.bytes", 256).alias("decoded_sha256")))

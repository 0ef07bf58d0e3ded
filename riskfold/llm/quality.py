"""Document quality from compression: which of two zstandard dictionaries shortens a text more.

One dictionary is built from texts marked good, one from texts marked bad.  A
text is compressed with each in fixed-size blocks, so a long text is judged
over its whole length and memory stays bounded.  The difference of the two
sizes per byte of text goes through a logistic curve fitted on labelled texts
that neither dictionary has seen.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import texts

BLOCK = 2048
DICTIONARY_BYTES = 110 * 1024
LEVEL = 3
#: Texts of each label that the model is fitted on, at most (about).
TRAINING_TEXTS = 1_500
#: A shorter text says little about itself; it counts as if typical text filled it up to so many bytes.
LEAST_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries, the usual size difference, and the curve that turns a difference into a score."""

    good: bytes
    bad: bytes
    typical: float
    slope: float
    intercept: float

    def scorer(self) -> Callable[[bytes | None], tuple[float]]:
        saved = bytes_saved(self.good, self.bad)

        def score(text: bytes | None) -> tuple[float]:
            return (_logistic(self.slope * _per_byte(saved(text or b""), len(text or b""), self.typical)
                              + self.intercept),)

        return score


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, x))))


def _per_byte(saved: float, size: int, typical: float) -> float:
    return (saved + max(0, LEAST_BYTES - size) * typical) / max(LEAST_BYTES, size)


def bytes_saved(good: bytes, bad: bytes) -> Callable[[bytes], int]:
    """A function of a text: how many bytes fewer it takes with the good dictionary than with the bad one."""
    tools = []
    for data in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=LEVEL)
        tools.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                              write_dict_id=False))
    with_good, with_bad = tools

    def saved(text: bytes) -> int:
        blocks = (text[i:i + BLOCK] for i in range(0, len(text), BLOCK))
        return sum(len(with_bad.compress(block)) - len(with_good.compress(block)) for block in blocks)

    return saved


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from sample texts; with too few of them to train on, the samples themselves."""
    blocks = [text[i:i + BLOCK] for text in samples for i in range(0, len(text), BLOCK)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(blocks)[-DICTIONARY_BYTES:] or b"\n" * 8


def fit_curve(values: list[float], marks: list[int], weights: list[float]) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised, weighted logistic curve, by Newton's method."""
    x = np.column_stack([np.asarray(values, float), np.ones(len(values))])
    y, each, w, penalty = np.asarray(marks, float), np.asarray(weights, float), np.zeros(2), 1e-4
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (each * (p - y)) + penalty * w
        step = np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + penalty * np.eye(2), gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fit(rows: list[tuple[bytes, int]], good_share: float = 0.5) -> QualityModel:
    """A model from labelled texts: two of three build the dictionaries, the third fits the curve.

    ``good_share`` is the share of good texts where scores will be used; the
    curve is fitted as if the labelled texts had it.  With texts of one label
    only, every text gets about that label's share.
    """
    by_mark = {side: [text for text, mark in rows if mark == side] for side in (1, 0)}
    good, bad = (build_dictionary([text for i, text in enumerate(by_mark[side]) if i % 3]) for side in (1, 0))
    saved = bytes_saved(good, bad)
    held = [(saved(text), len(text), side) for side in (1, 0) for text in by_mark[side][::3]]
    share = {1: good_share, 0: 1 - good_share}
    weights = [share[side] / len(by_mark[side][::3]) * len(held) for _, _, side in held]
    typical = (sum(w * s for w, (s, _, _) in zip(weights, held))
               / max(1.0, sum(w * n for w, (_, n, _) in zip(weights, held))))
    slope, intercept = fit_curve([_per_byte(s, n, typical) for s, n, _ in held], [side for _, _, side in held], weights)
    return QualityModel(good, bad, typical, slope, intercept)


def train(marks: DataFrame, documents: DataFrame | None = None, key: str = "doc_id", label: str = "quality",
          text: str = "text", most: int = TRAINING_TEXTS) -> QualityModel:
    """Fit on about ``most`` labelled texts of each label; the curve follows the labels' shares among all marks.

    ``documents`` holds the texts when ``marks`` does not.
    """
    good_share = marks.agg(F.avg(label)).first()[0]
    sample = texts.labelled_sample(marks, label, key, text, most, documents)
    rows = sample.select(F.coalesce(text, F.lit("")).alias("text"), label).collect()
    return fit(sorted((row["text"].encode(), row[label]) for row in rows),
               0.5 if good_share is None else min(0.999, max(0.001, good_share)))


def score(model: QualityModel):
    """A column function: text -> struct(score double), 0 to 1; a null text counts as empty."""
    return texts.per_text(model.scorer, "score double", raw=True)


def known_marks(spark: SparkSession, folder: str) -> DataFrame:
    """The quality labels that may be learnt from; fold 1 of 3 is never among them."""
    return texts.labels(spark, folder).filter(texts.fold("doc_id", 3) != 1).select("doc_id", "quality")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from the labels of two thirds of them; good from 0.5."""
    documents = texts.documents(spark, folder)
    model = train(known_marks(spark, folder), documents)
    return (documents.select("doc_id", (texts.fold("doc_id", 3) == 1).alias("held_out"),
                             score(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted")))

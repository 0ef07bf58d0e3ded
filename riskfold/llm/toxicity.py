"""Toxicity of a text: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Features are the rates of hashed character 3- to 5-grams in the lower-cased
text.  Each feature is multiplied by the logarithm of how much more often it
occurs in toxic texts than in others, and a logistic regression is fitted on
the scaled features.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import texts

SIZES = (3, 4, 5)
BITS = 18
#: Texts are read in pieces of so many characters, which bounds memory; pieces overlap, so no n-gram is lost.
PIECE = 1 << 18
PASSAGE = 2000
#: Texts of each label that the model is fitted on, at most (about).
TRAINING_TEXTS = 1_000
LEAST_TEXTS = 4
LEAST_RATIO = 0.5
RATE_SCALE = 100.0
PENALTY = 1e-4
STEPS = 150
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_slots(text: str) -> Iterator[np.ndarray]:
    """The feature numbers of all n-grams of a text, piece by piece; the text starts and ends with a space."""
    text = f" {text.lower()} "
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start:start + PIECE + SIZES[-1] - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        mixed = np.zeros(len(codes), np.uint64)
        for size in range(1, min(SIZES[-1], len(codes)) + 1):
            mixed = (mixed[:len(codes) - size + 1] ^ codes[size - 1:]) * _MULTIPLIER
            mixed ^= mixed >> np.uint64(29)
            if size in SIZES:
                yield (mixed[:PIECE] * _MULTIPLIER >> np.uint64(64 - BITS)).view(np.int64)


def features(text: str | None) -> tuple[list[int], list[float]]:
    """The distinct feature numbers of a text, and the rate of each among all its n-grams."""
    counts = np.zeros(1 << BITS, np.float32)
    for slots in ngram_slots(text or ""):
        counts += np.bincount(slots, minlength=1 << BITS)
    found = np.flatnonzero(counts)
    return found.tolist(), (counts[found] / max(1.0, float(counts.sum()))).tolist()


def passages(text: str) -> Iterator[str]:
    """A text cut into even passages of at most ``PASSAGE`` characters; insults in a long text stand out in theirs."""
    parts = max(1, math.ceil(len(text) / PASSAGE))
    size = math.ceil(len(text) / parts)
    return (text[i * size:(i + 1) * size] for i in range(parts))


@dataclass(frozen=True)
class ToxicityModel:
    """One weight for each hashed n-gram, and the intercept."""

    weights: np.ndarray
    intercept: float

    def scorer(self) -> Callable[[str | None], tuple[float]]:
        weights = self.weights

        def score(text: str | None) -> tuple[float]:
            highest = -np.inf
            for piece in passages(text or ""):
                summed, count = 0.0, 0
                for slots in ngram_slots(piece):
                    summed, count = summed + float(weights[slots].sum(dtype=np.float64)), count + len(slots)
                highest = max(highest, summed / max(1, count))
            return (1 / (1 + math.exp(-max(-700.0, min(700.0, self.intercept + highest)))),)

        return score


def fit(slots: list[np.ndarray], rates: list[np.ndarray], marks: np.ndarray) -> ToxicityModel:
    """Fit the classifier on the features of labelled texts.

    Features seen in fewer than ``LEAST_TEXTS`` texts are left out.  With texts
    of one label only, every text gets that label's smoothed share.
    """
    width, y = 1 << BITS, np.asarray(marks, np.float64)
    prior = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(prior / (1 - prior)))
    if y.min(initial=1) == y.max(initial=0) or not len(y):
        return ToxicityModel(np.zeros(width, np.float32), start)
    rows = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    columns, values = np.concatenate(slots), np.concatenate(rates).astype(np.float64)
    known = np.bincount(columns, minlength=width)[columns] >= LEAST_TEXTS
    rows, columns, values = rows[known], columns[known], values[known]
    toxic, other = (np.bincount(columns, values * (y[rows] == side), width) / (y == side).sum() for side in (1, 0))
    smoothing = 0.1 / width
    ratio = np.log((toxic + smoothing) / (other + smoothing))
    telling = np.abs(ratio[columns]) >= LEAST_RATIO
    rows, columns, values = rows[telling], columns[telling], values[telling]
    scaled = values * ratio[columns] * RATE_SCALE

    weights, bias = np.zeros(width), start
    first, second, moments = np.zeros(width), np.zeros(width), np.zeros(2)
    for step in range(1, STEPS + 1):  # Adam on the penalised log loss
        margin = np.bincount(rows, scaled * weights[columns], len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
        gradient = np.bincount(columns, scaled * error[rows], width) + PENALTY * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        moments = np.array([0.9, 0.99]) * moments + np.array([0.1, 0.01]) * np.array([error.sum(), error.sum()**2])
        speed = 0.05 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        weights -= speed * first / (np.sqrt(second) + 1e-8)
        bias -= speed * moments[0] / (np.sqrt(moments[1]) + 1e-8)
    return ToxicityModel((weights * ratio * RATE_SCALE).astype(np.float32), float(bias))


def train(marks: DataFrame, documents: DataFrame | None = None, key: str = "doc_id", label: str = "toxic",
          text: str = "text", most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on about ``most`` labelled texts of each label; only their hashed features leave the executors.

    ``documents`` holds the texts when ``marks`` does not.
    """
    sample = texts.labelled_sample(marks, label, key, text, most, documents)
    extract = texts.per_text(lambda: features, "slots array<int>, rates array<float>")
    table = sample.select(F.col(label).alias("mark"), extract(text).alias("found")).toArrow()
    found = table.column("found").combine_chunks()
    slots, rates = ([np.asarray(row.values) for row in found.field(name)] for name in ("slots", "rates"))
    return fit(slots, rates, np.asarray(table.column("mark")))


def score(model: ToxicityModel):
    """A column function: text -> struct(score double), 0 to 1; a null text counts as empty."""
    return texts.per_text(model.scorer, "score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learnt from the labels of two thirds of them; toxic from 0.7."""
    documents = texts.documents(spark, folder)
    marks = texts.labels(spark, folder).filter(texts.fold("doc_id", 3) != 1).select("doc_id", "toxic")
    model = train(marks, documents)
    return (documents.select("doc_id", (texts.fold("doc_id", 3) == 1).alias("held_out"),
                             score(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted")))

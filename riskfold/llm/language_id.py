"""Language identification: known words first, shorter and shorter character n-grams for the rest.

A word that some language's texts use often is scored by its logarithmic
frequency in each language.  An unseen word is scored by the longest of its
character n-grams that are known, down to single characters.  A text gets the
language with the highest sum over all of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskfold.llm import texts

UNDETERMINED = "und"
#: A run of letters; digits and underscores end it.
WORD = r"[^\W\d_]+"
LONGEST_NGRAM = 5
#: Words and n-grams kept for each language, the most frequent first.
WORDS = 50_000
NGRAMS = 20_000
#: Texts of each language that the frequencies are counted over, at most (about).
TRAINING_TEXTS = 4_000
#: Words summed at a time.
PIECE = 100_000


@dataclass(frozen=True)
class LanguageModel:
    """Numbers of the known words and n-grams, and for each a row with one logarithmic frequency per language."""

    languages: tuple[str, ...]
    words: dict[str, int]
    word_rates: np.ndarray
    ngrams: dict[str, int]
    ngram_rates: np.ndarray

    def known_ngrams(self, word: str) -> list[int]:
        """The longest n-grams of a word that are known: all known ones of one length, or none."""
        marked, ngrams = f"<{word}>", self.ngrams
        for size in range(min(LONGEST_NGRAM, len(marked)), 0, -1):
            found = [ngrams[gram] for gram in [marked[i:i + size] for i in range(len(marked) - size + 1)] if gram in ngrams]
            if found:
                return found
        return []

    def word_sum(self, words: list[str]) -> np.ndarray:
        """What some words add for each language: a known word its rates, another the mean of its n-grams' rates."""
        numbers = list(map(self.words.get, words))
        total = self.word_rates[[n for n in numbers if n is not None]].sum(axis=0, dtype=np.float64)
        grams, weights = [], []
        for word, number in zip(words, numbers):
            if number is None and (found := self.known_ngrams(word)):
                grams += found
                weights += [1 / len(found)] * len(found)
        return total + np.asarray(weights, np.float32) @ self.ngram_rates[grams] if grams else total

    def identifier(self) -> Callable[[str | None], tuple[str, float]]:
        """A function of a text: its language, and the probability the model gives it among the known ones."""
        find = re.compile(WORD).findall

        def identify(text: str | None) -> tuple[str, float]:
            words = find((text or "").lower())
            if not self.languages or not any(c.isalpha() for word in words for c in word):
                return UNDETERMINED, 0.0
            total = sum(self.word_sum(words[i:i + PIECE]) for i in range(0, len(words), PIECE))
            odds = np.exp(total - total.max())
            best = int(total.argmax())
            return self.languages[best], float(odds[best] / odds.sum())

        return identify


def _log_rates(counts: list[dict[str, int]]) -> tuple[dict[str, int], np.ndarray]:
    """Numbers for all items, and the logarithm of each one's smoothed share in each language over its mean share."""
    numbers = {item: i for i, item in enumerate(sorted(set().union(*counts)))}
    table = np.full((len(numbers), len(counts)), 0.5)
    for column, items in enumerate(counts):
        table[[numbers[item] for item in items], column] += list(items.values())
    share = table / table.sum(axis=0)
    return numbers, np.log(share / share.mean(axis=1, keepdims=True)).astype(np.float32)


def _ngram_counts(words: dict[str, int]) -> dict[str, int]:
    """The most frequent character n-grams of some counted words, whose ends are marked < and >."""
    counts: Counter[str] = Counter()
    for word, count in words.items():
        marked = f"<{word}>"
        for size in range(1, LONGEST_NGRAM + 1):
            for i in range(len(marked) - size + 1):
                counts[marked[i:i + size]] += count
    return dict(sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:NGRAMS])


def fit(counts: Iterable[tuple[str, str, int]]) -> LanguageModel:
    """A model from (language, word, count) rows; without rows it knows no language."""
    words: dict[str, dict[str, int]] = {}
    for language, word, count in counts:
        words.setdefault(language, {})[word] = count
    if not words:
        return LanguageModel((), {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    languages = tuple(sorted(words))
    by_language = [words[language] for language in languages]
    return LanguageModel(languages, *_log_rates(by_language), *_log_rates([_ngram_counts(w) for w in by_language]))


def word_counts(labelled: DataFrame, language: str, text: str) -> DataFrame:
    """How often each language uses each of its most frequent words: language, word, count."""
    words = labelled.select(
        F.col(language).alias("language"),
        F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    ranked = Window.partitionBy("language").orderBy(F.desc("count"), "word")
    return (words.groupBy("language", "word").count()
            .withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= WORDS).drop("place"))


def train(labelled: DataFrame, key: str = "doc_id", language: str = "lang", text: str = "text",
          most: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on rows with a language, on about ``most`` texts of each; null languages and texts are left out."""
    rows = labelled.select(key, language, text).filter(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = word_counts(texts.bounded_sample(rows, language, key, most), language, text)
    return fit((row["language"], row["word"], row["count"]) for row in counts.collect())


def identify(model: LanguageModel):
    """A column function: text -> struct(lang_pred string, score double).

    A null text, and one without a letter, is ``und`` with score 0.
    """
    return texts.per_text(model.identifier, "lang_pred string, score double")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the documents that name theirs.

    Documents whose id falls in fold 2 of 4 are ``held_out``: their language is never learnt from.
    """
    documents = texts.documents(spark, folder)
    held_out = texts.fold("doc_id", 4) == 2
    model = train(documents.filter(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), identify(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))

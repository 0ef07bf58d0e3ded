"""Phrase mining against counting every phrase plainly."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from riskfold.llm import phrases, texts


@pytest.fixture(autouse=True)
def shared_folder(spark):
    texts.checkpoints(spark)


def plain_phrases(rows, most, least, reported):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, most + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if a < least or len(words) < 2:
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        found[lang, *words] = a, *min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
    inside = Counter()
    for (lang, *words), (a, *_) in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inside[lang, *words[i:i + size]] = max(inside[lang, *words[i:i + size]], a)
    result = []
    for lang in sizes:
        kept = [(-score, -a, " ".join(key[1:]).encode(), l, r) for key, (a, score, _, l, r) in found.items()
                if key[0] == lang and not (inside[key] and 100 * inside[key] >= 50 * a)]
        result += [(lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score)
                   for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:reported], 1)]
    return sorted(result)


@pytest.mark.parametrize(("most", "block"), [(3, 1 << 21), (3, 50), (4, 3), (2, 1 << 21), (4, 300)])
def test_counts_scores_and_ranks(spark, most, block):
    choose = random.Random(7)
    rows = [(choose.choice(["en", "en", "de", None, ""]),
             "".join(choose.choice(["new york", "New York city", "the", "a", "É", "ß", "of", "x"]) + choose.choice([" ", " ", " ", "\t ", ", ", "\n", "\x1c"])
                     for _ in range(choose.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), (None, None), ("en", ""), ("en", "...\n"), ("fr", "one word"), ("long", "ab " * 30_000), rows[0], rows[0]]
    documents = spark.createDataFrame([(*row, "f", 3) for row in rows], "lang string, text string, phrase string, f int")
    found = phrases.collocations(documents, most=most, least=5, reported=40, block=block)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, most, 5, 40)


def test_products_beyond_64_bits_stay_exact(spark):
    a, l, r = 3_000_000_000, 4_000_000_000, 5_000_000_001
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases.score("a", "l", "r")).first()
    assert row[0] == 10**6 * a * a // (l * r)


def test_an_empty_table_has_no_phrases(make_documents):
    assert phrases.collocations(make_documents([])).count() == 0

"""Operators that judge or encode one text at a time."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from riskfold.llm import byte_bpe, language_id, pii, quality, toxicity

ODD = [None, "", " ", "1 2 3", "é", "x" * 50_000, "\n\n", "a b"]


def collect(documents, column, name):
    return [row[0] for row in documents.orderBy("doc_id").select(column[name]).collect()]


# Byte-level BPE

@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.default_ranks()


def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_tree_encoding_equals_the_library(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LEAF", 8)
    monkeypatch.setattr(byte_bpe, "MATCH_LEAF", 3)
    codec, library, choose = byte_bpe.Codec(ranks), reference(ranks), random.Random(7)
    parts = ["a", " the", "  ", "\n", "'re", "'", "é", "12", "ing", "tion", "!", "漢", "😀", "\t", "aaaa", " <|endoftext|>"]
    for _ in range(1500):
        text = "".join(choose.choices(parts, k=choose.randint(0, 40)))
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert codec.decode(ids) == text.encode()


def test_long_texts_and_runs_at_the_real_leaf_size(ranks):
    codec, library, choose = byte_bpe.Codec(ranks), reference(ranks), random.Random(11)
    made = ["x" * 5_000, " " * 3_000 + "a", "=" * 2_999, "-=" * 2_000, "é" * 3_001, "ab" * 1_500 + "ba" * 900, "0" * 4_097, "\n" * 2_050]
    made += ["".join(choose.choices("aehx", [1, 1, 1, 20], k=3_000)), "".join(choose.choices("=-*#", k=4_000))]
    made += ["".join(choose.choices([" the", "ing", "\n\n", "!?", " 42", "漢", "  "], k=3_000)) for _ in range(3)]
    for text in made:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:20]
        assert codec.decode(ids) == text.encode()


def test_a_million_equal_characters_take_seconds(ranks):
    codec, start = byte_bpe.Codec(ranks), time.monotonic()
    for character in "x= ":
        ids = np.frombuffer(codec.encode(character * 1_000_000), "<u4")
        assert len(set(ids[:-30].tolist())) == 1 and codec.decode(ids.tobytes()) == character.encode() * 1_000_000
    assert time.monotonic() - start < 60


def test_encoding_column_handles_odd_texts(make_documents, ranks):
    documents, library = make_documents(ODD), reference(ranks)
    ids = collect(documents, byte_bpe.encode(ranks)("text"), "ids")
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode_ordinary(t or "") for t in ODD]


# Personal data; all values are made up for the test

def spans(text):
    return pii.written(pii.in_order(pii.base_spans(text) + pii.context_spans(text)))


@pytest.mark.parametrize("text, found", [
    ("write to a.b@mail.example.com!", "email:9:29"),
    ("é 10.0.0.255 but not 10.0.0.256", "ip:2:12"),
    ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", "card:5:24"),
    ("+1 (202) 555-0143 and +1 202", "phone:0:17"),
    ("IBAN GB82 WEST 1234 5698 7654 32 ok", "iban:5:32"),
    ("GB82 WEST 1234 5698 7654 33", ""),
    ("IBAN DE89370400440532013000 BIC COBADEFFXXX", "iban:5:27"),
    ("DE89 3704 0044 0532 0130 00 EUR 50", "iban:0:27"),
    ("DE89370400440532013000 2024", "iban:0:22"),
    ("DE89370400440532013000 GB82WEST12345698765432", "iban:0:22,iban:23:45"),
    ("REF AB12 3456 DE89370400440532013000 EUR", "iban:14:36"),
    ("ZZ22370400440532013000 EUR 50", "iban:0:22"),
    ("ssn 078-05-1120", "ssn:4:15"),
    ("part 078-05-1120", ""),
    ("call 202 555 0143", "local_phone:5:17"),
    ("1@2", ""),
])
def test_personal_data(text, found):
    assert spans(text) == found


def test_personal_data_column_handles_odd_texts(make_documents):
    rows = make_documents(ODD).select(pii.find_personal_data().alias("p")).select("p.*").collect()
    assert all(row["spans"] == "" and row["n_email"] == 0 for row in rows)


def test_long_runs_take_linear_time():
    assert pii.base_spans("1" * 300_000) == [] and pii.base_spans("a" * 300_000 + "@") == []


# Language; the sentences are made up for the test

LANGUAGES = {"en": "the cat and the dog went home with a friend", "fr": "le chat et le chien sont avec une amie",
             "de": "der hund und die katze gehen nach hause"}


def test_language_by_words_then_ngrams(spark):
    rows = [(i, language, sentence) for i, (language, sentence) in enumerate(list(LANGUAGES.items()) * 5)]
    model = language_id.train(spark.createDataFrame([*rows, (99, None, "x"), (98, "en", None)], "doc_id long, lang string, text string"))
    identify = model.identifier()
    for language, sentence in LANGUAGES.items():
        assert identify(sentence.upper())[0] == language
    assert identify("chats")[0] == "fr"  # unseen word, known beginning
    assert [identify(text)[0] for text in (None, "", "12 _ !", "²")] == ["und"] * 4
    assert all(0 <= identify(text)[1] <= 1 for text in ODD)


def test_language_without_training_rows(spark, make_documents):
    model = language_id.train(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert collect(make_documents(["word"]), language_id.identify(model)("text"), "lang_pred") == ["und"]


# Classifiers; the texts are made up for the test

def labelled(spark, name, ones, zeros):
    rows = [(i, text, mark) for i, (text, mark) in enumerate([(t, 1) for t in ones] + [(t, 0) for t in zeros])]
    return spark.createDataFrame([*rows, (-1, None, None)], f"doc_id long, text string, {name} int")


def sentences(vocabulary, count, seed, length=40):
    choose = random.Random(seed)
    return [" ".join(choose.choices(vocabulary, k=length)) for _ in range(count)]


PLAIN = "river stone window green paper morning table garden letter bridge silver summer".split()


def test_quality_on_unseen_texts(spark):
    noisy = [word.upper() + "!!" for word in PLAIN]
    model = quality.train(labelled(spark, "quality", sentences(PLAIN, 120, 1), sentences(noisy, 120, 2)))
    score = model.scorer()
    assert all(score(t.encode())[0] >= 0.5 for t in sentences(PLAIN, 30, 3))
    assert all(score(t.encode())[0] < 0.5 for t in sentences(noisy, 30, 4))
    assert all(0 <= score(t and t.encode())[0] <= 1 for t in ODD)


def test_toxicity_on_unseen_texts(spark):
    rude = [*PLAIN, "blockhead", "numbskull"]
    model = toxicity.train(labelled(spark, "toxic", sentences(rude, 120, 1), sentences(PLAIN, 120, 2)))
    score = model.scorer()
    assert all(score(t)[0] >= 0.7 for t in sentences(rude, 30, 3, 60) if "blockhead" in t)
    assert all(score(t)[0] < 0.7 for t in sentences(PLAIN, 30, 4))
    assert all(0 <= score(t)[0] <= 1 for t in ODD)


@pytest.mark.parametrize("module, name", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_with_one_label_or_none(spark, make_documents, module, name):
    for rows in (labelled(spark, name, ["a b c"] * 5, []), labelled(spark, name, [], [])):
        scores = collect(make_documents(ODD), module.score(module.train(rows))("text"), "score")
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)

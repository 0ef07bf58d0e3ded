"""Operators that compare texts with one another, against brute force on small rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from riskfold.llm import decontamination, exact_dedup, sharding, simhash, substring_dedup, texts
from riskfold.llm.components import connected_components


@pytest.fixture(autouse=True)
def shared_folder(spark):
    texts.checkpoints(spark)


def prose(seed, count, length):
    """Texts of random short words; later ones copy passages of earlier ones."""
    choose, made = random.Random(seed), []
    for _ in range(count):
        words = ["".join(choose.choices("abcde", k=choose.randint(1, 4))) for _ in range(choose.randint(0, length))]
        if made and choose.random() < 0.5:
            source = choose.choice(made).split()
            start = choose.randint(0, len(source))
            words[choose.randint(0, len(words)):0] = source[start:start + choose.randint(1, length)]
        made.append(" ".join(words))
    return made


ODD = [None, "", "", " ", "word", "word", "w " * 300, None]


def test_exact_groups(make_documents):
    made = ODD + ["A", "a", "a ", "copy"] + ["copy"] * 40
    rows = {row["doc_id"]: row for row in exact_dedup.duplicate_groups(make_documents(made)).collect()}
    same = {}
    for i, text in enumerate(made, 1):
        same.setdefault(text or "", []).append(i)
    assert len(rows) == len(made)
    for ids in same.values():
        assert {(rows[i]["keep_id"], rows[i]["group_size"]) for i in ids} == {(max(ids), len(ids))}
        assert [i for i in ids if rows[i]["kept"]] == [max(ids)]


def test_dropping_exact_copies_keeps_columns_and_one_of_repeated_rows(make_documents):
    documents = make_documents(ODD)
    kept = exact_dedup.drop_duplicates(documents.unionByName(documents))
    assert kept.columns == documents.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [4, 6, 7, 8]


def test_near_duplicates_reach_all_within_two_bits(spark):
    choose = random.Random(3)
    prints = {0}
    for _ in range(150):
        start = choose.choice(sorted(prints)) if choose.random() < 0.8 else choose.getrandbits(64)
        for bit in choose.sample(range(64), choose.randint(1, 3)):
            start ^= 1 << bit
        prints.add(start)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = connected_components(simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long")))
    groups = {row["node"]: row["component"] for row in found.collect()}
    expected = {p: p for p in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                    expected[a] = min(expected[a], expected[b])
        if all(expected[a] == expected[b] for a in signed for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 2):
            break
    assert {p: groups.get(p, p) for p in signed} == expected


def test_near_duplicates_of_odd_texts(make_documents):
    rows = simhash.near_duplicates(make_documents(ODD)).orderBy("doc_id").collect()
    assert [row["component_id"] for row in rows] == [1, 1, 1, 1, 5, 5, 7, 1]
    assert rows[0]["fingerprint"] == "0" * 16


def test_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (201, 200)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 200: 200, 201: 200}


def test_repeated_passages(make_documents):
    width, made = 8, prose(5, 60, 60) + ODD + ["same " * 30, "x y " * 20]
    words = [(text or "").split() for text in made]
    times = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    rows = substring_dedup.remove_repeats(make_documents(made), width=width).orderBy("doc_id").collect()
    assert sum(row["n_removed"] for row in rows) > 100
    for w, row in zip(words, rows, strict=True):
        gone = {j for i in range(len(w) - width + 1) if times[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        assert (row["n_words"], row["n_removed"]) == (len(w), len(gone))
        assert bytes(row["kept"]).decode() == " ".join(v for i, v in enumerate(w) if i not in gone)


def test_benchmark_passages(spark, make_documents):
    made = prose(9, 50, 60) + ODD
    items = [(1, "Word"), (2, None), (3, "!!"), (4, "w W"), (10, made[3]), (11, made[7][:60]), (12, made[7][:60]), (13, "not there")]
    rows = decontamination.contamination(make_documents(made), spark.createDataFrame(items, "item_id long, text string"))
    windows = {}
    for item, text in items:
        found = decontamination.words(text and text.encode())
        for i in range(max(0, len(found) - min(10, len(found)) + 1) if found else 0):
            windows.setdefault(tuple(found[i:i + 10]), set()).add(str(item))
    hits = 0
    for row in rows.collect():
        text = made[row["doc_id"] - 1]
        w, hit, names = decontamination.words(text and text.encode()), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), len(hit), sorted(names))
        hits += bool(hit)
    assert hits > 3


def with_ids(documents, ids):
    """The documents with other ids, in their order."""
    named = documents.sparkSession.createDataFrame(list(enumerate(ids, 1)), "place long, id long")
    return (documents.join(named, documents["doc_id"] == named["place"])
            .withColumn("doc_id", named["id"]).select(documents.columns))


def test_passages_in_rows_with_null_or_shared_ids(spark, make_documents):
    passage = " ".join(f"p{i}" for i in range(12))
    made, ids = [passage + " end", "clean one", passage, "clean", "a b c", passage + " x y"], [None, None, 7, 7, None, 8]
    documents, item = with_ids(make_documents(made), ids), spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = decontamination.contamination(documents, item).select("doc_id", "n_words", "n_hit").collect()
    assert Counter(map(tuple, found)) == Counter([(None, 13, 12), (None, 2, 0), (7, 12, 12), (7, 1, 0), (None, 3, 0), (8, 14, 12)])
    cut = substring_dedup.remove_repeats(documents, width=8).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert Counter((*row[:3], bytes(row["kept"])) for row in cut) == Counter([
        (None, 13, 12, b"end"), (None, 2, 0, b"clean one"), (7, 12, 12, b""), (7, 1, 0, b"clean"), (None, 3, 0, b"a b c"),
        (8, 14, 12, b"x y")])


def test_stages_judge_rows_with_null_or_shared_ids(spark, make_documents, tmp_path):
    passage, near = " ".join(f"p{i}" for i in range(12)), "one two three four"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents = with_ids(make_documents([passage, "clean", passage + " x", "clean too", None]), [None, None, 7, 7, None])
    kept = corpus_pipeline.drop_contaminated(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns
    assert Counter((row["doc_id"], row["text"]) for row in kept.collect()) == Counter([(None, "clean"), (7, "clean too"), (None, None)])
    made = [near, near.upper(), near + " ", "other words stand here", near, "lone text of null", "lone  text of null"]
    documents = with_ids(make_documents(made), [None, 7, 7, 7, 7, None, None])  # equal but for case and spaces
    kept = corpus_pipeline.drop_near_copies(spark, documents.unionByName(documents), str(tmp_path))
    assert kept.columns == documents.columns
    assert Counter((row["doc_id"], " ".join(row["text"].lower().split())) for row in kept.collect()) == Counter(
        [(7, near), (7, "other words stand here"), (None, "lone text of null")])


def test_shards_split_only_where_they_are_too_large(make_documents):
    made, limit = prose(4, 300, 80) + ODD + ["z" * 5000], 2000
    rows = sharding.assign_shards(make_documents(made), limit).select("row.*", "shard", "shard_rows", "shard_bytes").collect()
    assert sorted(row["doc_id"] for row in rows) == list(range(1, len(made) + 1))
    size = Counter()
    for row in rows:
        size[row["shard"]] += len((row["text"] or "").encode())
    assert all(row["shard_bytes"] == size[row["shard"]] for row in rows)
    assert [s for s in size if size[s] > limit] == [row["shard"] for row in rows if row["text"] == "z" * 5000]
    prefixes = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(prefixes, prefixes[1:]))
    parents = Counter()
    for shard, n in size.items():
        for end in range(len(shard)):
            parents[shard[:end]] += n
    assert all(n > limit for n in parents.values())


def test_empty_tables(make_documents):
    empty = make_documents([])
    for result in (exact_dedup.duplicate_groups(empty), exact_dedup.drop_duplicates(empty), simhash.near_duplicates(empty),
                   substring_dedup.remove_repeats(empty), sharding.assign_shards(empty),
                   decontamination.contamination(empty, make_documents(["a b c"]), item="doc_id")):
        assert result.count() == 0
    kept = decontamination.contamination(make_documents(["a b"]), empty, item="doc_id").first()
    assert (kept["n_words"], kept["n_hit"], kept["items"]) == (2, 0, [])

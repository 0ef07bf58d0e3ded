"""The filter audit against applying every order of the filters one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from riskfold.llm import filter_audit, texts


@pytest.fixture(autouse=True)
def shared_folder(spark):
    texts.checkpoints(spark)


def failures(rows):
    """The filters that each text fails, found plainly."""
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {name for name, fails in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), doc_id is not None and doc_id > first[text])) if fails}


def plain_audit(rows, marks):
    failed, sources = list(failures(rows)), defaultdict(list)
    for (doc_id, _, source), bad in zip(rows, failed):
        sources[source or ""].append((bad, *marks.get(doc_id, (0, 0))))
    found = {}
    for part, members in sources.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                shapley[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in m[0] for m in members) - len(gone), sum(m[0] == {name} for m in members),
                    sum(m[1] == 1 for m in gone), sum(m[2] == 1 for m in gone)]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return found


def test_every_order_step_and_part(spark):
    choose = random.Random(2)
    made = []
    for i in range(160):
        words = [choose.choice(["a", "b", "Cd", "eé"]) + str(choose.randint(0, choose.choice([5, 500]))) for _ in range(choose.choice([3, 49, 50, 80]))]
        made.append(choose.choice([" ", "\n", "\t ", " "]).join(words) + choose.choice(["", "", "", "#", " |"]))
    made += [None, "", "", "\x0b", "WORD " * 60, "x" * 40_000, made[3], made[3], made[70]]
    rows = [(i, text, choose.choice(["s1", "s2", "", None])) for i, text in enumerate(made)]
    rows += [(None, made[3], "s1"), (None, None, "s1"), rows[5], rows[5]]
    marks = {i: (choose.choice([0, 1, None]), choose.choice([0, 1, None])) for i in range(0, len(made), 2)}
    documents = spark.createDataFrame([(*row, 1, "x", 2) for row in rows],
                                      "doc_id long, text string, source string, mask int, part string, place int")
    labels = spark.createDataFrame([(i, *mark) for i, mark in marks.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_texts(documents, labels).collect()
    expected = plain_audit(rows, marks)
    assert len(found) == len(expected) == 3 * 600
    for row in found:
        assert list(row[3:10]) == expected[row["part"], row["filter_order"], row["step"]], row
        assert row["filter"] == row["filter_order"][row["step"] - 1]


def test_an_empty_table_has_no_parts(spark, make_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_texts(make_documents([]), labels).count() == 0


def test_intervals_cover_every_order_once():
    for mask in range(1, 16):
        places = [place for m, _, start, stop in filter_audit.removal_intervals(4) if m == mask for place in range(start, stop)]
        assert sorted(places) == list(range(24))

"""The audit of filters against a plain one that runs every order over every document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from historize.llm import filter_audit
from texts import made_up, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(text, copied):
    words = WORD.findall(text)
    found = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": copied,
    }
    return {f for f, failed in found.items() if failed}


def _plain(rows, good, toxic):
    firsts = {}
    for doc_id, text, _ in sorted(rows):
        firsts.setdefault(text, doc_id)
    parts = {}
    for doc_id, text, part in rows:
        parts.setdefault(part, []).append((doc_id, _fails(text, firsts[text] < doc_id)))
    out = {}
    for part, docs in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d, fails in left if name in fails]
                left = [d for d in left if name not in d[1]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in docs) - len(gone),
                    sum(f == {name} for _, f in docs), len(good.intersection(gone)), len(toxic.intersection(gone)),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("range_rows", [7, filter_audit.RANGE_ROWS])
def test_every_order_equals_a_plain_run(spark, monkeypatch, range_rows):
    monkeypatch.setattr(filter_audit, "RANGE_ROWS", range_rows)
    texts = [*made_up(8, count=120), "SHOUTED WORDS", "50% off", "a | b " * 40, *["many copies"] * 60]
    parts = [None, "x", "y", "", "x"]
    sources = F.array(*[F.lit(p) for p in parts])
    docs = table(spark, texts).withColumn("source", F.get(sources, F.pmod("doc_id", F.lit(5)).cast("int")))
    ids = range(-3, len(texts) - 3)
    good, toxic = {i for i in ids if i % 3 == 0}, {i for i in ids if i % 4 == 0}
    marks = [(i, int(i in good) if i % 7 else None, int(i in toxic)) for i in ids if i % 11]
    good = {i for i, g, _ in marks if g}
    toxic = {i for i, _, t in marks if t}
    labels = spark.createDataFrame([*marks, marks[0], (10**9, 1, 1)], "doc_id long, quality int, toxic int")
    rows = [(i, t or "", parts[i % 5] or "") for i, t in zip(ids, texts, strict=True)]
    found = filter_audit.audit(docs, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == _plain(rows, good, toxic)
    assert len(found) == 3 * 600


def test_rows_that_share_an_id_are_one_document(spark):
    rows = [(1, "a #", "x"), (1, "a", "x"), (None, "b", "x"), (None, "b", "x"), (5, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {(r.filter_order, r.step): r for r in filter_audit.audit(docs, labels).collect()}
    assert (found["DEABC", 1].kept, found["DEABC", 1].removed) == (2, 1)
    assert (found["DEABC", 2].kept, found["DEABC", 2].removed) == (1, 1)
    assert filter_audit.audit(docs.limit(0), labels).collect() == []

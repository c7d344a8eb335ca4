"""Near-duplicate groups and repeated passages against plain-Python versions."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from historize.llm import near_duplicates as near_duplicates_module
from historize.llm.components import components
from historize.llm.near_duplicates import near_duplicates
from historize.llm.repeated_passages import cleaned, remove_repeats
from historize.llm.stages import one_of_each_group
from historize.llm.tables import stored
from texts import made_up, table

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts, first_id):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {(first_id + i, len(s), first_id + find(i), find(i) == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_are_those_of_all_pairs(spark, seed):
    texts = made_up(seed)
    found = near_duplicates(table(spark, texts)).collect()
    assert len(found) == len(texts)
    assert {tuple(r) for r in found} == groups(texts, -3)


def test_large_group_of_copies_and_chains(spark):
    """Each text of a chain is close to the next only, yet all are one group."""
    words = [f"c{i}" for i in range(400)]
    chain = [" ".join(words[i : i + 100]) for i in range(0, 200, 5)]
    texts = ["x y z one two three"] * 300 + chain + [None]
    found = near_duplicates(table(spark, texts, 0)).where("kept").select("doc_id").collect()
    assert {r.doc_id for r in found} == {0, 300, 340}


def test_one_document_of_each_group_stays_whole(spark):
    texts = made_up(3)
    docs = table(spark, texts)
    left = one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _, _, kept in groups(texts, -3) if kept}


def test_nothing_comes_of_no_documents(spark):
    empty = table(spark, ["x"]).limit(0)
    assert near_duplicates(empty).count() == 0
    assert remove_repeats(empty).count() == 0
    assert cleaned(empty).count() == 0


def test_components_take_the_least_node(spark):
    edges = [(i, i + 1) for i in range(50, 90)] + [(7, 90), (1, 2), (2, 1), (3, 3), (-5, 2)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(found) == {i: 7 for i in [7, *range(50, 91)]} | {-5: -5, 1: -5, 2: -5}
    assert len(found) == 45


def without_repeats(texts, length):
    documents = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, words in enumerate(documents):
        for at in range(len(words) - length + 1):
            first.setdefault(tuple(words[at : at + length]), i)
    for i, words in enumerate(documents):
        gone = set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] < i:
                gone.update(range(at, at + length))
        yield " ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone)


@pytest.mark.parametrize(("seed", "length"), [(4, 50), (5, 50), (6, 7), (7, 1)])
def test_passages_of_earlier_documents_go(spark, seed, length):
    texts = made_up(seed)
    found = remove_repeats(table(spark, texts), length).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == list(without_repeats(texts, length))


def test_cleaned_documents_keep_columns_and_untouched_texts(spark):
    texts = made_up(8)
    docs = table(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    found = cleaned(docs).orderBy("doc_id")
    assert found.columns == docs.columns
    for row, text, (left, _, gone) in zip(found.collect(), texts, without_repeats(texts, 50), strict=True):
        assert row.text == (left if gone else text)
        assert row.n_chars == (None if text is None else len(row.text))
        assert row._repeated == "x"


def test_edited_copies_and_texts_with_a_common_passage_are_not_all_paired(spark, monkeypatch):
    """Copies of one text that are often unlike one another, beside texts that share a passage only."""
    rnd = random.Random(5)

    def fresh(count):
        return [f"v{rnd.randrange(10**6)}" for _ in range(count)]

    base, passage = fresh(150), fresh(60)
    copies = []
    for _ in range(300):
        copy = list(base)
        for _ in range(rnd.randrange(5)):
            copy[rnd.randrange(len(copy))] = fresh(1)[0]
        copies.append(" ".join(copy))
    texts = copies + [" ".join(passage + fresh(rnd.randrange(12, 60))) for _ in range(300)]
    linked = []

    def counted(df, purpose):
        out = stored(df, purpose)
        if purpose == "candidates":
            linked.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates_module, "stored", counted)
    found = near_duplicates(table(spark, texts)).collect()
    assert {tuple(r) for r in found} == groups(texts, -3)
    assert sum(linked) < 20 * len(texts)  # all pairs of either kind would be 45,000

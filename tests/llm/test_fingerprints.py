"""Winnowed fingerprints: guaranteed matches, chosen positions and edited copies."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from historize.llm.fingerprints import edited_likeness, hashes, likeness, positions, with_fingerprint
from texts import made_up, table

TEXTS = [t for t in made_up(11) if t is None or "\x1c" not in t]


def test_edited_texts_and_likeness(spark):
    found = edited_likeness(table(spark, TEXTS)).orderBy("doc_id").collect()
    texts = [t or "" for t in TEXTS]
    assert [r.n_chars for r in found] == [len(t) for t in texts]
    for i, row in enumerate(found):
        text, after = texts[i], texts[(i + 1) % len(texts)]
        half = len(text) // 2
        assert row.edited == text[: len(text) - half] + after[:half]
        for near, other in ((row.near_edited, row.edited_hashes), (row.near_next, found[(i + 1) % len(texts)].hashes)):
            a, b = set(row.hashes), set(other)
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_equal_texts_are_alike_and_a_lone_document_follows_itself(spark):
    row = edited_likeness(table(spark, ["one two three four five six seven"])).first()
    assert row.near_next == 1.0
    assert edited_likeness(table(spark, ["x"]).limit(0)).count() == 0


def test_least_hash_of_every_window_is_kept_rightmost_if_tied(spark):
    runs = table(spark, TEXTS)
    every = with_fingerprint(runs, "text", "found", window=1)
    both = with_fingerprint(every, "text", "chosen")
    columns = [f(c) for c in ("found", "chosen") for f in (hashes, positions)]
    for text, all_hashes, all_places, chosen, places in both.select("text", *columns).collect():
        spaced = " ".join(re.findall(r"[^ \t-\r]+", text or ""))
        assert all_places == list(range(max(1, len(spaced) - 9) if spaced else 0))
        want = set()
        for at in range(max(1, len(all_hashes) - 15) if all_hashes else 0):
            window = range(at, min(at + 16, len(all_hashes)))
            want.add(min(window, key=lambda i: (all_hashes[i], -i)))
        assert places == sorted(want)
        assert chosen == [all_hashes[i] for i in places]


def test_shared_stretches_leave_a_common_hash(spark):
    shared = " ".join(f"s{i}" for i in range(12))
    texts = [f"{'a ' * i}{shared} {'b ' * (9 - i)}" for i in range(10)]
    found = with_fingerprint(table(spark, texts), "text", "found").select(hashes("found")).collect()
    first = set(found[0][0])
    assert all(first & set(row[0]) for row in found)


def test_copies_without_spaces_and_short_copies_are_alike(spark):
    rnd = random.Random(3)
    signs = "".join(chr(rnd.randrange(0x4E00, 0x9FA5)) for _ in range(300))
    data = "".join(rnd.choice("ABCDEFGHabcdefgh01234567+/") for _ in range(300))
    short = "a brief note about the harbour"
    pairs = [(t, t[:100] + "#" + t[101:]) for t in (signs, data)] + [(short, short + " at night")]
    df = spark.createDataFrame(pairs, "text string, copy string")
    df = with_fingerprint(with_fingerprint(df, "text", "a"), "copy", "b")
    near = df.withColumns({"a": hashes("a"), "b": hashes("b")}).select(likeness("a", "b")).collect()
    assert near[0][0] > 0.7 and near[1][0] > 0.7 and near[2][0] > 0.3


def test_any_shared_stretch_of_25_characters_leaves_a_common_hash(spark):
    shared = "qzjxkvwypfmbghdlcuonrtsia"
    texts = [f"{'0123456789' * i}{shared}{'9876543210' * (9 - i)}" for i in range(10)]
    found = with_fingerprint(table(spark, texts), "text", "found").select("text", "found").collect()
    inside = []
    for text, numbers in found:
        at = text.index(shared)
        places = {2**31 - 1 - (x & (2**31 - 1)): x >> 32 for x in numbers}
        inside.append({h for i, h in places.items() if at <= i <= at + 15})
    assert set.intersection(*inside)

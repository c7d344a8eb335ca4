"""Language, quality and toxicity on documents that took no part in training."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from historize.llm import language, quality, toxicity
from historize.llm.tables import documents
from historize.llm.training import held_out
from texts import ODD


def odd_table(spark, n_chars=5):
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "s", n_chars) for i, t in enumerate([*ODD, "word " * 100_000])]
    rows += [(None, "no id", None, None, None), rows[3], rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def labels_of(spark, folder):
    return spark.read.parquet(f"{folder}/labels.parquet")


def area(scores, truth):
    """The chance that a positive case scores higher than a negative one."""
    scores, truth = np.array(scores), np.array(truth, bool)
    better = scores[truth][:, None] - scores[~truth][None, :]
    return ((better > 0) + 0.5 * (better == 0)).mean()


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = documents(spark, mid_dir)
    model = language.learn(docs)
    known = docs.where(held_out()).where("lang is not null and text is not null").select("doc_id", "lang")
    found = language.identify(docs, model).join(known, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found if r.lang_pred != "und"]) > 0.97
    odd = odd_table(spark)
    told = language.identify(odd, model).collect()
    assert len(told) == odd.count()
    assert {r.lang_pred for r in told if r.doc_id in (0, 1, 2)} == {"und"}
    assert all(0 <= r.score <= 1 for r in told)
    unlike = spark.createDataFrame([(1, "中文字 " * 50), (2, "xqzj vvkq " * 50)], "doc_id long, text string")
    assert language.accepted(unlike, model).count() == 0


def test_nothing_is_learned_from_no_labels(spark, small_dir):
    docs, odd = documents(spark, small_dir), odd_table(spark)
    none = labels_of(spark, small_dir).limit(0)
    assert language.learn(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {"und"}
    assert quality.learn(docs, none) is None and toxicity.learn(docs, none) is None
    assert {r.score for r in quality.grade(odd, None).collect()} == {1.0}
    assert {r.score for r in toxicity.tag(odd, None).collect()} == {0.0}


def test_quality_of_held_out_documents(spark, mid_dir):
    docs, labels = documents(spark, mid_dir), labels_of(spark, mid_dir)
    model = quality.learn(docs, labels)
    rows = quality.grade(docs, model).join(labels.where(held_out()), "doc_id").collect()
    assert area([r.score for r in rows], [r.quality for r in rows]) > 0.85
    odd = odd_table(spark)
    told = quality.grade(odd, model).collect()
    assert len(told) == odd.count() and all(0 <= r.score <= 1 for r in told)


def test_toxic_documents_are_told_from_clean_ones(spark):
    """On made-up texts of random words; insults stand in every third one."""
    rnd = random.Random(4)
    rows = []
    for i in range(1500):
        words = [f"{rnd.choice('bdgklm')}{rnd.choice('aeiou')}{rnd.randrange(400)}" for _ in range(rnd.randrange(20, 90))]
        for _ in range(rnd.randrange(1, 5) if i % 3 == 0 else 0):
            words.insert(rnd.randrange(len(words)), rnd.choice(["idiot", "Moron!", "idiots", "scum", "loser,"]))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    found = toxicity.tag(docs, model).join(docs.where(held_out()), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in found]) > 0.98
    odd = odd_table(spark)
    told = toxicity.tag(odd, model).collect()
    assert len(told) == odd.count() and all(0 <= r.score <= 1 for r in told)


def test_rare_insults_are_learned_from_all_labelled_documents(spark):
    """On made-up texts; one toxic text in 25 has an insult that no other has."""
    rnd = random.Random(5)
    rows = []
    for i in range(1500):
        words = [f"{rnd.choice('bdgklm')}{rnd.choice('aeiou')}{rnd.choice('nrst')}" for _ in range(rnd.randrange(20, 90))]
        if i % 3 == 0:
            words.insert(rnd.randrange(len(words)), "zoquete" if i % 75 == 0 else "idiot")
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), rows=200)
    unseen = spark.createDataFrame([(1, "ban zoquete dit"), (2, "ban kor dit")], "doc_id long, text string")
    rare, clean = toxicity.tag(unseen, model).orderBy("doc_id").collect()
    assert rare.score > 0.5 > clean.score
    assert [(span.first, span.last) for span in rare.spans] == [(1, 1)]


def test_toxic_spans_lie_within_the_text(spark, mid_dir):
    docs, labels = documents(spark, mid_dir), labels_of(spark, mid_dir)
    found = toxicity.tag(docs, toxicity.learn(docs, labels)).where("size(spans) > 0").join(docs, "doc_id")
    rows = found.select("text", "spans").collect()
    assert rows
    for text, spans in rows:
        ends = [-2]
        for span in spans:
            assert ends[-1] + 1 < span.first <= span.last < len(text.split())
            ends.append(span.last)


def marginals_by_trying_all(odds, moves):
    n, total = len(odds), 0.0
    toxic = np.zeros(n)
    steps = {(0, 0): 1.0, (0, 1): moves[0], (1, 0): moves[1], (1, 1): moves[2]}
    for case in range(2**n):
        tags = [case >> i & 1 for i in range(n)]
        weight = np.prod([odds[i] if t else 1.0 for i, t in enumerate(tags)])
        weight *= np.prod([steps[a, b] for a, b in zip([0, *tags], tags)])
        total += weight
        toxic += weight * np.array(tags)
    return toxic / total


def test_forward_and_backward_passes_sum_over_all_taggings():
    rng = np.random.default_rng(1)
    odds, moves = rng.gamma(1, 1, (1, 8)), np.array([0.3, 0.7, 2.0])
    parts = toxicity.Stretches(np.array([8]))
    forward, backward = toxicity._passes(parts.spread(odds[0]), parts, moves)
    both = (forward * backward)[0, :8]
    assert both / (1 + both) == pytest.approx(marginals_by_trying_all(odds[0], moves))


@pytest.mark.parametrize("stay", [2.0, 1e4])
def test_words_are_tagged_alike_wherever_a_stretch_ends(monkeypatch, stay):
    rng = np.random.default_rng(2)
    counts, moves = np.array([0, 300, 64, 1, 130, 0]), np.array([0.01, 0.5, stay])
    odds = rng.gamma(0.3, 1, counts.sum())
    told = []
    for length in (400, 64, 7):
        monkeypatch.setattr(toxicity, "STRETCH", length)
        parts = toxicity.Stretches(counts)
        forward, backward = toxicity._passes(parts.spread(odds), parts, moves)
        told.append((forward * backward)[parts.row, parts.column])
    assert told[1] == pytest.approx(told[0]) and told[2] == pytest.approx(told[0])


def test_probabilities_of_all_words_sum_to_one():
    seen = Counter({"abab": 3, "abba": 2, "b": 5, "cab": 1, "ac": 4})
    words = ["".join(w) for n in range(1, 9) for w in product("abc", repeat=n)]
    total = np.exp(language.LanguageModels({"x": seen}, order=3).score(words)[:, 0].astype(float)).sum()
    assert 0.85 < total < 1.0001  # longer words and other characters have the rest

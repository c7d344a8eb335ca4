"""What is held at once while texts are filtered or words are given numbers."""

from __future__ import annotations

import numpy as np

from historize.llm.tables import filter_rows
from historize.llm.words import WordValues


def test_filter_sees_few_texts_at_a_time(spark):
    docs = spark.range(0, 1000, 1, 1).selectExpr("id AS doc_id", "string(id) AS text")
    kept = filter_rows(docs, ["text"], lambda rows: [len(rows) <= 100 and int(t) % 2 == 0 for t, in rows])
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 1000, 2))


def test_words_with_many_numbers_are_remembered_up_to_a_size():
    width = 100_000
    values = WordValues(lambda words: np.repeat(np.array([[int(w) % 100] for w in words], np.int8), width, axis=1))
    for start in range(0, 1000, 20):
        words = [str(i) for i in range(start, start + 20)] + ["7"]
        assert values(words)[:, -1].tolist() == [int(w) % 100 for w in words]
    assert values._values.size < 40_000_000

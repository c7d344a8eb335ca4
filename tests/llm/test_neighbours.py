"""Vector search against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from historize.llm.neighbours import build_index, search


def exact(rows, queries, neighbours=20):
    usable = {(i, tuple(v)) for i, v in rows if i is not None and v and any(v) and all(x is not None and math.isfinite(x) for x in v)}
    ids, vectors = [i for i, _ in usable], np.array([v for _, v in usable], np.float64)
    for i, v in usable:
        if i in queries:
            scores = vectors @ np.array(v, np.float64)
            yield i, sorted((-s, j) for s, j in zip(scores, ids) if j != i)[:neighbours]


def compared(spark, rows, queries, shard_rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("shard", F.lit("x"))
    asked = table.where(F.col("vec_id").isin(list(queries)))
    found = {}
    for r in search(build_index(table, shard_rows=shard_rows), asked).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
        assert r["rank"] == len(found[r.query_id])
    hits = total = 0
    for query, want in exact(rows, queries):
        got = found.pop(query, [])
        assert len(got) == len(want)
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        hits += len({r.vec_id for r in got} & {j for _, j in want})
        total += len(want)
    assert not found
    return hits / max(total, 1)


def test_nearly_all_nearest_are_found(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    vectors = centres[rng.integers(0, 30, 3000)] + 0.5 * rng.normal(size=(3000, 24))
    vectors *= rng.uniform(0.5, 2, (3000, 1))  # the largest products are not those of the least angles
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    assert compared(spark, rows, set(range(0, 3000, 20)), 1000) > 0.95


def test_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(60, [2.0, 1.0]), (61, [-1.0, 0.0]), (61, [-1.0, 0.0])]
    rows += [(70, None), (71, [0.0, 0.0]), (72, [None, 1.0]), (73, [math.nan, 1.0]), (74, [math.inf, 1.0]), (None, [1.0, 1.0]), (75, [])]
    assert compared(spark, rows, {0, 20, 40, 60, 61, *range(70, 76)}, 1000) == 1


def test_few_or_no_vectors(spark):
    assert compared(spark, [(0, [1.0]), (20, [3.0])], {0, 20}, 1000) == 1
    assert compared(spark, [(0, [1.0])], {0}, 1000) == 0
    assert compared(spark, [(0, None)], {0}, 1000) == 0

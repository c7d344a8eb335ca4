"""Shards of near equal bytes: every row once, gapless slots, copies together, hot texts split."""

from __future__ import annotations

from collections import Counter, defaultdict

from historize.llm.sharding import read_shards, write_shards
from texts import made_up, table


def _bytes(text):
    return len((text or "").encode()) + 1


def _dealt(spark, docs, path, **options):
    write_shards(docs, str(path), **options)
    found = read_shards(spark, str(path)).collect()
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return found


def test_every_document_lies_in_one_of_equal_shards(spark, tmp_path):
    texts = made_up(4, count=400)
    found = _dealt(spark, table(spark, texts), tmp_path / "s", shards=5)
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i - 3, t) for i, t in enumerate(texts))
    held = Counter()
    for row in found:
        held[row.shard] += _bytes(row.text)
    share, longest = sum(held.values()) / 5, max(map(_bytes, texts))
    assert sorted(held) == list(range(5))
    assert all(abs(n - share) <= 0.002 * share + longest for n in held.values())


def test_copies_stay_together_unless_they_outweigh_a_shard(spark, tmp_path):
    texts = ["few copies"] * 20 + ["very many copies of this"] * 600 + [f"text number {i}" for i in range(700)]
    found = _dealt(spark, table(spark, texts), tmp_path / "s", shards=4, file_bytes=4000)
    shards = defaultdict(set)
    for row in found:
        shards[row.text].add(row.shard)
    assert len(shards["few copies"]) == 1 and len(shards["very many copies of this"]) > 1
    held = Counter()
    for row in found:
        held[row.shard] += _bytes(row.text)
    assert max(held.values()) - min(held.values()) <= 100


def test_repeated_rows_null_ids_and_empty_tables(spark, tmp_path):
    rows = [(1, "a b")] * 30 + [(None, "c"), (None, None), (2, ""), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = _dealt(spark, docs, tmp_path / "s", shards=3)
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
    assert _dealt(spark, docs.limit(0), tmp_path / "none") == []


def test_the_same_documents_are_dealt_alike_however_they_are_read(spark, tmp_path):
    texts = made_up(9)
    one = _dealt(spark, table(spark, texts).coalesce(1), tmp_path / "a")
    other = _dealt(spark, table(spark, texts).repartition(7), tmp_path / "b")
    assert sorted((r.doc_id, r.shard, r.slot) for r in one) == sorted((r.doc_id, r.shard, r.slot) for r in other)

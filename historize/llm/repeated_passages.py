"""Removal of passages that an earlier document already holds.

Whether a run of ``length`` words repeats is found in two levels, each twice as
long as the one before.  From every window the half-length run with the least
hash is taken as its anchor; equal windows have equal anchors, and neighbouring
windows mostly share one, so few rows stand for all words.  Only windows whose
anchor occurs in two documents or more are extended to the full length and
compared.  A longer repeated run is covered by its windows, so no further level
is needed.

Frequent passages are found by aggregates and joins on the hash, never by
gathering the documents that hold one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from historize.llm.shingles import run_hashes, sliding_min, word_hashes
from historize.llm.tables import map_rows, stored, text_bytes

_HASHES = "doc_id long, hashes array<long>"


def _anchors(text: bytes | None, length: int) -> np.ndarray:
    """The anchor of every window of the text."""
    words = word_hashes((text or b"").split())
    if len(words) < length:
        return np.empty(0, np.uint64)
    half = -(-length // 2)
    return sliding_min(run_hashes(words, half), length - half + 1)


def _by_document(hashes: DataFrame) -> DataFrame:
    return hashes.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def _first_holders(hashes: DataFrame) -> DataFrame:
    """Hashes that more than one document holds, with the smallest doc_id."""
    held = hashes.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return held.where("first < last").select("hash", "first")


def _repeated(docs: DataFrame, length: int) -> DataFrame:
    """Per document that repeats an earlier one, the hashes of its repeated windows."""
    texts = text_bytes(docs)

    def anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = np.unique(_anchors(text, length))
            if len(found):
                yield doc_id, found.view(np.int64)

    def windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, shared in rows:
            near = np.isin(_anchors(text, length).view(np.int64), np.array(shared, np.int64))
            if near.any():
                runs = run_hashes(word_hashes(text.split()), length)
                yield doc_id, np.unique(runs[near]).view(np.int64)

    def exploded(hashes: DataFrame) -> DataFrame:
        return hashes.where("doc_id is not null").select("doc_id", F.explode("hashes").alias("hash"))

    held = exploded(map_rows(texts, anchors, _HASHES))
    shared = _by_document(held.join(_first_holders(held), "hash").select("doc_id", "hash"))
    longer = exploded(
        stored(map_rows(texts.join(shared, "doc_id"), windows, _HASHES), "candidate-windows")
    )
    repeated = longer.join(_first_holders(longer), "hash").where("doc_id > first")
    return _by_document(repeated.select("doc_id", "hash"))


def _kept(text: bytes, repeated: list[int], length: int) -> tuple[list[bytes], int]:
    """The words that no repeated window covers, and the number of all words."""
    words = text.split()
    runs = run_hashes(word_hashes(words), length).view(np.int64)
    starts = np.flatnonzero(np.isin(runs, np.array(repeated, np.int64)))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    clear = np.cumsum(change[:-1]) == 0
    return [w for w, keep in zip(words, clear.tolist(), strict=True) if keep], len(words)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word covered by a window that starts in an earlier document too.

    A window is ``length`` consecutive words of one document; earlier means a
    smaller doc_id.  All windows are judged on the input.  Takes doc_id and text
    and returns one row per input row: doc_id, text (the words kept, joined by one
    space), n_words and n_removed.  A null text has no words.  Rows that share a
    doc_id count as one document, which does not repeat itself.  Rows without a
    doc_id keep their words.  Other columns are ignored.
    """

    def kept(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, repeated in rows:
            left, words = _kept(text or b"", repeated or [], length)
            yield doc_id, b" ".join(left).decode("utf-8", "replace"), words, words - len(left)

    return map_rows(
        text_bytes(docs).join(_repeated(docs, length), "doc_id", "left"),
        kept,
        "doc_id long, text string, n_words long, n_removed long",
    )


def cleaned(docs: DataFrame, length: int = 50) -> DataFrame:
    """All rows and columns of ``docs``, texts without the words that ``remove_repeats`` removes.

    A text that loses words has the rest joined by one space, and n_chars, if there is
    such a column, counts what is left.  Every other row is unchanged.
    """
    names = docs.columns
    mark = max(names, key=len) + "_repeated"  # no column of ``docs`` has that name

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                columns = {name: part.column(name) for name in names}
                lost = part.column(mark).to_pylist()
                if any(lost):
                    texts = part.column("text").to_pylist()
                    sizes = columns["n_chars"].to_pylist() if "n_chars" in columns else None
                    for i, repeated in enumerate(lost):
                        if repeated and texts[i]:
                            left, _ = _kept(texts[i].encode(), repeated, length)
                            texts[i] = b" ".join(left).decode("utf-8", "replace")
                            if sizes:
                                sizes[i] = len(texts[i])
                    columns["text"] = pa.array(texts, columns["text"].type)
                    if sizes:
                        columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
                yield pa.RecordBatch.from_pydict(columns)

    repeated = _repeated(docs, length).withColumnRenamed("hashes", mark)
    return docs.join(repeated, "doc_id", "left").select(*names, mark).mapInArrow(kept, docs.schema)

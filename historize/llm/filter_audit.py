"""What each filter of a corpus removes, in every order in which filters could run.

For each part of the corpus and each range of document ids, every filter keeps a
sorted list of the ids it fails.  Whatever order the filters run in, what one removes
is its list less the union of the lists before it.  Unions and differences are taken
range by range, each id of the shorter list searched in the longer one, and only
their sizes are added up.

The lists are stored, so that filters can be audited without reading a text again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby, permutations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from historize.llm.tables import map_rows, stored

#: Documents of a part in one range of ids.
RANGE_ROWS = 100_000

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_INSIDE_CHARACTERS = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but its first
_SIGNS = re.compile(rb"[#$%&*|]")


def few_words(text: bytes, words: list[bytes]) -> bool:
    """Fewer than 50 words."""
    return len(words) < 50


def repetitive(text: bytes, words: list[bytes]) -> bool:
    """Fewer than 65 distinct words in 100."""
    return 100 * len(set(words)) < 65 * len(words)


def shouting(text: bytes, words: list[bytes]) -> bool:
    """More than 5 letters A-Z in 100 characters."""
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return 100 * capitals > 5 * len(text.translate(None, _INSIDE_CHARACTERS))


def has_signs(text: bytes, words: list[bytes]) -> bool:
    """Any of the signs # $ % & * |."""
    return _SIGNS.search(text) is not None


#: Filters that judge a text by itself, by letter; the first argument is its UTF-8 bytes.
TEXT_FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "A": few_words,
    "B": repetitive,
    "C": shouting,
    "D": has_signs,
}
#: The filter that fails a text identical to that of a smaller doc_id.
COPIES = "E"
FILTERS = "".join(TEXT_FILTERS) + COPIES

LISTS = "part string, range long, ids array<long>, " + ", ".join(f"{f} array<long>" for f in [*FILTERS, "good", "toxic"])


def judged(docs: DataFrame) -> DataFrame:
    """Each row's id, part, the text filters it fails as bits, and a 128-bit hash of its text."""

    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, part, text in rows:
            text = text or b""
            words = text.split()
            fails = sum(f(text, words) << i for i, f in enumerate(TEXT_FILTERS.values()))
            yield doc_id, part, fails, xxhash.xxh3_128_digest(text)

    texts = docs.select(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.col("text").cast("binary").alias("text"),
    )
    return map_rows(texts, judge, "doc_id long, part string, fails int, digest binary")


def failing_lists(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The sorted lists of ids that each filter fails, by part and range of ids.

    Takes doc_id, text and source of ``docs``, and doc_id, quality and toxic of
    ``labels``.  A null text is empty and a null source an empty string.  Rows of a
    part that share a doc_id are one document, which fails what any of them fails; a
    null doc_id counts as one that comes before all others.  Lists of documents
    labelled good (quality 1) and toxic (toxic 1) are kept beside those of the filters.
    """
    found = stored(judged(docs), "judged")
    # Stored, so that the join below can split the rows of a text with very many copies.
    firsts = stored(
        found.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id").drop("last_id"),
        "first-copies",
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copied = F.when(F.col("doc_id") > F.col("first_id"), 1 << len(TEXT_FILTERS)).otherwise(0)
    rows = found.join(firsts, "digest", "left").withColumn("fails", F.col("fails") + copied)
    rows = rows.join(marks, "doc_id", "left").select(
        "part", "doc_id", "fails", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    )

    def lists(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, here in groupby(rows, key=lambda r: r[0]):
            of_range: list[tuple] = []

            def closed() -> tuple:
                ids, fails, good, toxic = (np.array(c, np.int64) for c in list(zip(*of_range, strict=True))[1:])
                masks = [fails >> i & 1 for i in range(len(FILTERS))]
                return part, of_range[0][1], np.unique(ids), *[np.unique(ids[m == 1]) for m in (*masks, good, toxic)]

            for row in here:
                if len(of_range) >= RANGE_ROWS and row[1] != of_range[-1][1]:
                    yield closed()
                    of_range = []
                of_range.append(row)
            yield closed()

    ordered = rows.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    return stored(map_rows(ordered, lists, LISTS, rows_out=1), "failing-lists")


def _missing(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Those of the sorted ``ids`` that the sorted list ``among`` lacks.

    The shorter list is searched in the longer, which skips whatever lies between.
    """
    if not len(ids) or not len(among):
        return ids
    if len(ids) <= len(among):
        at = np.searchsorted(among, ids)
        return ids[among[np.minimum(at, len(among) - 1)] != ids]
    at = np.searchsorted(ids, among)
    hits = at[ids[np.minimum(at, len(ids) - 1)] == among]
    return np.delete(ids, hits)


def _merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sorted union of two sorted lists, the shorter one spliced into the longer."""
    if len(left) < len(right):
        left, right = right, left
    new = _missing(right, left)
    return np.insert(left, np.searchsorted(left, new), new)


def removals(lists: DataFrame) -> DataFrame:
    """For each part, filter and set of filters that ran before it, what it removes.

    ``earlier`` has a bit for each filter of FILTERS.  ``total`` is the part's
    documents, ``before`` those already removed, ``failing`` those that fail the filter.
    """

    def sizes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, ids, *rest in rows:
            failing = [np.array(r, np.int64) for r in rest]
            good, toxic = failing[len(FILTERS) :]
            unions = [np.empty(0, np.int64)]
            for earlier in range(1, 1 << len(FILTERS)):
                last = earlier.bit_length() - 1
                unions.append(_merged(unions[earlier ^ 1 << last], failing[last]))
            for i, name in enumerate(FILTERS):
                for earlier, union in enumerate(unions):
                    if not earlier >> i & 1:
                        gone = _missing(failing[i], union)
                        lost = [len(gone) - len(_missing(gone, marked)) for marked in (good, toxic)]
                        yield part, name, earlier, len(ids), len(union), len(failing[i]), len(gone), *lost

    columns = ["total", "before", "failing", "removed", "good_lost", "toxic_lost"]
    schema = "part string, filter string, earlier int, " + ", ".join(f"{c} long" for c in columns)
    found = map_rows(lists.select("part", "ids", *FILTERS, "good", "toxic"), sizes, schema)
    return found.groupBy("part", "filter", "earlier").agg(*[F.sum(c).alias(c) for c in columns])


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every order of the filters, in every part of the corpus.

    Counts the documents that a step keeps and removes, those that fail its filter but
    are gone already (redundant), those that fail no other filter (unique_fails), and
    good and toxic documents removed.  ``shapley`` sums what the step's filter removes
    over all orders.  See ``failing_lists`` for null and repeated rows; an empty table
    has no parts and so no steps.
    """
    steps = [
        ("".join(order), at + 1, name, sum(1 << FILTERS.index(f) for f in order[:at]))
        for order in permutations(FILTERS)
        for at, name in enumerate(order)
    ]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, earlier int")
    # A fixed table of 600 rows.
    found = removals(failing_lists(docs, labels)).join(F.broadcast(orders), ["filter", "earlier"])
    of_filter = Window.partitionBy("part", "filter")  # one row for each order
    return found.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.col("before") - F.col("removed")).alias("kept"),
        "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"),
        F.min("removed").over(of_filter).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(of_filter).alias("shapley"),
    )

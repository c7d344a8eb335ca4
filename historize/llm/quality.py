"""Document quality by co-training a view of the text and a view of the metadata.

One classifier sees only how a text is written: the kinds of its characters and
how much it repeats itself.  The other sees only source, language and length.
In each round both mark the unlabelled documents they are surest of, and each
learns from what the other has marked.  Afterwards both are calibrated on labelled
documents that neither learned from, and a document's score combines the two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from historize.llm.tables import batches, filter_rows, map_rows
from historize.llm.training import held_out, logistic, predicted, sample
from historize.llm.words import WordValues, sums

METADATA = ["source", "lang", "n_chars"]
COLUMNS = ["text", *METADATA]
_MARKS = [chr(c) for c in range(33, 127) if not chr(c).isalnum()]
_SLOTS = 64


def word_kinds(words: list[str]) -> np.ndarray:
    """Per word: characters, letters, capitals, digits, other kinds, and each ASCII mark."""
    out = np.zeros((len(words), 6 + len(_MARKS)), np.float32)
    for i, word in enumerate(words):
        low, plain = word.lower(), word.isalpha()
        out[i, 0] = len(word)
        out[i, 1] = len(word) if plain else sum(map(str.isalpha, word))
        out[i, 2] = sum(a != b for a, b in zip(word, low)) if low != word else 0
        out[i, 3] = len(word) > 1 and word.isupper()
        if not plain:
            out[i, 4] = sum(map(str.isdigit, word))
            out[i, 5] = sum(not c.isalnum() and c > "~" for c in word)
            out[i, 6:] = [word.count(mark) for mark in _MARKS]
    return out


class Views:
    """The features of each view, for batches of rows with ``COLUMNS``."""

    def __init__(self) -> None:
        self._values = None

    def __getstate__(self) -> dict:
        return {"_values": None}

    def text(self, rows: list[tuple]) -> np.ndarray:
        self._values = self._values or WordValues(word_kinds)
        words = [(row[0] or "").split() for row in rows]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        kinds = sums(self._values([w for ws in words for w in ws]), counts)
        distinct = np.fromiter((len(set(ws)) for ws in words), np.float64, len(words))
        chars, n = np.maximum(kinds[:, :1], 1), np.maximum(counts, 1)
        lines = [(row[0] or "").split("\n") for row in rows]
        repeated = [1 - len(set(found)) / len(found) for found in lines]
        shares = np.sqrt(np.column_stack([kinds[:, 1:] / chars, kinds[:, 3] / n]))
        return np.column_stack(
            [5 * shares, np.log1p(n) / 5, distinct / n, 3 * np.array(repeated), kinds[:, 0] / n / 5]
        )

    @staticmethod
    def metadata(rows: list[tuple]) -> np.ndarray:
        out = np.zeros((len(rows), _SLOTS + 1))
        for i, (_, *named, n_chars) in enumerate(rows):
            for name, value in zip(METADATA, named):
                out[i, xxhash.xxh32_intdigest(f"{name}={value}") % _SLOTS] = 1
            out[i, -1] = math.log1p(max(n_chars or 0, 0)) / 5
        return out


class Grader:
    """Scores documents; made by ``learn``."""

    def __init__(self, text: np.ndarray, metadata: np.ndarray):
        self.views, self._text, self._metadata = Views(), text, metadata
        self.combined = np.array([1.0, 1.0, 0.0])

    def odds(self, rows: list[tuple]) -> np.ndarray:
        """Log odds of good quality, by text and by metadata."""
        return self.odds_of(self.views.text(rows), self.views.metadata(rows))

    def odds_of(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        found = np.column_stack([predicted(text, self._text), predicted(metadata, self._metadata)])
        found = np.clip(found, 1e-6, 1 - 1e-6)
        return np.log(found / (1 - found))

    def __call__(self, rows: list[tuple]) -> np.ndarray:
        return predicted(self.odds(rows), self.combined)


def _co_trained(
    known: list[np.ndarray], good: np.ndarray, unknown: list[np.ndarray], rounds: int, share: float
) -> Grader:
    """``known`` and ``unknown`` hold the features of both views."""
    pool = len(unknown[0])
    marked = [np.full(pool, np.nan), np.full(pool, np.nan)]  # by the other view
    weights = [logistic(x, good) for x in known]
    for _ in range(rounds if pool else 0):
        for view in (0, 1):
            sure = predicted(unknown[view], weights[view])
            fresh = np.flatnonzero(np.isnan(marked[1 - view]))
            order = fresh[np.argsort(sure[fresh], kind="stable")]
            bad = order[: int(share * pool * (1 - good.mean()))]
            fine = order[len(order) - int(share * pool * good.mean()) :]
            marked[1 - view][bad[sure[bad] < 0.1]] = 0
            marked[1 - view][fine[sure[fine] > 0.9]] = 1
        for view in (0, 1):
            new = ~np.isnan(marked[view])
            weights[view] = logistic(
                np.concatenate([known[view], unknown[view][new]]),
                np.concatenate([good, marked[view][new]]),
            )
    return Grader(*weights)


def _features(cases: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """The labels and both views' features of the rows, made where the texts are."""

    def seen(rows: Iterator[tuple]) -> Iterator[tuple]:
        views = Views()
        for batch in batches(rows):
            found = [row[2:] for row in batch]
            both = zip(views.text(found).tolist(), views.metadata(found).tolist(), strict=True)
            for (doc_id, label, *_), (text, metadata) in zip(batch, both, strict=True):
                yield doc_id, label, text, metadata

    schema = "doc_id long, label double, text array<double>, metadata array<double>"
    found = sorted(map(tuple, map_rows(cases, seen, schema).collect()))
    labels, views = np.array([row[1] for row in found]), [[row[i] for row in found] for i in (2, 3)]
    return labels, [np.array(view) for view in views]


def learn(
    docs: DataFrame, labels: DataFrame, rows: int = 2000, pool: int = 4000, rounds: int = 5
) -> Grader | None:
    """Learn from about ``rows`` documents with each value of ``labels.quality``.

    About ``pool`` further documents, without labels, take part in co-training.
    One labelled document in three only calibrates.  Held-out documents are left
    aside.  Without labelled documents the result is None.
    """
    known = labels.where("quality is not null").where(~held_out()).select("doc_id", "quality")
    chosen = F.broadcast(sample(known.distinct(), "quality", rows))
    labelled = docs.select("doc_id", *COLUMNS).join(chosen, "doc_id")
    good, cases = _features(labelled.select("doc_id", F.col("quality").cast("double"), *COLUMNS))
    if not len(good):
        return None
    others = docs.where(~held_out()).select("doc_id", F.lit(0.0).alias("label"), *COLUMNS)
    others = sample(others, "label", pool).join(chosen.select("doc_id"), "doc_id", "left_anti")
    _, unlabelled = _features(others.select("doc_id", "label", *COLUMNS))
    aside = np.arange(len(good)) % 3 == 2
    grader = _co_trained([view[~aside] for view in cases], good[~aside], unlabelled, rounds, 0.1)
    if aside.any():
        grader.combined = logistic(grader.odds_of(*[view[aside] for view in cases]), good[aside])
    return grader


def grade(docs: DataFrame, grader: Grader | None) -> DataFrame:
    """The quality of every document (doc_id, text, source, lang, n_chars).

    Returns one row per input row: doc_id, score (0 to 1, higher is better), and
    text_score and metadata_score, what either view alone says.  Nulls are a value
    of their own; a null text counts as empty.  Where nothing could be learned
    every score is 1.  Other columns are ignored.
    """

    def told(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batches(rows):
            cases = [row[1:] for row in batch]
            if grader is None:
                yield from ((row[0], 1.0, 1.0, 1.0) for row in batch)
                continue
            odds = grader.odds(cases)
            views = 1 / (1 + np.exp(-odds))
            scores = predicted(odds, grader.combined)
            yield from zip(
                (row[0] for row in batch), scores.tolist(), *views.T.tolist(), strict=True
            )

    return map_rows(
        docs.select("doc_id", *COLUMNS),
        told,
        "doc_id long, score double, text_score double, metadata_score double",
    )


def good(docs: DataFrame, grader: Grader | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, whole, with a score of ``least`` or more."""
    if grader is None:
        return docs
    return filter_rows(docs, COLUMNS, lambda rows: (grader(rows) >= least).tolist())

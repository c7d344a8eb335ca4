"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word of a text as clean or toxic.  A word's evidence is the
sum of learned weights of the word and its beginnings, so that inflected forms
share what is known of a stem; learned transitions carry evidence along the chain.
Forward and backward passes give each word's marginal probability.  They run on
the odds of the two tags, for many stretches of text at once, and carry the odds
from each stretch to the next.

Only whole documents are labelled.  Words for training are therefore tagged first:
toxic are those in toxic documents with a feature that occurs in toxic documents
far more often than chance allows.  These tell-tale features are counted over far
more documents than the field is fitted to, so that insults of a rare language are
found too, and count as evidence of their own, also in words that the field has not
seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from historize.llm.tables import batches, map_rows, stored
from historize.llm.training import chance, held_out, logistic, predicted, sample
from historize.llm.words import WordValues, letters, sums

#: Words per stretch; longer texts are several stretches, tied to one another.
STRETCH = 64
#: Slots that features are hashed to.
FEATURES = 1 << 18
BEGINNINGS = (4, 5, 6)


def marks(words: list[str]) -> np.ndarray:
    """Hashes of each word's features: itself and its beginnings.  0 is none."""
    out = np.zeros((len(words), 1 + len(BEGINNINGS)), np.int64)
    for i, word in enumerate(map(letters, words)):
        if word:
            out[i, 0] = 1 + (xxhash.xxh64_intdigest(word) >> 2)
            for j, n in enumerate(BEGINNINGS, start=1):
                if len(word) >= n:
                    out[i, j] = 1 + (xxhash.xxh64_intdigest(word[:n] + "-") >> 2)
    return out


def features(words: list[str], telling: np.ndarray) -> np.ndarray:
    """The slots of each word's features; the first is 1 if one of them is in ``telling``.

    ``telling`` is sorted.  Slot 0 is none.
    """
    found = marks(words)
    known = np.zeros(len(found), bool)
    if len(telling):
        at = np.minimum(np.searchsorted(telling, found), len(telling) - 1)
        known = (telling[at] == found).any(axis=1)
    return np.column_stack([known, np.where(found, 2 + found % (FEATURES - 2), 0)])


class Stretches:
    """Where the words of several texts stand in stretches of bounded length."""

    def __init__(self, counts: np.ndarray):
        stretches = -(-counts // STRETCH)
        first = np.cumsum(stretches) - stretches
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.row = np.repeat(first, counts) + place // STRETCH
        self.column = place % STRETCH
        self.shape = (int(stretches.sum()), STRETCH)
        self.inside = self.spread(np.ones(len(place), bool))
        #: Stretches that go on with the text of the one before.
        self.later = np.setdiff1d(np.arange(self.shape[0]), first)

    def spread(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros(self.shape, values.dtype)
        out[self.row, self.column] = values
        return out

    def before(self, values: np.ndarray) -> np.ndarray:
        """For each place the value of the word before it; 0 at the start of a text."""
        out = np.zeros_like(values)
        out[:, 1:] = values[:, :-1]
        out[self.later, 0] = values[self.later - 1, -1]
        return out


def _passes(odds: np.ndarray, parts: Stretches, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of toxic against clean.

    ``odds`` is each word's own evidence; ``moves`` holds the weights of the steps
    clean-toxic, toxic-clean and toxic-toxic, against clean-clean.  A stretch is gone
    through again for as long as what its neighbour hands over still changes.
    """
    begin, end, stay = moves
    forward, backward = np.empty_like(odds), np.ones_like(odds)

    def back(after: np.ndarray) -> np.ndarray:
        return (end + stay * after) / (1 + begin * after)

    handed, rows = np.zeros(len(odds)), np.arange(len(odds))
    while len(rows):
        own, out, state = odds[rows].T.copy(), [], handed[rows]
        for word in own:
            state = word * (begin + state * stay) / (1 + state * end)
            out.append(state)
        forward[rows] = np.column_stack(out)
        ends = np.zeros(len(odds))
        ends[parts.later] = forward[parts.later - 1, -1]
        rows = np.flatnonzero(~np.isclose(ends, handed, rtol=1e-9, atol=1e-15))
        handed = ends

    handed, rows = np.ones(len(odds)), np.arange(len(odds))
    while len(rows):
        own, inside = odds[rows].T.copy(), parts.inside[rows].T.copy()
        state = handed[rows]
        out = [state]
        for t in range(len(own) - 1, 0, -1):
            state = np.where(inside[t], back(own[t] * state), 1)
            out.append(state)
        backward[rows] = np.column_stack(out[::-1])
        starts = np.ones(len(odds))
        starts[parts.later - 1] = back(odds[parts.later, 0] * backward[parts.later, 0])
        rows = np.flatnonzero(~np.isclose(starts, handed, rtol=1e-9, atol=1e-15))
        handed = starts
    return forward, backward


class Tagger:
    """Tags toxic words and scores documents; made by ``learn``."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray, telling: np.ndarray):
        self._weights, self._moves, self._telling = weights, moves, telling
        self.scale = np.array([1.0, 0.0])
        self._values = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_values": None}

    def _evidence(self, words: list[str]) -> np.ndarray:
        weights = self._weights[features(words, self._telling)].sum(axis=1)
        return np.exp(np.clip(weights, -20, 20)).astype(float)

    def marginals(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, all texts in a row, and their lengths."""
        self._values = self._values or WordValues(self._evidence)
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        parts = Stretches(counts)
        odds = parts.spread(self._values([w for words in texts for w in words]))
        forward, backward = _passes(odds, parts, self._moves)
        both = (forward * backward)[parts.row, parts.column]
        return both / (1 + both), counts

    @staticmethod
    def evidence(marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Per text, log odds that at least one of its words is toxic."""
        none = -sums(np.log1p(-np.minimum(marginals, 1 - 1e-9)), counts)
        return np.log(np.expm1(np.clip(none, 1e-9, 20)))

    def scores(self, marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return predicted(self.evidence(marginals, counts)[:, None], self.scale)


def _counts(labelled: DataFrame) -> DataFrame:
    """In how many documents each feature stands (held), and in how many toxic ones (hits)."""

    def counted(rows: Iterator[tuple]) -> Iterator[tuple]:
        values = WordValues(marks)
        for batch in batches(rows):
            words = [list(set(text.split())) for text, _ in batch]
            toxic = np.array([label for _, label in batch])
            document = np.repeat(np.arange(len(words)), [len(ws) for ws in words])
            found = values([w for ws in words for w in ws])
            kinds, at = np.unique(found, return_inverse=True)
            pairs = np.unique(document[:, None] * len(kinds) + at.reshape(found.shape))
            docs, at = np.divmod(pairs, max(len(kinds), 1))
            held = np.bincount(at, minlength=len(kinds))
            hits = np.bincount(at, toxic[docs], len(kinds)).astype(np.int64)
            some = kinds != 0
            yield kinds[some], held[some], hits[some]

    schema = "feature array<long>, held array<long>, hits array<long>"
    parts = map_rows(labelled.select("text", "toxic"), counted, schema, rows_out=1)
    each = parts.select(F.inline(F.arrays_zip("feature", "held", "hits")))
    return each.groupBy("feature").agg(F.sum("held").alias("held"), F.sum("hits").alias("hits"))


def _tell_tale(labelled: DataFrame, least: float = 0.9, false: float = 0.05) -> np.ndarray:
    """The features that stand in toxic documents too often for chance, sorted.

    At least a share of ``least`` of a feature's documents is toxic.  Chernoff's
    bound says how likely that is by chance; as many features are taken as keep
    the expected share of chance finds among them below ``false``.
    """
    base = labelled.agg(F.avg("toxic")).first()[0]
    if not 0 < base < 1:
        return np.empty(0, np.int64)
    share, all_features = F.col("hits") / F.col("held"), Observation()
    gain = share * F.log(share / base) + F.when(
        share < 1, (1 - share) * F.log((1 - share) / (1 - base))
    ).otherwise(0)
    tenths = F.floor(10 * F.least(F.col("held") * gain, F.lit(100.0))).cast("int")
    counts = _counts(labelled).observe(all_features, F.count("*").alias("count"))
    likely = counts.where(share >= max(least, base)).select("feature", tenths.alias("tenths"))
    # Below this no number of finds is enough.
    likely = stored(likely.where(F.col("tenths") >= int(-10 * np.log(false))), "toxic-features")
    enough, taken = None, 0
    for level, count in likely.groupBy("tenths").count().sort(F.desc("tenths")).collect():
        taken += count
        if all_features.get["count"] * np.exp(-level / 10) <= false * taken:
            enough = level
    if enough is None:
        return np.empty(0, np.int64)
    found = likely.where(F.col("tenths") >= enough).select("feature").toArrow()
    return np.sort(found["feature"].to_numpy())


def _fit(words: list[list[str]], toxic: np.ndarray, telling: np.ndarray, steps: int) -> Tagger:
    """Maximise the penalised likelihood of the tags by Adam steps over all texts."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    numbers: dict[str, int] = {}
    flat = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in words for w in ws), np.int64)
    table = features(list(numbers), telling)
    tags = (table[:, 0] == 1)[flat] & (np.repeat(toxic, counts) > 0)
    parts = Stretches(counts)
    tagged, inside = parts.spread(tags).astype(float), parts.inside
    used, slots = np.unique(table, return_inverse=True)
    slots = slots.reshape(table.shape)

    # Steps are counted from the tag before; a text starts as if after a clean word.
    previous = parts.before(tagged)
    kinds = [(0, 1), (1, 0), (1, 1)]
    seen = np.array([((previous == a) & (tagged == b) & inside).sum() for a, b in kinds], float)

    theta = np.concatenate([np.zeros(len(used)), [-3.0, 0.0, 0.0]])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, moves = theta[:-3], np.exp(theta[-3:])
        own = np.exp(np.clip(weights[slots].sum(axis=1), -20, 20))
        odds = parts.spread(own[flat])
        forward, backward = _passes(odds, parts, moves)
        marginal = forward * backward / (1 + forward * backward)
        before = parts.before(forward)
        after = odds * backward
        edges = [moves[0] * after, before * moves[1], before * moves[2] * after]
        total = 1 + sum(edges)
        expected = np.array([(e / total)[inside].sum() for e in edges])
        by_word = np.bincount(
            flat, (tagged - marginal)[parts.row, parts.column], minlength=len(table)
        )
        slope = np.bincount(slots.ravel(), np.repeat(by_word, table.shape[1]), len(used))
        slope = np.concatenate([slope - 0.1 * weights, seen - expected - 0.1 * theta[-3:]])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        theta += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        theta[0] *= used[0] != 0  # slot 0 stands for a missing feature
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = theta[:-3]
    return Tagger(weights, np.exp(theta[-3:]), telling)


def learn(
    docs: DataFrame, labels: DataFrame, rows: int = 1000, steps: int = 40, counted: int = 300_000
) -> Tagger | None:
    """Learn which features are toxic from labelled documents.

    Features are counted over about ``counted`` labelled documents, or all if there
    are fewer.  Only the ids and labels of these travel to the texts, so no text is
    shuffled.  The field itself is fitted to about ``rows`` documents with each value
    of ``labels.toxic``.  Held-out documents are left aside.  Without labelled texts
    the result is None.
    """
    known = labels.where("toxic is not null").where(~held_out()).select("doc_id", "toxic").distinct()
    texts = docs.where("text is not null").select("doc_id", "text")
    found = texts.join(F.broadcast(sample(known, "toxic", rows)), "doc_id")
    words, toxic = [], []
    for text, label in found.sort("doc_id", "text").select("text", "toxic").toLocalIterator():
        words.append(text.split())
        toxic.append(float(label))
    if not words:
        return None
    truth = np.array(toxic)
    chosen = known.where(chance("doc_id", 12) < counted / max(known.count(), 1))
    tagger = _fit(words, truth, _tell_tale(texts.join(F.broadcast(chosen), "doc_id")), steps)
    evidence = tagger.evidence(*tagger.marginals(words))
    tagger.scale = logistic(evidence[:, None], truth)
    return tagger


def tag(docs: DataFrame, tagger: Tagger | None, least: float = 0.5) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) and list its toxic spans.

    Returns one row per input row: doc_id, score (0 to 1) and spans, each with its
    first and last word, counted from 0, and the greatest marginal within.  Words
    with a marginal of ``least`` or more belong to a span.  A null text counts as
    empty; an empty text gets the score of a text without evidence.  Where nothing
    could be learned every score is 0.  Other columns are ignored.
    """

    def spans(marginals: np.ndarray) -> list[dict]:
        hot = np.flatnonzero(marginals >= least)
        runs = np.split(hot, np.flatnonzero(np.diff(hot) > 1) + 1) if len(hot) else []
        return [
            {"first": int(r[0]), "last": int(r[-1]), "marginal": float(marginals[r].max())}
            for r in runs
        ]

    def told(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batches(rows):
            if tagger is None:
                yield from ((doc_id, 0.0, []) for doc_id, _ in batch)
                continue
            marginals, counts = tagger.marginals([(text or "").split() for _, text in batch])
            scores, ends = tagger.scores(marginals, counts).tolist(), np.cumsum(counts)
            for (doc_id, _), score, end, n in zip(batch, scores, ends, counts, strict=True):
                yield doc_id, score, spans(marginals[end - n : end])

    return map_rows(
        docs.select("doc_id", "text"),
        told,
        "doc_id long, score double, spans array<struct<first: int, last: int, marginal: double>>",
    )

"""Language identification by character models with interpolated Kneser-Ney smoothing.

Every language gets a model of the characters of its words, each word between a
start and an end mark.  The models share one sorted array of n-gram hashes per
order, beside which stand, for each language, the discounted probability of the
n-gram's last character and the weight that its context leaves to the next lower
order.  A text belongs to the language with the lowest cross-entropy per
character.  Texts that even their best language explains worse than any text seen
in calibration are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from historize.llm.shingles import mixed, run_hashes
from historize.llm.tables import batches, filter_rows, map_rows
from historize.llm.training import held_out, sample
from historize.llm.words import WordValues, letters, sums

UNDETERMINED = "und"
#: Characters that a language might use; unseen ones share a little probability.
ALPHABET = 1000


def _laid_out(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed characters of all words with their marks, places in the word, and lengths."""
    joined = "".join([f"\x02{word}\x03" for word in words])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    return mixed(codes), np.arange(len(codes)) - np.repeat(starts, lengths), lengths


def _summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each occurs first, and the sums of their amounts."""
    distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, first, np.bincount(which, amounts, len(distinct))


def _kneser_ney(words: Counter, order: int) -> list[dict[str, np.ndarray]]:
    """Per order: n-grams with discounted probabilities, contexts with what they leave."""
    codes, place, lengths = _laid_out(list(words))
    weight = np.repeat(np.fromiter(words.values(), np.float64, len(words)), lengths)
    grams = [run_hashes(codes, n) for n in range(1, order + 1)]
    levels: list[dict[str, np.ndarray]] = []
    longer = np.empty(0, np.int64)  # where each distinct n-gram of the order above starts
    for n in range(order, 0, -1):
        last = place[n - 1 :]
        starts = np.flatnonzero((last >= n - 1) & (last >= 1))
        if n < order:  # counted by distinct preceding characters, where one can precede
            starts = starts[last[starts] == n - 1] if n > 1 else starts[:0]
        amounts = weight[n - 1 :][starts]
        starts = np.concatenate([starts, longer + 1])
        amounts = np.concatenate([amounts, np.ones(len(longer))])
        keys, first, counts = _summed(grams[n - 1][starts], amounts)
        longer = starts[first]
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        context = grams[n - 2][longer] if n > 1 else np.zeros(len(keys), np.uint64)
        contexts, which = np.unique(context, return_inverse=True)
        totals = np.bincount(which, counts, len(contexts))
        levels.append(
            {
                "keys": keys,
                "share": np.maximum(counts - discount, 0) / totals[which],
                "contexts": contexts,
                "left": discount * np.bincount(which, minlength=len(contexts)) / totals,
            }
        )
    return levels[::-1]


class LanguageModels:
    """Character models of several languages in shared sorted hash arrays."""

    def __init__(self, words: dict[str, Counter], order: int = 5):
        self.languages = sorted(words)
        models = [_kneser_ney(words[name], order) for name in self.languages]
        self._lowest = np.array([m[0]["left"][0] / ALPHABET for m in models], np.float32)
        self._orders = []
        for n in range(order):
            parts = [m[n]["keys"] for m in models]
            parts += [m[n + 1]["contexts"] for m in models] if n + 1 < order else []
            keys = np.unique(np.concatenate(parts))
            share = np.zeros((len(keys) + 1, len(models)), np.float32)  # last row: unseen
            left = np.ones_like(share)
            for i, m in enumerate(models):
                share[np.searchsorted(keys, m[n]["keys"]), i] = m[n]["share"]
                if n + 1 < order:
                    left[np.searchsorted(keys, m[n + 1]["contexts"]), i] = m[n + 1]["left"]
            self._orders.append((keys, share, left))

    def score(self, words: list[str]) -> np.ndarray:
        """Per word: its log probability in each language, then the characters predicted."""
        words = [letters(w) for w in words]
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        some = [i for i, word in enumerate(words) if word]
        if not some:
            return out
        codes, place, lengths = _laid_out([words[i] for i in some])
        chance = np.tile(self._lowest, (len(codes), 1))
        before = None
        for n, (keys, share, left) in enumerate(self._orders):
            wanted = run_hashes(codes, n + 1)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            at[keys[at] != wanted] = len(keys)
            if n == 0:
                chance += share[at]
            else:
                inside = (place[n:] >= n)[:, None]
                lower = chance[n:]
                chance[n:] = np.where(inside, share[at] + before[: len(at)] * lower, lower)
            before = left[at]
        logs = np.log(chance)
        logs[place == 0] = 0
        out[some, :-1] = np.add.reduceat(logs, np.cumsum(lengths) - lengths, axis=0)
        out[some, -1] = lengths - 1
        return out


class Identifier:
    """Tells the language of texts; made by ``learn``."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.sharpness = 10.0
        self.highest = np.full(len(models.languages), np.inf)
        self._values = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_values": None}

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character in each language, and the characters, of each text."""
        self._values = self._values or WordValues(self.models.score)
        words = [(text or "").split() for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        totals = sums(self._values([w for ws in words for w in ws]), counts)
        return -totals[:, :-1] / np.maximum(totals[:, -1:], 1), totals[:, -1]

    def chances(self, entropies: np.ndarray) -> np.ndarray:
        odds = np.exp(-self.sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def calibrate(self, texts: list[str], truth: list[str]) -> None:
        """Set how sharply entropies turn into scores, and the highest accepted ones."""
        entropies, chars = self.entropies(texts)
        right = np.array([self.models.languages.index(t) for t in truth])
        rows = np.arange(len(right))

        def loss(sharpness: float) -> float:
            self.sharpness = sharpness
            return -np.log(self.chances(entropies)[rows, right] + 1e-9).mean()

        self.sharpness = min((1.0, 2.0, 5.0, 10.0, 20.0, 50.0), key=loss)
        for i in range(len(self.highest)):
            own = entropies[(right == i) & (chars > 0), i]
            if len(own):
                self.highest[i] = own.max() + 0.5 * own.mean()

    def __call__(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, score from 0 to 1 and whether it is accepted, of each text."""
        entropies, chars = self.entropies(texts)
        best, scores = entropies.argmin(axis=1), self.chances(entropies).max(axis=1)
        accepted = entropies.min(axis=1) <= self.highest[best]
        return [
            (self.models.languages[b], s, a) if n else (UNDETERMINED, 0.0, False)
            for b, s, a, n in zip(
                best.tolist(), scores.tolist(), accepted.tolist(), chars.tolist(), strict=True
            )
        ]


def learn(docs: DataFrame, rows: int = 1000) -> Identifier | None:
    """Learn from about ``rows`` documents of each value of ``lang``, held-out ones aside.

    A fifth of the sample only calibrates scores and rejection.  Without any
    labelled text the result is None.
    """
    known = docs.where("lang is not null and text is not null").where(~held_out())
    found = sample(known.select("doc_id", "lang", "text"), "lang", rows).sort("doc_id", "text")
    words: dict[str, Counter] = {}
    texts, truth = [], []
    for i, (_, lang, text) in enumerate(found.select("doc_id", "lang", "text").toLocalIterator()):
        counted = Counter(filter(None, map(letters, text.split())))
        if counted and lang in words and i % 5 == 0:
            texts.append(text)
            truth.append(lang)
        elif counted:
            words.setdefault(lang, Counter()).update(counted)
    if not words:
        return None
    identifier = Identifier(LanguageModels(words))
    if texts:
        identifier.calibrate(texts, truth)
    return identifier


def identify(docs: DataFrame, identifier: Identifier | None) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, lang_pred, score (0 to 1) and accepted.
    A null text or one without letters is ``und``, with score 0, and not accepted;
    so is every text where nothing could be learned.  Other columns are ignored.
    """

    def told(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batches(rows):
            ids, texts = zip(*batch, strict=True)
            found = identifier(texts) if identifier else [(UNDETERMINED, 0.0, False)] * len(ids)
            for doc_id, row in zip(ids, found, strict=True):
                yield doc_id, *row

    return map_rows(
        docs.select(F.col("doc_id"), "text"),
        told,
        "doc_id long, lang_pred string, score double, accepted boolean",
    )


def accepted(docs: DataFrame, identifier: Identifier | None) -> DataFrame:
    """The rows of ``docs``, whole, whose text is in one of the learned languages."""
    if identifier is None:
        return docs.limit(0)
    return filter_rows(docs, ["text"], lambda rows: [a for *_, a in identifier([t for t, in rows])])

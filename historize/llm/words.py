"""Numbers that belong to words, computed once for each distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Words remembered per task before the memory starts afresh.
REMEMBERED = 600_000
#: Numbers remembered per task: of words with many numbers each, fewer are kept.
REMEMBERED_NUMBERS = 12_000_000


def letters(word: str) -> str:
    """The letters of a word, in lower case."""
    word = word.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


class WordValues:
    """Rows of numbers for words; all new words of a call are computed together."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray]):
        self._compute = compute
        self._number: dict[str, int] = {}
        self._values: np.ndarray | None = None

    def _held(self) -> int:
        return 0 if self._values is None else len(self._number) * self._values[:1].size

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self._number) > REMEMBERED or self._held() > REMEMBERED_NUMBERS:
            self._number, self._values = {}, None
        new = list(set(words).difference(self._number))
        if new or self._values is None:
            at, found = len(self._number), self._compute(new)
            self._number.update(zip(new, range(at, at + len(new)), strict=True))
            if self._values is None or at + len(new) > len(self._values):
                grown = np.empty((2 * (at + len(new)) + 1, *found.shape[1:]), found.dtype)
                if self._values is not None:
                    grown[:at] = self._values[:at]
                self._values = grown
            self._values[at : at + len(new)] = found
        numbers = np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))
        return self._values[numbers]


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows, ``counts`` of them at a time (0 allowed)."""
    out = np.zeros((len(counts), *values.shape[1:]))
    some = counts > 0
    if some.any():
        starts = (np.cumsum(counts) - counts)[some]
        out[some] = np.add.reduceat(values, starts, axis=0, dtype=np.float64)
    return out

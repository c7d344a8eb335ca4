"""64-bit hashes of words and of runs of consecutive words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Runs of any length get a polynomial hash, built by
doubling: two adjacent runs of one length make a run of twice that length.
"""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15  # odd, so that no power of it vanishes modulo 2**64
_REMEMBERED, _LONGEST = 1_000_000, 64


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = value
        return value


_hash_of = _WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hash_of.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words, in order."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    done, size = None, 0
    double, reach = words, 1  # the runs of the powers of two
    while True:
        if length & reach:
            if done is None:
                done = double
            else:
                shift = np.uint64(pow(_BASE, reach, 1 << 64))
                done = done[: len(double) - size] * shift + double[size : size + len(done)]
            size += reach
        if size == length:
            return mixed(done[: len(words) - length + 1])
        shift = np.uint64(pow(_BASE, reach, 1 << 64))
        double = double[:-reach] * shift + double[reach:]
        reach *= 2


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64 (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, in order."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values

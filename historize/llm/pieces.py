"""SentencePiece encoding by the unigram method, and decoding.

A text is cut into the pieces with the greatest sum of scores, found by Viterbi's
algorithm over a double-array trie of all pieces.  Spaces become a visible marker,
one more of which stands before the text.  Characters without a piece fall back to
one piece for each of their bytes, so every text can be decoded exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from historize.llm.tables import map_rows

MARKER = "▁"
#: An unknown character scores so much below the least likely piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED, LONGEST = 600_000, 64


class DoubleArrayTrie:
    """A trie over bytes: a child by byte b of node n is base[n] + b + 1, if owned by n."""

    def __init__(self, keys: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for key, value in keys.items():
            at = 0
            for byte in key:
                if byte not in children[at]:
                    children[at][byte] = len(children)
                    children.append({})
                    values.append(-1)
                at = children[at][byte]
            values[at] = value
        size = 2 * len(children) + 1024
        base, owner, value = [0] * size, [-1] * size, [-1] * size
        owner[0], free, roomy = 0, 256, 256  # siblings are tried from where there is room
        waiting = [(0, 0)]  # nodes with their slots
        for node, slot in waiting:
            value[slot] = values[node]
            below = sorted(children[node])
            if not below:
                continue
            while owner[free] >= 0:
                free += 1
            start = first = (free if len(below) == 1 else roomy) - below[0] - 1
            while any(owner[start + b + 1] >= 0 for b in below):
                start += 1
                if start + 300 > len(owner):
                    for array, empty in ((base, 0), (owner, -1), (value, -1)):
                        array.extend([empty] * size)
            if start > first + 50:
                roomy = start + below[0] + 1
            base[slot] = start
            for byte in below:
                owner[start + byte + 1] = slot
                waiting.append((children[node][byte], start + byte + 1))
        for array, empty in ((base, 0), (owner, -1), (value, -1)):
            array.extend([empty] * 300)  # a step from any node stays within the arrays
        self.base, self.owner, self.value = base, owner, value

    def matches(self, data: bytes, start: int) -> Iterator[tuple[int, int]]:
        """End and value of every key that begins at ``start``."""
        at, base, owner, value = 0, self.base, self.owner, self.value
        for end in range(start, len(data)):
            step = base[at] + data[end] + 1
            if owner[step] != at:
                return
            at = step
            if value[at] >= 0:
                yield end + 1, value[at]


class UnigramModel:
    """The pieces of a SentencePiece model file with their log probabilities.

    The file needs a piece for every byte.  Files of the BPE kind hold ranks in place
    of log probabilities; those follow from the ranks by Zipf's law.
    """

    _UNITS = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")

    def __init__(self, path: str):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        kinds, names = model.SentencePiece, [p.piece for p in model.pieces]
        numbers = range(len(names))
        ordinary = [i for i in numbers if model.pieces[i].type in (kinds.NORMAL, kinds.USER_DEFINED)]
        self._scores = [p.score for p in model.pieces]
        if model.trainer_spec.model_type == model.trainer_spec.BPE:
            total = sum(1 / (1 - self._scores[i]) for i in ordinary)
            self._scores = [-math.log(total * (1 - score)) for score in self._scores]
        by_name = {name: i for i, name in enumerate(names)}
        self._bytes = [by_name[f"<0x{b:02X}>"] for b in range(256)]
        self._trie = DoubleArrayTrie({names[i].encode(): i for i in ordinary})
        self._unknown = min(self._scores[i] for i in ordinary) - UNKNOWN_PENALTY
        self._spelled = [names[i].replace(MARKER, " ").encode() for i in numbers]
        for byte, i in enumerate(self._bytes):
            self._spelled[i] = bytes([byte])
        # If no piece goes on after a marker that follows other characters, words are apart.
        self._apart = not any(MARKER in names[i].lstrip(MARKER) for i in ordinary)
        self._known: dict[str, bytes] = {}

    def best_path(self, text: str) -> list[int]:
        """The ids of the best cut of a text whose spaces are markers already."""
        data = text.encode()
        size = len(data)
        best, back = [-np.inf] * (size + 1), [(0, -1)] * (size + 1)
        best[0], start, scores = 0.0, 0, self._scores
        for char in text:
            after = start + len(char.encode())
            so_far, single = best[start], False
            for end, piece in self._trie.matches(data, start):
                score = so_far + scores[piece]
                single = single or end == after
                if score > best[end]:
                    best[end], back[end] = score, (start, piece)
            if not single and so_far + self._unknown > best[after]:
                best[after], back[after] = so_far + self._unknown, (start, -1)
            start = after
        ids: list[int] = []
        while size:
            start, piece = back[size]
            ids += [piece] if piece >= 0 else [self._bytes[b] for b in reversed(data[start:size])]
            size = start
        return ids[::-1]

    def _unit(self, unit: str) -> bytes:
        ids = self._known.get(unit)
        if ids is None:
            ids = np.array(self.best_path(unit), "<u4").tobytes()
            if len(unit) <= LONGEST:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                self._known[unit] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if MARKER in text:  # a marker of the text's own is spelled in bytes
            own = np.array([self._bytes[b] for b in MARKER.encode()], "<u4").tobytes()
            first, *rest = text.split(MARKER)
            cut = [self._marked(MARKER + first.replace(" ", MARKER))]
            return own.join(cut + [self._marked(part.replace(" ", MARKER)) for part in rest])
        return self._marked(MARKER + text.replace(" ", MARKER))

    def _marked(self, text: str) -> bytes:
        if not self._apart:
            return self._unit(text) if text else b""
        return b"".join(map(self._unit, self._UNITS.findall(text)))

    def decode(self, ids: bytes) -> str:
        spelled = b"".join(map(self._spelled.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return spelled[1:].decode("utf-8", "replace")


def encode(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """The piece ids of every text of ``docs`` (doc_id, text): doc_id, ids.

    ``ids`` are little-endian unsigned 32-bit numbers.  A null or empty text has
    none.  One row per input row; other columns are ignored.
    """

    def encoded(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, model.encode(text or "")

    return map_rows(docs.select("doc_id", "text"), encoded, "doc_id long, ids binary")


def decode(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """The texts of ``encoded`` (doc_id, ids), which is also passed on: doc_id, ids, text."""

    def decoded(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, ids in rows:
            yield doc_id, ids, model.decode(ids or b"")

    return map_rows(
        encoded.select("doc_id", "ids"), decoded, "doc_id long, ids binary, text string"
    )

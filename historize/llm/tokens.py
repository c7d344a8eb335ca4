"""Byte strings of token ids for whole texts, from published tokenizer files.

Encoding a corpus repeats the same words over and over.  Both vocabularies
used here never merge across certain white space, so a text is cut there, each
distinct piece is encoded once by the ``tokenizers`` library and remembered,
and the ids of a text are the joined ids of its pieces.  Where a stretch of
text has irregular white space it goes to the library as a whole.

Strings of special tokens in a text, such as ``<|endoftext|>``, get the special
ids, as in a plain call of the library.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: Pieces remembered per Python worker before the memory starts afresh.
REMEMBERED = 1_000_000
#: Longer pieces (encoded data, junk) are encoded each time, not remembered.
LONGEST = 64


class _Irregular(Exception):
    """A piece borders on white space that the tokenizer may join."""


class _Pieces(dict):
    """Piece of text -> its ids as little-endian unsigned 32-bit bytes.

    Both vocabularies split letters from the punctuation after them, so
    ``word,`` is looked up as ``word`` and ``,``.
    """

    _PUNCTUATED = re.compile(r"(.*[^\W_İ])([.,;:!?]+)", re.DOTALL)
    #: Neither white space nor the start of a special token.
    _PLAIN = re.compile(r"[^\s<]+")

    def __init__(self, encode, prefix=""):
        super().__init__()
        self._encode, self._prefix = encode, prefix
        self._marks = {}

    def __missing__(self, piece):
        text = piece.decode("utf-8", "replace") if isinstance(piece, bytes) else piece
        if not text or text[0].isspace() or text[-1].isspace():
            raise _Irregular
        if punctuated := self._PUNCTUATED.fullmatch(text):
            word, mark = punctuated.groups()
            if mark not in self._marks and len(self._marks) < REMEMBERED:
                self._marks[mark] = self._encode(mark)
            ids = self[word.encode() if isinstance(piece, bytes) else word] + (
                self._marks.get(mark) or self._encode(mark)
            )
        else:
            ids = self._encode(self._prefix + text)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def learn(self, pieces: set[str], newline: bytes) -> None:
        """Encode the new pieces in one call, which costs less than one call each.

        They are joined by newlines, whose id ``newline`` no other text gives.
        """
        new = set()
        for piece in pieces:
            if piece not in self:
                punctuated = self._PUNCTUATED.fullmatch(piece)
                word = punctuated[1] if punctuated else piece
                if word not in self and len(word) <= LONGEST and self._PLAIN.fullmatch(word):
                    new.add(word)
        if not new:
            return
        if len(self) + len(new) > REMEMBERED:
            self.clear()
        joined = self._encode("\n".join([self._prefix + word for word in new]))
        ends = np.flatnonzero(np.frombuffer(joined, "<u4") == np.frombuffer(newline, "<u4"))
        start = 0
        for word, end in zip(new, [*(4 * ends).tolist(), len(joined)], strict=True):
            self[word] = joined[start:end]
            start = end + 4


def _library_encoder(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(text: str) -> bytes:
        (found,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype="<u4").tobytes()

    return encode


class ByteLevelEncoder:
    """For byte-level vocabularies whose pieces take at most one leading space.

    A single space or newline between two visible characters always starts a
    new piece, so words can be encoded apart.
    """

    _LINES = re.compile(r"\n(?=\S)(?<=\S\n)")  # starts with the newline: found faster

    def __init__(self, path: str):
        self._whole = _library_encoder(path)
        self._first = _Pieces(self._whole)
        self._spaced = _Pieces(self._whole, " ")
        self._newline = self._whole("\n")

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        lines = [line.split(" ") for line in self._LINES.split(text)]
        self._first.learn({words[0] for words in lines}, self._newline)
        self._spaced.learn({word for words in lines for word in words[1:]}, self._newline)
        return self._newline.join(map(self._line, lines))

    def _line(self, words: list[str]) -> bytes:
        try:
            return self._first[words[0]] + b"".join(map(self._spaced.__getitem__, words[1:]))
        except _Irregular:
            return self._whole(" ".join(words))


class WordEncoder:
    """For vocabularies of lower-case words that drop all white space."""

    def __init__(self, path: str):
        self._words = _Pieces(_library_encoder(path))
        self._whole = _library_encoder(path)

    def __call__(self, text: str) -> bytes:
        if "<|" in text:  # special tokens are told apart before letters are put in lower case
            return self._whole(text)
        try:
            return b"".join(map(self._words.__getitem__, text.encode().lower().split()))
        except _Irregular:  # a word starts or ends with white space beyond ASCII
            return self._whole(text)


@lru_cache(maxsize=None)
def encoder(kind: type, path: str):
    """One encoder per Python worker, so that later tasks find its memory warm."""
    return kind(path)

"""How the tokens of two tokenizers line up, over a whole corpus.

A text is encoded by a byte-level vocabulary (A) and by a SentencePiece model (B).
Byte offsets where a token of each ends cut it into groups, and the two tokens that
end there are linked.  What a corpus says about a linked pair of ids is kept in an
inverted index: for each pair and each block of documents, bitmaps of the documents
that link it, one bitmap for each binary digit of how often they do.  ORed and
counted they give a pair's documents, counted digit by digit its links, and read
backwards they take a pair's figures to every document that holds it.

A block's bitmaps are made where its texts are, so no list of all occurrences is ever
moved, and no bitmap grows with the corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from historize.llm.tables import batches, map_rows, stored

#: Chunks of text remembered per Python worker before the memory starts afresh.
REMEMBERED = 300_000
#: A block ends with the document that brings it to so many links or documents.
BLOCK_LINKS, BLOCK_DOCS = 2_000_000, 1 << 16

#: ``place`` is a document's place in its block, or for a pair the documents of the block.
INDEX = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, "
    "groups_sha256 string, pair long, planes array<binary>"
)


def _byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns chunks of text, each encoded once with the space before it.

    Neither vocabulary has a token that reaches from a visible character over a
    single space to the next one, so texts may be cut there.
    """

    _CUT = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, byte_level_file: str, pieces_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level_file)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        alphabet = _byte_level_alphabet()
        known = {
            i: bytes(map(alphabet.__getitem__, token))
            for token, i in self._a.get_vocab(with_added_tokens=False).items()
            if alphabet.keys() >= set(token)
        }
        self._a_bytes = [known.get(i, b"") for i in range(self._a.get_vocab_size())]
        self._b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))
        ]
        self._a_lengths, self._b_lengths = (
            np.fromiter(map(len, found), np.int64, len(found)) for found in (self._a_bytes, self._b_bytes)
        )
        #: Every id as text, before another one, at the end of a group's side A, and at its end.
        ids = range(max(len(self._a_bytes), len(self._b_bytes)))
        self._written = {mark: np.array([f"{i}{mark}" for i in ids], object) for mark in ",|;"}
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self.groups: list[str | None] = []
        self._sizes, self._pairs = np.empty((0, 3), np.int64), np.empty(0, np.int64)
        self._starts = np.empty(0, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        """Align chunks not met before; of one whose bytes are not kept, no groups."""
        encoded = self._a.encode_batch_fast([" " + c for c in chunks], add_special_tokens=False)
        kept, a_ids, b_ids = [], [], []
        for i, (chunk, a, b) in enumerate(zip(chunks, encoded, self._b.encode(chunks, num_threads=1), strict=True)):
            a, whole = a.ids, b" " + chunk.encode()
            self._numbers[chunk] = len(self.groups) + i
            if b"".join(map(self._a_bytes.__getitem__, a)) == whole == b"".join(map(self._b_bytes.__getitem__, b)):
                kept.append(i)
                a_ids.append(a)
                b_ids.append(b)
        sizes = np.zeros((len(chunks), 3), np.int64)
        groups: list[str | None] = [None] * len(chunks)
        if kept:
            sizes[kept, 0], sizes[kept, 1] = list(map(len, a_ids)), list(map(len, b_ids))
            written, pairs, ends = self._grouped(*(np.fromiter(chain.from_iterable(x), np.int64) for x in (a_ids, b_ids)))
            upto = np.cumsum(sizes[kept, 1])
            sizes[kept, 2] = np.diff(np.searchsorted(ends, upto), prepend=0)
            stops = np.cumsum(sizes[kept, 0] + sizes[kept, 1]).tolist()
            for i, start, stop in zip(kept, [0, *stops], stops):
                groups[i] = "".join(written[start:stop])[:-1]
            self._pairs = np.concatenate([self._pairs, pairs])
        self.groups += groups
        self._sizes = np.concatenate([self._sizes, sizes])
        self._starts = np.cumsum(self._sizes[:, 2]) - self._sizes[:, 2]

    def _grouped(self, a: np.ndarray, b: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Cut the ids of the same bytes into groups where tokens of both end.

        Returns the ids as written, group by group, the linked pairs, and for each group
        the place in ``b`` of its last id."""
        a_ends, b_ends = np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b])
        meets = np.searchsorted(a_ends, b_ends)
        b_last = np.flatnonzero(a_ends[meets] == b_ends)
        a_last = meets[b_last]
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        a_places = np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)
        b_places = np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)
        written = np.empty(len(a) + len(b), object)
        written[a_places], written[b_places] = self._written[","][a], self._written[","][b]
        written[a_places[a_last]] = self._written["|"][a[a_last]]
        written[b_places[b_last]] = self._written[";"][b[b_last]]
        return written.tolist(), a[a_last] << 32 | b[b_last], b_last

    def __call__(self, texts: list[str]) -> Iterator[tuple[tuple[int, int, int], str, np.ndarray]]:
        """For each text its tokens by A, by B and its groups; the groups; the linked pairs."""
        if len(self._numbers) > REMEMBERED:
            self._forget()
        cut = [self._CUT.split(t) if t else [] for t in texts]
        if new := {c for chunks in cut for c in chunks}.difference(self._numbers):
            self._learn(sorted(new))
        sizes, starts, pairs = self._sizes, self._starts, self._pairs
        for chunks in cut:
            numbers = list(map(self._numbers.__getitem__, chunks))
            groups = list(map(self.groups.__getitem__, numbers))
            if not groups or None in groups:
                yield (0, 0, 0), "", pairs[:0]
                continue
            numbers = np.array(numbers)
            held = sizes[numbers]
            counts = held[:, 2]
            before = np.cumsum(counts) - counts
            places = np.arange(counts.sum()) + np.repeat(starts[numbers] - before, counts)
            yield tuple(map(int, held.sum(axis=0))), ";".join(groups), pairs[places]


@lru_cache(maxsize=None)
def _aligner(byte_level_file: str, pieces_file: str) -> Aligner:
    return Aligner(byte_level_file, pieces_file)


def _packed(places: np.ndarray, docs: int) -> bytes:
    """A bitmap of a block's documents: two bytes for each, or a bit for every one if that is shorter."""
    if 2 * len(places) < (docs + 7) // 8:
        return places.astype("<u2").tobytes()
    bits = np.zeros(docs, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def _places(bitmap: bytes, docs: int) -> np.ndarray:
    if len(bitmap) < (docs + 7) // 8:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), count=docs))


def _postings(pairs: np.ndarray, places: np.ndarray, docs: int) -> Iterator[tuple[int, list[bytes]]]:
    """Each pair with its bitmaps, lowest digit first, from one entry per link."""
    ids, numbers = np.unique(pairs, return_inverse=True)
    entries, times = np.unique(numbers.astype(np.int64) << 16 | places, return_counts=True)
    starts = np.searchsorted(entries, np.arange(len(ids) + 1) << 16)
    entries &= 0xFFFF
    highest = np.maximum.reduceat(times, starts[:-1]) if len(ids) else times
    for pair, start, stop, most in zip(ids.tolist(), starts[:-1].tolist(), starts[1:].tolist(), highest.tolist(), strict=True):
        here = entries[start:stop]
        if most == 1:
            yield pair, [_packed(here, docs)]
        else:
            digits = times[start:stop]
            yield pair, [_packed(here[digits >> k & 1 == 1], docs) for k in range(most.bit_length())]


def index(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Align every text of ``docs`` (doc_id, text) and store the index of linked pairs.

    The result has a row for each document (``pair`` is null) and for each pair in
    each block of documents.  A text that is null, empty or not kept byte for byte by
    both vocabularies has no tokens.  Repeated rows count as documents of their own.
    Other columns are ignored.
    """

    def aligned(rows: Iterator[tuple]) -> Iterator[tuple]:
        aligner = _aligner(byte_level_file, pieces_file)
        block = TaskContext.get().partitionId() << 32
        pairs: list[np.ndarray] = []
        held = 0

        def ended() -> Iterator[tuple]:
            places = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
            for pair, planes in _postings(np.concatenate(pairs), places, len(pairs)):
                yield block, len(pairs), None, None, None, None, None, pair, planes

        for batch in batches(rows):
            for (doc_id, _), (sizes, groups, linked) in zip(batch, aligner([t for _, t in batch]), strict=True):
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                yield block, len(pairs), doc_id, *sizes, digest, None, None
                pairs.append(linked)
                held += len(linked)
                if held >= BLOCK_LINKS or len(pairs) == BLOCK_DOCS:
                    yield from ended()
                    block, pairs, held = block + 1, [], 0
        if pairs:
            yield from ended()

    return stored(map_rows(docs.select("doc_id", "text"), aligned, INDEX), "pair-index")


def pair_counts(pair_index: DataFrame) -> DataFrame:
    """Every linked pair of ids: a_id, b_id, in how many documents, by how many links,
    and whether no other id of A has more links to that id of B (``best``)."""

    def counted(rows: Iterator[tuple]) -> Iterator[tuple]:
        for pair, docs, planes in rows:
            if len(planes) == 1:
                documents = links = len(_places(planes[0], docs))
            else:
                found = [_places(p, docs) for p in planes]
                documents = len(np.unique(np.concatenate(found)))
                links = sum(len(p) << k for k, p in enumerate(found))
            yield pair, documents, links

    postings = pair_index.where("pair is not null").select("pair", "place", "planes")
    counts = map_rows(postings, counted, "pair long, documents long, links long")
    counts = counts.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # An id of B meets at most every id of A, however large the corpus is.
    rivals = Window.partitionBy("b_id")
    return counts.select(
        F.shiftright("pair", 32).cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), "documents", "links"
    ).withColumn("best", F.col("links") == F.max("links").over(rivals))


def document_scores(pair_index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every document of the index with what ``pairs`` (see ``pair_counts``) says of its links.

    Adds n_best, how many of its links are the best of their id of B, and count_sum,
    the sum of their pairs' links in the corpus.
    """
    figures = pairs.select(
        (F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias("pair"), "links", F.col("best").cast("long").alias("best")
    )
    postings = pair_index.where("pair is not null").select("pair", F.col("block").alias("held_by"), "planes").join(figures, "pair")
    documents = pair_index.where("pair is null").drop("pair", "planes")
    out = "doc_id long, n_a long, n_b long, n_groups long, n_best long, count_sum long, groups_sha256 string"

    def scored(here: pa.Table, found: pa.Table) -> pa.Table:
        docs = here.num_rows
        sums = np.zeros((2, docs), np.int64)
        columns = (found.column(c).to_pylist() for c in ("planes", "best", "links"))
        places, weights = [np.empty(0, np.int64)], [np.empty((2, 0), np.int64)]
        for planes, best, links in zip(*columns, strict=True):
            for digit, bitmap in enumerate(planes):
                places.append(_places(bitmap, docs))
                weights.append(np.broadcast_to([[best << digit], [links << digit]], (2, len(places[-1]))))
        at, given = np.concatenate(places).astype(np.int64), np.concatenate(weights, axis=1)
        np.add.at(sums[0], at, given[0])
        np.add.at(sums[1], at, given[1])
        place = here.column("place").to_numpy()
        here = here.append_column("n_best", pa.array(sums[0][place])).append_column("count_sum", pa.array(sums[1][place]))
        return here.select([c.split()[0] for c in out.split(", ")])

    return documents.groupBy("block").cogroup(postings.groupBy("held_by")).applyInArrow(scored, out)

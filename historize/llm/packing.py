"""Packing token sequences by Karmarkar-Karp multiway differencing.

Every document is cut into pieces.  Whole windows of ``capacity`` tokens stand
alone; what is left over is cut into pieces of at most ``largest_piece`` tokens
and gathered into groups of about ``windows`` windows.  Within a group the
differencing method starts from one partial partition per piece, and keeps
merging the two least balanced ones with opposing imbalances, so that the
windows come out nearly equal.  If the fullest window exceeds the capacity, the
group is packed again into one window more.

Each task packs the rows of its own partition, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame

from historize.llm.tables import map_rows
from historize.llm.tokens import WordEncoder, encoder

PIECES = (
    "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def balanced_windows(sizes: list[int], count: int) -> list[tuple[int, list[int]]]:
    """Split the pieces into ``count`` windows of nearly equal size.

    Returns (size, piece numbers) per window, fullest first; ``count`` windows at
    most, as windows without a piece are left out.
    """
    partial = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(partial)
    made = len(partial)
    while len(partial) > 1:
        wide, narrow = heapq.heappop(partial)[2], heapq.heappop(partial)[2]
        width = min(count, len(wide) + len(narrow))
        wide = wide + [(0, [])] * (width - len(wide))
        for slot, (size, pieces) in enumerate(narrow, start=1):  # its fullest to the emptiest
            total, others = wide[-slot]
            wide[-slot] = (total + size, others + pieces)
        wide.sort(key=lambda window: -window[0])
        spread = wide[0][0] - (wide[-1][0] if width == count else 0)
        made += 1
        heapq.heappush(partial, (-spread, made, wide))
    return partial[0][2] if partial else []


def fitting_windows(sizes: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """The fewest balanced windows, from the least possible count up, that all fit."""
    count = -(-sum(sizes) // capacity)
    while (windows := balanced_windows(sizes, count)) and windows[0][0] > capacity:
        count += 1
    return windows


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    largest_piece: int = 256,
    windows: int = 128,
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, start (tokens of the document before it),
    ids (little-endian unsigned 32-bit), doc_tokens (of the whole document, with
    the end id), sequence_id and offset in the sequence.  A null or empty text is
    the end id alone.  Repeated rows are packed once each; other columns are
    ignored; an empty table gives an empty result.
    """
    target = int(windows * capacity * 0.995)  # room for the last imbalance

    def packed(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = encoder(WordEncoder, tokenizer_file)
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        pool: list[tuple] = []
        pooled = 0

        def emptied() -> Iterator[tuple]:
            nonlocal sequence
            for _, members in fitting_windows([len(p[2]) // 4 for p in pool], capacity):
                offset = 0
                for piece in map(pool.__getitem__, members):
                    yield (*piece, sequence, offset)
                    offset += len(piece[2]) // 4
                sequence += 1
            pool.clear()

        for doc_id, text in rows:
            ids = encode(text or "") + end
            tokens = len(ids) // 4
            whole = tokens - tokens % capacity
            for start in range(0, whole, capacity):
                piece = ids[4 * start : 4 * (start + capacity)]
                yield doc_id, start, piece, tokens, sequence, 0
                sequence += 1
            for start in range(whole, tokens, largest_piece):
                piece = ids[4 * start : 4 * (start + largest_piece)]
                if pooled + len(piece) // 4 > target:
                    yield from emptied()
                    pooled = 0
                pool.append((doc_id, start, piece, tokens))
                pooled += len(piece) // 4
        yield from emptied()

    return map_rows(docs.select("doc_id", "text"), packed, PIECES)

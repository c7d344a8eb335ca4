"""Token ids of a corpus in wavelet matrices, one compressed file per shard.

A wavelet matrix keeps a sequence of ids as bit-planes, from the highest bit to
the lowest.  After each plane the ids are stably regrouped, zeros first, so that
counts of ones up to a position (rank) and positions of the n-th one (select)
are enough to read any id, count an id in a range, or list where it occurs.

Shards hold whole documents in ascending doc_id order and are rows of a Parquet
table, written and read by Spark, so any file system that Spark knows will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from historize.llm.tables import map_rows
from historize.llm.tokens import ByteLevelEncoder, encoder

SHARDS = (
    "part int, shard int, before long, tokens long, planes array<binary>, zeros array<long>, "
    "doc_ids array<long>, doc_tokens array<long>"
)
#: Bits covered by one entry of the rank directory.
BLOCK = 512


class WaveletMatrix:
    """Bit-planes (highest first, packed), and the number of zeros in each."""

    def __init__(self, planes: list[bytes], zeros: list[int], length: int):
        self.length, self.zeros = length, zeros
        self._planes = [np.frombuffer(p, np.uint8) for p in planes]
        self._ones: dict[int, np.ndarray] = {}

    @staticmethod
    def build(ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = [], []
        for bit in range(bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << bit)).astype(bool)
            low = ids[~ones]
            planes.append(np.packbits(ones).tobytes())
            zeros.append(len(low))
            ids = np.concatenate([low, ids[ones]])
        return WaveletMatrix(planes, zeros, len(ids))

    def planes(self) -> list[bytes]:
        return [p.tobytes() for p in self._planes]

    def _bit(self, plane: int, i: int) -> int:
        return int(self._planes[plane][i >> 3]) >> (7 - (i & 7)) & 1

    def _directory(self, plane: int) -> np.ndarray:
        """Ones before each block of BLOCK bits, made when first asked for."""
        if plane not in self._ones:
            packed = self._planes[plane]
            counts = np.bitwise_count(np.pad(packed, (0, -len(packed) % (BLOCK // 8))))
            blocks = counts.reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.int64)
            self._ones[plane] = np.concatenate([[0], np.cumsum(blocks)])
        return self._ones[plane]

    def _rank(self, plane: int, i: int) -> int:
        """Ones among the first i bits."""
        block = i // BLOCK
        rest = np.unpackbits(self._planes[plane][block * (BLOCK // 8) : (i + 7) // 8])
        return int(self._directory(plane)[block]) + int(rest[: i - block * BLOCK].sum())

    def _select(self, plane: int, bit: int, n: int) -> int:
        """Position of the n-th (from 0) bit of that value."""
        ones = self._directory(plane)
        before = ones if bit else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(before, n, side="right")) - 1
        start = block * (BLOCK // 8)
        bits = np.unpackbits(self._planes[plane][start : start + BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[n - int(before[block])])

    def __getitem__(self, i: int) -> int:
        value = 0
        for plane, zeros in enumerate(self.zeros):
            bit, ones = self._bit(plane, i), self._rank(plane, i)
            i = zeros + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the token's occurrences within [start, stop) lie below the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            first, last = self._rank(plane, start), self._rank(plane, stop)
            if token >> (len(self.zeros) - 1 - plane) & 1:
                start, stop = zeros + first, zeros + last
            else:
                start, stop = start - first, stop - last
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        first, last = self._range(token, start, self.length if stop is None else stop)
        return last - first

    def occurrences(self, token: int, start: int = 0, stop: int | None = None) -> Iterator[int]:
        """Positions of the token in ascending order."""
        for i in range(*self._range(token, start, self.length if stop is None else stop)):
            for plane in range(len(self.zeros) - 1, -1, -1):
                bit = token >> (len(self.zeros) - 1 - plane) & 1
                i = self._select(plane, bit, i - self.zeros[plane] if bit else i)
            yield i

    def ids(self) -> np.ndarray:
        """The whole sequence: the regroupings undone, from the last plane up."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        below = np.zeros(self.length, kind)
        for bit, plane in enumerate(range(len(self.zeros) - 1, -1, -1)):
            ones = np.unpackbits(self._planes[plane], count=self.length).view(bool)
            zeros, above = self.zeros[plane], np.empty_like(below)
            below[zeros:] |= kind(1 << bit)
            above[~ones], above[ones] = below[:zeros], below[zeros:]
            below = above
        return below


def write_shards(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0, shard_tokens: int = 2_000_000
) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the shards to ``path``.

    ``end_id`` closes each document; a null text is empty.  Rows that share a
    doc_id are kept, equal texts side by side.  A shard ends with the document that fills
    it.  Other columns are ignored; an empty table gives a table without shards.
    """

    def shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = encoder(ByteLevelEncoder, tokenizer_file)
        end = end_id.to_bytes(4, "little")
        part, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []

        def shard() -> tuple:
            matrix = WaveletMatrix.build(np.concatenate(ids))
            sizes = [len(i) for i in ids]
            return part, number, before, matrix.length, matrix.planes(), matrix.zeros, doc_ids, sizes

        filled = 0
        for doc_id, text in rows:
            doc_ids.append(doc_id)
            ids.append(np.frombuffer(encode(text or "") + end, "<u4").astype(np.uint32))
            filled += len(ids[-1])
            if filled >= shard_tokens:
                yield shard()
                number, before, filled, doc_ids, ids = number + 1, before + filled, 0, [], []
        if ids:
            yield shard()

    # Ranges are found from a sample of the keys, which must not hold whole texts.
    keys = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    map_rows(ordered, shards, SHARDS, rows_out=1).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards: doc_id, start (ids of all documents before it)
    and ids (little-endian unsigned 32-bit, with the end id)."""
    shards = spark.read.schema(SHARDS).parquet(path)
    # One row per written part, so this window stays small however large the corpus is.
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("part_start")
    )

    def opened(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first, tokens, planes, zeros, doc_ids, sizes in rows:
            ids = WaveletMatrix(planes, zeros, tokens).ids().astype("<u4")
            at = 0
            for doc_id, size in zip(doc_ids, sizes, strict=True):
                yield doc_id, first + at, ids[at : at + size].tobytes()
                at += size

    placed = shards.join(F.broadcast(offsets), "part").select(
        (F.col("part_start") + F.col("before")).alias("first"),
        "tokens", "planes", "zeros", "doc_ids", "doc_tokens",
    )
    return map_rows(placed, opened, "doc_id long, start long, ids binary")

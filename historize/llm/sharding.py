"""Shards of near equal size by a histogram sort.

Documents are ordered by a hash of their text, then by a hash of their id.  Where
one shard ends and the next begins is found by counting: the exact bytes below each
of some thousand candidate keys, added up over all partitions, show between which
two of them an end must lie, and the next count probes between those.  Only then do
the texts move, once, straight to the shard they belong to.

The hash mixes the documents of every shard, and copies of a text stay neighbours.
They are parted only where a whole group would leave two shards unequal.

Everything is a DataFrame expression.  The driver sees counts of candidate keys only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from historize.llm.tables import stored

#: Each count tells 2**_STEP candidate keys apart between two known ones.
_STEP = 12
#: Bits of each of a key's two hashes, the text's before the id's.
_BITS = 60


def _hash(column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - _BITS)


def size(text: str) -> Column:
    """Bytes of the text in UTF-8, and one that ends it."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The least key of every shard but the first.

    ``keys`` has text_key, id_key and size.  A splitter is settled once the bytes
    below it are within ``tolerance`` of a shard's share, or one row cannot be parted.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if not total:
        return []
    found: dict[int, int] = {}
    # What is known of a splitter: the first key of the range it lies in, and the bytes below.
    ranges = {total * i / shards: (0, 0) for i in range(1, shards)}
    unknown = 2 * _BITS
    while ranges:
        shifts = max(0, unknown - _BITS), min(unknown, _BITS)
        within = reduce(
            Column.__or__,
            [
                (F.shiftright("text_key", shifts[0]) == key >> _BITS >> shifts[0])
                & (F.shiftright("id_key", shifts[1]) == (key & (1 << _BITS) - 1) >> shifts[1])
                for key in {key for key, _ in ranges.values()}
            ],
        )
        parent, unknown = unknown, unknown - _STEP
        shifts = max(0, unknown - _BITS), min(unknown, _BITS)
        counts = (
            keys.where(within)
            .groupBy(F.shiftright("text_key", shifts[0]).alias("a"), F.shiftright("id_key", shifts[1]).alias("b"))
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        )
        # At most 2**_STEP rows for each range, however many documents there are.
        cells = sorted((r.a << shifts[0] + _BITS | r.b << shifts[1], r.bytes, r.rows) for r in counts.collect())
        for wanted, (start, below) in list(ranges.items()):
            for key, held, rows in cells:
                if key >> parent != start >> parent:
                    continue
                if below + held >= wanted:
                    break
                below += held
            off, splitter = min((wanted - below, key), (below + held - wanted, key + (1 << unknown)))
            if off <= tolerance * total / shards or rows == 1 or not unknown:
                found[wanted] = splitter
                del ranges[wanted]
            else:
                ranges[wanted] = key, below
    return [found[wanted] for wanted in sorted(found)]


def _reaches(splitter: int) -> Column:
    text_key, id_key = splitter >> _BITS, splitter & (1 << _BITS) - 1
    here = F.col("text_key")
    return (here > text_key) | ((here == text_key) & (F.col("id_key") >= id_key))


def write_shards(
    docs: DataFrame, path: str, shards: int = 8, tolerance: float = 0.001, file_bytes: int = 128 << 20
) -> None:
    """Write ``docs`` (doc_id, text) to ``path`` in ``shards`` folders of near equal bytes.

    The bytes of a shard differ from an equal share by no more than ``tolerance`` of
    it at either end, or by one document where that is larger.  A shard is spread
    over files of about ``file_bytes``, each sorted and written by a task of its own.
    A null text has no bytes.  Rows equal in both doc_id and text stay together.
    An empty table gives a table without rows.  Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", _hash("text").alias("text_key"), _hash("doc_id").alias("id_key"))
    keys = stored(keyed.select("text_key", "id_key", size("text").alias("size")), "shard-keys")
    splitters = _splitters(keys, shards, tolerance)
    files = 1 + (keys.agg(F.sum("size")).first()[0] or 0) // (shards * file_bytes)
    shard = reduce(Column.__add__, [_reaches(s).cast("int") for s in splitters], F.lit(0))
    # Which file: by the hash of the id, so that copies of one text do not fill a single file.
    placed = keyed.withColumns({"shard": shard, "file": F.pmod("id_key", F.lit(files)).cast("int")})
    (
        placed.repartitionById(shards * files, F.col("shard") * F.lit(files).cast("int") + F.col("file"))
        .sortWithinPartitions("text_key", "id_key")
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
        .select("doc_id", "text", "file", "place", "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its shard and its slot there, counted from 0 without gaps."""
    schema = "doc_id long, text string, file int, place long, shard int"
    rows = spark.read.schema(schema).parquet(path)
    # One row per file, some 24 bytes for every 128 MB of text: small enough to broadcast.
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "file").agg(F.count("*").alias("rows"))
    starts = files.select("shard", "file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    return rows.join(F.broadcast(starts), ["shard", "file"]).select(
        "doc_id", "text", "shard", (F.col("start") + F.col("place")).alias("slot")
    )

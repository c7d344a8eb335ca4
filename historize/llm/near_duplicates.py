"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature holds 64 MinHash values cut to 16 bits, four in each of 16 words of
64 bits.  Two signatures at a distance of up to 31 differing values have, by the
pigeonhole principle, a word with at most one differing value.  Each word is
therefore indexed four times, each time without one of its values, and every
pair within that distance meets under some key.  At a similarity of 0.75, 16
values differ on average, and more than 31 about once in 100,000 pairs.

Documents that meet are not paired all with all.  The members of each key are first
compared with one of them, and links are confirmed on the full sets of shingles.  That
one is the member that meets the most others under all its keys: among edited copies of
one text that is the text itself, or the copy closest to it, to which nearly all others
are linked.  Where a key then still holds separate groups, members of different groups
are compared with one another if they share one of their rarest shingles, as any two
sets so alike do.  So no link is missed, and texts that only have a common passage are
not paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from historize.llm.components import components
from historize.llm.shingles import mixed, run_hashes, word_hashes
from historize.llm.tables import batches, map_rows, stored, text_bytes

WORDS, LANES = 16, 4
FARTHEST = 2 * WORDS - 1
#: Shingles of which it is known that many texts have them; the others count as rare.
#: More would save comparisons; the groups are the same with any number.
COMMON = 200_000
_LANE = [0xFFFF << 16 * lane for lane in range(LANES)]
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 63, WORDS * LANES, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(0, 1 << 63, WORDS * LANES, np.uint64)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word runs, letters A-Z in lower case.

    A shorter text is one run as a whole; a text without words has none.
    """
    words = word_hashes((text or b"").lower().split())
    return np.unique(run_hashes(words, min(size, len(words)) or 1))


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 words of four 16-bit MinHash values each."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1000):
        hashes = np.multiply.outer(_FACTORS, shingles[at : at + 1000]) + _TERMS[:, None]
        np.minimum(least, hashes.min(axis=1), out=least)
    return mixed(least).astype("<u2").view("<i8")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _keys() -> Column:
    """The index keys of column ``signature``: each word without each of its values."""
    return F.array(
        *[
            F.xxhash64(
                F.lit(word * LANES + lane),
                F.col("signature")[word].bitwiseAND(F.lit(_signed(~_LANE[lane] & (1 << 64) - 1))),
            )
            for word in range(WORDS)
            for lane in range(LANES)
        ]
    )


def _distance(left: str, right: str) -> Column:
    """How many of the 64 values of two signatures differ."""
    first_bits = F.lit(0x0001000100010001)

    def differing(word: int) -> Column:
        either = F.col(left)[word].bitwiseXOR(F.col(right)[word])
        for reach in (8, 4, 2, 1):  # gathers the bits of each value in its first
            either = either.bitwiseOR(F.shiftrightunsigned(either, reach))
        return F.bit_count(either.bitwiseAND(first_bits))

    return reduce(Column.__add__, map(differing, range(WORDS)))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 75
) -> DataFrame:
    """Group documents linked by a similarity of their shingle sets.

    Two documents are linked if 100 * shared shingles >= ``similarity_percent`` *
    shingles in either.  Takes doc_id and text and returns one row per input row:
    doc_id, n_shingles, component_id (the least doc_id reachable over links, the
    document's own included) and kept (whether that is the document itself).  A
    text without words is linked with nothing.  Rows that share a doc_id are one
    document only where their texts are linked.  Other columns are ignored.
    """

    def signed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles = shingle_set(text, shingle_words)
            if len(shingles):
                node = _signed(xxhash.xxh3_64_intdigest(shingles))
                yield doc_id, len(shingles), node, signature(shingles)
            else:
                yield doc_id, 0, None, None

    texts = text_bytes(docs)
    found = stored(
        map_rows(texts, signed, "doc_id long, n_shingles long, node long, signature array<long>"),
        "signatures",
    )
    # A node is a distinct set of shingles; copies share one from the start.
    nodes = stored(
        found.where("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")),
        "nodes",
    )
    roots = _groups(texts, nodes, shingle_words, similarity_percent)
    labelled = (
        found.select("doc_id", "n_shingles", "node")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    least = labelled.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return labelled.join(least, "root", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _groups(texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The root of every node that any chain of links connects to another (node, root)."""
    indexed = nodes.select("node", F.explode(_keys()).alias("key"))
    met = indexed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    # A node has one row a key, 64 at most.
    others = F.sum("members").over(Window.partitionBy("node")).alias("others")
    meeting = stored(indexed.join(met, "key").select("node", "key", others), "meeting")

    sought = nodes.join(meeting.select("node").distinct(), "node", "left_semi").select("doc_id")
    wanted = meeting.select("node").distinct()

    def sets_of(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, text in rows:
            shingles = shingle_set(text, size)
            if len(shingles):
                yield _signed(xxhash.xxh3_64_intdigest(shingles)), shingles.tobytes()

    sets = stored(
        map_rows(
            texts.join(sought.distinct(), "doc_id", "left_semi"), sets_of, "node long, shingles binary"
        )
        .join(wanted, "node", "left_semi")
        .dropDuplicates(["node"])
        .join(nodes.select("node", "signature"), "node"),
        "shingle-sets",
    )

    def alike(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, left, right in rows:
            left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            both = len(np.intersect1d(left, right, assume_unique=True))
            if 100 * both >= percent * (len(left) + len(right) - both):
                yield a, b

    def confirmed(pairs: DataFrame) -> DataFrame:
        signatures = nodes.select("node", "signature")
        near = (
            pairs.join(signatures.toDF("a", "left"), "a")
            .join(signatures.toDF("b", "right"), "b")
            .where(_distance("left", "right") <= FARTHEST)
            .select("a", "b")
        )
        full = sets.select("node", "shingles")
        return map_rows(
            near.join(full.toDF("a", "left"), "a")
            .join(full.toDF("b", "right"), "b")
            .select("a", "b", "left", "right"),
            alike,
            "a long, b long",
        )

    groups = None
    apart = meeting.withColumn("root", F.col("node"))
    for first in (True, False):
        if first:
            centre = F.max(F.struct("others", F.xxhash64("node").alias("order"), "node", "root")).alias("centre")
            pairs = apart.join(apart.groupBy("key").agg(centre), "key")
            pairs = pairs.where("root <> centre.root").select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
        else:
            shared = _sharing_rare_shingles(sets, apart, percent)
            main = shared.groupBy("shingle").agg(F.max(F.struct("others", "root")).alias("main"))
            # Every pair of two groups has a member outside the shingle's main group.
            outside = shared.join(main, "shingle").where("root <> main.root")
            other = shared.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "size", "left")])
            # Where two sets share their first shingle, they share no more than follow in both.
            most = F.least("left", "other_left") * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
            pairs = outside.join(other, "shingle").where((F.col("root") != F.col("other_root")) & most)
            pairs = pairs.select(F.col("node").alias("a"), F.col("other_node").alias("b"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = stored(pairs, "candidates")
        links = stored(confirmed(pairs), "links")
        if groups is not None:  # what is known already counts as one link a node
            links = links.union(groups.toDF("a", "b"))
        groups = components(links)
        if first:
            labelled = meeting.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
            spread = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
            apart = stored(labelled.join(spread.where("low < high").select("key"), "key"), "apart")
            if apart.isEmpty():
                break
    return groups


def _common_shingles(sets: DataFrame) -> np.ndarray:
    """Up to COMMON shingles that many sets hold, from the rarest to the most common."""

    def repeated(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batches(rows, most_rows=5000):
            found = np.frombuffer(b"".join(s for (s,) in batch), "<i8")
            shingles, counts = np.unique(found, return_counts=True)
            often = counts > 1
            yield from zip(shingles[often].tolist(), counts[often].tolist(), strict=True)

    counts = map_rows(sets.select("shingles"), repeated, "shingle long, count long")
    top = counts.groupBy("shingle").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "shingle").limit(COMMON)
    return np.array([r.shingle for r in top.collect()][::-1], np.int64)


def _sharing_rare_shingles(sets: DataFrame, apart: DataFrame, percent: int) -> DataFrame:
    """The nodes of ``apart`` by each of their rarest shingles that another group's node has too.

    In any order of all shingles, two sets that share ``percent`` of them share one of
    the first that each would have to lose to share less.  ``size`` counts the shingles
    of a node, ``left`` those from this one on.
    """
    common = _common_shingles(sets)
    sorter = np.argsort(common)

    def rarest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, root, others, shingles in rows:
            shingles = np.frombuffer(shingles, "<i8")
            order = np.zeros(len(shingles), np.int64)
            if len(common):
                at = sorter[np.minimum(np.searchsorted(common, shingles, sorter=sorter), len(common) - 1)]
                order = np.where(common[at] == shingles, at + 1, 0)
            first = len(shingles) + (-percent * len(shingles)) // 100 + 1
            for at, shingle in enumerate(shingles[np.lexsort((shingles, order))[:first]].tolist()):
                yield shingle, node, root, others, len(shingles), len(shingles) - at

    nodes = apart.select("node", "root", "others").distinct().join(sets.select("node", "shingles"), "node")
    rare = map_rows(nodes, rarest, "shingle long, node long, root long, others long, size long, left long")
    rare = stored(rare, "rare-shingles")
    spread = rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return stored(rare.join(spread.where("low < high").select("shingle"), "shingle"), "shared-shingles")

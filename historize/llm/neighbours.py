"""Nearest neighbours by hierarchical navigable small-world graphs, one per shard.

Vectors are spread over shards of bounded size.  Each shard is a row of the index:
its distinct vectors, the ids that have each vector, and flat arrays of the
neighbours in every layer of its graph.  A query descends from the sparse top layer
to the full bottom one in every shard; the results of the shards are merged.

The nearness is the inner product.  Each vector gets one more component that makes
all of a shard equally long; then the nearest by distance are the nearest by inner
product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from historize.llm.tables import map_rows

INDEX = (
    "shard int, width int, ids array<array<long>>, vectors binary, layers array<int>, "
    "neighbours binary"
)


class Graph:
    """A navigable graph over the rows of ``points``.

    ``levels`` has the highest layer of each row; ``links[layer]`` has a row of
    neighbours for every point, filled up with -1.
    """

    def __init__(self, points: np.ndarray, levels: np.ndarray, links: list[np.ndarray]):
        self.points, self.levels, self.links = points, levels, links
        self.entry = int(levels.argmax()) if len(levels) else -1
        self._seen, self._turn = np.zeros(len(points), np.int64), 0

    @staticmethod
    def build(points: np.ndarray, links: int = 16, width: int = 48, seed: int = 5) -> Graph:
        """Insert the points one by one, linking each to ``links`` diverse near ones."""
        rng = np.random.default_rng(seed)
        levels = (-np.log(rng.random(len(points)) + 1e-12) / np.log(links)).astype(np.int32)
        top = int(levels.max(initial=0))
        arrays = [np.full((len(points), 2 * links), -1, np.int32) for _ in range(top + 1)]
        graph = Graph(points, levels, arrays)
        graph.entry = 0
        for new in range(1, len(points)):
            graph._insert(new, links, width)
        return graph

    def _insert(self, new: int, links: int, width: int) -> None:
        point, level, highest = self.points[new], int(self.levels[new]), int(self.levels[self.entry])
        near = [(float(self.points[self.entry] @ point), self.entry)]
        for layer in range(highest, level, -1):
            near = self._search(point, near, 1, layer)
        for layer in range(min(level, highest), -1, -1):
            near = self._search(point, near, width, layer)
            chosen = self._diverse(near, links)
            row = self.links[layer]
            row[new, : len(chosen)] = chosen
            for other in chosen:
                held = int(np.count_nonzero(row[other] >= 0))
                if held < row.shape[1]:
                    row[other, held] = new
                else:  # a full row keeps its most useful half
                    both = np.append(row[other], new)
                    likeness = self.points[both] @ self.points[other]
                    kept = self._diverse(list(zip(likeness.tolist(), both.tolist())), links)
                    row[other] = -1
                    row[other, : len(kept)] = kept
        if level > highest:
            self.entry = new

    def _diverse(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """The nearest points that are not nearer to one chosen before; then the nearest left."""
        near = sorted(near, reverse=True)
        if len(near) <= most:
            return [i for _, i in near]
        numbers = [i for _, i in near]
        points = self.points[numbers]
        among = (points @ points.T).tolist()
        chosen, left = [], []
        for at, (likeness, _) in enumerate(near):
            row = among[at]
            if len(chosen) == most:
                break
            for c in chosen:
                if row[c] >= likeness:
                    left.append(at)
                    break
            else:
                chosen.append(at)
        return [numbers[at] for at in chosen + left[: most - len(chosen)]]

    def _search(
        self, point: np.ndarray, start: list[tuple[float, int]], width: int, layer: int
    ) -> list[tuple[float, int]]:
        """The ``width`` nearest points found by following links from ``start``."""
        self._turn += 1
        seen, turn, points, links = self._seen, self._turn, self.points, self.links[layer]
        seen[[i for _, i in start]] = turn
        best = heapq.nlargest(width, start)
        heapq.heapify(best)
        ahead = [(-likeness, i) for likeness, i in start]
        heapq.heapify(ahead)
        while ahead:
            likeness, at = heapq.heappop(ahead)
            if -likeness < best[0][0] and len(best) >= width:
                break
            fresh = links[at]
            fresh = fresh[fresh >= 0]
            fresh = fresh[seen[fresh] != turn]
            if not len(fresh):
                continue
            seen[fresh] = turn
            found = points[fresh] @ point
            if len(best) >= width:
                better = found > best[0][0]
                fresh, found = fresh[better], found[better]
            for value, i in zip(found.tolist(), fresh.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (value, i))
                elif value > best[0][0]:
                    heapq.heapreplace(best, (value, i))
                else:
                    continue
                heapq.heappush(ahead, (-value, i))
        return best

    def nearest(self, point: np.ndarray, width: int) -> list[int]:
        """Rows of about the ``width`` points with the largest inner product."""
        near = [(float(self.points[self.entry] @ point), self.entry)]
        for layer in range(int(self.levels[self.entry]), 0, -1):
            near = self._search(point, near, 1, layer)
        return [i for _, i in self._search(point, near, width, 0)]


def _levelled(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component, so that all are equally long."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    rest = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is neither zero nor holds anything but numbers."""
    finite = F.forall(
        "embedding",
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))),
    )
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def build_index(vectors: DataFrame, neighbours: int = 20, shard_rows: int = 4000) -> DataFrame:
    """An index over all rows of ``vectors`` (vec_id, embedding), one row per shard.

    Equal vectors are one point of the graph.  Of their ids the ``neighbours`` + 1
    smallest are kept, as no query can return more.  Vectors that ``usable`` drops
    take no part.  All others must have the same number of components.
    """
    rows = usable(vectors)
    shards = max(1, -(-rows.count() // shard_rows))
    order = Window.partitionBy("embedding").orderBy("vec_id")
    smallest = (
        rows.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours + 1)
    )
    points = smallest.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))

    def indexed(key: tuple, table: pa.Table) -> pa.Table:
        ids = table.column("ids").to_pylist()
        order = sorted(range(len(ids)), key=ids.__getitem__)
        flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        found = flat.reshape(len(ids), -1)[order].astype(np.float32)
        graph = Graph.build(_levelled(found))
        return pa.Table.from_pydict(
            {
                "shard": pa.array([key[0].as_py()], pa.int32()),
                "width": pa.array([found.shape[1]], pa.int32()),
                "ids": pa.array([[ids[i] for i in order]], pa.list_(pa.list_(pa.int64()))),
                "vectors": pa.array([found.tobytes()], pa.binary()),
                "layers": pa.array([[a.shape[1] for a in graph.links]], pa.list_(pa.int32())),
                "neighbours": pa.array([b"".join(a.tobytes() for a in graph.links)], pa.binary()),
            }
        )

    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")
    # A graph takes long to build for its few bytes; a set number of partitions keeps shards in
    # tasks of their own, which adaptive execution would merge by size.
    spread = points.withColumn("shard", shard).repartition(shards, "shard")
    return spread.groupBy("shard").applyInArrow(indexed, INDEX)


def _opened(width: int, vectors: bytes, layers: list[int], neighbours: bytes) -> tuple[np.ndarray, Graph]:
    found = np.frombuffer(vectors, np.float32).reshape(-1, width)
    links, at = [], 0
    for wide in layers:
        size = 4 * wide * len(found)
        links.append(np.frombuffer(neighbours, np.int32, size // 4, at).reshape(-1, wide))
        at += size
    levels = np.zeros(len(found), np.int32)
    for layer, array in enumerate(links):
        levels[(array >= 0).any(axis=1)] = layer
    return found, Graph(_levelled(found), levels, links)


def search(
    index: DataFrame, queries: DataFrame, neighbours: int = 20, width: int = 100, block: int = 500
) -> DataFrame:
    """The nearest rows of the index to each row of ``queries`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision, nearest first and ties by vec_id.  A row is not its own neighbour.
    Queries go to the shards in blocks of ``block``; each shard returns its best.
    """
    blocks = (
        usable(queries)
        .distinct()
        .groupBy(F.expr(f"vec_id div {20 * block}").alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    )
    met = index.join(blocks)  # few rows on either side: shards and blocks of queries

    def found(rows: Iterator[tuple]) -> Iterator[tuple]:
        last, graph, vectors = None, None, None
        for shard, ids, packed, layers, links, wide, asked in rows:
            if shard != last:
                last, (vectors, graph) = shard, _opened(wide, packed, layers, links)
            for query in asked:
                own, vector = query["vec_id"], np.array(query["embedding"], np.float64)
                near = graph.nearest(np.append(vector, 0).astype(np.float32), width)
                scores = (vectors[near].astype(np.float64) * vector).sum(axis=1).tolist()
                best = [
                    (-score, i) for score, at in zip(scores, near) for i in ids[at] if i != own
                ]
                for score, i in heapq.nsmallest(neighbours, best):
                    yield own, i, -score

    results = map_rows(
        met.select("shard", "ids", "vectors", "layers", "neighbours", "width", "queries"),
        found,
        "query_id long, vec_id long, score double",
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        results.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )

"""Connected components of a graph that no single machine need hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from historize.llm.tables import stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them.

    Both ways, only larger neighbours are moved; else only smaller ones, together
    with the node itself.  Neighbours are never gathered: the least is an
    aggregate, joined back to the edges.
    """
    if both_ways:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = edges.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node that has an edge: columns node, root.

    ``edges`` has two long columns, a and b, in either order, repeats allowed.
    Alternates large-star and small-star steps until nothing changes, which takes
    about as many rounds as the logarithm of the longest path.
    """
    edges = stored(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "edges",
    )
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if summary == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = summary
        edges = stored(_stars(_stars(edges, both_ways=True), both_ways=False), "edges")

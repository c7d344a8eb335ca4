"""Small collections of texts, made up for the tests, with copies and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names that the operators use inside; a table may have such columns of its own.
EXTRA = ["node", "root", "key", "hash", "hashes", "range", "first", "last", "kept_id", "shard", "_repeated", "ids"]

ODD = [
    None,
    "",
    " \t\n ",
    "One",
    "one",
    "a b c d",
    "A B c d",
    "a b \x1c c\x0bd\x0ce",
    "café 中文 \U0001f600 ▁ x",
    "same " * 300,
]


def made_up(seed: int, count: int = 60, words: int = 150) -> list[str | None]:
    """Texts of which many are copies, near copies or share a passage, after the odd ones."""
    rnd = random.Random(seed)

    def fresh(n: int) -> list[str]:
        return [f"w{rnd.randrange(500)}" for _ in range(n)]

    passage = fresh(70)
    texts: list[str | None] = [*ODD, "same " * 300]
    bases: list[list[str]] = []
    for _ in range(count):
        kind = rnd.random()
        if kind < 0.45 or not bases:
            found = fresh(rnd.randrange(1, words))
        else:
            found = list(rnd.choice(bases))
            for _ in range(rnd.choice([0, 1, 3, 8])):
                found[rnd.randrange(len(found))] = f"w{rnd.randrange(500)}"
        if kind > 0.8:
            at = rnd.randrange(len(found) + 1)
            found = found[:at] + passage[rnd.randrange(15) :] + found[at:]
        bases.append(found)
        texts.append(rnd.choice([" ", "\n", "  "]).join(found))
    return texts


def table(spark: SparkSession, texts: list[str | None], first_id: int = -3) -> DataFrame:
    """The texts as documents with ids from ``first_id``, in several partitions, with ``EXTRA``."""
    rows = [(first_id + i, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return docs.select("*", *[F.lit("x").alias(name) for name in EXTRA])

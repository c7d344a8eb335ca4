"""From raw documents to packed training sequences, one stored stage at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from historize.llm import stages
from historize.llm.tables import documents, stored

#: Each stage takes (spark, docs, sf_dir) and works on all that the one before kept.
STAGES = [
    ("language", stages.known_language),
    ("quality", stages.good_quality),
    ("near_duplicates", stages.one_of_each_group),
    ("repeated_passages", stages.without_repeated_passages),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, writing and rereading each result as Parquet."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

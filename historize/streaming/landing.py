"""Structured Streaming over landing folders: raw landing and quarantine.

Upstream systems deliver Parquet files of the five sources as one folder per
delivery, ``<landing>/<name>/<delivery>/``.  Each source is read as a file stream with its declared
schema (no inference on every trigger), ``files_per_batch`` files per
micro-batch.  Both sinks are Spark's file sink, whose commit log makes every
micro-batch land exactly once: a restart from the same checkpoint location
resumes after the last committed batch and a batch cut off part-way is
redone without leaving duplicates visible to readers of the sink folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from historize.plans import curate
from historize.plans.lake import raw_copy, raw_partitioning
from historize.specs import SOURCE_NAMES, SOURCE_SCHEMAS


def landing_stream(spark: SparkSession, landing_dir: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """The deliveries of one source as a stream of its rows (a new delivery
    folder is picked up on the next trigger)."""
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing_dir.rstrip('/')}/{name}/*")
    )


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; a failed batch
    raises here, and the checkpoint lets the next start resume."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def land_raw(
    spark: SparkSession,
    landing_dir: str,
    raw_root: str,
    checkpoint_root: str,
    names=SOURCE_NAMES,
    files_per_batch: int = 1,
    timeout_s: float | None = None,
) -> None:
    """Append everything landed so far to the raw zone, one query per source,
    each until its landing folder is drained (``availableNow``), then stop.
    Dated tables are partitioned by day of DATE, as the batch raw copy is.  One task
    writes all rows that a micro-batch has for a day, so the number of files depends on
    the days and not on how many tasks read the batch."""
    queries = []
    for name in names:
        stream = raw_copy(landing_stream(spark, landing_dir, name, files_per_batch), name)
        days = raw_partitioning(name)
        if days:
            stream = stream.repartition(*days)
        writer = stream.writeStream.format("parquet").outputMode("append")
        if days:
            writer = writer.partitionBy(*days)
        queries.append(
            writer.option("checkpointLocation", f"{checkpoint_root}/raw_{name}")
            .trigger(availableNow=True)
            .queryName(f"raw_{name}")
            .start(f"{raw_root}/{name}")
        )
    for q in queries:
        run_to_end(q, timeout_s)


def quarantine(
    spark: SparkSession,
    landing_dir: str,
    rejects_path: str,
    checkpoint_dir: str,
    names=SOURCE_NAMES,
    files_per_batch: int = 1,
    timeout_s: float | None = None,
) -> None:
    """Append the rows with a NULL key or date of every landed source to the
    rejects table, the same rows and shape as the batch rejects step."""
    streams = {n: landing_stream(spark, landing_dir, n, files_per_batch) for n in names}
    rejects = curate.rejects(streams)
    query = (
        rejects.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .queryName("quarantine")
        .start(rejects_path)
    )
    run_to_end(query, timeout_s)


def landing_lag(sources: dict[str, DataFrame], raw: dict[str, DataFrame]) -> DataFrame:
    """How far each raw table is behind its source, by the newest landing time.

    Returns table_name, source_newest, raw_newest and lag_seconds, in whole seconds.  A
    source or raw table without rows has no newest time and no lag, but still a row.
    """
    newest = [
        df.agg(F.max("LOAD_TS").alias(column)).withColumn("table_name", F.lit(name))
        for column, tables in (("source_newest", sources), ("raw_newest", raw))
        for name, df in tables.items()
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), newest)
    found = rows.groupBy("table_name").agg(F.max("source_newest").alias("source_newest"), F.max("raw_newest").alias("raw_newest"))
    return found.withColumn("lag_seconds", F.timestamp_diff("SECOND", F.col("raw_newest"), F.col("source_newest")))

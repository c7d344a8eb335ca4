"""Readers for the five banking sources, with their declared schemas.

A source is read whole; a missing column or another type fails the run
rather than being coerced, so that a changed extract is noticed at the door.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historize.specs import SOURCE_NAMES, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source does not have its declared columns and types."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` with its declared columns in order, or raise ``SchemaMismatch``."""
    declared = SOURCE_SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"source {name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``{source_dir}/{name}.parquet``, checked."""
    return check_schema(spark.read.parquet(source_path(source_dir, name)), name)


def read_sources(spark: SparkSession, source_dir: str, names=SOURCE_NAMES) -> dict[str, DataFrame]:
    """Read the named sources (all five by default), each checked."""
    return {n: read_source(spark, source_dir, n) for n in names}


def landed_before(df: DataFrame, cutoff: str) -> DataFrame:
    """Rows that landed strictly before the cutoff timestamp."""
    return df.where(F.col("LOAD_TS") < F.lit(cutoff).cast("timestamp_ntz"))


def landed_from(df: DataFrame, cutoff: str) -> DataFrame:
    """Rows that landed at or after the cutoff timestamp."""
    return df.where(F.col("LOAD_TS") >= F.lit(cutoff).cast("timestamp_ntz"))


def landed_between(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that landed in [start, end)."""
    ts = F.col("LOAD_TS")
    return df.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))


def range_slice_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """WHERE clauses that split a numeric column into ``parts`` slices the way
    a partitioned JDBC read does: the bounds only set the stride, the first
    slice also takes NULL and everything below, the last everything above."""
    if parts <= 1 or upper - lower < parts:
        parts = max(1, min(parts, upper - lower))
    if parts <= 1:
        return ["1 = 1"]
    stride = upper // parts - lower // parts
    preds = []
    bound = lower
    for i in range(parts):
        lo = bound
        bound += stride
        if i == 0:
            preds.append(f"`{column}` < {bound} OR `{column}` IS NULL")
        elif i == parts - 1:
            preds.append(f"`{column}` >= {lo}")
        else:
            preds.append(f"`{column}` >= {lo} AND `{column}` < {bound}")
    return preds


def read_jdbc_range_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    parts: int,
    properties: dict[str, str],
) -> DataFrame:
    """Parallel extraction of a database table by numeric ranges: ``parts``
    concurrent queries, the bounds only dividing the work."""
    return spark.read.jdbc(
        url=url, table=table, column=column, lowerBound=lower, upperBound=upper,
        numPartitions=parts, properties=properties,
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Single-connection extraction of a small database table."""
    return spark.read.jdbc(url=url, table=table, properties=properties)

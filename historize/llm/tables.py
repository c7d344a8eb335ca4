"""Reading tables and applying per-text functions to them in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historize.session import checkpoint_root, work_root


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it as read back.

    The stored copy survives the loss of executors and cuts the lineage.
    """
    checkpoint_root(df.sparkSession)
    path = work_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    rows_out: int = 4000,
    bytes_out: int = 32 << 20,
) -> DataFrame:
    """Run ``function`` over all rows of each partition, as tuples, in batches.

    ``function`` gets one iterator a partition and may keep state between rows.
    Output goes out in batches of bounded rows and bytes.
    """
    types = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(types)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
            )

        def rows_in() -> Iterator[tuple]:
            for b in batches:
                for at in range(0, b.num_rows, 500):  # few rows as Python objects at a time
                    yield from zip(*(c.to_pylist() for c in b.slice(at, 500).columns), strict=True)

        rows, size = [], 0
        for row in function(rows_in()):
            rows.append(row)
            size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
            if len(rows) >= rows_out or size >= bytes_out:
                yield batch(rows)
                rows, size = [], 0
        if rows:
            yield batch(rows)

    return df.mapInArrow(run, types)


def batches(
    rows: Iterable[tuple], most_rows: int = 500, most_chars: int = 8 << 20
) -> Iterator[list[tuple]]:
    """Lists of consecutive rows, each bounded in rows and in the length of their texts."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if len(batch) >= most_rows or size >= most_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def filter_rows(
    df: DataFrame, columns: list[str], function: Callable[[list[tuple]], Iterable[bool]]
) -> DataFrame:
    """Keep the rows for which ``function``, given batches of ``columns``, says so.

    The batches are small, as what is computed for all words of a batch takes many times
    the memory of its texts."""

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in found:
            for at in range(0, b.num_rows, 50):
                part = b.slice(at, 50)
                rows = list(zip(*(part.column(c).to_pylist() for c in columns), strict=True))
                yield part.filter(pa.array(function(rows), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def text_bytes(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text as UTF-8 bytes, which Python then need not decode."""
    return df.select(F.col(key), F.col(text).cast("binary").alias(text))

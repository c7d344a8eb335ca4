"""Table storage: partitioned, bucketed and versioned writes.

No transactional table format is assumed.  A table that must never be seen
half-written is written to a new version folder and then made current by
replacing a small pointer file, which readers resolve first.  File-system
calls go through Hadoop's ``FileSystem`` API so that they work on any
cluster file system, not just the local disk.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from historize.session import work_root


class RunStopped(RuntimeError):
    """Raised on request after a named step, to model a run cut off part-way."""


class FileSystem:
    """Minimal Hadoop file-system access for commit markers and pointers."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_committed(self, path: str) -> bool:
        """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
        return self.exists(f"{path.rstrip('/')}/_SUCCESS")

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically: a temporary sibling, then one rename
        that replaces any earlier content in a single step."""
        fs = self._fs(path)
        target = self._path(path)
        tmp = self._path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        hadoop_fs = self._jvm.org.apache.hadoop.fs
        context = hadoop_fs.FileContext.getFileContext(target.toUri(), self._conf)
        options = self._spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context.rename(tmp, target, options)

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def fingerprint(self, paths: list[str]) -> str:
        """A digest of the paths' sizes and modification times: equal for the
        same unchanged inputs, different once any input is rewritten."""
        parts = []
        for p in paths:
            fs = self._fs(p)
            summary = fs.getContentSummary(self._path(p))
            status = fs.getFileStatus(self._path(p))
            parts.append(f"{p}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}")
        return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


_LEAST_PARTITION = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_settings = threading.Lock()
_changed: dict[str, tuple[int, str | None]] = {}


@contextmanager
def _with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a session setting for a while.  Uses may overlap: the first changes the
    setting and the last puts it back."""
    with _settings:
        users, before = _changed.get(name) or (0, spark.conf.get(name, None))
        if not users:
            spark.conf.set(name, value)
        _changed[name] = (users + 1, before)
    try:
        yield
    finally:
        with _settings:
            users, before = _changed.pop(name)
            if users > 1:
                _changed[name] = (users - 1, before)
            elif before is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before)


@contextmanager
def many_write_tasks(spark: SparkSession) -> Iterator[None]:
    """Let a small table that is written to many partition folders keep several
    tasks.  Adaptive execution would merge it into one, which creates folder
    after folder; large tables have many tasks either way."""
    with _with_setting(spark, _LEAST_PARTITION, "16k"):
        yield


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task that looks for the files of a table list many of its folders.
    Spark would start a task for every folder, and starting it takes far longer than
    listing a folder; a few tasks for each core keep all cores busy."""
    with _with_setting(spark, _LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism)):
        yield


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    mode: str = "overwrite",
) -> None:
    """Write ``df`` to ``path``.  Partitioned writes first rebalance on the
    partition columns, so each partition value lands in few files while
    adaptive execution still splits an oversized value.  Overwriting replaces
    the whole table, whatever the session says about single partitions."""
    if not partition_by:
        df.write.mode(mode).format(fmt).save(path)
        return
    with many_write_tasks(df.sparkSession):
        writer = df.hint("rebalance", *partition_by).write.mode(mode)
        writer = writer.option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).format(fmt).save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``, keeping all others."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def replace_partition(df: DataFrame, path: str, column: str, value: int | str, fmt: str = "parquet") -> None:
    """Make the rows of ``df`` with ``column`` = ``value`` the whole content of
    that partition; without such rows the partition is empty afterwards."""
    rows = df.where(F.col(column) == F.lit(value)).drop(column)
    rows.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{column}={value}")


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    write_table(df, path, partition_by, fmt, mode="append")


def read_table(
    spark: SparkSession, path: str | list[str], fmt: str = "parquet", schema: StructType | str | None = None
) -> DataFrame:
    """Read a stored table.  With its ``schema`` given, a partitioned table without
    any rows can be read too, and no file is opened to learn the columns."""
    reader = spark.read.format(fmt)
    with few_listing_tasks(spark):
        return (reader.schema(schema) if schema else reader).load(path)


def written_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct ``keys`` of ``rows``, written to a new folder and read back.

    Spark then knows how large they are.  Joined to a large table, the keys of a small
    batch are sent to that table's tasks and only the table's matching rows move on;
    keys too many for that are joined by a shuffle of both."""
    path = f"{work_root(rows.sparkSession, 'keys')}/keys"
    write_table(rows.select(*keys).distinct(), path)
    return read_table(rows.sparkSession, path)


def write_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    keys: list[str],
    buckets: int,
    sort_by: list[str] | None = None,
) -> None:
    """Store ``df`` as an external catalog table bucketed (and sorted) by
    ``keys``, so that later joins and aggregations on those keys read
    co-located buckets without a shuffle."""
    spark = df.sparkSession
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    writer = df.write.mode("overwrite").option("path", path).bucketBy(buckets, *keys)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.format("parquet").saveAsTable(table)


def save_catalog_table(
    df: DataFrame, table: str, path: str, partition_by: list[str] | None = None, mode: str = "overwrite"
) -> None:
    """Replace an external catalog table stored at ``path``."""
    spark = df.sparkSession
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    if not partition_by:
        df.write.mode(mode).option("path", path).format("parquet").saveAsTable(table)
        return
    with many_write_tasks(spark):
        writer = df.hint("rebalance", *partition_by).write.mode(mode).option("path", path)
        writer.partitionBy(*partition_by).format("parquet").saveAsTable(table)


def month_of(col: str):
    """First day of the column's month, a partition value without bounds."""
    return F.trunc(F.col(col), "month")


class VersionedStore:
    """Tables written as immutable versions and published together.

    ``write(name, df)`` stores one table of the pending version; it is
    skipped when that table already finished in an earlier attempt of the same
    version (its _SUCCESS marker exists) and redone otherwise, Spark's
    overwrite clearing any partial files.  ``publish()`` then makes the whole
    version current at once.  ``read(name)`` reads the pending version while
    it is being built and the current one otherwise, so other readers only
    ever see complete versions.
    """

    POINTER = "_CURRENT"

    def __init__(self, spark: SparkSession, root: str, version: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version
        self.fs = FileSystem(spark)

    def version_path(self, version: str | None = None) -> str:
        return f"{self.root}/v={version or self.version}"

    def table_path(self, name: str, version: str | None = None) -> str:
        return f"{self.version_path(version)}/{name}"

    def done(self, name: str) -> bool:
        return self.fs.is_committed(self.table_path(name))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> bool:
        """Write a table of the pending version; returns False when skipped."""
        if self.done(name):
            return False
        write_table(df, self.table_path(name), partition_by)
        return True

    def extend(self, name: str, rows: DataFrame, base: str) -> bool:
        """Write a table of the pending version that holds all rows of version ``base``
        and these new ``rows``.  Only the new ones are written: versions never change,
        so the earlier files serve both.  Returns False when skipped."""
        if self.done(name):
            return False
        self.fs.write_text(self._base_path(name, self.version), base)
        return self.write(name, rows)

    def _base_path(self, name: str, version: str) -> str:
        return f"{self.version_path(version)}/{name}.base"

    def _paths(self, name: str, version: str) -> list[str]:
        paths = [self.table_path(name, version)]
        while base := self.fs.read_text(self._base_path(name, version)):
            version = base.strip()
            paths.append(self.table_path(name, version))
        return paths

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self._paths(name, self.version))

    def publish(self) -> None:
        self.fs.write_text(f"{self.root}/_published/{self.version}", self.version)
        self.fs.write_text(f"{self.root}/{self.POINTER}", self.version)

    def is_published(self, version: str | None = None) -> bool:
        return self.fs.exists(f"{self.root}/_published/{version or self.version}")

    def current_version(self) -> str | None:
        text = self.fs.read_text(f"{self.root}/{self.POINTER}")
        return text.strip() if text else None

    def read_current(self, name: str) -> DataFrame:
        current = self.current_version()
        if current is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return read_table(self.spark, self._paths(name, current))

"""The lake path: raw copies, curated tables, rejects and gold tables,
rebuilt in full for one run date.

``run_lake`` writes every table as part of one immutable version and
publishes the version only when all tables are complete; each zone reads what
the previous zone wrote, so every gold table shares one surrogate key
assignment.  A restarted run with the same sources and run date resumes: the
tables that finished are kept, a table cut off part-way is rewritten, and
nothing is visible as current until the whole version is.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from historize.functions import effective_date
from historize.plans import curate, gold
from historize.specs import CURATED_COLUMNS, CURATED_TYPES, DATED_SOURCES, SOURCE_NAMES, SOURCE_SCHEMAS
from historize.sources.banking import check_schema
from historize.sources.storage import (
    FileSystem,
    RunStopped,
    VersionedStore,
    many_write_tasks,
    read_table,
    write_table,
)

RAW_DAY = "day"

CURATED_PARTITION = {
    "accounts": ["eff_date"],
    "account_details": ["eff_date"],
    "person": None,
    "person_profile": ["eff_date"],
    "person_iden": ["eff_date"],
}


def raw_copy(df: DataFrame, name: str) -> DataFrame:
    """A source as stored in the raw zone: unchanged, plus the day of DATE as
    the partition column of dated tables."""
    if name in DATED_SOURCES:
        return df.withColumn(RAW_DAY, effective_date("DATE"))
    return df


def raw_partitioning(name: str) -> list[str] | None:
    return [RAW_DAY] if name in DATED_SOURCES else None


def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw-zone table read back in its source shape."""
    stored = spark.createDataFrame([], SOURCE_SCHEMAS[name]).schema
    if name in DATED_SOURCES:
        stored = stored.add(RAW_DAY, DateType())
    return check_schema(read_table(spark, path, fmt, stored), name)


def read_curated(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A curated table read back with its declared column order and types."""
    columns = CURATED_COLUMNS[name]
    schema = ", ".join(f"{c} {CURATED_TYPES.get(c, 'string')}" for c in columns)
    return read_table(spark, path, schema=schema).select(*columns)


def ingest_raw(sources: dict[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Copy the sources unchanged into ``root/<name>``, dated tables partitioned
    by day, replacing earlier copies; returns table_name, source_rows and
    raw_rows counted from the source and from the copy read back."""
    spark = next(iter(sources.values())).sparkSession
    write_side_by_side(
        spark, {f"{root}/{n}": (raw_copy(df, n), raw_partitioning(n)) for n, df in sources.items()}, fmt
    )
    return copy_counts(
        {n: df for n, df in sources.items()},
        {n: read_raw(spark, f"{root}/{n}", n, fmt) for n in sources},
    )


def write_side_by_side(
    spark: SparkSession, tables: dict[str, tuple[DataFrame, list[str] | None]], fmt: str = "parquet"
) -> None:
    """Replace the table at each path by its rows, partitioned as given, all at a time."""
    with many_write_tasks(spark), ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda t: write_table(t[1][0], t[0], t[1][1], fmt), tables.items()))


def copy_counts(sources: dict[str, DataFrame], copies: dict[str, DataFrame]) -> DataFrame:
    """Row counts of each source and its copy; an empty table has a row too."""

    def counted(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(column)).withColumn("table_name", F.lit(name))

    parts = [counted(df, name, "source_rows") for name, df in sources.items()]
    parts += [counted(df, name, "raw_rows") for name, df in copies.items()]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return union.groupBy("table_name").agg(
        F.max("source_rows").alias("source_rows"), F.max("raw_rows").alias("raw_rows")
    )


def lake_version(sources: dict[str, DataFrame], as_of) -> str:
    """Version name of a lake run: the run date and a fingerprint of the
    source files, so a restart with unchanged sources resumes the same version."""
    spark = next(iter(sources.values())).sparkSession
    files = sorted({f for df in sources.values() for f in df.inputFiles()})
    return f"{as_of}-{FileSystem(spark).fingerprint(files)}"


LAKE_STEPS = (
    *[f"raw/{n}" for n in SOURCE_NAMES],
    *[f"curated/{n}" for n in SOURCE_NAMES],
    "curated/rejects",
    "gold/dim_person",
    "gold/dim_account",
    "gold/dim_person_iden",
    "gold/bridge_person_account",
    "gold/fact_account_snapshot",
)


def run_lake(
    sources: dict[str, DataFrame],
    root: str,
    as_of,
    stop_after: str | None = None,
) -> DataFrame:
    """Full lake refresh for one run date; returns the fact as written with
    the business keys (person_id, acc_no) of the versions it points to.

    Steps that do not need one another run side by side.  ``stop_after`` names a
    step of ``LAKE_STEPS``; the run raises ``RunStopped`` once that step and its
    companions are done, leaving the version unpublished, as a stopped run would.
    """
    spark = next(iter(sources.values())).sparkSession
    store = VersionedStore(spark, root, lake_version(sources, as_of))

    def together(*steps) -> None:
        def written(name: str, build, partition_by=None) -> None:
            if not store.done(name):
                store.write(name, build(), partition_by)

        with many_write_tasks(spark), ThreadPoolExecutor(len(steps)) as pool:
            list(pool.map(lambda step: written(*step), steps))
        if stop_after in [name for name, *_ in steps]:
            raise RunStopped(stop_after)

    together(*[(f"raw/{n}", lambda n=n: raw_copy(sources[n], n), raw_partitioning(n)) for n in SOURCE_NAMES])
    raw = {n: read_raw(spark, store.table_path(f"raw/{n}"), n) for n in SOURCE_NAMES}

    together(
        *[(f"curated/{n}", lambda n=n: curate.CURATORS[n](raw[n]), CURATED_PARTITION[n]) for n in SOURCE_NAMES],
        ("curated/rejects", lambda: curate.rejects(raw)),
    )
    cur = {n: read_curated(spark, store.table_path(f"curated/{n}"), n) for n in SOURCE_NAMES}

    together(
        ("gold/dim_person", lambda: gold.dim_person(cur["person_profile"])),
        ("gold/dim_account", lambda: gold.dim_account(cur["accounts"], cur["account_details"])),
    )
    persons = store.read("gold/dim_person")
    accounts = store.read("gold/dim_account")
    together(
        ("gold/dim_person_iden", lambda: gold.dim_person_iden(cur["person_iden"], persons)),
        ("gold/bridge_person_account", lambda: gold.bridge(cur["person"], persons, accounts, distinct=False)),
    )
    bridge_df = store.read("gold/bridge_person_account")
    together(
        (
            "gold/fact_account_snapshot",
            lambda: gold.fact_snapshot(bridge_df, persons, accounts, as_of),
            ["snapshot_date"],
        )
    )
    store.publish()
    return lake_fact_with_keys(spark, store)


def lake_fact_with_keys(spark: SparkSession, store: VersionedStore) -> DataFrame:
    """The published fact with person_id and acc_no of the versions it points to."""
    fact = store.read_current("gold/fact_account_snapshot")
    persons = store.read_current("gold/dim_person").select("person_sk", "person_id")
    accounts = store.read_current("gold/dim_account").select("account_sk", "acc_no")
    return fact.join(persons, "person_sk").join(accounts, "account_sk").select(
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.col("date_sk").cast("int").alias("date_sk"),
        "person_sk", "account_sk", "status_flag", "person_id", "acc_no",
    )


def rebuild_zones(spark: SparkSession, root: str, as_of) -> DataFrame:
    """Rebuild the curated and gold zones under ``root`` from its ORC raw zone alone.

    Reads ``root/raw/<name>`` (see ``ingest_raw``) and replaces ``root/curated/<name>``,
    ``root/curated/rejects`` and ``root/gold/<name>`` in place, whether or not the raw
    zone changed since they were written: a corrected rule reaches every table.  The
    raw zone is only read, so a rebuild that was stopped can simply be started again.
    Returns zone, table_name and row_count of each rebuilt table as read back.
    """
    return write_zones({n: read_raw(spark, f"{root}/raw/{n}", n, "orc") for n in SOURCE_NAMES}, root, as_of)


def write_zones(
    raw: dict[str, DataFrame], root: str, as_of, partitioning: dict[str, list[str] | None] = CURATED_PARTITION
) -> DataFrame:
    """Replace the curated and gold zones under ``root`` by those of ``raw``; see ``rebuild_zones``.

    ``partitioning`` names the partition columns of curated tables, if they have any."""
    spark = next(iter(raw.values())).sparkSession
    curated, gold_zone = f"{root}/curated", f"{root}/gold"
    tables = {f"{curated}/{n}": (curate.CURATORS[n](raw[n]), partitioning.get(n)) for n in SOURCE_NAMES}
    write_side_by_side(spark, tables | {f"{curated}/rejects": (curate.rejects(raw), None)})

    cur = {n: read_curated(spark, f"{curated}/{n}", n) for n in SOURCE_NAMES}
    persons_path, accounts_path = f"{gold_zone}/dim_person", f"{gold_zone}/dim_account"
    dims = {
        persons_path: (gold.dim_person(cur["person_profile"]), None),
        accounts_path: (gold.dim_account(cur["accounts"], cur["account_details"]), None),
    }
    write_side_by_side(spark, dims)
    persons, accounts = read_table(spark, persons_path), read_table(spark, accounts_path)
    bridge_path, fact_path = f"{gold_zone}/bridge_person_account", f"{gold_zone}/fact_account_snapshot"
    tied = {
        f"{gold_zone}/dim_person_iden": (gold.dim_person_iden(cur["person_iden"], persons), None),
        bridge_path: (gold.bridge(cur["person"], persons, accounts, distinct=False), None),
    }
    write_side_by_side(spark, tied)
    fact = gold.fact_snapshot(read_table(spark, bridge_path), persons, accounts, as_of)
    write_table(fact, fact_path, ["snapshot_date"])

    # A partitioned table without rows has no file to learn its columns from.
    stored = {path: read_table(spark, path, schema=df.schema) for path, (df, _) in (tables | dims | tied).items()}
    stored |= {f"{curated}/rejects": read_table(spark, f"{curated}/rejects"), fact_path: read_table(spark, fact_path, schema=fact.schema)}
    counts = []
    for path, df in stored.items():
        zone, name = path.rsplit("/", 2)[1:]
        counts.append(df.agg(F.count("*").alias("row_count")).select(F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the lake's current version (e.g. 'gold/dim_person')."""
    return VersionedStore(spark, root, "").read_current(name)

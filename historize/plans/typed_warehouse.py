"""The typed warehouse: six catalog tables with declared types, widths and
defaults, filled for the first time from the gold tables.

Rows that break a declared constraint are refused before they reach a table and
kept in a quarantine with every reason.  Tables are filled parents first, so a
row that points at a refused row is refused too.  All tables are filled under
temporary names and take their final ones only when the last is complete, so a
load that stops part-way leaves the tables of the earlier load in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VarcharType

from historize.session import checkpoint_root
from historize.specs import (
    RANGE_HIGH,
    RANGE_LOW,
    WAREHOUSE_DEFAULTS,
    WAREHOUSE_PARTITIONS,
    WAREHOUSE_REFERENCES,
    WAREHOUSE_TABLES,
)

QUARANTINE = "refused_rows"
QUARANTINE_COLUMNS = "table_name STRING, reasons ARRAY<STRING>, record STRING"
_REASONS = "refusal_reasons"


def create_table(spark: SparkSession, table: str, name: str, path: str) -> None:
    """Create catalog table ``table`` with the declared columns of ``name``, stored at ``path``."""
    columns = [
        f"{column} {kind.simpleString()}"
        + (f" DEFAULT {WAREHOUSE_DEFAULTS[column]}" if column in WAREHOUSE_DEFAULTS else "")
        for column, kind in WAREHOUSE_TABLES[name].items()
    ]
    days = WAREHOUSE_PARTITIONS.get(name)
    parted = f"PARTITIONED BY ({', '.join(days)})" if days else ""
    spark.sql(f"CREATE TABLE {table} ({', '.join(columns)}) USING PARQUET {parted} LOCATION '{path}'")


def with_reasons(rows: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The declared columns of ``rows`` and an array of all reasons to refuse a row.

    ``parents`` holds the loaded tables that ``name`` refers to; their keys are unique.
    """
    columns = WAREHOUSE_TABLES[name]
    reasons = [F.when(F.col(c).isNull(), f"{c} is missing") for c in columns]
    reasons += [
        F.when(F.char_length(c) > kind.length, f"{c} is longer than {kind.length} characters")
        for c, kind in columns.items()
        if isinstance(kind, VarcharType)
    ]
    if "start_date" in columns:
        inside = F.col("start_date").between(F.lit(RANGE_LOW), F.lit(RANGE_HIGH))
        reasons.append(F.when(~inside, f"start_date is outside {RANGE_LOW} to {RANGE_HIGH}"))
    rows = rows.select(*columns)
    for key, parent in WAREHOUSE_REFERENCES.get(name, {}).items():
        known = parents[parent].select(key, F.lit(True).alias(f"_known_{key}"))
        rows = rows.join(known, key, "left")
        lost = F.col(key).isNotNull() & F.col(f"_known_{key}").isNull()
        reasons.append(F.when(lost, f"{key} is not in {parent}"))
    return rows.select(*columns, F.array_compact(F.array(*reasons)).alias(_REASONS))


def initial_load(spark: SparkSession, tables: dict[str, DataFrame], database: str, root: str) -> DataFrame:
    """Create the six typed tables in ``database`` from ``tables`` and quarantine refused rows.

    ``tables`` has the rows of each table by its name.  Files go below ``root``, a
    folder of this load alone; a later load with a folder of its own replaces the
    tables.  Returns table_name, loaded_rows and refused_rows, counted in the stored
    tables; an empty table has a row of zeros.
    """
    checkpoint_root(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def pending(name: str) -> str:
        return f"{database}.{name}__loading"

    def replaced(name: str) -> None:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"ALTER TABLE {pending(name)} RENAME TO {database}.{name}")

    for name in (*WAREHOUSE_TABLES, QUARANTINE):
        spark.sql(f"DROP TABLE IF EXISTS {pending(name)}")  # left by a load that was stopped
    spark.sql(f"CREATE TABLE {pending(QUARANTINE)} ({QUARANTINE_COLUMNS}) USING PARQUET LOCATION '{root}/{QUARANTINE}'")
    for name, columns in WAREHOUSE_TABLES.items():  # parents come before what refers to them
        create_table(spark, pending(name), name, f"{root}/{name}")
        parents = {p: spark.table(pending(p)) for p in WAREHOUSE_REFERENCES.get(name, {}).values()}
        judged = with_reasons(tables[name], name, parents).checkpoint(eager=True)
        accepted = judged.where(F.size(_REASONS) == 0)
        kinds = {c: "string" if isinstance(kind, VarcharType) else kind for c, kind in columns.items()}
        accepted.select(*[F.col(c).cast(kind) for c, kind in kinds.items()]).write.insertInto(pending(name))
        judged.where(F.size(_REASONS) > 0).select(
            F.lit(name).alias("table_name"), _REASONS, F.to_json(F.struct(*columns)).alias("record")
        ).write.insertInto(pending(QUARANTINE))
    for name in (*WAREHOUSE_TABLES, QUARANTINE):
        replaced(name)

    one = F.lit(1).cast("long")
    loaded = [
        spark.table(f"{database}.{name}").select(F.lit(name).alias("table_name"), one.alias("loaded"), (one - 1).alias("refused"))
        for name in WAREHOUSE_TABLES
    ]
    refused = spark.table(f"{database}.{QUARANTINE}").select("table_name", (one - 1).alias("loaded"), one.alias("refused"))
    names = spark.createDataFrame([(n, 0, 0) for n in WAREHOUSE_TABLES], "table_name string, loaded long, refused long")
    return (
        reduce(DataFrame.unionByName, [*loaded, refused, names])
        .groupBy("table_name")
        .agg(F.sum("loaded").alias("loaded_rows"), F.sum("refused").alias("refused_rows"))
    )

"""An audit log of lake loads: what became of every source row.

A row is rejected (NULL key or date), a repeat of another one once curated, left out
of the gold tables because its join finds no partner, or used.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historize.plans.gold import account_versions, person_versions
from historize.plans.model import BankingModel
from historize.session import work_root
from historize.sources.storage import read_table, replace_partition
from historize.specs import CURATED_DEDUP, DATED_SOURCES, SOURCE_NAMES

METRICS = ("source_rows", "rejected_rows", "repeated_rows", "unused_rows", "used_rows")
LOG_SCHEMA = "table_name string, " + ", ".join(f"{c} long" for c in METRICS) + ", run_id string"


def usable(curated: DataFrame, name: str) -> DataFrame:
    """Curated rows with their keys and date, which ``curate.rejects`` does not list."""
    needed = {"person_id", "acc_no"}.intersection(curated.columns)
    needed |= {"eff_date"} if name in DATED_SOURCES else set()
    return curated.dropna(subset=sorted(needed))


def load_metrics(m: BankingModel) -> DataFrame:
    """One row per source: source_rows, and into which outcome each of them fell."""
    curated = {
        name: usable(df, name)
        for name, df in zip(SOURCE_NAMES, (m.accounts, m.account_details, m.links, m.profile, m.iden), strict=True)
    }
    days = {name: curated[name].select("acc_no", "eff_date").distinct() for name in ("accounts", "account_details")}
    persons = person_versions(curated["person_profile"]).groupBy("person_id").agg(F.min("start_date").alias("_since"))
    versioned = account_versions(curated["accounts"], curated["account_details"]).select("acc_no").distinct()
    # Versions follow one another without a gap, so any day from a person's first one on is covered.
    covered = curated["person_iden"].join(persons, "person_id").where(F.col("eff_date") >= F.col("_since"))
    used = {
        "accounts": curated["accounts"].join(days["account_details"], ["acc_no", "eff_date"], "left_semi"),
        "account_details": curated["account_details"].join(days["accounts"], ["acc_no", "eff_date"], "left_semi"),
        "person": curated["person"].join(persons, "person_id", "left_semi").join(versioned, "acc_no", "left_semi"),
        "person_profile": curated["person_profile"],
        "person_iden": covered,
    }

    def counted(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.agg(F.count("*").alias(column)).withColumn("table_name", F.lit(name))

    parts = []
    for name in SOURCE_NAMES:
        parts += [
            counted(m.sources[name], name, "source_rows"),
            counted(m.rejects.where(F.col("source") == name), name, "rejected_rows"),
            counted(curated[name].select(*CURATED_DEDUP[name]), name, "distinct_rows"),
            counted(used[name], name, "used_rows"),
        ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = rows.groupBy("table_name").agg(
        *[F.max(c).alias(c) for c in ("source_rows", "rejected_rows", "distinct_rows", "used_rows")]
    )
    return totals.select(
        "table_name",
        "source_rows",
        "rejected_rows",
        (F.col("source_rows") - F.col("rejected_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("distinct_rows") - F.col("used_rows")).alias("unused_rows"),
        "used_rows",
    )


def log_load(metrics: DataFrame, log_path: str, run_id: str) -> None:
    """Add a run's metrics to the log; a run logged again replaces its own rows only."""
    replace_partition(metrics.withColumn("run_id", F.lit(run_id)), log_path, "run_id", run_id)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return read_table(spark, log_path, schema=LOG_SCHEMA)


def load_audited(spark: SparkSession, source_dir: str, log_path: str | None = None, run_id: str | None = None) -> DataFrame:
    """What became of every source row, as added to the log at ``log_path``
    (by default a new one below the session's shared folder) under ``run_id``
    (by default the time of the run)."""
    log_path = log_path or work_root(spark, "load-log")
    run_id = run_id or f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%f}"
    log_load(load_metrics(BankingModel(spark, source_dir)), log_path, run_id)
    return read_log(spark, log_path).where(F.col("run_id") == run_id).drop("run_id")

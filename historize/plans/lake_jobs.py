"""Runnable lake jobs: each takes a session and the folder holding the five
source tables (``accounts.parquet`` ...) and returns a DataFrame.

Jobs that the model requires to store a table write it under a fresh folder
below the session's checkpoint root and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historize.plans import curate, gold
from historize.plans.lake import (
    CURATED_PARTITION,
    RunStopped,
    ingest_raw,
    read_curated,
    run_lake,
)
from historize.plans.model import BankingModel
from historize.session import work_root
from historize.sources.banking import range_slice_predicates, read_source, read_sources
from historize.sources.storage import (
    read_table,
    replace_partitions,
    save_catalog_table,
    write_bucketed,
    write_table,
)

AS_OF = "2026-06-30"


def _stored(spark: SparkSession, df: DataFrame, purpose: str, partition_by=None) -> DataFrame:
    path = f"{work_root(spark, purpose)}/{purpose}"
    write_table(df, path, partition_by)
    return read_table(spark, path)


def _curated_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    df = curate.CURATORS[name](read_source(spark, source_dir, name))
    path = f"{work_root(spark, 'curated')}/{name}"
    write_table(df, path, CURATED_PARTITION[name])
    return read_curated(spark, path, name)


def curated_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated account status rows, written partitioned by eff_date."""
    return _curated_job(spark, source_dir, "accounts")


def curated_account_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated account type rows, written partitioned by eff_date."""
    return _curated_job(spark, source_dir, "account_details")


def curated_person_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated person-to-account links, written unpartitioned."""
    return _curated_job(spark, source_dir, "person")


def curated_person_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated person name rows, written partitioned by eff_date."""
    return _curated_job(spark, source_dir, "person_profile")


def curated_person_iden(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated identifiers, written partitioned by eff_date."""
    return _curated_job(spark, source_dir, "person_iden")


def curated_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows with a NULL key or date, written to the rejects table."""
    return _stored(spark, curate.rejects(read_sources(spark, source_dir)), "rejects")


def _publish(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    root = work_root(spark, "gold")
    save_catalog_table(df, f"gold.{name}", f"{root}/{name}", partition_by)
    return spark.table(f"gold.{name}")


def gold_dim_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 person dimension, published as gold.dim_person."""
    return _publish(spark, BankingModel(spark, source_dir).dim_person, "dim_person")


def gold_dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 account dimension, published as gold.dim_account."""
    return _publish(spark, BankingModel(spark, source_dir).dim_account, "dim_account")


def account_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each status or type change per account with its old and new value and
    the day it took effect, read off the Type 2 account dimension."""
    return gold.account_changes(BankingModel(spark, source_dir).dim_account)


def gold_dim_person_iden(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifier history by person version, published as gold.dim_person_iden."""
    return _publish(spark, BankingModel(spark, source_dir).dim_person_iden, "dim_person_iden")


def gold_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge of current person and account versions, published."""
    return _publish(spark, BankingModel(spark, source_dir).bridge, "bridge_person_account")


def gold_fact(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Snapshot fact for one run date, published partitioned by snapshot_date."""
    fact = BankingModel(spark, source_dir).fact(as_of)
    out = _publish(spark, fact, "fact_account_snapshot", ["snapshot_date"])
    return out.select("snapshot_date", "date_sk", "person_sk", "account_sk", "status_flag")


def holders_on_date(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Who holds which account on a date and whether it is active, by business keys."""
    m = BankingModel(spark, source_dir)
    return gold.accounts_on_date(m.bridge, m.dim_person, m.dim_account, as_of)


def person_versions_on(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The person name version valid on a date, per person."""
    return gold.person_valid_at(BankingModel(spark, source_dir).dim_person, as_of)


def account_versions_on(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The account status and type version valid on a date, per account."""
    return gold.account_valid_at(BankingModel(spark, source_dir).dim_account, as_of)


def current_person_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifiers recorded under each person's current version."""
    m = BankingModel(spark, source_dir)
    return gold.identifiers_current(m.dim_person_iden, m.dim_person)


def unmatched_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifiers no person version covers, written as a table."""
    m = BankingModel(spark, source_dir)
    return _stored(spark, gold.iden_unmatched(m.iden, m.dim_person), "iden_unmatched")


def aligned_account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions opened by a status or a type change on any day."""
    m = BankingModel(spark, source_dir)
    return gold.dim_account_aligned(m.accounts, m.account_details)


MONTH_END_FIRST = dt.date(2025, 1, 31)
HISTORY_FIRST = dt.date(2020, 1, 31)
LAST_RUN = dt.date(2026, 6, 30)


def month_end_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily snapshot rule at each month end of 2025-01 .. 2026-06 over one
    bridge of current versions, written partitioned by snapshot_date."""
    m = BankingModel(spark, source_dir)
    dates = gold.month_ends(MONTH_END_FIRST, LAST_RUN)
    fact = gold.fact_month_ends(m.bridge, m.dim_person, m.dim_account, dates)
    return _stored(spark, fact, "fact_month_ends", ["snapshot_date"]).select(
        F.col("snapshot_date").cast("date"), "date_sk", "person_sk", "account_sk", "status_flag"
    )


RANGE_FIRST = dt.date(2026, 4, 1)


def daily_snapshot_range(
    spark: SparkSession, source_dir: str, first: dt.date = RANGE_FIRST, last: dt.date = LAST_RUN
) -> DataFrame:
    """Daily snapshot facts for every day of a range (by default the quarter
    ending on the last run date) from one warehouse state, written
    partitioned by date_sk as the warehouse fact is."""
    m = BankingModel(spark, source_dir)
    fact = gold.fact_day_range(m.bridge, m.dim_person, m.dim_account, first, last)
    return _stored(spark, fact, "fact_snapshot_range", ["date_sk"]).select(
        F.col("snapshot_date").cast("date"), F.col("date_sk").cast("int"), "person_sk", "account_sk", "status_flag"
    )


def historical_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """True month-end history 2020-01 .. 2026-06: links resolved to the versions
    valid on each date, written partitioned by snapshot_date."""
    m = BankingModel(spark, source_dir)
    dates = gold.month_ends(HISTORY_FIRST, LAST_RUN)
    fact = gold.fact_history(m.links, m.dim_person, m.dim_account, dates)
    return _stored(spark, fact, "fact_history", ["snapshot_date"]).select(
        F.col("snapshot_date").cast("date"), "date_sk", "person_sk", "account_sk", "status_flag"
    )


BUCKETS = 16


def bucketed_account_observations(spark: SparkSession, source_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Every same-day status and type combination, read from the two curated
    tables stored bucketed (and sorted) by acc_no into the same number of
    buckets, so the join reads co-located buckets."""
    m = BankingModel(spark, source_dir)
    root = work_root(spark, "bucketed")
    write_bucketed(m.accounts, "curated.accounts_by_acc", f"{root}/accounts", ["acc_no"], buckets, ["acc_no", "eff_date"])
    write_bucketed(m.account_details, "curated.account_details_by_acc", f"{root}/account_details", ["acc_no"], buckets, ["acc_no", "eff_date"])
    s = spark.table("curated.accounts_by_acc")
    t = spark.table("curated.account_details_by_acc")
    return gold.all_same_day_pairs(s, t)


def raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the five sources into a raw zone, dated tables partitioned by day."""
    return ingest_raw(read_sources(spark, source_dir), work_root(spark, "raw"))


def staged_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the five typed staging tables; returns their row counts."""
    root = work_root(spark, "staging")
    staged = curate.stage(read_sources(spark, source_dir))
    counts = None
    for name, df in staged.items():
        write_table(df, f"{root}/{name}")
        c = read_table(spark, f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        c = c.select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def account_range_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two account sources as extracted in 20 ACC_NO slices between 1 and
    999999, one filtered scan a slice.  The bounds only divide the work: the first
    slice also takes NULL and lower keys, the last all higher ones, so every row
    arrives once.  ``read_jdbc_range_partitioned`` reads a database the same way."""
    parts = []
    for name, value in (("accounts", "STATUS"), ("account_details", "TYPE")):
        df = read_source(spark, source_dir, name).select(
            F.lit(name).alias("source"), "ACC_NO", "DATE", F.col(value).alias("value"), "LOAD_TS"
        )
        parts += [df.where(rule) for rule in range_slice_predicates("ACC_NO", 1, 999999, 20)]
    return reduce(DataFrame.unionByName, parts)


def lake_run(spark: SparkSession, source_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """Full lake refresh for one run date; returns the fact with business keys.

    Each run under the same ``root`` takes the place of the one before; without a
    root the run gets a folder of its own below the session's shared folder."""
    return run_lake(read_sources(spark, source_dir), root or work_root(spark, "lake"), as_of)


def lake_run_after_stop(spark: SparkSession, source_dir: str, as_of: str = AS_OF, stop_after: str = "gold/dim_account") -> DataFrame:
    """A lake run stopped after one of its writes, then started again; ends
    with the tables of one uninterrupted run."""
    sources = read_sources(spark, source_dir)
    root = work_root(spark, "lake")
    try:
        run_lake(sources, root, as_of, stop_after=stop_after)
    except RunStopped:
        pass
    return run_lake(sources, root, as_of)


def dims_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the three gold dimensions partitioned by the month of start_date
    (no bounds); returns rows per table and month, read back."""
    m = BankingModel(spark, source_dir)
    root = work_root(spark, "dims_by_month")
    out = None
    for name, df in (("dim_person", m.dim_person), ("dim_account", m.dim_account), ("dim_person_iden", m.dim_person_iden)):
        write_table(df.withColumn("month", F.trunc("start_date", "month")), f"{root}/{name}", ["month"])
        back = read_table(spark, f"{root}/{name}").select(
            F.lit(name).alias("table_name"), F.col("month").cast("date").alias("month")
        )
        out = back if out is None else out.unionByName(back)
    return out.groupBy("table_name", "month").agg(F.count(F.lit(1)).alias("rows"))


FACT_DAYS = ("2026-04-30", "2026-05-31", "2026-06-30")


def fact_by_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write three snapshot days into a fact partitioned by date_sk, then the
    last day again; each write replaces only its own partition."""
    m = BankingModel(spark, source_dir)
    path = f"{work_root(spark, 'fact_by_date_key')}/fact"
    for day in (*FACT_DAYS, FACT_DAYS[-1]):
        day_rows = m.fact(day).drop("snapshot_date")
        replace_partitions(day_rows, path, ["date_sk"])
    back = read_table(spark, path)
    return back.groupBy(F.col("date_sk").cast("int").alias("date_sk")).agg(F.count(F.lit(1)).alias("rows"))


"""Runnable warehouse jobs over the five source tables in a folder.

The incremental jobs split the sources by landing time: the state is built
from rows landed before a cutoff, and the rows landed at or after it are the
batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historize.plans import gold, typed_warehouse
from historize.plans import warehouse as wh
from historize.plans.model import BankingModel
from historize.session import work_root
from historize.sources.banking import landed_between, landed_from, read_sources
from historize.sources.storage import VersionedStore, read_table, write_table
from historize.specs import DIM_ACCOUNT_COLUMNS, DIM_PERSON_COLUMNS

CUTOFF = "2025-01-01 00:00:00"
AS_OF = "2026-06-30"
LAST_MONTH = dt.date(2026, 6, 1)


def _batch(model: BankingModel, cutoff: str) -> dict[str, DataFrame]:
    return {n: landed_from(df, cutoff) for n, df in model.all_sources.items()}


# ---------------------------------------------------------------- statement-level loads

def person_expire_stepwise(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Close current person rows that a later staged row with another name supersedes."""
    m = BankingModel(spark, source_dir, cutoff)
    staged = wh.staged_person_profile(_batch(m, cutoff)["person_profile"])
    return wh.expire_person(m.dim_person, staged).select(*DIM_PERSON_COLUMNS)


def person_insert_stepwise(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Insert staged person rows not yet in the dimension as open, current versions."""
    m = BankingModel(spark, source_dir, cutoff)
    staged = wh.staged_person_profile(_batch(m, cutoff)["person_profile"])
    return wh.insert_person(m.dim_person, staged).select(*DIM_PERSON_COLUMNS)


def account_expire_stepwise(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Close current account rows that a later differing same-day staged pair supersedes."""
    m = BankingModel(spark, source_dir, cutoff)
    b = _batch(m, cutoff)
    return wh.expire_account(m.dim_account, b["accounts"], b["account_details"]).select(*DIM_ACCOUNT_COLUMNS)


def account_insert_stepwise(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Insert staged same-day pairs not yet in the account dimension."""
    m = BankingModel(spark, source_dir, cutoff)
    b = _batch(m, cutoff)
    return wh.insert_account(m.dim_account, b["accounts"], b["account_details"]).select(*DIM_ACCOUNT_COLUMNS)


# ---------------------------------------------------------------- merges

def _write_state(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a new dimension state to a fresh folder and read it back; the
    previous state is never overwritten, so a failure cannot lose it."""
    path = f"{work_root(spark, purpose)}/{purpose}"
    write_table(df, path)
    return read_table(spark, path)


def merged_persons(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Person dimension after merging the rows landed from the cutoff on."""
    m = BankingModel(spark, source_dir, cutoff)
    merged = wh.merge_person(m.dim_person, wh.person_batch(_batch(m, cutoff)["person_profile"]))
    return _write_state(spark, merged.select(*DIM_PERSON_COLUMNS), "dim_person_merged")


def merged_accounts(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Account dimension after merging the same-day pairs landed from the cutoff on."""
    m = BankingModel(spark, source_dir, cutoff)
    b = _batch(m, cutoff)
    merged = wh.merge_account(m.dim_account, wh.account_batch(b["accounts"], b["account_details"]))
    return _write_state(spark, merged.select(*DIM_ACCOUNT_COLUMNS), "dim_account_merged")


def merged_persons_full_history(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Merge late rows by passing each touched person's full history as the batch."""
    m = BankingModel(spark, source_dir, cutoff)
    late = _batch(m, cutoff)["person_profile"]
    touched = late.where(F.col("PERSON").isNotNull() & F.col("DATE").isNotNull()).select("PERSON").distinct()
    history = m.all_sources["person_profile"].join(touched, "PERSON", "left_semi")
    return wh.merge_person(m.dim_person, wh.person_batch(history)).select(*DIM_PERSON_COLUMNS)


def _months_with_rows(frames: list[DataFrame], first: dt.date) -> list[dt.date]:
    """First days of the landing months from ``first`` through the month of
    the latest LOAD_TS (one small aggregate collected: a few dozen months)."""
    latest = None
    for df in frames:
        v = df.agg(F.max("LOAD_TS")).first()[0]
        if v is not None and (latest is None or v > latest):
            latest = v
    months = []
    if latest is None:
        return months
    y, mo = first.year, first.month
    while (y, mo) <= (latest.year, latest.month):
        months.append(dt.date(y, mo, 1))
        y, mo = (y + 1, 1) if mo == 12 else (y, mo + 1)
    return months


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + 1, 1, 1) if d.month == 12 else dt.date(d.year, d.month + 1, 1)


MONTHLY_START = dt.date(2025, 1, 1)


def _monthly(spark, source_dir, purpose, initial, merge_month, frames) -> DataFrame:
    root = work_root(spark, purpose)
    state = _write_state_at(spark, initial, f"{root}/m=initial")
    for month in _months_with_rows(frames, MONTHLY_START):
        path = f"{root}/m={month:%Y-%m}"
        state = _write_state_at(spark, merge_month(state, str(month), str(_next_month(month))), path)
    return state


def _write_state_at(spark, df, path) -> DataFrame:
    write_table(df, path)
    return read_table(spark, path)


def persons_merged_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the name history as monthly landing batches from January 2025,
    merging each into the person dimension in turn; each state is written."""
    m = BankingModel(spark, source_dir, f"{MONTHLY_START} 00:00:00")
    rows = m.all_sources["person_profile"]

    def merge_month(state, start, end):
        batch = wh.person_batch(landed_between(rows, start, end))
        return wh.merge_person(state, batch).select(*DIM_PERSON_COLUMNS)

    return _monthly(spark, source_dir, "persons_monthly", m.dim_person, merge_month, [rows])


def accounts_merged_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay status and type history as monthly landing batches from January
    2025, merging each into the account dimension in turn."""
    m = BankingModel(spark, source_dir, f"{MONTHLY_START} 00:00:00")
    s, t = m.all_sources["accounts"], m.all_sources["account_details"]

    def merge_month(state, start, end):
        batch = wh.account_batch(landed_between(s, start, end), landed_between(t, start, end))
        return wh.merge_account(state, batch).select(*DIM_ACCOUNT_COLUMNS)

    return _monthly(spark, source_dir, "accounts_monthly", m.dim_account, merge_month, [s, t])


def _bag_difference(rebuilt: DataFrame, merged: DataFrame, cols: list[str]) -> DataFrame:
    l, r = rebuilt.select(*cols), merged.select(*cols)
    return (
        l.exceptAll(r).select(F.lit("rebuild_only").alias("side"), *cols)
        .unionByName(r.exceptAll(l).select(F.lit("merge_only").alias("side"), *cols))
    )


def person_parity(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Rebuilt versus incrementally merged person dimension, by business key."""
    full = BankingModel(spark, source_dir).dim_person
    merged = merged_persons(spark, source_dir, cutoff)
    return _bag_difference(full, merged, ["person_id", "start_date", "person_name", "end_date", "is_current"])


def account_parity(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Rebuilt versus incrementally merged account dimension, by business key."""
    full = BankingModel(spark, source_dir).dim_account
    merged = merged_accounts(spark, source_dir, cutoff)
    return _bag_difference(
        full, merged, ["acc_no", "start_date", "acc_status", "acc_type", "end_date", "is_current"]
    )


# ---------------------------------------------------------------- appends and fact days

def bridge_appended(
    spark: SparkSession, source_dir: str, cutoff: str = CUTOFF,
    persons: DataFrame | None = None, accounts: DataFrame | None = None,
) -> DataFrame:
    """Bridge before the cutoff plus unseen current pairs after both merges
    (``persons``/``accounts``: the merged dimensions, when already built)."""
    m = BankingModel(spark, source_dir, cutoff)
    persons = persons if persons is not None else merged_persons(spark, source_dir, cutoff)
    accounts = accounts if accounts is not None else merged_accounts(spark, source_dir, cutoff)
    return wh.append_bridge(gold.bridge(m.links, m.dim_person, m.dim_account), _batch(m, cutoff)["person"], persons, accounts)


def identifiers_appended(
    spark: SparkSession, source_dir: str, cutoff: str = CUTOFF, persons: DataFrame | None = None
) -> DataFrame:
    """Identifier history before the cutoff plus batch identifiers by merged person version."""
    m = BankingModel(spark, source_dir, cutoff)
    persons = persons if persons is not None else merged_persons(spark, source_dir, cutoff)
    return wh.append_identifiers(m.dim_person_iden, _batch(m, cutoff)["person_iden"], persons)


PREVIOUS_DAY = "2026-06-29"


def _fact_days(spark, source_dir, as_of, append_runs: int) -> DataFrame:
    m = BankingModel(spark, source_dir)
    cal = wh.calendar(spark)
    path = f"{work_root(spark, 'fact_days')}/fact"
    wh.load_fact_day(path, wh.fact_day_rows(m.bridge, m.dim_person, m.dim_account, cal, PREVIOUS_DAY))
    day = wh.fact_day_rows(m.bridge, m.dim_person, m.dim_account, cal, as_of)
    for _ in range(append_runs if append_runs else 1):
        wh.load_fact_day(path, day, append=bool(append_runs))
    return wh.read_fact(spark, path)


def fact_day_loaded(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The fact holding 2026-06-29 after loading ``as_of``: only that day replaced."""
    return _fact_days(spark, source_dir, as_of, append_runs=0)


def fact_day_appended(spark: SparkSession, source_dir: str, as_of: str = AS_OF, runs: int = 2) -> DataFrame:
    """The unguarded insert: ``as_of`` appended ``runs`` times to the fact holding 2026-06-29."""
    return _fact_days(spark, source_dir, as_of, append_runs=runs)


# ---------------------------------------------------------------- whole loads

def _day_before(cutoff: str) -> str:
    return str(dt.date.fromisoformat(cutoff[:10]) - dt.timedelta(days=1))


def _initial_state(spark, sources, root: str, cutoff: str, as_of: str) -> str:
    """The gold tables the lake builds from rows landed before the cutoff, with
    the fact of ``as_of``, written as the first published warehouse state."""
    m = BankingModel(spark, sources=sources, cutoff=cutoff)
    store = VersionedStore(spark, f"{root}/state", "")
    files = sorted({f for df in sources.values() for f in df.inputFiles()})
    version = _load_id("init", store.fs.fingerprint(files), cutoff, as_of)
    fact = m.fact(as_of).select("date_sk", "person_sk", "account_sk", "status_flag")
    return wh.init_warehouse_state(
        spark, f"{root}/state", version, m.dim_person, m.dim_account, m.bridge, m.dim_person_iden, fact
    )


def _load_id(prefix: str, *params: str) -> str:
    return "-".join([prefix, *[p.replace(" ", "T").replace(":", "") for p in params]])


def warehouse_run(
    spark: SparkSession, source_dir: str, cutoff: str = CUTOFF, as_of: str = AS_OF, root: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """One incremental load of the batch landed from the cutoff on, into the
    state the lake builds from earlier rows; returns the fact after the load."""
    sources = read_sources(spark, source_dir)
    root = root or work_root(spark, "warehouse")
    initial = _initial_state(spark, sources, root, cutoff, _day_before(cutoff))
    batch = {n: landed_from(df, cutoff) for n, df in sources.items()}
    wh.run_warehouse_load(
        spark, f"{root}/state", initial, batch, as_of, _load_id(initial, cutoff, as_of), stop_after=stop_after
    )
    return wh.read_state(spark, f"{root}/state", "fact")


def warehouse_run_replayed(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF, as_of: str = AS_OF) -> DataFrame:
    """A load stopped after the account merge, restarted, then delivered again:
    the final tables equal those of one load."""
    from historize.sources.storage import RunStopped

    root = work_root(spark, "warehouse")
    try:
        warehouse_run(spark, source_dir, cutoff, as_of, root=root, stop_after="dim_account")
    except RunStopped:
        pass
    warehouse_run(spark, source_dir, cutoff, as_of, root=root)
    return warehouse_run(spark, source_dir, cutoff, as_of, root=root)


def warehouse_backfilled_monthly(
    spark: SparkSession, source_dir: str, cutoff: str = CUTOFF, last: dt.date = LAST_MONTH, root: str | None = None
) -> DataFrame:
    """Incremental loads once per landing month, from the cutoff through ``last``,
    each with the month's last day as run date; returns the final fact.  Called
    again with the ``root`` of a stopped run, it goes on after the last month done."""
    sources = read_sources(spark, source_dir)
    root = root or work_root(spark, "warehouse_monthly")
    initial = _initial_state(spark, sources, root, cutoff, _day_before(cutoff))
    version, start = initial, cutoff
    month = dt.date.fromisoformat(cutoff[:10]).replace(day=1)
    while month <= last:
        nxt = _next_month(month)
        as_of = str(nxt - dt.timedelta(days=1))
        batch = {n: landed_between(df, start, str(nxt)) for n, df in sources.items()}
        version = wh.run_warehouse_load(
            spark, f"{root}/state", version, batch, as_of, _load_id(initial, f"m{month:%Y-%m}")
        )
        month, start = nxt, str(nxt)
    return wh.read_state(spark, f"{root}/state", "fact")


def warehouse_created(spark: SparkSession, source_dir: str, as_of: str = AS_OF, database: str = "warehouse") -> DataFrame:
    """Create the six typed warehouse tables, fill them from a full build of the
    sources and quarantine what breaks their constraints; returns rows per table."""
    m = BankingModel(spark, source_dir)
    tables = {
        "dim_date": wh.calendar(spark),
        "dim_person": m.dim_person,
        "dim_account": m.dim_account,
        "dim_person_iden": m.dim_person_iden,
        "bridge_person_account": m.bridge,
        "fact_account_snapshot": m.fact(as_of),
    }
    return typed_warehouse.initial_load(spark, tables, database, work_root(spark, database))

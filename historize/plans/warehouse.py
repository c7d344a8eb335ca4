"""The warehouse path: incremental loads of the banking dimensions, bridge,
identifier history and daily fact from staged batches.

Each load is a function from the old table state and a batch to the new
state.  ``run_warehouse_load`` chains them in the warehouse order, writes
every new state as an immutable version and publishes the version when the
whole load is done, so a stopped load resumes and a redelivered batch changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historize.functions import classify_identifier, status_flag
from historize.operators.calendar import dim_date
from historize.operators.history import (
    current_versions,
    expire_stepwise,
    insert_stepwise,
    reduce_per_day,
    scd2_merge,
    valid_at,
)
from historize.operators.keys import append_keys
from historize.operators.lookup import version_on_date
from historize.plans import curate, gold
from historize.plans.gold import ACCOUNT_KEYS, ACCOUNT_TRACKED, PERSON_KEYS, PERSON_TRACKED
from historize.sources.storage import (
    FileSystem,
    RunStopped,
    VersionedStore,
    append_table,
    read_table,
    replace_partition,
    replace_partitions,
    written_keys,
)
from historize.specs import WAREHOUSE_FACT_COLUMNS

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


# ---------------------------------------------------------------- batches

def person_batch(profile_rows: DataFrame) -> DataFrame:
    """Name rows of a batch as merged: curated, one row per person and day."""
    return reduce_per_day(curate.curate_person_profile(profile_rows), PERSON_KEYS, "eff_date", PERSON_TRACKED)


def account_batch(status_rows: DataFrame, detail_rows: DataFrame) -> DataFrame:
    """Same-day status and type pairs of a batch, one per account and day."""
    return gold.same_day_pairs(
        curate.curate_accounts(status_rows), curate.curate_account_details(detail_rows)
    )


def staged_person_profile(rows: DataFrame) -> DataFrame:
    """Staged name rows with a key and a date, names untrimmed."""
    s = curate.stage({"person_profile": rows})["stg_person_profile"]
    return s.where(F.col("person_id").isNotNull() & F.col("eff_date").isNotNull())


def staged_account_pairs(status_rows: DataFrame, detail_rows: DataFrame) -> DataFrame:
    """Every staged status met with every staged type of the same account and
    day, untrimmed.  Equal rows are one row here: ``n_status`` and ``n_type`` tell how
    many there were of each, and the pair occurs their product of times."""
    st = curate.stage({"accounts": status_rows, "account_details": detail_rows})

    def counted(table: str, value: str, count: str) -> DataFrame:
        rows = st[table].where(F.col("acc_no").isNotNull() & F.col("eff_date").isNotNull())
        return rows.groupBy("acc_no", "eff_date", value).agg(F.count(F.lit(1)).alias(count))

    statuses = counted("stg_accounts", "acc_status", "n_status")
    return statuses.join(counted("stg_account_details", "acc_type", "n_type"), ["acc_no", "eff_date"])


def staged_account_extremes(status_rows: DataFrame, detail_rows: DataFrame) -> DataFrame:
    """Two rows per account and day that has both a status and a type row:
    (least status, least type) and (greatest status, greatest type), NULLs
    ignored.  A value differs from some staged pair of the day exactly when it
    differs from one of these, so the update never forms all combinations."""
    st = curate.stage({"accounts": status_rows, "account_details": detail_rows})
    s = (
        st["stg_accounts"].where(F.col("acc_no").isNotNull() & F.col("eff_date").isNotNull())
        .groupBy("acc_no", "eff_date")
        .agg(F.min("acc_status").alias("s_lo"), F.max("acc_status").alias("s_hi"))
    )
    t = (
        st["stg_account_details"].where(F.col("acc_no").isNotNull() & F.col("eff_date").isNotNull())
        .groupBy("acc_no", "eff_date")
        .agg(F.min("acc_type").alias("t_lo"), F.max("acc_type").alias("t_hi"))
    )
    both = s.join(t, ["acc_no", "eff_date"])
    lo = both.select("acc_no", "eff_date", F.col("s_lo").alias("acc_status"), F.col("t_lo").alias("acc_type"))
    hi = both.select("acc_no", "eff_date", F.col("s_hi").alias("acc_status"), F.col("t_hi").alias("acc_type"))
    return lo.unionByName(hi)


# ---------------------------------------------------------------- statement-level loads

def expire_person(dim: DataFrame, staged: DataFrame) -> DataFrame:
    return expire_stepwise(dim, staged, PERSON_KEYS, "eff_date", PERSON_TRACKED, "person_sk")


def insert_person(dim: DataFrame, staged: DataFrame) -> DataFrame:
    return insert_stepwise(dim, staged, PERSON_KEYS, "eff_date", PERSON_TRACKED, "person_sk")


def expire_account(dim: DataFrame, status_rows: DataFrame, detail_rows: DataFrame) -> DataFrame:
    extremes = staged_account_extremes(status_rows, detail_rows)
    return expire_stepwise(dim, extremes, ACCOUNT_KEYS, "eff_date", ACCOUNT_TRACKED, "account_sk")


def insert_account(dim: DataFrame, status_rows: DataFrame, detail_rows: DataFrame) -> DataFrame:
    pairs = staged_account_pairs(status_rows, detail_rows)
    return insert_stepwise(
        dim, pairs, ACCOUNT_KEYS, "eff_date", ACCOUNT_TRACKED, "account_sk", repeats=["n_status", "n_type"]
    )


# ---------------------------------------------------------------- merges and appends

def merge_person(dim: DataFrame, batch: DataFrame) -> DataFrame:
    return scd2_merge(dim, batch, PERSON_KEYS, "eff_date", PERSON_TRACKED, "person_sk")


def merge_account(dim: DataFrame, batch: DataFrame) -> DataFrame:
    return scd2_merge(dim, batch, ACCOUNT_KEYS, "eff_date", ACCOUNT_TRACKED, "account_sk")


def append_bridge(bridge_df: DataFrame, link_rows: DataFrame, persons: DataFrame, accounts: DataFrame) -> DataFrame:
    """The bridge plus every unseen pair of current versions behind the batch
    links; nothing is removed, so pairs of superseded versions stay."""
    unseen = unseen_pairs(bridge_df, link_rows, persons, accounts)
    return bridge_df.select("person_sk", "account_sk").unionByName(unseen)


def unseen_pairs(bridge_df: DataFrame, link_rows: DataFrame, persons: DataFrame, accounts: DataFrame) -> DataFrame:
    """The pairs that ``append_bridge`` adds.  Of the stored tables only the rows
    behind the batch links are shuffled."""
    links = written_keys(curate.stage({"person": link_rows})["stg_person"], ["person_id", "acc_no"])
    p = current_versions(persons).select("person_id", "person_sk").join(links, "person_id", "left_semi")
    a = current_versions(accounts).select("acc_no", "account_sk").join(links, "acc_no", "left_semi")
    new = written_keys(links.join(p, "person_id").join(a, "acc_no"), ["person_sk", "account_sk"])
    seen = bridge_df.join(new, ["person_sk", "account_sk"], "left_semi")
    return new.join(seen, ["person_sk", "account_sk"], "left_anti")


IDENTIFIER_COLUMNS = ("iden_sk", "person_sk", "id_value", "id_type", "start_date")


def append_identifiers(idens: DataFrame, iden_rows: DataFrame, persons: DataFrame) -> DataFrame:
    """The identifier history plus each batch identifier (raw annotated
    value, classified) tied to the person version containing its day, unless
    the same (person_sk, id_value, start_date) is already present; repeated
    batch rows are each inserted."""
    return idens.select(*IDENTIFIER_COLUMNS).unionByName(unseen_identifiers(idens, iden_rows, persons))


def unseen_identifiers(idens: DataFrame, iden_rows: DataFrame, persons: DataFrame) -> DataFrame:
    """The rows that ``append_identifiers`` adds.  Of the stored tables only the rows
    of the batch's persons are shuffled."""
    staged = curate.stage({"person_iden": iden_rows})["stg_person_iden"]
    rows = staged.select("person_id", "id_value", "eff_date", classify_identifier("id_value").alias("id_type"))
    touched = persons.join(written_keys(rows, ["person_id"]), "person_id", "left_semi")
    tied = version_on_date(rows, touched, "person_id", "eff_date", ["person_sk"])
    new = tied.select("person_sk", "id_value", "id_type", F.col("eff_date").alias("start_date"))
    theirs = idens.join(written_keys(touched, ["person_sk"]), "person_sk", "left_semi")
    unseen = new.join(theirs.select("person_sk", "id_value", "start_date"), ["person_sk", "id_value", "start_date"], "left_anti")
    return append_keys(unseen, idens, "iden_sk", ["person_sk", "start_date", "id_value"]).select(*IDENTIFIER_COLUMNS)


def fact_day_rows(bridge_df: DataFrame, persons: DataFrame, accounts: DataFrame, calendar: DataFrame, as_of) -> DataFrame:
    """One run date's warehouse fact rows, with date_sk taken from the
    calendar row of that date; no rows when the date is not in the calendar.
    The calendar's size is fixed by its date range, so it is broadcast."""
    d = F.lit(as_of).cast("date")
    p = valid_at(persons, d).select("person_sk")
    a = valid_at(accounts, d).select("account_sk", "acc_status")
    cal = F.broadcast(calendar.select("full_date", "date_sk"))
    rows = bridge_df.join(p, "person_sk").join(a, "account_sk").withColumn("_run", d)
    return rows.join(cal, F.col("_run") == F.col("full_date")).select(
        F.col("date_sk").cast("int"), "person_sk", "account_sk", status_flag("acc_status").alias("status_flag")
    )


def load_fact_day(fact_path: str, day_rows: DataFrame, append: bool = False, day=None) -> None:
    """Store a day's rows in a fact partitioned by date_sk: replace only that
    day's partition (default), or append another copy (``append=True``).  With the
    ``day`` given, a load without rows empties its partition."""
    if append:
        append_table(day_rows, fact_path, ["date_sk"])
    elif day is not None:
        replace_partition(day_rows, fact_path, "date_sk", int(str(day)[:10].replace("-", "")))
    else:
        replace_partitions(day_rows, fact_path, ["date_sk"])


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    fs = FileSystem(spark)
    if not fs.exists(fact_path):
        return spark.createDataFrame([], "date_sk int, person_sk bigint, account_sk bigint, status_flag int")
    schema = "date_sk int, person_sk bigint, account_sk bigint, status_flag int"
    return read_table(spark, fact_path, schema=schema).select(*WAREHOUSE_FACT_COLUMNS)


def calendar(spark: SparkSession) -> DataFrame:
    return dim_date(spark, CALENDAR_START, CALENDAR_END)


# ---------------------------------------------------------------- one incremental load

VERSIONED_TABLES = ("dim_person", "dim_account", "bridge_person_account", "dim_person_iden")


def batch_rows(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """A batch with verbatim repeats removed."""
    return {n: df.dropDuplicates() for n, df in sources.items()}


def fact_path(state_root: str) -> str:
    """The warehouse fact, shared by all state versions: one partition per
    date_sk, each load replacing only its own day."""
    return f"{state_root.rstrip('/')}/fact"


def read_state(spark: SparkSession, state_root: str, name: str, version: str | None = None) -> DataFrame:
    """A table of a warehouse state version (the published one by default)."""
    if name == "fact":
        return read_fact(spark, fact_path(state_root))
    store = VersionedStore(spark, state_root, version or "")
    return store.read_current(name) if version is None else store.read(name)


def run_warehouse_load(
    spark: SparkSession,
    state_root: str,
    state_version: str,
    batch: dict[str, DataFrame],
    as_of,
    load_id: str,
    stop_after: str | None = None,
) -> str:
    """Load one batch into state version ``state_version`` under
    ``state_root``: merge persons, merge accounts, append the bridge, append
    identifiers, then replace the as_of fact day.  The four dimension-side
    tables are written as version ``load_id``, the two that only grow as their new
    rows on top of the old state, and published together; the
    fact is one table whose as_of partition is replaced.  A load already
    published is skipped (a redelivered batch changes nothing), and a stopped
    load resumes with the steps it had not finished.  Returns ``load_id``."""
    store = VersionedStore(spark, state_root, load_id)
    if store.is_published():
        return load_id
    old = VersionedStore(spark, state_root, state_version)

    def prev(name):
        return old.read(name)

    def step(name, build, added=False):
        """Write a table, or with ``added`` the rows that it has beyond the old state's."""
        if not store.done(name):
            store.extend(name, build(), state_version) if added else store.write(name, build())
        if stop_after == name:
            raise RunStopped(name)
        return store.read(name)

    b = batch_rows(batch)
    persons = step("dim_person", lambda: merge_person(prev("dim_person"), person_batch(b["person_profile"])))
    accounts = step(
        "dim_account",
        lambda: merge_account(prev("dim_account"), account_batch(b["accounts"], b["account_details"])),
    )
    bridge_df = step(
        "bridge_person_account",
        lambda: unseen_pairs(prev("bridge_person_account"), b["person"], persons, accounts),
        added=True,
    )
    step("dim_person_iden", lambda: unseen_identifiers(prev("dim_person_iden"), b["person_iden"], persons), added=True)
    day = fact_day_rows(bridge_df, persons, accounts, calendar(spark), as_of)
    load_fact_day(fact_path(state_root), day, day=as_of)
    if stop_after == "fact":
        raise RunStopped("fact")
    store.publish()
    return load_id


def init_warehouse_state(
    spark: SparkSession, state_root: str, version: str, persons, accounts, bridge_df, idens, fact_rows: DataFrame
) -> str:
    """Write an initial warehouse state (e.g. a lake build) as a published version."""
    store = VersionedStore(spark, state_root, version)
    if store.is_published():
        return version
    store.write("dim_person", persons)
    store.write("dim_account", accounts)
    store.write("bridge_person_account", bridge_df)
    store.write("dim_person_iden", idens)
    load_fact_day(fact_path(state_root), fact_rows.select(*WAREHOUSE_FACT_COLUMNS))
    store.publish()
    return version

"""Type 2 dimensions kept current from streams of observations.

The dimension is stored as a sequence of immutable versions, one per
micro-batch (``VersionedStore``, version = batch id).  A batch whose version
is already published is skipped, so a batch that Spark replays after a stop
between our commit and its own is never applied twice.

Exactness with late rows.  Besides the visible columns, each stored version
row carries ``obs_days``: the calendar days whose observations it folds
together (its start day and every later day of the same values).  Exploding
it gives back the per-day history of the versions' keys, so a late row can be
spliced in exactly: the touched keys' history plus the batch is reduced per
day and re-versioned, and the result equals a full rebuild of everything seen
so far, whatever the batch boundaries.  The array holds at most one date per
observed day of one version, and only touched keys are rewritten in the
shuffle; untouched keys pass through as a file copy of the previous version.

The account dimension versions same-day status and type pairs.  A status or
type row without its partner of the same account and day waits in a
``pending`` table, stored beside the dimension in the same version, until the
partner arrives; a later row for a paired day re-reduces that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from historize.functions import changed_null_safe, close_date, current_flag, open_end_date
from historize.operators.history import reduce_per_day
from historize.operators.keys import append_keys
from historize.plans import curate
from historize.sources.storage import VersionedStore
from historize.streaming.landing import landing_stream, run_to_end

OBS = "obs_days"


def versions_with_days(days: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Versions from one row per key and ``eff_date``, each with the sorted
    days it covers as ``obs_days``: a day opens a version when it is the key's
    first or a tracked value differs from the day before (NULL equals NULL)."""
    w = Window.partitionBy(*keys).orderBy("eff_date")
    opens = F.lag("eff_date").over(w).isNull() | changed_null_safe(
        [F.col(c) for c in tracked], [F.lag(c).over(w) for c in tracked]
    )
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = days.withColumn("_hz_open", opens).withColumn(
        "start_date", F.max(F.when(F.col("_hz_open"), F.col("eff_date"))).over(upto)
    )
    grouped = marked.groupBy(*keys, "start_date").agg(
        F.min(F.struct(*tracked)).alias("_hz_v"),
        F.sort_array(F.collect_list("eff_date")).alias(OBS),
    )
    nxt = F.lead("start_date").over(Window.partitionBy(*keys).orderBy("start_date"))
    return grouped.select(
        *keys,
        *[F.col(f"_hz_v.{c}").alias(c) for c in tracked],
        "start_date",
        open_end_date(close_date(nxt)).alias("end_date"),
        current_flag(nxt).alias("is_current"),
        OBS,
    )


def observed_days(dim: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """The per-day history folded into stored versions."""
    return dim.select(*keys, *tracked, F.explode(OBS).alias("eff_date"))


def rekey(
    versions: DataFrame, previous: DataFrame, keys: list[str], key_name: str, touched: DataFrame
) -> DataFrame:
    """Give re-versioned keys their old surrogate key where (keys, start_date)
    survives, new keys above the largest one otherwise, and add back the
    untouched keys' versions unchanged."""
    old = previous.join(touched, keys, "left_semi").select(*keys, "start_date", key_name)
    matched = versions.join(old, [*keys, "start_date"], "left").checkpoint(eager=True)
    fresh = append_keys(
        matched.where(F.col(key_name).isNull()).drop(key_name), previous, key_name, [*keys, "start_date"]
    )
    cols = [key_name, *keys, *[c for c in versions.columns if c not in keys and c != key_name]]
    untouched = previous.join(touched, keys, "left_anti")
    return (
        matched.where(F.col(key_name).isNotNull()).select(*cols)
        .unionByName(fresh.select(*cols))
        .unionByName(untouched.select(*cols))
    )


class StreamedDimension:
    """A dimension table kept as one published version per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def store(self, batch_id: int) -> VersionedStore:
        return VersionedStore(self.spark, self.root, f"{batch_id:012d}")

    def previous(self, name: str, empty: DataFrame) -> DataFrame:
        current = VersionedStore(self.spark, self.root, "").current_version()
        if current is None:
            return empty
        return VersionedStore(self.spark, self.root, current).read(name)

    def commit(self, batch_id: int, tables: dict[str, DataFrame]) -> bool:
        """Write the batch's version of every table and publish it; False
        when that batch was already applied."""
        store = self.store(batch_id)
        if store.is_published():
            return False
        for name, df in tables.items():
            store.write(name, df)
        store.publish()
        return True

    def read(self, name: str) -> DataFrame:
        return VersionedStore(self.spark, self.root, "").read_current(name)


# ---------------------------------------------------------------- person names

PERSON_KEYS = ["person_id"]
PERSON_TRACKED = ["person_name"]
PERSON_STATE = (
    "person_sk long, person_id string, person_name string, start_date date, "
    "end_date date, is_current int, obs_days array<date>"
)


def merge_person_rows(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """The person dimension after a batch of raw name rows."""
    batch = reduce_per_day(curate.curate_person_profile(rows), PERSON_KEYS, "eff_date", PERSON_TRACKED)
    touched = batch.select(*PERSON_KEYS).distinct()
    history = observed_days(previous.join(touched, PERSON_KEYS, "left_semi"), PERSON_KEYS, PERSON_TRACKED)
    days = reduce_per_day(
        history.unionByName(batch.select(*PERSON_KEYS, *PERSON_TRACKED, "eff_date")),
        PERSON_KEYS, "eff_date", PERSON_TRACKED,
    )
    versions = versions_with_days(days, PERSON_KEYS, PERSON_TRACKED)
    return rekey(versions, previous, PERSON_KEYS, "person_sk", touched)


def person_dimension_writer(dim: StreamedDimension, fail_after: set[int] | None = None):
    """A ``foreachBatch`` function applying each batch of raw name rows once.
    ``fail_after`` names batch ids after whose commit the function raises once
    (each id is removed from the set as it fires), to stop a run between the
    table commit and the stream's own."""
    failing = fail_after if fail_after is not None else set()

    def apply(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        previous = dim.previous("dim_person", spark.createDataFrame([], PERSON_STATE))
        dim.commit(batch_id, {"dim_person": merge_person_rows(previous, rows)})
        if batch_id in failing:
            failing.discard(batch_id)
            raise RuntimeError(f"stopped after committing batch {batch_id}")

    return apply


# ---------------------------------------------------------------- account pairs

ACCOUNT_KEYS = ["acc_no"]
ACCOUNT_TRACKED = ["acc_status", "acc_type"]
ACCOUNT_STATE = (
    "account_sk long, acc_no long, acc_status string, acc_type string, start_date date, "
    "end_date date, is_current int, obs_days array<date>"
)
PENDING_STATE = "acc_no long, eff_date date, acc_status string, acc_type string, has_status boolean, has_type boolean"

SIDE = "side"
VALUE = "VALUE"


def account_observations(status_rows: DataFrame, type_rows: DataFrame) -> DataFrame:
    """Status and type source rows in one stream shape: side, ACC_NO, DATE, VALUE, LOAD_TS."""
    s = status_rows.select(F.lit("status").alias(SIDE), "ACC_NO", "DATE", F.col("STATUS").alias(VALUE), "LOAD_TS")
    t = type_rows.select(F.lit("type").alias(SIDE), "ACC_NO", "DATE", F.col("TYPE").alias(VALUE), "LOAD_TS")
    return s.unionByName(t)


def merge_account_rows(previous: DataFrame, pending: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The account dimension and the pending one-sided days after a batch."""
    status = reduce_per_day(
        curate.curate_accounts(rows.where(F.col(SIDE) == "status").withColumnRenamed(VALUE, "STATUS")),
        ACCOUNT_KEYS, "eff_date", ["acc_status"],
    )
    types = reduce_per_day(
        curate.curate_account_details(rows.where(F.col(SIDE) == "type").withColumnRenamed(VALUE, "TYPE")),
        ACCOUNT_KEYS, "eff_date", ["acc_type"],
    )
    arrived = status.select(
        "acc_no", "eff_date", "acc_status", F.lit(None).cast("string").alias("acc_type"),
        F.lit(True).alias("has_status"), F.lit(False).alias("has_type"),
    ).unionByName(
        types.select(
            "acc_no", "eff_date", F.lit(None).cast("string").alias("acc_status"), "acc_type",
            F.lit(False).alias("has_status"), F.lit(True).alias("has_type"),
        )
    )
    touched = arrived.select(*ACCOUNT_KEYS).distinct()
    paired_before = observed_days(
        previous.join(touched, ACCOUNT_KEYS, "left_semi"), ACCOUNT_KEYS, ACCOUNT_TRACKED
    ).withColumn("has_status", F.lit(True)).withColumn("has_type", F.lit(True))
    waiting = pending.join(touched, ACCOUNT_KEYS, "left_semi")
    per_day = (
        arrived.unionByName(paired_before.select(arrived.columns)).unionByName(waiting.select(arrived.columns))
        .groupBy("acc_no", "eff_date")
        .agg(
            F.max("acc_status").alias("acc_status"), F.max("acc_type").alias("acc_type"),
            F.max("has_status").alias("has_status"), F.max("has_type").alias("has_type"),
        )
        .checkpoint(eager=True)
    )
    both = F.col("has_status") & F.col("has_type")
    versions = versions_with_days(
        per_day.where(both).select("acc_no", "eff_date", *ACCOUNT_TRACKED), ACCOUNT_KEYS, ACCOUNT_TRACKED
    )
    dim = rekey(versions, previous, ACCOUNT_KEYS, "account_sk", touched)
    still_pending = per_day.where(~both).unionByName(pending.join(touched, ACCOUNT_KEYS, "left_anti"))
    return dim, still_pending


def account_dimension_writer(dim: StreamedDimension, fail_after: set[int] | None = None):
    """A ``foreachBatch`` function applying each batch of status and type rows once."""
    failing = fail_after if fail_after is not None else set()

    def apply(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        previous = dim.previous("dim_account", spark.createDataFrame([], ACCOUNT_STATE))
        pending = dim.previous("pending", spark.createDataFrame([], PENDING_STATE))
        new_dim, new_pending = merge_account_rows(previous, pending, rows)
        dim.commit(batch_id, {"dim_account": new_dim, "pending": new_pending})
        if batch_id in failing:
            failing.discard(batch_id)
            raise RuntimeError(f"stopped after committing batch {batch_id}")

    return apply


def visible(dim: DataFrame) -> DataFrame:
    """The dimension without its stored observation days."""
    return dim.drop(OBS)


# ---------------------------------------------------------------- running the streams

def keep_person_dimension(
    spark: SparkSession,
    landing_dir: str,
    state_root: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    fail_after: set[int] | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Apply every landed name file to the person dimension (``availableNow``),
    then return the current dimension without its observation days."""
    dim = StreamedDimension(spark, state_root)
    query = (
        landing_stream(spark, landing_dir, "person_profile", files_per_batch)
        .writeStream.foreachBatch(person_dimension_writer(dim, fail_after))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .queryName("dim_person_stream")
        .start()
    )
    run_to_end(query, timeout_s)
    return visible(dim.read("dim_person"))


def keep_account_dimension(
    spark: SparkSession,
    landing_dir: str,
    state_root: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    fail_after: set[int] | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Apply every landed status and type file to the account dimension, one
    query over both streams, then return the current dimension."""
    dim = StreamedDimension(spark, state_root)
    rows = account_observations(
        landing_stream(spark, landing_dir, "accounts", files_per_batch),
        landing_stream(spark, landing_dir, "account_details", files_per_batch),
    )
    query = (
        rows.writeStream.foreachBatch(account_dimension_writer(dim, fail_after))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .queryName("dim_account_stream")
        .start()
    )
    run_to_end(query, timeout_s)
    return visible(dim.read("dim_account"))

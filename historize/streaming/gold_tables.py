"""All gold tables kept current by one stream of the five sources.

A micro-batch may hold rows of any source in any order.  It brings the dimensions, the
identifiers, the bridge and the fact up to date and publishes them as one version, so
no reader finds a key in one table that its dimension lacks.  A batch that Spark
replays after a stop resumes with the tables it had not finished, or is skipped if it
was published.

Next to the gold tables the state keeps what a later row may still need: links and
identifiers whose person or account has no version yet, and the one-sided days of
accounts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historize.functions import identifier_rank
from historize.functions.columns import IDENTIFIER_PREFERENCE
from historize.operators.keys import append_keys
from historize.operators.lookup import version_on_date
from historize.plans import curate, gold
from historize.specs import SOURCE_NAMES, SOURCE_SCHEMAS
from historize.streaming.dimensions import (
    ACCOUNT_STATE,
    PENDING_STATE,
    PERSON_STATE,
    StreamedDimension,
    account_observations,
    merge_account_rows,
    merge_person_rows,
    visible,
)
from historize.streaming.landing import landing_stream, run_to_end

IDENTIFIER_STATE = "iden_sk long, person_id string, start_date date, id_value string, id_type string"
LINK_STATE = "person_id string, acc_no long"
_IDENTIFIER = ["person_id", "start_date", "id_value"]
_SOURCE = "SOURCE_NAME"


def merge_identifiers(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Every identifier seen so far, with or without a person version that covers it.

    Each (person_id, start_date, id_value) keeps the key it was first given.  Of several
    annotations the preferred type wins, whichever came first.
    """
    batch = curate.curate_person_iden(rows).dropna(subset=["person_id", "eff_date"])
    batch = batch.withColumnRenamed("eff_date", "start_date").withColumn("iden_sk", F.lit(None).cast("long"))
    types = F.array(*[F.lit(t) for t in IDENTIFIER_PREFERENCE])
    merged = (
        previous.unionByName(batch)
        .groupBy(*_IDENTIFIER)
        .agg(F.max("iden_sk").alias("iden_sk"), F.get(types, F.min(identifier_rank("id_type"))).alias("id_type"))
        .checkpoint(eager=True)
    )
    fresh = append_keys(merged.where("iden_sk IS NULL").drop("iden_sk"), previous, "iden_sk", _IDENTIFIER)
    return merged.where("iden_sk IS NOT NULL").unionByName(fresh.select(*merged.columns))


def identifier_dimension(identifiers: DataFrame, persons: DataFrame) -> DataFrame:
    """The identifiers that a person version covers on their day, tied to that version."""
    days = identifiers.withColumnRenamed("start_date", "eff_date")
    return version_on_date(days, persons, "person_id", "eff_date", ["person_sk", "start_date"]).select(
        "iden_sk", "person_sk", "person_id", F.col("start_date").alias("version_start"),
        "id_value", "id_type", F.col("eff_date").alias("start_date"),
    )


class _Batch:
    """One micro-batch on its way to a published version of the tables."""

    def __init__(self, state: StreamedDimension, rows: DataFrame, batch_id: int):
        self._state, self._rows, self._store = state, rows, state.store(batch_id)

    def source(self, name: str) -> DataFrame:
        return self._rows.where(F.col(_SOURCE) == name).select(*SOURCE_SCHEMAS[name].names)

    def before(self, name: str, schema: str) -> DataFrame:
        return self._state.previous(name, self._rows.sparkSession.createDataFrame([], schema))

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write a table of this version unless an earlier attempt did, and read it back."""
        if not self._store.done(name):
            self._store.write(name, build())
        return self._store.read(name)


def _persons(batch: _Batch) -> DataFrame:
    return batch.keep(
        "dim_person", lambda: merge_person_rows(batch.before("dim_person", PERSON_STATE), batch.source("person_profile"))
    )


def _identifiers(batch: _Batch, persons: DataFrame) -> None:
    found = batch.keep(
        "identifiers", lambda: merge_identifiers(batch.before("identifiers", IDENTIFIER_STATE), batch.source("person_iden"))
    )
    batch.keep("dim_person_iden", lambda: identifier_dimension(found, persons))


def _gold(batch: _Batch, as_of) -> None:
    persons = _persons(batch)
    _identifiers(batch, persons)

    rows = account_observations(batch.source("accounts"), batch.source("account_details"))
    merged = merge_account_rows(batch.before("dim_account", ACCOUNT_STATE), batch.before("pending", PENDING_STATE), rows)
    accounts = batch.keep("dim_account", lambda: merged[0])
    batch.keep("pending", lambda: merged[1])

    new = curate.curate_person_links(batch.source("person")).dropna()
    links = batch.keep("links", lambda: batch.before("links", LINK_STATE).unionByName(new).distinct())
    pairs = batch.keep("bridge_person_account", lambda: gold.bridge(links, persons, accounts, distinct=False))
    batch.keep("fact_account_snapshot", lambda: gold.fact_snapshot(pairs, persons, accounts, as_of))


def _run(
    spark: SparkSession,
    landing_dir: str,
    names: tuple[str, ...],
    state: StreamedDimension,
    checkpoint_dir: str,
    update: Callable[[_Batch], None],
    files_per_batch: int,
    fail_after: set[int] | None,
    timeout_s: float | None,
) -> None:
    """Apply everything landed so far, ``files_per_batch`` files of each source at a time."""
    failing = fail_after if fail_after is not None else set()

    def apply(rows: DataFrame, batch_id: int) -> None:
        if not state.store(batch_id).is_published():
            update(_Batch(state, rows, batch_id))
            state.store(batch_id).publish()
        if batch_id in failing:
            failing.discard(batch_id)
            raise RuntimeError(f"stopped after committing batch {batch_id}")

    streams = [landing_stream(spark, landing_dir, n, files_per_batch).withColumn(_SOURCE, F.lit(n)) for n in names]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    query = (
        rows.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query, timeout_s)


def keep_gold_tables(
    spark: SparkSession,
    landing_dir: str,
    state_root: str,
    checkpoint_dir: str,
    as_of,
    files_per_batch: int = 1,
    fail_after: set[int] | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Bring all gold tables up to date with the landed files of the five sources.

    Returns the current fact for ``as_of`` with the business keys of its versions.
    ``fail_after`` names batches after which the run stops once, to try a restart.
    """
    state = StreamedDimension(spark, state_root)
    _run(
        spark, landing_dir, SOURCE_NAMES, state, checkpoint_dir,
        lambda batch: _gold(batch, as_of), files_per_batch, fail_after, timeout_s,
    )
    fact, persons, accounts = (read_gold(spark, state_root, n) for n in ("fact_account_snapshot", "dim_person", "dim_account"))
    return fact.join(persons.select("person_sk", "person_id"), "person_sk").join(
        accounts.select("account_sk", "acc_no"), "account_sk"
    ).select("snapshot_date", "date_sk", "person_sk", "account_sk", "status_flag", "person_id", "acc_no")


def keep_identifier_dimension(
    spark: SparkSession,
    landing_dir: str,
    state_root: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    fail_after: set[int] | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Bring identifiers up to date with the landed name and identifier rows.

    Returns every identifier with the person version it belongs to.  A late name row
    that splits a version moves its identifiers, and one dated before a person's first
    version appears once an earlier name row covers it; their keys stay.
    """
    state = StreamedDimension(spark, state_root)
    _run(
        spark, landing_dir, ("person_profile", "person_iden"), state, checkpoint_dir,
        lambda batch: _identifiers(batch, _persons(batch)), files_per_batch, fail_after, timeout_s,
    )
    return state.read("dim_person_iden")


def read_gold(spark: SparkSession, state_root: str, name: str) -> DataFrame:
    """A gold table as last published."""
    return visible(StreamedDimension(spark, state_root).read(name))

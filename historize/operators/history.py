"""Type 2 history operators: per-day reduction, full rebuild, incremental
merge, statement-level expire and insert, and validity filters.

Scale notes.  Every window here is partitioned by the business key and runs
only after the input has been reduced to one row per key and day, so a window
partition holds at most one row per calendar day of that key (a few thousand
for decades of history) however many raw observations a hot key carries.  The
reduction itself is an aggregate with a map-side partial step, keyed on
(key, day), which spreads even a key holding a third of all rows over as
many tasks as it has days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from historize.functions import changed_null_safe, changed_strict, close_date, current_flag, open_end_date
from historize.operators.keys import append_keys, dense_key
from historize.sources.storage import written_keys
from historize.specs import OPEN_END


def reduce_per_day(df: DataFrame, keys: list[str], date_col: str, tracked: list[str]) -> DataFrame:
    """One row per (keys, date): the greatest tracked values, compared in
    order, binary string order, any value beating NULL.  Rows with a NULL key
    or date are left out, as no history may use them."""
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, date_col]])
    base = df.where(not_null)
    if len(tracked) == 1:
        return base.groupBy(*keys, date_col).agg(F.max(tracked[0]).alias(tracked[0]))
    best = F.max(F.struct(*[F.col(c) for c in tracked])).alias("_hz_best")
    return base.groupBy(*keys, date_col).agg(best).select(
        *keys, date_col, *[F.col(f"_hz_best.{c}").alias(c) for c in tracked]
    )


def scd2_versions(
    df: DataFrame, keys: list[str], date_col: str, tracked: list[str]
) -> DataFrame:
    """Versions from one row per key and date: a row opens a version when it
    is the key's first or any tracked value differs from the previous row's
    (NULL equals NULL), so A, A, B, A gives three versions.  Returns the keys,
    tracked columns, ``start_date``, ``end_date`` (day before the next start,
    or 9999-12-31) and ``is_current`` (1 for the last version)."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    prev = [F.lag(c).over(w) for c in tracked]
    opens = F.lag(date_col).over(w).isNull() | changed_null_safe([F.col(c) for c in tracked], prev)
    kept = df.withColumn("_hz_open", opens).where("_hz_open")
    nxt = F.lead(date_col).over(w)
    return kept.select(
        *keys,
        *tracked,
        F.col(date_col).alias("start_date"),
        open_end_date(close_date(nxt)).alias("end_date"),
        current_flag(nxt).alias("is_current"),
    )


def scd2_build(
    df: DataFrame,
    keys: list[str],
    date_col: str,
    tracked: list[str],
    key_name: str,
    order: list[str] | None = None,
) -> DataFrame:
    """Full Type 2 rebuild: per-day reduction, versioning, then dense surrogate
    keys 1..N in (keys, start_date) order."""
    versions = scd2_versions(reduce_per_day(df, keys, date_col, tracked), keys, date_col, tracked)
    keyed = dense_key(versions, order or [*keys, "start_date"], key_name)
    return keyed.select(key_name, *keys, *tracked, "start_date", "end_date", "is_current")


def scd2_merge(
    dim: DataFrame,
    batch: DataFrame,
    keys: list[str],
    date_col: str,
    tracked: list[str],
    key_name: str,
) -> DataFrame:
    """Incremental Type 2 merge of a batch into a dimension, keeping old keys.

    ``batch`` holds one row per key and date (see ``reduce_per_day``).  Per key,
    on one timeline: a batch row on an existing start date corrects that
    version; any other batch row opens a version only if it differs from the
    element just before it (NULL equals NULL).  Every existing version stays
    with its key; end dates and current flags are recomputed; new versions are
    keyed above the largest existing key in (keys, start_date) order.  Keys
    without batch rows pass through unchanged, and merging the same batch again
    changes nothing.  The versions of other keys are not shuffled.
    """
    touched_keys = written_keys(batch, keys)
    untouched = dim.join(touched_keys, keys, "left_anti")
    touched = dim.join(touched_keys, keys, "left_semi")

    old = touched.select(
        *keys, F.col("start_date").alias("_hz_d"), *tracked,
        F.col(key_name).alias("_hz_sk"), F.lit(0).alias("_hz_src"),
    )
    new = batch.select(
        *keys, F.col(date_col).alias("_hz_d"), *tracked,
        F.lit(None).cast("long").alias("_hz_sk"), F.lit(1).alias("_hz_src"),
    )
    # One element per key and date: the batch values win, the old key stays.
    pick = F.max_by(F.struct(*tracked), F.col("_hz_src"))
    timeline = (
        old.unionByName(new)
        .groupBy(*keys, "_hz_d")
        .agg(pick.alias("_hz_v"), F.max("_hz_sk").alias("_hz_sk"))
        .select(*keys, "_hz_d", "_hz_sk", *[F.col(f"_hz_v.{c}").alias(c) for c in tracked])
    )
    w = Window.partitionBy(*keys).orderBy("_hz_d")
    prev = [F.lag(c).over(w) for c in tracked]
    keep = (
        F.col("_hz_sk").isNotNull()
        | F.lag("_hz_d").over(w).isNull()
        | changed_null_safe([F.col(c) for c in tracked], prev)
    )
    kept = timeline.withColumn("_hz_keep", keep).where("_hz_keep")
    nxt = F.lead("_hz_d").over(w)
    versions = kept.select(
        "_hz_sk", *keys, *tracked,
        F.col("_hz_d").alias("start_date"),
        open_end_date(close_date(nxt)).alias("end_date"),
        current_flag(nxt).alias("is_current"),
    ).checkpoint(eager=True)

    fresh = append_keys(
        versions.where(F.col("_hz_sk").isNull()).drop("_hz_sk"),
        dim, key_name, [*keys, "start_date"],
    )
    cols = [key_name, *keys, *tracked, "start_date", "end_date", "is_current"]
    kept_old = versions.where(F.col("_hz_sk").isNotNull()).withColumnRenamed("_hz_sk", key_name)
    return kept_old.select(*cols).unionByName(fresh.select(*cols)).unionByName(untouched.select(*cols))


def scd2_rebuild_touched(
    dim: DataFrame,
    history: DataFrame,
    keys: list[str],
    date_col: str,
    tracked: list[str],
    key_name: str,
) -> DataFrame:
    """Rebuild the keys present in ``history`` from that full history, keeping
    the surrogate key of every version whose (keys, start_date) survives and
    keying new versions above the largest key.  ``history`` must hold every
    observation of each key it names, one row per key and date.  Versions that
    the full history no longer supports disappear, so the result equals a
    full rebuild up to key numbering."""
    touched_keys = history.select(*keys).distinct()
    untouched = dim.join(touched_keys, keys, "left_anti")
    rebuilt = scd2_versions(history, keys, date_col, tracked)
    old_keys = dim.join(touched_keys, keys, "left_semi").select(*keys, "start_date", key_name)
    matched = rebuilt.join(old_keys, [*keys, "start_date"], "left").checkpoint(eager=True)
    fresh = append_keys(
        matched.where(F.col(key_name).isNull()).drop(key_name), dim, key_name, [*keys, "start_date"]
    )
    cols = [key_name, *keys, *tracked, "start_date", "end_date", "is_current"]
    return (
        matched.where(F.col(key_name).isNotNull()).select(*cols)
        .unionByName(fresh.select(*cols))
        .unionByName(untouched.select(*cols))
    )


def expire_stepwise(
    dim: DataFrame,
    staged: DataFrame,
    keys: list[str],
    date_col: str,
    tracked: list[str],
    key_name: str,
) -> DataFrame:
    """Statement-level update: each current version for which some staged row
    of the same key, dated after the version's start, differs in a tracked
    column (both sides non-NULL) gets end_date = the earliest such date minus
    one day and is_current = 0.  Other rows are returned unchanged."""
    current = dim.where(F.col("is_current") == 1).select(
        key_name, *keys, "start_date", *[F.col(c).alias(f"_hz_d_{c}") for c in tracked]
    )
    s = staged.select(*keys, F.col(date_col).alias("_hz_s_date"), *[F.col(c).alias(f"_hz_s_{c}") for c in tracked])
    differs = changed_strict(
        [F.col(f"_hz_s_{c}") for c in tracked], [F.col(f"_hz_d_{c}") for c in tracked]
    )
    closes = (
        current.join(s, keys, "inner")
        .where((F.col("_hz_s_date") > F.col("start_date")) & differs)
        .groupBy(key_name)
        .agg(F.min("_hz_s_date").alias("_hz_close"))
    )
    out = dim.join(closes, key_name, "left")
    closed = F.col("_hz_close").isNotNull()
    return out.select(
        *[
            F.when(closed, close_date("_hz_close")).otherwise(F.col("end_date")).alias("end_date")
            if c == "end_date"
            else F.when(closed, F.lit(0)).otherwise(F.col("is_current")).alias("is_current")
            if c == "is_current"
            else F.col(c)
            for c in dim.columns
        ]
    )


def insert_stepwise(
    dim: DataFrame,
    staged: DataFrame,
    keys: list[str],
    date_col: str,
    tracked: list[str],
    key_name: str,
    repeats: list[str] | None = None,
) -> DataFrame:
    """Statement-level insert: every staged row (repeats included) for which
    no dimension row has the same keys, start_date = date and tracked values
    (NULL never equal) becomes an open, current version keyed above the
    largest existing key.  Existing rows are returned unchanged.

    ``repeats`` names two counts whose product is how often a staged row occurs.  Such
    rows are compared and keyed once and written out only at the end, spread over all
    tasks, so a key with many repeats on one day costs no more memory than another."""
    s = staged.select(*keys, F.col(date_col).alias("start_date"), *tracked, *(repeats or []))
    missing = s.join(dim.select(*keys, "start_date", *tracked), [*keys, "start_date", *tracked], "left_anti")
    order = [*keys, "start_date", *tracked]
    if repeats:
        outer, inner = repeats
        counted = missing.withColumn("_hz_times", F.col(outer) * F.col(inner))
        first = append_keys(counted, dim, key_name, order, times="_hz_times")
        tasks = int(dim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keyed = (
            first.repartition(tasks, key_name)
            .withColumn("_hz_i", F.explode(F.sequence(F.lit(0), F.col(outer) - 1)))
            .withColumn("_hz_j", F.explode(F.sequence(F.lit(0), F.col(inner) - 1)))
            .withColumn(key_name, F.col(key_name) + F.col("_hz_i") * F.col(inner) + F.col("_hz_j"))
        )
    else:
        keyed = append_keys(missing, dim, key_name, order)
    new = keyed.withColumn("end_date", F.lit(OPEN_END)).withColumn("is_current", F.lit(1))
    cols = list(dim.columns)
    return dim.select(*cols).unionByName(new.select(*cols))


def valid_at(dim: DataFrame, as_of: Column) -> DataFrame:
    """Versions whose closed interval [start_date, end_date] contains the date."""
    return dim.where(as_of.between(F.col("start_date"), F.col("end_date")))


def current_versions(dim: DataFrame) -> DataFrame:
    """Versions flagged current (the latest, even when it starts in the future)."""
    return dim.where(F.col("is_current") == 1)

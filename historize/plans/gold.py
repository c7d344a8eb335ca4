"""Gold zone of the banking model: Type 2 dimensions, identifier history,
bridge, snapshot fact and the point-in-time views over them.

Inputs are curated DataFrames (see ``historize.plans.curate``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from historize.functions import date_key, status_flag
from historize.operators.history import current_versions, reduce_per_day, scd2_build, scd2_versions, valid_at
from historize.operators.keys import dense_key
from historize.operators.lookup import version_on_date

PERSON_KEYS = ["person_id"]
PERSON_TRACKED = ["person_name"]
ACCOUNT_KEYS = ["acc_no"]
ACCOUNT_TRACKED = ["acc_status", "acc_type"]


def _date(value) -> F.Column:
    if isinstance(value, F.Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value).cast("date")
    return F.lit(str(value)).cast("date")


def dim_person(profile: DataFrame) -> DataFrame:
    """Name versions per person with dense person_sk in (person_id, start_date) order."""
    return scd2_build(profile, PERSON_KEYS, "eff_date", PERSON_TRACKED, "person_sk")


def same_day_pairs(status: DataFrame, details: DataFrame) -> DataFrame:
    """One (acc_no, eff_date, acc_status, acc_type) per account and day that
    has both a status and a type row: the greatest status, then the greatest
    type.  Because every status meets every type of that day, the chosen pair
    is (greatest status, greatest type), so each side is reduced to one row per
    day before a one-to-one join instead of forming all combinations."""
    s = reduce_per_day(status, ACCOUNT_KEYS, "eff_date", ["acc_status"])
    t = reduce_per_day(details, ACCOUNT_KEYS, "eff_date", ["acc_type"])
    return s.join(t, ["acc_no", "eff_date"], "inner")


def all_same_day_pairs(status: DataFrame, details: DataFrame) -> DataFrame:
    """Every combination of a status row and a type row of one account and
    day (non-NULL acc_no and eff_date); the observation input before one pair
    per day is kept."""
    s = status.where(F.col("acc_no").isNotNull() & F.col("eff_date").isNotNull())
    t = details.where(F.col("acc_no").isNotNull() & F.col("eff_date").isNotNull())
    return s.join(t, ["acc_no", "eff_date"], "inner").select("acc_no", "eff_date", "acc_status", "acc_type")


def dim_account(status: DataFrame, details: DataFrame) -> DataFrame:
    """Status and type versions per account over same-day pairs, dense account_sk."""
    pairs = same_day_pairs(status, details)
    return scd2_build(pairs, ACCOUNT_KEYS, "eff_date", ACCOUNT_TRACKED, "account_sk")


def person_versions(profile: DataFrame) -> DataFrame:
    """The name versions of ``dim_person`` without surrogate keys."""
    days = reduce_per_day(profile, PERSON_KEYS, "eff_date", PERSON_TRACKED)
    return scd2_versions(days, PERSON_KEYS, "eff_date", PERSON_TRACKED)


def account_versions(status: DataFrame, details: DataFrame) -> DataFrame:
    """The status and type versions of ``dim_account`` without surrogate keys."""
    return scd2_versions(same_day_pairs(status, details), ACCOUNT_KEYS, "eff_date", ACCOUNT_TRACKED)


def dim_account_aligned(status: DataFrame, details: DataFrame) -> DataFrame:
    """Account versions where a status or a type change on any day opens a
    version, the other side carried forward from its latest earlier day
    (NULL until that side has a row)."""
    s = reduce_per_day(status, ACCOUNT_KEYS, "eff_date", ["acc_status"]).withColumn("_hs", F.lit(True))
    t = reduce_per_day(details, ACCOUNT_KEYS, "eff_date", ["acc_type"]).withColumn("_ht", F.lit(True))
    days = s.join(t, ["acc_no", "eff_date"], "full")
    w = Window.partitionBy("acc_no").orderBy("eff_date").rowsBetween(Window.unboundedPreceding, 0)
    # Carry the value of the latest day on which that side had a row; a row's
    # own value may be NULL, so carry a struct present only on such days.
    carried = days.select(
        "acc_no", "eff_date",
        F.last(F.when(F.col("_hs"), F.struct(F.col("acc_status").alias("v"))), ignorenulls=True).over(w)["v"].alias("acc_status"),
        F.last(F.when(F.col("_ht"), F.struct(F.col("acc_type").alias("v"))), ignorenulls=True).over(w)["v"].alias("acc_type"),
    )
    versions = scd2_versions(carried, ACCOUNT_KEYS, "eff_date", ACCOUNT_TRACKED)
    keyed = dense_key(versions, ["acc_no", "start_date"], "account_sk")
    return keyed.select("account_sk", "acc_no", "acc_status", "acc_type", "start_date", "end_date", "is_current")


def account_changes(accounts: DataFrame) -> DataFrame:
    """Audit log of an account dimension: one row per status or type change,
    on the day the new version starts, with the value before and after.  The
    first version of an account changes nothing and yields no row; a version
    that changes both attributes yields two.  An account has at most one
    version per day, so the window over one account is bounded by the days of
    its history however many source rows it has."""
    w = Window.partitionBy("acc_no").orderBy("start_date")
    prev = accounts.select(
        "acc_no", "account_sk", "start_date", "acc_status", "acc_type",
        F.lag("start_date").over(w).alias("_pd"),
        F.lag("acc_status").over(w).alias("_ps"),
        F.lag("acc_type").over(w).alias("_pt"),
    ).where(F.col("_pd").isNotNull())
    both = F.array(
        F.struct(F.lit("acc_status").alias("changed_field"), F.col("_ps").alias("old_value"),
                 F.col("acc_status").alias("new_value")),
        F.struct(F.lit("acc_type").alias("changed_field"), F.col("_pt").alias("old_value"),
                 F.col("acc_type").alias("new_value")),
    )
    rows = prev.select("acc_no", "account_sk", F.col("start_date").alias("change_date"), F.explode(both).alias("c"))
    return rows.where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))).select(
        "acc_no", "account_sk", "change_date", "c.changed_field", "c.old_value", "c.new_value"
    )


def dim_person_iden(iden: DataFrame, persons: DataFrame) -> DataFrame:
    """Identifiers tied to the person version valid on their day; dense
    iden_sk in (person_sk, start_date, id_value NULL first) order."""
    tied = version_on_date(iden, persons, "person_id", "eff_date", ["person_sk"])
    rows = tied.select("person_sk", "id_value", "id_type", F.col("eff_date").alias("start_date"))
    keyed = dense_key(rows, ["person_sk", "start_date", "id_value"], "iden_sk")
    return keyed.select("iden_sk", "person_sk", "id_value", "id_type", "start_date")


def iden_unmatched(iden: DataFrame, persons: DataFrame) -> DataFrame:
    """Curated identifiers (non-NULL person and day) that no person version
    covers, with reason 'no_person' or 'before_first_version'."""
    rows = iden.where(F.col("person_id").isNotNull() & F.col("eff_date").isNotNull())
    tied = version_on_date(rows, persons, "person_id", "eff_date", ["person_sk"], how="left")
    first = persons.groupBy("person_id").agg(F.min("start_date").alias("_first"))
    lost = tied.where(F.col("person_sk").isNull()).join(first, "person_id", "left")
    reason = F.when(F.col("_first").isNull(), "no_person").otherwise("before_first_version")
    return lost.select("person_id", "eff_date", "id_value", "id_type", reason.alias("reason"))


def bridge(links: DataFrame, persons: DataFrame, accounts: DataFrame, distinct: bool = True) -> DataFrame:
    """Pairs of current person and account versions behind each link, by exact
    person_id and acc_no; links without both versions drop out."""
    p = current_versions(persons).select("person_id", "person_sk")
    a = current_versions(accounts).select("acc_no", "account_sk")
    pairs = links.join(p, "person_id", "inner").join(a, "acc_no", "inner").select("person_sk", "account_sk")
    return pairs.distinct() if distinct else pairs


def snapshot_rows(bridge_df: DataFrame, persons: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Bridge pairs whose person and account versions both contain the date,
    with the account version's active flag (and both business keys)."""
    d = _date(as_of)
    p = valid_at(persons, d).select("person_sk", "person_id", "person_name")
    a = valid_at(accounts, d).select("account_sk", "acc_no", "acc_status", "acc_type")
    return (
        bridge_df.join(p, "person_sk", "inner")
        .join(a, "account_sk", "inner")
        .withColumn("status_flag", status_flag("acc_status"))
    )


def fact_snapshot(bridge_df: DataFrame, persons: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Daily snapshot fact: snapshot_date, date_sk, person_sk, account_sk, status_flag."""
    d = _date(as_of)
    return snapshot_rows(bridge_df, persons, accounts, d).select(
        d.alias("snapshot_date"), date_key(d).alias("date_sk"), "person_sk", "account_sk", "status_flag"
    )


def accounts_on_date(bridge_df: DataFrame, persons: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Who holds which account on a date, by business keys, with the flag."""
    return snapshot_rows(bridge_df, persons, accounts, as_of).select(
        "person_id", "acc_no", "person_name", "acc_status", "acc_type", "status_flag"
    )


def person_valid_at(persons: DataFrame, as_of) -> DataFrame:
    return valid_at(persons, _date(as_of)).select("person_id", "person_sk", "person_name", "start_date", "end_date")


def account_valid_at(accounts: DataFrame, as_of) -> DataFrame:
    return valid_at(accounts, _date(as_of)).select(
        "acc_no", "account_sk", "acc_status", "acc_type", "start_date", "end_date",
        status_flag("acc_status").alias("status_flag"),
    )


def identifiers_current(idens: DataFrame, persons: DataFrame) -> DataFrame:
    """Identifiers recorded under each person's current version."""
    p = current_versions(persons).select("person_sk", "person_id", "person_name")
    return idens.join(p, "person_sk", "inner").select("person_id", "person_name", "id_type", "id_value", "start_date")


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of the months from ``first``'s month through ``last``'s."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def dates_within(dates: list[dt.date], start: str, end: str) -> F.Column:
    """The run dates that fall in [start, end], as an array to explode; the
    list is a small fixed parameter, so no join against it is needed."""
    wanted = F.array(*[F.lit(d) for d in sorted(dates)])
    return F.filter(wanted, lambda d: d.between(F.col(start), F.col(end)))


def fact_month_ends(bridge_df: DataFrame, persons: DataFrame, accounts: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The snapshot rule for several run dates over one bridge of current
    versions: each pair meets its two versions by key, then yields every run
    date both versions contain."""
    p = persons.select("person_sk", F.col("start_date").alias("_ps"), F.col("end_date").alias("_pe"))
    a = accounts.select("account_sk", "acc_status", F.col("start_date").alias("_as"), F.col("end_date").alias("_ae"))
    pairs = bridge_df.join(p, "person_sk").join(a, "account_sk")
    both = pairs.withColumn("_lo", F.greatest("_ps", "_as")).withColumn("_hi", F.least("_pe", "_ae"))
    exploded = both.select("*", F.explode(dates_within(dates, "_lo", "_hi")).alias("snapshot_date"))
    return exploded.select(
        "snapshot_date", date_key("snapshot_date").alias("date_sk"), "person_sk", "account_sk",
        status_flag("acc_status").alias("status_flag"),
    )


def fact_day_range(bridge_df: DataFrame, persons: DataFrame, accounts: DataFrame, first, last) -> DataFrame:
    """The daily snapshot of every day from ``first`` through ``last`` over one
    bridge, as daily loads of that one state would give.  Each pair meets its
    two versions by key and is expanded only over the days both versions and
    the range share, so the work is the output and no calendar is joined."""
    lo, hi = _date(first), _date(last)
    p = persons.select("person_sk", F.col("start_date").alias("_ps"), F.col("end_date").alias("_pe"))
    a = accounts.select("account_sk", "acc_status", F.col("start_date").alias("_as"), F.col("end_date").alias("_ae"))
    pairs = bridge_df.join(p, "person_sk").join(a, "account_sk")
    span = pairs.select(
        "person_sk", "account_sk", "acc_status",
        F.greatest("_ps", "_as", lo).alias("_lo"), F.least("_pe", "_ae", hi).alias("_hi"),
    ).where(F.col("_lo") <= F.col("_hi"))
    days = span.select("*", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("snapshot_date"))
    return days.select(
        "snapshot_date", date_key("snapshot_date").alias("date_sk"), "person_sk", "account_sk",
        status_flag("acc_status").alias("status_flag"),
    )


def fact_history(
    links: DataFrame, persons: DataFrame, accounts: DataFrame, dates: list[dt.date]
) -> DataFrame:
    """True historical snapshots: for each run date, every link (undated,
    always valid) resolved to the person and account versions valid then.
    Each version is expanded to the run dates it contains (at most one version
    per key and date), and the link meets both by key and date."""
    pairs = (
        links.where(F.col("person_id").isNotNull() & F.col("acc_no").isNotNull())
        .select("person_id", "acc_no").distinct()
    )
    p = persons.select(
        "person_id", "person_sk", F.explode(dates_within(dates, "start_date", "end_date")).alias("snapshot_date")
    )
    a = accounts.select(
        "acc_no", "account_sk", status_flag("acc_status").alias("status_flag"),
        F.explode(dates_within(dates, "start_date", "end_date")).alias("snapshot_date"),
    )
    full = pairs.join(p, "person_id").join(a, ["acc_no", "snapshot_date"])
    return full.select(
        "snapshot_date", date_key("snapshot_date").alias("date_sk"), "person_sk", "account_sk", "status_flag"
    )

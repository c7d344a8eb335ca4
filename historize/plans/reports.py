"""Reports over the histories: who held what and when, month-end portfolios, and
one record per person.

None of them needs a surrogate key, so all work on versions by business key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historize.functions import status_flag
from historize.operators.history import current_versions
from historize.plans import gold, normalised
from historize.plans.model import BankingModel


def account_history(links: DataFrame, persons: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each link over all time, one row per period without a change.

    ``persons`` and ``accounts`` are versions by person_id and acc_no.  A link has no
    date of its own and always holds.  A period is shared by one version of each side
    and runs from valid_from to valid_to, both included.  Links whose person or account
    has no version give no row.
    """
    pairs = links.where(F.col("person_id").isNotNull() & F.col("acc_no").isNotNull()).select("person_id", "acc_no").distinct()
    p = persons.select("person_id", "person_name", F.col("start_date").alias("_ps"), F.col("end_date").alias("_pe"))
    a = accounts.select("acc_no", "acc_status", "acc_type", F.col("start_date").alias("_as"), F.col("end_date").alias("_ae"))
    shared = pairs.join(p, "person_id").join(a, "acc_no").where("_ps <= _ae AND _as <= _pe")
    return shared.select(
        "person_id", "acc_no",
        F.greatest("_ps", "_as").alias("valid_from"), F.least("_pe", "_ae").alias("valid_to"),
        "person_name", "acc_status", "acc_type", status_flag("acc_status").alias("status_flag"),
    )


_DATES_PER_MASK = 62  # bits of a long that can be set without reaching its sign


def portfolio(history: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Accounts, active accounts and holders on each date, by account type and in total.

    ``history`` is that of ``account_history``.  A person with accounts of two types
    counts under both and once in the total.  Dates on which nobody held an account
    give no row.

    Each account and each person is first reduced to one row per type, and one over all
    types, whose bits tell on which dates it counts.  So nothing is counted twice, and no
    task has to remember every account on every date.
    """
    ordered = sorted(set(dates))
    masks = [ordered[i:i + _DATES_PER_MASK] for i in range(0, len(ordered), _DATES_PER_MASK)]

    def bits(group: list[dt.date]) -> F.Column:
        """A bit for each date of the group within the period."""
        days = F.array(*[F.lit(d) for d in group])
        started = F.size(F.filter(days, lambda d: d < F.col("valid_from")))
        ended = F.size(F.filter(days, lambda d: d <= F.col("valid_to")))
        one = F.lit(1).cast("long")
        return F.call_function("shiftleft", one, ended) - F.call_function("shiftleft", one, started)

    def counted(i: int, group: list[dt.date]) -> F.Column:
        """The dates of the group on which a reduced row counts, and whether as active."""
        days = F.array(*[F.struct(F.lit(d).alias("day"), F.lit(1 << n).cast("long").alias("bit")) for n, d in enumerate(group)])
        held = F.filter(days, lambda d: d["bit"].bitwiseAND(F.col(f"_held{i}")) != 0)
        return F.transform(
            held, lambda d: F.struct(d["day"].alias("day"), (d["bit"].bitwiseAND(F.col(f"_active{i}")) != 0).alias("active"))
        )

    periods = history.select("acc_no", "person_id", "acc_type", "status_flag", *[bits(g).alias(f"_held{i}") for i, g in enumerate(masks)])
    sides = F.array(
        F.struct(F.col("acc_no").alias("acc_no"), F.lit(None).cast("string").alias("person_id")),
        F.struct(F.lit(None).cast("long").alias("acc_no"), F.col("person_id").alias("person_id")),
    )
    each = periods.withColumn("_side", F.explode(sides)).select(
        F.col("_side.acc_no").alias("acc_no"), F.col("_side.person_id").alias("person_id"), "acc_type", "status_flag",
        *[f"_held{i}" for i in range(len(masks))],
    )
    acc_no, person, kind = F.col("acc_no"), F.col("person_id"), F.col("acc_type")
    reduced = each.groupingSets([[acc_no, person, kind], [acc_no, person]], acc_no, person, kind).agg(
        (F.grouping("acc_type") == 1).alias("is_total"),
        *[F.bit_or(f"_held{i}").alias(f"_held{i}") for i in range(len(masks))],
        *[
            F.bit_or(F.when(F.col("status_flag") == 1, F.col(f"_held{i}")).otherwise(F.lit(0).cast("long"))).alias(f"_active{i}")
            for i in range(len(masks))
        ],
    )
    on_date = reduced.select(
        "acc_no", "person_id", "acc_type", "is_total", F.explode(F.concat(*[counted(i, g) for i, g in enumerate(masks)])).alias("_on")
    )
    return on_date.groupBy(F.col("_on.day").alias("snapshot_date"), "is_total", "acc_type").agg(
        F.count("acc_no").alias("n_accounts"),
        F.count(F.when(F.col("_on.active"), F.col("acc_no"))).alias("n_active"),
        F.count("person_id").alias("n_persons"),
    )


def dossiers(known: DataFrame, names: DataFrame, identifiers: DataFrame, accounts: DataFrame) -> DataFrame:
    """One record for each person_id of ``known`` with ordered lists of what belongs to it.

    ``names`` are name versions, ``identifiers`` has id_type, id_value and start_date,
    ``accounts`` has acc_no, acc_status and acc_type.  The rows of all sides are stacked
    and gathered in one aggregate, so that no side multiplies another.  A list without
    entries is empty, never NULL.  Rows of persons outside ``known`` are left out.
    """

    lists = {  # fields in the order that sorts the list, then in the order they are shown
        "names": (names, ("start_date", "end_date", "person_name"), ("person_name", "start_date", "end_date")),
        "identifiers": (identifiers, ("start_date", "id_value", "id_type"), ("id_type", "id_value", "start_date")),
        "accounts": (accounts, ("acc_no", "acc_status", "acc_type"), ("acc_no", "acc_status", "acc_type")),
    }
    rows = known.select("person_id", F.lit(True).alias("_known"))
    for name, (side, order, _) in lists.items():
        rows = rows.unionByName(side.select("person_id", F.struct(*order).alias(name)), allowMissingColumns=True)
    gathered = rows.groupBy("person_id").agg(
        F.max("_known").alias("_known"), *[F.sort_array(F.collect_list(name)).alias(name) for name in lists]
    )

    def shown(name: str, fields: tuple[str, ...]) -> F.Column:
        return F.transform(name, lambda entry: F.struct(*[entry[f].alias(f) for f in fields])).alias(name)

    return gathered.where("_known").select("person_id", *[shown(name, fields) for name, (_, _, fields) in lists.items()])


# ---------------------------------------------------------------- jobs over a source folder

def _history(m: BankingModel) -> DataFrame:
    return account_history(m.links, gold.person_versions(m.profile), gold.account_versions(m.accounts, m.account_details))


def holdings_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who held which account over all time, a row per period without a change."""
    return _history(BankingModel(spark, source_dir))


def monthly_portfolio(
    spark: SparkSession, source_dir: str, first: dt.date = dt.date(2020, 1, 31), last: dt.date = dt.date(2026, 6, 30)
) -> DataFrame:
    """The portfolio at each month end from ``first`` to ``last``."""
    return portfolio(_history(BankingModel(spark, source_dir)), gold.month_ends(first, last))


def person_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every known person with all names, identifiers and accounts."""
    m = BankingModel(spark, source_dir)
    now = current_versions(gold.account_versions(m.accounts, m.account_details)).select("acc_no", "acc_status", "acc_type")
    held = normalised.person_account(m.links).withColumnRenamed("account_id", "acc_no").join(now, "acc_no", "left")
    known = normalised.person(m.links, m.profile, m.iden)
    return dossiers(known, gold.person_versions(m.profile), normalised.first_sightings(m.iden), held)

"""Gold tables kept by a stream of small deliveries against a full build of the same rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException

from historize.plans.model import BankingModel
from historize.specs import SOURCE_NAMES, SOURCE_SCHEMAS
from historize.streaming import gold_tables

AS_OF = dt.date(2024, 3, 31)
START = dt.datetime(2024, 1, 1)


def _rows(seed: int) -> dict[str, list[tuple]]:
    rnd = random.Random(seed)

    def day():
        return None if rnd.random() < 0.05 else START + dt.timedelta(days=rnd.randrange(80), hours=rnd.randrange(24))

    def person():
        return rnd.choice(["P1", "P2", "P3", "P4", "p1", None])

    def account():
        return rnd.choice([1, 2, 3, 4, 5, None])

    return {
        "accounts": [(account(), day(), rnd.choice(["Active", " Closed", None]), START) for _ in range(150)],
        "account_details": [(account(), day(), rnd.choice(["Loan", "Savings"]), START) for _ in range(150)],
        "person": [(account(), person(), START) for _ in range(12)],
        "person_profile": [(person(), rnd.choice(["Ann", "Bo", None]), day(), START) for _ in range(15)],
        "person_iden": [(person(), rnd.choice(["7 (nid)", "7 (pass)", "8", None]), day(), START) for _ in range(60)],
    }


def _land(spark, rows, landing, part, parts):
    for name in SOURCE_NAMES:
        here = rows[name][part::parts]
        spark.createDataFrame(here, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(f"{landing}/{name}/{part}")


def _bag(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


PERSON = ["person_id", "person_name", "start_date", "end_date", "is_current"]
ACCOUNT = ["acc_no", "acc_status", "acc_type", "start_date", "end_date", "is_current"]


def test_streamed_gold_tables_equal_a_full_build(spark, tmp_path):
    rows, landing, state = _rows(1), f"{tmp_path}/landing", f"{tmp_path}/state"

    def run(**options):
        return gold_tables.keep_gold_tables(spark, landing, state, f"{tmp_path}/ckpt", AS_OF, **options)

    _land(spark, rows, landing, 0, 3)
    _land(spark, rows, landing, 1, 3)
    with pytest.raises(PySparkException, match="stopped after committing"):
        run(fail_after={0})
    run()
    keys = {(r.person_id, r.start_date): r.person_sk for r in gold_tables.read_gold(spark, state, "dim_person").collect()}
    _land(spark, rows, landing, 2, 3)
    fact = run()

    def table(name):
        return gold_tables.read_gold(spark, state, name)

    m = BankingModel(spark, sources={n: spark.createDataFrame(rows[n], SOURCE_SCHEMAS[n]) for n in SOURCE_NAMES})
    persons, accounts = table("dim_person"), table("dim_account")
    assert _bag(persons, PERSON) == _bag(m.dim_person, PERSON)
    assert _bag(accounts, ACCOUNT) == _bag(m.dim_account, ACCOUNT)
    for row in persons.collect():
        assert keys.get((row.person_id, row.start_date), row.person_sk) == row.person_sk

    def named(pairs, p, a, *more):
        return _bag(pairs.join(p, "person_sk").join(a, "account_sk"), ["person_id", "acc_no", *more])

    built = m.fact(AS_OF)
    assert named(table("bridge_person_account"), persons, accounts) == named(m.bridge, m.dim_person, m.dim_account)
    more = ["snapshot_date", "date_sk", "status_flag"]
    assert _bag(fact, ["person_id", "acc_no", *more]) == named(built, m.dim_person, m.dim_account, *more) != []
    idens = ["person_id", "id_value", "id_type", "start_date"]
    want = m.dim_person_iden.join(m.dim_person.select("person_sk", "person_id"), "person_sk")
    assert _bag(table("dim_person_iden"), idens) == _bag(want, idens) != []


def test_late_names_move_identifiers_and_keep_their_keys(spark, tmp_path):
    def at(month, day=1):
        return dt.datetime(2024, month, day)

    landing = f"{tmp_path}/landing"

    def delivered(part, names, idens):
        for name, rows in (("person_profile", names), ("person_iden", idens)):
            spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(f"{landing}/{name}/{part}")
        found = gold_tables.keep_identifier_dimension(spark, landing, f"{tmp_path}/state", f"{tmp_path}/ckpt")
        return {(r.id_value, r.start_date.month): r for r in found.collect()}

    first = delivered(0, [("P1", "Ann", at(3), at(3))], [("P1", "7 (pass)", at(5), at(5)), ("P1", "8", at(1), at(5)), ("P1", None, at(5), at(5))])
    assert {k: r.version_start.month for k, r in first.items()} == {("7", 5): 3, (None, 5): 3}
    second = delivered(1, [("P1", "Bo", at(4), at(6))], [("P1", "7 (nid)", at(5), at(6)), ("P1", "7 (pass)", at(5), at(6))])
    assert {k: r.version_start.month for k, r in second.items()} == {("7", 5): 4, (None, 5): 4}
    assert (second["7", 5].id_type, second["7", 5].iden_sk) == ("NID", first["7", 5].iden_sk)
    assert second["7", 5].person_sk != first["7", 5].person_sk
    third = delivered(2, [("P1", "Cy", at(1), at(7))], [("P2", "9", at(1), at(7))])
    assert {k: r.version_start.month for k, r in third.items()} == {("7", 5): 4, (None, 5): 4, ("8", 1): 1}
    assert len({r.iden_sk for r in third.values()}) == 3
    assert third["7", 5].iden_sk == first["7", 5].iden_sk

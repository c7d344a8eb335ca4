"""First load of the typed warehouse: refusals, what they drag along, defaults and reruns."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException

from historize.plans import typed_warehouse, warehouse, warehouse_jobs
from historize.plans.model import BankingModel

FIRST, OPEN = dt.date(2021, 5, 1), dt.date(9999, 12, 31)


def _tables(spark):
    """Rows made up for the tests: person 2 and account 12 break a constraint each."""
    persons = [
        (1, "P1", "Ada", FIRST, OPEN, 1),
        (2, "P2", None, FIRST, OPEN, 1),
        (3, "P3", "É" * 100, dt.date(2030, 12, 31), OPEN, 1),
        (4, "P4 is too long", "Bob", dt.date(2019, 12, 31), OPEN, 1),
    ]
    accounts = [
        (11, 501, "Active", "Savings", FIRST, OPEN, 1),
        (12, 502, "Active", "Fixed Deposit", FIRST, OPEN, 1),
        (13, 503, "Closed", "Loan", FIRST, dt.date(2018, 1, 1), 0),
    ]
    idens = [(1, 1, "A1", "NID", FIRST), (2, 2, "A2", "NID", FIRST), (3, 9, "A3", "NID", FIRST), (4, 1, "x" * 51, "NID", FIRST)]
    pairs = [(1, 11), (2, 11), (1, 12), (3, 13)]
    fact = [(20260630, p, a, 1) for p, a in pairs] + [(20310101, 1, 11, 1)]
    version = "start_date date, end_date date, is_current int"
    return {
        "dim_date": warehouse.calendar(spark),
        "dim_person": spark.createDataFrame(persons, f"person_sk long, person_id string, person_name string, {version}"),
        "dim_account": spark.createDataFrame(accounts, f"account_sk long, acc_no long, acc_status string, acc_type string, {version}"),
        "dim_person_iden": spark.createDataFrame(idens, "iden_sk long, person_sk long, id_value string, id_type string, start_date date"),
        "bridge_person_account": spark.createDataFrame(pairs, "person_sk long, account_sk long"),
        "fact_account_snapshot": spark.createDataFrame(fact, "date_sk int, person_sk long, account_sk long, status_flag int"),
    }


def _counts(df):
    return {r.table_name: (r.loaded_rows, r.refused_rows) for r in df.collect()}


def test_a_refused_row_takes_along_what_points_at_it(spark, tmp_path):
    found = _counts(typed_warehouse.initial_load(spark, _tables(spark), "typed_a", str(tmp_path)))
    assert found == {
        "dim_date": (4018, 0),
        "dim_person": (2, 2),
        "dim_account": (2, 1),
        "dim_person_iden": (1, 3),
        "bridge_person_account": (2, 2),
        "fact_account_snapshot": (2, 3),
    }
    refused = {(r.table_name, *json.loads(r.record).values()): r.reasons for r in spark.table("typed_a.refused_rows").collect()}
    assert refused["bridge_person_account", 2, 11] == ["person_sk is not in dim_person"]
    assert refused["bridge_person_account", 1, 12] == ["account_sk is not in dim_account"]
    assert refused["fact_account_snapshot", 1, 11, 1, 20310101] == ["date_sk is not in dim_date"]
    assert refused["dim_account", 12, 502, "Active", "Fixed Deposit", "2021-05-01", "9999-12-31", 1] == [
        "acc_type is longer than 10 characters"
    ]
    [of_bob] = [reasons for row, reasons in refused.items() if row[1] == 4 and row[0] == "dim_person"]
    assert of_bob == ["person_id is longer than 10 characters", "start_date is outside 2020-01-01 to 2030-12-31"]
    assert sorted(map(tuple, spark.table("typed_a.bridge_person_account").collect())) == [(1, 11), (3, 13)]


def test_tables_are_typed_and_later_inserts_get_the_default(spark, tmp_path):
    typed_warehouse.initial_load(spark, _tables(spark), "typed_b", str(tmp_path))
    assert dict(spark.table("typed_b.dim_date").dtypes) == {
        "date_sk": "int", "full_date": "date", "day_num": "tinyint", "month_num": "tinyint",
        "month_name": "string", "quarter_num": "tinyint", "year_num": "smallint",
    }
    insert = "INSERT INTO typed_b.dim_person (person_sk, person_id, person_name, start_date, end_date) VALUES "
    spark.sql(insert + "(7, 'P7', 'Eve', DATE'2022-01-01', DATE'9999-12-31')")
    assert spark.table("typed_b.dim_person").where("person_sk = 7").first().is_current == 1
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(insert + "(8, 'P8 is too long', 'Eve', DATE'2022-01-01', DATE'9999-12-31')")


def test_a_rerun_replaces_and_a_stopped_load_leaves_the_tables(spark, tmp_path):
    tables = _tables(spark)
    typed_warehouse.initial_load(spark, tables, "typed_c", str(tmp_path / "1"))
    fewer = tables | {"dim_person": tables["dim_person"].where("person_sk = 1")}
    broken = fewer | {"fact_account_snapshot": tables["dim_date"]}
    with pytest.raises(PySparkException):
        typed_warehouse.initial_load(spark, broken, "typed_c", str(tmp_path / "2"))
    assert spark.table("typed_c.dim_person").count() == 2
    found = _counts(typed_warehouse.initial_load(spark, fewer, "typed_c", str(tmp_path / "3")))
    assert found["dim_person"] == (1, 0) and found["bridge_person_account"] == (1, 3)
    assert spark.table("typed_c.refused_rows").count() == sum(refused for _, refused in found.values())


def test_empty_tables_have_zeros(spark, tmp_path):
    empty = {name: df.limit(0) for name, df in _tables(spark).items()}
    found = _counts(typed_warehouse.initial_load(spark, empty, "typed_d", str(tmp_path)))
    assert found == dict.fromkeys(empty, (0, 0))


def test_loaded_and_refused_rows_are_those_of_the_build(spark, small_dir):
    found = _counts(warehouse_jobs.warehouse_created(spark, small_dir, database="typed_e"))
    m = BankingModel(spark, small_dir)
    built = {
        "dim_person": m.dim_person, "dim_account": m.dim_account, "dim_person_iden": m.dim_person_iden,
        "bridge_person_account": m.bridge, "fact_account_snapshot": m.fact("2026-06-30"),
    }
    assert {n: sum(found[n]) for n in built} == {n: df.count() for n, df in built.items()}
    assert all(min(found[n]) > 0 for n in built)

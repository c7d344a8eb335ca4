"""Reports over the histories, on rows made up for the tests and against the fact history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from historize.plans import gold, lake_jobs, load_log, reports

OPEN = dt.date(9999, 12, 31)
VERSION = "start_date date, end_date date, is_current int"


def day(month, of_month=1):
    return dt.date(2021, month, of_month)


def _history(spark):
    links = spark.createDataFrame([("P1", 1), ("P1", 1), ("P1", 2), ("P2", 1), ("P3", 1), (None, 1)], "person_id string, acc_no long")
    persons = [("P1", "Ann", day(1), day(3, 31), 0), ("P1", None, day(4), OPEN, 1), ("P2", "Bo", day(6), OPEN, 1)]
    accounts = [
        (1, "active", "Loan", day(2), day(4, 30), 0), (1, "Closed", "Loan", day(5), OPEN, 1),
        (2, "Active", None, day(1), OPEN, 1),
    ]
    return reports.account_history(
        links,
        spark.createDataFrame(persons, f"person_id string, person_name string, {VERSION}"),
        spark.createDataFrame(accounts, f"acc_no long, acc_status string, acc_type string, {VERSION}"),
    )


def test_periods_share_one_version_of_each_side(spark):
    assert sorted(map(tuple, _history(spark).collect()), key=lambda r: r[:3]) == [
        ("P1", 1, day(2), day(3, 31), "Ann", "active", "Loan", 1),
        ("P1", 1, day(4), day(4, 30), None, "active", "Loan", 1),
        ("P1", 1, day(5), OPEN, None, "Closed", "Loan", 0),
        ("P1", 2, day(1), day(3, 31), "Ann", "Active", None, 1),
        ("P1", 2, day(4), OPEN, None, "Active", None, 1),
        ("P2", 1, day(6), OPEN, "Bo", "Closed", "Loan", 0),
    ]


def test_portfolio_counts_each_holder_once_in_the_total(spark):
    found = reports.portfolio(_history(spark), [dt.date(2020, 12, 31), day(1, 31), day(6, 30)])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [
            (day(1, 31), False, None, 1, 1, 1),
            (day(1, 31), True, None, 1, 1, 1),
            (day(6, 30), False, None, 1, 1, 1),
            (day(6, 30), False, "Loan", 1, 0, 2),
            (day(6, 30), True, None, 2, 1, 2),
        ],
        key=str,
    )


def test_history_agrees_with_the_fact_at_every_month_end(spark, small_dir):
    dates = gold.month_ends(dt.date(2020, 1, 31), dt.date(2026, 6, 30))
    history = reports.holdings_over_time(spark, small_dir)
    held = history.select(
        F.explode(gold.dates_within(dates, "valid_from", "valid_to")).alias("snapshot_date"), "person_id", "acc_no", "status_flag"
    )
    fact = lake_jobs.historical_snapshots(spark, small_dir)
    persons = lake_jobs.gold_dim_person(spark, small_dir).select("person_sk", "person_id")
    accounts = lake_jobs.gold_dim_account(spark, small_dir).select("account_sk", "acc_no")
    fact = fact.join(persons, "person_sk").join(accounts, "account_sk").select(*held.columns)
    assert held.exceptAll(fact).isEmpty() and fact.exceptAll(held).isEmpty() and not fact.isEmpty()


def test_dossiers_hold_ordered_lists_and_everyone_known(spark):
    known = spark.createDataFrame([("P1",), ("P2",), (" P1",)], "person_id string")
    names = [("P1", None, day(5), OPEN, 1), ("P1", "Ann", day(1), day(4, 30), 0), ("P9", "Eve", day(1), OPEN, 1)]
    idens = [("P1", "b", "NID", day(2)), ("P1", "B", "OTHER", day(2)), ("P1", "c", "NID", day(1))]
    accounts = [("P1", 7, None, None), ("P1", -3, "Active", "Loan"), ("P2", 7, None, None)]
    found = reports.dossiers(
        known,
        spark.createDataFrame(names, f"person_id string, person_name string, {VERSION}"),
        spark.createDataFrame(idens, "person_id string, id_value string, id_type string, start_date date"),
        spark.createDataFrame(accounts, "person_id string, acc_no long, acc_status string, acc_type string"),
    )
    assert {r.person_id: tuple([tuple(e) for e in column] for column in r[1:]) for r in found.collect()} == {
        "P1": (
            [("Ann", day(1), day(4, 30)), (None, day(5), OPEN)],
            [("NID", "c", day(1)), ("OTHER", "B", day(2)), ("NID", "b", day(2))],
            [(-3, "Active", "Loan"), (7, None, None)],
        ),
        "P2": ([], [], [(7, None, None)]),
        " P1": ([], [], []),
    }


def test_dossiers_hold_every_row_of_the_model(spark, small_dir):
    found = reports.person_records(spark, small_dir)
    assert found.schema.simpleString() == (
        "struct<person_id:string,names:array<struct<person_name:string,start_date:date,end_date:date>>,"
        "identifiers:array<struct<id_type:string,id_value:string,start_date:date>>,"
        "accounts:array<struct<acc_no:bigint,acc_status:string,acc_type:string>>>"
    )
    sizes = found.agg(*[F.sum(F.size(c)) for c in ("names", "identifiers", "accounts")]).first()
    assert sizes[0] == lake_jobs.gold_dim_person(spark, small_dir).count()
    assert min(sizes) > 0


def test_the_log_keeps_earlier_runs(spark, small_dir, tmp_path):
    path = str(tmp_path / "log")
    for run in ("a", "b", "b"):
        found = load_log.load_audited(spark, small_dir, path, run)
    assert found.count() == 5
    log = load_log.read_log(spark, path)
    assert {tuple(r) for r in log.groupBy("run_id").count().collect()} == {("a", 5), ("b", 5)}
    assert log.where("rejected_rows + repeated_rows + unused_rows + used_rows <> source_rows").isEmpty()


def test_portfolio_counts_many_dates_without_a_row_for_each_account_and_date(spark):
    rows = [
        ("p", 1, day(1, 1), dt.date(9999, 12, 31), "Savings", 1),
        ("q", 1, day(1, 1), day(3, 10), "Savings", 1),
        ("p", 2, day(2, 1), dt.date(9999, 12, 31), None, 0),
    ]
    history = spark.createDataFrame(
        rows, "person_id string, acc_no long, valid_from date, valid_to date, acc_type string, status_flag int"
    )
    dates = [day(1, 1) + dt.timedelta(days=i) for i in range(-1, 130)]
    found = reports.portfolio(history, dates)
    expected = set()
    for d in dates[1:]:
        both, second = 1 + (d <= day(3, 10)), d >= day(2, 1)
        expected |= {(d, False, "Savings", 1, 1, both), (d, True, None, 1 + second, 1, both)}
        expected |= {(d, False, None, 1, 0, 1)} if second else set()
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    # A distinct count would keep each account and person of each date in memory.
    assert "distinct" not in found._jdf.queryExecution().analyzed().toString().lower()

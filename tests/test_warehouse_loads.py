"""Every incremental load on a few rows; the expected tables are worked by hand."""

from __future__ import annotations

import datetime as dt

from banking_rows import ACCOUNTS, BRIDGE, IDENS, OPEN, PERSONS, found, source, table
from historize.operators.calendar import dim_date
from historize.plans import warehouse as wh

ANN, BOB = (1, "A", "Ann", "2021-01-01", OPEN, 1), (2, "B", "Bob", "2021-01-01", OPEN, 1)
LOAN = (1, 5, "ACTIVE", "LOAN", "2021-01-01", OPEN, 1)


def staged_names(spark, rows):
    return table(spark, "person_id string, eff_date date, person_name string", rows)


def test_a_changed_name_closes_the_current_version(spark):
    staged = [
        ("A", "2021-01-20", "Ann"), ("A", "2021-03-01", "Anna"), ("A", "2021-02-01", "Anne"),
        ("B", "2021-02-01", None), ("B", "2021-01-01", "Rob"), ("C", "2021-02-01", "Cid"),
    ]
    old = (3, "A", "Amy", "2020-01-01", "2020-12-31", 0)
    told = wh.expire_person(table(spark, PERSONS, [ANN, BOB, old]), staged_names(spark, staged))
    assert found(told) == [(1, "A", "Ann", "2021-01-01", "2021-01-31", 0), BOB, old]


def test_every_unknown_name_row_is_inserted(spark):
    staged = [("A", "2021-01-01", "Ann"), ("A", "2021-02-01", "Ann"), ("B", "2021-01-01", None), ("B", "2021-03-01", "Rob"), ("B", "2021-03-01", "Rob")]
    told = wh.insert_person(table(spark, PERSONS, [ANN, BOB]), staged_names(spark, staged))
    assert found(told) == [
        ANN, BOB,
        (3, "A", "Ann", "2021-02-01", OPEN, 1),
        (4, "B", None, "2021-01-01", OPEN, 1),
        (5, "B", "Rob", "2021-03-01", OPEN, 1),
        (6, "B", "Rob", "2021-03-01", OPEN, 1),
    ]


def test_a_changed_account_is_closed_only_on_days_with_status_and_type(spark):
    status = source(spark, "accounts", [(5, "2021-02-01", "CLOSED"), (5, "2021-03-01T10:00:00", "ACTIVE"), (5, "2021-03-01", "CLOSED")])
    details = source(spark, "account_details", [(5, "2021-03-01", "LOAN"), (5, "2021-02-02", "CARD")])
    told = wh.expire_account(table(spark, ACCOUNTS, [LOAN]), status, details)
    assert found(told) == [(1, 5, "ACTIVE", "LOAN", "2021-01-01", "2021-02-28", 0)]


def test_every_unknown_pair_of_status_and_type_is_inserted(spark):
    status = source(spark, "accounts", [(5, "2021-01-01", "ACTIVE"), (5, "2021-01-01", "CLOSED"), (5, "2021-01-01", "CLOSED"), (6, "2021-01-01", "ACTIVE")])
    details = source(spark, "account_details", [(5, "2021-01-01", "LOAN"), (None, "2021-01-01", "LOAN")])
    told = wh.insert_account(table(spark, ACCOUNTS, [LOAN]), status, details)
    assert found(told) == [LOAN, (2, 5, "CLOSED", "LOAN", "2021-01-01", OPEN, 1), (3, 5, "CLOSED", "LOAN", "2021-01-01", OPEN, 1)]


def test_repeated_pairs_of_a_busy_day_are_counted_and_only_inserted_at_the_end(spark):
    status = source(spark, "accounts", [(5, "2021-02-01", "CLOSED")] * 3 + [(5, "2021-02-01", "ACTIVE")])
    details = source(spark, "account_details", [(5, "2021-02-01", "LOAN")] * 2)
    assert wh.staged_account_pairs(status, details).count() == 2
    told = found(wh.insert_account(table(spark, ACCOUNTS, [LOAN]), status, details))
    values = ["ACTIVE"] * 2 + ["CLOSED"] * 6
    assert told == [LOAN, *[(k, 5, v, "LOAN", "2021-02-01", OPEN, 1) for k, v in enumerate(values, 2)]]


def shuffled_joins(df):
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")


def test_a_small_batch_of_names_does_not_shuffle_the_dimension(spark):
    merged = wh.merge_person(table(spark, PERSONS, [ANN, BOB]), staged_names(spark, [("A", "2021-03-01", "Ada")]))
    assert shuffled_joins(merged) == 0


def test_a_small_batch_of_accounts_does_not_shuffle_the_dimension(spark):
    batch = table(spark, "acc_no long, eff_date date, acc_status string, acc_type string", [(5, "2021-03-01", "CLOSED", "LOAN")])
    assert shuffled_joins(wh.merge_account(table(spark, ACCOUNTS, [LOAN]), batch)) == 0


def test_a_merge_corrects_splices_and_opens_versions(spark):
    second = (3, "A", "Anna", "2021-06-01", OPEN, 1)
    dim = table(spark, PERSONS, [(1, "A", "Ann", "2021-01-01", "2021-05-31", 0), second, BOB])
    batch = staged_names(spark, [("A", "2021-01-01", "Amy"), ("A", "2021-03-01", "Ada"), ("A", "2021-07-01", "Anna"), ("C", "2021-01-01", None)])
    merged = [
        (1, "A", "Amy", "2021-01-01", "2021-02-28", 0), BOB, second,
        (4, "A", "Ada", "2021-03-01", "2021-05-31", 0), (5, "C", None, "2021-01-01", OPEN, 1),
    ]
    told = wh.merge_person(dim, batch)
    assert found(told) == merged
    assert found(wh.merge_person(told, batch)) == merged


def test_new_links_join_the_bridge_once(spark):
    persons = table(spark, PERSONS, [(9, "A", "Amy", "2020-01-01", "2020-12-31", 0), ANN, BOB])
    links = source(spark, "person", [(5, "A"), (5, "A"), (5, "B"), (6, "A"), (None, "A")])
    told = wh.append_bridge(table(spark, BRIDGE, [(9, 1), (1, 1)]), links, persons, table(spark, ACCOUNTS, [LOAN]))
    assert found(told) == [(1, 1), (2, 1), (9, 1)]


def test_new_identifiers_are_tied_to_the_version_of_their_day(spark):
    persons = table(spark, PERSONS, [(9, "A", "Amy", "2020-01-01", "2020-12-31", 0), ANN])
    known = (1, 1, "7 (NID)", "NID", "2021-01-01")
    rows = [("A", "7 (NID)", "2021-01-01"), ("A", "7 (NID)", "2020-12-31T23:00:00"), ("A", "8 (Passport)", "2021-05-01"), ("A", "8 (Passport)", "2021-05-01"), ("A", "9", "2019-01-01"), ("Z", "9", "2021-01-01")]
    told = wh.append_identifiers(table(spark, IDENS, [known]), source(spark, "person_iden", rows), persons)
    assert found(told) == [
        known, (2, 1, "8 (Passport)", "PASSPORT", "2021-05-01"), (3, 1, "8 (Passport)", "PASSPORT", "2021-05-01"),
        (4, 9, "7 (NID)", "NID", "2020-12-31"),
    ]


def test_calendar_days(spark):
    assert found(dim_date(spark, dt.date(2024, 2, 29), dt.date(2024, 3, 1))) == [
        (20240229, "2024-02-29", 29, 2, "February", 1, 2024), (20240301, "2024-03-01", 1, 3, "March", 1, 2024),
    ]

"""Generic operators on rows built here, against plain-Python versions of the
same rules: dense keys, per-day reduction, Type 2 versioning, and the
streamed merge that splices late rows (made-up people and names)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from historize.operators.history import reduce_per_day, scd2_build
from historize.operators.keys import dense_key
from historize.streaming.dimensions import PERSON_STATE, merge_person_rows, visible

D = dt.date
OPEN = D(9999, 12, 31)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _brute_versions(rows):
    """rows: (person, day, name) with NULL keys/days; max name per day, then
    a version wherever the name differs from the day before."""
    per_day = {}
    for p, d, n in rows:
        if p is None or d is None:
            continue
        cur = per_day.get((p, d), "__none__")
        if cur == "__none__":
            per_day[(p, d)] = n
        elif n is not None and (cur is None or n > cur):
            per_day[(p, d)] = n
    out = []
    for p in sorted({k[0] for k in per_day}):
        days = sorted(d for (q, d) in per_day if q == p)
        kept = []
        for i, d in enumerate(days):
            if i == 0 or per_day[(p, d)] != per_day[(p, days[i - 1])]:
                kept.append(d)
        for i, d in enumerate(kept):
            nxt = kept[i + 1] if i + 1 < len(kept) else None
            end = nxt - dt.timedelta(days=1) if nxt else OPEN
            out.append((p, per_day[(p, d)], d, end, 0 if nxt else 1))
    return out


def _rows(seed, n=300):
    rnd = random.Random(seed)
    people = ["P1", "P2", " P3", "p1", None]
    names = ["Ann", "Bob", None, "Cy"]
    return [
        (rnd.choice(people), rnd.choice([None] + [D(2024, 1, 1) + dt.timedelta(days=rnd.randrange(40))] * 9),
         rnd.choice(names))
        for _ in range(n)
    ]


def test_dense_key_numbers_rows_in_order_across_partitions(spark):
    rows = [(f"k{i % 97:03d}", i) for i in range(2000)] + [(None, -1)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    keyed = dense_key(df, ["k", "v"], "sk", num_partitions=5).collect()
    got = sorted((r.sk, r.k, r.v) for r in keyed)
    want_order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [(g[1], g[2]) for g in got] == want_order


def test_reduce_per_day_takes_greatest_value_and_drops_null_keys(spark):
    rows = [("a", D(2024, 1, 1), None), ("a", D(2024, 1, 1), "x"), ("a", D(2024, 1, 1), "w"),
            (None, D(2024, 1, 1), "z"), ("b", None, "z"), ("b", D(2024, 1, 2), None)]
    df = spark.createDataFrame(rows, "p string, d date, n string")
    got = sorted(tuple(r) for r in reduce_per_day(df, ["p"], "d", ["n"]).collect())
    assert got == [("a", D(2024, 1, 1), "x"), ("b", D(2024, 1, 2), None)]


def test_scd2_build_matches_brute_force(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "person_id string, eff_date date, person_name string")
    dim = scd2_build(df, ["person_id"], "eff_date", ["person_name"], "person_sk")
    got = _sorted((r.person_id, r.person_name, r.start_date, r.end_date, r.is_current) for r in dim.collect())
    assert got == _sorted(_brute_versions(rows))
    keys = sorted(r.person_sk for r in dim.collect())
    assert keys == list(range(1, len(keys) + 1))


def _as_source(spark, rows):
    return spark.createDataFrame(
        [(p, n, dt.datetime(d.year, d.month, d.day, 9, 30) if d else None, dt.datetime(2024, 3, 1))
         for p, d, n in rows],
        "PERSON string, NAME string, DATE timestamp_ntz, LOAD_TS timestamp_ntz",
    )


def test_streamed_merge_in_any_batches_equals_rebuild(spark):
    rows = _rows(11, 200)
    rnd = random.Random(3)
    rnd.shuffle(rows)  # later batches carry earlier days: late rows
    state = spark.createDataFrame([], PERSON_STATE)
    seen_keys = {}
    for start in range(0, len(rows), 40):
        state = merge_person_rows(state, _as_source(spark, rows[start:start + 40])).checkpoint(eager=True)
        for r in state.collect():
            seen_keys.setdefault((r.person_id, r.start_date), set()).add(r.person_sk)
    final = visible(state).collect()
    got = _sorted((r.person_id, r.person_name, r.start_date, r.end_date, r.is_current) for r in final)
    assert got == _sorted(_brute_versions(rows))
    assert len({r.person_sk for r in final}) == len(final)
    for r in final:
        # a version that survived kept the key it was first given
        assert len(seen_keys[(r.person_id, r.start_date)]) == 1


def test_account_changes_against_brute_force(spark):
    from historize.plans.gold import account_changes

    # Made-up versions: a NULL status that gets filled, a day changing both
    # attributes, a repeated pair that changes nothing, a single-version account.
    rows = [
        (1, 10, "Active", "Savings", D(2020, 1, 1)),
        (2, 10, None, "Savings", D(2020, 3, 1)),
        (3, 10, "Frozen", "Savings", D(2020, 4, 1)),
        (4, 10, "Closed", None, D(2021, 1, 1)),
        (5, 10, "Closed", None, D(2021, 2, 1)),
        (6, 20, "Active", "Loan", D(2022, 5, 5)),
        (7, 30, "Dormant", "Joint", D(2023, 1, 1)),
        (8, 30, "Active", "Current", D(2023, 1, 2)),
    ]
    df = spark.createDataFrame(
        rows, "account_sk long, acc_no long, acc_status string, acc_type string, start_date date"
    )
    want = []
    for acc in sorted({r[1] for r in rows}):
        hist = sorted((r for r in rows if r[1] == acc), key=lambda r: r[4])
        for before, after in zip(hist, hist[1:]):
            for field, i in (("acc_status", 2), ("acc_type", 3)):
                if before[i] != after[i]:
                    want.append((acc, after[0], after[4], field, before[i], after[i]))
    got = [tuple(r) for r in account_changes(df).collect()]
    assert _sorted(got) == _sorted(want)
    assert len(want) == 6

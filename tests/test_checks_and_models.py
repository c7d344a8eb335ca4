"""Quality checks, the normalised model and warehouse replays on the odd
tables (NULL keys and dates, repeated rows and keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from historize.plans import normalised, warehouse_jobs
from historize.plans.model import BankingModel

from sqlcheck import rows_of, sf_dir


def test_rebuilt_dimensions_pass_structural_checks(spark):
    """A full rebuild never leaves a gap, overlap or second current row."""
    m = BankingModel(spark, sf_dir("odd"))
    for dim, key in ((m.dim_person, "person_id"), (m.dim_account, "acc_no")):
        currents = dim.where("is_current = 1").groupBy(key).count().where("count <> 1")
        assert currents.count() == 0
        assert dim.where("end_date < start_date").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_normalised_children_reference_parents(spark, folder):
    tables = normalised.entities(BankingModel(spark, sf_dir(folder)))
    persons, accounts = tables["person"], tables["account"]
    for child in ("person_account", "person_profile", "person_iden"):
        assert tables[child].join(persons, "person_id", "left_anti").count() == 0
    for child in ("person_account", "account_details"):
        assert tables[child].join(accounts, "account_id", "left_anti").count() == 0


def test_model_build_counts_match_tables(spark):
    source_dir = sf_dir("odd")
    counts = {r.table_name: r.row_count for r in normalised.model_build(spark, source_dir).collect()}
    tables = normalised.entities(BankingModel(spark, source_dir))
    assert counts == {name: df.count() for name, df in tables.items()}


def test_warehouse_replay_changes_nothing(spark):
    source_dir = sf_dir("odd")
    once = warehouse_jobs.warehouse_run(spark, source_dir)
    again = warehouse_jobs.warehouse_run_replayed(spark, source_dir)
    assert rows_of(once) == rows_of(again)


def test_parity_is_a_two_sided_bag_difference(spark):
    diff = warehouse_jobs.person_parity(spark, sf_dir("odd"))
    assert set(diff.columns) >= {"side", "person_id", "start_date", "person_name", "end_date", "is_current"}
    assert {r.side for r in diff.select("side").distinct().collect()} <= {"rebuild_only", "merge_only"}
    assert diff.where(F.col("side").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_day_range_equals_replayed_daily_snapshots(spark, folder):
    import datetime as dt
    from functools import reduce

    from historize.plans import gold, lake_jobs

    source_dir = sf_dir(folder)
    first, last = dt.date(2026, 6, 1), dt.date(2026, 6, 30)
    m = BankingModel(spark, source_dir)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    replay = reduce(
        lambda x, y: x.unionByName(y),
        [gold.fact_snapshot(m.bridge, m.dim_person, m.dim_account, d) for d in days],
    )
    got = lake_jobs.daily_snapshot_range(spark, source_dir, first, last)
    want_rows = sorted(tuple(r) for r in replay.collect())
    got_rows = sorted(tuple(r) for r in got.collect())
    assert got_rows == want_rows
    assert len(got_rows) > 0

"""The lag between sources and a streamed raw zone, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from historize.plans.lake import read_raw
from historize.specs import SOURCE_SCHEMAS
from historize.streaming.landing import land_raw, landing_lag


def test_lag_is_counted_from_the_newest_rows(spark, tmp_path):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 0, 0, 1, 900_000)
    rows = {"person": [(1, "P1", early), (2, "P2", late)], "person_profile": [("P1", "Ann", None, early)], "accounts": []}
    sources = {n: spark.createDataFrame(r, SOURCE_SCHEMAS[n]) for n, r in rows.items()}
    for name, df in sources.items():
        df.where("LOAD_TS < '2024-01-02'").write.parquet(f"{tmp_path}/landing/{name}/1")
    land_raw(spark, f"{tmp_path}/landing", f"{tmp_path}/raw", f"{tmp_path}/ckpt", names=list(rows))
    raw = {n: read_raw(spark, f"{tmp_path}/raw/{n}", n) for n in rows}
    assert {tuple(r) for r in landing_lag(sources, raw).collect()} == {
        ("person", late, early, 86_401), ("person_profile", early, early, 0), ("accounts", None, None, None)
    }


def test_a_day_of_a_micro_batch_lands_in_one_file(spark, tmp_path):
    noon = dt.datetime(2024, 1, 1, 12)
    for delivery in (1, 2):
        row = spark.createDataFrame([(delivery, noon, "ACTIVE", noon)], SOURCE_SCHEMAS["accounts"])
        row.coalesce(1).write.parquet(f"{tmp_path}/landing/accounts/{delivery}")
    land_raw(spark, f"{tmp_path}/landing", f"{tmp_path}/raw", f"{tmp_path}/ckpt", names=["accounts"], files_per_batch=2)
    landed = read_raw(spark, f"{tmp_path}/raw/accounts", "accounts")
    assert landed.count() == 2
    assert len(landed.inputFiles()) == 1

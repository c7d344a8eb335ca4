"""Rebuilding the curated and gold zones in place from the stored raw zone."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from historize.plans import lake
from historize.plans.model import BankingModel
from historize.sources.storage import FileSystem, read_table
from historize.specs import SOURCE_NAMES, SOURCE_SCHEMAS

AS_OF = "2024-03-31"
DAY = dt.datetime(2024, 1, 5, 9, 30)


def _sources(spark, days: int):
    """A few rows made up for the tests, over ``days`` days, with a NULL key and a NULL date."""
    at = [DAY + dt.timedelta(days=i) for i in range(days)]
    rows = {
        "accounts": [(1, d, "Active" if i % 2 else "Frozen", d) for i, d in enumerate(at)] + [(None, DAY, "x", DAY)],
        "account_details": [(1, d, "Loan", d) for d in at] + [(1, None, "Loan", DAY)],
        "person": [(1, "P1", DAY), (1, "P1", DAY), (2, "P1", DAY)],
        "person_profile": [("P1", " Ann ", DAY, DAY)],
        "person_iden": [("P1", "77 (NID)", d, d) for d in at],
    }
    return {n: spark.createDataFrame(rows[n], SOURCE_SCHEMAS[n]) for n in SOURCE_NAMES}


def _counts(df):
    return {(r.zone, r.table_name): r.row_count for r in df.collect()}


def _files(root: Path) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in root.rglob("*") if p.is_file()}


def test_zones_are_replaced_in_place_from_the_raw_zone_alone(spark, tmp_path):
    root = str(tmp_path)
    lake.ingest_raw(_sources(spark, 20), f"{root}/raw", "orc")
    assert _counts(lake.rebuild_zones(spark, root, AS_OF))["gold", "dim_account"] == 20
    sources = _sources(spark, 4)
    lake.ingest_raw(sources, f"{root}/raw", "orc")
    raw = _files(tmp_path / "raw")
    assert any(name.endswith(".orc") for name in raw)

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")  # must not keep older days
    try:
        found = _counts(lake.rebuild_zones(spark, root, AS_OF))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert found == {
        ("curated", "accounts"): 5, ("curated", "account_details"): 5, ("curated", "person"): 2,
        ("curated", "person_profile"): 1, ("curated", "person_iden"): 4, ("curated", "rejects"): 2,
        ("gold", "dim_person"): 1, ("gold", "dim_account"): 4, ("gold", "dim_person_iden"): 4,
        ("gold", "bridge_person_account"): 1, ("gold", "fact_account_snapshot"): 1,
    }
    assert _files(tmp_path / "raw") == raw
    assert len(list((tmp_path / "curated" / "accounts").glob("eff_date=*"))) == 4
    m = BankingModel(spark, sources=sources)
    assert sorted(read_table(spark, f"{root}/gold/dim_account").collect()) == sorted(m.dim_account.collect())


def test_an_empty_raw_zone_gives_empty_tables(spark, tmp_path):
    empty = {n: df.limit(0) for n, df in _sources(spark, 1).items()}
    lake.ingest_raw(_sources(spark, 2), f"{tmp_path}/raw", "orc")
    lake.rebuild_zones(spark, str(tmp_path), AS_OF)
    lake.ingest_raw(empty, f"{tmp_path}/raw", "orc")
    found = _counts(lake.rebuild_zones(spark, str(tmp_path), AS_OF))
    assert len(found) == 11 and not any(found.values())


def test_a_second_run_under_one_root_replaces_the_first(spark, tmp_path):
    def written(days, name):
        """The sources as files, which a lake run tells apart by their size and time."""
        out = {}
        for source, df in _sources(spark, days).items():
            df.write.parquet(f"{tmp_path}/{name}/{source}")
            out[source] = spark.read.parquet(f"{tmp_path}/{name}/{source}")
        return out

    root = f"{tmp_path}/lake"
    lake.run_lake(written(6, "first"), root, AS_OF)
    assert lake.published(spark, root, "gold/dim_account").count() == 6
    lake.run_lake(written(3, "second"), root, AS_OF)
    assert lake.published(spark, root, "gold/dim_account").count() == 3
    assert FileSystem(spark).exists(f"{root}/_CURRENT")

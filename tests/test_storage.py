"""Stored tables: empty tables and days, copies, slices and the dates of a load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from historize.plans import lake, lake_jobs, warehouse
from historize.sources.banking import range_slice_predicates
from historize.sources.storage import VersionedStore, many_write_tasks, read_table, write_table
from historize.specs import SOURCE_NAMES, SOURCE_SCHEMAS

FACT = "date_sk int, person_sk long, account_sk long, status_flag int"


def test_empty_partitioned_tables_can_be_read_back(spark, tmp_path):
    write_table(spark.createDataFrame([], FACT), str(tmp_path / "t"), ["date_sk"])
    assert read_table(spark, str(tmp_path / "t"), schema=FACT).collect() == []


def test_a_day_without_rows_replaces_the_stored_day(spark, tmp_path):
    path = str(tmp_path / "fact")
    rows = [(20260629, 1, 1, 1), (20260630, 1, 1, 1), (20260630, 2, 1, 0)]
    fact = spark.createDataFrame(rows, FACT)
    warehouse.load_fact_day(path, fact)
    warehouse.load_fact_day(path, fact.where("person_sk = 2"), day="2026-06-30")
    assert sorted(map(tuple, warehouse.read_fact(spark, path).collect())) == [rows[0], rows[2]]
    warehouse.load_fact_day(path, fact.limit(0), day=dt.date(2026, 6, 30))
    assert [tuple(r) for r in warehouse.read_fact(spark, path).collect()] == rows[:1]


def test_every_source_is_counted_even_if_empty(spark, tmp_path):
    sources = {n: spark.createDataFrame([], SOURCE_SCHEMAS[n]) for n in SOURCE_NAMES}
    day = dt.datetime(2026, 1, 2, 3)
    sources["accounts"] = spark.createDataFrame([(1, day, "Active", day), (None, None, None, day)], SOURCE_SCHEMAS["accounts"])
    found = lake.ingest_raw(sources, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {(n, 2 * (n == "accounts"), 2 * (n == "accounts")) for n in SOURCE_NAMES}


def test_slices_take_every_key_once(spark):
    keys = [None, -5, 0, 1, 2, 49_999, 50_000, 500_000, 999_998, 999_999, 5_000_000]
    table = spark.createDataFrame([(k,) for k in keys], "k long")
    found = [r.k for rule in range_slice_predicates("k", 1, 999_999, 20) for r in table.where(rule).collect()]
    assert found == keys


def test_range_scan_returns_both_sources_whole(spark, small_dir):
    found = lake_jobs.account_range_scan(spark, small_dir)
    for name, value in (("accounts", "STATUS"), ("account_details", "TYPE")):
        source = spark.read.parquet(f"{small_dir}/{name}.parquet").select("ACC_NO", "DATE", value, "LOAD_TS")
        scanned = found.where(found.source == name).drop("source")
        assert scanned.exceptAll(source).isEmpty() and source.exceptAll(scanned).isEmpty()


def test_write_settings_are_put_back(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key)
    with many_write_tasks(spark):
        assert spark.conf.get(key) == "16k"
    assert spark.conf.get(key) == before


def test_a_version_that_only_adds_rows_shares_the_earlier_files(spark, tmp_path):
    old, new, newest = (VersionedStore(spark, str(tmp_path), v) for v in ("1", "2", "3"))
    old.write("t", spark.range(0, 3))
    new.extend("t", spark.range(3, 5), "1")
    newest.extend("t", spark.range(5, 6), "2")
    assert [sorted(r.id for r in s.read("t").collect()) for s in (old, new, newest)] == [[*range(3)], [*range(5)], [*range(6)]]
    assert spark.read.parquet(newest.table_path("t")).count() == 1


def test_one_task_lists_many_folders(spark, tmp_path):
    path = str(tmp_path / "days")
    write_table(spark.range(300).withColumn("day", F.col("id")), path, ["day"])
    before = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    spark.sparkContext.setJobGroup("listing", "read a table with 300 folders")
    try:
        table = read_table(spark, path)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == before
    assert table.count() == 300

"""Curated zone: renamed, dated by day, trimmed and de-duplicated sources,
plus the rejects quarantine and the typed staging shape.

Each curate step is a projection followed by one ``dropDuplicates``, which
Spark plans as an aggregate with a map-side partial step: repeats collapse
before the shuffle, and the shuffle key includes the day, so a hot account
is spread over as many tasks as it has days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from historize.functions import (
    classify_identifier,
    effective_date,
    identifier_rank,
    strip_annotation,
    trim_spaces,
)
from historize.specs import DATED_SOURCES, SOURCE_KEYS, SOURCE_VALUE


def curate_accounts(raw: DataFrame) -> DataFrame:
    """Status rows: acc_no, eff_date (calendar day), acc_status (spaces trimmed)."""
    return raw.select(
        F.col("ACC_NO").alias("acc_no"),
        effective_date("DATE").alias("eff_date"),
        trim_spaces("STATUS").alias("acc_status"),
    ).dropDuplicates(["acc_no", "eff_date", "acc_status"])


def curate_account_details(raw: DataFrame) -> DataFrame:
    """Type rows: acc_no, eff_date, acc_type (spaces trimmed, case kept)."""
    return raw.select(
        F.col("ACC_NO").alias("acc_no"),
        effective_date("DATE").alias("eff_date"),
        trim_spaces("TYPE").alias("acc_type"),
    ).dropDuplicates(["acc_no", "eff_date", "acc_type"])


def curate_person_links(raw: DataFrame) -> DataFrame:
    """Person-to-account links exactly as landed, repeats removed."""
    return raw.select(
        F.col("PERSON").alias("person_id"), F.col("ACC_NO").alias("acc_no")
    ).dropDuplicates(["person_id", "acc_no"])


def curate_person_profile(raw: DataFrame) -> DataFrame:
    """Name rows: person_id unchanged, eff_date, person_name (spaces trimmed)."""
    return raw.select(
        F.col("PERSON").alias("person_id"),
        effective_date("DATE").alias("eff_date"),
        trim_spaces("NAME").alias("person_name"),
    ).dropDuplicates(["person_id", "eff_date", "person_name"])


def curate_person_iden(raw: DataFrame) -> DataFrame:
    """Identifiers: value without annotation, type classified from the raw
    value; one row per (person_id, eff_date, id_value), NID beating PASSPORT
    beating OTHER when the rows of one triple differ in type."""
    typed = raw.select(
        F.col("PERSON").alias("person_id"),
        effective_date("DATE").alias("eff_date"),
        strip_annotation("ID").alias("id_value"),
        identifier_rank(classify_identifier("ID")).alias("_rank"),
    )
    best = typed.groupBy("person_id", "eff_date", "id_value").agg(F.min("_rank").alias("_rank"))
    labels = F.when(F.col("_rank") == 0, "NID").when(F.col("_rank") == 1, "PASSPORT").otherwise("OTHER")
    return best.select("person_id", "eff_date", "id_value", labels.alias("id_type"))


CURATORS = {
    "accounts": curate_accounts,
    "account_details": curate_account_details,
    "person": curate_person_links,
    "person_profile": curate_person_profile,
    "person_iden": curate_person_iden,
}


def rejects(sources: dict[str, DataFrame]) -> DataFrame:
    """Every source row with a NULL business key or (in dated tables) a NULL
    DATE, repeats kept, in one shape: source, acc_no, person_id, value,
    eff_ts, load_ts, reason ('null_key' before 'null_date')."""
    parts = []
    for name, df in sources.items():
        keys = SOURCE_KEYS[name]
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        dated = name in DATED_SOURCES
        bad = (null_key | F.col("DATE").isNull()) if dated else null_key
        value = SOURCE_VALUE[name]
        parts.append(
            df.where(bad).select(
                F.lit(name).alias("source"),
                (F.col("ACC_NO") if "ACC_NO" in df.columns else F.lit(None).cast("long")).alias("acc_no"),
                (F.col("PERSON") if "PERSON" in df.columns else F.lit(None).cast("string")).alias("person_id"),
                (F.col(value) if value else F.lit(None).cast("string")).alias("value"),
                (F.col("DATE") if dated else F.lit(None).cast("timestamp_ntz")).alias("eff_ts"),
                F.col("LOAD_TS").alias("load_ts"),
                F.when(null_key, F.lit("null_key")).otherwise(F.lit("null_date")).alias("reason"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def stage(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The typed staging shape the warehouse load reads: renamed, dated by
    day, text unchanged (no trimming, identifier not split), repeats kept."""
    out = {}
    if "accounts" in sources:
        out["stg_accounts"] = sources["accounts"].select(
            F.col("ACC_NO").cast("long").alias("acc_no"), effective_date("DATE").alias("eff_date"),
            F.col("STATUS").alias("acc_status"), F.col("LOAD_TS").alias("load_ts"),
        )
    if "account_details" in sources:
        out["stg_account_details"] = sources["account_details"].select(
            F.col("ACC_NO").cast("long").alias("acc_no"), effective_date("DATE").alias("eff_date"),
            F.col("TYPE").alias("acc_type"), F.col("LOAD_TS").alias("load_ts"),
        )
    if "person" in sources:
        out["stg_person"] = sources["person"].select(
            F.col("ACC_NO").cast("long").alias("acc_no"), F.col("PERSON").alias("person_id"),
            F.col("LOAD_TS").alias("load_ts"),
        )
    if "person_profile" in sources:
        out["stg_person_profile"] = sources["person_profile"].select(
            F.col("PERSON").alias("person_id"), F.col("NAME").alias("person_name"),
            effective_date("DATE").alias("eff_date"), F.col("LOAD_TS").alias("load_ts"),
        )
    if "person_iden" in sources:
        out["stg_person_iden"] = sources["person_iden"].select(
            F.col("PERSON").alias("person_id"), F.col("ID").alias("id_value"),
            effective_date("DATE").alias("eff_date"), F.col("LOAD_TS").alias("load_ts"),
        )
    return out

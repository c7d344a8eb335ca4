"""The normalised (third normal form) banking model built from the curated zone.

Six tables: Person and Account hold every known business key, Person_Account
the distinct links, Person_Profile the name history (open end as NULL and a
boolean current flag), Person_Iden each identifier from its first sighting,
and Account_Details every same-day pairing of a status row with a type row.
Children only carry keys found in the curated tables their parents are built
from, so every reference resolves.

Each entity is a projection plus one distinct or aggregate (map-side partial
aggregation before the shuffle); numbered tables get their ids from
``dense_key``, which never funnels rows through a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historize.operators.keys import dense_key
from historize.plans.model import BankingModel
from historize.session import work_root
from historize.sources.storage import save_catalog_table

NAMESPACE = "normalised"
OPEN_END = "9999-12-31"


def person(links: DataFrame, profile: DataFrame, iden: DataFrame) -> DataFrame:
    """Every non-NULL person_id of the links, profiles and identifiers, compared exactly."""
    ids = [df.select("person_id") for df in (links, profile, iden)]
    return reduce(DataFrame.unionByName, ids).where(F.col("person_id").isNotNull()).distinct()


def account(links: DataFrame, status: DataFrame, details: DataFrame) -> DataFrame:
    """Every non-NULL account number of the links, status and type rows."""
    ids = [df.select(F.col("acc_no").alias("account_id")) for df in (links, status, details)]
    return reduce(DataFrame.unionByName, ids).where(F.col("account_id").isNotNull()).distinct()


def person_account(links: DataFrame) -> DataFrame:
    """Distinct (person_id, account_id) links with both sides known."""
    return (
        links.where(F.col("person_id").isNotNull() & F.col("acc_no").isNotNull())
        .select("person_id", F.col("acc_no").alias("account_id"))
        .distinct()
    )


def person_profile(dim_person: DataFrame) -> DataFrame:
    """Name versions of the Type 2 person dimension, numbered in (person_id,
    start_date) order as the dimension's dense keys already are; the open
    9999-12-31 end becomes NULL and the current flag a boolean."""
    return dim_person.select(
        F.col("person_sk").alias("profile_id"),
        "person_id",
        F.col("person_name").alias("name"),
        "start_date",
        F.when(F.col("end_date") != F.lit(OPEN_END).cast("date"), F.col("end_date")).alias("end_date"),
        (F.col("is_current") == 1).alias("is_current"),
    )


def first_sightings(iden: DataFrame) -> DataFrame:
    """One row per (person_id, id_value) from its earliest dated row, with
    that row's identifier type; persons without a profile are kept."""
    return (
        iden.where(
            F.col("person_id").isNotNull() & F.col("id_value").isNotNull() & F.col("eff_date").isNotNull()
        )
        .groupBy("person_id", "id_value")
        .agg(F.min(F.struct("eff_date", "id_type")).alias("_first"))
        .select("person_id", "id_value", "_first.id_type", F.col("_first.eff_date").alias("start_date"))
    )


def person_iden(iden: DataFrame) -> DataFrame:
    """First sightings, numbered in (person_id, id_value) order."""
    keyed = dense_key(first_sightings(iden), ["person_id", "id_value"], "iden_id")
    return keyed.select("iden_id", "person_id", "id_value", "id_type", "start_date")


def account_details(status: DataFrame, details: DataFrame) -> DataFrame:
    """Every status row paired with every type row of the same account and day."""
    s = status.where(F.col("acc_no").isNotNull() & F.col("eff_date").isNotNull())
    d = details.where(F.col("acc_no").isNotNull() & F.col("eff_date").isNotNull())
    pairs = s.join(d, ["acc_no", "eff_date"]).select(
        F.col("acc_no").alias("account_id"),
        F.col("eff_date").alias("record_date"),
        F.col("acc_type").alias("account_type"),
        F.col("acc_status").alias("status"),
    )
    keyed = dense_key(pairs, ["account_id", "record_date", "account_type", "status"], "details_id")
    return keyed.select("details_id", "account_id", "record_date", "account_type", "status")


#: The six tables, by table name, in parent-before-child order.
ENTITIES = {
    "person": lambda m: person(m.links, m.profile, m.iden),
    "account": lambda m: account(m.links, m.accounts, m.account_details),
    "person_account": lambda m: person_account(m.links),
    "person_profile": lambda m: person_profile(m.dim_person),
    "person_iden": lambda m: person_iden(m.iden),
    "account_details": lambda m: account_details(m.accounts, m.account_details),
}


def entities(model: BankingModel) -> dict[str, DataFrame]:
    return {name: build(model) for name, build in ENTITIES.items()}


def write_model(spark: SparkSession, model: BankingModel, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Replace the six tables as ``namespace.<table>`` stored under ``root``;
    returns table_name and row_count, counted from the stored tables."""
    counts = []
    for name, build in ENTITIES.items():
        table = f"{namespace}.{name}"
        save_catalog_table(build(model), table, f"{root}/{name}")
        counts.append(
            spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- jobs over a source folder

def _entity(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Write one table of the model and return it as read back."""
    df = ENTITIES[name](BankingModel(spark, source_dir))
    save_catalog_table(df, f"{NAMESPACE}.{name}", f"{work_root(spark, NAMESPACE)}/{name}")
    return spark.table(f"{NAMESPACE}.{name}")


def person_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person: every known person id."""
    return _entity(spark, source_dir, "person")


def account_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account: every known account number."""
    return _entity(spark, source_dir, "account")


def person_account_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person_Account: distinct person-account pairs."""
    return _entity(spark, source_dir, "person_account")


def person_profile_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person_Profile: name history with a NULL open end."""
    return _entity(spark, source_dir, "person_profile")


def person_iden_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person_Iden: identifiers from their first sighting."""
    return _entity(spark, source_dir, "person_iden")


def account_details_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account_Details: same-day status and type pairings."""
    return _entity(spark, source_dir, "account_details")


def model_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the whole normalised model and report each table's row count."""
    return write_model(spark, BankingModel(spark, source_dir), work_root(spark, NAMESPACE))

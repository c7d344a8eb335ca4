"""Declared shapes of the banking sources, the staging tables and the warehouse.

Sources land with upper-case names and no constraints.  Dated columns are
timestamps without time zone, because the operational ``DATE`` type carries a
time of day; the warehouse works on calendar days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The open end of a current version.
OPEN_END = dt.date(9999, 12, 31)

# The warehouse's declared partition range for dimension start dates.
RANGE_LOW = dt.date(2020, 1, 1)
RANGE_HIGH = dt.date(2030, 12, 31)

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "accounts": T.StructType(
        [T.StructField("ACC_NO", _L), T.StructField("DATE", _TS),
         T.StructField("STATUS", _S), T.StructField("LOAD_TS", _TS)]
    ),
    "account_details": T.StructType(
        [T.StructField("ACC_NO", _L), T.StructField("DATE", _TS),
         T.StructField("TYPE", _S), T.StructField("LOAD_TS", _TS)]
    ),
    "person": T.StructType(
        [T.StructField("ACC_NO", _L), T.StructField("PERSON", _S),
         T.StructField("LOAD_TS", _TS)]
    ),
    "person_profile": T.StructType(
        [T.StructField("PERSON", _S), T.StructField("NAME", _S),
         T.StructField("DATE", _TS), T.StructField("LOAD_TS", _TS)]
    ),
    "person_iden": T.StructType(
        [T.StructField("PERSON", _S), T.StructField("ID", _S),
         T.StructField("DATE", _TS), T.StructField("LOAD_TS", _TS)]
    ),
}

SOURCE_NAMES = tuple(SOURCE_SCHEMAS)

# Tables whose rows carry an effective DATE (all but the undated link table).
DATED_SOURCES = ("accounts", "account_details", "person_profile", "person_iden")

# Business key columns per source; a NULL here makes a row a reject.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "accounts": ("ACC_NO",),
    "account_details": ("ACC_NO",),
    "person": ("ACC_NO", "PERSON"),
    "person_profile": ("PERSON",),
    "person_iden": ("PERSON",),
}

# The attribute column each source carries, as reported in rejects.
SOURCE_VALUE: dict[str, str | None] = {
    "accounts": "STATUS",
    "account_details": "TYPE",
    "person": None,
    "person_profile": "NAME",
    "person_iden": "ID",
}

# Staging tables: (name, [(column, source expression role)]) in declared order.
STAGING_TABLES: dict[str, tuple[str, ...]] = {
    "stg_accounts": ("acc_no", "eff_date", "acc_status", "load_ts"),
    "stg_account_details": ("acc_no", "eff_date", "acc_type", "load_ts"),
    "stg_person": ("acc_no", "person_id", "load_ts"),
    "stg_person_profile": ("person_id", "person_name", "eff_date", "load_ts"),
    "stg_person_iden": ("person_id", "id_value", "eff_date", "load_ts"),
}

STAGING_SOURCE = {
    "stg_accounts": "accounts",
    "stg_account_details": "account_details",
    "stg_person": "person",
    "stg_person_profile": "person_profile",
    "stg_person_iden": "person_iden",
}

# Declared character widths of staged text columns: (table, column, width).
STAGING_WIDTHS: tuple[tuple[str, str, int], ...] = (
    ("stg_accounts", "acc_status", 20),
    ("stg_account_details", "acc_type", 10),
    ("stg_person", "person_id", 10),
    ("stg_person_profile", "person_id", 10),
    ("stg_person_profile", "person_name", 100),
    ("stg_person_iden", "person_id", 10),
    ("stg_person_iden", "id_value", 50),
)

# Columns the warehouse declares NOT NULL in the two versioned dimensions.
DIM_REQUIRED: dict[str, tuple[str, ...]] = {
    "dim_person": ("person_id", "person_name", "start_date", "end_date"),
    "dim_account": ("acc_no", "acc_status", "acc_type", "start_date", "end_date"),
}

# Curated column lists, as the curate queries name them.
CURATED_COLUMNS: dict[str, tuple[str, ...]] = {
    "accounts": ("acc_no", "eff_date", "acc_status"),
    "account_details": ("acc_no", "eff_date", "acc_type"),
    "person": ("person_id", "acc_no"),
    "person_profile": ("person_id", "eff_date", "person_name"),
    "person_iden": ("person_id", "eff_date", "id_value", "id_type"),
}

# Types of curated columns that are not text.
CURATED_TYPES = {"acc_no": "bigint", "eff_date": "date"}

# Columns whose combination is unique in each curated table.
CURATED_DEDUP: dict[str, tuple[str, ...]] = {
    "accounts": ("acc_no", "eff_date", "acc_status"),
    "account_details": ("acc_no", "eff_date", "acc_type"),
    "person": ("person_id", "acc_no"),
    "person_profile": ("person_id", "eff_date", "person_name"),
    "person_iden": ("person_id", "eff_date", "id_value"),
}

DIM_PERSON_COLUMNS = ("person_sk", "person_id", "person_name", "start_date", "end_date", "is_current")
DIM_ACCOUNT_COLUMNS = ("account_sk", "acc_no", "acc_status", "acc_type", "start_date", "end_date", "is_current")
DIM_IDEN_COLUMNS = ("iden_sk", "person_sk", "id_value", "id_type", "start_date")
FACT_COLUMNS = ("snapshot_date", "date_sk", "person_sk", "account_sk", "status_flag")
WAREHOUSE_FACT_COLUMNS = ("date_sk", "person_sk", "account_sk", "status_flag")

_D, _I, _B = T.DateType(), T.IntegerType(), T.ByteType()

# The typed warehouse tables.  Every column is required; a text column holds at
# most its declared number of characters.
WAREHOUSE_TABLES: dict[str, dict[str, T.DataType]] = {
    "dim_date": {
        "date_sk": _I, "full_date": _D, "day_num": _B, "month_num": _B,
        "month_name": T.VarcharType(10), "quarter_num": _B, "year_num": T.ShortType(),
    },
    "dim_person": {
        "person_sk": _L, "person_id": T.VarcharType(10), "person_name": T.VarcharType(100),
        "start_date": _D, "end_date": _D, "is_current": _B,
    },
    "dim_account": {
        "account_sk": _L, "acc_no": _L, "acc_status": T.VarcharType(20), "acc_type": T.VarcharType(10),
        "start_date": _D, "end_date": _D, "is_current": _B,
    },
    "dim_person_iden": {
        "iden_sk": _L, "person_sk": _L, "id_value": T.VarcharType(50), "id_type": T.VarcharType(20),
        "start_date": _D,
    },
    "bridge_person_account": {"person_sk": _L, "account_sk": _L},
    "fact_account_snapshot": {"person_sk": _L, "account_sk": _L, "status_flag": _B, "date_sk": _I},
}

# What a column holds when an insert leaves it out.
WAREHOUSE_DEFAULTS = {"is_current": 1}

# Columns that must point at a loaded row of another table, by its column of the same name.
WAREHOUSE_REFERENCES: dict[str, dict[str, str]] = {
    "dim_person_iden": {"person_sk": "dim_person"},
    "bridge_person_account": {"person_sk": "dim_person", "account_sk": "dim_account"},
    "fact_account_snapshot": {"person_sk": "dim_person", "account_sk": "dim_account", "date_sk": "dim_date"},
}

WAREHOUSE_PARTITIONS = {"fact_account_snapshot": ["date_sk"]}

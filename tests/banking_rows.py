"""Small banking tables written out by the tests, with dates as ISO text."""

from __future__ import annotations

import datetime as dt

from historize.specs import OPEN_END, SOURCE_SCHEMAS

OPEN = OPEN_END.isoformat()
PERSONS = "person_sk long, person_id string, person_name string, start_date date, end_date date, is_current int"
ACCOUNTS = (
    "account_sk long, acc_no long, acc_status string, acc_type string, "
    "start_date date, end_date date, is_current int"
)
IDENS = "iden_sk long, person_sk long, id_value string, id_type string, start_date date"
BRIDGE = "person_sk long, account_sk long"


def table(spark, schema, rows):
    """A table of ``rows``; text in a date or timestamp column is read as ISO."""
    fields = spark.createDataFrame([], schema).schema.fields
    read = {"date": dt.date.fromisoformat, "timestamp_ntz": dt.datetime.fromisoformat}

    def value(v, field):
        reader = read.get(field.dataType.typeName())
        return reader(v) if reader and v is not None else v

    typed = [tuple(value(v, f) for v, f in zip(row, fields, strict=True)) for row in rows]
    return spark.createDataFrame(typed, schema)


def source(spark, name, rows):
    """A source table of ``rows`` without their LOAD_TS, which no rule here reads."""
    return table(spark, SOURCE_SCHEMAS[name], [(*row, "2024-01-01") for row in rows])


def found(df):
    """All rows in order, dates as ISO text and missing values as they are."""
    rows = [tuple(v.isoformat() if isinstance(v, dt.date) else v for v in row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(v is None, str(v)) for v in row])

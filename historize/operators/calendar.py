"""Calendar dimension generated from a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historize.functions import date_key


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of [start, end]: date_sk (yyyymmdd), full_date,
    day_num, month_num, month_name (full English name), quarter_num, year_num.
    Its size is fixed by the range (366 rows a year), never by the data."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        date_key("full_date").alias("date_sk"),
        "full_date",
        F.dayofmonth("full_date").cast("byte").alias("day_num"),
        F.month("full_date").cast("byte").alias("month_num"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").cast("byte").alias("quarter_num"),
        F.year("full_date").cast("short").alias("year_num"),
    )

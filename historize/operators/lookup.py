"""Point-in-time lookup: give each dated row the version valid on its date.

A plain equi-join on the key with a ``between`` residual compares every row of
a key with every version of that key, which is quadratic for a hot key.  Here
the rows are first reduced to their distinct (key, day) pairs, which bounds
each key by its number of days; those days and the version starts are put on
one timeline per key, and a running ``last(..., ignorenulls)`` window carries
the latest version start to every day.  The rows then meet that (key, day)
mapping in an equi-join that has exactly one mapping row per join key, so a
hot key is a many-to-one join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_on_date(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    carry: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to the version of the same ``key`` whose
    [start_date, end_date] contains ``rows[date_col]``, both ends inclusive.

    The versions of one key must not overlap (as in any Type 2 dimension built
    or merged here).  ``carry`` names the version columns to attach (they must
    not clash with row columns).  ``how='inner'`` drops rows matching no
    version; ``how='left'`` keeps them with NULLs.
    """
    days = rows.select(key, date_col).where(F.col(key).isNotNull() & F.col(date_col).isNotNull()).distinct()
    carried = ["start_date", "end_date", *[c for c in carry if c not in ("start_date", "end_date")]]
    day_side = days.select(
        key, F.col(date_col).alias("_hz_t"), F.lit(1).alias("_hz_kind"),
        *[F.lit(None).cast(versions.schema[c].dataType).alias(f"_hz_v_{c}") for c in carried],
    )
    version_side = versions.select(
        key, F.col("start_date").alias("_hz_t"), F.lit(0).alias("_hz_kind"),
        *[F.col(c).alias(f"_hz_v_{c}") for c in carried],
    )
    w = (
        Window.partitionBy(key)
        .orderBy("_hz_t", "_hz_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Carry the whole latest version as one struct so that all its columns
    # come from the same version.
    latest = F.last(
        F.when(F.col("_hz_kind") == 0, F.struct(*[F.col(f"_hz_v_{c}").alias(c) for c in carried])),
        ignorenulls=True,
    ).over(w)
    mapping = (
        day_side.unionByName(version_side)
        .withColumn("_hz_ver", latest)
        .where((F.col("_hz_kind") == 1) & (F.col("_hz_t") <= F.col("_hz_ver.end_date")))
        .select(
            key, F.col("_hz_t").alias(date_col),
            *[F.col(f"_hz_ver.{c}").alias(c) for c in carry],
        )
    )
    return rows.join(mapping, [key, date_col], how)

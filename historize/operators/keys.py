"""Dense surrogate keys in a global order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned on the order, sorted inside each
partition and tagged with their partition and position; the tagged rows are
checkpointed so that the partition assignment cannot change between the count
and the numbering.  The per-partition counts (one number per partition, a
bound set by the partition count, not the data) become offsets on the driver,
and each row's key is its partition's offset plus its position.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from historize.session import checkpoint_root

_PID = "_hz_pid"
_MID = "_hz_mid"


def _order(cols: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def dense_key(
    df: DataFrame,
    order_cols: list[str | Column],
    name: str,
    start: int = 1,
    num_partitions: int | None = None,
    times: str | None = None,
) -> DataFrame:
    """Add column ``name`` numbering the rows start, start+1, ... in ``order_cols``.

    With ``times``, a row stands for that many rows and gets the first of their numbers.

    String columns are ordered ascending with NULL first; pass Columns for other
    orders.  The order should be unique for a reproducible numbering; ties get
    distinct, contiguous keys in an unspecified order.
    """
    checkpoint_root(df.sparkSession)
    order = _order(order_cols)
    ranged = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    tagged = (
        ranged.sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    taken = F.col(times) if times else F.lit(1)
    counts = sorted(
        (r[0], r[1]) for r in tagged.groupBy(_PID).agg(F.sum(taken.cast("long"))).collect()
    )
    if not counts:
        return tagged.drop(_PID, _MID).withColumn(name, F.lit(None).cast("long"))
    starts = [start + s for s in accumulate([0] + [n for _, n in counts[:-1]])]
    offsets = [0] * (counts[-1][0] + 1)
    for (pid, _), offset in zip(counts, starts):
        offsets[pid] = offset
    if times:
        upto = Window.partitionBy(_PID).orderBy(_MID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        position = F.sum(times).over(upto) - F.col(times)
    else:
        position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return tagged.withColumn(
        name, (F.get(F.lit(offsets), F.col(_PID)) + position).cast("long")
    ).drop(_PID, _MID)


def max_key(df: DataFrame, col: str) -> int:
    """Largest existing key, 0 for an empty table (a single scalar to the driver)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def append_keys(
    new_rows: DataFrame, existing: DataFrame, key: str, order_cols: list[str | Column], times: str | None = None
) -> DataFrame:
    """Key appended rows above the existing table's largest key, contiguously,
    in ``order_cols``; existing keys are never touched.  For ``times`` see ``dense_key``."""
    return dense_key(new_rows, order_cols, key, start=max_key(existing, key) + 1, times=times)

"""Consecutive surrogate ids assigned in parallel.

New ``languages`` and ``sync_log`` rows get ids ``max(stored id) + 1, + 2, …``
in a fixed order. A global ``row_number()`` would pull every new row into one
task; instead rows are range-partitioned and sorted by the order columns,
each partition counts its rows, and a running sum over the (tiny) table of
partition counts gives every partition its offset. The placed rows are
checkpointed in between: ranges come from a sample, so placing the rows twice
could put them into different partitions than the ones that were counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_ids(
    rows: DataFrame, order_by: list[str], start: Column | int, id_col: str = "id", partitions: int | None = None
) -> DataFrame:
    """Number ``rows`` ``start + 1, start + 2, …`` in ``order_by`` order, ties broken arbitrarily."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    ranged = rows.repartitionByRange(partitions, *order_by) if partitions else rows.repartitionByRange(*order_by)
    local = (
        ranged.sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    local = local.checkpoint()
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position within the partition in the lower 33 bits.
    local = local.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset")
    # One row per partition: the broadcast is bounded by the partition count.
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_idx") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_idx", "_offset")
    )


def assign_ids(current: DataFrame, new_rows: DataFrame, order_by: list[str], id_col: str = "id") -> DataFrame:
    """Surrogate ids for rows new to a table: after ``current``'s largest id (from 1 when empty)."""
    start = F.coalesce(current.agg(F.max(id_col)).scalar(), F.lit(0))
    return consecutive_ids(new_rows, order_by, start, id_col)

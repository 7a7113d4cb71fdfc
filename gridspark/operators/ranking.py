"""Positions in a total order over any number of rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Writes a table and reads it back, or returns it as it is.
Stage = Callable[[DataFrame], DataFrame]


def numbered(df: DataFrame, order: list[str], name: str, stage: Stage) -> DataFrame:
    """Add the row's position from 1 by ``order``, which must tell all rows apart.

    Rows are sorted by range across tasks; each task's rows before it are
    counted from a table of one row per task, which is broadcast.
    """
    row = F.monotonically_increasing_id()  # the task in the upper bits, the row within it in the lower 33
    placed = stage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", row))
    task = F.shiftright("_row", 33).alias("_task")
    counts = placed.groupBy(task).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("_task", before.alias("_before"))
    found = placed.withColumn("_task", task).join(F.broadcast(offsets), "_task")
    return found.withColumn(name, (F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1) + 1).cast("int")).drop("_row", "_task", "_before")

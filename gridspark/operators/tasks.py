"""Dealing rows out so that a task stays as small on large data as on small data."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def dealt(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Partition ``df`` by ``keys`` into as many tasks as ``rows`` rows need.

    ``rows`` is what the table has or will grow to before it is shuffled again.
    Sorts, windows and aggregations by these and further keys reuse the
    partitions, and a small table that grows later isn't left in one task.
    """
    return df.repartition(-(-max(rows, 1) // ROWS_PER_TASK), *keys)

"""Broadcast only what is proven small; deal large tables to as many tasks as their rows ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000
# Rows of a large table that one task sorts or groups.
ROWS_PER_TASK = 300_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the dimension, never a
    fact table.  Above the limit the frame is returned unmarked and the join
    shuffles both sides instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def tasks_for(table: DataFrame) -> int:
    """Number of tasks that keeps the share of each at about ``ROWS_PER_TASK`` rows, however large the table.

    Give the table as read: counting its rows then takes only the files' own counts.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))

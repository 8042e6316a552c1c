"""Rows dealt over tasks whose number follows the size of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: What a task sorts or groups at once; some hundred bytes a row.
TASK_ROWS = 500_000


def in_tasks(rows: DataFrame, *keys: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` with equal ``keys`` together, about ``task_rows`` of them in a task.

    A session's number of shuffle partitions is fixed, so with it a task's
    memory grows with the table.  Grouping and windows by ``keys``, or by more
    columns than these, need no further shuffle.
    """
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, -(-rows.count() // task_rows)), *keys)

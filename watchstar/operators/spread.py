"""Bringing rows with the same key together in parts that stay small, however many rows there are.

Grouping by a key that is all but unique combines nothing before the shuffle: each task only fills its memory
with the keys of everything it reads. ``dealt`` moves the rows first, into as many parts as their number asks for, and a
task then groups one part. Keys that hold a large share of the rows are still combined before they move (``combined``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.operators.joins import hot_keys

# Rows that one task groups or sorts.
TASK_ROWS = 500_000


def dealt(rows: DataFrame, *keys: str, bound: DataFrame | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` with equal ``keys`` in one part, in parts of about ``task_rows`` rows.

    ``bound`` is a table with about as many rows, or more, that is cheaper to count (a stored one, say).
    """
    count = (rows if bound is None else bound).count()
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // task_rows)), *keys)


def combined(
    rows: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame], bound: DataFrame | None = None, task_rows: int = TASK_ROWS
) -> DataFrame:
    """``combine(rows)``, which must group by ``key``, for a key that few rows share.

    Values that many rows share all the same are combined before the shuffle, so no task gets all their rows.
    ``bound`` is a stored table that holds all values of ``key``.
    """
    hot = hot_keys(rows if bound is None else bound, [key])[key]
    if not hot:
        return combine(dealt(rows, key, bound=bound, task_rows=task_rows))
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return combine(dealt(rows.where(~is_hot), key, bound=bound, task_rows=task_rows)).unionByName(combine(rows.where(is_hot)))

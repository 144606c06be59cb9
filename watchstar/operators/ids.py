"""Consecutive numbers for rows in a given order, overall or within groups, at any scale.

A global ``row_number()`` would pull every row into one partition. Instead the
rows are range-partitioned on (group, order), sorted within each partition and
numbered locally; a small table with one row per partition and group, holding
row counts, gives each partition its starting offset within the group. The
numbered rows are checkpointed first, so the local numbers and the counts
describe the same fixed data even if an executor is lost and a task reruns.
The same layout yields running totals of a column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchstar.sources.storage import fixed

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the row's position within its partition in the lower 33 bits.
_ROW_BITS = 33


def _laid_out(rows: DataFrame, keys: list[str]) -> DataFrame:
    return fixed(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
    )


def _join_on(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Join on ``columns`` treating NULL as equal to NULL (group keys may be NULL)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in columns])
    joined = left.join(renamed, cond)
    keep = [F.col(f"_r_{c}").alias(c) for c in right.columns if c not in columns]
    return joined.select(*left.columns, *keep)


def number_rows(
    rows: DataFrame,
    id_col: str,
    order_by: list[str | Column],
    group_by: list[str] | None = None,
    start_after: Column | int = 0,
) -> DataFrame:
    """Add ``id_col`` = start_after + 1, + 2, ... in ``order_by`` order (restarting per group).

    Numbers have no gaps and no repeats within a group. Rows equal in every
    order column get consecutive numbers in an unspecified order among themselves.
    ``order_by`` may hold columns with a direction, e.g. ``F.desc('views')``.
    """
    groups = list(group_by or [])
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    laid = _laid_out(rows, [*groups, *order_by])
    firsts = laid.groupBy("_part", *groups).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(
        "_part", *groups, "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    if not groups:
        # One row per partition: a bounded table, safe to broadcast.
        joined = laid.join(F.broadcast(offsets), "_part")
    else:
        joined = _join_on(laid, offsets, ["_part", *groups])
    number = base + F.col("_offset") + (F.col("_local") - F.col("_first")) + 1
    return joined.withColumn(id_col, number.cast("bigint")).drop("_part", "_local", "_first", "_offset")


def assign_ids(
    rows: DataFrame,
    id_col: str,
    order_by: list[str | Column],
    start_after: Column | int = 0,
) -> DataFrame:
    """Consecutive surrogate keys after ``start_after`` in ``order_by`` order: no gaps, no repeats."""
    return number_rows(rows, id_col, order_by, start_after=start_after)


def running_total(rows: DataFrame, value_col: str, total_col: str, order_by: list[str | Column]) -> DataFrame:
    """Add ``total_col`` = sum of ``value_col`` over this row and all rows before it in order.

    Exact for integer values, whatever the partitioning: each partition sums its
    own rows in order, then adds the totals of the partitions before it.
    """
    laid = _laid_out(rows, list(order_by))
    within = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    local = laid.withColumn("_local_total", F.sum(value_col).over(within))
    sums = laid.groupBy("_part").agg(F.sum(value_col).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(total_col, F.col("_before") + F.col("_local_total"))
        .drop("_part", "_local", "_local_total", "_before")
    )


IdRanges = list[tuple[int, int]]


def id_ranges(rows: DataFrame, key: str, most: int = 50) -> IdRanges:
    """At most ``most`` + 1 ranges (lowest, highest) that hold every ``key`` of ``rows``, most of them close together.

    A few old ids among new ones get a narrow range of their own, so a lookup in these ranges
    does not read everything stored in between.
    """
    ends = rows.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    if ends["low"] is None:
        return []
    width = max(1, -(-(ends["high"] - ends["low"]) // most))
    parts = rows.where(F.col(key).isNotNull()).groupBy(F.floor((F.col(key) - ends["low"]) / width)).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    return sorted((r["low"], r["high"]) for r in parts.collect())


def within(key: str, ranges: IdRanges) -> Column:
    """Whether ``key`` lies in one of ``ranges``; Parquet statistics turn this into skipped files and row groups."""
    return reduce(lambda found, ends: found | F.col(key).between(*ends), ranges, F.lit(False))

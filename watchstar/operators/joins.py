"""Joining view rows to a dimension when a few keys hold most of the rows.

A title can hold a third of all views. In a shuffle join every row of that key
lands in one task. ``hot_keys`` finds, in one pass over the key columns with
Spark's bounded-memory ``approx_top_k`` sketch, the keys that hold at least a
given share of the rows; there can be no more than 1 / share of them.
``skew_safe_join`` then salts only those keys: each hot row gets one of S salt
values at random and the hot dimension rows are repeated
once per salt, so the join on (key, salt) spreads a hot key over S tasks. The
rows are read once, nothing is dropped or duplicated, and the dimension grows
by at most (number of hot keys) x S rows. When the planner broadcasts the
dimension anyway, the salt costs nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the rows.
HOT_SHARE = 0.01


def hot_keys(rows: DataFrame, keys: list[str], share: float = HOT_SHARE) -> dict[str, list]:
    """For each column in ``keys``, the values holding at least ``share`` of the rows.

    At most 1 / share values qualify per column. The sketch's estimates are upper
    bounds within a small fraction of the row count, so a borderline key may be
    included; that only moves it to the broadcast side.
    """
    limit = max(1, math.ceil(1.0 / share))
    tracked = max(10_000, 8 * limit)
    sketches = [
        F.call_function("approx_top_k", F.col(k), F.lit(limit), F.lit(tracked)).alias(k) for k in keys
    ]
    row = rows.agg(F.count(F.lit(1)).alias("_rows"), *sketches).first()
    total = row["_rows"] or 0
    found = {}
    for k in keys:
        items = row[k] or []
        found[k] = [it["item"] for it in items if it["item"] is not None and it["count"] >= share * total]
    return found


SPREAD = "_spread"


def with_spread(rows: DataFrame) -> DataFrame:
    """``rows`` with the random number that their salts are made of; drop ``SPREAD`` after the last join.

    Chained joins need it drawn where the rows are scanned: after a shuffle their order, and with it a
    number drawn there, can change when a task is repeated.
    """
    return rows.withColumn(SPREAD, F.rand(17))


def skew_safe_join(
    rows: DataFrame, dim: DataFrame, key: str, hot: list, how: str = "inner", salts: int | None = None
) -> DataFrame:
    """``rows.join(dim, key, how)`` with the ``hot`` key values spread over ``salts`` tasks.

    ``salts`` defaults to the session's shuffle partition count. A hot row's
    salt is drawn from a seeded per-task random stream, so even a hot group of
    identical copies is spread, and a rerun task over the same input split draws
    the same salts. ``dim`` should have unique keys (as the star's dimensions do).
    """
    if not hot:
        return rows.join(dim, key, how)
    buckets = salts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    buckets = max(2, buckets)
    is_hot = F.col(key).isin(hot)
    spread = F.col(SPREAD) if SPREAD in rows.columns else F.rand(17)
    salted_rows = rows.withColumn("_salt", F.when(is_hot, F.floor(spread * buckets)).otherwise(0).cast("bigint"))
    every_salt = F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))
    salted_dim = dim.withColumn(
        "_salt", F.explode(F.when(is_hot, every_salt).otherwise(F.array(F.lit(0).cast("bigint"))))
    )
    return salted_rows.join(salted_dim, [key, "_salt"], how).drop("_salt")


# Largest dimension broadcast on the strength of a row count alone, and largest table of a few numbers per row.
BROADCAST_ROW_LIMIT, NARROW_ROW_LIMIT = 100_000, 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` marked for broadcast if it holds at most ``max_rows`` rows, else unchanged.

    Meant for small lookup tables (device models, the calendar): the count is
    a cheap job on them, and a table that has outgrown the limit falls back to
    the planner's own choice instead of being shipped to every executor.
    """
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


class HotKeys:
    """Hot values of several key columns of ``rows``, found in one pass when first asked for."""

    def __init__(self, rows: DataFrame, keys: list[str], share: float = HOT_SHARE):
        self._rows, self._keys, self._share = rows, list(keys), share
        self._found: dict[str, list] | None = None

    def __getitem__(self, key: str) -> list:
        if self._found is None:
            self._found = hot_keys(self._rows, self._keys, self._share)
        return self._found.get(key, [])


def dimension_join(
    rows: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
    bound: DataFrame | None = None,
    most: int | None = None,
) -> DataFrame:
    """Join many rows to a keyed table: broadcast when a row count proves it small, else salted.

    Up to ``most`` rows (``BROADCAST_ROW_LIMIT`` unless given) the table is broadcast and no view row
    moves. Above it, the hot key values of ``rows`` (from ``hot``, or one pass
    over ``rows`` if not given) are salted across the shuffle. ``bound`` is a
    table with at least as many rows as ``dim`` that is cheaper to count (the
    stored dimension behind a derived key list, say).
    """
    sized, most = bound if bound is not None else dim, BROADCAST_ROW_LIMIT if most is None else most
    if sized.limit(most + 1).count() <= most:
        return rows.join(F.broadcast(dim), key, how)
    hot_values = hot[key] if hot is not None else hot_keys(rows, [key])[key]
    return skew_safe_join(rows, dim, key, hot_values, how)

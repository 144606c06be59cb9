"""Per-key aggregates of the fact table, shared by the rankings and the dashboard.

Each one groups the fact alone, before any dimension join. The group key is a
dimension id, which is unique in its dimension, so joining the aggregate to the
dimension afterwards gives the same answer as joining first, while the shuffle
carries one partially aggregated row per key and map task instead of every view.
A hot key (one title holding a third of all views) therefore costs nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.sources.storage import fixed


def views_per_title(fact_view: DataFrame) -> DataFrame:
    """title_id, views, total_minutes, ratings over all view rows, orphans included."""
    return fact_view.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("minutes_watched").alias("total_minutes"),
        F.count("rating").alias("ratings"),
    )


VIEWS_PER_TITLE_SQL = """
SELECT title_id, count(*) AS views, sum(minutes_watched) AS total_minutes,
       count(rating) AS ratings
FROM fact_view GROUP BY title_id
"""


def minutes_per_user(fact_view: DataFrame) -> DataFrame:
    """user_id, views, total_minutes over all view rows, unknown accounts included."""
    return fact_view.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("minutes_watched").alias("total_minutes"),
    )


MINUTES_PER_USER_SQL = """
SELECT user_id, count(*) AS views, sum(minutes_watched) AS total_minutes
FROM fact_view GROUP BY user_id
"""


def rating_stats_per_title(fact_view: DataFrame) -> DataFrame:
    """title_id, ratings, rating_sum, unrounded avg_rating for titles with a rating."""
    return (
        fact_view.where(F.col("rating").isNotNull())
        .groupBy("title_id")
        .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
        .withColumn("avg_rating", F.col("rating_sum") / F.col("ratings"))
    )


RATING_STATS_PER_TITLE_SQL = """
SELECT title_id, count(*) AS ratings, sum(rating) AS rating_sum,
       sum(rating) / count(*) AS avg_rating
FROM fact_view WHERE rating IS NOT NULL GROUP BY title_id
"""


_MEASURES = ("views", "total_minutes", "minute_rows", "completed_sum", "ratings", "rating_sum")


def _measures() -> list:
    return [
        F.count(F.lit(1)).alias("views"),
        F.sum("minutes_watched").alias("total_minutes"),
        F.count("minutes_watched").alias("minute_rows"),
        F.sum("completed").alias("completed_sum"),
        F.count("rating").alias("ratings"),
        F.sum("rating").alias("rating_sum"),
    ]


@dataclass(frozen=True)
class KeyTotals:
    """Fact totals per title, user, device and date key, and overall."""

    per_title: DataFrame
    per_user: DataFrame
    per_device: DataFrame
    per_date: DataFrame
    overall: DataFrame


def key_totals(fact_view: DataFrame) -> KeyTotals:
    """Separate lazy group-bys; a query only runs the ones it uses."""
    return KeyTotals(
        per_title=fact_view.groupBy("title_id").agg(*_measures()),
        per_user=fact_view.groupBy("user_id").agg(*_measures()),
        per_device=fact_view.groupBy("device_id").agg(*_measures()),
        per_date=fact_view.groupBy("date_id").agg(*_measures()),
        overall=fact_view.agg(*_measures()),
    )


_KEYS = ("title_id", "user_id", "device_id", "date_id")
_GROUPINGS = [[k] for k in _KEYS] + [[]]


def key_totals_one_pass(fact_view: DataFrame) -> KeyTotals:
    """All five groupings from one scan of the fact, materialised once.

    The result has one row per distinct key of each grouping plus one overall
    row, so it is far smaller than the fact. It is checkpointed into the
    session's checkpoint folder: the panels then read a fixed, fault-tolerant
    copy instead of re-running the scan.
    """
    totals = fact_view.groupingSets(_GROUPINGS, *_KEYS).agg(F.grouping_id().alias("gid"), *_measures())
    return by_grouping(fixed(totals))


def by_grouping(totals: DataFrame) -> KeyTotals:
    """The five groupings of a table that holds them all, told apart by ``gid``."""

    def grouped_by(key: str) -> DataFrame:
        mask = sum(1 << (len(_KEYS) - 1 - i) for i, k in enumerate(_KEYS) if k != key)
        return totals.where(F.col("gid") == mask).select(key, *_MEASURES)

    overall = totals.where(F.col("gid") == (1 << len(_KEYS)) - 1).select(*_MEASURES)
    return KeyTotals(
        per_title=grouped_by("title_id"),
        per_user=grouped_by("user_id"),
        per_device=grouped_by("device_id"),
        per_date=grouped_by("date_id"),
        overall=overall,
    )


# What each sum of a measure is built from; its count tells whether there is any value at all.
_SUMMED = {"total_minutes": ("minutes_watched", "minute_rows"), "completed_sum": ("completed", "completed_rows"), "rating_sum": ("rating", "ratings")}


def changed_totals(changes: DataFrame) -> DataFrame:
    """Totals of ``changes`` (view rows with ``times``: how often each was added, negative if removed), by every grouping.

    They can be added to the totals of the views before the changes (``merge_totals``). A whole fact
    table with ``times`` 1 gives the first totals.
    """
    sums = [F.sum("times").alias("views")]
    for total, (column, rows) in _SUMMED.items():
        sums += [
            F.sum(F.col(column) * F.col("times")).alias(total),
            F.sum(F.when(F.col(column).isNotNull(), F.col("times")).otherwise(0)).alias(rows),
        ]
    return changes.groupingSets(_GROUPINGS, *_KEYS).agg(F.grouping_id().alias("gid"), *sums)


def merge_totals(totals: DataFrame, changed: DataFrame) -> DataFrame:
    """``totals`` after the changes that ``changed`` sums up; keys without views are gone."""
    keys = ["gid", *_KEYS]
    merged = totals.unionByName(changed).groupBy(*keys).agg(*[F.sum(name).alias(name) for name in totals.columns if name not in keys])
    for total, (_, rows) in _SUMMED.items():
        merged = merged.withColumn(total, F.when(F.col(rows) > 0, F.col(total)))
    return merged.where("views > 0").select(*totals.columns)

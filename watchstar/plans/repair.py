"""Repairing a stored star: a copy of it that keeps every table rule, and a quarantine of the rest.

Dimensions are repaired first, because a view also falls when its account,
title, device or day does. No value is corrected except a view's day key, which
moves when its calendar day was stored twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchstar.functions.text import sorted_names
from watchstar.operators.joins import dimension_join, with_spread
from watchstar.operators.quality import DOMAIN_RULES, FOREIGN_KEYS, NOT_NULL_COLUMNS, TABLE_KEYS, with_missing_parents
from watchstar.operators.spread import combined
from watchstar.operators.tables import dedupe_views
from watchstar.sources.star import Star, read_star, write_table


def _row_flags(table: str) -> list[tuple[str, Column]]:
    flags = [(f"not_null:{column}", F.col(column).isNull()) for column in NOT_NULL_COLUMNS[table]]
    return flags + [(rule, ~F.expr(wanted)) for rule, wanted in DOMAIN_RULES.get(table, {}).items()]


def _checked_dimension(rows: DataFrame, table: str) -> DataFrame:
    """Dimension rows with ``reasons``; of sound rows with one key, or one calendar day, only the first has none."""
    reasons = sorted_names(*_row_flags(table))
    checked = rows.withColumn("reasons", reasons)
    for column in dict.fromkeys([TABLE_KEYS[table], *(["date"] if table == "dim_date" else [])]):
        sound = F.size("reasons") == 0
        # Keys are all but unique, so these groups are small; broken rows are no rivals.
        first = F.row_number().over(Window.partitionBy(column, sound).orderBy(*rows.columns)) == 1
        checked = checked.withColumn("_first", first)
        repeated = F.array(F.lit(f"unique:{column}"))
        checked = checked.withColumn("reasons", F.when(sound & ~F.col("_first"), repeated).otherwise(F.col("reasons"))).drop("_first")
    return checked


def _moved_days(star: Star) -> DataFrame:
    """date_id and the smallest date_id of the same day, where that is another; broken calendar rows do not count."""
    sound = star.dim_date.withColumn("reasons", sorted_names(*_row_flags("dim_date"))).where(F.size("reasons") == 0)
    kept = sound.groupBy("date").agg(F.min("date_id").alias("kept_id"))
    return sound.join(kept, "date").where("date_id != kept_id").select("date_id", "kept_id").distinct()


def _judged_views(star: Star, sound: Star) -> DataFrame:
    """Every view row with ``reasons`` to remove it, under its repaired date_id; the one it had is ``stored_date_id``."""
    views = dimension_join(with_spread(star.fact_view), _moved_days(star), "date_id", "left", bound=star.dim_date)
    views = views.withColumn("stored_date_id", F.col("date_id")).withColumn("date_id", F.coalesce("kept_id", "date_id")).drop("kept_id")
    flagged = with_missing_parents(views, sound)
    missing = [(f"fk:{key}", F.col(f"missing_{key}")) for key in FOREIGN_KEYS]
    flagged = flagged.withColumn("reasons", sorted_names(*_row_flags("fact_view"), *missing))
    return flagged.select(*star.fact_view.columns, "stored_date_id", "reasons")


def repair_changes(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """What ``repair_star`` into ``folder`` changed in the views of ``star``: view rows and ``times``.

    A row that was removed, or merged with a copy, stands here as often as it is gone, with a negative
    number. A view that moved to another date_id is removed under the old one and added under the new.
    """
    judged = _judged_views(star, read_star(spark, os.path.join(folder, "star")))
    counted = lambda rows: rows.groupBy(*judged.columns).agg(F.count(F.lit(1)).alias("copies"))
    views = combined(judged, "view_id", counted, star.fact_view)
    stays = F.size("reasons") == 0
    moved = stays & ~F.col("date_id").eqNullSafe(F.col("stored_date_id"))
    columns = [c for c in star.fact_view.columns if c != "date_id"]
    change = lambda day, times: F.struct(F.col(day).alias("date_id"), times.cast("bigint").alias("times"))
    kept_once = F.when(stays & ~moved, F.col("copies") - 1).otherwise(F.col("copies"))
    steps = F.array(change("stored_date_id", -kept_once), change("date_id", F.when(moved, 1).otherwise(0)))
    changes = views.select(*columns, F.inline(steps)).where("times != 0")
    return changes.select(*star.fact_view.columns, "times")


def repair_star(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Write the repaired tables to ``folder/star`` and removed rows with ``reasons`` to ``folder/quarantine``.

    Copies of a view are merged. Returns the remaining views. Repairing the repaired star changes nothing.
    """
    repaired, quarantine = os.path.join(folder, "star"), os.path.join(folder, "quarantine")
    for table in FOREIGN_KEYS.values():
        checked = _checked_dimension(getattr(star, table), table)
        write_table(checked.where(F.size("reasons") == 0).drop("reasons"), repaired, table)
        write_table(checked.where(F.size("reasons") > 0), quarantine, table)

    write_table(spark.createDataFrame([], star.fact_view.schema), repaired, "fact_view")
    flagged = _judged_views(star, read_star(spark, repaired)).drop("stored_date_id")
    # Copies are alike, so rows can be judged before they are merged, and only what stays is shuffled.
    write_table(dedupe_views(flagged.where(F.size("reasons") == 0).drop("reasons"), star.fact_view), repaired, "fact_view", "append")
    write_table(dedupe_views(flagged.where(F.size("reasons") > 0), star.fact_view), quarantine, "fact_view")
    return read_star(spark, repaired).fact_view


REPAIR_STAR_SQL = """
WITH u AS (SELECT user_id FROM dim_user WHERE name IS NOT NULL AND country IS NOT NULL AND signup_date IS NOT NULL
           AND age >= 0 AND plan IN ('free', 'basico', 'premium')),
t AS (SELECT title_id FROM dim_title WHERE title IS NOT NULL AND genre IS NOT NULL AND release_year IS NOT NULL
      AND kind IN ('filme', 'serie') AND duration_min > 0 AND age_rating IN ('L', '10', '12', '14', '16', '18')),
v AS (SELECT device_id FROM dim_device WHERE device_type IS NOT NULL AND os IS NOT NULL),
d AS (SELECT date_id, min(date_id) OVER (PARTITION BY date) AS kept_id FROM dim_date
      WHERE date IS NOT NULL AND day_name IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
      AND quarter IS NOT NULL AND is_weekend IN (0, 1))
SELECT DISTINCT f.view_id, f.user_id, f.title_id, f.device_id, d.kept_id AS date_id,
       f.minutes_watched, f.completed, f.rating, f.submission_id
FROM fact_view f JOIN d ON d.date_id = f.date_id
WHERE f.view_id IS NOT NULL AND f.minutes_watched >= 0 AND f.completed IN (0, 1)
  AND (f.rating IS NULL OR f.rating BETWEEN 1 AND 5)
  AND f.user_id IN (SELECT user_id FROM u) AND f.title_id IN (SELECT title_id FROM t)
  AND f.device_id IN (SELECT device_id FROM v)
"""

"""Dimension lookups: the lists a person picks from when recording a view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.sources.star import Star


def list_users(star: Star) -> DataFrame:
    """user_id, name, plan of every account, by id, values as stored."""
    return star.dim_user.select("user_id", "name", "plan").orderBy("user_id")


LIST_USERS_SQL = "SELECT user_id, name, plan FROM dim_user ORDER BY user_id"


def list_genres(star: Star) -> DataFrame:
    """Distinct catalogue genres as exact strings, by code point, NULL first."""
    return star.dim_title.select("genre").distinct().orderBy(F.asc_nulls_first("genre"))


LIST_GENRES_SQL = "SELECT DISTINCT genre FROM dim_title ORDER BY genre NULLS FIRST"


def titles_in_genre(star: Star, genre: str = "Drama") -> DataFrame:
    """title_id, title, duration_min of titles whose genre equals ``genre`` exactly."""
    return (
        star.dim_title.where(F.col("genre") == F.lit(genre))
        .select("title_id", "title", "duration_min")
        .orderBy("title", "title_id")
    )


TITLES_IN_GENRE_SQL = """
SELECT title_id, title, duration_min FROM dim_title WHERE genre = 'Drama' ORDER BY title, title_id
"""


def list_devices(star: Star) -> DataFrame:
    """device_id, device_type, os of every device model, by id."""
    return star.dim_device.select("device_id", "device_type", "os").orderBy("device_id")


LIST_DEVICES_SQL = "SELECT device_id, device_type, os FROM dim_device ORDER BY device_id"


def lookup_dates(dates: DataFrame, dim_date: DataFrame, date_col: str = "date") -> DataFrame:
    """date, date_id for each distinct date: the smallest calendar key, NULL when absent."""
    wanted = dates.select(F.col(date_col).alias("date")).distinct()
    keys = dim_date.groupBy("date").agg(F.min("date_id").alias("date_id"))
    return wanted.join(keys, "date", "left").select("date", "date_id")


LOOKUP_DATES_SQL = """
SELECT s.submitted_on AS date, min(d.date_id) AS date_id
FROM (SELECT DISTINCT submitted_on FROM submissions) s
LEFT JOIN dim_date d ON d.date = s.submitted_on
GROUP BY s.submitted_on
"""

"""Whole-table operators: row counts, removing repeated view copies, the wide view table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.operators.joins import HotKeys, bounded_broadcast, dimension_join, with_spread
from watchstar.operators.spread import combined
from watchstar.sources.star import Star


def table_counts(star: Star) -> DataFrame:
    """table_name, row_count of the five star tables, in name order, copies included."""
    names = sorted(["fact_view", "dim_user", "dim_title", "dim_device", "dim_date"])
    counts = [
        getattr(star, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts).orderBy("table_name")


TABLE_COUNTS_SQL = """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_device', count(*) FROM dim_device
UNION ALL SELECT 'dim_title', count(*) FROM dim_title
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'fact_view', count(*) FROM fact_view
ORDER BY table_name
"""


def dedupe_views(fact_view: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """One row per distinct view_id, every column kept as stored.

    Rows that share a view_id are copies of one view, so any of them serves. Ids are
    near-unique, so rows are shuffled first and a task only holds the ids of its own part; an id
    with very many copies is reduced before the shuffle. ``bound`` is the stored table that
    ``fact_view`` was derived from, if it was.
    """
    return combined(fact_view, "view_id", lambda rows: rows.dropDuplicates(["view_id"]), bound)


DEDUPE_VIEWS_SQL = """
SELECT DISTINCT ON (view_id) view_id, user_id, title_id, device_id, date_id,
       minutes_watched, completed, rating, submission_id
FROM fact_view
"""


def enriched_views(star: Star) -> DataFrame:
    """Every view that finds all four dimension rows, with their attributes.

    Every dimension is broadcast when a row count shows it is small. Accounts and
    titles grow with the data; once too large to broadcast, their hottest keys
    (each holding at least 1% of the views, so at most 100 of them) are salted
    across the shuffle, so a title with a third of all views is spread over every
    task instead of one.
    """
    fact = star.fact_view
    users = star.dim_user.select("user_id", "name", "plan", "country")
    titles = star.dim_title.select("title_id", "title", "kind", "genre")
    devices = star.dim_device.select("device_id", "device_type", "os")
    dates = star.dim_date.select("date_id", "date", "year", "month", "is_weekend")
    hot = HotKeys(fact, ["user_id", "title_id"])
    joined = dimension_join(with_spread(fact), users, "user_id", hot=hot)
    joined = dimension_join(joined, titles, "title_id", hot=hot)
    return (
        joined.join(bounded_broadcast(devices), "device_id")
        .join(bounded_broadcast(dates), "date_id")
        .select(
            "view_id", "user_id", "name", "plan", "country",
            "title_id", "title", "kind", "genre",
            "device_id", "device_type", "os",
            "date_id", "date", "year", "month", "is_weekend",
            "minutes_watched", "completed", "rating",
        )
    )


ENRICHED_VIEWS_SQL = """
SELECT f.view_id, f.user_id, u.name, u.plan, u.country, f.title_id, t.title, t.kind, t.genre,
       f.device_id, d.device_type, d.os, f.date_id, c.date, c.year, c.month, c.is_weekend,
       f.minutes_watched, f.completed, f.rating
FROM fact_view f
JOIN dim_user u ON u.user_id = f.user_id
JOIN dim_title t ON t.title_id = f.title_id
JOIN dim_device d ON d.device_id = f.device_id
JOIN dim_date c ON c.date_id = f.date_id
"""

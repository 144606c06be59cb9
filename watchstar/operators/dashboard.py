"""The dashboard: three headline figures, six chart series and one table.

Each panel is a small query over per-key totals of the fact. Standalone, a panel
groups the fact itself. For the whole dashboard, ``key_totals_one_pass`` reads
the fact once and aggregates it by title, user, device and date and overall in
a single grouping-sets job, so every panel comes from the same read; the
snapshot is then a long table (panel, position, label, detail, metric, value)
and the chart form one row per panel and metric with ordered label and value
lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchstar.functions.calendar import day_type
from watchstar.functions.rounding import minutes_to_tenths_of_hours, round_half_even_div, round_ratio
from watchstar.operators.aggregates import KeyTotals, key_totals, key_totals_one_pass
from watchstar.sources.star import Star

def kpi_totals_panel(totals: KeyTotals) -> DataFrame:
    return totals.overall.select(
        F.col("views").alias("total_views"),
        round_half_even_div(F.col("total_minutes"), 60).alias("total_hours"),
        round_ratio(F.col("completed_sum"), F.col("views"), 1, scale=100).alias("completion_pct"),
    )


def kpi_totals(star: Star) -> DataFrame:
    """total_views, total_hours (halves to even), completion_pct over the whole fact."""
    return kpi_totals_panel(key_totals(star.fact_view))


KPI_TOTALS_SQL = """
SELECT count(*) AS total_views,
       CAST(CASE WHEN sum(minutes_watched) IS NULL THEN NULL
            WHEN sum(minutes_watched) % 60 * 2 > 60
              OR (sum(minutes_watched) % 60 * 2 = 60 AND (sum(minutes_watched) // 60) % 2 = 1)
            THEN sum(minutes_watched) // 60 + 1 ELSE sum(minutes_watched) // 60 END AS BIGINT) AS total_hours,
       CASE WHEN count(*) > 0 THEN
         ((sum(completed) * 2000 + count(*)) // (2 * count(*))) / 10.0 END AS completion_pct
FROM fact_view
"""


def _title_views(totals: KeyTotals, star: Star) -> DataFrame:
    return totals.per_title.select("title_id", "views").join(
        star.dim_title.select("title_id", "title", "genre"), "title_id"
    )


def kpi_top_title_panel(totals: KeyTotals, star: Star) -> DataFrame:
    return _title_views(totals, star).orderBy(F.desc("views"), "title_id").limit(1).select("title", "views")


def kpi_top_title(star: Star) -> DataFrame:
    """The most-viewed title and its views; ties to the lower title id."""
    return kpi_top_title_panel(key_totals(star.fact_view), star)


KPI_TOP_TITLE_SQL = """
SELECT t.title, v.views
FROM (SELECT title_id, count(*) AS views FROM fact_view GROUP BY title_id) v
JOIN dim_title t ON t.title_id = v.title_id
ORDER BY v.views DESC, v.title_id LIMIT 1
"""


def kpi_top_user_panel(totals: KeyTotals, star: Star) -> DataFrame:
    users = totals.per_user.where(F.col("total_minutes").isNotNull()).select("user_id", "total_minutes")
    return (
        users.join(star.dim_user.select("user_id", "name"), "user_id")
        .orderBy(F.desc("total_minutes"), "user_id")
        .limit(1)
        .select("name", minutes_to_tenths_of_hours(F.col("total_minutes")).alias("hours"))
    )


def kpi_top_user(star: Star) -> DataFrame:
    """The user with most minutes, in hours to one decimal as Python rounds them."""
    return kpi_top_user_panel(key_totals(star.fact_view), star)


KPI_TOP_USER_SQL = """
WITH t AS (
  SELECT user_id, sum(minutes_watched) AS m FROM fact_view GROUP BY user_id
), b AS (
  SELECT u.name, t.m, CAST(t.m AS DOUBLE) / 60.0::DOUBLE AS x
  FROM t JOIN dim_user u ON u.user_id = t.user_id
  WHERE t.m IS NOT NULL ORDER BY t.m DESC, t.user_id LIMIT 1
)
SELECT name,
       (m // 6 + CASE WHEN m % 6 > 3 THEN 1 WHEN m % 6 < 3 THEN 0
                      WHEN x * 64.0 - CAST(m AS DOUBLE) > x * 4.0 THEN 1
                      WHEN x * 64.0 - CAST(m AS DOUBLE) < x * 4.0 THEN 0
                      ELSE (m // 6) % 2 END) / 10.0 AS hours
FROM b
"""


def top_titles_series_panel(totals: KeyTotals, star: Star, k: int = 8, keep_id: bool = False) -> DataFrame:
    columns = ["title_id", "title", "views"] if keep_id else ["title", "views"]
    return _title_views(totals, star).orderBy(F.desc("views"), "title_id").limit(k).select(*columns)


def top_titles_series(star: Star, k: int = 8) -> DataFrame:
    """title, views of the k most-viewed titles, in order."""
    return top_titles_series_panel(key_totals(star.fact_view), star, k)


TOP_TITLES_SERIES_SQL = """
SELECT t.title, v.views
FROM (SELECT title_id, count(*) AS views FROM fact_view GROUP BY title_id) v
JOIN dim_title t ON t.title_id = v.title_id
ORDER BY v.views DESC, v.title_id LIMIT 8
"""


def monthly_minutes_series_panel(totals: KeyTotals, star: Star) -> DataFrame:
    per_date = totals.per_date.select("date_id", "total_minutes")
    period = F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("period")
    return (
        per_date.join(star.dim_date.select("date_id", "year", "month"), "date_id")
        .groupBy(period)
        .agg(F.sum("total_minutes").alias("total_minutes"))
        .orderBy("period")
    )


def monthly_minutes_series(star: Star) -> DataFrame:
    """period (YYYY-MM), total_minutes per month with views, in period order."""
    return monthly_minutes_series_panel(key_totals(star.fact_view), star)


MONTHLY_MINUTES_SERIES_SQL = """
SELECT printf('%04d-%02d', d.year, d.month) AS period,
       CAST(sum(f.minutes_watched) AS BIGINT) AS total_minutes
FROM fact_view f JOIN dim_date d ON d.date_id = f.date_id
GROUP BY 1 ORDER BY 1
"""


def _device_type_totals(totals: KeyTotals, star: Star) -> DataFrame:
    return (
        totals.per_device.select("device_id", "views", "completed_sum")
        .join(star.dim_device.select("device_id", "device_type"), "device_id")
        .groupBy("device_type")
        .agg(F.sum("views").alias("views"), F.sum("completed_sum").alias("completed_sum"))
    )


def views_by_device_panel(totals: KeyTotals, star: Star) -> DataFrame:
    return (
        _device_type_totals(totals, star)
        .select("device_type", "views")
        .orderBy(F.desc("views"), "device_type")
    )


def views_by_device(star: Star) -> DataFrame:
    """device_type, views; devices of one type merge."""
    return views_by_device_panel(key_totals(star.fact_view), star)


VIEWS_BY_DEVICE_SQL = """
SELECT d.device_type, count(*) AS views
FROM fact_view f JOIN dim_device d ON d.device_id = f.device_id
GROUP BY d.device_type ORDER BY views DESC, d.device_type
"""


def completion_series_panel(totals: KeyTotals, star: Star) -> DataFrame:
    pct = round_ratio(F.col("completed_sum"), F.col("views"), 1, scale=100).alias("completion_pct")
    return (
        _device_type_totals(totals, star)
        .select("device_type", pct)
        .orderBy(F.desc("completion_pct"), "device_type")
    )


def completion_series(star: Star) -> DataFrame:
    """device_type, completion_pct (1 dp)."""
    return completion_series_panel(key_totals(star.fact_view), star)


COMPLETION_SERIES_SQL = """
SELECT d.device_type,
       CASE WHEN sum(f.completed) < 0 THEN -1 ELSE 1 END
         * ((abs(sum(f.completed)) * 2000 + count(*)) // (2 * count(*))) / 10.0 AS completion_pct
FROM fact_view f JOIN dim_device d ON d.device_id = f.device_id
GROUP BY d.device_type ORDER BY completion_pct DESC, d.device_type
"""


def views_by_genre_panel(totals: KeyTotals, star: Star) -> DataFrame:
    return (
        totals.per_title.select("title_id", "views")
        .join(star.dim_title.select("title_id", "genre"), "title_id")
        .groupBy("genre")
        .agg(F.sum("views").alias("views"))
        .orderBy(F.desc("views"), "genre")
    )


def views_by_genre(star: Star) -> DataFrame:
    """genre, views; NULL genre is one group."""
    return views_by_genre_panel(key_totals(star.fact_view), star)


VIEWS_BY_GENRE_SQL = """
SELECT t.genre, count(*) AS views
FROM fact_view f JOIN dim_title t ON t.title_id = f.title_id
GROUP BY t.genre ORDER BY views DESC, t.genre
"""


def views_by_day_type_panel(totals: KeyTotals, star: Star) -> DataFrame:
    return (
        totals.per_date.select("date_id", "views")
        .join(star.dim_date.select("date_id", "is_weekend"), "date_id")
        .groupBy(day_type(F.col("is_weekend")).alias("period"))
        .agg(F.sum("views").alias("views"))
        .orderBy("period")
    )


def views_by_day_type(star: Star) -> DataFrame:
    """period ('Fim de semana' or 'Dia de semana'), views."""
    return views_by_day_type_panel(key_totals(star.fact_view), star)


VIEWS_BY_DAY_TYPE_SQL = """
SELECT CASE WHEN d.is_weekend = 1 THEN 'Fim de semana' ELSE 'Dia de semana' END AS period,
       count(*) AS views
FROM fact_view f JOIN dim_date d ON d.date_id = f.date_id
GROUP BY 1 ORDER BY 1
"""


def top_rated_table_panel(
    totals: KeyTotals, star: Star, min_ratings: int = 10, k: int = 5, keep_id: bool = False
) -> DataFrame:
    rated = totals.per_title.where(F.col("ratings") >= min_ratings).select("title_id", "ratings", "rating_sum")
    return (
        rated.join(star.dim_title.select("title_id", "title", "genre"), "title_id")
        .withColumn("avg_rating", round_ratio(F.col("rating_sum"), F.col("ratings"), 2))
        .orderBy(F.desc("avg_rating"), "title_id")
        .limit(k)
        .select(*(["title_id"] if keep_id else []), "title", "genre", "ratings", "avg_rating")
    )


def top_rated_table(star: Star, min_ratings: int = 10, k: int = 5) -> DataFrame:
    """title, genre, ratings, avg_rating (2 dp) of the best-rated titles."""
    return top_rated_table_panel(key_totals(star.fact_view), star, min_ratings, k)


TOP_RATED_TABLE_SQL = """
WITH s AS (
  SELECT title_id, count(*) AS n, sum(rating) AS s
  FROM fact_view WHERE rating IS NOT NULL GROUP BY title_id HAVING count(*) >= 10
), r AS (
  SELECT t.title_id, t.title, t.genre, s.n AS ratings,
         CASE WHEN s.s < 0 THEN -1 ELSE 1 END * ((abs(s.s) * 200 + s.n) // (2 * s.n)) / 100.0 AS avg_rating
  FROM s JOIN dim_title t ON t.title_id = s.title_id
)
SELECT title, genre, ratings, avg_rating FROM r ORDER BY avg_rating DESC, title_id LIMIT 5
"""

# Panel name, label column, detail column and metric columns, in page order.
_PANELS = (
    ("kpi_totals", None, None, ("total_views", "total_hours", "completion_pct")),
    ("kpi_top_title", "title", None, ("views",)),
    ("kpi_top_user", "name", None, ("hours",)),
    ("top_titles_series", "title", None, ("views",)),
    ("monthly_minutes_series", "period", None, ("total_minutes",)),
    ("views_by_device", "device_type", None, ("views",)),
    ("completion_series", "device_type", None, ("completion_pct",)),
    ("views_by_genre", "genre", None, ("views",)),
    ("views_by_day_type", "period", None, ("views",)),
    ("top_rated_table", "title", "genre", ("ratings", "avg_rating")),
)


def _numbered(rows: DataFrame, *order) -> DataFrame:
    """Add the 1-based ``position`` of each row in ``order``.

    Every panel holds at most a few dozen rows (top-k lists, months, device
    types, genres), so numbering them in one partition is cheap.
    """
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def _ordered(panel: str, totals: KeyTotals, star: Star) -> DataFrame:
    """The panel's rows with their position in the panel's own order."""
    first = F.lit(1).cast("bigint")
    if panel == "kpi_totals":
        return kpi_totals_panel(totals).withColumn("position", first)
    if panel == "kpi_top_title":
        return kpi_top_title_panel(totals, star).withColumn("position", first)
    if panel == "kpi_top_user":
        return kpi_top_user_panel(totals, star).withColumn("position", first)
    if panel == "top_titles_series":
        rows = top_titles_series_panel(totals, star, keep_id=True)
        return _numbered(rows, F.desc("views"), F.asc("title_id"))
    if panel == "top_rated_table":
        rows = top_rated_table_panel(totals, star, keep_id=True)
        return _numbered(rows, F.desc("avg_rating"), F.asc("title_id"))
    if panel == "monthly_minutes_series":
        return _numbered(monthly_minutes_series_panel(totals, star), F.asc("period"))
    if panel == "views_by_device":
        return _numbered(views_by_device_panel(totals, star), F.desc("views"), F.asc("device_type"))
    if panel == "completion_series":
        rows = completion_series_panel(totals, star)
        return _numbered(rows, F.desc("completion_pct"), F.asc("device_type"))
    if panel == "views_by_genre":
        return _numbered(views_by_genre_panel(totals, star), F.desc("views"), F.asc("genre"))
    if panel == "views_by_day_type":
        return _numbered(views_by_day_type_panel(totals, star), F.asc("period"))
    raise ValueError(f"unknown panel {panel}")


def snapshot_from_totals(totals: KeyTotals, star: Star) -> DataFrame:
    """The long table of every panel: panel, position, label, detail, metric, value."""
    parts = []
    for panel, label, detail, metrics in _PANELS:
        pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics)
        parts.append(
            _ordered(panel, totals, star).selectExpr(
                f"'{panel}' AS panel",
                "position",
                f"CAST({label or 'NULL'} AS STRING) AS label",
                f"CAST({detail or 'NULL'} AS STRING) AS detail",
                f"stack({len(metrics)}, {pairs}) AS (metric, value)",
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def dashboard_snapshot(star: Star) -> DataFrame:
    """Every panel as one long table, computed from one read of the fact."""
    return snapshot_from_totals(key_totals_one_pass(star.fact_view), star)


def dashboard_panels(snapshot: DataFrame) -> DataFrame:
    """One row per panel and metric: ordered label and value lists for a chart page."""
    entries = F.array_sort(F.collect_list(F.struct("position", "label", "value")))
    return (
        snapshot.groupBy("panel", "metric")
        .agg(entries.alias("entries"))
        .select(
            "panel",
            "metric",
            F.transform("entries", lambda e: e["label"]).alias("labels"),
            F.transform("entries", lambda e: e["value"]).alias("values"),
        )
    )


DASHBOARD_QUERIES = {
    "kpi_totals": kpi_totals,
    "kpi_top_title": kpi_top_title,
    "kpi_top_user": kpi_top_user,
    "top_titles_series": top_titles_series,
    "monthly_minutes_series": monthly_minutes_series,
    "views_by_device": views_by_device,
    "completion_series": completion_series,
    "views_by_genre": views_by_genre,
    "views_by_day_type": views_by_day_type,
    "top_rated_table": top_rated_table,
}

"""The ten analytical queries over the viewing star.

Every query aggregates the fact by dimension id first and joins the (much
smaller) aggregate to the dimension afterwards. The per-key totals come from
``key_totals`` (separate group-bys, each query running only what it uses) or,
when several queries run together, from one grouping-sets pass over the fact
(``key_totals_one_pass``) passed in as ``totals``. Dimension ids are unique, so this
equals join-then-group, but the hot keys of a skewed fact never reach a join and
the only shuffle of view rows is the partially aggregated one. Ties are broken by
ascending id or group key so every result is deterministic.

Each query has a DuckDB statement beside it, over the same tables registered as
views under their names, stating the same result independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchstar.functions.calendar import day_type
from watchstar.functions.rounding import round_ratio
from watchstar.operators.aggregates import KeyTotals, key_totals
from watchstar.operators.joins import dimension_join
from watchstar.sources.star import Star


def _totals(star: Star, totals: KeyTotals | None) -> KeyTotals:
    return totals if totals is not None else key_totals(star.fact_view)


def _title_views(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    """title_id, views, title, genre for titles with a catalogue row."""
    counts = _totals(star, totals).per_title.select("title_id", "views")
    return counts.join(star.dim_title.select("title_id", "title", "genre"), "title_id")


def top_titles(star: Star, k: int = 5, totals: KeyTotals | None = None) -> DataFrame:
    """The k most-viewed titles: title, genre, views; ties to the lower title id."""
    return (
        _title_views(star, totals)
        .orderBy(F.desc("views"), F.asc("title_id"))
        .limit(k)
        .select("title", "genre", "views")
    )


TOP_TITLES_SQL = """
SELECT t.title, t.genre, v.views
FROM (SELECT title_id, count(*) AS views FROM fact_view GROUP BY title_id) v
JOIN dim_title t ON t.title_id = v.title_id
ORDER BY v.views DESC, v.title_id LIMIT 5
"""


def _user_totals(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    """user_id, total_minutes, name, plan for accounts with a dimension row and a view."""
    per_user = _totals(star, totals).per_user.select("user_id", "total_minutes")
    return per_user.join(star.dim_user.select("user_id", "name", "plan"), "user_id")


def user_ranking(star: Star, k: int = 10, totals: KeyTotals | None = None) -> DataFrame:
    """Top k users by minutes with a gapped rank: name, plan, total_minutes, rank.

    Only the first k rows are ranked: every user with a greater total precedes a
    row in that order, so the rank within the top k equals the global rank, and no
    window has to see every user in one partition.
    """
    order = [F.desc_nulls_last("total_minutes"), F.asc("user_id")]
    top = _user_totals(star, totals).orderBy(*order).limit(k)
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("total_minutes")))
    return (
        top.withColumn("rank", rank.cast("bigint"))
        .orderBy("rank", "user_id")
        .select("name", "plan", "total_minutes", "rank")
    )


USER_RANKING_SQL = """
WITH t AS (
  SELECT f.user_id, sum(f.minutes_watched) AS total_minutes
  FROM fact_view f GROUP BY f.user_id
), j AS (
  SELECT u.user_id, u.name, u.plan, t.total_minutes,
         rank() OVER (ORDER BY t.total_minutes DESC NULLS LAST) AS rnk
  FROM t JOIN dim_user u ON u.user_id = t.user_id
)
SELECT name, plan, CAST(total_minutes AS BIGINT) AS total_minutes, CAST(rnk AS BIGINT) AS rank
FROM j ORDER BY rnk, user_id LIMIT 10
"""


def _device_type_totals(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    per_device = _totals(star, totals).per_device.select("device_id", "views", "completed_sum")
    return (
        per_device.join(star.dim_device.select("device_id", "device_type"), "device_id")
        .groupBy("device_type")
        .agg(F.sum("views").alias("views"), F.sum("completed_sum").alias("completed_sum"))
    )


def completion_by_device(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    """device_type, views, completion_pct (1 dp, halves away from zero)."""
    return (
        _device_type_totals(star, totals)
        .select(
            "device_type",
            "views",
            round_ratio(F.col("completed_sum"), F.col("views"), 1, scale=100).alias("completion_pct"),
        )
        .orderBy(F.desc("completion_pct"), F.asc("device_type"))
    )


COMPLETION_BY_DEVICE_SQL = """
SELECT d.device_type, count(*) AS views,
       CASE WHEN sum(f.completed) < 0 THEN -1 ELSE 1 END
         * ((abs(sum(f.completed)) * 2000 + count(*)) // (2 * count(*))) / 10.0 AS completion_pct
FROM fact_view f JOIN dim_device d ON d.device_id = f.device_id
GROUP BY d.device_type
ORDER BY completion_pct DESC, d.device_type
"""


def _month_totals(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    per_date = _totals(star, totals).per_date.select("date_id", "views", "total_minutes")
    return (
        per_date.join(star.dim_date.select("date_id", "year", "month"), "date_id")
        .groupBy("year", "month")
        .agg(F.sum("views").alias("views"), F.sum("total_minutes").alias("total_minutes"))
    )


def monthly_trend(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    """year, month, views, total_minutes per calendar month with views."""
    return _month_totals(star, totals).orderBy("year", "month").select("year", "month", "views", "total_minutes")


MONTHLY_TREND_SQL = """
SELECT d.year, d.month, count(*) AS views, CAST(sum(f.minutes_watched) AS BIGINT) AS total_minutes
FROM fact_view f JOIN dim_date d ON d.date_id = f.date_id
GROUP BY d.year, d.month ORDER BY d.year, d.month
"""


def genre_by_plan(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    """plan, genre, views for every observed pair; NULL plan or genre is a group.

    Each view is joined to its account's plan directly (broadcast when a row
    count shows the account table is small, otherwise one shuffle of the fact by
    user id with the hottest accounts salted) and then counted
    per (plan, title) on the map side, which leaves a table no larger than
    plans x titles for the title join.
    """
    views = star.fact_view.select("user_id", "title_id")
    plans = star.dim_user.select("user_id", "plan")
    by_plan = (
        dimension_join(views, plans, "user_id")
        .groupBy("plan", "title_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return (
        by_plan.join(star.dim_title.select("title_id", "genre"), "title_id")
        .groupBy("plan", "genre")
        .agg(F.sum("views").alias("views"))
        .orderBy(F.asc("plan"), F.desc("views"), F.asc("genre"))
    )


GENRE_BY_PLAN_SQL = """
SELECT u.plan, t.genre, count(*) AS views
FROM fact_view f JOIN dim_user u ON u.user_id = f.user_id
JOIN dim_title t ON t.title_id = f.title_id
GROUP BY u.plan, t.genre ORDER BY u.plan, views DESC, t.genre
"""


def top_user_per_plan(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    """plan, name, total_minutes of the heaviest user per plan; ties to the lower id.

    A max over an ordered struct is an ordinary aggregate, so it combines on the
    map side: a plan holding a third of all users still ships one row per task.
    """
    best = F.max(
        F.struct(
            F.col("total_minutes").isNotNull().alias("has_total"),
            F.col("total_minutes").alias("total_minutes"),
            (-F.col("user_id")).alias("neg_user_id"),
            F.col("name").alias("name"),
        )
    ).alias("best")
    return _user_totals(star, totals).groupBy("plan").agg(best).select(
        "plan", F.col("best.name").alias("name"), F.col("best.total_minutes").alias("total_minutes")
    )


TOP_USER_PER_PLAN_SQL = """
WITH t AS (
  SELECT u.user_id, u.name, u.plan, sum(f.minutes_watched) AS total_minutes
  FROM fact_view f JOIN dim_user u ON u.user_id = f.user_id
  GROUP BY u.user_id, u.name, u.plan
), r AS (
  SELECT *, row_number() OVER (PARTITION BY plan
            ORDER BY total_minutes DESC NULLS LAST, user_id) AS rn FROM t
)
SELECT plan, name, CAST(total_minutes AS BIGINT) AS total_minutes FROM r WHERE rn = 1
"""


def _rated_titles(star: Star, min_ratings: int, totals: KeyTotals | None = None) -> DataFrame:
    per_title = _totals(star, totals).per_title
    stats = per_title.where((F.col("ratings") >= min_ratings) & (F.col("ratings") > 0)).select(
        "title_id", "ratings", "rating_sum"
    )
    return stats.join(star.dim_title.select("title_id", "title", "genre"), "title_id").withColumn(
        "avg_rating", round_ratio(F.col("rating_sum"), F.col("ratings"), 2)
    )


def top_rated_titles(star: Star, min_ratings: int = 10, k: int = 5, totals: KeyTotals | None = None) -> DataFrame:
    """title, ratings, avg_rating (2 dp) of the best-rated titles with enough ratings."""
    return (
        _rated_titles(star, min_ratings, totals)
        .orderBy(F.desc("avg_rating"), F.asc("title_id"))
        .limit(k)
        .select("title", "ratings", "avg_rating")
    )


TOP_RATED_TITLES_SQL = """
WITH s AS (
  SELECT title_id, count(*) AS n, sum(rating) AS s
  FROM fact_view WHERE rating IS NOT NULL GROUP BY title_id HAVING count(*) >= 10
), r AS (
  SELECT t.title_id, t.title, t.genre, s.n AS ratings,
         CASE WHEN s.s < 0 THEN -1 ELSE 1 END * ((abs(s.s) * 200 + s.n) // (2 * s.n)) / 100.0 AS avg_rating
  FROM s JOIN dim_title t ON t.title_id = s.title_id
)
SELECT title, ratings, avg_rating FROM r ORDER BY avg_rating DESC, title_id LIMIT 5
"""


def _day_type_totals(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    per_date = _totals(star, totals).per_date.select("date_id", "views", "total_minutes", "minute_rows")
    return (
        per_date.join(star.dim_date.select("date_id", "is_weekend"), "date_id")
        .groupBy(day_type(F.col("is_weekend")).alias("period"))
        .agg(
            F.sum("views").alias("views"),
            F.sum("total_minutes").alias("total_minutes"),
            F.sum("minute_rows").alias("minute_rows"),
        )
    )


def weekend_vs_weekday(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    """period, views, avg_minutes (1 dp) for weekend days and weekdays."""
    return _day_type_totals(star, totals).select(
        "period",
        "views",
        round_ratio(F.col("total_minutes"), F.col("minute_rows"), 1).alias("avg_minutes"),
    )


WEEKEND_VS_WEEKDAY_SQL = """
SELECT CASE WHEN d.is_weekend = 1 THEN 'Fim de semana' ELSE 'Dia de semana' END AS period,
       count(*) AS views,
       CASE WHEN count(f.minutes_watched) > 0 THEN
         CASE WHEN sum(f.minutes_watched) < 0 THEN -1 ELSE 1 END
         * ((abs(sum(f.minutes_watched)) * 20 + count(f.minutes_watched))
            // (2 * count(f.minutes_watched))) / 10.0 END AS avg_minutes
FROM fact_view f JOIN dim_date d ON d.date_id = f.date_id
GROUP BY 1
"""


def users_above_average(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    """name, total_minutes of users strictly above the mean per-user total.

    The mean is taken over every user id of the fact (accounts missing from the
    dimension included) as an uncorrelated scalar subquery, computed once.
    """
    per_user = _totals(star, totals).per_user.where(F.col("user_id").isNotNull()).select("user_id", "total_minutes")
    threshold = per_user.agg(F.avg("total_minutes")).scalar()
    return (
        per_user.where(F.col("total_minutes") > threshold)
        .join(star.dim_user.select("user_id", "name"), "user_id")
        .orderBy(F.desc("total_minutes"), F.asc("user_id"))
        .select("name", "total_minutes")
    )


USERS_ABOVE_AVERAGE_SQL = """
WITH t AS (SELECT user_id, sum(minutes_watched) AS total_minutes FROM fact_view GROUP BY user_id)
SELECT u.name, CAST(t.total_minutes AS BIGINT) AS total_minutes
FROM t JOIN dim_user u ON u.user_id = t.user_id
WHERE t.total_minutes * (SELECT count(total_minutes) FROM t) > (SELECT sum(total_minutes) FROM t)
ORDER BY t.total_minutes DESC, t.user_id
"""


def views_by_kind_and_age_rating(star: Star, totals: KeyTotals | None = None) -> DataFrame:
    """kind, age_rating, views for every observed pair, values as stored."""
    counts = _totals(star, totals).per_title.select("title_id", "views")
    return (
        counts.join(star.dim_title.select("title_id", "kind", "age_rating"), "title_id")
        .groupBy("kind", "age_rating")
        .agg(F.sum("views").alias("views"))
        .orderBy(F.asc("kind"), F.desc("views"), F.asc("age_rating"))
    )


VIEWS_BY_KIND_AND_AGE_RATING_SQL = """
SELECT t.kind, t.age_rating, count(*) AS views
FROM fact_view f JOIN dim_title t ON t.title_id = f.title_id
GROUP BY t.kind, t.age_rating ORDER BY t.kind, views DESC, t.age_rating
"""

ANALYTICAL_QUERIES = {
    "top_titles": top_titles,
    "user_ranking": user_ranking,
    "completion_by_device": completion_by_device,
    "monthly_trend": monthly_trend,
    "genre_by_plan": genre_by_plan,
    "top_user_per_plan": top_user_per_plan,
    "top_rated_titles": top_rated_titles,
    "weekend_vs_weekday": weekend_vs_weekday,
    "users_above_average": users_above_average,
    "views_by_kind_and_age_rating": views_by_kind_and_age_rating,
}

"""Views, minutes and different accounts for every combination of month, plan, genre and device type.

Minutes and views add up, but accounts do not: somebody who watched in two months is one account. So
the views are first reduced to one row per account and combination, and every subtotal counts accounts
from those rows. An account with a third of all views costs no more there than any other.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.operators.spread import dealt
from watchstar.operators.tables import enriched_views
from watchstar.sources.star import Star

CUBE_DIMENSIONS = ("period", "plan", "genre", "device_type")

# View rows whose accounts one task makes the subtotals of: each row counts in 16.
ACCOUNT_ROWS = 100_000


def viewing_cube(star: Star) -> DataFrame:
    """level, period, plan, genre, device_type, views, total_minutes, accounts: one row per subtotal.

    ``level`` names the dimensions that a row is about, joined by commas; it is empty for the grand total. The
    other dimensions are NULL. A stored NULL is a value of its own, told apart by ``level``. Views without their
    account, title, device or day do not count. No views give no rows.
    """
    period = F.format_string("%04d-%02d", "year", "month").alias("period")
    views = enriched_views(star).groupBy(period, *CUBE_DIMENSIONS[1:], "user_id").agg(
        F.count(F.lit(1)).alias("views"), F.sum("minutes_watched").alias("minutes")
    )
    # All rows of an account lie in one task, so the subtotals of each account need no shuffle of their own.
    views = dealt(views, "user_id", bound=star.fact_view, task_rows=ACCOUNT_ROWS)
    levels = [level for size in range(len(CUBE_DIMENSIONS) + 1) for level in combinations(CUBE_DIMENSIONS, size)]
    subtotals = F.inline(F.array(*[
        F.struct(F.lit(",".join(level)).alias("level"), *[(F.col(d) if d in level else F.lit(None).cast("string")).alias(d) for d in CUBE_DIMENSIONS])
        for level in levels
    ]))
    per_account = views.select("user_id", "views", "minutes", subtotals).groupBy("user_id", "level", *CUBE_DIMENSIONS).agg(
        F.sum("views").alias("views"), F.sum("minutes").alias("minutes")
    )
    return per_account.groupBy("level", *CUBE_DIMENSIONS).agg(
        F.sum("views").alias("views"), F.sum("minutes").alias("total_minutes"), F.count(F.lit(1)).alias("accounts")
    )


VIEWING_CUBE_SQL = """
WITH v AS (
  SELECT printf('%04d-%02d', c.year, c.month) AS period, u.plan, t.genre, d.device_type, f.minutes_watched, f.user_id
  FROM fact_view f JOIN dim_user u ON u.user_id = f.user_id JOIN dim_title t ON t.title_id = f.title_id
  JOIN dim_device d ON d.device_id = f.device_id JOIN dim_date c ON c.date_id = f.date_id
)
SELECT concat_ws(',', CASE WHEN grouping(period) = 0 THEN 'period' END, CASE WHEN grouping(plan) = 0 THEN 'plan' END,
                 CASE WHEN grouping(genre) = 0 THEN 'genre' END, CASE WHEN grouping(device_type) = 0 THEN 'device_type' END) AS level,
       period, plan, genre, device_type, count(*) AS views, CAST(sum(minutes_watched) AS BIGINT) AS total_minutes,
       count(DISTINCT user_id) AS accounts
FROM v GROUP BY CUBE (period, plan, genre, device_type) HAVING count(*) > 0
"""

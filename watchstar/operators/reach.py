"""How many different accounts genres reach, from small daily summaries.

Numbers of different accounts cannot be added up: somebody who watches on two days is
one account. So each day and genre keeps a HyperLogLog sketch of its accounts. Sketches
can be merged, which gives the accounts of any genres over any period without reading a
view again. A sketch has at most 16 KB, and its error is about 0.8% whatever it holds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchstar.operators.joins import HotKeys, bounded_broadcast, dimension_join, with_spread
from watchstar.sources.star import Star

#: Registers of a sketch, as a power of two.
PRECISION = 14
PERIODS = (1, 7, 30)


def daily_reach(star: Star) -> DataFrame:
    """genre, date, accounts: a sketch of the accounts behind each genre's views of each day.

    Views of unknown accounts, titles or days do not count. Accounts are sketched before anything is shuffled.
    """
    views = star.fact_view.select("user_id", "title_id", "date_id")
    hot = HotKeys(views, ["user_id", "title_id"])
    days = bounded_broadcast(star.dim_date.select("date_id", "date").where("date IS NOT NULL"))
    known = dimension_join(with_spread(views.join(days, "date_id")), star.dim_title.select("title_id", "genre"), "title_id", hot=hot)
    known = dimension_join(known, star.dim_user.select("user_id"), "user_id", hot=hot)
    return known.groupBy("genre", "date").agg(F.hll_sketch_agg("user_id", PRECISION).alias("accounts"))


def add_days(star: Star, folder: str) -> None:
    """Add the views of ``star`` to the summaries in ``folder``.

    Give it only the views that are new: those of a new day, or late ones. Adding a view again changes nothing.
    """
    daily_reach(star).write.mode("append").parquet(folder)


def reach_between(summaries: DataFrame, first: date, last: date, genres: list[str] | None = None) -> DataFrame:
    """accounts: how many different ones watched any of ``genres`` (all, if None) from ``first`` to ``last``."""
    asked = summaries.where(F.col("date").between(first, last))
    asked = asked if genres is None else asked.where(F.col("genre").isin(genres))
    return asked.agg(_estimate(F.hll_union_agg("accounts")).alias("accounts"))


def audience_reach(summaries: DataFrame, calendar: DataFrame) -> DataFrame:
    """genre, date and accounts_1, accounts_7, accounts_30: the accounts of the last 1, 7 and 30 days.

    One row per genre and day of ``calendar`` (date) on which the last of these is not 0. The work depends on the
    number of genres and days, not on that of views.
    """
    days = F.explode(F.sequence(F.lit(0), F.lit(max(PERIODS) - 1)))
    followed = summaries.select("genre", "date").distinct().select("genre", "date", days.alias("later"))
    followed = followed.select("genre", F.date_add("date", "later").alias("date"), F.lit(None).cast("binary").alias("accounts"))
    merged = summaries.select("genre", "date", "accounts").union(followed)
    # A day without views keeps no sketch, as an empty one could not be merged with the others.
    merged = merged.groupBy("genre", "date").agg(F.when(F.count("accounts") > 0, F.hll_union_agg("accounts")).alias("accounts"))
    by_day = Window.partitionBy("genre").orderBy(F.unix_date("date"))
    counts = [
        _estimate(F.hll_union_agg("accounts").over(by_day.rangeBetween(1 - length, 0))).alias(f"accounts_{length}") for length in PERIODS
    ]
    known = bounded_broadcast(calendar.select("date").where("date IS NOT NULL").distinct())
    return merged.select("genre", "date", *counts).join(known, "date", "left_semi").select("genre", "date", *(f"accounts_{n}" for n in PERIODS))


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")

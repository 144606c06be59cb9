"""How viewing develops: lasting changes of a title's share, and a forecast per genre."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.operators.joins import dimension_join
from watchstar.operators.tables import dedupe_views
from watchstar.sources.star import Star
from watchstar.sources.storage import fixed

#: What each further span of days must save to be worth it.
SPAN_COST = 15.0
#: Differences of costs below this are rounding.
SAME_COST = 1e-9
SHIFTS = "title_id bigint, shift_date date, share_before double, share_after double"


def dated_views(star: Star, column: str) -> DataFrame:
    """``column`` (title_id, or genre) and date, views: how many different views each day has, combined before the shuffle.

    Views of unknown titles or days do not count.
    """
    views = dedupe_views(star.fact_view.select("view_id", "title_id", "date_id"))
    days = star.dim_date.select("date_id", "date").where("date IS NOT NULL")
    views = dimension_join(views, days, "date_id", bound=star.dim_date).groupBy("title_id", "date").agg(F.count(F.lit(1)).alias("views"))
    titles = views.join(star.dim_title.select("title_id", "genre"), "title_id")
    return titles.groupBy(column, "date").agg(F.sum("views").alias("views"))


def best_spans(views: np.ndarray, totals: np.ndarray) -> list[int]:
    """Where to divide a series into spans of constant share: the first place of every span but the first.

    ``views`` are a title's and ``totals`` those of all titles, which are not 0. A span with x of t views costs
    -x * ln(x / t), and each division ``SPAN_COST`` more. Of equally cheap divisions the one with the fewest spans, then
    with the earliest places, is taken.
    """
    seen = np.flatnonzero(views)
    # Between two days with views, the cheapest place is next to one of them.
    places = np.unique(np.concatenate(([0], seen, seen + 1, [len(views)])))
    places = places[places <= len(views)]
    x, t = (np.concatenate(([0], np.cumsum(series)))[places].astype(float) for series in (views, totals))
    last = len(places) - 1
    cost, spans, following = np.zeros(last + 1), np.zeros(last + 1, int), np.full(last + 1, last)
    for k in range(last - 1, -1, -1):
        own, all_views = x[k + 1 :] - x[k], t[k + 1 :] - t[k]
        whole = -own * np.log(np.where(own > 0, own, all_views) / all_views) + cost[k + 1 :]
        whole[:-1] += SPAN_COST
        cheapest = np.flatnonzero(whole <= whole.min() + SAME_COST)
        fewest = cheapest[spans[k + 1 :][cheapest].argmin()]
        cost[k], spans[k], following[k] = whole[fewest], spans[k + 1 + fewest] + 1, k + 1 + fewest
    found, k = [], following[0]
    while k < last:
        found.append(int(places[k]))
        k = following[k]
    return found


def viewing_shifts(star: Star) -> DataFrame:
    """title_id, shift_date, share_before, share_after: the days on which a title's share of all views changed for good.

    Each title's days are divided into spans of constant share, as few as the data ask for. Weekends and
    growth, which all titles share, are no shifts. Titles without one have no row.
    """
    spark = star.fact_view.sparkSession
    daily = fixed(dated_views(star, "title_id"))
    # One row per calendar day.
    totals = daily.groupBy("date").agg(F.sum("views").alias("views")).orderBy("date").toPandas()
    if totals.empty:
        return spark.createDataFrame([], SHIFTS)
    days, all_views = totals["date"].to_numpy(), totals["views"].to_numpy()
    number = {day: k for k, day in enumerate(days)}

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for title_id, series in ((row.title_id, row.series) for batch in batches for row in batch.itertuples()):
            views = np.zeros(len(days), np.int64)
            for day in series:
                views[number[day["date"]]] = day["views"]
            cuts = best_spans(views, all_views)
            if not cuts:
                continue
            ends = [0, *cuts, len(days)]
            shares = [views[a:b].sum() / all_views[a:b].sum() for a, b in zip(ends, ends[1:])]
            # Days without any view cost nothing on either side, so a span begins right after the one before.
            yield pd.DataFrame({
                "title_id": title_id, "shift_date": [days[k - 1] + timedelta(days=1) for k in cuts],
                "share_before": shares[:-1], "share_after": shares[1:],
            })

    # A title has no more entries than the calendar has days.
    series = daily.groupBy("title_id").agg(F.collect_list(F.struct("date", "views")).alias("series"))
    return series.mapInPandas(shifts, SHIFTS)


#: Days that a forecast learns from: whole weeks, so that every weekday counts alike.
LEARNED_DAYS = 84
#: How much less a day counts for a genre's share than the day after.
SHARE_DECAY = 0.98


def forecast(daily: DataFrame, first: date, last: date, until: date) -> DataFrame:
    """genre, date, predicted_views from ``first`` to ``last``, learned from the days of ``daily`` before ``first``, ``until`` at most.

    All views together follow a straight line times a factor for the weekday; each genre has a share of them, in
    which late days count more.
    """
    begin, end = first - timedelta(days=LEARNED_DAYS), min(until, first - timedelta(days=1))
    number, weekday = F.datediff("date", F.lit(first)).alias("number"), F.dayofweek("date").alias("weekday")
    past = daily.where(F.col("date").between(begin, end))
    days = past.groupBy("date").agg(F.sum("views").alias("views")).select(number, weekday, "views")
    line = days.agg(
        F.coalesce(F.regr_slope("views", "number"), F.lit(0.0)).alias("slope"), F.coalesce(F.regr_intercept("views", "number"), F.avg("views")).alias("base")
    )
    trend = F.greatest(F.col("base") + F.col("slope") * F.col("number"), F.lit(0.0))
    # A line has one row, weekdays have seven and genres a few dozen.
    factors = days.join(F.broadcast(line)).groupBy("weekday").agg((F.sum("views") / F.sum(trend)).alias("factor"))
    weight = F.pow(F.lit(SHARE_DECAY), -F.datediff("date", F.lit(first)))
    weighed = past.groupBy("genre").agg(F.sum(F.col("views") * weight).alias("weighed"))
    shares = weighed.join(F.broadcast(weighed.agg(F.sum("weighed").alias("whole")))).select(F.col("genre").alias("known"), (F.col("weighed") / F.col("whole")).alias("share"))
    asked = daily.select("genre").distinct().select("genre", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    asked = asked.select("genre", "date", number, weekday).join(F.broadcast(line)).join(F.broadcast(factors), "weekday", "left")
    predicted = F.coalesce(F.col("share") * trend * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return asked.join(shares, F.col("genre").eqNullSafe(F.col("known")), "left").select("genre", "date", predicted.alias("predicted_views"))


def views_forecast(star: Star) -> DataFrame:
    """genre, date, predicted_views, views for the latest month with views and the one after it.

    The latest month's forecast is a backtest: it is made from earlier days only, and ``views`` says what came
    true, 0 on days without a view. ``views`` is NULL for the month ahead.
    """
    daily = fixed(dated_views(star, "genre"))
    latest = daily.agg(F.max("date")).first()[0]
    if latest is None:
        return daily.select("genre", "date", F.lit(0.0).alias("predicted_views"), "views")
    month = latest.replace(day=1)
    ahead = (month + timedelta(days=31)).replace(day=1)
    end = (ahead + timedelta(days=31)).replace(day=1) - timedelta(days=1)
    tested = forecast(daily, month, ahead - timedelta(days=1), latest)
    seen = daily.select(F.col("genre").alias("known"), F.col("date").alias("day"), "views")
    tested = tested.join(seen, F.col("genre").eqNullSafe(F.col("known")) & (F.col("date") == F.col("day")), "left")
    tested = tested.select("genre", "date", "predicted_views", F.coalesce("views", F.lit(0)).alias("views"))
    return tested.union(forecast(daily, ahead, end, latest).withColumn("views", F.lit(None).cast("bigint")))

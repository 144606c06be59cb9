"""Shifts of a title's share and the forecast of views, against brute force and on made-up series."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations
from math import log

import numpy as np
import pytest

from tests.test_audience import small_star
from watchstar.operators import trends
from watchstar.plans import jobs
from watchstar.sources.schemas import STAR_SCHEMAS
from watchstar.sources.star import read_star


def plain_spans(views, totals):
    def cost(cuts):
        ends = [0, *cuts, len(views)]
        parts = [(sum(views[a:b]), sum(totals[a:b])) for a, b in zip(ends, ends[1:])]
        return round(sum(-x * log(x / t) if x else 0 for x, t in parts) + trends.SPAN_COST * len(cuts), 7)

    every = (list(cuts) for size in range(4) for cuts in combinations(range(1, len(views)), size))
    return min(every, key=lambda cuts: (cost(cuts), len(cuts), cuts))


def test_spans_are_the_cheapest_of_all(monkeypatch):
    monkeypatch.setattr(trends, "SPAN_COST", 2.0)
    rng, divided = np.random.default_rng(8), 0
    for _ in range(150):
        totals = rng.integers(1, 30, 9)
        views = rng.binomial(totals, np.where(np.arange(9) < rng.integers(1, 9), *rng.choice([0.0, 0.1, 0.5, 0.9], 2)))
        found = trends.best_spans(views, totals)
        assert found == plain_spans(views.tolist(), totals.tolist())
        divided += bool(found)
    assert divided > 20


def dated_star(spark, views):
    """A made-up star with a calendar from January to April 2025; ``views`` are (title, day number, how many)."""
    days = [date(2025, 1, 1) + timedelta(days=k) for k in range(120)]
    key = lambda day: int(day.strftime("%Y%m%d"))
    rows = [(title, key(days[day])) for title, day, count in views for _ in range(count)]
    star = small_star(spark, [(k, 1, title, day) for k, (title, day) in enumerate(rows)])
    return star.replace(dim_date=spark.createDataFrame([(key(d), d, "Segunda", d.month, d.year, 1, 0) for d in days], STAR_SCHEMAS["dim_date"]))


def test_planted_shifts_are_found_and_steady_titles_have_none(spark):
    # Title 1 doubles its share on day 40, title 2 is steady, title 3 fills up; days 60 to 62 have no view at all, and weekends have more.
    views = []
    for day in range(100):
        size = 0 if 60 <= day < 63 else 40 + 20 * (day % 7 > 4) + day // 5
        first, second = (size // 5) * (2 if day >= 40 else 1), size // 4
        views += [(1, day, first), (2, day, second), (3, day, size - first - second), (99, day, 1)]
    star = dated_star(spark, views)
    found = trends.viewing_shifts(star.replace(fact_view=star.fact_view.union(star.fact_view.limit(50)))).where("title_id < 3").collect()
    assert [(r["title_id"], r["shift_date"]) for r in found] == [(1, date(2025, 2, 10))]
    assert found[0]["share_before"] == pytest.approx(0.2, abs=0.02) and found[0]["share_after"] == pytest.approx(0.4, abs=0.02)
    assert trends.viewing_shifts(dated_star(spark, [])).count() == 0


def test_forecast_beats_repeating_last_week(spark, mid_dir):
    rows = jobs.views_forecast(spark, mid_dir).toPandas()
    rows["date"] = rows["date"].astype("datetime64[ns]")
    tested = rows[rows.views.notna()]
    first = tested.date.min()
    assert first.day == 1 and (rows.predicted_views >= 0).all()
    assert set(rows[rows.views.isna()].date.dt.month) == {first.month % 12 + 1}
    assert rows.groupby("genre", dropna=False).date.nunique().nunique() == 1 and not rows.duplicated(["genre", "date"]).any()
    daily = trends.dated_views(read_star(spark, mid_dir), "genre").toPandas()
    before = {(genre or "", day): count for genre, day, count in daily.itertuples(index=False)}
    week = {(first - timedelta(days=k)).weekday(): (first - timedelta(days=k)).date() for k in range(1, 8)}
    repeated = np.array([before.get((genre or "", week[day.weekday()]), 0) for genre, day in zip(tested.genre, tested.date)])
    assert ((tested.predicted_views - tested.views) ** 2).sum() <= 0.95 * ((repeated - tested.views) ** 2).sum()


def test_forecast_follows_growth_and_weekdays(spark):
    size = lambda day: (20 + day // 3) * (2 if day % 7 > 4 else 1)
    star = dated_star(spark, [(1, day, size(day)) for day in range(90)])
    rows = {r["date"]: r for r in trends.views_forecast(star).collect()}
    assert len(rows) == 31 + 30 and rows[date(2025, 4, 1)]["views"] is None
    for day in range(59, 115):
        found = rows[date(2025, 1, 1) + timedelta(days=day)]
        assert found["predicted_views"] == pytest.approx(size(day), rel=0.12)
    assert trends.views_forecast(dated_star(spark, [])).count() == 0
    lonely = trends.views_forecast(dated_star(spark, [(1, 3, 2)])).collect()
    assert sum(r["views"] or 0 for r in lonely) == 2 and len(lonely) == 31 + 28

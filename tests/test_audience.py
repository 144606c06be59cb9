"""Retention, churn and related titles: small hand-made stars, and reference SQL over the tables."""

from __future__ import annotations

from datetime import date

import pytest
from watchstar.operators import recommend
from watchstar.plans import jobs
from watchstar.sources.schemas import STAR_SCHEMAS
from watchstar.sources.star import Star

SIGNED_UP = {1: date(2025, 1, 5), 2: date(2025, 1, 31), 3: date(2025, 1, 9), 4: date(2025, 3, 1)}


def small_star(spark, views):
    """Made-up star with four accounts, four titles and a calendar of month starts; views are (id, user, title, day)."""
    days = [date(2025 + m // 12, m % 12 + 1, 1) for m in range(14)]
    rows = {
        "dim_user": [(u, "Ana", 30, "Brasil", "free", day, None) for u, day in SIGNED_UP.items()],
        "dim_title": [(t, f"Filme {t}", "filme", "Drama", 2000, 90, "L") for t in range(1, 5)],
        "dim_device": [(1, "Tablet", "iOS")],
        "dim_date": [(int(d.strftime("%Y%m%d")), d, "Segunda", d.month, d.year, 1, 0) for d in days],
        "fact_view": [(v, u, t, 1, d, 10, 1, None, None) for v, u, t, d in views],
    }
    return Star(**{name: spark.createDataFrame(found, STAR_SCHEMAS[name]) for name, found in rows.items()})


def test_churn_backtest_beats_the_mean(spark, mid_dir):
    rows = jobs.churn_prediction(spark, mid_dir).where("churned IS NOT NULL").toPandas()
    plain = ((rows.churned.mean() - rows.churned) ** 2).mean()
    assert ((rows.backtest_churn - rows.churned) ** 2).mean() <= 0.95 * plain


def test_recommendations_beyond_the_first_ranks(spark, small_dir, monkeypatch):
    expected = sorted(map(str, jobs.title_recommendations(spark, small_dir).collect()))
    monkeypatch.setattr(recommend, "BROADCAST_ROW_LIMIT", 20)
    assert expected and sorted(map(str, jobs.title_recommendations(spark, small_dir).collect())) == expected

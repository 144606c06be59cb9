"""The analytical queries against independent DuckDB statements on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from watchstar.operators import aggregates, analytics
from watchstar.sources.star import read_star

CASES = [
    ("top_titles", analytics.TOP_TITLES_SQL, True),
    ("user_ranking", analytics.USER_RANKING_SQL, True),
    ("completion_by_device", analytics.COMPLETION_BY_DEVICE_SQL, True),
    ("monthly_trend", analytics.MONTHLY_TREND_SQL, True),
    ("genre_by_plan", analytics.GENRE_BY_PLAN_SQL, False),
    ("top_user_per_plan", analytics.TOP_USER_PER_PLAN_SQL, False),
    ("top_rated_titles", analytics.TOP_RATED_TITLES_SQL, True),
    ("weekend_vs_weekday", analytics.WEEKEND_VS_WEEKDAY_SQL, False),
    ("users_above_average", analytics.USERS_ABOVE_AVERAGE_SQL, True),
    ("views_by_kind_and_age_rating", analytics.VIEWS_BY_KIND_AND_AGE_RATING_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_query_matches_sql(spark, request, folder, name, sql, ordered):
    path = request.getfixturevalue(folder)
    result = analytics.ANALYTICAL_QUERIES[name](read_star(spark, path))
    assert_same(result, path, sql, ordered=ordered)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (aggregates.views_per_title, aggregates.VIEWS_PER_TITLE_SQL),
        (aggregates.minutes_per_user, aggregates.MINUTES_PER_USER_SQL),
        (aggregates.rating_stats_per_title, aggregates.RATING_STATS_PER_TITLE_SQL),
    ],
)
def test_shared_aggregates(spark, odd_dir, fn, sql):
    assert_same(fn(read_star(spark, odd_dir).fact_view), odd_dir, sql)


def test_queries_from_one_pass_totals_equal_standalone(spark, odd_dir):
    star = read_star(spark, odd_dir)
    totals = aggregates.key_totals_one_pass(star.fact_view)
    for name, query in analytics.ANALYTICAL_QUERIES.items():
        alone = [tuple(r) for r in query(star).collect()]
        shared = [tuple(r) for r in query(star, totals=totals).collect()]
        assert sorted(alone, key=str) == sorted(shared, key=str), name

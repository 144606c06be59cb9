"""Frequent title sets against plain enumeration."""

from __future__ import annotations

import random

import pytest

from tests.oracle import duck_rows
from tests.test_audience import small_star
from watchstar.plans import jobs

SEEN = """
SELECT DISTINCT title_id, user_id FROM fact_view
WHERE user_id IN (SELECT user_id FROM dim_user) AND title_id IN (SELECT title_id FROM dim_title)
"""


def star_of(spark, seen):
    """A made-up star in which the given pairs (user_id, title_id) watched, some of them twice."""
    views = [(n, user, title, 20250101) for n, (user, title) in enumerate(seen + seen[::3])]
    star = small_star(spark, views)
    users, titles = star.dim_user.drop("user_id").limit(1), star.dim_title.drop("title_id").limit(1)
    ids = lambda column: star.fact_view.where(f"{column} < 1000000").select(column).distinct()
    return star.replace(
        dim_user=ids("user_id").crossJoin(users), dim_title=ids("title_id").crossJoin(titles)
    )


def found_sets(rows):
    return {tuple(r["title_ids"]): (r["accounts"], r["share"]) for r in rows.collect()}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_equals_plain_search_over_the_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    watched: dict[int, int] = {}
    for title, user in duck_rows(folder, SEEN)[1]:
        watched[title] = watched.get(title, 0) | 1 << user
    expected = {}

    def extend(titles, every, some):
        for title in watched:
            if not titles or title > titles[-1]:
                both, either = (every & watched[title], some | watched[title]) if titles else (watched[title],) * 2
                if both.bit_count() >= 10 and both.bit_count() / either.bit_count() >= 0.1:
                    expected[*titles, title] = (both.bit_count(), both.bit_count() / either.bit_count())
                    extend((*titles, title), both, either)

    extend((), 0, 0)
    assert found_sets(jobs.frequent_title_sets(spark, folder)) == {titles: found for titles, found in expected.items() if len(titles) > 2}

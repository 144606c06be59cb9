"""Duplicate accounts, viewing streaks and audience reach: hand-made cases, and reference SQL over the tables."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck_rows
from tests.test_audience import small_star
from watchstar.operators import accounts, joins, reach
from watchstar.operators.groups import connected_groups
from watchstar.plans import jobs
from watchstar.sources.schemas import STAR_SCHEMAS

# Made-up accounts: user_id, name, age, country, sign-up year, and the person they belong to (None: nobody else's).
PEOPLE = [
    (1, "João Silva", 30, "Brasil", 2025, 1), (2, "  JOAO  silva ", 30, "BRASIL ", 2025, 1), (3, "João Silvaa", 31, "Brasil", 2025, 1),
    (4, "João Silvaab", 32, "Brasil", 2025, 1), (5, "João Silva", 30, "Chile", 2025, None), (6, "João Silva", 40, "Brasil", 2025, None),
    (7, None, 30, "Brasil", 2025, None), (8, None, 30, "Brasil", 2025, None), (9, " ", 30, "Brasil", 2025, None), (10, "\t", 30, "Brasil", 2025, None),
    (11, "Ana", 20, None, 2025, None), (12, "Ana", 20, None, 2025, None), (13, "Ana", 20, "Peru", 2025, 13), (14, "Aná", 20, "Perú", 2026, 13),
    (15, "Ano", 21, "Peru", 2026, 13), (16, "bca", 20, "Peru", 2025, None), (17, "cab", 20, "Peru", 2025, None), (18, "x" * 900, 20, "Peru", 2025, 18),
    (19, "x" * 899, 20, "Peru", 2025, 18), (20, "A", 50, "Peru", 2025, 20), (21, "B", 50, "Peru", 2025, 20), *((k, "Copy Cat", 33, "Cuba", 2025, 100) for k in range(100, 160)),
]


def test_accounts_of_one_person(spark):
    rows = [(u, name, age, country, "free", date(year, 3, 1), None) for u, name, age, country, year, _ in PEOPLE]
    users = spark.createDataFrame(rows, STAR_SCHEMAS["dim_user"])
    found = {r["user_id"]: r["person_id"] for r in accounts.duplicate_accounts(users).collect()}
    assert found == {u: person for u, *_, person in PEOPLE if person is not None}
    assert accounts.duplicate_accounts(users.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [100_000, 0])
def test_connected_groups_of_chains_and_stars(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", limit)
    order = list(range(60))
    random.Random(5).shuffle(order)
    pairs = [*zip(order, order[1:]), *((1000, k) for k in range(1001, 1080)), (2000, 2001), (2001, 2000), (7000, 7000)]
    found = {r["key"]: r["group_key"] for r in connected_groups(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(60), 0), **dict.fromkeys(range(1000, 1080), 1000), 2000: 2000, 2001: 2000}


def star_of_days(spark, views):
    """A made-up star whose calendar has every day around the end of 2025, the first of them under two keys."""
    days = [date(2025, 12, 1) + timedelta(days=k) for k in range(60)]
    calendar = [(int(d.strftime("%Y%m%d")), d, "Segunda", d.month, d.year, 1, 0) for d in days] + [(900000001, days[0], "Segunda", 12, 2025, 1, 0)]
    return small_star(spark, views).replace(dim_date=spark.createDataFrame(calendar, STAR_SCHEMAS["dim_date"]))


def test_reach_grows_by_new_days_only(spark, scratch):
    views = [(1, 1, 1, 20251201), (2, 1, 2, 20251201), (3, 2, 1, 900000001), (4, 1, 1, 20251207), (5, 3, 3, 20251208), (6, 9, 1, 20251208), (7, 3, 99, 20251208)]
    for some in (views[:3], views[3:4], views[4:], views[:2]):  # The last ones arrive twice.
        reach.add_days(star_of_days(spark, some), f"{scratch}/reach")
    summaries = spark.read.parquet(f"{scratch}/reach")
    found = {r["date"].strftime("%m%d"): tuple(r)[2:] for r in reach.audience_reach(summaries, star_of_days(spark, []).dim_date).collect()}
    assert len(found) == 37 and found["1201"] == (2, 2, 2) and found["1202"] == (0, 2, 2) and found["1207"] == (1, 2, 2)
    assert found["1208"] == (1, 2, 3) and found["1230"] == (0, 0, 3) and found["1231"] == (0, 0, 2) and found["0106"] == (0, 0, 1)
    between = lambda *asked: reach.reach_between(summaries, *asked).first()["accounts"]
    assert between(date(2025, 12, 1), date(2025, 12, 7)) == 2 and between(date(2025, 12, 8), date(2025, 12, 9), ["Drama"]) == 1
    assert between(date(2025, 12, 1), date(2025, 12, 31), ["none"]) == 0


EXACT_REACH = """
WITH v AS (SELECT DISTINCT t.genre, d.date, f.user_id FROM fact_view f JOIN dim_user u ON u.user_id = f.user_id
           JOIN dim_title t ON t.title_id = f.title_id JOIN dim_date d ON d.date_id = f.date_id)
SELECT v.genre, c.date, count(DISTINCT CASE WHEN v.date = c.date THEN user_id END), count(DISTINCT CASE WHEN v.date > c.date - 7 THEN user_id END),
       count(DISTINCT user_id)
FROM v JOIN (SELECT DISTINCT date FROM dim_date) c ON v.date BETWEEN c.date - 29 AND c.date GROUP BY v.genre, c.date
"""


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_reach_is_close_to_exact_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.audience_reach(spark, folder).collect()}
    exact = {row[:2]: row[2:] for row in duck_rows(folder, EXACT_REACH)[1]}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= max(2, 0.05 * b) for key, counts in exact.items() for a, b in zip(found[key], counts))


def test_large_sketches_stay_close(spark):
    sketched = spark.range(400_000).select((F.col("id") % 3).alias("day"), "id").groupBy("day").agg(F.hll_sketch_agg("id", reach.PRECISION).alias("s"))
    assert sketched.agg(F.hll_sketch_estimate(F.hll_union_agg("s"))).first()[0] == pytest.approx(400_000, rel=0.03)


def test_names_with_one_slip_are_never_sent_to_every_task(spark):
    # Made-up names. The planner sees the size of the names, not that of all their shortened forms.
    names = spark.createDataFrame([("x", "anna"), ("x", "ana"), ("x", "otto")], "country string, name string")
    similar = accounts.similar_names(names)
    assert {(r["name"], r["other"]) for r in similar.collect()} == {("anna", "ana"), ("ana", "anna")}
    assert "Broadcast" not in similar._jdf.queryExecution().executedPlan().toString()

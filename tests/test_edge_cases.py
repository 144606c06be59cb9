"""Hand-made stars with ties, repeats, empty groups and rounding borderlines."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from watchstar.operators import analytics, dashboard, ingest, quality, submissions
from watchstar.sources.schemas import DIM_DATE, DIM_DEVICE, DIM_TITLE, DIM_USER, FACT_VIEW, SUBMISSIONS
from watchstar.sources.star import Star

# Made-up dimension rows for the small stars below.
USERS = [
    (1, "Ana", 30, "Brasil", "free", date(2025, 1, 1), None),
    (2, "Bia", 31, "Brasil", "free", date(2025, 1, 1), None),
    (3, "Caio", 32, "Brasil", "premium", date(2025, 1, 1), None),
    (4, "Duda", 33, "Brasil", "basico", date(2025, 1, 1), None),
]
TITLES = [
    (1, "Mesmo Nome", "filme", "Drama", 2020, 100, "L"),
    (2, "Mesmo Nome", "filme", "Drama", 2020, 100, "L"),
    (3, "Outro", "serie", "Ação", 2021, 40, "12"),
]
DEVICES = [(1, "Celular", "A"), (2, "Celular", "B"), (3, "Smart TV", "C")]
DATES = [
    (20250105, date(2025, 1, 5), "Domingo", 1, 2025, 1, 1),
    (20260105, date(2026, 1, 5), "Segunda", 1, 2026, 1, 0),
    (20260301, date(2026, 3, 1), "Domingo", 3, 2026, 1, 1),
]


def star_of(spark, views, users=USERS, titles=TITLES, devices=DEVICES, dates=DATES) -> Star:
    return Star(
        fact_view=spark.createDataFrame(views, FACT_VIEW),
        dim_user=spark.createDataFrame(users, DIM_USER),
        dim_title=spark.createDataFrame(titles, DIM_TITLE),
        dim_device=spark.createDataFrame(devices, DIM_DEVICE),
        dim_date=spark.createDataFrame(dates, DIM_DATE),
    )


def v(view_id, user=1, title=1, device=1, day=20260105, minutes=10, completed=0, rating=None):
    return (view_id, user, title, device, day, minutes, completed, rating, None)


def test_titles_group_by_id_and_ties_go_to_lower_id(spark):
    star = star_of(spark, [v(1, title=1), v(2, title=2), v(3, title=2), v(4, title=3), v(5, title=3)])
    rows = [tuple(r) for r in analytics.top_titles(star, k=3).collect()]
    assert rows == [("Mesmo Nome", "Drama", 2), ("Outro", "Ação", 2), ("Mesmo Nome", "Drama", 1)]


def test_rank_leaves_gaps_and_k_counts_rows(spark):
    star = star_of(spark, [v(1, user=1, minutes=100), v(2, user=2, minutes=100), v(3, user=3, minutes=50)])
    ranks = [(r.name, r.rank) for r in analytics.user_ranking(star, k=3).collect()]
    assert ranks == [("Ana", 1), ("Bia", 1), ("Caio", 3)]
    assert analytics.user_ranking(star, k=1).count() == 1


def test_device_types_merge_and_months_stay_apart(spark):
    star = star_of(
        spark,
        [v(1, device=1, completed=1), v(2, device=2), v(3, device=3, day=20250105), v(4, day=20260301)],
    )
    by_type = {r.device_type: (r.views, r.completion_pct) for r in analytics.completion_by_device(star).collect()}
    assert by_type == {"Celular": (3, 33.3), "Smart TV": (1, 0.0)}
    months = [(r.year, r.month, r.views) for r in analytics.monthly_trend(star).collect()]
    assert months == [(2025, 1, 1), (2026, 1, 2), (2026, 3, 1)]


def test_tied_leaders_give_one_row_with_the_lower_id(spark):
    star = star_of(spark, [v(1, user=2, minutes=70), v(2, user=1, minutes=70), v(3, user=3, minutes=5)])
    best = {r.plan: r.name for r in analytics.top_user_per_plan(star).collect()}
    assert best == {"free": "Ana", "premium": "Caio"}


def test_rating_thresholds_and_rounding(spark):
    views = [v(i, title=1, rating=4) for i in range(1, 10)]
    views += [v(100 + i, title=2, rating=4) for i in range(10)] + [v(200, title=2)]
    star = star_of(spark, views)
    assert [r.title for r in analytics.top_rated_titles(star, min_ratings=10).collect()] == ["Mesmo Nome"]
    # 200 ratings summing to 201 give 1.01; 999/250 = 3.996 and 1001/250 = 4.004 both give 4.0.
    many = [v(i, title=1, rating=1) for i in range(199)] + [v(500, title=1, rating=2)]
    assert analytics.top_rated_titles(star_of(spark, many), min_ratings=10).first().avg_rating == 1.01
    low = [v(i, title=1, rating=4) for i in range(249)] + [v(1000, title=1, rating=3)]
    high = [v(2000 + i, title=2, rating=4) for i in range(249)] + [v(3000, title=2, rating=5)]
    rated = analytics.top_rated_titles(star_of(spark, low + high), min_ratings=10).collect()
    assert [(r.ratings, r.avg_rating) for r in rated] == [(250, 4.0), (250, 4.0)]


def test_users_above_the_mean_of_viewers_only(spark):
    users = USERS + [(5, "Edu", 40, "Brasil", "free", date(2025, 1, 1), None)]
    star = star_of(spark, [v(1, user=1, minutes=10), v(2, user=2, minutes=20), v(3, user=3, minutes=30)], users=users)
    assert [(r.name, r.total_minutes) for r in analytics.users_above_average(star).collect()] == [("Caio", 30)]


def test_hours_round_like_python(spark):
    star = star_of(spark, [v(1, minutes=90)])
    assert dashboard.kpi_totals(star).first().total_hours == 2
    assert dashboard.kpi_totals(star_of(spark, [v(1, minutes=150)])).first().total_hours == 2
    for minutes, hours in [(3, 0.1), (9, 0.1), (15, 0.2), (21, 0.3), (27, 0.5)]:
        assert dashboard.kpi_top_user(star_of(spark, [v(1, minutes=minutes)])).first().hours == hours


def test_python_rounding_of_hours_for_many_totals(spark):
    from watchstar.functions.rounding import minutes_to_tenths_of_hours

    df = spark.range(0, 300_001).select(F.col("id").alias("m"), minutes_to_tenths_of_hours(F.col("id")).alias("h"))
    mismatches = [r.m for r in df.collect() if r.h != round(r.m / 60, 1)]
    assert mismatches == []


def test_empty_fact_gives_empty_totals(spark):
    star = star_of(spark, [])
    assert [tuple(r) for r in dashboard.kpi_totals(star).collect()] == [(0, None, None)]
    assert analytics.top_titles(star).count() == 0
    assert dashboard.kpi_top_user(star).count() == 0


def test_null_rating_passes_and_out_of_range_breaks(spark):
    star = star_of(spark, [v(1, rating=None), v(2, rating=0), v(3, rating=6)])
    rules = {(r.table_name, r.rule): r.violations for r in quality.check_domains(star).collect()}
    assert rules[("fact_view", "rating_range")] == 2


def _sub(sid, day, **answers):
    base = dict(
        submission_id=sid, submitted_on=day, user_id=None, new_name=None, new_age=None, new_country=None,
        new_plan=None, title_id="1", device_id="1", minutes="10", completed="s", rating="",
        received_at=datetime.combine(day, datetime.min.time()),
    )
    base.update(answers)
    return base


def test_two_signups_with_one_name_are_two_accounts_and_dates_are_added_once(spark):
    star = star_of(spark, [v(1)])
    # Made-up form submissions: two sign-ups named Ana, two entries on one new day.
    subs = spark.createDataFrame(
        [
            _sub(10, date(2026, 1, 5), new_name="Ana", new_age="30", new_country="Brasil", new_plan="1"),
            _sub(11, date(2027, 1, 2), new_name="Ana", new_age="31", new_country="Brasil", new_plan="2"),
            _sub(12, date(2027, 1, 2), user_id="1"),
        ],
        SUBMISSIONS,
    )
    resolved = submissions.resolve_references(submissions.clean_submissions(subs), star)
    users = ingest.register_users(resolved, star).orderBy("user_id").collect()
    assert [(u.user_id, u.name, u.plan) for u in users] == [(5, "Ana", "free"), (6, "Ana", "basico")]
    days = ingest.ensure_dates(resolved, star).collect()
    assert [(d.date_id, d.day_name, d.is_weekend) for d in days] == [(20270102, "Sábado", 1)]
    plan = {r.submission_id: r for r in ingest.ingest_plan(resolved, star).collect()}
    assert plan[12].date_id == 20270102 and plan[10].date_id == 20260105
    assert sorted(r.view_id for r in plan.values()) == [2, 3, 4]


def test_minutes_above_the_duration_are_accepted(spark):
    star = star_of(spark, [v(1)])
    subs = spark.createDataFrame([_sub(1, date(2026, 1, 5), user_id="1", minutes="500")], SUBMISSIONS)
    resolved = submissions.resolve_references(submissions.clean_submissions(subs), star).first()
    assert resolved.errors == [] and resolved.minutes == 500 and resolved.duration_min == 100

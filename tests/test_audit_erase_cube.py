"""Ingest audit, erasure of accounts and the viewing cube: hand-made cases, laws, and reference SQL over the tables."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.test_audience import small_star
from watchstar.operators import audit, cube, joins
from watchstar.plans import jobs
from watchstar.plans.erase import erase_accounts
from watchstar.plans.ingest import append_accounts, copy_star, ingest_submissions, plan_submissions
from watchstar.sources.schemas import STAR_SCHEMAS, SUBMISSIONS
from watchstar.sources.star import read_star, read_submissions, read_table

DAY = date(2025, 1, 1)


def submission(number, user=None, title="1", minutes="10", rating=None, name="Ana", hour=8):
    """A made-up form submission; without ``user`` it is a sign-up."""
    signup = (None,) * 4 if user is not None else (name, "30", "Brasil", "1")
    return (number, DAY, user, *signup, title, "1", minutes, "s", rating, datetime(2025, 1, 1, hour))


def test_audit_names_each_fault(spark):
    star = small_star(spark, [])
    users = [(50, "Ana", 30, "Brasil", "free", DAY, 10), (51, "Eva", 30, "Brasil", "free", DAY, 11), (52, None, 30, None, "free", DAY, 12),
             (53, None, 30, None, "free", DAY, 12), (54, "Ana", 30, "Brasil", "free", DAY, 99)]
    views = [
        (1, 1, 1, 1, 20250101, 10, 1, None, 1), (1, 1, 1, 1, 20250101, 10, 1, None, 1),  # A view and its copy.
        (2, 2, 3, 1, 20250201, 11, 0, 4, 2),  # Everything but the device differs.
        (3, 1, 1, 1, 20250101, 10, 1, None, 3), (4, 1, 1, 1, 20250101, 10, 1, 5, 3),  # Two views, one with another rating.
        (5, 1, 1, 1, 20250101, 10, 1, None, 4),  # The submission is invalid.
        (6, 50, 1, 1, 20250101, 10, 1, None, 10), (7, 50, 1, 1, 20250101, 10, 1, None, 11),  # The second is another's account.
        (8, 1, 1, 1, None, None, 1, None, 6), (9, 1, 1, 1, 20250101, 10, 1, None, 98),
    ]
    star = star.replace(
        dim_user=star.dim_user.union(spark.createDataFrame(users, STAR_SCHEMAS["dim_user"])),
        fact_view=spark.createDataFrame(views, STAR_SCHEMAS["fact_view"]),
    )
    given = [submission(n, "1") for n in (1, 2, 3, 5, 6)] + [submission(4, "1", minutes="0"), submission(7, "1", title="77")]
    given += [submission(n) for n in (10, 11, 12)] + [submission(1, "2", hour=9)]
    found = {r[0]: (r[1], r[2]) for r in audit.ingest_audit(star, spark.createDataFrame(given, SUBMISSIONS)).collect()}
    assert found == {
        1: ("ingested", []), 2: ("ingested", ["completed", "date", "minutes", "rating", "title_id", "user_id"]),
        3: ("ingested", ["rating", "repeated"]), 4: ("ingested", ["invalid"]), 5: ("open", []), 6: ("ingested", ["date", "minutes"]),
        7: ("rejected", []), 10: ("ingested", []), 11: ("ingested", ["account", "user_id"]), 12: ("started", ["account", "repeated"]),
        98: ("ingested", ["unknown"]), 99: ("started", ["unknown"]),
    }


def test_audit_follows_a_stopped_run(spark, scratch, small_dir):
    stored, work = os.path.join(scratch, "star"), os.path.join(scratch, "work")
    copy_star(spark, small_dir, stored)
    given = read_submissions(spark, stored)
    states = lambda: {r[0]: r[1] for r in audit.ingest_audit(read_star(spark, stored), given).groupBy("state").count().collect()}
    before = states()
    new_accounts = append_accounts(spark, plan_submissions(spark, stored, given), stored)  # Stops before days and views.
    halfway = states()
    assert new_accounts > 0 and halfway["started"] == before.get("started", 0) + new_accounts
    ingest_submissions(spark, stored, given, work)
    after = states()
    assert not {"open", "started"} & set(after) and after["rejected"] == before["rejected"]


@pytest.mark.parametrize("limit", [100_000, 0])
def test_erased_and_remaining_rows_are_the_stored_rows(spark, monkeypatch, scratch, odd_dir, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", limit)
    star, given = read_star(spark, odd_dir), read_submissions(spark, odd_dir)
    asked = star.dim_user.where("user_id % 50 = 3").select("user_id")
    asked = asked.union(asked).union(spark.createDataFrame([(None,), (-5,)], "user_id bigint"))
    erased = erase_accounts(spark, star, given, asked, f"{scratch}/1")
    keys = {"dim_user": "user_id", "fact_view": "view_id", "submissions": "submission_id"}
    for table, key in keys.items():
        stored, left = read_table(spark, odd_dir, table), read_table(spark, f"{scratch}/1", table)
        gone = stored.exceptAll(left)
        assert left.exceptAll(stored).isEmpty()
        counts = gone.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("row_count"))
        assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, erased.where(F.col("table_name") == table).drop("table_name").collect()))
        assert not gone.isEmpty() and left.select(key).where(f"{key} IS NOT NULL").intersect(gone.select(key)).isEmpty()
    left = star.replace(**{table: read_table(spark, f"{scratch}/1", table) for table in ("dim_user", "fact_view")})
    assert erase_accounts(spark, left, read_submissions(spark, f"{scratch}/1"), asked, f"{scratch}/2").isEmpty()


def test_erasure_finds_accounts_named_in_any_delivery(spark, scratch):
    given = [submission(1, "2"), submission(1, " 1 ", hour=9), submission(2, "2"), submission(3, "x1"), submission(4)]
    asked = spark.createDataFrame([(1,)], "user_id bigint")
    erased = erase_accounts(spark, small_star(spark, [(1, 1, 1, 20250101)]), spark.createDataFrame(given, SUBMISSIONS), asked, scratch)
    assert sorted(map(tuple, erased.collect())) == [("dim_user", 1, 1), ("fact_view", 1, 1), ("submissions", 1, 2)]


def test_cube_counts_accounts_once_per_subtotal(spark):
    star = small_star(spark, [(1, 1, 1, 20250101), (2, 1, 2, 20250201), (3, 2, 1, 20250101), (3, 2, 1, 20250101), (4, 2, 1, None), (5, 9, 1, 20250101)])
    star = star.replace(dim_title=star.dim_title.withColumn("genre", F.when(F.col("title_id") == 2, F.col("genre"))))
    found = {(r.level, r.period, r.genre): (r.views, r.total_minutes, r.accounts) for r in cube.viewing_cube(star).where("plan IS NULL AND device_type IS NULL").collect()}
    assert found == {
        ("", None, None): (4, 40, 2), ("period", "2025-01", None): (3, 30, 2), ("period", "2025-02", None): (1, 10, 1),
        ("genre", None, None): (3, 30, 2), ("genre", None, "Drama"): (1, 10, 1),
        ("period,genre", "2025-01", None): (3, 30, 2), ("period,genre", "2025-02", "Drama"): (1, 10, 1),
    }
    assert cube.viewing_cube(small_star(spark, [])).isEmpty()


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_same_as_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = jobs.viewing_cube(spark, folder)
    assert_same(found, folder, cube.VIEWING_CUBE_SQL)
    assert found.groupBy("level").agg(F.sum("views").alias("views")).select("views").distinct().count() == 1
    assert_same(jobs.ingest_audit(spark, folder), folder, audit.INGEST_AUDIT_SQL)

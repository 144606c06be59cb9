"""Submission validation and ingest decisions against DuckDB and hand-made answers."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from watchstar.operators import ingest, submissions
from watchstar.sources.schemas import SUBMISSIONS
from watchstar.sources.star import read_star, read_submissions


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_clean_and_resolve_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    subs = read_submissions(spark, path)
    clean = submissions.clean_submissions(subs)
    assert_same(clean, path, submissions.CLEAN_SUBMISSIONS_SQL)
    resolved = submissions.resolve_references(clean, read_star(spark, path))
    cols = ["submission_id", "user_id", "title_id", "device_id", "duration_min", "errors"]
    assert_same(resolved.select(*cols), path, submissions.RESOLVE_REFERENCES_SQL)
    assert_same(submissions.rejection_summary(resolved), path, submissions.REJECTION_SUMMARY_SQL, ordered=True)


def test_distinct_submissions(spark, odd_dir):
    result = submissions.distinct_submissions(read_submissions(spark, odd_dir))
    assert_same(result, odd_dir, submissions.DISTINCT_SUBMISSIONS_SQL)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (ingest.register_users, ingest.REGISTER_USERS_SQL),
        (ingest.ensure_dates, ingest.ENSURE_DATES_SQL),
        (ingest.assign_view_ids, ingest.ASSIGN_VIEW_IDS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_ingest_rows_match_sql(spark, request, folder, fn, sql):
    path = request.getfixturevalue(folder)
    star = read_star(spark, path)
    resolved = submissions.resolve_references(
        submissions.clean_submissions(read_submissions(spark, path)), star
    )
    assert_same(fn(resolved, star), path, sql)


def _row(sid, user_id=None, minutes="10", completed="s", rating="", title="1", device="1", **extra):
    base = dict(
        submission_id=sid, submitted_on=date(2026, 11, 2), user_id=user_id, new_name=None, new_age=None,
        new_country=None, new_plan=None, title_id=title, device_id=device, minutes=minutes,
        completed=completed, rating=rating, received_at=datetime(2026, 11, 2, 10, 0, sid % 60),
    )
    base.update(extra)
    return base


def test_answer_parsing_edge_cases(spark):
    # Made-up form answers covering padding, scripts and signs.
    rows = [
        _row(1, user_id=" 7 ", minutes=" 7 "),
        _row(2, user_id="7", minutes="0"),
        _row(3, user_id="7", minutes="+5"),
        _row(4, user_id="7", minutes="5.0"),
        _row(5, user_id="7", minutes=""),
        _row(6, user_id="7", minutes="٥"),
        _row(7, user_id="7", minutes="５"),
        _row(8, user_id=" 7\t\n", completed=" NÃO ", rating="\t"),
        _row(9, user_id="7", completed="talvez", rating="6"),
        _row(10, user_id="7", rating="4.5"),
        _row(11, user_id=None, new_name=" Ana ", new_age="120", new_country=None, new_plan=" 3"),
        _row(12, user_id=None, new_name="Ana", new_age="121", new_country="Brasil", new_plan="4"),
        _row(13, user_id="99999999999999999999"),
    ]
    df = spark.createDataFrame(rows, SUBMISSIONS)
    got = {r.submission_id: r for r in submissions.clean_submissions(df).collect()}
    assert got[1].minutes == 7 and got[1].user_id == 7 and got[1].errors == []
    for sid in (2, 3, 4, 5, 6, 7):
        assert got[sid].minutes is None and got[sid].errors == ["minutes"], sid
    assert got[8].user_id == 7 and got[8].completed == 0 and got[8].rating is None and got[8].errors == []
    assert got[9].errors == ["completed", "rating"]
    assert got[10].errors == ["rating"]
    assert got[11].is_signup and got[11].new_name == "Ana" and got[11].new_country == ""
    assert got[11].new_age == 120 and got[11].new_plan == "premium" and got[11].errors == []
    assert got[12].errors == ["new_age", "new_plan"]
    assert got[13].errors == ["user_id"]


def test_earliest_delivery_counts(spark):
    # Made-up deliveries: the resend has a later arrival time.
    first = _row(5, user_id="1", minutes="12")
    resend = dict(first, received_at=datetime(2026, 11, 9, 8, 0, 0))
    df = spark.createDataFrame([resend, first, first], SUBMISSIONS)
    row = submissions.distinct_submissions(df).collect()[0]
    assert row.deliveries == 3
    assert row.received_at == first["received_at"]
    assert row.last_received_at == resend["received_at"]

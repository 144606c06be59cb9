"""Bulk ingest into a copy of the star: outcomes, consistency, reruns and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from watchstar.operators.ids import id_ranges, within
from watchstar.plans import ingest as ingest_job
from watchstar.sources.star import read_star, read_submissions


def _staged(spark, source, scratch):
    star_dir = os.path.join(scratch, "star")
    ingest_job.copy_star(spark, source, star_dir)
    return star_dir


def test_ingest_appends_consistent_rows_once(spark, odd_dir, scratch):
    star_dir = _staged(spark, odd_dir, scratch)
    before = read_star(spark, star_dir)
    n_views, n_users = before.fact_view.count(), before.dim_user.count()
    max_view = before.fact_view.agg(F.max("view_id")).first()[0]
    subs = read_submissions(spark, star_dir)

    result = ingest_job.ingest_submissions(spark, star_dir, subs, os.path.join(scratch, "run1"))
    report = result.report.collect()
    assert len(report) == subs.select("submission_id").distinct().count()
    accepted = [r for r in report if r.status == "accepted"]
    assert result.new_views == len(accepted) > 0
    assert sorted(r.view_id for r in accepted) == list(range(max_view + 1, max_view + 1 + len(accepted)))
    assert all(r.reasons for r in report if r.status == "rejected")
    assert all(r.user_id is None and r.view_id is None for r in report if r.status == "skipped")

    after = read_star(spark, star_dir)
    assert after.fact_view.count() == n_views + len(accepted)
    assert after.dim_user.count() == n_users + result.new_users
    ids = [r.submission_id for r in accepted]
    stored = after.fact_view.where(F.col("submission_id").isin(ids)).groupBy("submission_id").count()
    assert stored.where("count <> 1").count() == 0 and stored.count() == len(ids)
    # Every new view points at a stored account and calendar day.
    new_views = after.fact_view.where(F.col("submission_id").isin(ids))
    assert new_views.join(after.dim_user, "user_id", "left_anti").count() == 0
    assert new_views.join(after.dim_date, "date_id", "left_anti").count() == 0

    again = ingest_job.ingest_submissions(spark, star_dir, subs, os.path.join(scratch, "run2"))
    assert again.new_views == again.new_users == again.new_dates == 0
    statuses = {r.submission_id: r.status for r in again.report.collect()}
    assert all(statuses[i] == "skipped" for i in ids)
    assert read_star(spark, star_dir).fact_view.count() == n_views + len(accepted)


def test_restart_after_accounts_finishes_once(spark, odd_dir, scratch):
    star_dir = _staged(spark, odd_dir, scratch)
    subs = read_submissions(spark, star_dir)
    work = os.path.join(scratch, "work")
    n_users = read_star(spark, star_dir).dim_user.count()
    # A run that stops right after writing the accounts.
    plan = ingest_job.store_plan(spark, ingest_job.plan_submissions(spark, star_dir, subs), os.path.join(work, "plan"))
    made = ingest_job.append_accounts(spark, plan, star_dir)
    assert made > 0
    resumed = ingest_job.ingest_submissions(spark, star_dir, subs, work)
    assert resumed.new_users == 0
    assert resumed.new_views == plan.where("status = 'accepted'").count()
    assert read_star(spark, star_dir).dim_user.count() == n_users + made
    # A new run sees the accounts and views of the finished one.
    fresh = ingest_job.ingest_submissions(spark, star_dir, subs, os.path.join(scratch, "later"))
    assert fresh.new_users == fresh.new_views == 0


def test_old_ids_get_a_range_of_their_own(spark):
    ids = spark.createDataFrame([(k,) for k in (3, 5, None, *range(10_000, 10_100))], "k bigint")
    ranges = id_ranges(ids, "k")
    assert ranges[0] == (3, 5) and ranges[-1] == (10_000, 10_099) and len(ranges) == 2
    assert id_ranges(ids.limit(0), "k") == [] and spark.range(5).where(within("id", [])).count() == 0
    assert [r[0] for r in spark.range(20).where(within("id", [(1, 2), (7, 8)])).collect()] == [1, 2, 7, 8]


def test_later_batches_go_on_from_the_noted_view_id(spark, small_dir, scratch):
    star_dir = _staged(spark, small_dir, scratch)
    subs = read_submissions(spark, star_dir)
    ids = []
    for part in range(2):
        some = subs.where(F.col("submission_id") % 2 == part)
        report = ingest_job.ingest_submissions(spark, star_dir, some, os.path.join(scratch, f"run{part}")).report
        ids += sorted(r["view_id"] for r in report.where("status = 'accepted'").collect())
        assert ingest_job.reached_view_id(spark, star_dir) == ids[-1] == read_star(spark, star_dir).fact_view.agg(F.max("view_id")).first()[0]
    assert ids == list(range(ids[0], ids[0] + len(ids)))

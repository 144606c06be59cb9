"""Nothing is lost or doubled: tables stored as folders, interrupted writes, extreme weights, even popularity."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from watchstar.operators import joins, sampling
from watchstar.plans import ingest, jobs, load
from watchstar.sources.star import read_star, read_submissions, table_path
from watchstar.sources.storage import finished_writes, write_once


def in_parts(spark, source, folder):
    """The star of ``source`` with its two arriving tables stored as folders of part files."""
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), os.path.join(folder, name))
    for name in ("fact_view", "submissions"):
        os.unlink(table_path(folder, name))
        spark.read.parquet(table_path(source, name)).repartition(3).write.parquet(table_path(folder, name))
    return folder


def test_streams_read_tables_stored_as_files_or_folders(spark, small_dir, scratch):
    folder = in_parts(spark, small_dir, scratch)
    for stored in (small_dir, folder):
        assert jobs.kpi_totals_stream(spark, stored).first() == jobs.kpi_totals(spark, small_dir).first()
    assert jobs.clean_submissions_stream(spark, folder).count() == jobs.clean_submissions(spark, small_dir).count()


def leave_a_part(spark, rows, folder):
    """What a stop while files are being published leaves: finished part files without the success mark."""
    attempt = os.path.join(folder, "attempt-0")
    rows.write.parquet(attempt)
    os.unlink(os.path.join(attempt, "_SUCCESS"))


def test_an_interrupted_write_is_neither_read_nor_doubled(spark, scratch):
    rows, folder = spark.range(100), os.path.join(scratch, "out")
    leave_a_part(spark, rows.limit(50), folder)
    assert finished_writes(spark, folder) == []
    first = write_once(rows, folder)
    assert write_once(rows, folder) == finished_writes(spark, folder)[0] and spark.read.parquet(first).count() == 100


def test_ingest_stores_each_submission_once_after_an_interrupted_plan(spark, small_dir, scratch):
    star_dir, work = os.path.join(scratch, "star"), os.path.join(scratch, "work")
    ingest.copy_star(spark, small_dir, star_dir)
    submissions = read_submissions(spark, star_dir)
    leave_a_part(spark, ingest.plan_submissions(spark, star_dir, submissions), os.path.join(work, "plan"))
    result = ingest.ingest_submissions(spark, star_dir, submissions, work)
    assert result.new_views == result.report.where("status = 'accepted'").count() > 0
    again = read_star(spark, star_dir).fact_view.where("submission_id IS NOT NULL").dropDuplicates(["view_id"])
    assert again.groupBy("submission_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize("unit", [1e-300, 1e-15, 300_000.0, 1e300])
def test_draws_follow_weights_of_any_size(spark, unit):
    weights = spark.createDataFrame([(1, unit), (2, 2 * unit), (3, None), (4, 0.0)], "user_id bigint, weight double")
    drawn = {r["user_id"]: r["count"] for r in sampling.weighted_sample(spark, weights, "user_id", 3000).groupBy("user_id").count().collect()}
    assert drawn.keys() == {1, 2} and sum(drawn.values()) == 3000 and abs(drawn[1] - 1000) < 150


def test_top_titles_are_complete_when_none_stands_out(spark):
    views = spark.range(60_000).select((F.col("id") % 30_000).alias("title_id"))
    top = sampling.approx_top_titles(views, k=10)
    assert top.select("title_id").distinct().count() == 10 and top.where("abs(views_estimate - 2) > 60").count() == 0
    assert sampling.approx_top_titles(views.where("title_id < 3"), k=10).count() == 3


def test_a_sample_depends_on_rows_and_seed_alone(spark, small_dir):
    views = read_star(spark, small_dir).fact_view
    one, two = (sampling.sampled_kpi_totals(rows, n=500, seed=3).first() for rows in (views, views.repartition(7)))
    assert one == two


def test_a_quarantine_needs_a_folder(spark, small_dir):
    with pytest.raises(ValueError, match="quarantine_dir"):
        load.load_table(spark, small_dir, "dim_device", read_star(spark, small_dir).dim_device, on_error="quarantine")


def test_salted_joins_keep_every_row(spark, odd_dir, monkeypatch):
    star = read_star(spark, odd_dir)
    expected = sampling.stand_in_watch_measures(star.fact_view, star.dim_title).count()
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 5)
    assert sampling.stand_in_watch_measures(star.fact_view, star.dim_title).count() == expected

"""Streaming jobs: results after several micro-batches and a restart equal the batch queries."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.oracle import normalise
from watchstar.operators import analytics, dashboard
from watchstar.operators import submissions as subs_ops
from watchstar.plans import ingest as ingest_job
from watchstar.sources.schemas import FACT_VIEW, SUBMISSIONS
from watchstar.sources.star import read_star, read_submissions
from watchstar.streaming import sinks
from watchstar.streaming import submissions as stream_subs
from watchstar.streaming import views as stream_views
from watchstar.streaming.sinks import file_stream


def _land(table, landing, parts, start, stop):
    """Write rows [start, stop) of ``parts`` chunks of ``table`` as files into ``landing``."""
    os.makedirs(landing, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(start, stop):
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"part-{i:03d}.parquet"))


def _same(a, b):
    assert sorted(normalise(tuple(r) for r in a.collect()), key=str) == sorted(
        normalise(tuple(r) for r in b.collect()), key=str
    )


def test_view_streams_survive_restart(spark, odd_dir, scratch):
    table = pq.read_table(os.path.join(odd_dir, "fact_view.parquet"))
    landing = os.path.join(scratch, "landing")
    star = read_star(spark, odd_dir)
    jobs = {
        "months": lambda s, o, c: stream_views.monthly_trend_stream(s, star, o, c),
        "kpi": lambda s, o, c: stream_views.kpi_totals_stream(s, o, c),
        "titles": lambda s, o, c: stream_views.title_counts_stream(s, o, c),
        "devices": lambda s, o, c: stream_views.device_type_stream(s, star, o, c),
    }
    _land(table, landing, 4, 0, 2)
    for phase in range(2):
        if phase == 1:
            _land(table, landing, 4, 2, 4)
        for name, start in jobs.items():
            stream = file_stream(spark, landing, FACT_VIEW, max_files_per_trigger=1)
            start(stream, os.path.join(scratch, name, "out"), os.path.join(scratch, name, "ckpt")).awaitTermination()
    out = lambda name: os.path.join(scratch, name, "out")
    _same(stream_views.monthly_trend_result(spark, out("months")), analytics.monthly_trend(star))
    _same(stream_views.kpi_totals_result(spark, out("kpi")), dashboard.kpi_totals(star))
    _same(stream_views.top_titles_result(spark, out("titles"), star.dim_title, 5), analytics.top_titles(star, 5))
    _same(stream_views.views_by_device_result(spark, out("devices")), dashboard.views_by_device(star))


def test_old_batches_are_not_needed_again(spark, odd_dir, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "WHOLE_EVERY", 2)
    landing, out, star = os.path.join(scratch, "landing"), os.path.join(scratch, "out"), read_star(spark, odd_dir)
    _land(pq.read_table(os.path.join(odd_dir, "fact_view.parquet")), landing, 5, 0, 5)
    stream = file_stream(spark, landing, FACT_VIEW, max_files_per_trigger=1)
    stream_views.title_counts_stream(stream, out, os.path.join(scratch, "ckpt")).awaitTermination()
    assert len(os.listdir(out)) == 5
    current = sinks.read_current(spark, out, stream_views.TITLE_COUNTS, ["title_id"])
    _same(current, star.fact_view.groupBy("title_id").count())
    assert not any("batch_id=3" in path for path in current.inputFiles())


def test_empty_view_stream_reports_empty_totals(spark, scratch):
    landing = os.path.join(scratch, "empty")
    os.makedirs(landing)
    stream = file_stream(spark, landing, FACT_VIEW)
    out = os.path.join(scratch, "kpi")
    stream_views.kpi_totals_stream(stream, out, os.path.join(scratch, "ckpt")).awaitTermination()
    assert [tuple(r) for r in stream_views.kpi_totals_result(spark, out).collect()] == [(0, None, None)]


def _by_arrival(folder):
    table = pq.read_table(os.path.join(folder, "submissions.parquet"))
    return table.take(pc.sort_indices(table, [("received_at", "ascending"), ("submission_id", "ascending")]))


def test_clean_stream_emits_each_submission_once(spark, odd_dir, scratch):
    table = _by_arrival(odd_dir)
    landing = os.path.join(scratch, "landing")
    out, quarantine, ckpt = (os.path.join(scratch, x) for x in ("out", "quarantine", "ckpt"))
    _land(table, landing, 5, 0, 3)
    for phase in range(2):
        if phase == 1:
            _land(table, landing, 5, 3, 5)
        stream = file_stream(spark, landing, SUBMISSIONS, max_files_per_trigger=1)
        stream_subs.clean_submissions_stream(stream, out, quarantine, ckpt).awaitTermination()
    result = stream_subs.clean_submissions_result(spark, out)
    assert result.count() == result.select("submission_id").distinct().count()
    _same(result, subs_ops.clean_submissions(read_submissions(spark, odd_dir)))
    bad = spark.read.parquet(quarantine)
    assert bad.count() == result.where("size(errors) > 0").count()


def test_ingest_stream_matches_bulk_outcomes(spark, odd_dir, scratch):
    table = _by_arrival(odd_dir)
    bulk_star = os.path.join(scratch, "bulk")
    stream_star = os.path.join(scratch, "streamed")
    ingest_job.copy_star(spark, odd_dir, bulk_star)
    ingest_job.copy_star(spark, odd_dir, stream_star)
    bulk = ingest_job.ingest_submissions(
        spark, bulk_star, read_submissions(spark, bulk_star), os.path.join(scratch, "bulk_work")
    ).report
    landing = os.path.join(scratch, "landing")
    work, ckpt = os.path.join(scratch, "work"), os.path.join(scratch, "ckpt")
    _land(table, landing, 3, 0, 2)
    for phase in range(2):
        if phase == 1:
            _land(table, landing, 3, 2, 3)
        stream = file_stream(spark, landing, SUBMISSIONS, max_files_per_trigger=1)
        stream_subs.ingest_submissions_stream(stream, stream_star, work, ckpt).awaitTermination()
    streamed = stream_subs.ingest_stream_report(spark, work)
    _same(streamed.select("submission_id", "status", "reasons"), bulk.select("submission_id", "status", "reasons"))
    accepted = streamed.where("status = 'accepted'")
    assert accepted.select("view_id").distinct().count() == accepted.count()
    facts = read_star(spark, stream_star).fact_view
    assert facts.join(accepted.select("submission_id"), "submission_id").count() == accepted.count()


def test_clean_stream_takes_the_earliest_of_differing_copies(spark, scratch):
    import datetime as dt

    # Made-up deliveries of one submission whose copies disagree; the later one comes first in the file.
    later = ["7", dt.datetime(2026, 11, 3, 9, 0)]
    earlier = [None, dt.datetime(2026, 11, 3, 8, 0)]
    rows = {name: [] for name in SUBMISSIONS.fieldNames()}
    for user, received in (later, earlier):
        values = dict(
            submission_id=1, submitted_on=dt.date(2026, 11, 3), user_id=user, new_name="Ana", new_age="30",
            new_country="Brasil", new_plan="1", title_id="1", device_id="1", minutes="10", completed="s",
            rating="", received_at=received,
        )
        for name in rows:
            rows[name].append(values[name])
    landing = os.path.join(scratch, "landing")
    table = spark.createDataFrame([tuple(rows[n][i] for n in rows) for i in range(2)], SUBMISSIONS)
    table.coalesce(1).write.parquet(landing)
    out = os.path.join(scratch, "out")
    stream = file_stream(spark, landing, SUBMISSIONS)
    stream_subs.clean_submissions_stream(
        stream, out, os.path.join(scratch, "q"), os.path.join(scratch, "ckpt")
    ).awaitTermination()
    got = stream_subs.clean_submissions_result(spark, out).collect()
    assert len(got) == 1 and got[0].is_signup and got[0].user_id is None

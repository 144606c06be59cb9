"""Checking and loading incoming rows of every star table, and repairing a stored star."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import INCOMING, TABLES, assert_same, duck_rows
from watchstar.operators import quality
from watchstar.plans import jobs, load, repair, reports
from watchstar.plans.ingest import copy_star
from watchstar.sources.star import STAR_TABLES, read_star


def test_incoming_rows_are_checked_and_quarantined(spark, small_dir, scratch):
    incoming = jobs.incoming_rows(spark, small_dir)
    star = read_star(spark, small_dir)
    checked = reports.write_incoming_checks(spark, star, incoming, os.path.join(scratch, "checked"))
    assert_same(checked, small_dir, quality.ENFORCE_CONSTRAINTS_SQL, tables=TABLES + INCOMING)
    quarantine = spark.read.parquet(os.path.join(scratch, "checked", "fact_view.parquet", "accepted=false"))
    assert quarantine.count() == checked.where("table_name = 'fact_view' AND NOT accepted").count() > 0
    assert quarantine.where(F.size("reasons") == 0).isEmpty()


def test_nothing_is_written_when_asked_to_raise(spark, small_dir, scratch):
    folder = os.path.join(scratch, "checked")
    with pytest.raises(quality.ConstraintViolation):
        reports.write_incoming_checks(spark, read_star(spark, small_dir), jobs.incoming_rows(spark, small_dir), folder, "raise")
    assert not os.path.exists(folder)


def test_incoming_rows_are_loaded_under_new_ids(spark, small_dir, scratch):
    star_dir, quarantine = os.path.join(scratch, "star"), os.path.join(scratch, "quarantine")
    copy_star(spark, small_dir, star_dir, with_submissions=False)
    incoming = jobs.incoming_rows(spark, small_dir)
    loaded = load.load_incoming(spark, star_dir, incoming, quarantine)
    assert_same(loaded, small_dir, quality.LOAD_INCOMING_SQL, tables=TABLES + INCOMING)
    after, before = read_star(spark, star_dir), read_star(spark, small_dir)
    for table, rows in incoming.items():
        accepted = loaded.where(F.col("table_name") == table).count()
        assert getattr(after, table).count() == getattr(before, table).count() + accepted
        assert spark.read.parquet(os.path.join(quarantine, table)).count() == rows.count() - accepted


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_repaired_star_keeps_every_rule(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    views = repair.repair_star(spark, read_star(spark, folder), os.path.join(scratch, "once"))
    assert_same(views, folder, repair.REPAIR_STAR_SQL)
    repaired = read_star(spark, os.path.join(scratch, "once", "star"))
    assert quality.quality_report(repaired).where("violations > 0").isEmpty()
    # Every stored view id is either kept or in the quarantine.
    removed = spark.read.parquet(os.path.join(scratch, "once", "quarantine", "fact_view.parquet"))
    _, [(stored,)] = duck_rows(folder, "SELECT count(DISTINCT view_id) FROM fact_view")
    assert views.count() + removed.count() == stored
    repair.repair_star(spark, repaired, os.path.join(scratch, "twice"))
    again = read_star(spark, os.path.join(scratch, "twice", "star"))
    for table in STAR_TABLES:
        assert getattr(again, table).exceptAll(getattr(repaired, table)).isEmpty()
        assert getattr(again, table).count() == getattr(repaired, table).count()

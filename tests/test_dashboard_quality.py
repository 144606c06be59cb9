"""Dashboard panels, lookups, whole-table operators and quality checks against DuckDB."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck_rows
from watchstar.operators import dashboard, lookups, quality, tables
from watchstar.plans import reports
from watchstar.sources.star import read_star, read_submissions

PANEL_CASES = [
    ("kpi_totals", dashboard.KPI_TOTALS_SQL, False),
    ("kpi_top_title", dashboard.KPI_TOP_TITLE_SQL, True),
    ("kpi_top_user", dashboard.KPI_TOP_USER_SQL, True),
    ("top_titles_series", dashboard.TOP_TITLES_SERIES_SQL, True),
    ("monthly_minutes_series", dashboard.MONTHLY_MINUTES_SERIES_SQL, True),
    ("views_by_device", dashboard.VIEWS_BY_DEVICE_SQL, True),
    ("completion_series", dashboard.COMPLETION_SERIES_SQL, True),
    ("views_by_genre", dashboard.VIEWS_BY_GENRE_SQL, True),
    ("views_by_day_type", dashboard.VIEWS_BY_DAY_TYPE_SQL, True),
    ("top_rated_table", dashboard.TOP_RATED_TABLE_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", PANEL_CASES, ids=[c[0] for c in PANEL_CASES])
def test_panel_matches_sql(spark, odd_dir, name, sql, ordered):
    result = dashboard.DASHBOARD_QUERIES[name](read_star(spark, odd_dir))
    assert_same(result, odd_dir, sql, ordered=ordered)


def test_snapshot_holds_every_panel_in_order(spark, odd_dir, scratch):
    star = read_star(spark, odd_dir)
    snap = reports.write_dashboard_snapshot(spark, star, os.path.join(scratch, "snap"))
    rows = snap.collect()
    for name, sql, _ in PANEL_CASES:
        cols, expected = duck_rows(odd_dir, sql)
        got = sorted((r for r in rows if r.panel == name), key=lambda r: (r.position, r.metric))
        metrics = [c for c in cols if c not in ("title", "name", "period", "device_type", "genre")]
        assert len(got) == len(expected) * len(metrics), name
        for position, row in enumerate(expected, start=1):
            values = dict(zip(cols, row))
            for metric in metrics:
                match = [r for r in got if r.position == position and r.metric == metric]
                assert len(match) == 1
                want = values[metric]
                assert (match[0].value is None and want is None) or abs(match[0].value - float(want)) < 1e-9
                label_col = next((c for c in cols if c in ("title", "name", "period", "device_type", "genre")), None)
                assert match[0].label == (values[label_col] if label_col else None)


def test_panels_json_lists_follow_positions(spark, odd_dir, scratch):
    star = read_star(spark, odd_dir)
    panels = reports.write_dashboard_panels_json(spark, star, os.path.join(scratch, "json")).collect()
    by_key = {(r.panel, r.metric): r for r in panels}
    top = by_key[("top_titles_series", "views")]
    assert top.values == sorted(top.values, reverse=True)
    assert len(top.labels) == len(top.values) == 8
    assert by_key[("kpi_totals", "total_views")].labels == [None]


LOOKUP_CASES = [
    (lookups.list_users, lookups.LIST_USERS_SQL),
    (lookups.list_genres, lookups.LIST_GENRES_SQL),
    (lookups.titles_in_genre, lookups.TITLES_IN_GENRE_SQL),
    (lookups.list_devices, lookups.LIST_DEVICES_SQL),
    (tables.table_counts, tables.TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", LOOKUP_CASES)
def test_lookups(spark, odd_dir, fn, sql):
    assert_same(fn(read_star(spark, odd_dir)), odd_dir, sql, ordered=True)


def test_lookup_dates(spark, odd_dir):
    star = read_star(spark, odd_dir)
    result = lookups.lookup_dates(read_submissions(spark, odd_dir), star.dim_date, "submitted_on")
    assert_same(result, odd_dir, lookups.LOOKUP_DATES_SQL)


def test_dedupe_and_enriched(spark, odd_dir):
    star = read_star(spark, odd_dir)
    assert_same(tables.dedupe_views(star.fact_view), odd_dir, tables.DEDUPE_VIEWS_SQL)
    assert_same(tables.enriched_views(star), odd_dir, tables.ENRICHED_VIEWS_SQL)


QUALITY_CASES = [
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL, 30),
    (quality.check_domains, quality.CHECK_DOMAINS_SQL, 9),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL, 6),
    (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL, 4),
    (quality.quality_report, quality.QUALITY_REPORT_SQL, 49),
]


@pytest.mark.parametrize("fn,sql,n", QUALITY_CASES)
def test_quality_checks(spark, odd_dir, fn, sql, n):
    result = fn(read_star(spark, odd_dir))
    assert result.count() == n
    assert_same(result, odd_dir, sql)


def physical_plan(result):
    return result._jdf.queryExecution().sparkPlan().toString()


def test_quality_report_scans_the_fact_once(spark, odd_dir):
    plan = physical_plan(quality.quality_report(read_star(spark, odd_dir)))
    assert plan.count("fact_view.parquet") == 1


def test_counting_nulls_shuffles_no_rows(spark, odd_dir):
    plan = physical_plan(quality.check_not_null(read_star(spark, odd_dir)))
    assert "Expand" not in plan and "hashpartitioning" not in plan and plan.count("fact_view.parquet") == 1


def test_enforce_view_constraints(spark, odd_dir):
    checked = quality.enforce_view_constraints(read_star(spark, odd_dir)).select("view_id", "accepted", "reasons")
    assert_same(checked, odd_dir, quality.ENFORCE_VIEW_CONSTRAINTS_SQL)


def test_view_checks_quarantine_or_write_nothing(spark, odd_dir, scratch):
    star = read_star(spark, odd_dir)
    result = reports.write_view_checks(spark, star, os.path.join(scratch, "q"))
    accepted = spark.read.parquet(os.path.join(scratch, "q", "accepted=true"))
    quarantine = spark.read.parquet(os.path.join(scratch, "q", "accepted=false"))
    assert accepted.count() + quarantine.count() == star.fact_view.count() == result.count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    with pytest.raises(quality.ConstraintViolation):
        reports.write_view_checks(spark, star, os.path.join(scratch, "r"), on_error="raise")
    assert not os.path.exists(os.path.join(scratch, "r"))

"""Runnable jobs: each reads a star folder and returns the result as a DataFrame.

Every function here takes ``(spark, star_dir)``: the session and the folder that
holds ``fact_view.parquet``, ``dim_user.parquet``, ``dim_title.parquet``,
``dim_device.parquet``, ``dim_date.parquet`` and ``submissions.parquet``. The
result is lazy; the caller's action runs it. Jobs that write say where in their
docstring and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from watchstar.operators import (
    accounts,
    aggregates,
    analytics,
    audience,
    audit,
    cube,
    dashboard,
    ingest,
    lookups,
    quality,
    reach,
    recommend,
    sampling,
    submissions,
    tables,
    title_sets,
    trends,
    weights,
)
from watchstar.plans import load, refresh, repair, reports
from watchstar.sources.schemas import FACT_VIEW, SUBMISSIONS
from watchstar.sources.star import read_incoming, read_star, read_submissions, table_path
from watchstar.sources.storage import new_run_folder
from watchstar.streaming import submissions as stream_submissions
from watchstar.streaming import views as stream_views
from watchstar.streaming.sinks import file_stream


def top_titles(spark: SparkSession, star_dir: str) -> DataFrame:
    """The five most-viewed titles with genre and views."""
    return analytics.top_titles(read_star(spark, star_dir), k=5)


def user_ranking(spark: SparkSession, star_dir: str) -> DataFrame:
    """The ten users with most minutes, with plan and gapped rank."""
    return analytics.user_ranking(read_star(spark, star_dir), k=10)


def completion_by_device(spark: SparkSession, star_dir: str) -> DataFrame:
    """Views and percent completed per device type."""
    return analytics.completion_by_device(read_star(spark, star_dir))


def monthly_trend(spark: SparkSession, star_dir: str) -> DataFrame:
    """Views and minutes per calendar month."""
    return analytics.monthly_trend(read_star(spark, star_dir))


def genre_by_plan(spark: SparkSession, star_dir: str) -> DataFrame:
    """Views per plan and genre pair."""
    return analytics.genre_by_plan(read_star(spark, star_dir))


def top_user_per_plan(spark: SparkSession, star_dir: str) -> DataFrame:
    """The heaviest user of each plan."""
    return analytics.top_user_per_plan(read_star(spark, star_dir))


def top_rated_titles(spark: SparkSession, star_dir: str) -> DataFrame:
    """The five best-rated titles with at least ten ratings."""
    return analytics.top_rated_titles(read_star(spark, star_dir), min_ratings=10, k=5)


def weekend_vs_weekday(spark: SparkSession, star_dir: str) -> DataFrame:
    """Views and mean minutes on weekend days versus weekdays."""
    return analytics.weekend_vs_weekday(read_star(spark, star_dir))


def users_above_average(spark: SparkSession, star_dir: str) -> DataFrame:
    """Users whose total minutes are above the mean per-user total."""
    return analytics.users_above_average(read_star(spark, star_dir))


def views_by_kind_and_age_rating(spark: SparkSession, star_dir: str) -> DataFrame:
    """Views per content kind and age rating."""
    return analytics.views_by_kind_and_age_rating(read_star(spark, star_dir))


def views_per_title(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per-title views, minutes and rating count, catalogue gaps included."""
    return aggregates.views_per_title(read_star(spark, star_dir).fact_view)


def minutes_per_user(spark: SparkSession, star_dir: str) -> DataFrame:
    """Per-user views and minutes, unknown accounts included."""
    return aggregates.minutes_per_user(read_star(spark, star_dir).fact_view)


def rating_stats_per_title(spark: SparkSession, star_dir: str) -> DataFrame:
    """Count, sum and unrounded mean of ratings per title."""
    return aggregates.rating_stats_per_title(read_star(spark, star_dir).fact_view)


def kpi_totals(spark: SparkSession, star_dir: str) -> DataFrame:
    """Total views, total hours and percent completed over the whole fact."""
    return dashboard.kpi_totals(read_star(spark, star_dir))


def kpi_top_title(spark: SparkSession, star_dir: str) -> DataFrame:
    """The most-viewed title."""
    return dashboard.kpi_top_title(read_star(spark, star_dir))


def kpi_top_user(spark: SparkSession, star_dir: str) -> DataFrame:
    """The user with most minutes, in hours."""
    return dashboard.kpi_top_user(read_star(spark, star_dir))


def top_titles_series(spark: SparkSession, star_dir: str) -> DataFrame:
    """The eight most-viewed titles as a chart series."""
    return dashboard.top_titles_series(read_star(spark, star_dir), k=8)


def monthly_minutes_series(spark: SparkSession, star_dir: str) -> DataFrame:
    """Minutes per YYYY-MM month."""
    return dashboard.monthly_minutes_series(read_star(spark, star_dir))


def views_by_device(spark: SparkSession, star_dir: str) -> DataFrame:
    """Views per device type."""
    return dashboard.views_by_device(read_star(spark, star_dir))


def completion_series(spark: SparkSession, star_dir: str) -> DataFrame:
    """Percent completed per device type."""
    return dashboard.completion_series(read_star(spark, star_dir))


def views_by_genre(spark: SparkSession, star_dir: str) -> DataFrame:
    """Views per genre."""
    return dashboard.views_by_genre(read_star(spark, star_dir))


def views_by_day_type(spark: SparkSession, star_dir: str) -> DataFrame:
    """Views on weekend days versus weekdays."""
    return dashboard.views_by_day_type(read_star(spark, star_dir))


def top_rated_table(spark: SparkSession, star_dir: str) -> DataFrame:
    """The five best-rated titles with genre, count and mean."""
    return dashboard.top_rated_table(read_star(spark, star_dir), min_ratings=10, k=5)


def dashboard_snapshot(spark: SparkSession, star_dir: str) -> DataFrame:
    """All panels as one long table, written to a new folder under the checkpoint root."""
    folder = new_run_folder(spark, "dashboard_snapshot")
    return reports.write_dashboard_snapshot(spark, read_star(spark, star_dir), folder)


def dashboard_panels_json(spark: SparkSession, star_dir: str) -> DataFrame:
    """Panels as ordered label and value lists, written as JSON lines."""
    folder = new_run_folder(spark, "dashboard_panels_json")
    return reports.write_dashboard_panels_json(spark, read_star(spark, star_dir), folder)


def analytics_report(spark: SparkSession, star_dir: str) -> DataFrame:
    """The ten analytical queries, each written as its own result set."""
    folder = new_run_folder(spark, "analytics_report")
    return reports.write_analytics_report(spark, read_star(spark, star_dir), folder)


def list_users(spark: SparkSession, star_dir: str) -> DataFrame:
    """Every account with name and plan, by id."""
    return lookups.list_users(read_star(spark, star_dir))


def list_genres(spark: SparkSession, star_dir: str) -> DataFrame:
    """Distinct catalogue genres."""
    return lookups.list_genres(read_star(spark, star_dir))


def titles_in_genre(spark: SparkSession, star_dir: str) -> DataFrame:
    """Titles of the genre 'Drama' with durations."""
    return lookups.titles_in_genre(read_star(spark, star_dir), "Drama")


def list_devices(spark: SparkSession, star_dir: str) -> DataFrame:
    """Every device model, by id."""
    return lookups.list_devices(read_star(spark, star_dir))


def lookup_dates(spark: SparkSession, star_dir: str) -> DataFrame:
    """The calendar key of each day on which submissions were entered."""
    star = read_star(spark, star_dir)
    return lookups.lookup_dates(read_submissions(spark, star_dir), star.dim_date, "submitted_on")


def table_counts(spark: SparkSession, star_dir: str) -> DataFrame:
    """Row counts of the five star tables."""
    return tables.table_counts(read_star(spark, star_dir))


def dedupe_views(spark: SparkSession, star_dir: str) -> DataFrame:
    """The fact without repeated copies, written to a new folder."""
    folder = new_run_folder(spark, "dedupe_views")
    return reports.write_deduplicated_views(spark, read_star(spark, star_dir), folder)


def enriched_views(spark: SparkSession, star_dir: str) -> DataFrame:
    """The wide view table with all dimension attributes."""
    return tables.enriched_views(read_star(spark, star_dir))


def check_not_null(spark: SparkSession, star_dir: str) -> DataFrame:
    """NULLs per required column."""
    return quality.check_not_null(read_star(spark, star_dir))


def check_domains(spark: SparkSession, star_dir: str) -> DataFrame:
    """Rows breaking each value-domain rule."""
    return quality.check_domains(read_star(spark, star_dir))


def check_unique(spark: SparkSession, star_dir: str) -> DataFrame:
    """Surplus rows per unique key."""
    return quality.check_unique(read_star(spark, star_dir))


def check_foreign_keys(spark: SparkSession, star_dir: str) -> DataFrame:
    """View rows whose key has no dimension row."""
    return quality.check_foreign_keys(read_star(spark, star_dir))


def quality_report(spark: SparkSession, star_dir: str) -> DataFrame:
    """Every quality rule in one table, written to a new folder."""
    folder = new_run_folder(spark, "quality_report")
    return reports.write_quality_report(spark, read_star(spark, star_dir), folder)


def enforce_view_constraints(spark: SparkSession, star_dir: str) -> DataFrame:
    """view_id, accepted, reasons for every view row; accepted and quarantined rows are written."""
    folder = new_run_folder(spark, "enforce_view_constraints")
    return reports.write_view_checks(spark, read_star(spark, star_dir), folder)


def _resolved(spark: SparkSession, star_dir: str):
    star = read_star(spark, star_dir)
    clean = submissions.clean_submissions(read_submissions(spark, star_dir))
    return star, submissions.resolve_references(clean, star)


def distinct_submissions(spark: SparkSession, star_dir: str) -> DataFrame:
    """One row per submission: its first delivery, delivery count and last arrival."""
    return submissions.distinct_submissions(read_submissions(spark, star_dir))


def clean_submissions(spark: SparkSession, star_dir: str) -> DataFrame:
    """Typed, validated answers of every submission, with error names."""
    return submissions.clean_submissions(read_submissions(spark, star_dir))


def resolve_references(spark: SparkSession, star_dir: str) -> DataFrame:
    """Submissions checked against stored accounts, titles and devices."""
    _, resolved = _resolved(spark, star_dir)
    return resolved.select("submission_id", "user_id", "title_id", "device_id", "duration_min", "errors")


def rejection_summary(spark: SparkSession, star_dir: str) -> DataFrame:
    """How many submissions fail each validation rule."""
    _, resolved = _resolved(spark, star_dir)
    return submissions.rejection_summary(resolved)


def register_users(spark: SparkSession, star_dir: str) -> DataFrame:
    """New account rows for valid sign-ups not yet registered."""
    star, resolved = _resolved(spark, star_dir)
    return ingest.register_users(resolved, star)


def ensure_dates(spark: SparkSession, star_dir: str) -> DataFrame:
    """Calendar rows the valid new submissions need."""
    star, resolved = _resolved(spark, star_dir)
    return ingest.ensure_dates(resolved, star)


def assign_view_ids(spark: SparkSession, star_dir: str) -> DataFrame:
    """New consecutive view ids for the valid new submissions."""
    star, resolved = _resolved(spark, star_dir)
    return ingest.assign_view_ids(resolved, star)


def _stream_run(spark: SparkSession, job: str) -> tuple[str, str, str]:
    run = new_run_folder(spark, job)
    out_dir, checkpoint_dir = stream_views.stream_folders(run)
    return run, out_dir, checkpoint_dir


def _view_stream(spark: SparkSession, star_dir: str) -> DataFrame:
    return file_stream(spark, table_path(star_dir, "fact_view"), FACT_VIEW)


def monthly_trend_stream(spark: SparkSession, star_dir: str) -> DataFrame:
    """Stream the views of ``star_dir`` to the end; return the months as published."""
    _, out_dir, checkpoint_dir = _stream_run(spark, "monthly_trend_stream")
    stream_views.monthly_trend_stream(
        _view_stream(spark, star_dir), read_star(spark, star_dir), out_dir, checkpoint_dir
    ).awaitTermination()
    return stream_views.monthly_trend_result(spark, out_dir)


def kpi_totals_stream(spark: SparkSession, star_dir: str) -> DataFrame:
    """Stream the views to the end; return the headline figures as published."""
    _, out_dir, checkpoint_dir = _stream_run(spark, "kpi_totals_stream")
    stream_views.kpi_totals_stream(_view_stream(spark, star_dir), out_dir, checkpoint_dir).awaitTermination()
    return stream_views.kpi_totals_result(spark, out_dir)


def top_titles_stream(spark: SparkSession, star_dir: str) -> DataFrame:
    """Stream the views to the end; return the five most-viewed titles as published."""
    _, out_dir, checkpoint_dir = _stream_run(spark, "top_titles_stream")
    stream_views.title_counts_stream(_view_stream(spark, star_dir), out_dir, checkpoint_dir).awaitTermination()
    return stream_views.top_titles_result(spark, out_dir, read_star(spark, star_dir).dim_title, k=5)


def views_by_device_stream(spark: SparkSession, star_dir: str) -> DataFrame:
    """Stream the views to the end; return views per device type as published."""
    _, out_dir, checkpoint_dir = _stream_run(spark, "views_by_device_stream")
    stream_views.device_type_stream(
        _view_stream(spark, star_dir), read_star(spark, star_dir), out_dir, checkpoint_dir
    ).awaitTermination()
    return stream_views.views_by_device_result(spark, out_dir)


def clean_submissions_stream(spark: SparkSession, star_dir: str) -> DataFrame:
    """Stream the submissions to the end; return each validated once."""
    run, out_dir, checkpoint_dir = _stream_run(spark, "clean_submissions_stream")
    subs = file_stream(spark, table_path(star_dir, "submissions"), SUBMISSIONS)
    quarantine = os.path.join(run, "quarantine")
    stream_submissions.clean_submissions_stream(subs, out_dir, quarantine, checkpoint_dir).awaitTermination()
    return stream_submissions.clean_submissions_result(spark, out_dir)


def user_zipf_weights(spark: SparkSession, star_dir: str) -> DataFrame:
    """Long-tail draw weight per account."""
    return weights.user_zipf_weights(read_star(spark, star_dir).dim_user)


def title_zipf_weights(spark: SparkSession, star_dir: str) -> DataFrame:
    """Long-tail draw weight per title, over a shuffle seeded with 42."""
    return weights.title_zipf_weights(read_star(spark, star_dir).dim_title, seed=42)


def seasonal_weights(spark: SparkSession, star_dir: str) -> DataFrame:
    """Draw weight per calendar day."""
    return weights.seasonal_weights(read_star(spark, star_dir).dim_date)


def weighted_sample(spark: SparkSession, star_dir: str) -> DataFrame:
    """A million draws of accounts by their long-tail weights, seed 42."""
    user_weights = weights.user_zipf_weights(read_star(spark, star_dir).dim_user)
    return sampling.weighted_sample(spark, user_weights, "user_id", n=1_000_000, seed=42)


def derive_watch_measures(spark: SparkSession, star_dir: str) -> DataFrame:
    """Minutes and completion from a stand-in watched fraction of each view."""
    star = read_star(spark, star_dir)
    return sampling.stand_in_watch_measures(star.fact_view, star.dim_title)


def sampled_kpi_totals(spark: SparkSession, star_dir: str) -> DataFrame:
    """Headline minutes and completion estimated from 100,000 sampled rows."""
    return sampling.sampled_kpi_totals(read_star(spark, star_dir).fact_view, n=100_000, seed=42)


def approx_top_titles(spark: SparkSession, star_dir: str) -> DataFrame:
    """The ten most-viewed titles from a sketch with error at most 0.1% of all views."""
    return sampling.approx_top_titles(read_star(spark, star_dir).fact_view, k=10, eps=0.001)


def load_views(spark: SparkSession, star_dir: str) -> DataFrame:
    """Reload every view row into a fresh fact table with new ids; return the loaded rows."""
    return load.load_all_views(spark, read_star(spark, star_dir), new_run_folder(spark, "load_views"))


def title_recommendations(spark: SparkSession, star_dir: str) -> DataFrame:
    """Ten unseen titles per user, from genre affinity and popularity."""
    return recommend.title_recommendations(read_star(spark, star_dir), per_user=10)


def rating_prediction(spark: SparkSession, star_dir: str) -> DataFrame:
    """Predicted ratings for unrated and held-out views."""
    return recommend.rating_prediction(read_star(spark, star_dir))


def incoming_rows(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """The batch of rows offered to each star table, by table."""
    return {table: read_incoming(spark, star_dir, table, name) for table, name in quality.INCOMING_TABLES.items()}


def enforce_constraints(spark: SparkSession, star_dir: str) -> DataFrame:
    """Which incoming rows break which table rules; accepted and quarantined rows are written."""
    folder = new_run_folder(spark, "enforce_constraints")
    return reports.write_incoming_checks(spark, read_star(spark, star_dir), incoming_rows(spark, star_dir), folder)


def repair_star(spark: SparkSession, star_dir: str) -> DataFrame:
    """A repaired copy of the star that keeps every table rule, in a new folder; return its views."""
    return repair.repair_star(spark, read_star(spark, star_dir), new_run_folder(spark, "repair_star"))


def retention_cohorts(spark: SparkSession, star_dir: str) -> DataFrame:
    """How many accounts of each sign-up month still watch months later."""
    return audience.retention_cohorts(read_star(spark, star_dir))


def churn_prediction(spark: SparkSession, star_dir: str) -> DataFrame:
    """How likely each account is to watch nothing next month, with a backtest on the latest month."""
    return audience.churn_prediction(read_star(spark, star_dir))


def related_titles(spark: SparkSession, star_dir: str) -> DataFrame:
    """The ten titles whose audiences overlap most with each title's own."""
    return audience.related_titles(read_star(spark, star_dir), k=10)


def audience_reach(spark: SparkSession, star_dir: str) -> DataFrame:
    """Accounts that each genre reached in the day, week and month up to every day; stores the daily summaries they come from."""
    star, folder = read_star(spark, star_dir), new_run_folder(spark, "audience_reach")
    reach.add_days(star, folder)
    return reach.audience_reach(spark.read.parquet(folder), star.dim_date)


def viewing_streaks(spark: SparkSession, star_dir: str) -> DataFrame:
    """Each account's longest run of days with a view."""
    return audience.viewing_streaks(read_star(spark, star_dir))


def duplicate_accounts(spark: SparkSession, star_dir: str) -> DataFrame:
    """Accounts that probably belong to one person."""
    return accounts.duplicate_accounts(read_star(spark, star_dir).dim_user)


def dashboard_refresh(spark: SparkSession, star_dir: str) -> DataFrame:
    """The dashboard after the star was repaired and incoming views were loaded, brought up to date from the changed views."""
    incoming = incoming_rows(spark, star_dir)["fact_view"]
    return refresh.repair_and_load(spark, read_star(spark, star_dir), incoming, new_run_folder(spark, "dashboard_refresh"))


def viewing_shifts(spark: SparkSession, star_dir: str) -> DataFrame:
    """Days on which a title's share of all viewing changed for good."""
    return trends.viewing_shifts(read_star(spark, star_dir))


def views_forecast(spark: SparkSession, star_dir: str) -> DataFrame:
    """Next month's daily views of each genre, with a backtest on the latest month."""
    return trends.views_forecast(read_star(spark, star_dir))


def viewing_cube(spark: SparkSession, star_dir: str) -> DataFrame:
    """Views, minutes and accounts for every combination of month, plan, genre and device type; writes the cube."""
    folder = new_run_folder(spark, "viewing_cube")
    cube.viewing_cube(read_star(spark, star_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def ingest_audit(spark: SparkSession, star_dir: str) -> DataFrame:
    """Whether every submission agrees with the account and view stored for it."""
    return audit.ingest_audit(read_star(spark, star_dir), read_submissions(spark, star_dir))


def frequent_title_sets(spark: SparkSession, star_dir: str) -> DataFrame:
    """Sets of three or more titles that at least ten accounts, and a tenth of their joint audience, watched."""
    return title_sets.frequent_title_sets(read_star(spark, star_dir), min_accounts=10, min_share=0.1)

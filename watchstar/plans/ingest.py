"""Bulk ingest of entry-form submissions into a star folder.

One run validates the submissions, decides every outcome first and stores that
decision (the *plan*), then applies it: new accounts, then new calendar days,
then the views, so no stored view ever points at a missing account or day.
Applying is idempotent — each append skips rows whose submission id (or day)
is already stored — so a run that stops halfway is finished by running it again,
and a plan that was already stored is reused rather than recomputed.

The star folder must hold each table as a folder of Parquet files
(``<star>/<table>.parquet/``), because appends add files to it.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstar.functions.calendar import calendar_columns
from watchstar.operators.ids import id_ranges, within
from watchstar.operators.ingest import ingest_plan
from watchstar.operators.submissions import clean_submissions, resolve_references
from watchstar.sources.schemas import STAR_SCHEMAS
from watchstar.sources.storage import finished_writes, fixed, write_once
from watchstar.sources.star import read_star, read_table, table_path

log = logging.getLogger(__name__)

# Folder beside the star's tables where runs note the view ids that they came to.
REACHED = "reached_view_id"

REPORT_COLUMNS = ("submission_id", "status", "user_id", "view_id", "reasons")


@dataclass(frozen=True)
class IngestResult:
    report: DataFrame
    new_users: int
    new_dates: int
    new_views: int


def plan_submissions(spark: SparkSession, star_dir: str, submissions: DataFrame) -> DataFrame:
    """The outcome of every submission against the star as stored now."""
    star = read_star(spark, star_dir)
    # The validated submissions feed several decisions; fix them once.
    resolved = fixed(resolve_references(clean_submissions(submissions), star))
    # Stored rows are looked up by submission id only near the batch's own ids.
    return ingest_plan(resolved, star, id_ranges(resolved, "submission_id"), reached_view_id(spark, star_dir))


def reached_view_id(spark: SparkSession, star_dir: str) -> int:
    """The largest view id that earlier ingest runs noted, 0 if none did."""
    noted = finished_writes(spark, os.path.join(star_dir, REACHED, "*"))
    return spark.read.parquet(*noted).agg(F.max("view_id")).first()[0] or 0 if noted else 0


def store_plan(spark: SparkSession, plan: DataFrame, plan_dir: str) -> DataFrame:
    """Write the plan once; if a complete plan is already there, reuse it."""
    return spark.read.parquet(write_once(plan, plan_dir))


def append_missing(spark: SparkSession, rows: DataFrame, star_dir: str, table: str, key: str) -> DataFrame:
    """Append one row for each ``key`` that the stored table lacks; return the appended rows.

    Only stored keys near the new ones are read.
    """
    stored = read_table(spark, star_dir, table)
    if dict(rows.dtypes)[key] == "bigint":
        stored = stored.where(within(key, id_ranges(rows, key)))
    stored = stored.select(key).distinct()
    fresh = rows.dropDuplicates([key]).join(stored, key, "left_anti").select(*STAR_SCHEMAS[table].fieldNames())
    fresh = fixed(fresh)
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(table_path(star_dir, table))
    return fresh


def append_accounts(spark: SparkSession, plan: DataFrame, star_dir: str) -> int:
    """Append the accounts the plan creates, unless already stored; return how many were added."""
    users = plan.where((F.col("status") == "accepted") & F.col("new_user")).select(
        "user_id",
        F.col("new_name").alias("name"),
        F.col("new_age").alias("age"),
        F.col("new_country").alias("country"),
        F.col("new_plan").alias("plan"),
        F.col("submitted_on").alias("signup_date"),
        "submission_id",
    )
    return append_missing(spark, users, star_dir, "dim_user", "submission_id").count()


def append_days(spark: SparkSession, plan: DataFrame, star_dir: str) -> int:
    """Append calendar rows for the accepted entry days the calendar lacks."""
    accepted = plan.where(F.col("status") == "accepted")
    days = accepted.select(F.col("submitted_on").alias("date")).distinct().select(*calendar_columns(F.col("date")))
    return append_missing(spark, days, star_dir, "dim_date", "date").count()


def append_views(spark: SparkSession, plan: DataFrame, star_dir: str) -> int:
    """Append one view per accepted submission, unless its submission id is already stored."""
    views = plan.where(F.col("status") == "accepted").select(
        "view_id", "user_id", "title_id", "device_id", "date_id",
        "minutes_watched", "completed", "rating", "submission_id",
    )
    added = append_missing(spark, views, star_dir, "fact_view", "submission_id")
    facts = added.agg(F.count(F.lit(1)).alias("views"), F.max("view_id").alias("view_id"))
    count, last = facts.first()
    if count:
        # The next run looks for the largest id only beyond this one.
        write_once(spark.range(1, numPartitions=1).select(F.lit(last).alias("view_id")), os.path.join(star_dir, REACHED, str(last)))
    return count


def apply_plan(spark: SparkSession, plan: DataFrame, star_dir: str, quarantine_dir: str | None) -> IngestResult:
    """Append accounts, then days, then views of a stored plan; skip what is already stored."""
    new_users = append_accounts(spark, plan, star_dir)
    new_dates = append_days(spark, plan, star_dir)
    new_views = append_views(spark, plan, star_dir)
    if quarantine_dir is not None:
        write_once(plan.where(F.col("status") == "rejected").select("submission_id", "reasons"), quarantine_dir)
    log.info("ingest appended %d accounts, %d days, %d views", new_users, new_dates, new_views)
    return IngestResult(plan.select(*REPORT_COLUMNS), new_users, new_dates, new_views)


def ingest_submissions(
    spark: SparkSession,
    star_dir: str,
    submissions: DataFrame,
    work_dir: str,
) -> IngestResult:
    """Validate ``submissions`` and append their accounts, days and views to ``star_dir``.

    ``work_dir`` keeps this run's stored plan and quarantine; rerunning with the
    same ``work_dir`` after a stop finishes the same plan, and a run with a new
    ``work_dir`` reports already ingested submissions as 'skipped'.
    """
    plan = store_plan(spark, plan_submissions(spark, star_dir, submissions), os.path.join(work_dir, "plan"))
    return apply_plan(spark, plan, star_dir, os.path.join(work_dir, "quarantine"))


def copy_star(spark: SparkSession, source_dir: str, target_dir: str, with_submissions: bool = True) -> None:
    """Write the tables of ``source_dir`` as appendable folders under ``target_dir``."""
    names = list(STAR_SCHEMAS) + (["submissions"] if with_submissions else [])
    for name in names:
        read_table(spark, source_dir, name).write.mode("errorifexists").parquet(table_path(target_dir, name))

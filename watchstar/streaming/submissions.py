"""Entry-form submissions processed continuously as they arrive.

Submissions land as Parquet files in arrival order. A submission id is handled
once, from its first-arriving row: ids that earlier batches published are left
out, so a copy or a resend that arrives later, however late, is dropped, also
after a restart. Nothing is dropped for lateness. Each micro-batch's output is
written exactly once per batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchstar.operators.ids import id_ranges, within
from watchstar.operators.submissions import distinct_submissions, parse_submissions
from watchstar.plans.ingest import REPORT_COLUMNS, apply_plan, plan_submissions, store_plan
from watchstar.sources.schemas import CLEAN_SUBMISSIONS, SUBMISSIONS
from watchstar.sources.storage import finished_writes, fixed
from watchstar.streaming.sinks import read_batches, write_batch_once


def first_arrivals(batch: DataFrame, batch_id: int, published: str) -> DataFrame:
    """The earliest-received row of each submission id of ``batch`` that no earlier batch published.

    Spark's streaming deduplication keeps an arbitrary row of a batch, and copies of one id may
    differ. So the choice is made here, and ids are looked up in what the earlier batches
    wrote to ``published``, near the batch's own ids: Parquet statistics skip the rest.
    """
    firsts = distinct_submissions(batch).select(*batch.columns)
    ids = StructType([SUBMISSIONS["submission_id"]])
    known = read_batches(batch.sparkSession, published, ids).where(F.col("batch_id") < batch_id)
    known = known.where(within("submission_id", id_ranges(batch, "submission_id")))
    return firsts.join(known.select("submission_id"), "submission_id", "left_anti")


def clean_submissions_stream(
    submissions: DataFrame, out_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Validate each new submission once; rows with errors also go to the quarantine."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        cleaned = parse_submissions(first_arrivals(batch, batch_id, out_dir))
        written = write_batch_once(cleaned, out_dir, batch_id)
        stored = batch.sparkSession.read.schema(CLEAN_SUBMISSIONS).parquet(written)
        write_batch_once(stored.where(F.size("errors") > 0), quarantine_dir, batch_id)

    writer = submissions.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def clean_submissions_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every submission validated so far, one row each."""
    return read_batches(spark, out_dir, CLEAN_SUBMISSIONS).drop("batch_id")


def ingest_submissions_stream(
    submissions: DataFrame, star_dir: str, work_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Run the bulk ingest on each micro-batch of first arrivals, against the star as it grows.

    Each batch's decisions are stored under its batch id before anything is
    appended; a replayed batch reuses them and the idempotent appends skip what
    was already written, so a restart neither loses nor repeats a row. Accounts
    and days are appended before the views that use them.
    """
    spark = submissions.sparkSession
    plans = os.path.join(work_dir, "plans")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        # Fix the batch's rows once: the plan below reads them several times.
        batch = fixed(first_arrivals(batch, batch_id, plans))
        plan_dir = os.path.join(plans, f"batch_id={batch_id}")
        plan = store_plan(spark, plan_submissions(spark, star_dir, batch), plan_dir)
        quarantine = os.path.join(work_dir, "quarantine", f"batch_id={batch_id}")
        apply_plan(spark, plan, star_dir, quarantine)

    writer = submissions.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(ingest_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_stream_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """submission_id, status, user_id, view_id, reasons of every submission ingested so far."""
    finished = finished_writes(spark, os.path.join(work_dir, "plans", "batch_id=*"))
    if finished:
        return spark.read.parquet(*finished).select(*REPORT_COLUMNS)
    schema = "submission_id BIGINT, status STRING, user_id BIGINT, view_id BIGINT, reasons ARRAY<STRING>"
    return spark.createDataFrame([], schema)

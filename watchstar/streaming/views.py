"""Dashboard figures kept current while view rows arrive.

The view table is read as a file stream; each job keeps its running aggregate
in the streaming state store (checkpointed, so a restart resumes exactly where
it stopped without losing or recounting a row) and publishes, after every
micro-batch, the groups that changed (now and then all of them, so old batches are
not needed again). A reader takes the newest published row of each group. Small fixed dimensions (devices, calendar) are joined to the stream
as static tables; titles are joined when the result is read, because only the
per-title counts need to be kept. The static tables are broadcast only after a
row count confirms they are small.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from watchstar.functions.rounding import round_half_even_div, round_ratio
from watchstar.operators.joins import bounded_broadcast
from watchstar.sources.star import Star
from watchstar.streaming.sinks import publish_changes, read_current, use_rocksdb_state


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


MONTH_TOTALS = _schema(("year", LongType()), ("month", LongType()), ("views", LongType()), ("total_minutes", LongType()))
GRAND_TOTALS = _schema(("views", LongType()), ("total_minutes", LongType()), ("completed_sum", LongType()))
TITLE_COUNTS = _schema(("title_id", LongType()), ("views", LongType()))
DEVICE_TYPE_COUNTS = _schema(("device_type", StringType()), ("views", LongType()))


def _run(
    aggregated: DataFrame, keys: list[str], mode: str, out_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Start the streaming query that publishes changed groups (one per ``keys``) into ``out_dir``."""
    use_rocksdb_state(aggregated.sparkSession)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_changes(batch, out_dir, batch_id, keys)

    writer = (
        aggregated.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def monthly_trend_stream(views: DataFrame, star: Star, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Keep views and minutes per (year, month) current; publish changed months per batch."""
    calendar = bounded_broadcast(star.dim_date.select("date_id", "year", "month"))
    months = (
        views.join(calendar, "date_id")
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("views"), F.sum("minutes_watched").alias("total_minutes"))
    )
    return _run(months, ["year", "month"], "update", out_dir, checkpoint_dir, available_now)


def monthly_trend_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """year, month, views, total_minutes as last published."""
    latest = read_current(spark, out_dir, MONTH_TOTALS, ["year", "month"])
    return latest.select("year", "month", "views", "total_minutes").orderBy("year", "month")


def kpi_totals_stream(views: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Keep the running view count, minute sum and completed sum; publish after each batch."""
    totals = views.agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("minutes_watched").alias("total_minutes"),
        F.sum("completed").alias("completed_sum"),
    )
    return _run(totals, [], "complete", out_dir, checkpoint_dir, available_now)


def kpi_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """total_views, total_hours, completion_pct from the latest published totals."""
    latest = read_current(spark, out_dir, GRAND_TOTALS, [])
    # Before any row arrives there is nothing published: report the empty totals.
    empty = spark.createDataFrame([(0, None, None)], GRAND_TOTALS)
    current = latest.unionByName(empty).orderBy(F.desc("views")).limit(1)
    return current.select(
        F.col("views").alias("total_views"),
        round_half_even_div(F.col("total_minutes"), 60).alias("total_hours"),
        round_ratio(F.col("completed_sum"), F.col("views"), 1, scale=100).alias("completion_pct"),
    )


def title_counts_stream(views: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Keep views per title id; publish the titles whose count changed in each batch."""
    counts = views.groupBy("title_id").agg(F.count(F.lit(1)).alias("views"))
    return _run(counts, ["title_id"], "update", out_dir, checkpoint_dir, available_now)


def top_titles_result(spark: SparkSession, out_dir: str, dim_title: DataFrame, k: int = 5) -> DataFrame:
    """title, genre, views of the k titles with most views now (catalogue titles only)."""
    counts = read_current(spark, out_dir, TITLE_COUNTS, ["title_id"])
    return (
        counts.join(dim_title.select("title_id", "title", "genre"), "title_id")
        .orderBy(F.desc("views"), "title_id")
        .limit(k)
        .select("title", "genre", "views")
    )


def device_type_stream(views: DataFrame, star: Star, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Keep views per device type (devices of one type merge); publish changed types."""
    devices = bounded_broadcast(star.dim_device.select("device_id", "device_type"))
    counts = views.join(devices, "device_id").groupBy("device_type").agg(F.count(F.lit(1)).alias("views"))
    return _run(counts, ["device_type"], "update", out_dir, checkpoint_dir, available_now)


def views_by_device_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """device_type, views as last published, most viewed first."""
    latest = read_current(spark, out_dir, DEVICE_TYPE_COUNTS, ["device_type"])
    return latest.select("device_type", "views").orderBy(F.desc("views"), "device_type")


def stream_folders(run_dir: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a streaming run."""
    return os.path.join(run_dir, "published"), os.path.join(run_dir, "checkpoint")

"""Jobs that write their results: report tables, the dashboard snapshot, cleaned tables.

Each writer takes the folder to write and returns what it wrote, read back, so a
caller sees exactly the stored rows. Writes are whole-folder and atomic per
task through Spark's output committer; rerunning into a new folder is the way
to retry.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstar.operators import aggregates, analytics, dashboard, quality, tables
from watchstar.sources.schemas import DASHBOARD_SNAPSHOT, QUALITY
from watchstar.sources.star import Star, table_path


def write_dashboard_snapshot(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Write every dashboard panel as one long table to ``folder``; return it read back."""
    snapshot = dashboard.dashboard_snapshot(star)
    snapshot.repartition(1).write.mode("errorifexists").parquet(folder)
    return spark.read.schema(DASHBOARD_SNAPSHOT).parquet(folder)


def write_dashboard_panels_json(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Write the chart form (one JSON line per panel and metric); return it read back."""
    snapshot_folder = os.path.join(folder, "snapshot")
    json_folder = os.path.join(folder, "panels")
    snapshot = write_dashboard_snapshot(spark, star, snapshot_folder)
    dashboard.dashboard_panels(snapshot).repartition(1).write.mode("errorifexists").json(json_folder)
    schema = "panel STRING, metric STRING, labels ARRAY<STRING>, values ARRAY<DOUBLE>"
    return spark.read.schema(schema).json(json_folder)


def write_quality_report(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Write the 49-rule quality table to ``folder``; return it read back."""
    quality.quality_report(star).repartition(1).write.mode("errorifexists").parquet(folder)
    return spark.read.schema(QUALITY).parquet(folder)


def write_deduplicated_views(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Write the fact with repeated copies removed; return it read back."""
    deduped = tables.dedupe_views(star.fact_view)
    deduped.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(star.fact_view.schema).parquet(folder)


def write_analytics_report(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Run the ten analytical queries and write each result set under ``folder/<query>``.

    Nine of the ten start from per-key totals of the fact; they are computed in
    one grouping-sets pass and checkpointed, so the fact is scanned twice in all
    (once for the totals, once for the plan-by-genre counts) instead of ten
    times. Returns one row per query: query, result folder and row count.
    """
    totals = aggregates.key_totals_one_pass(star.fact_view)
    written = []
    for name, query in analytics.ANALYTICAL_QUERIES.items():
        path = os.path.join(folder, name)
        query(star, totals=totals).write.mode("errorifexists").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "query STRING, path STRING, row_count BIGINT")


def write_view_checks(spark: SparkSession, star: Star, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Check every view row and write it once, with its ``reasons``.

    ``folder/accepted=true`` gets the accepted rows and ``folder/accepted=false``, the quarantine,
    the rejected ones. With ``on_error='raise'`` nothing is written when any row is rejected.
    Returns view_id, accepted, reasons for every row, copies included.
    """
    checked = quality.enforce_view_constraints(star)
    if on_error == "raise":
        if not checked.where(~F.col("accepted")).isEmpty():
            raise quality.ConstraintViolation("view rows break a table rule; nothing was written")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'raise' or 'quarantine'")
    checked.write.partitionBy("accepted").parquet(folder)
    return spark.read.schema(checked.schema).parquet(folder).select("view_id", "accepted", "reasons")


def write_incoming_checks(
    spark: SparkSession, star: Star, incoming: dict[str, DataFrame], folder: str, on_error: str = "quarantine"
) -> DataFrame:
    """Check the rows offered to each star table (row_id and its columns) by every table rule.

    ``folder/<table>.parquet`` gets the rows with their ``reasons``, written once and split into
    ``accepted=true`` and, as the quarantine, ``accepted=false``. With ``on_error='raise'``
    nothing is written when any row is rejected. Returns table_name, row_id, accepted, reasons.
    """
    if on_error not in ("raise", "quarantine"):
        raise ValueError("on_error must be 'raise' or 'quarantine'")
    checked = {
        table: quality.check_rows(star, table, rows).withColumn("accepted", F.size("reasons") == 0)
        for table, rows in incoming.items()
    }
    if on_error == "raise":
        broken = [table for table, rows in checked.items() if not rows.where(~F.col("accepted")).isEmpty()]
        if broken:
            raise quality.ConstraintViolation(f"rows for {', '.join(broken)} break a table rule; nothing was written")
    results = []
    for table, rows in checked.items():
        path = table_path(folder, table)
        rows.write.partitionBy("accepted").parquet(path)
        stored = spark.read.schema(rows.schema).parquet(path)
        results.append(stored.select(F.lit(table).alias("table_name"), "row_id", "accepted", "reasons"))
    return reduce(DataFrame.unionByName, results)

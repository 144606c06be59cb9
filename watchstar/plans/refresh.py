"""Keeping a stored dashboard up to date from changed views alone.

Every panel is built from totals per title, account, device and day. All of them are
sums and counts, so a change to the views is a change to the totals: rows that were removed
subtract, rows that were added add. A refresh reads the stored totals and the changed
views; it never counts the others again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstar.operators.aggregates import by_grouping, changed_totals, merge_totals
from watchstar.operators.dashboard import snapshot_from_totals
from watchstar.plans.load import load_table
from watchstar.plans.repair import repair_changes, repair_star
from watchstar.sources.star import Star, read_star


def _write(spark: SparkSession, totals: DataFrame, star: Star, folder: str) -> DataFrame:
    stored, snapshot = os.path.join(folder, "totals"), os.path.join(folder, "snapshot")
    totals.write.parquet(stored)
    snapshot_from_totals(by_grouping(spark.read.parquet(stored)), star).write.parquet(snapshot)
    return spark.read.parquet(snapshot)


def store_dashboard(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Count all views of ``star`` and write the totals and the dashboard's snapshot to ``folder``; return the snapshot."""
    return _write(spark, changed_totals(star.fact_view.withColumn("times", F.lit(1).cast("bigint"))), star, folder)


def refresh_dashboard(spark: SparkSession, before: str, changes: DataFrame, star: Star, folder: str) -> DataFrame:
    """Write the dashboard of ``star`` to ``folder``, from the one in the folder ``before`` and what changed since.

    ``changes`` holds view rows and ``times``: 1 for a view that was added, -1 for one that was removed. ``star``
    supplies names and attributes as they are now. The next refresh goes on from ``folder``. Returns the snapshot.
    """
    totals = spark.read.parquet(os.path.join(before, "totals"))
    return _write(spark, merge_totals(totals, changed_totals(changes)), star, folder)


def repair_and_load(spark: SparkSession, star: Star, incoming_views: DataFrame, folder: str) -> DataFrame:
    """Repair ``star`` into ``folder``, load ``incoming_views`` into the copy, and bring the dashboard along.

    Views are checked against the repaired tables, and rejects go to a quarantine. Returns the snapshot after both.
    """
    given, repaired = os.path.join(folder, "dashboard-0"), os.path.join(folder, "star")
    store_dashboard(spark, star, given)
    repair_star(spark, star, folder)
    changes = repair_changes(spark, star, folder)
    loaded = load_table(spark, repaired, "fact_view", incoming_views, "quarantine", os.path.join(folder, "rejected_views"), order_by=["row_id"])
    added = loaded.select(*star.fact_view.columns, F.lit(1).cast("bigint").alias("times"))
    return refresh_dashboard(spark, given, changes.unionByName(added), read_star(spark, repaired), os.path.join(folder, "dashboard-1"))

"""A refreshed dashboard against one counted anew, and reach summaries that grow by the day."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import normalise
from watchstar.operators.dashboard import dashboard_snapshot
from watchstar.plans import jobs, refresh
from watchstar.plans.load import load_table
from watchstar.plans.repair import repair_star
from watchstar.sources.schemas import FACT_VIEW
from watchstar.sources.star import read_star


def panels(snapshot):
    return sorted(normalise(tuple(r) for r in snapshot.collect()), key=repr)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_refresh_equals_a_snapshot_counted_anew(spark, request, scratch, folder):
    folder = request.getfixturevalue(folder)
    star = read_star(spark, folder)
    repair_star(spark, star, scratch)
    load_table(spark, f"{scratch}/star", "fact_view", jobs.incoming_rows(spark, folder)["fact_view"], "quarantine", f"{scratch}/no", order_by=["row_id"])
    expected = panels(dashboard_snapshot(read_star(spark, f"{scratch}/star")))
    assert panels(jobs.dashboard_refresh(spark, folder)) == expected != panels(dashboard_snapshot(star))


def test_refreshes_go_on_from_each_other(spark, scratch, small_dir):
    star = read_star(spark, small_dir)
    views = star.fact_view.dropDuplicates(["view_id"]).orderBy("view_id").limit(60).checkpoint()
    parts = [views.where(F.col("view_id") % 3 == k) for k in range(3)]
    first = refresh.store_dashboard(spark, star.replace(fact_view=parts[0].union(parts[1])), f"{scratch}/0")
    assert panels(first) == panels(dashboard_snapshot(star.replace(fact_view=parts[0].union(parts[1]))))
    swapped = parts[2].withColumn("times", F.lit(1)).union(parts[0].withColumn("times", F.lit(-1)))
    second = refresh.refresh_dashboard(spark, f"{scratch}/0", swapped, star, f"{scratch}/1")
    assert panels(second) == panels(dashboard_snapshot(star.replace(fact_view=parts[1].union(parts[2]))))
    again = refresh.refresh_dashboard(spark, f"{scratch}/1", swapped.limit(0), star, f"{scratch}/2")
    assert panels(again) == panels(second)
    gone = refresh.refresh_dashboard(spark, f"{scratch}/2", parts[1].union(parts[2]).withColumn("times", F.lit(-1)), star, f"{scratch}/3")
    assert panels(gone) == panels(dashboard_snapshot(star.replace(fact_view=spark.createDataFrame([], FACT_VIEW))))
    assert spark.read.parquet(os.path.join(scratch, "3", "totals")).count() == 0

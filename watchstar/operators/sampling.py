"""Sampling, sketches and simulated measures over the view tables.

* ``weighted_sample``: exactly n independent draws with replacement, probability
  proportional to weight, reproducible for a seed whatever the partitioning.
* ``sampled_kpi_totals``: headline figures estimated from a uniform row sample.
* ``approx_top_titles``: most-viewed titles from a bounded-memory frequent-items
  sketch with a guaranteed error.
* ``derive_watch_measures``: minutes and completion from a watched fraction.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstar.functions.rounding import int_div
from watchstar.operators.ids import running_total
from watchstar.operators.joins import dimension_join
from watchstar.operators.spread import combined
from watchstar.operators.tables import dedupe_views

# Weights become integers, so interval ends are exact sums whatever order the
# partitions are added in. All of them together stay below 2 to this power.
TOTAL_BITS = 61


def _uniform_below(seed: int, draw: str, bound) -> F.Column:
    """A pseudo-random integer in [0, bound) fixed by the seed and the draw number."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("draw"), F.col(draw)), bound)


def weighted_sample(
    spark: SparkSession,
    weights: DataFrame,
    key: str,
    n: int,
    seed: int = 42,
    weight_col: str = "weight",
    carry: list[str] | None = None,
) -> DataFrame:
    """draw_id 1..n and the drawn ``key``: independent draws with replacement, P proportional to weight.

    Each key owns the interval [start, end) of the integer line, laid out by a
    distributed running total in key order; draw d picks the key whose interval
    holds a hashed integer below the total. The interval search is an equi-join
    on fixed-width buckets of the line (each interval listed under every bucket
    it touches) plus a range filter, so no nested loop and no hot key: a heavy
    key's interval spans many buckets and its draws spread over them. Keys with
    a NULL or non-positive weight are never drawn. ``carry`` names further
    columns of ``weights`` to return with each draw.
    """
    extra = list(carry or [])
    drawable = weights.where((F.col(weight_col) > 0) & (F.col(weight_col) < float("inf")))
    size = drawable.agg(F.max(weight_col).cast("double").alias("largest"), F.count(F.lit(1)).alias("keys")).first()
    # A power of two, so that scaling rounds no weight; the largest weight times the count bounds the sum.
    power = TOTAL_BITS - math.frexp(size["largest"])[1] - size["keys"].bit_length() if size["keys"] else 0
    # In two steps: for very small weights the whole factor may be too large for a double.
    scaled = F.col(weight_col).cast("double") * F.lit(2.0 ** (power // 2)) * F.lit(2.0 ** (power - power // 2))
    positive = drawable.select(key, *extra, F.greatest(F.floor(scaled), F.lit(1)).cast("bigint").alias("_units"))
    laid = running_total(positive, "_units", "_end", [key]).withColumn("_start", F.col("_end") - F.col("_units"))
    stats = laid.agg(F.max("_end").alias("total"), F.count(F.lit(1)).alias("keys")).first()
    if not stats or not stats["total"]:
        types = dict(weights.dtypes)
        schema = ", ".join(f"{c} {types[c].upper()}" for c in ["draw_id", key, *extra] if c != "draw_id")
        return spark.createDataFrame([], f"draw_id BIGINT, {schema}")
    total, keys = int(stats["total"]), int(stats["keys"])
    width = max(1, total // max(1, keys))
    buckets = laid.select(
        key,
        *extra,
        "_start",
        "_end",
        F.explode(F.sequence(int_div(F.col("_start"), width), int_div(F.col("_end") - 1, width))).alias("_bucket"),
    )
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw_id")
    draws = draws.withColumn("_point", _uniform_below(seed, "draw_id", F.lit(total)))
    draws = draws.withColumn("_bucket", int_div(F.col("_point"), width))
    hit = draws.join(buckets, "_bucket").where((F.col("_point") >= F.col("_start")) & (F.col("_point") < F.col("_end")))
    return hit.select("draw_id", key, *extra)


def derive_watch_measures(views: DataFrame, fraction: F.Column, duration: str = "duration_min") -> DataFrame:
    """Add minutes_watched = max(1, floor(duration * fraction)) and completed = fraction > 0.9."""
    minutes = F.greatest(F.lit(1), F.floor(F.col(duration) * fraction)).cast("bigint")
    return views.withColumn("minutes_watched", minutes).withColumn(
        "completed", F.when(fraction > 0.9, 1).otherwise(0).cast("bigint")
    )


def stand_in_watch_measures(fact_view: DataFrame, dim_title: DataFrame) -> DataFrame:
    """view_id, fraction, minutes_watched, completed with fraction = (view_id mod 1001) / 1000.

    The thousandths are kept as an integer so the minutes are exact:
    floor(duration * k / 1000) is computed on integers.
    """
    views = dedupe_views(fact_view.select("view_id", "title_id"))
    joined = dimension_join(views, dim_title.select("title_id", "duration_min"), "title_id")
    thousandths = F.pmod(F.col("view_id"), F.lit(1001))
    exact_minutes = F.floor((F.col("duration_min") * thousandths) / F.lit(1000.0))
    return joined.select(
        "view_id",
        (thousandths / F.lit(1000.0)).alias("fraction"),
        F.greatest(F.lit(1), exact_minutes).cast("bigint").alias("minutes_watched"),
        F.when(thousandths > 900, 1).otherwise(0).cast("bigint").alias("completed"),
    )


DERIVE_WATCH_MEASURES_SQL = """
WITH v AS (SELECT DISTINCT view_id, title_id FROM fact_view)
SELECT v.view_id, (v.view_id % 1001) / 1000.0 AS fraction,
       CAST(greatest(1, floor(t.duration_min * (v.view_id % 1001) / 1000.0)) AS BIGINT) AS minutes_watched,
       CAST(CASE WHEN v.view_id % 1001 > 900 THEN 1 ELSE 0 END AS BIGINT) AS completed
FROM v JOIN dim_title t ON t.title_id = v.title_id
"""


#: Copies of a row that are drawn from in one step.
COPIES_AT_ONCE = 10_000


def sampled_kpi_totals(fact_view: DataFrame, n: int = 100_000, seed: int = 42) -> DataFrame:
    """total_views (exact), est_total_minutes and est_completion_pct from n rows drawn uniformly.

    A row's draw is a hash of its values, the seed and its number among equal rows. So the same rows
    and seed give the same sample however they are stored, and copies are drawn one by one. Equal
    rows are counted before they are shuffled. Draws below a threshold stay, chosen so that
    at least n survive almost surely, and the n smallest of them are the sample; only about n + 8 * sqrt(n)
    rows reach that step. With at most n rows the whole table is used and the figures are exact.
    """
    minutes, completed = (F.coalesce(name, F.lit(0)).alias(short) for name, short in (("minutes_watched", "m"), ("completed", "c")))
    rows = fact_view.select(minutes, completed, F.xxhash64(F.lit(seed), *fact_view.columns).alias("row"))
    counted = combined(rows, "row", lambda some: some.groupBy("row", "m", "c").agg(F.count(F.lit(1)).alias("copies")))
    total = fact_view.count()
    if total <= n:
        sample = counted
    else:
        steps = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("copies") - 1) / COPIES_AT_ONCE))).alias("step")
        few, many = counted.where(F.col("copies") <= COPIES_AT_ONCE), counted.where(F.col("copies") > COPIES_AT_ONCE)
        # The steps of a row with very many copies are spread over all tasks.
        parts = few.select("*", F.lit(0).cast("bigint").alias("step")).union(many.select("*", steps).repartition("row", "step"))
        first = F.col("step") * COPIES_AT_ONCE
        numbers = F.sequence(first, F.least("copies", first + COPIES_AT_ONCE) - 1)
        draws = F.transform(numbers, lambda number: F.pmod(F.xxhash64("row", number), F.lit(2**53)) / F.lit(2.0**53))
        threshold = min(1.0, (n + 8.0 * math.sqrt(n) + 100.0) / total)
        while True:
            drawn = parts.select("m", "c", F.explode(F.filter(draws, lambda draw: draw < threshold)).alias("draw"))
            if threshold >= 1.0 or drawn.count() >= n:
                break
            threshold = min(1.0, threshold * 2)
        sample = drawn.orderBy("draw").limit(n).withColumn("copies", F.lit(1))
    size = min(total, n)
    spark = fact_view.sparkSession
    if size == 0:
        return spark.createDataFrame([(0, None, None)], "total_views BIGINT, est_total_minutes DOUBLE, est_completion_pct DOUBLE")
    return sample.agg(
        F.lit(total).cast("bigint").alias("total_views"),
        (F.sum(F.col("m") * F.col("copies")).cast("double") * F.lit(float(total)) / F.lit(float(size))).alias("est_total_minutes"),
        (F.lit(100.0) * F.sum(F.col("c") * F.col("copies")) / F.lit(float(size))).alias("est_completion_pct"),
    )


def approx_top_titles(fact_view: DataFrame, k: int = 10, eps: float = 0.001) -> DataFrame:
    """title_id, views_estimate of the k most-viewed titles from a frequent-items sketch.

    Spark's built-in ``approx_top_k`` keeps a bounded map per task and merges the
    maps; with at least 4 / eps tracked items its estimates are within eps * N of
    the true counts, N being the number of rows. Memory does not grow with the
    number of titles or rows. The sketch leaves out titles that do not stand out;
    if that makes it too short, the rest is filled up with counted titles.
    """
    tracked = max(10_000, math.ceil(4.0 / eps))
    top = fact_view.agg(
        F.call_function("approx_top_k", F.col("title_id"), F.lit(k), F.lit(tracked)).alias("top")
    )
    items = [(int(t["item"]), int(t["count"])) for t in top.first()["top"] or [] if t["item"] is not None]
    found = fact_view.sparkSession.createDataFrame(items, "title_id BIGINT, views_estimate BIGINT")
    if len(items) == k:
        return found
    others = fact_view.where(F.col("title_id").isNotNull() & ~F.col("title_id").isin([t for t, _ in items]))
    counted = others.groupBy("title_id").agg(F.count(F.lit(1)).alias("views_estimate"))
    return found.unionByName(counted.orderBy(F.desc("views_estimate"), "title_id").limit(k - len(items)))

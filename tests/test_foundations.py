"""Rounding helpers, distributed numbering and table round trips, against plain Python."""

from __future__ import annotations

import os
import random
from fractions import Fraction

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from watchstar.functions.rounding import round_half_even_div, round_ratio
from watchstar.operators.ids import number_rows, running_total
from watchstar.plans import reports
from watchstar.sources.star import STAR_TABLES, create_star, read_star, write_table


def _half_away(value: Fraction, digits: int) -> float:
    scaled = abs(value) * 10**digits
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return (whole if value >= 0 else -whole) / 10**digits


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n BIGINT, d BIGINT")
    got = df.select(
        round_ratio(F.col("n"), F.col("d"), 2).alias("two"),
        round_ratio(F.col("n"), F.col("d"), 1, scale=100).alias("pct"),
        round_half_even_div(F.col("n"), 60).alias("hours"),
    ).collect()
    for (n, d), row in zip(pairs, got):
        assert row.two == _half_away(Fraction(n, d), 2)
        assert row.pct == _half_away(Fraction(100 * n, d), 1)
        assert row.hours == round(Fraction(n, 60))


def test_round_ratio_of_zero_denominator_is_null(spark):
    row = spark.range(1).select(round_ratio(F.lit(5), F.lit(0), 1).alias("r")).first()
    assert row.r is None


def test_number_rows_matches_a_sorted_count_whatever_the_partitioning(spark):
    rnd = random.Random(3)
    # Made-up rows with repeated and NULL groups and tied order values.
    rows = [(i, rnd.choice(["a", "b", None]), rnd.randint(0, 20)) for i in range(600)]
    df = spark.createDataFrame(rows, "id BIGINT, g STRING, v BIGINT")
    expected = pd.DataFrame(rows, columns=["id", "g", "v"])
    expected["g"] = expected["g"].fillna("\0")
    for parts in (1, 7):
        got = number_rows(df.repartition(parts), "n", [F.desc("v"), "id"], group_by=["g"]).toPandas()
        got["g"] = got["g"].fillna("\0")
        merged = got.merge(expected, on=["id", "g", "v"])
        for _, group in merged.groupby("g"):
            ordered = group.sort_values(["v", "id"], ascending=[False, True])
            assert list(ordered["n"]) == list(range(1, len(group) + 1))
    totals = running_total(df.repartition(5), "v", "cum", ["id"]).orderBy("id").toPandas()
    assert list(totals["cum"]) == list(expected.sort_values("id")["v"].cumsum())


def test_create_write_and_read_star_round_trip(spark, odd_dir, scratch):
    empty = create_star(spark, os.path.join(scratch, "empty"))
    assert all(getattr(empty, t).count() == 0 for t in STAR_TABLES)
    source = read_star(spark, odd_dir)
    target = os.path.join(scratch, "copy")
    for name in STAR_TABLES:
        write_table(getattr(source, name), target, name)
    copy = read_star(spark, target)
    for name in STAR_TABLES:
        a = sorted(map(tuple, getattr(source, name).collect()), key=str)
        b = sorted(map(tuple, getattr(copy, name).collect()), key=str)
        assert a == b, name


def test_analytics_report_writes_every_query(spark, small_dir, scratch):
    written = reports.write_analytics_report(spark, read_star(spark, small_dir), os.path.join(scratch, "report"))
    rows = {r.query: r.row_count for r in written.collect()}
    assert len(rows) == 10 and rows["top_titles"] == 5 and rows["user_ranking"] == 10

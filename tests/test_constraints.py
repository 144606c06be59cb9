"""Table rules on incoming rows, generic bulk load and hand-made rule breakers."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from watchstar.operators import quality
from watchstar.plans import ingest as ingest_job
from watchstar.plans import load
from watchstar.sources.schemas import DIM_USER, FACT_VIEW
from watchstar.sources.star import read_star


def test_every_view_rule_fires(spark, small_dir):
    star = read_star(spark, small_dir)
    # Made-up view rows, each breaking one rule (row 9 repeats row 8's id).
    rows = [
        (1, None, 1, 1, 20250101, 10, 0, None, None),
        (2, 1, 1, 1, 20250101, -5, 0, None, None),
        (3, 1, 1, 1, 20250101, 10, 2, None, None),
        (4, 1, 1, 1, 20250101, 10, 1, 6, None),
        (5, 1, 1, 99, 20250101, 10, 1, 0, None),
        (6, 999999, 1, 1, 20250101, 10, 1, None, None),
        (7, 1, 1, 1, 19000101, 10, 1, None, None),
        (8, 1, 1, 1, 20250101, 10, 1, 5, None),
        (8, 1, 1, 1, 20250101, 10, 1, 5, None),
        (10, 1, 1, 1, 20250101, 10, 1, None, None),
    ]
    df = spark.createDataFrame(rows, FACT_VIEW)
    got = {r.view_id: r.reasons for r in quality.check_rows(star, "fact_view", df, against_stored=False).collect()}
    assert got[1] == ["not_null:user_id"]
    assert got[2] == ["minutes_non_negative"]
    assert got[3] == ["completed_domain"]
    assert got[4] == ["rating_range"]
    assert got[5] == ["fk:device_id", "rating_range"]
    assert got[6] == ["fk:user_id"]
    assert got[7] == ["fk:date_id"]
    assert got[8] == ["unique:view_id"]
    assert got[10] == []


def test_domain_rules_null_passes(spark, small_dir):
    star = read_star(spark, small_dir)
    # Made-up accounts: NULL plan passes the domain rule, 'Premium' and -1 break theirs.
    users = spark.createDataFrame(
        [
            (90001, "Ana", 30, "Brasil", None, date(2026, 1, 1), None),
            (90002, "Ana", -1, "Brasil", "Premium", date(2026, 1, 1), None),
            (1, "Bia", 40, "", "free", date(2026, 1, 1), None),
        ],
        DIM_USER,
    )
    got = {r.user_id: r.reasons for r in quality.check_rows(star, "dim_user", users).collect()}
    assert got[90001] == ["not_null:plan"]
    assert got[90002] == ["age_non_negative", "plan_domain"]
    assert got[1] == ["unique:user_id"]


def test_enforce_constraints_raise_and_quarantine(spark, small_dir):
    star = read_star(spark, small_dir)
    rows = spark.createDataFrame([(1, 1, 1, 1, 20250101, -1, 0, None, None)], FACT_VIEW)
    with pytest.raises(quality.ConstraintViolation):
        quality.enforce_constraints(star, "fact_view", rows.withColumn("view_id", F.lit(10**12)))
    accepted, rejected = quality.enforce_constraints(star, "fact_view", rows, on_error="quarantine")
    assert accepted.count() == 0 and rejected.first().reasons == ["minutes_non_negative", "unique:view_id"]


def test_load_table_appends_new_ids_or_nothing(spark, small_dir, scratch):
    star_dir = os.path.join(scratch, "star")
    ingest_job.copy_star(spark, small_dir, star_dir, with_submissions=False)
    before = read_star(spark, star_dir).dim_user
    top = before.agg(F.max("user_id")).first()[0]
    n = before.count()
    # Made-up sign-ups; the second batch holds one account with a bad plan.
    good = spark.createDataFrame(
        [(None, "Caio", 20, "Brasil", "free", date(2026, 5, 1), None), (None, "Caio", 21, "Brasil", "premium", date(2026, 5, 2), None)],
        DIM_USER,
    )
    loaded = load.load_table(spark, star_dir, "dim_user", good)
    assert sorted(r.user_id for r in loaded.collect()) == [top + 1, top + 2]
    bad = spark.createDataFrame([(None, "Duda", 20, "Brasil", "gold", date(2026, 5, 1), None)], DIM_USER)
    with pytest.raises(quality.ConstraintViolation):
        load.load_table(spark, star_dir, "dim_user", bad)
    assert read_star(spark, star_dir).dim_user.count() == n + 2

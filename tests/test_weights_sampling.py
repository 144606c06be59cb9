"""Weights, draws, sketches, sampling, bulk load and the history-based models."""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from watchstar.operators import recommend, sampling, weights
from watchstar.plans import load
from watchstar.sources.star import read_star


def test_user_and_day_weights_match_sql(spark, odd_dir):
    star = read_star(spark, odd_dir)
    assert_same(weights.user_zipf_weights(star.dim_user), odd_dir, weights.USER_ZIPF_WEIGHTS_SQL)
    assert_same(weights.seasonal_weights(star.dim_date), odd_dir, weights.SEASONAL_WEIGHTS_SQL)


def test_title_weights_are_a_seeded_permutation(spark, mid_dir):
    titles = read_star(spark, mid_dir).dim_title
    first = {r.title_id: r.weight for r in weights.title_zipf_weights(titles, 42).collect()}
    again = {r.title_id: r.weight for r in weights.title_zipf_weights(titles.repartition(5), 42).collect()}
    other = {r.title_id: r.weight for r in weights.title_zipf_weights(titles, 7).collect()}
    n = titles.count()
    assert sorted(first.values(), reverse=True) == [1.0 / p for p in range(1, n + 1)]
    assert first == again
    assert first != other


def test_weighted_sample_is_exact_in_size_fair_and_stable(spark, mid_dir):
    users = read_star(spark, mid_dir).dim_user
    w = weights.user_zipf_weights(users)
    n = 200_000
    draws = sampling.weighted_sample(spark, w, "user_id", n, seed=42)
    rows = draws.collect()
    assert len(rows) == n and sorted(r.draw_id for r in rows) == list(range(1, n + 1))
    counts = Counter(r.user_id for r in rows)
    table = {r.user_id: r.weight for r in w.collect() if r.weight is not None}
    total = sum(table.values())
    assert set(counts) <= set(table)
    for user, weight in table.items():
        p = weight / total
        assert abs(counts.get(user, 0) - n * p) <= 6 * math.sqrt(n * p * (1 - p)) + 1, user
    shuffled = sampling.weighted_sample(spark, weights.user_zipf_weights(users.repartition(7)), "user_id", n, seed=42)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, rows))


def test_weighted_sample_skips_null_weights(spark):
    # Made-up weights: one account has no weight and must never be drawn.
    w = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0)], "user_id BIGINT, weight DOUBLE")
    drawn = {r.user_id for r in sampling.weighted_sample(spark, w, "user_id", 5000, seed=1).collect()}
    assert drawn == {1, 3}


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_approx_top_titles_within_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    fact = read_star(spark, path).fact_view
    k, eps = 10, 0.001
    exact = {r.title_id: r["count"] for r in fact.groupBy("title_id").count().collect()}
    n = sum(exact.values())
    got = {r.title_id: r.views_estimate for r in sampling.approx_top_titles(fact, k, eps).collect()}
    assert len(got) == min(k, len(exact))
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    for title, estimate in got.items():
        assert abs(estimate - exact[title]) <= eps * n
        assert exact[title] >= kth - 2 * eps * n
    for title, views in exact.items():
        if views > kth + 2 * eps * n:
            assert title in got


def test_sampled_kpis(spark, mid_dir, small_dir):
    fact = read_star(spark, mid_dir).fact_view
    true = fact.agg(F.count(F.lit(1)), F.sum("minutes_watched"), F.sum("completed")).first()
    est = sampling.sampled_kpi_totals(fact, n=20_000, seed=42).first()
    assert est.total_views == true[0]
    assert abs(est.est_total_minutes - true[1]) <= 0.02 * true[1]
    assert abs(est.est_completion_pct - 100.0 * true[2] / true[0]) <= 0.6
    again = sampling.sampled_kpi_totals(fact, n=20_000, seed=42).first()
    assert again == est
    small = read_star(spark, small_dir).fact_view
    whole = sampling.sampled_kpi_totals(small, n=100_000).first()
    exact = small.agg(F.count(F.lit(1)), F.sum("minutes_watched"), F.sum("completed")).first()
    assert whole.est_total_minutes == float(exact[1])
    assert abs(whole.est_completion_pct - 100.0 * exact[2] / exact[0]) < 1e-9


def test_copies_of_a_row_are_drawn_one_by_one(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_AT_ONCE", 700)
    fact = read_star(spark, mid_dir).fact_view
    hot = fact.orderBy(F.desc("minutes_watched"), "view_id").limit(1).crossJoin(spark.range(fact.count() // 2)).drop("id")
    rows = fact.union(hot).checkpoint()
    true = rows.agg(F.sum("minutes_watched")).first()[0]
    for seed in (1, 2, 3):
        est = sampling.sampled_kpi_totals(rows, n=20_000, seed=seed).first()
        assert abs(est.est_total_minutes - true) <= 0.02 * true


def test_derive_watch_measures(spark, odd_dir):
    # The fractions 0.001, 0.9 and 0.91 of a 100-minute title.
    rows = spark.createDataFrame([(1, 100, 0.001), (2, 100, 0.9), (3, 100, 0.91)], "v BIGINT, duration_min BIGINT, f DOUBLE")
    got = sampling.derive_watch_measures(rows, F.col("f")).orderBy("v").collect()
    assert [(r.minutes_watched, r.completed) for r in got] == [(1, 0), (90, 0), (91, 1)]
    star = read_star(spark, odd_dir)
    assert_same(sampling.stand_in_watch_measures(star.fact_view, star.dim_title), odd_dir, sampling.DERIVE_WATCH_MEASURES_SQL)


def test_load_views(spark, odd_dir, scratch):
    star = read_star(spark, odd_dir)
    loaded = load.load_all_views(spark, star, os.path.join(scratch, "load"))
    assert_same(loaded, odd_dir, load.LOAD_VIEWS_SQL)
    quarantine = spark.read.parquet(os.path.join(scratch, "load", "quarantine"))
    assert quarantine.count() + loaded.count() == star.fact_view.count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    target = os.path.join(scratch, "raise", "fact_view.parquet")
    with pytest.raises(load.RejectedRows):
        load.load_views(spark, star.fact_view, star, target, os.path.join(scratch, "raise", "q"), on_error="raise")
    assert not os.path.exists(target)


def _brute_force_recommendations(star, per_user):
    views = star.fact_view.select("user_id", "title_id").toPandas()
    titles = star.dim_title.select("title_id", "title", "genre").toPandas()
    users = set(star.dim_user.select("user_id").toPandas().user_id)
    views = views[views.user_id.isin(users) & views.title_id.isin(set(titles.title_id))]
    popularity = star.fact_view.groupBy("title_id").count().toPandas().set_index("title_id")["count"]
    genre_of = dict(zip(titles.title_id, titles.genre))
    out = []
    for user, group in views.groupby("user_id"):
        seen = set(group.title_id)
        genres = Counter(genre_of[t] for t in group.title_id)
        total = sum(genres.values())
        scored = []
        for t, g in zip(titles.title_id, titles.genre):
            if t in seen or g not in genres:
                continue
            scored.append((-(genres[g] / total) * popularity.get(t, 0), t))
        for rank, (neg, t) in enumerate(sorted(scored)[:per_user], start=1):
            out.append((user, rank, t, -neg))
    return out


def test_recommendations_match_brute_force(spark, small_dir):
    star = read_star(spark, small_dir)
    got = recommend.title_recommendations(star, per_user=5).select("user_id", "rank", "title_id", "score").collect()
    expected = _brute_force_recommendations(star, 5)
    got_rows = sorted((r.user_id, r.rank, r.title_id, round(r.score, 9)) for r in got)
    assert got_rows == sorted((u, k, t, round(s, 9)) for u, k, t, s in expected)


def test_rating_prediction_beats_the_mean(spark, mid_dir):
    star = read_star(spark, mid_dir)
    predicted = recommend.rating_prediction(star)
    views = star.fact_view.dropDuplicates(["view_id"])
    targets = views.where(F.col("rating").isNull() | (F.col("rating").between(1, 5) & (F.col("view_id") % 10 == 0)))
    assert predicted.count() == targets.count() == predicted.select("view_id").distinct().count()
    assert predicted.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0
    labelled = views.where(F.col("rating").between(1, 5))
    mean = labelled.where(F.col("view_id") % 10 != 0).agg(F.avg("rating")).first()[0]
    held = labelled.where(F.col("view_id") % 10 == 0).join(predicted, "view_id")
    errors = held.agg(
        F.sqrt(F.avg((F.col("predicted_rating") - F.col("rating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("mean"),
    ).first()
    assert errors.model <= 1.01 * errors["mean"]


def test_rating_model_learns_a_real_title_effect(spark, small_dir):
    base = read_star(spark, small_dir)
    # Made-up ratings: title 1 is loved, title 2 disliked, by the same ten users.
    rows = []
    for i in range(1, 2001):
        title = 1 if i % 2 else 2
        rating = (5 if title == 1 else 1) if i % 7 else 3
        rows.append((i, 1 + (i // 20) % 10, title, 1, 20250101, 10, 0, rating, None))
    star = base.replace(fact_view=spark.createDataFrame(rows, base.fact_view.schema))
    predicted = {r.view_id: r.predicted_rating for r in recommend.rating_prediction(star).collect()}
    held = [(i, r[7]) for i, r in enumerate(rows, start=1) if i % 10 == 0]
    model = math.sqrt(sum((predicted[i] - y) ** 2 for i, y in held) / len(held))
    mean = sum(r[7] for i, r in enumerate(rows, start=1) if i % 10) / sum(1 for i in range(1, 2001) if i % 10)
    baseline = math.sqrt(sum((mean - y) ** 2 for _, y in held) / len(held))
    assert model < 0.6 * baseline

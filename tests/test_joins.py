"""Hot-key splitting gives exactly the rows of the plain join."""

from __future__ import annotations

from watchstar.operators.joins import bounded_broadcast, hot_keys, skew_safe_join


def test_skew_safe_join_equals_plain_join(spark):
    # Made-up rows: key 1 holds most rows, key None and key 9 (no parent) are odd ones.
    rows = spark.createDataFrame(
        [(i, 1) for i in range(500)] + [(1000, 2), (1001, 3), (1002, None), (1003, 9)], "id BIGINT, k BIGINT"
    )
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k BIGINT, name STRING")
    hot = hot_keys(rows, ["k"], share=0.1)
    assert hot["k"] == [1]
    for how in ("inner", "left"):
        got = sorted(map(tuple, skew_safe_join(rows, dim, "k", hot["k"], how).select("id", "k", "name").collect()), key=str)
        want = sorted(map(tuple, rows.join(dim, "k", how).select("id", "k", "name").collect()), key=str)
        assert got == want


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(10)
    big = spark.range(50)
    assert "broadcast" in small.hint("broadcast")._jdf.queryExecution().logical().toString().lower()
    hinted = bounded_broadcast(small, max_rows=20)._jdf.queryExecution().logical().toString().lower()
    plain = bounded_broadcast(big, max_rows=20)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" in hinted and "broadcast" not in plain


def test_dimension_join_salts_large_tables(spark, monkeypatch):
    from watchstar.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 2)
    # Made-up rows: key 1 is hot, key 7 has no partner, one key is NULL.
    rows = spark.createDataFrame([(i, 1) for i in range(300)] + [(900, 2), (901, 7), (902, None)], "id BIGINT, k BIGINT")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k BIGINT, name STRING")
    hot = joins.HotKeys(rows, ["k"], share=0.2)
    for how in ("inner", "left"):
        got = joins.dimension_join(rows, dim, "k", how, hot).select("id", "k", "name").collect()
        want = rows.join(dim, "k", how).select("id", "k", "name").collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    assert hot["k"] == [1]


def test_salted_paths_give_the_same_results_on_skewed_tables(spark, odd_dir, monkeypatch):
    from tests.oracle import assert_same
    from watchstar.operators import joins, quality, tables
    from watchstar.sources.star import read_star

    # Force the shuffle-and-salt path even for these small lookup tables.
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 10)
    star = read_star(spark, odd_dir)
    assert_same(tables.enriched_views(star), odd_dir, tables.ENRICHED_VIEWS_SQL)
    checked = quality.enforce_view_constraints(star).select("view_id", "accepted", "reasons")
    assert_same(checked, odd_dir, quality.ENFORCE_VIEW_CONSTRAINTS_SQL)

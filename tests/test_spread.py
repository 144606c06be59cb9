"""Grouping by all but unique keys in parts of a bounded size."""

from pyspark.sql import functions as F

from watchstar.operators.spread import combined, dealt


def test_parts_grow_in_number_not_in_size(spark):
    for rows in (20_000, 80_000):
        parts = dealt(spark.range(rows), "id", task_rows=1000)
        assert parts.rdd.getNumPartitions() == rows // 1000
        assert parts.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1300


def test_copies_combine_whether_many_or_few(spark):
    # Made-up keys: 0 on a third of the rows, two nulls, the others twice.
    rows = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, 1 + id DIV 6 * 2 + id % 3) AS key").union(spark.sql("SELECT CAST(NULL AS BIGINT) FROM range(2)"))
    count = lambda some: some.groupBy("key").count()
    assert sorted(map(str, combined(rows, "key", count, task_rows=100).collect())) == sorted(map(str, count(rows).collect()))

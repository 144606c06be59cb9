"""Connected groups: which keys belong together when pairs of them do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.operators.joins import dimension_join
from watchstar.sources.storage import fixed


def connected_groups(pairs: DataFrame) -> DataFrame:
    """key, group_key of every key in ``pairs`` (two bigint columns): the smallest key it is connected to, directly or not.

    In turn, every key hands its larger neighbours, and then its smaller ones, to the smallest it knows.
    Long chains shorten by halves that way, so the number of passes grows with the logarithm of the
    longest one. Each pass is checkpointed. A key with very many neighbours is split like any hot key.
    """
    one, other = (F.col(name).cast("bigint") for name in pairs.columns)
    links = pairs.select(F.greatest(one, other).alias("key"), F.least(one, other).alias("low")).where("key > low").distinct()
    links, before = fixed(links), None
    while (now := _fingerprint(links)) != before:
        both = links.unionByName(links.select(F.col("low").alias("key"), F.col("key").alias("low")))
        smallest = both.groupBy("key").agg(F.least(F.min("low"), F.first("key")).alias("smallest"))
        larger = dimension_join(both.where("low > key"), smallest, "key").select(F.col("low").alias("key"), F.col("smallest").alias("low")).distinct()
        smallest = larger.groupBy("key").agg(F.min("low").alias("smallest"))
        handed = dimension_join(larger, smallest, "key").select(F.col("low").alias("key"), F.col("smallest").alias("low"))
        links = fixed(handed.where("key > low").union(smallest.select("key", "smallest")).distinct())
        before = now
    return links.select("key", F.col("low").alias("group_key")).union(links.select("low", "low").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("key", "low").cast("decimal(38,0)"))).first())

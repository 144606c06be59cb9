"""Draw weights for simulating skewed viewing: long-tail accounts and titles, seasonal days.

These are the weights a load-test generator draws with: an account's weight
falls as one over its position and rises with its plan, a title's weight is
one over its position in a seeded shuffle of the catalogue, and a day's weight
grows over the calendar and is higher on weekends. Positions come from distributed numbering, never a
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.operators.ids import number_rows

# Weight multiplier per plan: paid plans watch more.
PLAN_MULTIPLIERS = {"free": 0.6, "basico": 1.0, "premium": 1.5}


def user_zipf_weights(dim_user: DataFrame) -> DataFrame:
    """user_id, weight = (1 / position in user_id order) * plan multiplier; NULL for other plans."""
    numbered = number_rows(dim_user.select("user_id", "plan"), "position", ["user_id"])
    multiplier = F.element_at(
        F.create_map(*[F.lit(x) for pair in PLAN_MULTIPLIERS.items() for x in pair]), F.col("plan")
    )
    return numbered.select("user_id", (F.lit(1.0) / F.col("position") * multiplier).alias("weight"))


USER_ZIPF_WEIGHTS_SQL = """
SELECT user_id,
       1.0 / row_number() OVER (ORDER BY user_id)
       * CASE plan WHEN 'free' THEN 0.6 WHEN 'basico' THEN 1.0 WHEN 'premium' THEN 1.5 END AS weight
FROM dim_user
"""


def title_shuffle_key(seed: int):
    """A pseudo-random order of titles fixed by the seed and the title ids alone."""
    return F.xxhash64(F.lit(seed), F.col("title_id"))


def title_zipf_weights(dim_title: DataFrame, seed: int = 42) -> DataFrame:
    """title_id, weight = 1 / position in a seeded shuffle: exactly 1/1 ... 1/N, each once."""
    keyed = dim_title.select("title_id", title_shuffle_key(seed).alias("_key"))
    numbered = number_rows(keyed, "position", ["_key", "title_id"])
    return numbered.select("title_id", (F.lit(1.0) / F.col("position")).alias("weight"))


def seasonal_weights(dim_date: DataFrame, weekend: float = 1.8, base: float = 0.6, growth: float = 1.2) -> DataFrame:
    """date_id, weight = w * (base + growth * i / N), i = 0.. in date_id order, w = weekend factor or 1."""
    numbered = number_rows(dim_date.select("date_id", "is_weekend"), "position", ["date_id"])
    days = dim_date.agg(F.count(F.lit(1))).scalar()
    index = F.col("position") - 1
    factor = F.when(F.col("is_weekend") == 1, F.lit(weekend)).otherwise(F.lit(1.0))
    weight = factor * (F.lit(base) + F.lit(growth) * index / days)
    return numbered.select("date_id", weight.alias("weight"))


SEASONAL_WEIGHTS_SQL = """
SELECT date_id,
       CASE WHEN is_weekend = 1 THEN 1.8 ELSE 1.0 END
       * (0.6 + 1.2 * (row_number() OVER (ORDER BY date_id) - 1) / (SELECT count(*) FROM dim_date)) AS weight
FROM dim_date
"""

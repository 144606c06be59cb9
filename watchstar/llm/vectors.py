"""Vectors as whole numbers, shared by the jobs whose statistics must be exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite() -> Column:
    """Whether ``embedding`` is there, and no component of it is null, infinite or not a number."""
    return F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and ``x``, each component times ``scale`` rounded down, of the vectors that are finite."""
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    return vectors.where(is_finite()).select(F.col("vec_id").cast("bigint"), x.alias("x"))

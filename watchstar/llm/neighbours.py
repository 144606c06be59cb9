"""Nearest vectors by inner product with multiprobe p-stable hashing.

Every vector is scaled by the largest length and gets one more component that
makes all lengths equal, so the largest inner product is the smallest distance.
A table cuts a few random Gaussian projections of a vector into cells; the cells
together name its bucket. A near neighbour often lies in a bucket next to the
query's, so a query visits buckets in order of the distance from its own
projections to theirs, which orders them by the estimated chance of success. It
first goes as far as a distance fitted on a sample asks for, and further where
few vectors lie. Then it goes on until a neighbour at the distance of its own last
candidate has been met with the wanted chance, so scattered queries are served as
well as those in dense places. The candidates of all tables are merged and ranked
by the exact inner product of the original vectors.

Buckets are laid together, or a large one is split, into parts of bounded size,
and the queries that visit a part come to it in decks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchstar.llm.texts import stored

TABLES, PROJECTIONS, CELL = 2, 4, 1.0
#: Squared projected distance, in units of the squared distance, below which 80% of neighbours lie (4 projections).
REACHED = 5.99
SAMPLE_VECTORS = 4000
#: A query's first visits hold at least this many times the wanted vectors in each table, so that its last candidate is a fair one.
FIRST_SHARE = 10
PART_VECTORS, DECK_QUERIES = 16_384, 4096
SEED = 11


class Hashing(NamedTuple):
    longest: float  # largest length of a vector
    directions: np.ndarray  # TABLES x (dimensions + 1) x PROJECTIONS
    shifts: np.ndarray  # TABLES x PROJECTIONS
    radius: float  # squared projected distance up to which buckets are visited at least

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Projections in units of a cell: TABLES x vectors x PROJECTIONS."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit = vectors / (length if query else self.longest)
        last = np.zeros_like(length) if query else np.sqrt(np.maximum(1 - (length / self.longest) ** 2, 0))
        return (np.hstack((unit, last)) @ self.directions + self.shifts[:, None]) / CELL

    def reach(self, queries: np.ndarray, score: np.ndarray) -> np.ndarray:
        """How far to probe for neighbours with at least ``score``: everywhere if it is minus infinity."""
        return REACHED * np.maximum(2 - 2 * score / (np.linalg.norm(queries, axis=1) * self.longest), 0)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that take part: no null, not all zero, every component finite."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("bigint"), value.alias("embedding")).where(
        F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit(vectors: DataFrame, found: int) -> Hashing | None:
    """Random projections for ``vectors`` and how far to probe, from the distances in a sample."""
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    facts = vectors.agg(F.count(F.lit(1)).alias("vectors"), F.sqrt(F.max(length)).alias("longest")).first()
    if not facts["vectors"]:
        return None
    sample = matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()["embedding"].combine_chunks())
    rng = np.random.default_rng(SEED)
    directions = rng.standard_normal((TABLES, sample.shape[1] + 1, PROJECTIONS))
    asked = sample[:200]
    near = asked / np.linalg.norm(asked, axis=1, keepdims=True) @ sample.T / facts["longest"]
    rank = min(len(sample), 1 + max(1, round(found * len(sample) / facts["vectors"])))
    distance = 2 - 2 * np.quantile(-np.sort(-near, axis=1)[:, rank - 1], 0.25)
    return Hashing(facts["longest"], directions, rng.random((TABLES, PROJECTIONS)) * CELL, REACHED * distance)


def nearest(vectors: DataFrame, is_query: Column, found: int = 20) -> DataFrame:
    """For each vector where ``is_query`` holds, the ``found`` others with the largest inner product.

    Columns query_id, rank (from 1, ties to the smaller id), vec_id and score. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do null ids. Rows that repeat an id and vector count
    once. Other columns are ignored. All vectors must have the same number of components.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors).where("vec_id IS NOT NULL").distinct(), "vectors")
    hashing = fit(rows, found)
    if hashing is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, cells in enumerate(np.floor(hashing.project(matrix(batch.column("embedding")))).astype(np.int32)):
                lists = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, PROJECTIONS, dtype=np.int32), cells.ravel())
                table = pa.array(np.full(len(cells), number, np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, table, lists], ["vec_id", "embedding", "table", "cells"])

    placed = stored(rows.mapInArrow(buckets, "vec_id bigint, embedding array<double>, table int, cells array<int>"), "vector-buckets")
    # Unit vectors have projections of a few units, so there are at most a few thousand buckets.
    held = placed.groupBy("table", "cells").count().orderBy("table", "cells").collect()
    parts, filled, directory = 0, 0, []
    for bucket in held:
        if filled and (filled + bucket["count"] > PART_VECTORS or bucket["table"] != directory[-1][0]):
            parts, filled = parts + 1, 0
        pieces = -(-bucket["count"] // PART_VECTORS)
        directory.append((bucket["table"], bucket["cells"], parts, pieces))
        parts, filled = (parts + pieces, 0) if pieces > 1 else (parts, filled + bucket["count"])
    named = spark.createDataFrame(directory, "table int, cells array<int>, first_part int, pieces int")
    split = F.col("first_part") + F.pmod(F.xxhash64("vec_id"), F.col("pieces")).cast("int")

    sides = np.array([(t, *cells) for t, cells, _, _ in directory])
    ranges = np.array([(first, first + pieces) for *_, first, pieces in directory])
    sizes = np.array([bucket["count"] for bucket in held])

    def first_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 256) for whole in batches for k in range(0, whole.num_rows, 256)):
            at = hashing.project(matrix(batch.column("embedding")), query=True)
            reach = np.full(batch.num_rows, hashing.radius)
            for number in range(TABLES):
                own = sides[:, 0] == number
                reach = np.maximum(reach, holding(gaps(at[number], sides[own, 1:]), sizes[own], FIRST_SHARE * found))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(reach), -1.0)), pa.array(reach)], ["query_id", "embedding", "beyond", "reach"])

    asked = "query_id bigint, embedding array<double>, beyond double, reach double"
    queries = stored(rows.where(is_query).mapInArrow(first_reach, asked), "vector-queries")
    decks = max(1, -(-queries.count() // DECK_QUERIES))
    every_deck = F.explode(F.sequence(F.lit(0), F.lit(decks - 1))).alias("deck")
    held_vectors = placed.join(F.broadcast(named), ["table", "cells"]).select("vec_id", "embedding", "cells", "table", split.alias("part"), every_deck)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 256) for whole in batches for k in range(0, whole.num_rows, 256)):
            at = hashing.project(matrix(batch.column("embedding")), query=True)
            beyond, reach = (batch.column(name).to_numpy() for name in ("beyond", "reach"))
            reached = np.zeros((batch.num_rows, parts + 1), bool)
            for number in range(TABLES):
                own = np.flatnonzero(sides[:, 0] == number)
                near = visited(at[number], sides[own, 1:], beyond, reach)
                for bucket, (first, stop) in enumerate(ranges[own]):
                    reached[:, first:stop] |= near[:, bucket][:, None]
            row, part = np.nonzero(reached)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(part.astype(np.int32))], [*batch.schema.names, "part"])

    deck = F.pmod(F.xxhash64("query_id"), F.lit(decks)).cast("int").alias("deck")

    def compare(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_in_part(held, asked, hashing, found)

    def candidates(queries: DataFrame) -> DataFrame:
        asking = queries.mapInArrow(visits, f"{asked}, part int").select("*", deck)
        sides = held_vectors.groupBy("part", "deck").cogroup(asking.groupBy("part", "deck"))
        return sides.applyInPandas(compare, "query_id bigint, vec_id bigint, score double")

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = hashing.reach(matrix(batch.column("embedding")), batch.column("least").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column("reach"), pa.array(reach)], ["query_id", "embedding", "beyond", "reach"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(scored: DataFrame) -> DataFrame:
        return scored.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= found)

    near = stored(best(candidates(queries)).drop("rank"), "vector-candidates")
    last = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == found, F.min("score")).alias("least"))
    least = F.coalesce("least", F.lit(float("-inf"))).alias("least")
    # A later candidate only brings the last one nearer, so what it asks for after the first visits is enough.
    open_queries = queries.join(last, "query_id", "left").select("query_id", "embedding", "reach", least).mapInArrow(further, asked)
    ranked = best(near.unionByName(candidates(open_queries.where("reach > beyond"))))
    return ranked.select("query_id", "rank", "vec_id", "score")


def gaps(at: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Squared distance from each query's projections to the nearest corner of each bucket (cells)."""
    gap = np.maximum(np.maximum(cells[None] - at[:, None], at[:, None] - cells[None] - 1), 0) * CELL
    return (gap * gap).sum(axis=2)


def holding(gap: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
    """How far each query must probe until its buckets hold ``wanted`` vectors, or all there are."""
    order = np.argsort(gap, axis=1)
    enough = np.minimum((np.cumsum(sizes[order], axis=1) < wanted).sum(axis=1), len(sizes) - 1)
    # A little further than the bucket, so that rounding does not leave it out.
    return np.take_along_axis(gap, order, axis=1)[np.arange(len(gap)), enough] + 1e-9


def visited(at: np.ndarray, cells: np.ndarray, beyond: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Which buckets (cells) each query visits: those further than ``beyond`` from its projections and within ``reach``."""
    gap = gaps(at, cells)
    return (gap > beyond[:, None]) & (gap <= reach[:, None])


def best_in_part(held: pd.DataFrame, asked: pd.DataFrame, hashing: Hashing, found: int) -> pd.DataFrame:
    """The best ``found`` vectors of a part for each query, among the buckets that the query visits."""
    held = held.sort_values("vec_id")
    vectors, ids = np.stack(held["embedding"]), held["vec_id"].to_numpy()
    places = np.column_stack((held["table"], np.stack(held["cells"])))
    sides, bucket = np.unique(places, axis=0, return_inverse=True)
    results = []
    for first in range(0, len(asked), 128):
        some = asked.iloc[first : first + 128]
        queries, query_ids = np.stack(some["embedding"]), some["query_id"].to_numpy()
        at, beyond, reach = hashing.project(queries, query=True), some["beyond"].to_numpy(), some["reach"].to_numpy()
        near = np.column_stack([visited(at[t], sides[k : k + 1, 1:], beyond, reach) for k, t in enumerate(sides[:, 0])])
        # Rounding makes equal vectors tie, so that the smaller id wins; the exact score follows.
        scores = np.where(near[:, bucket.ravel()], np.round(queries @ vectors.T, 12), -np.inf)
        scores[query_ids[:, None] == ids] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :found]
        row, column = np.nonzero(np.isfinite(np.take_along_axis(scores, best, axis=1)))
        chosen = best[row, column]
        exact = (vectors[chosen] * queries[row]).sum(axis=1)
        results.append(pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[chosen], "score": exact}))
    return pd.concat(results)

"""Clusters around centroids, with most comparisons saved by zone maps.

The vectors are laid out once along a Hilbert curve through the dimensions in which they
spread most, and cut into blocks of near ones. Each block keeps its zone: the
smallest and largest value in every dimension. In each pass, the distances from
a centroid to the nearest and the farthest corner of the zone bound those to all
vectors of the block. A centroid whose nearest corner is farther than
another one's farthest corner cannot win any vector there. Only the others are compared with the
vectors; a block that has one left is added to it as a whole.

All arithmetic is on whole numbers, so the result does not depend on how the table is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.llm.neighbours import matrix
from watchstar.llm.texts import stored
from watchstar.llm.vectors import whole_vectors

SCALE = 1024
CLUSTERS, ROUNDS = 8, 10
BLOCK_VECTORS = 1024
#: The curve runs through so many dimensions, each cut into 2 ** CURVE_BITS steps.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
#: Vectors that the curve's dimensions and steps are chosen from; they only affect speed.
SAMPLE_VECTORS = 4000
BLOCKS = "vec_ids array<bigint>, vectors binary, low array<bigint>, high array<bigint>, total array<bigint>, squares bigint"
RESULT = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"


def along_curve(steps: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``steps``, whose values have ``bits`` bits."""
    axes = [column.astype(np.int64) for column in steps.T]
    # From the coarsest cell to the finest, turn each cell so that the curve leaves it next to where it enters the following one.
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] = axes[0] ^ np.where(upper, finer, swapped)
            if k:
                axes[k] = axis ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turned = np.zeros(len(steps), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros(len(steps), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ turned) >> bit) & 1
    return place


def in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (vec_id, x) in blocks of near vectors with their zones, written once."""
    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("x").toArrow()["x"].combine_chunks())
    widest = np.argsort(-sample.std(axis=0), kind="stable")[:CURVE_DIMENSIONS]
    cuts = np.quantile(sample[:, widest], np.arange(1, 1 << CURVE_BITS) / (1 << CURVE_BITS), axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))[:, widest]
            steps = np.column_stack([np.searchsorted(cut, column, "right") for cut, column in zip(cuts.T, x.T)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(along_curve(steps, CURVE_BITS))], [*batch.schema.names, "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(first, BLOCK_VECTORS) for first in range(0, batch.num_rows, BLOCK_VECTORS)):
                x = matrix(some.column("x"))
                columns = some.column("vec_id").to_pylist(), x.astype(np.int32).tobytes(), x.min(axis=0), x.max(axis=0), x.sum(axis=0), (x * x).sum()
                yield pa.RecordBatch.from_pylist([dict(zip(names, columns))], schema)

    names = ["vec_ids", "vectors", "low", "high", "total", "squares"]
    longs = pa.list_(pa.int64())
    schema = pa.schema(list(zip(names, [longs, pa.binary(), longs, longs, longs, pa.int64()])))
    placed = rows.mapInArrow(place, "vec_id bigint, x array<bigint>, place bigint")
    # A running number parts equal vectors, however many there are.
    ordered = placed.withColumn("number", F.monotonically_increasing_id()).repartitionByRange("place", "number").sortWithinPartitions("place", "number")
    return stored(ordered.select("vec_id", "x").mapInArrow(cut, BLOCKS), "vector-blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids, by number, that may be nearest to some vector between ``low`` and ``high``."""
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(low - centroids), np.abs(high - centroids))
    return np.flatnonzero((nearest**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def assign(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row of ``x``, the first on a tie, and the squared distance."""
    largest = max(np.abs(x).max(), np.abs(centroids).max())
    # Floating point is exact, and faster, as long as every sum fits its 53 bits.
    kind = np.float64 if 4.0 * x.shape[1] * largest**2 < 2**53 else np.int64
    x, centroids = x.astype(kind), centroids.astype(kind)
    distance = (x * x).sum(axis=1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(axis=1)
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(x)), cluster].astype(np.int64)


def totals(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each centroid: how many vectors are nearest to it, the sum of their squared distances, and their sum by dimension."""
    size = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(centroids), size + 2), np.int64)
        for block in (row for batch in batches for row in batch.to_pylist()):
            near, total = candidates(np.array(block["low"]), np.array(block["high"]), centroids), np.array(block["total"])
            if len(near) == 1:
                own, count = centroids[near[0]], len(block["vec_ids"])
                distance = block["squares"] - 2 * (own * total).sum() + count * (own * own).sum()
                found[near[0]] += np.concatenate(([count, distance], total))
                continue
            x = np.frombuffer(block["vectors"], np.int32).reshape(-1, size).astype(np.int64)
            cluster, distance = assign(x, centroids[near])
            for k in np.unique(cluster):
                own = cluster == k
                found[near[k]] += np.concatenate(([own.sum(), distance[own].sum()], x[own].sum(axis=0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["entry", "total"])

    added = blocks.mapInArrow(add, "entry bigint, total bigint").groupBy("entry").sum("total").orderBy("entry")
    return np.array([row[1] for row in added.collect()], np.int64).reshape(len(centroids), -1)


def cluster(vectors: DataFrame, dimensions: int = 64, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> DataFrame:
    """The nearest of ``clusters`` centroids for each of ``vectors`` (vec_id, embedding), after ``rounds`` rounds.

    Components count as floor(1024 * c). The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``. A round assigns every vector to its nearest centroid (the first on a tie) and
    moves each centroid to the mean of its vectors, rounded down; one without vectors stays.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over the
    cluster and over all), centroid_sha256 (of the final centroid's components, joined by commas).
    Vectors that are null, hold a null or non-finite component or do not have ``dimensions``
    components are left out. Repeated rows and null ids (taken as an empty id) count like others, other columns are ignored,
    fewer vectors than ``clusters`` give as many centroids, and no vectors give no rows. Components may be up to
    100,000 in size, so that distances fit 64 bits.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors.where(F.size("embedding") == dimensions), SCALE)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(drawn, "x").limit(clusters).select("x").collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids, blocks = np.array([row["x"] for row in first], np.int64), in_blocks(rows)
    for _ in range(rounds):
        found = totals(blocks, centroids)
        held = found[:, 0] > 0
        centroids[held] = found[held, 2:] // found[held, :1]
    inertia = totals(blocks, centroids)[:, 1]
    digests = np.array([hashlib.sha256(",".join(map(str, own.tolist())).encode()).hexdigest() for own in centroids])

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            near = candidates(np.array(block["low"]), np.array(block["high"]), centroids)
            number, distance = assign(np.frombuffer(block["vectors"], np.int32).reshape(-1, dimensions).astype(np.int64), centroids[near])
            number = near[number]
            columns = [number.astype(np.int32), distance, inertia[number], np.full(len(number), inertia.sum()), digests[number]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["vec_ids"], pa.int64()), *map(pa.array, columns)],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"],
            )

    return blocks.mapInArrow(final, RESULT)

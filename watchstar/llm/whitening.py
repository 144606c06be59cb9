"""Whitening of vectors: uncorrelated components of equal spread, strongest first.

Spark removes repeated vectors and adds up sums and products of the rest; only one
number for each pair of dimensions comes back. The strongest components are then
found by contour integration (FEAST). For an interval of eigenvalues, a
quadrature over a circle through its ends solves a few complex shifted systems,
which projects random vectors onto the interval's eigenvectors. Rayleigh-Ritz
extracts the components from that small subspace. The signs of the pivots of a
shifted covariance (its inertia) tell how many eigenvalues lie above the shift, so
each interval is known to be complete before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchstar.llm.neighbours import matrix
from watchstar.llm.texts import stored
from watchstar.llm.vectors import whole_vectors

SCALE = 64
COMPONENTS = 16
#: Eigenvalues looked for in one interval, and points of the quadrature on half a circle.
INTERVAL_VALUES, QUADRATURE = 8, 8
ROWS = 4096
RESULT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    n: int  # different vectors
    sums: np.ndarray  # exact sum of each dimension over them
    projection: np.ndarray  # dimensions x components, each column over the root of its variance
    explained: np.ndarray  # share of the whole variance, by component
    identity_error: float  # largest entry of the whitened covariance minus the identity


def above(covariance: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``: the positive pivots of the shifted covariance."""
    left = covariance - shift * np.eye(len(covariance))
    tiny, count = np.finfo(float).eps * max(np.abs(left).max(), 1e-300), 0
    for k in range(len(left)):
        pivot = left[k, k] if abs(left[k, k]) > tiny else -tiny
        count += pivot > 0
        left[k + 1 :, k + 1 :] -= np.outer(left[k + 1 :, k] / pivot, left[k, k + 1 :])
    return count


def in_interval(covariance: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Orthonormal eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``, as columns.

    The subspace grows until it holds them all; at its largest it is the whole space.
    """
    size, rng = len(covariance), np.random.default_rng(5)
    points, weights = np.polynomial.legendre.leggauss(QUADRATURE)
    turn = np.exp(0.5j * np.pi * (points + 1))
    middle, radius = (low + high) / 2, (high - low) / 2
    room = min(size, 2 * count + 8)
    while True:
        basis = rng.standard_normal((size, room))
        for _ in range(20):
            held = np.zeros_like(basis)
            for z, weight in zip(turn, weights):
                shifted = (middle + radius * z) * np.eye(size) - covariance
                held += (weight * radius / 2 * z * np.linalg.solve(shifted, basis.astype(complex))).real
            axes, _ = np.linalg.qr(held)
            values, mix = np.linalg.eigh(axes.T @ covariance @ axes)
            basis = axes @ mix
            inside = (values > low) & (values <= high)
            found = basis[:, inside]
            wrong = np.linalg.norm(covariance @ found - found * values[inside], axis=0)
            if inside.sum() == count and (wrong < 1e-13 * np.abs(covariance).sum(axis=1).max()).all():
                return found
        if room == size:
            last = np.searchsorted(values, high, "right")
            return basis[:, max(last - count, 0) : last]
        room = min(size, 2 * room)


def strongest(covariance: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer if the vectors do not spread in that many directions.
    """
    top = np.abs(covariance).sum(axis=1).max() * (1 + 1e-9)  # no eigenvalue is larger
    nothing = top * len(covariance) * np.finfo(float).eps * 8
    if not top or not above(covariance, nothing):
        return np.zeros(0), np.zeros((len(covariance), 0))
    wanted = min(wanted, above(covariance, nothing))
    bases, high, done = [], top, 0
    while done < wanted:
        low, under, count = nothing, nothing, above(covariance, nothing) - done
        over = high
        # Halve the interval until it holds few eigenvalues, or ones too close to be told apart.
        while count > INTERVAL_VALUES and over - under > 1e-9 * top:
            middle = (under + over) / 2
            inside = above(covariance, middle) - done
            if inside:
                low, under, count = middle, middle, inside
            else:
                over = middle
        bases.append(in_interval(covariance, low, high, count))
        high, done = low, done + count
    axes, _ = np.linalg.qr(np.hstack(bases))
    values, mix = np.linalg.eigh(axes.T @ covariance @ axes)
    return values[::-1][:wanted], (axes @ mix)[:, ::-1][:, :wanted]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows of bounded size with their ``x``."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            some = batch.slice(first, ROWS)
            yield some, matrix(some.column("x"))


def covariance(distinct: DataFrame, n: int, sums: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the ``n`` rows of ``distinct`` (x), or of their projections; the mean is taken off first."""
    size = len(sums) if projection is None else projection.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, x in blocks(batches):
            centred = (n * x - sums) / n
            centred = centred if projection is None else centred @ projection
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["entry", "total"])

    added = distinct.mapInArrow(products, "entry bigint, total double").groupBy("entry").sum("total").orderBy("entry")
    return np.array([row[1] for row in added.collect()]).reshape(size, size) / n


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``distinct`` (x), which holds each vector once and is read three times; None without rows."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, None
        for _, x in blocks(batches):
            n, sums = n + len(x), x.sum(axis=0) + (0 if sums is None else sums)
        if n:
            sums = np.append(sums, n)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["entry", "total"])

    added = distinct.mapInArrow(totals, "entry bigint, total bigint").groupBy("entry").sum("total").orderBy("entry").collect()
    if not added:
        return None
    *sums, n = (row[1] for row in added)
    sums = np.array(sums, np.int64)
    spread = covariance(distinct, n, sums)
    values, axes = strongest(spread, components)
    if not len(values):
        return Whitening(n, sums, axes, values, 0.0)
    projection = axes / np.sqrt(values)
    error = np.abs(covariance(distinct, n, sums, projection) - np.eye(len(values))).max()
    return Whitening(n, sums, projection, values / np.trace(spread), float(error))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component (from 1, strongest first) of ``vectors`` (vec_id, embedding).

    A component c of a vector counts as x = floor(64 * c), so all sums are exact. Mean and covariance are those of the
    ``n`` different vectors, so copies carry no weight. Columns: vec_id, component, n, deviation (squared
    distance from the mean times n squared, exact; null beyond 64 bits), whitened, explained (the component's share of all
    variance) and identity_error (how far the whitened covariance is from the identity at most).

    Vectors that are null or hold a null or non-finite component are left out; repeated rows and null
    ids are kept; other columns are ignored. Directions in which nothing varies have no component, so
    equal vectors, a single one or none give no rows. All vectors must have the same number of components.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, SCALE)
    found = fit(stored(rows.select("x").distinct(), "distinct-vectors"), components)
    if found is None or not found.projection.shape[1]:
        return spark.createDataFrame([], RESULT)
    each = found.projection.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in blocks(batches):
            far = found.n * x - found.sums
            exact = (far.astype(float) ** 2).sum(axis=1) < 2**63 * 0.999
            deviation = pa.array((far * far).sum(axis=1), mask=~exact)
            row = pa.array(np.repeat(np.arange(len(x)), each))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(row),
                    pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), found.n)),
                    deviation.take(row),
                    pa.array((far / found.n @ found.projection).ravel()),
                    pa.array(np.tile(found.explained, len(x))),
                    pa.array(np.full(len(row), found.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, RESULT)

"""Clustering vectors around centroids, with few distances computed.

In Euclidean space Ptolemy's inequality bounds a distance from below: for pivots p and s,

    d(v, c) * d(p, s)  >=  | d(v, p) * d(c, s)  -  d(v, s) * d(c, p) |

The distances of every vector to some fixed pivots are computed once and kept. In each round they give
a lower bound for every vector and centroid, and only centroids whose bound does not exceed the nearest
distance found so far are measured. Bounds are rounded down, and distances are of whole numbers, so the
result is that of comparing everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlog.llm.frames import materialised

PIVOTS = 6
# Components beyond this leave no room for a squared distance in 64 bits.
LARGEST = float(1 << 27)
_BLOCK_ROWS = 4096
_SLACK = 1e-13  # more than the rounding errors of a bound


def _squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered vectors to a point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squares(vectors, point) for point in points], axis=1).astype(np.float64))


class PivotSearch:
    """Finds the nearest of some centroids by bounds from pivot distances."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids, self.measured = centroids, 0
        self.far = _distances(centroids, pivots)
        apart = _distances(pivots, pivots)
        self.pairs = [(p, s, apart[p, s]) for p, s in combinations(range(len(pivots)), 2) if apart[p, s] > 0]

    def bounds(self, far: np.ndarray) -> np.ndarray:
        """Lower bounds of the squared distance of vectors, given by pivot distances, to every centroid."""
        least = np.zeros((len(far), len(self.centroids)))
        for p, s, apart in self.pairs:
            one, other = np.outer(far[:, p], self.far[:, s]), np.outer(far[:, s], self.far[:, p])
            np.maximum(least, (np.abs(one - other) - _SLACK * (one + other)) / apart, out=least)
        return least * least * (1 - _SLACK)

    def nearest(self, vectors: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
        least = self.bounds(far)
        nearest = np.argmin(least, axis=1)
        apart = vectors - self.centroids[nearest]
        distance = np.einsum("ij,ij->i", apart, apart)
        self.measured += len(vectors)
        for number, centroid in enumerate(self.centroids):
            rows = np.flatnonzero((least[:, number] <= distance) & (nearest != number))
            found = _squares(vectors[rows], centroid)
            self.measured += len(rows)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (number < nearest[rows]))
            nearest[rows[closer]], distance[rows[closer]] = number, found[closer]
        return nearest, distance


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A binary column as a row of numbers each."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, kind).reshape(len(column), -1)


def whole_vectors(rows: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """``rows`` with a column ``whole``: the vector times ``scale``, rounded down, as packed 64-bit integers.

    Rows are left out whose vector is null, has another size, or a component that is null, not finite or,
    once scaled, at least 2**27 from zero.
    """

    @F.arrow_udf("binary")
    def packed(vectors: pa.Array) -> pa.Array:
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        whole = np.floor(flat * scale).astype(np.int64).reshape(len(vectors), size)
        return pa.array([row.tobytes() for row in whole], pa.binary())

    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    usable = F.when(F.size(vector) == size, fits)
    return rows.where(F.coalesce(usable, F.lit(False))).withColumn("whole", packed(F.when(usable, F.col(vector))))


def _sums(batches: Iterator[pa.RecordBatch], search: PivotSearch) -> Iterator[pa.RecordBatch]:
    """The sum of each component and the number of the vectors nearest to each centroid, in one task."""
    totals = np.zeros((len(search.centroids), search.centroids.shape[1] + 1), np.int64)
    for whole, far, _ in _blocks(batches):
        nearest, _ = search.nearest(whole, far)
        np.add.at(totals, nearest, np.concatenate([whole, np.ones((len(whole), 1), np.int64)], axis=1))
    cluster, part = np.nonzero(totals)
    yield pa.RecordBatch.from_pydict({"cluster": cluster, "part": part, "total": totals[cluster, part]})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK_ROWS):
            rows = batch.slice(at, _BLOCK_ROWS)
            yield _matrix(rows.column("whole"), np.int64), _matrix(rows.column("far"), np.float64), rows


def cluster_vectors(
    rows: DataFrame, key: str, vector: str, size: int = 64, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, list[list[int]]]:
    """``key``, ``cluster`` and squared ``distance`` of every usable vector, and the centroids.

    The first centroids are the vectors whose keys have the least hash values; further ones serve as pivots.
    Each round moves every centroid to the mean of its vectors, rounded down; one without vectors stays.
    See :func:`whole_vectors` for the vectors left out. With fewer vectors than ``clusters`` there are fewer
    centroids, and without vectors none. Equal vectors are clustered alike, and rows with equal or null keys
    are kept apart; among those that could be a first centroid, the vector decides.
    """
    whole = whole_vectors(rows, vector, size, scale).select(F.col(key).alias("key"), "whole")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "whole").limit(clusters + PIVOTS).select("whole").toArrow()["whole"].combine_chunks()
    kind = rows.schema[key].dataType.simpleString()
    if not len(first):
        return whole.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    points = _matrix(first, np.int64)
    centroids, pivots = points[:clusters], points[-PIVOTS:]

    @F.arrow_udf("binary")
    def pivot_distances(vectors: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in _distances(_matrix(vectors, np.int64), pivots)], pa.binary())

    kept = materialised(whole.withColumn("far", pivot_distances("whole")))
    for _ in range(rounds):
        search = PivotSearch(centroids, pivots)
        sums = kept.mapInArrow(lambda b, s=search: _sums(b, s), "cluster long, part long, total long")
        totals = {(c, p): int(t) for c, p, t in sums.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()}
        moved = [
            [totals.get((c, p), 0) // n for p in range(size)] if (n := totals.get((c, size), 0)) else list(old)
            for c, old in enumerate(centroids.tolist())
        ]
        centroids = np.array(moved, np.int64)
    search = PivotSearch(centroids, pivots)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole, far, rows in _blocks(batches):
            nearest, distance = search.nearest(whole, far)
            columns = [rows.column("key"), pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "cluster", "distance"])

    found = kept.mapInArrow(assigned, f"key {kind}, cluster int, distance long")
    return found.withColumnRenamed("key", key), centroids.tolist()

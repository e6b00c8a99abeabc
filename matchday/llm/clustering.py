"""Clusters vectors around centroids, with exact integer distances.

The nearest centroid is found by equal-average equal-variance search. Centroids
are sorted by the mean of their components; the search starts at the vector's
own mean and goes outwards. Two centroids whose means lie far apart, or whose
components spread differently, are at least so far apart that most centroids
are ruled out without a distance; the others are measured in whole numbers.

The vectors stay where they are. Each round returns the sums of every cluster,
which Spark adds up, and only the centroids pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this could give distances that a long can't hold.
_LARGEST = 1 << 27

#: Vectors measured at a time.
_ROWS = 1 << 14

#: Share of the squared lengths that a bound can be off by, from rounding.
_SLACK = 1e-7


class Centroids:
    """Centroids of whole numbers, numbered by their place in the given rows."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        sums = rows.sum(1)
        self.order = np.argsort(sums, kind="stable")
        self.sums = sums[self.order].astype(float)
        self.squares, self.spread = self._shape(rows[self.order])

    @staticmethod
    def _shape(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared length of each row, and the length of its deviation from its mean."""
        squares = (rows * rows).sum(1).astype(float)
        return squares, np.sqrt(np.maximum(squares - rows.sum(1).astype(float) ** 2 / rows.shape[1], 0))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (of equals the smallest) and the squared distance to it."""
        count, size = self.rows.shape
        sums = vectors.sum(1).astype(float)
        squares, spread = self._shape(vectors)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        found = np.full(len(vectors), count)
        distance = np.full(len(vectors), np.iinfo(np.int64).max)
        open_rows = np.arange(len(vectors))
        while len(open_rows):
            low, high, own = below[open_rows], above[open_rows], sums[open_rows]
            gap_low = np.where(low >= 0, own - self.sums[low], np.inf)
            gap_high = np.where(high < count, self.sums[np.minimum(high, count - 1)] - own, np.inf)
            down = gap_low <= gap_high
            gap, place = np.minimum(gap_low, gap_high), np.where(down, low, high)
            below[open_rows[down]] -= 1
            above[open_rows[~down]] += 1
            by_mean = gap * gap / size
            going = np.isfinite(gap)
            limit = np.full(len(gap), np.inf)
            limit[going] = distance[open_rows[going]] + _SLACK * (squares[open_rows[going]] + self.squares.max())
            going &= by_mean <= limit  # all others are further off by mean
            open_rows, place, by_mean, limit = open_rows[going], place[going], by_mean[going], limit[going]
            close = by_mean + (spread[open_rows] - self.spread[place]) ** 2 <= limit
            rows, numbers = open_rows[close], self.order[place[close]]
            exact = ((vectors[rows] - self.rows[numbers]) ** 2).sum(1)
            better = (exact < distance[rows]) | ((exact == distance[rows]) & (numbers < found[rows]))
            found[rows[better]], distance[rows[better]] = numbers[better], exact[better]
        return found, distance


def _scaled(column: pa.Array, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy().reshape(len(column), -1)
    return np.floor(values.astype(float) * scale).astype(np.int64)


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            yield batch.slice(first, _ROWS)


def _cluster_sums(vectors: DataFrame, centroids: Centroids, scale: int) -> dict[tuple[int, int], int]:
    """By cluster and component, the sum over the cluster's vectors; component -1 counts them."""
    count, size = centroids.rows.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, size + 1), np.int64)
        for batch in _batches(batches):
            rows = _scaled(batch.column("vector"), scale)
            found, _ = centroids.nearest(rows)
            order = np.argsort(found, kind="stable")
            numbers, starts = np.unique(found[order], return_index=True)
            total[numbers, :size] += np.add.reduceat(rows[order], starts)
            total[:, size] += np.bincount(found, minlength=count)
        cluster, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.ravel()) for a in (cluster, place, total)], names=["cluster", "place", "total"]
        )

    parts = vectors.select("vector").mapInArrow(add_up, "cluster bigint, place bigint, total bigint")
    sums = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return {(r.cluster, r.place if r.place < size else -1): int(r.total) for r in sums.collect()}


def _moved(centroids: Centroids, sums: dict[tuple[int, int], int]) -> Centroids:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    rows = centroids.rows.copy()
    for number in range(len(rows)):
        members = sums.get((number, -1), 0)
        if members:
            rows[number] = [sums[number, place] // members for place in range(rows.shape[1])]
    return Centroids(rows)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """`vec_id`, `cluster` and squared `distance` of every vector, with sums of its cluster.

    Components of `embedding` are scaled and rounded down to whole numbers.
    Vectors with another number of components than `size`, or with one that is
    null, infinite, not a number or beyond 2^27 when scaled, are left out.
    The first centroids are the vectors whose id, after the seed, has the least
    SHA-256; rows without an id come last, repeated ids in the order of their
    vectors. With fewer vectors than `clusters` each is a centroid; without any
    the result is empty. Repeated rows each count and are each returned.

    `cluster_inertia` is the distance summed over a cluster and `inertia` over
    all (null if a long can't hold them), `centroid_sha256` the digest of the
    centroid's components, joined by commas.
    """
    within = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < _LARGEST, F.lit(False)))
    usable = F.coalesce((F.size("embedding") == size) & within, F.lit(False))
    kept = vectors.filter(usable).select("vec_id", F.col("embedding").alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r.vector for r in kept.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()]
    totals_type = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    doc_type = dict(kept.dtypes)["vec_id"]
    if not first:
        empty = kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return empty.join(vectors.sparkSession.createDataFrame([], totals_type), "cluster").select(*_RESULT)

    centroids = Centroids(np.floor(np.array(first, float) * scale).astype(np.int64))
    for _ in range(rounds):
        centroids = _moved(centroids, _cluster_sums(kept, centroids, scale))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            found, distance = centroids.nearest(_scaled(batch.column("vector"), scale))
            columns = [batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    # checkpoint: vectors are measured once, for the rows and for their sums
    assigned = kept.mapInArrow(assign, f"vec_id {doc_type}, cluster int, distance bigint").checkpoint()
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    by_cluster = {r.cluster: int(r.total) for r in sums}

    def as_long(value: int) -> int | None:
        return value if value < 1 << 63 else None

    rows = [
        (
            number,
            as_long(total),
            as_long(sum(by_cluster.values())),
            hashlib.sha256(",".join(map(str, centroids.rows[number].tolist())).encode()).hexdigest(),
        )
        for number, total in by_cluster.items()
    ]
    totals = vectors.sparkSession.createDataFrame(rows, totals_type)  # one row per cluster
    return assigned.join(F.broadcast(totals), "cluster").select(*_RESULT)


_RESULT = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

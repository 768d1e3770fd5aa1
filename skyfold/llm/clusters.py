"""K-means over integer vectors, exact and the same on every run.

To find a vector's nearest centroid, no distances are compared. Each pair of centroids has a
plane halfway between them, and one linear test tells on which side a vector lies. The first
centroid plays the second, the winner the third, and so on, so k - 1 tests leave the nearest.
All numbers are integers, so a vector on a plane is recognised, and the smaller number wins.
"""

from __future__ import annotations

from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.memory import frees_memory, small_batches
from skyfold.llm.storage import stored

#: What a vector component is multiplied by before it is rounded down.
SCALE = 1024


def integer_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id`` and ``vector``, the components in steps of 1/1024, of all vectors of ``size`` finite components.

    Components so large that a squared distance may not fit into 64 bits raise an error.
    """
    largest = isqrt((1 << 62) // size) // 2
    x = F.col("embedding")

    def finite(value: Column) -> Column:
        return F.coalesce(F.abs(value.cast("double")) < float("inf"), F.lit(False))  # NaN is above infinity

    def step(value: Column) -> Column:
        scaled = F.floor(F.lit(float(SCALE)) * value.cast("double"))
        return F.when(F.abs(value.cast("double")) < largest / SCALE, scaled).otherwise(
            F.raise_error(F.lit(f"vector components must be below {largest // SCALE}")).cast("long")
        ).cast("int")

    return vectors.where((F.size(x) == size) & F.forall(x, finite)).select("vec_id", F.transform(x, step).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first; repeated ids by their components, null ids last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r.vector for r in rows], np.int64)


class Tournament:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        lengths = (centroids**2).sum(axis=1)
        # The later of two centroids is nearer if the vector's product with the normal exceeds the threshold.
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = lengths[None, :] - lengths[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's centroid and the squared distance to it."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival])
            winner[side > self.thresholds[winner, rival]] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def as_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1).astype(np.int64)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int], int]]:
    """For each centroid with vectors: their number, the sum of each component, and of the distances.

    Every task adds up its own vectors first, so a crowded cluster costs no more than others.
    """

    @frees_memory
    def run(batches):
        planes = Tournament(centroids)
        for batch in small_batches(batches, 10_000):
            matrix = as_matrix(batch.column(0))
            winner, distance = planes.nearest(matrix)
            met = np.unique(winner)
            of = [winner == c for c in met]
            values = [[np.count_nonzero(rows), *matrix[rows].sum(axis=0), distance[rows].sum()] for rows in of]
            yield pa.RecordBatch.from_arrays(
                [pa.array(met), pa.array([list(map(int, v)) for v in values], pa.list_(pa.int64()))], ["cluster", "sums"]
            )

    parts = vectors.select("vector").mapInArrow(run, "cluster long, sums array<long>")
    totals = (
        parts.select("cluster", F.posexplode("sums"))
        .groupBy("cluster", "pos")
        .agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total"))
        .orderBy("cluster", "pos")
    )
    found: dict[int, list[int]] = {}
    for row in totals.collect():  # one row for each centroid and component
        found.setdefault(row.cluster, []).append(int(row.total))
    return {c: (count, sums, distance) for c, (count, *sums, distance) in found.items()}


def cluster_vectors(vectors: DataFrame, size: int = 64, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors of another size, or with a component that is null or not
    finite, are left out; every other row gets a row, repeated ones too. With fewer vectors than
    ``clusters`` each starts a cluster of its own. In each round, centroids move to the mean of
    their vectors, rounded down; those without vectors stay. ``centroid_sha256`` identifies the
    final centroid: the hash of its components, joined by commas.
    """
    kept = stored(integer_vectors(vectors, size), "integer-vectors")
    centroids = first_centroids(kept, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        for c, (count, sums, _) in cluster_sums(kept, centroids).items():
            centroids[c] = [total // count for total in sums]

    inertia = {c: distance for c, (_, _, distance) in cluster_sums(kept, centroids).items()} if len(centroids) else {}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in sorted(inertia)]
    id_type = kept.schema["vec_id"].dataType.simpleString()

    @frees_memory
    def run(batches):
        planes = Tournament(centroids)
        for batch in small_batches(batches, 10_000):
            winner, distance = planes.nearest(as_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(winner.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    placed = kept.mapInArrow(run, f"vec_id {id_type}, cluster int, distance long")
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return placed.join(F.broadcast(vectors.sparkSession.createDataFrame(about, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

import math
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.errors import PySparkException

from skyfold.llm.clusters import Tournament, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, size, k, rounds):
    """K-means as its definition reads, one distance at a time."""
    kept = [(i, v) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in kept]
    start = sorted(kept, key=lambda r: (r[0] is None, sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in start]

    def assign():
        out = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((i, distances.index(min(distances)), min(distances), v))
        return out

    for _ in range(rounds):
        placed = assign()
        for c in range(len(centroids)):
            own = [v for _, cluster, _, v in placed if cluster == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    placed = assign()
    total = sum(p[2] for p in placed)
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, sum(p[2] for p in placed if p[1] == c), total, digest[c]) for i, c, d, _ in placed]


def rows_of(found):
    return sorted(map(repr, map(tuple, found)))


@pytest.mark.parametrize("n, size, k", [(300, 3, 8), (200, 2, 5), (3, 4, 8), (1, 2, 8)])
def test_equals_plain_k_means(spark, n, size, k):
    rng = random.Random(n)
    # Few different values, so vectors lie on the planes between centroids and centroids coincide.
    rows = [(i if i % 50 else None, [rng.choice([-0.5, -0.001, 0.0, 0.25, 0.5]) for _ in range(size)]) for i in range(n)]
    rows += [(1, rows[0][1])] * 3
    odd = [(900, None), (901, []), (902, [0.1] * (size + 1)), (903, [None] * size), (904, [math.nan] * size), (905, [math.inf] * size)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    assert rows_of(cluster_vectors(table, size, k, rounds=4).collect()) == rows_of(plain_clusters(rows, size, k, 4))


def test_tournament_finds_the_nearest():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-3, 4, (2000, 4)), rng.integers(-3, 4, (12, 4))
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    winner, distance = Tournament(centroids).nearest(vectors)
    assert (winner == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_no_vectors(spark):
    found = cluster_vectors(spark.createDataFrame([(1, None, "x")], SCHEMA))
    assert found.collect() == [] and found.columns[:3] == ["vec_id", "cluster", "distance"]


def test_components_too_large_for_exact_distances_raise(spark):
    with pytest.raises(PySparkException, match="components must be below"):
        cluster_vectors(spark.createDataFrame([(1, [3e38, 0.0], "x")], SCHEMA), size=2)

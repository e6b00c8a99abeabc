"""Clusters against measuring every vector and centroid; the vectors are made up for the test."""

from hashlib import sha256

import numpy as np
import pytest

from matchday.llm.clustering import Centroids, cluster_vectors


def plain_clusters(vectors, clusters, rounds, seed=2, scale=256):
    """By id: cluster, distance, both sums and the centroid's digest."""
    whole = {i: [int(np.floor(float(x) * scale)) for x in v] for i, v in vectors}
    first = sorted(whole, key=lambda i: sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centroids = [whole[i] for i in first]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for vector in whole.values():
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: nearest(v) for i, v in whole.items()}
    inertia = [sum(d for d, k in found.values() if k == number) for number in range(len(centroids))]
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, k, d, inertia[k], sum(inertia), digest[k]) for i, (d, k) in found.items()}


@pytest.mark.parametrize("clusters", [1, 12, 500])
def test_clusters_equal_measuring_all(spark, clusters):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(i % 5, 1, 8) * (1 + i % 3)).tolist()) for i in range(300)]
    rows += [(i, [0.5] * 8) for i in range(300, 340)] + [(i, [-0.0039] * 8) for i in range(340, 343)]
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [1.0] * 7 + [None]), (904, [1.0] * 7 + [float("nan")])]
    odd += [(905, [1.0] * 7 + [float("inf")]), (906, [1e9] * 8)]
    table = spark.createDataFrame([(i, v, "c") for i, v in rows + odd], "vec_id bigint, embedding array<double>, cluster string")
    got = cluster_vectors(table, clusters, rounds=3, size=8).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == plain_clusters(rows, clusters, rounds=3)


def test_search_finds_the_smallest_number_of_equally_near_centroids():
    rng = np.random.default_rng(1)
    centroids = Centroids(rng.integers(-3, 3, (50, 4)))
    vectors = rng.integers(-4, 4, (2000, 4))
    distances = ((vectors[:, None] - centroids.rows) ** 2).sum(2)
    found, distance = centroids.nearest(vectors)
    assert (found == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_repeated_and_missing_ids(spark):
    rows = [(None, [1.0, 1.0]), (7, [1.0, 1.0]), (7, [1.0, 1.0]), (7, [9.0, 9.0])]
    got = cluster_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<float>"), 3, 2, size=2).collect()
    assert len(got) == 4 and {r.inertia for r in got} == {0}


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    got = cluster_vectors(empty)
    assert got.collect() == [] and got.columns[:3] == ["vec_id", "cluster", "distance"]

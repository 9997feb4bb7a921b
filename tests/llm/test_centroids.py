"""Clusters of made-up vectors against plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from strata.llm import centroids

SCHEMA = "vec_id long, embedding array<float>"


def expected(rows, clusters, rounds, dims):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[v for _, v in kept if nearest(v)[1] == k] for k in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return sorted(((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), key=str), centres


def test_nearest_centroid_is_exact_and_ties_go_to_the_smaller_number():
    rng = np.random.default_rng(1)
    for dims, count in ((1, 1), (2, 7), (5, 12)):
        vectors, centres = rng.integers(-4, 5, (300, dims)), rng.integers(-4, 5, (count, dims))
        apart = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        number, distance = centroids.nearest_centroids(vectors, centres)
        assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters_follow_plain_python(spark):
    rng = random.Random(5)
    # Multiples of 1/8 are the same number as float and double.
    rows = [(k, [rng.randint(-12, 12) / 8 for _ in range(3)]) for k in range(60)]
    rows += [rows[7], rows[7], (None, [0.5, 0.5, 0.5]), (90, None), (91, []), (92, [1.0, None, 0.0]), (93, [float("nan"), 0.0, 0.0]), (94, [float("inf"), 0.0, 0.0]), (95, [1.0] * 4)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumns({c: F.lit("extra") for c in ("cluster", "distance", "n", "total")})
    found, centres = centroids.cluster_vectors(table, clusters=6, rounds=3, dims=3)
    wanted, wanted_centres = expected(rows, 6, 3, 3)
    assert sorted((tuple(r) for r in found.collect()), key=str) == wanted
    assert centres.tolist() == wanted_centres
    sums = centroids.with_inertia(found).collect()
    assert {r.inertia for r in sums} == {sum(d for _, _, d in wanted)}
    assert all(r.cluster_inertia == sum(d for _, k, d in wanted if k == r.cluster) for r in sums)


def test_few_vectors_and_none(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], SCHEMA)
    assert {r.distance for r in centroids.cluster_vectors(two, dims=2)[0].collect()} == {0}
    none = centroids.cluster_vectors(two.limit(0), dims=2)[0]
    assert centroids.with_inertia(none).count() == 0


def test_huge_components_end_at_the_limit(spark):
    found = centroids.cluster_vectors(spark.createDataFrame([(1, [3e38, -3e38]), (2, [0.0, 0.0])], SCHEMA), clusters=1, rounds=0, dims=2)[0]
    assert max(r.distance for r in found.collect()) == 2 * centroids.LARGEST**2

"""Clusters of vectors around centroids, with nearest centroids found by the threshold algorithm.

For every dimension the centroids are sorted by their value. A vector starts at its own value in
each list and walks outward, one centroid a step; each centroid it meets is measured exactly.
What it has not met yet is at least as far away as the last gaps of all lists together, so the
walk ends once that bound is larger than the best exact distance.

Components are whole numbers (scaled and rounded down), so sums, centroids and distances are
exact and do not depend on how the vectors are dealt over tasks. Only centroids and one sum per
cluster pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import scratch_dir, ship_package

#: Vectors measured at once.
ROWS = 1024
#: Components end here, so that squared distances of up to 512 dimensions fit into 64 bits.
LARGEST = 1 << 26
FAR = 1 << 29


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller one of equals) and their squared distance."""
    count, dims = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable").T
    # A value far outside closes each list at both ends.
    ends = np.full((dims, 1), FAR)
    values = np.concatenate([-ends, np.take_along_axis(centroids.T, order, axis=1), ends], axis=1)
    numbers = np.pad(order, ((0, 0), (1, 1)))
    dim = np.arange(dims)
    distance = np.full((len(vectors), count), np.iinfo(np.int64).max)
    above = np.stack([np.searchsorted(values[d], vectors[:, d]) for d in dim], axis=1) if len(vectors) else np.zeros((0, dims), np.int64)
    below, walking = above - 1, np.arange(len(vectors))
    for _ in range(count):
        here = vectors[walking]
        down, up = here - values[dim, below], values[dim, above] - here
        lower = down <= up
        met = np.zeros((len(walking), count), bool)
        met[np.arange(len(walking))[:, None], numbers[dim, np.where(lower, below, above)]] = True
        row, number = np.nonzero(met & (distance[walking] == np.iinfo(np.int64).max))
        apart = here[row] - centroids[number]
        distance[walking[row], number] = np.einsum("ij,ij->i", apart, apart)
        gap = np.minimum(down, up)
        going = np.einsum("ij,ij->i", gap, gap) <= distance[walking].min(axis=1)
        if not going.any():
            break
        walking, lower = walking[going], lower[going]
        below, above = below[going] - lower, above[going] + ~lower
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(vectors)), nearest]


def whole_components(vectors: DataFrame, column: str, dims: int, scale: int) -> DataFrame:
    """``vectors`` with ``column`` as floor(scale * component); rows without ``dims`` finite numbers go."""
    finite = F.forall(F.col(column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(column, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int"))
    typed = vectors.withColumn(column, F.col(column).cast("array<double>"))
    return typed.where((F.size(column) == dims) & F.coalesce(finite, F.lit(False))).withColumn(column, scaled)


def _matrices(batches: Iterator[pa.RecordBatch], column: str, dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column(column).flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: str = "2:") -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance), centroids) for ``vectors`` with vec_id and embedding.

    The first centroids are the vectors whose seeded id has the smallest SHA-256 (equal ids: the
    smaller vector first; without an id: last). Each round moves every centroid that has vectors
    to their mean, rounded down; the others stay. Distances are squared and in scaled units.
    Vectors of another length, or with a null or non-finite component, have no row; repeated
    rows each have one. Components end at 2**26 scaled units. With fewer vectors than
    ``clusters`` each is a centroid; without any, the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    path = f"{scratch_dir(spark, 'vectors')}/whole"
    whole_components(vectors.select(F.col("vec_id").cast("long"), "embedding"), "embedding", dims, scale).write.parquet(path)
    kept = spark.read.parquet(path)
    drawn = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "embedding").limit(clusters).select("embedding").toArrow()
    centroids = np.array(first.column("embedding").to_pylist(), np.int64).reshape(-1, dims)

    def sums(centroids: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, matrix in _matrices(batches, "embedding", dims):
                cluster = nearest_centroids(matrix, centroids)[0]
                np.add.at(total, cluster, matrix)
                n += np.bincount(cluster, minlength=len(n))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * dims, pa.int32()), pa.array(total.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n)), pa.int32()), pa.array(n), lists], ["cluster", "n", "total"])

        return add

    for _ in range(rounds if len(centroids) else 0):
        parts = kept.select("embedding").mapInArrow(sums(centroids), "cluster int, n long, total array<long>").where("n > 0")
        each = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[d]) for d in range(dims))).alias("total"))
        moved = each.toArrow()
        centroids = centroids.copy()
        totals = np.array(moved.column("total").to_pylist(), np.int64).reshape(-1, dims)
        centroids[moved.column("cluster").to_numpy()] = totals // moved.column("n").to_numpy()[:, None]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _matrices(batches, "embedding", dims):
            cluster, distance = nearest_centroids(matrix, centroids)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return kept.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def with_inertia(assigned: DataFrame) -> DataFrame:
    """``assigned`` with the distances summed over each cluster (cluster_inertia) and over all (inertia)."""
    each = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row a cluster: small enough to go with every task.
    found = each.toArrow().to_pylist()
    total = sum(row["cluster_inertia"] for row in found)
    known = assigned.sparkSession.createDataFrame([(r["cluster"], r["cluster_inertia"], total) for r in found], "cluster int, cluster_inertia long, inertia long")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia")

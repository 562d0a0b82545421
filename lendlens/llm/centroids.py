"""Cluster vectors around centroids in exact whole numbers.

Distances from a vector to a few pivots fix it as the apex of a simplex over
them. The apexes are worked out once and stored with the vectors. Between two
apexes the distance is a lower bound of the true one, and the distance with
one of them mirrored at the base an upper bound, so most centroids of a round
are ruled out in a few dimensions. Those that may be nearest are compared
exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.session import reliable_checkpoint

DIMENSIONS = 64
SCALE = 64
LARGEST = 1 << 27  # of a scaled component: squared distances still fit in 64 bits
CLUSTERS = 16
ROUNDS = 3
PIVOTS = 8
SLACK = 1e-5  # relative; far above the rounding of stored apexes


class Simplex:
    """Pivots, the first of them at the origin, and the coordinates that their distances give any point."""

    def __init__(self, points: np.ndarray, size: int = PIVOTS):
        """Take up to size of the points, leaving out those that lie close to the span of the ones before."""
        self.pivots, self.vertices = points[:1].astype(float), np.zeros((0, 0))
        for point in points[1:]:
            (apex,) = self.apexes(point[None])
            if len(self.pivots) < size and apex[-1] > 0.05 * np.linalg.norm(apex):
                self.pivots = np.vstack([self.pivots, point])
                self.vertices = np.vstack([np.pad(self.vertices, ((0, 0), (0, 1))), apex])

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates of points from their distances to the pivots; the last one is the height over the base."""
        points = points.astype(float)
        squares = (points ** 2).sum(1)[:, None] + (self.pivots ** 2).sum(1) - 2 * points @ self.pivots.T
        base = np.linalg.solve(self.vertices, (squares[:, :1] + (self.vertices ** 2).sum(1) - squares[:, 1:]).T / 2).T
        return np.column_stack([base, np.sqrt(np.maximum(squares[:, 0] - (base ** 2).sum(1), 0))])


def possible_nearest(apexes: np.ndarray, centroid_apexes: np.ndarray) -> np.ndarray:
    """For each vector and centroid, whether its bounds let the centroid be the nearest."""
    square, own = (apexes ** 2).sum(1)[:, None], (centroid_apexes ** 2).sum(1)
    lower = square + own - 2 * apexes @ centroid_apexes.T
    upper = lower + 4 * apexes[:, -1:] * centroid_apexes[:, -1]
    return lower <= upper.min(1, keepdims=True) + SLACK * (1 + square + own.max())


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equals, and the squared distance to it."""
    cluster = np.zeros(len(vectors), np.int32)
    distance = np.full(len(vectors), np.iinfo(np.int64).max)
    for number, rows in enumerate(possible_nearest(apexes, centroid_apexes).T):
        rows = np.flatnonzero(rows)
        gap = vectors[rows] - centroids[number]
        own = np.einsum("ij,ij->i", gap, gap)
        closer = own < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = number, own[closer]
    return cluster, distance


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


class Clustering:
    """Centroids of one round, and what a task does with them."""

    def __init__(self, simplex: Simplex, centroids: np.ndarray):
        self.centroids, self.apexes = centroids, simplex.apexes(centroids)

    def _nearest(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _matrix(batch.column("components"), np.int64)
        return vectors, *nearest(vectors, _matrix(batch.column("apex"), np.float64), self.centroids, self.apexes)

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = self._nearest(batch)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per cluster for the whole task: how many vectors, and their sum."""
        counts, sums = np.zeros(len(self.centroids), np.int64), np.zeros_like(self.centroids)
        for batch in batches:
            if batch.num_rows:
                vectors, cluster, _ = self._nearest(batch)
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                sums[found] += np.add.reduceat(vectors[order], first)
                counts += np.bincount(cluster, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts), dtype=np.int32)), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "members", "sums"])


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and the components floor(scale * x) of every vector that has all of them.

    Vectors of another length go, and those with a component that is null, not
    finite, or so large that squared distances would not fit in 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    return (vectors.select("vec_id", scaled.alias("scaled"))
            .where((F.size("scaled") == dimensions) & F.forall("scaled", lambda x: F.abs(x) < LARGEST))
            .select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("components")))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The cluster and squared distance of every whole vector, and the final centroids.

    vectors needs vec_id and embedding; other columns are ignored. The first
    centroids are the vectors whose ids have the smallest hashes, fewer if
    there are not enough. Each round moves a centroid to the floor of the mean
    of its vectors; one without vectors stays. Equally near centroids: the
    smaller number wins. Repeated rows count as often as they come, a null id
    stays null, and without any whole vector the result is empty.
    """
    whole = whole_vectors(vectors, dimensions, scale)
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(digest, "components").limit(clusters).collect()
    if not first:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dimensions), np.int64)
    centroids = np.array([r["components"] for r in first], np.int64)
    simplex = Simplex(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(_matrix(batch.column("components"), np.int64)).astype(np.float32)
                ends = pa.array(np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(apexes.ravel()))],
                                                 [*batch.schema.names, "apex"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    stored = reliable_checkpoint(whole.mapInArrow(project, f"vec_id {kind}, components array<int>, apex array<float>"))
    for _ in range(rounds):
        parts = stored.select("components", "apex").mapInArrow(Clustering(simplex, centroids).add_up, "cluster int, members long, sums array<long>")
        total = [F.sum(F.col("sums")[i]).alias(str(i)) for i in range(dimensions)]
        centroids = centroids.copy()
        for number, members, *sums in parts.groupBy("cluster").agg(F.sum("members"), *total).where("`sum(members)` > 0").collect():
            centroids[number] = np.array(sums, np.int64) // members
    return stored.mapInArrow(Clustering(simplex, centroids).assign, f"vec_id {kind}, cluster int, distance long"), centroids


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of the embeddings table, with the inertia and a digest of the centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    assigned = reliable_checkpoint(assigned)
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(n, inertia.get(n, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for n, c in enumerate(centroids.tolist())]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

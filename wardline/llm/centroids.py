"""Clustering of vectors around centroids, in whole numbers, with few full distances.

Components become integers first, so distances, sums and the centroids
themselves are exact, and the result does not depend on how Spark deals the rows.

Vectors are rotated onto the main directions of the data. Each keeps its leading
coordinates there and the length of what they leave out. For a vector and a
centroid, the squared distance of the leading coordinates plus the squared
difference of the two remaining lengths is never more than their full squared
distance. Centroids that this bound puts further away than the nearest one found
so far are passed over; the others are measured in full, in integers.

The rotation is learned from ``SAMPLE`` vectors. Any rotation gives the same
clusters; a good one leaves fewer centroids to measure.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.vectors import LARGEST, lists, matrix, measurable, whole_numbers
from wardline.session import cut_lineage
from wardline.sources.tables import scan_table

WIDTH = 64
CLUSTERS = 40
ROUNDS = 5
#: Leading coordinates kept of each rotated vector.
LEADING = 16
#: Vectors that the rotation is learned from.
SAMPLE = 4096
#: Share of the squared lengths by which rounding could lift a bound.
_ROUNDING = 1e-5

_PREPARED = "vec_id long, components array<long>, leading array<double>, rest double"
_RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
           "centroid_sha256 string")


@dataclass(frozen=True)
class Rotation:
    """Main directions of the data around its middle."""

    middle: np.ndarray
    directions: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, leading: int = LEADING) -> Rotation:
        middle = sample.mean(axis=0)
        _, vectors = np.linalg.eigh(np.cov(sample, rowvar=False, bias=True).reshape(2 * sample.shape[1:]))
        return cls(middle, vectors[:, ::-1][:, :leading])

    def apply(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each row and the length of the rest."""
        moved = rows - self.middle
        leading = moved @ self.directions
        rest = (moved ** 2).sum(axis=1) - (leading ** 2).sum(axis=1)
        return leading, np.sqrt(np.maximum(rest, 0))


def nearest(rows: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid (the smaller of equal ones) and the squared distance."""
    other, other_rest = rotation.apply(centroids.astype(np.float64))
    size = (leading ** 2).sum(axis=1) + rest ** 2
    other_size = (other ** 2).sum(axis=1) + other_rest ** 2
    total = size[:, None] + other_size
    bound = total - 2 * (leading @ other.T + np.outer(rest, other_rest)) - _ROUNDING * (total + 1)
    cluster = bound.argmin(axis=1)
    distance = ((rows - centroids[cluster]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        near = np.flatnonzero((bound[:, number] <= distance) & (cluster != number))
        measured = ((rows[near] - centroid) ** 2).sum(axis=1)
        closer = (measured < distance[near]) | ((measured == distance[near]) & (number < cluster[near]))
        cluster[near[closer]] = number
        distance[near[closer]] = measured[closer]
    return cluster, distance


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    width: int = WIDTH, seed: int = 2) -> DataFrame:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``).

    Vectors that are null, hold a null or non-finite component, or do not have
    ``width`` components are left out, and so are those with a component of
    ``LARGEST`` or more in size, whose distances need more than 64 bits. The
    first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; rows without an id come last there. Repeated rows
    count as often as they stand in the table. With fewer vectors than
    ``clusters`` each is a centroid; an empty table gives an empty result.

    Returns for each vector its ``cluster``, squared ``distance``, the sum of
    distances in its cluster and over all, and the SHA-256 of its centroid's
    components, joined by commas.
    """
    spark = vectors.sparkSession
    kept = (vectors.select(F.col("vec_id").cast("long"), "embedding")
            .where(measurable("embedding", LARGEST) & (F.size("embedding") == width)))
    sample = kept.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], _RESULT)
    rotation = Rotation.learn(whole_numbers(matrix(sample["embedding"])).astype(np.float64))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "embedding").limit(clusters).select("embedding").toArrow()
    centroids = whole_numbers(matrix(first["embedding"]))

    prepared = cut_lineage(kept.mapInArrow(_prepare(rotation), _PREPARED))
    for _ in range(rounds):
        sums = (prepared.mapInArrow(_sum_up(centroids, rotation), "cluster int, n long, total array<long>")
                .groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)]))
        for cluster, n, *total in sums.collect():  # one row per centroid
            centroids[cluster] = [t // n for t in total]

    placed = cut_lineage(prepared.mapInArrow(_assign(centroids, rotation), "vec_id long, cluster int, distance long"))
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), _digest(centroids[c])) for c in sorted(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(*[f.split()[0] for f in _RESULT.split(", ")])


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def _prepare(rotation: Rotation):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = whole_numbers(matrix(batch.column("embedding")))
                leading, rest = rotation.apply(rows.astype(np.float64))
                yield pa.record_batch({"vec_id": batch.column("vec_id"), "components": lists(rows),
                                       "leading": lists(leading), "rest": rest})
    return run


def _found(batch: pa.RecordBatch, centroids: np.ndarray,
           rotation: Rotation) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = matrix(batch.column("components")).astype(np.int64)
    return rows, *nearest(rows, matrix(batch.column("leading")),
                          batch.column("rest").to_numpy(), centroids, rotation)


def _sum_up(centroids: np.ndarray, rotation: Rotation):
    """One row per centroid and task: how many vectors are nearest to it and their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), dtype=np.int64)
        total = np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                rows, cluster, _ = _found(batch, centroids, rotation)
                count += np.bincount(cluster, minlength=len(centroids))
                np.add.at(total, cluster, rows)
        used = np.flatnonzero(count)
        yield pa.record_batch({"cluster": used.astype(np.int32), "n": count[used], "total": lists(total[used])})
    return run


def _assign(centroids: np.ndarray, rotation: Rotation):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = _found(batch, centroids, rotation)
                yield pa.record_batch({"vec_id": batch.column("vec_id"),
                                       "cluster": cluster.astype(np.int32), "distance": distance})
    return run


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of all vectors of ``embeddings`` under ``root``."""
    return cluster_vectors(scan_table(spark, root, "embeddings", ["vec_id", "embedding"]))

"""Clusters of vectors around centroids, computed on small integers.

Vectors are first rounded down to whole steps, so that each dimension holds few
different values.  In every round the squared differences between each occurring
value and each centroid are tabulated per dimension; a vector's distances are
then table rows, gathered and added up.  All sums are exact: runs agree to the
last digit however Spark deals out the rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm.arrays import is_finite, matrix, steps, summed
from delaylake.session import cut_lineage

CLUSTERS, ROUNDS, DIMENSIONS, STEPS_PER_UNIT, SEED = 40, 5, 64, 256, 2


def stepped_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, x): the finite vectors with ``dimensions`` entries, as whole steps.

    Vectors that are NULL, of another length or not finite are left out.  Entries
    beyond half a million in size count as half a million.
    """
    usable = (F.size("embedding") == dimensions) & is_finite(F.col("embedding"))
    return vectors.where(usable).select("vec_id", steps(F.col("embedding"), STEPS_PER_UNIT).alias("x"))


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row (the smaller number at equal distance) and its squared distance."""
    distance = np.zeros((len(x), len(centroids)), np.int64)
    gathered = np.empty_like(distance)
    for column, centres in zip(x.T, centroids.T):
        values, at = np.unique(column, return_inverse=True)
        table = np.square(values.astype(np.int64)[:, None] - centres)
        distance += np.take(table, at, axis=0, out=gathered, mode="clip")
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(x)), best]


def first_centroids(rows: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; fewer rows give fewer centroids."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = rows.orderBy(digest.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    return np.array([r.x for r in chosen], dtype=np.int64)


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    k, width = centroids.shape

    def members(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch.column("x"), width)
        belongs = nearest(x, centroids)[0][:, None] == np.arange(k)
        # Whole numbers below 2**53: the product is exact.
        sums = belongs.T.astype(np.float64) @ x.astype(np.float64)
        return np.column_stack([sums, belongs.sum(axis=0)]).astype(np.int64).ravel()

    total = summed(rows.select("x"), members, whole=True).reshape(k, width + 1)
    means = [[s // t[-1] for s in t[:-1]] if t[-1] else old for t, old in zip(total.tolist(), centroids.tolist())]
    return np.array(means, dtype=np.int64)


def fitted_centroids(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    centroids = first_centroids(rows, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(rows, centroids)
    return centroids


def assigned(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance): every vector with its nearest centroid."""

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                best, distance = nearest(matrix(batch.column("x"), centroids.shape[1]), centroids)
                columns = [batch.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(place, "vec_id long, cluster int, distance long")


def clustered_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Every usable vector with its cluster, the spread of that cluster and of all, and the centroid's digest.

    Columns: vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256.  Repeated rows are clustered like any others; a table
    without a usable vector gives no rows.  Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = cut_lineage(stepped_vectors(vectors))  # read once in every round
    centroids = fitted_centroids(rows, clusters, rounds)
    if not len(centroids):
        return assigned(rows, np.zeros((1, DIMENSIONS), np.int64)).selectExpr(
            "*", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    placed = cut_lineage(assigned(rows, centroids))
    spread = dict(placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(k, int(s), int(sum(spread.values())), digests[k]) for k, s in spread.items()]
    per_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster, so it always fits every task.
    return placed.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

"""Whitened vectors: uncorrelated components of unit variance, the strongest first.

Equal vectors are grouped, and their count is the weight of the one that stands
for them: in the mean, in the covariance and, at the end, for all rows that get
its components.  A table full of copies costs no more than its different vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm.arrays import is_finite, matrix, steps, summed
from delaylake.session import cut_lineage

STEPS_PER_UNIT, OFFSET, COMPONENTS = 64, 1_000_000, 32
ROWS_PER_COPY = 10_000
# Directions with less than this share of the largest variance only hold rounding errors.
LEAST_SHARE = 1e-12


def stepped_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): the finite vectors as whole numbers around ``OFFSET``; NULL and other vectors are left out."""
    usable = vectors.where(is_finite(F.col("embedding")) & (F.size("embedding") > 0))
    return usable.select(F.col("vec_id").cast("long"), steps(F.col("embedding"), STEPS_PER_UNIT, OFFSET).alias("x"))


@dataclass
class Whitening:
    """What turns a vector into its components; ``rows`` is the number of vectors it was fitted on."""

    rows: int
    sums: np.ndarray  # exact, per dimension
    axes: np.ndarray  # dimensions x components, scaled to unit variance
    explained: np.ndarray  # share of the variance, per component
    identity_error: float

    @property
    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and what is left of it, which keeps all digits of small differences."""
        whole = self.sums // self.rows
        return whole.astype(np.int64), ((self.sums - whole * self.rows) / self.rows).astype(np.float64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = self.centre
        return (x - whole) - rest

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The sum of ``(rows * x - sums) ** 2`` over the dimensions, exact; None beyond 64 bits."""
        whole, _ = self.centre
        apart = (x - whole) * self.rows - (self.sums - whole.astype(object) * self.rows).astype(np.int64)
        if float(np.abs(apart).max()) ** 2 * x.shape[1] < 2**62:
            return np.square(apart).sum(axis=1).tolist()
        exact = [sum(v * v for v in row) for row in apart.tolist()]
        return [v if v < 2**63 else None for v in exact]


def fitted(distinct: DataFrame, dimensions: int, components: int = COMPONENTS) -> Whitening:
    """Fit on ``distinct(x, copies)``, each vector weighing as much as it has copies."""

    def weighted_sums(batch: pa.RecordBatch) -> np.ndarray:
        copies = batch.column("copies").to_numpy()
        return np.append(copies @ matrix(batch.column("x"), dimensions).astype(np.int64), copies.sum())

    *sums, rows = summed(distinct, weighted_sums, whole=True)
    fit = Whitening(rows, np.array(sums, dtype=object), np.zeros((0, 0)), np.zeros(0), 0.0)

    def weighted_products(batch: pa.RecordBatch) -> np.ndarray:
        x = fit.centred(matrix(batch.column("x"), dimensions))
        return ((x * batch.column("copies").to_numpy()[:, None]).T @ x).ravel()

    covariance = summed(distinct, weighted_products, whole=False).reshape(dimensions, dimensions) / rows
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    strongest = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > LEAST_SHARE * variances.max()]
    fit.axes = directions[:, strongest] / np.sqrt(variances[strongest])
    fit.explained = variances[strongest] / np.trace(covariance) if strongest else np.zeros(0)
    error = fit.axes.T @ covariance @ fit.axes - np.eye(len(strongest))
    fit.identity_error = float(np.abs(error).max()) if strongest else 0.0
    return fit


def components_of(distinct: DataFrame, fit: Whitening) -> DataFrame:
    """(x, copies, deviation, whitened): the components of each different vector, computed once."""

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"), len(fit.sums))
                whitened = fit.centred(x) @ fit.axes
                offsets = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
                arrays = pa.ListArray.from_arrays(offsets, whitened.ravel())
                columns = [batch.column("x"), batch.column("copies"), pa.array(fit.deviation(x), pa.int64()), arrays]
                yield pa.RecordBatch.from_arrays(columns, ["x", "copies", "deviation", "whitened"])

    return distinct.mapInArrow(project, "x array<int>, copies long, deviation long, whitened array<double>")


def joined_back(rows: DataFrame, distinct: DataFrame, projected: DataFrame, total: int) -> DataFrame:
    """Every row with the components of its vector, which ``projected`` has for each of ``distinct``.

    A vector with very many copies is repeated under several keys, and its rows
    are dealt over them, so that no task gets all of them.  Those vectors are few:
    each holds over a thousandth of all rows.
    """
    parts = F.when(F.col("copies") * 1000 > total, F.ceil(F.col("copies") / ROWS_PER_COPY)).otherwise(1).cast("int")
    heavy = distinct.select("x", parts.alias("_parts")).where("_parts > 1")
    dealt = rows.join(F.broadcast(heavy), "x", "left")
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64("vec_id"), F.coalesce("_parts", F.lit(1))).cast("int")).drop("_parts")
    repeated = projected.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(repeated, ["x", "_part"])


def whitened_rows(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Vectors of different lengths, as of several models, are fitted apart.
    Directions without variance have no component, so vectors that are all equal
    give no rows, and neither does an empty table.  Repeated rows count and
    return as often as they occur.  Other columns are not read.
    """
    rows = cut_lineage(stepped_vectors(vectors))
    lengths = sorted(r[0] for r in rows.select(F.size("x")).distinct().collect())
    found = rows.sparkSession.createDataFrame(
        [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    for length in lengths:
        same = rows.where(F.size("x") == length)
        distinct = cut_lineage(same.groupBy("x").agg(F.count(F.lit(1)).alias("copies")))
        fit = fitted(distinct, length, components)
        if not len(fit.explained):
            continue
        shares = F.array(*[F.lit(float(e)) for e in fit.explained])
        joined = joined_back(same, distinct, components_of(distinct, fit), fit.rows)
        found = found.unionAll(joined.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, F.col("at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error")))
    return found

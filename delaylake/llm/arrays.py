"""Vectors as numpy matrices inside tasks, and sums over all tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that is not NULL and holds neither NULL, NaN nor infinite entries."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def steps(vector: Column, per_unit: int, offset: int = 0, limit: int = 2**27) -> Column:
    """Each entry as the integer ``floor(per_unit * entry) + offset``.

    Integers beyond ``limit`` in size, before the offset, count as the limit, so
    that squares and sums of them fit 64 bits.
    """
    def step(c: Column) -> Column:
        scaled = F.least(F.greatest(c.cast("double") * per_unit, F.lit(-float(limit))), F.lit(float(limit)))
        return (F.floor(scaled) + offset).cast("int")

    return F.transform(vector, step)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long arrays as a matrix with one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], whole: bool) -> np.ndarray | None:
    """The sum of ``measure(batch)``, an array of fixed length, over all rows; None without rows.

    Every task adds up its own batches, and Spark adds up the tasks' arrays
    entry by entry.  ``whole`` numbers are added exactly and come as Python ints.
    """
    kind, exact = (pa.int64(), "decimal(38,0)") if whole else (pa.float64(), "double")

    def one_array(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                total = measure(batch) if total is None else total + measure(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total, kind)], ["at", "value"])

    entries = rows.mapInArrow(one_array, f"at long, value {'long' if whole else 'double'}")
    found = dict(entries.groupBy("at").agg(F.sum(F.col("value").cast(exact))).collect())
    if not found:
        return None
    values = [found[i] for i in range(len(found))]
    return np.array([int(v) for v in values], dtype=object) if whole else np.array(values)

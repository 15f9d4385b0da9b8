"""Table writers with the rerun rules of the preparation jobs.

* ``append_pending``: per-train tables; a train already present is never
  rewritten or duplicated, so a rerun adds nothing.
* ``write_once``: write only when the target holds no committed table and there are rows.
* ``overwrite``: replace a final table in full and count the rows written.

Tables that grow by merges are in ``versions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylake.schemas import schema
from delaylake.session import cut_lineage, path_exists

# What one task writes of per-train tables at most, roughly.
TASK_ROWS = 2_000_000
TASK_TRAINS = 100


def has_output(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed table."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table with a declared schema (partition columns stay as declared)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def finished_path(path: str) -> str:
    """The list of trains whose rows at ``path`` are complete."""
    return f"{path.rstrip('/')}_finished"


def present_trains(spark: SparkSession, path: str) -> DataFrame:
    """Distinct train numbers completely written to a per-train table."""
    return read_output(spark, finished_path(path), schema("train_no string")).select("train_no").distinct()


def append_pending(spark: SparkSession, rows: DataFrame, path: str, order: list[str] | None = None) -> None:
    """Append rows of trains not yet in the table at ``path``, one folder per train.

    A train counts as present once it is listed as finished, which happens after
    its rows are committed; one left short by an interrupted run is replaced.
    Rows are range-partitioned on (train_no, *order) before writing: a very
    busy train is cut into several tasks along ``order``, while small trains
    share a task, so files stay few and large.  Opening a folder takes longer than
    writing a small train's rows, so the tasks are counted by trains as well as rows.
    """
    pending = rows.join(present_trains(spark, path), "train_no", "left_anti")
    keys = ["train_no"] + (order or [])
    pending = cut_lineage(pending)
    size = pending.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("train_no").alias("trains")).first()
    tasks = 1 + max(size.rows // TASK_ROWS, size.trains // TASK_TRAINS)
    ranged = pending.repartitionByRange(tasks, *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    ranged.partitionBy("train_no").parquet(path)
    pending.select("train_no").distinct().write.mode("append").parquet(finished_path(path))


def append_new(rows: DataFrame, path: str) -> None:
    """Append those of ``rows`` that the table at ``path`` does not hold yet, each once."""
    held = cut_lineage(read_output(rows.sparkSession, path, rows.schema))
    rows.exceptAll(held).write.mode("append").parquet(path)


def write_once(rows: DataFrame, path: str) -> bool:
    """Write ``rows`` unless the target holds a committed table or there is no row.

    What an interrupted write left behind is replaced.
    """
    spark = rows.sparkSession
    if has_output(spark, path) or rows.isEmpty():
        return False
    rows.write.mode("overwrite").parquet(path)
    return True


def overwrite(rows: DataFrame, path: str, fmt: str = "parquet", rename: dict | None = None) -> int:
    """Replace the table at ``path`` in full; returns the number of rows written."""
    out = rows
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    obs = Observation("rows_written")
    out = out.observe(obs, F.count(F.lit(1)).alias("n"))
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return int(obs.get["n"])

"""Session helpers: table loading and work folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the landing tables this library reads.
LANDING_TABLES = (
    "page_fetches",
    "weather_responses",
    "catalog_files",
    "station_features",
    "csv_landing",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cluster's cores when they arrive in fewer partitions.

    Landed pages are CPU-heavy to parse but may come as a few large files (a
    single row group cannot be split by the reader).  Large inputs already
    have more partitions than cores and pass through untouched.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Jobs write their own tables below it so that lost executors
    never take intermediate results with them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder such as "
                "an object-store prefix before running jobs that write tables"
            )
        # A single-machine session has one file system, so a local folder is shared;
        # the context remembers it for later calls.
        path = tempfile.mkdtemp(prefix="delaylake-checkpoint-")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/delaylake/{label}-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """Tables that one job writes for its own use, each kept only as long as the job needs it.

    They lie under the checkpoint root, so lost executors take nothing with
    them.  The shuffle files behind a table are removed once it is written:
    a job of many steps then needs the disk of its largest step, not of all.
    """

    SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written as table ``name`` and read back."""
        path = fresh_dir(self.spark, name)
        before = self.spark.conf.get(self.SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(self.SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(self.SHUFFLE_CLEANUP, before)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Delete tables that this object wrote; nothing may read them afterwards."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(conf).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder (never executor-local)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file-system path exists (works for any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))

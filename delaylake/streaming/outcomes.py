"""Running counts of page fetch outcomes per fetch day, late rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.schemas import schema
from delaylake.sinks import tables
from delaylake.sources import pages as page_source
from delaylake.streaming.common import add_batch, landing_stream, run_available
from delaylake.streaming.pages import PAGE_FETCHES

SEEN = schema("fetch_id bigint, outcome string, day date")
COUNTS = schema("ok bigint, redirect bigint, failed bigint, day date")


def _count_batch(out_dir: str):
    seen_path, counts_path = f"{out_dir}/seen", f"{out_dir}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        utc_day = F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone()))
        fetches = batch.select(
            "fetch_id", page_source.outcome(F.col("status")).alias("outcome"), utc_day.alias("day")
        ).repartition("day").dropDuplicates(["day", "fetch_id"])
        add_batch(fetches, seen_path, batch_id, "fetch_id", "day", SEEN, fetches)
        touched = fetches.select("day").distinct()
        seen = tables.read_output(spark, seen_path, SEEN).join(touched, "day", "left_semi")
        counts = seen.groupBy("day").agg(
            *[F.count_if(F.col("outcome") == k).alias(k) for k in ("ok", "redirect", "failed")]
        )
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(
            counts_path
        )

    return handle


def fetch_outcome_stream_counts(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Keep per-day outcome counts up to date as fetches land; return the counts."""
    stream = landing_stream(spark, landing_dir, PAGE_FETCHES)
    run_available(stream, _count_batch(out_dir), f"{out_dir}/_checkpoint_counts")
    return tables.read_output(spark, f"{out_dir}/counts", COUNTS).select("day", "ok", "redirect", "failed")

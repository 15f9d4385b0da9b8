"""Queries over the current delay table (latest fetch per train, date and stop)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.schemas import schema
from delaylake.operators import accuracy, catalog, daily, disruptions, geo, impact, merge, routes, series, stats
from delaylake.operators import pages as page_ops
from delaylake.session import cut_lineage, fresh_dir, read_table
from delaylake.sinks import tables
from delaylake.sinks.versions import VersionedTable
from delaylake.sources import catalog as catalog_source
from delaylake.sources import gazetteer
from delaylake.sources import pages as page_source

# Stored columns of the persistent delay table.
DELAY_TABLE = schema(
    "train_no string, date date, station_seq int, station string, delay_min double, "
    "fetch_id bigint, fetched_at timestamp"
)
DELAY_COLUMNS = ["train_no", "date", "station_seq", "station", "delay_min", "fetch_id"]

# Reference day for ages in the refetch schedule.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _delays(spark: SparkSession, root: str) -> DataFrame:
    return merge.delay_history(read_table(spark, root, "page_fetches"))


def delay_table(spark: SparkSession, table_path: str) -> VersionedTable:
    return VersionedTable(spark, table_path, DELAY_TABLE, merge.DELAY_KEY, merge.DELAY_ORDER)


def merge_delays(spark: SparkSession, page_fetches: DataFrame, table_path: str) -> bool:
    """Upsert the latest delay of every (train, date, stop); returns whether anything was newer."""
    return delay_table(spark, table_path).merge(merge.delay_history(page_fetches, keep_order=True)) is not None


def read_delay_table(spark: SparkSession, table_path: str) -> DataFrame:
    return delay_table(spark, table_path).read().select(*DELAY_COLUMNS)


def delay_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge every ok page into a persistent delay table and return its rows."""
    path = fresh_dir(spark, "delay_history")
    merge_delays(spark, read_table(spark, root, "page_fetches"), path)
    return read_delay_table(spark, path)


def run_delay_versions(page_fetches: DataFrame, out_dir: str) -> DataFrame:
    """Merge pages month by month of their landing; returns one row per version that the table has.

    Pages that the table has taken in before are told by their ids, before any
    literal is decoded, so a rerun merges only what an interrupted run has left.
    The others are read once and their delays laid out by month.
    """
    spark = page_fetches.sparkSession
    table = delay_table(spark, out_dir)
    month = F.date_format("landed_at", "yyyy-MM").alias("landed_month")
    payloads = page_ops.with_payloads(page_source.ok_page_rows(page_fetches), ["landed_at"]).select(
        "fetch_id", "train_no", "fetched_at", "series_payload", month)
    new = payloads.join(table.inputs().withColumnRenamed("input_id", "fetch_id"), "fetch_id", "left_anti")
    staged = fresh_dir(spark, "landed_payloads")
    new.write.parquet(f"{staged}/payloads")
    new = spark.read.schema(new.schema).parquet(f"{staged}/payloads")
    # Copies of a page may land again later; it belongs to its first month.
    pages = cut_lineage(new.groupBy(F.col("fetch_id").alias("input_id")).agg(F.min("landed_month").alias("landed_month")))
    days = series.payload_days(new, ["landed_month"])
    days.write.partitionBy("landed_month").parquet(f"{staged}/days")
    days = spark.read.schema(days.schema).parquet(f"{staged}/days")
    for (name,) in pages.select("landed_month").distinct().orderBy("landed_month").collect():
        latest = merge.latest_delays(days.where(F.col("landed_month") == name), keep_order=True)
        table.merge(latest, pages.where(F.col("landed_month") == name), name)
    return table.facts()


def delay_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Grow a new delay table by one complete version per month of landed pages."""
    facts = run_delay_versions(read_table(spark, root, "page_fetches"), fresh_dir(spark, "delay_versions"))
    return facts.select("version", F.col("label").alias("month"), F.col("new_inputs").alias("new_pages"),
                        "inserted_rows", "updated_rows", "total_rows")


def train_daily_delay(spark: SparkSession, root: str) -> DataFrame:
    return daily.train_daily_delay(_delays(spark, root))


def station_daily_delay(spark: SparkSession, root: str) -> DataFrame:
    return daily.station_daily_delay(_delays(spark, root))


def delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    return daily.delay_propagation(_delays(spark, root))


def arrival_outlook(spark: SparkSession, root: str) -> DataFrame:
    return stats.arrival_outlook(_delays(spark, root))


def disruption_events(spark: SparkSession, root: str) -> DataFrame:
    """Large disruptions, such as floods or fog, in the current delays."""
    found = cut_lineage(_delays(spark, root))
    return disruptions.disruption_events(found, routes.route_stations(read_table(spark, root, "page_fetches")))


def monthly_punctuality(spark: SparkSession, root: str) -> DataFrame:
    return daily.monthly_punctuality(_delays(spark, root))


def delay_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return daily.delay_by_weekday(daily.train_daily_delay(_delays(spark, root)))


def delay_streaks(spark: SparkSession, root: str) -> DataFrame:
    return daily.delay_streaks(daily.train_daily_delay(_delays(spark, root)))


def delay_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return daily.delay_anomaly_days(daily.train_daily_delay(_delays(spark, root)))


def exact_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.exact_delay_quantiles(_delays(spark, root))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_delay_quantiles(_delays(spark, root))


def approx_station_train_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_station_train_counts(_delays(spark, root))


def worst_stations_top10(spark: SparkSession, root: str) -> DataFrame:
    return stats.worst_stations(_delays(spark, root))


def worst_trains_top10(spark: SparkSession, root: str) -> DataFrame:
    return stats.worst_trains(daily.train_daily_delay(_delays(spark, root)))


def gazetteer_coverage(spark: SparkSession, root: str) -> DataFrame:
    gaz = gazetteer.gazetteer_scan(read_table(spark, root, "station_features"))
    return geo.gazetteer_coverage(_delays(spark, root), gaz)


def section_delay_hotspots(spark: SparkSession, root: str) -> DataFrame:
    gaz = gazetteer.gazetteer_scan(read_table(spark, root, "station_features"))
    return impact.section_delay_hotspots(_delays(spark, root), gaz)


def festival_delay_effect(spark: SparkSession, root: str, festivals=impact.FESTIVALS) -> DataFrame:
    return impact.festival_delay_effect(train_daily_delay(spark, root), festivals)


def run_forecast_accuracy(delays: DataFrame, out_dir: str) -> DataFrame:
    """Write each stop's forecast errors and the verdict over all stops; returns the errors."""
    tables.overwrite(accuracy.delay_forecast_accuracy(delays), f"{out_dir}/forecast_accuracy")
    errors = delays.sparkSession.read.parquet(f"{out_dir}/forecast_accuracy")
    tables.overwrite(accuracy.forecast_verdict(errors), f"{out_dir}/forecast_verdict")
    return errors


def delay_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the weekday forecast against the days that came later, per train and stop."""
    delays = merge.delay_history(read_table(spark, root, "page_fetches"), by_month=True)
    return run_forecast_accuracy(delays, fresh_dir(spark, "forecast_accuracy"))


def stale_trains(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    pages = read_table(spark, root, "page_fetches")
    entries = catalog_source.catalog_scan(read_table(spark, root, "catalog_files"))
    return catalog.stale_trains(entries, pages, series.fetch_long_rows(pages, dedupe=False), as_of)



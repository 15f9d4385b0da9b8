"""Queries over landed pages: keys, scripts, literals, parsed tables and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylake.operators import audit, freshness, geo, routes, series, summary
from delaylake.operators import pages as page_ops
from delaylake.session import read_table
from delaylake.sources import pages as page_source


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_fetches")


def page_scan(spark: SparkSession, root: str) -> DataFrame:
    return page_source.page_scan(_pages(spark, root))


def page_keys(spark: SparkSession, root: str) -> DataFrame:
    return page_source.page_keys(_pages(spark, root))


def response_triage(spark: SparkSession, root: str) -> DataFrame:
    return page_source.response_triage(_pages(spark, root))


def landing_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return page_source.landing_duplicates(_pages(spark, root))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    return page_source.late_landings(_pages(spark, root))


def script_blocks(spark: SparkSession, root: str) -> DataFrame:
    return page_ops.script_blocks(_pages(spark, root))


def first_script_with(spark: SparkSession, root: str) -> DataFrame:
    return page_ops.first_script_with(_pages(spark, root))


def summary_payload(spark: SparkSession, root: str) -> DataFrame:
    return page_ops.summary_payload(_pages(spark, root))


def series_payload(spark: SparkSession, root: str) -> DataFrame:
    return page_ops.series_payload(_pages(spark, root))


def js_dates(spark: SparkSession, root: str) -> DataFrame:
    return series.js_dates(_pages(spark, root))


def summary_table(spark: SparkSession, root: str) -> DataFrame:
    return summary.summary_table(_pages(spark, root))


def series_table(spark: SparkSession, root: str) -> DataFrame:
    return series.series_table(_pages(spark, root))


def delay_long(spark: SparkSession, root: str) -> DataFrame:
    return series.delay_long(_pages(spark, root))


def summary_header_drift(spark: SparkSession, root: str) -> DataFrame:
    return summary.summary_header_drift(_pages(spark, root))


def origin_station(spark: SparkSession, root: str) -> DataFrame:
    return summary.origin_station(summary.summary_table(_pages(spark, root)))


def date_span(spark: SparkSession, root: str) -> DataFrame:
    return geo.date_span(series.series_table(_pages(spark, root)))


def route_stations(spark: SparkSession, root: str) -> DataFrame:
    return routes.route_stations(_pages(spark, root))


def station_train_counts(spark: SparkSession, root: str) -> DataFrame:
    return routes.station_train_counts(routes.route_stations(_pages(spark, root)))


def route_network_components(spark: SparkSession, root: str) -> DataFrame:
    return routes.network_components(routes.route_stations(_pages(spark, root)))


def pending_pages(spark: SparkSession, root: str, done: DataFrame | None = None) -> DataFrame:
    return audit.pending_pages(_pages(spark, root), done)


def parse_summary(spark: SparkSession, root: str, done: DataFrame | None = None) -> DataFrame:
    return audit.parse_summary(_pages(spark, root), done)


def rejects_ledger(spark: SparkSession, root: str) -> DataFrame:
    return audit.rejects_ledger(_pages(spark, root))


def page_rejects(spark: SparkSession, root: str) -> DataFrame:
    return audit.page_rejects(_pages(spark, root))


def delay_revisions(spark: SparkSession, root: str) -> DataFrame:
    return freshness.delay_revisions(_pages(spark, root))


def summary_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return audit.summary_reconcile(_pages(spark, root))


def delay_rate(spark: SparkSession, root: str) -> DataFrame:
    return audit.delay_rate(_pages(spark, root))



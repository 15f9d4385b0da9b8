"""Weather planning and loading: origins, spans, requests and daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylake.schemas import schema
from delaylake.operators import geo, merge, series, stops, summary
from delaylake.operators import weather as weather_ops
from delaylake.session import cut_lineage, fresh_dir, read_table
from delaylake.sinks import tables
from delaylake.sinks.versions import VersionedTable
from delaylake.sources import gazetteer
from delaylake.sources import pages as page_source
from delaylake.sources import weather as weather_source

WEATHER_TABLE = schema(
    "train_no string, date date, temp_max double, temp_min double, temp_mean double, "
    "precipitation_sum double, rain_sum double, wind_speed double, wind_gust double, humidity double, "
    "weather_code int"
)
MERGED_WEATHER_TABLE = StructType(WEATHER_TABLE.fields + schema("request_id bigint, requested_at timestamp").fields)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_responses")


def gazetteer_scan(spark: SparkSession, root: str) -> DataFrame:
    return gazetteer.gazetteer_scan(read_table(spark, root, "station_features"))


def origin_coords(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "page_fetches")
    origins = summary.origin_station(summary.summary_table(pages))
    return geo.origin_coords(origins, gazetteer_scan(spark, root))


def _coords_and_spans(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pages = read_table(spark, root, "page_fetches")
    spans = geo.date_span(series.series_table(pages))
    return origin_coords(spark, root), spans


def _page_trains(spark: SparkSession, root: str) -> DataFrame:
    """Every train with an ok page, whatever can be read from it."""
    return page_source.page_keys(read_table(spark, root, "page_fetches")).select("train_no").distinct()


def weather_requests(spark: SparkSession, root: str) -> DataFrame:
    coords, spans = _coords_and_spans(spark, root)
    return geo.weather_requests(coords, spans)


def weather_request_rejects(spark: SparkSession, root: str) -> DataFrame:
    coords, spans = _coords_and_spans(spark, root)
    return geo.request_rejects(_page_trains(spark, root), coords, spans)


def weather_params(spark: SparkSession, root: str) -> DataFrame:
    return geo.weather_params(weather_requests(spark, root))


def run_weather_plan(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write the request list, its query parameters and the rejected trains."""
    # Both inputs are one small row per train; fixing them once spares the
    # page parsing for each of the three outputs.
    coords, spans = (cut_lineage(df) for df in _coords_and_spans(spark, root))
    requests = geo.weather_requests(coords, spans)
    n = tables.overwrite(requests, f"{out_dir}/weather_requests")
    saved = spark.read.parquet(f"{out_dir}/weather_requests")
    tables.overwrite(geo.weather_params(saved), f"{out_dir}/weather_params")
    rejects = geo.request_rejects(_page_trains(spark, root), coords, spans)
    rejected = tables.overwrite(rejects, f"{out_dir}/weather_rejects")
    return {"requests": n, "rejected": rejected}


def weather_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Plan one weather request per train and return the requests."""
    out = fresh_dir(spark, "weather_plan")
    run_weather_plan(spark, root, out)
    return spark.read.parquet(f"{out}/weather_requests")


def run_weather_refresh(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write requests for the days that have delays but no weather yet, and the trains that cannot be asked for.

    Once all requests are answered in full, the next run plans nothing.
    """
    pages = read_table(spark, root, "page_fetches")
    days = merge.delay_history(pages).select("train_no", "date")
    spans = cut_lineage(geo.missing_weather_runs(days, weather_history(spark, root)))
    coords = cut_lineage(origin_coords(spark, root))
    placed = coords.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    requests = spans.join(placed, "train_no").select("train_no", "station", "lat", "lon", "start_date", "end_date", "missing_days")
    n = tables.overwrite(requests, f"{out_dir}/weather_requests")
    tables.overwrite(geo.weather_params(requests), f"{out_dir}/weather_params")
    rejects = spans.join(placed, "train_no", "left_anti").groupBy("train_no").agg(F.sum("missing_days").alias("missing_days"))
    rejected = tables.overwrite(rejects.withColumn("reason", F.lit("no_coords")), f"{out_dir}/weather_rejects")
    return {"requests": n, "rejected": rejected}


def weather_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Plan weather for days that lack it, so that new and failed trains catch up; returns the requests."""
    out = fresh_dir(spark, "weather_refresh")
    run_weather_refresh(spark, root, out)
    return spark.read.parquet(f"{out}/weather_requests")


def run_station_match(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write every stop with its place, the stops without one, and the weather requests that this makes possible.

    A request is written for each train whose origin's code the gazetteer lacks
    but whose first stop is now placed.
    """
    placed = stops.placed_stops(
        cut_lineage(stops.page_stops(read_table(spark, root, "page_fetches"))), read_table(spark, root, "station_features")
    )
    n = tables.overwrite(placed, f"{out_dir}/stops")
    placed = spark.read.parquet(f"{out_dir}/stops")
    lost = placed.where("match = 'none'").groupBy("station", "station_name").agg(F.countDistinct("train_no").alias("trains"))
    unmatched = tables.overwrite(lost, f"{out_dir}/unmatched_stops")
    coords, spans = (cut_lineage(df) for df in _coords_and_spans(spark, root))
    rejected = geo.request_rejects(_page_trains(spark, root), coords, spans).where("reason = 'no_coords'")
    first = placed.where("stop_seq = 0").join(rejected, "train_no", "left_semi")
    requests = tables.overwrite(geo.weather_requests(first, spans), f"{out_dir}/weather_requests")
    return {"stops": n, "unmatched": unmatched, "requests": requests}


def station_match_job(spark: SparkSession, root: str) -> DataFrame:
    """Place every stop on the map by code or name, so that rejected trains get weather; returns the stops."""
    out = fresh_dir(spark, "station_match")
    run_station_match(spark, root, out)
    return spark.read.parquet(f"{out}/stops")


def weather_response_scan(spark: SparkSession, root: str) -> DataFrame:
    return weather_source.weather_response_scan(_responses(spark, root))


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    return weather_ops.weather_daily(_responses(spark, root)).drop("requested_at")


def weather_history(spark: SparkSession, root: str) -> DataFrame:
    """Latest response per train and day, without writing (for joins)."""
    return weather_ops.weather_history(_responses(spark, root))


def weather_table(spark: SparkSession, table_path: str) -> VersionedTable:
    return VersionedTable(spark, table_path, MERGED_WEATHER_TABLE, merge.WEATHER_KEY, merge.WEATHER_ORDER)


def merge_weather(spark: SparkSession, responses: DataFrame, table_path: str) -> bool:
    """Upsert daily weather into the persistent table, latest response winning."""
    rows = weather_ops.weather_daily(responses)
    latest = merge.latest_per_key(
        rows, merge.WEATHER_KEY, merge.WEATHER_ORDER,
        [c for c in weather_ops.WEATHER_COLUMNS if c not in merge.WEATHER_KEY] + ["request_id", "requested_at"],
    )
    return weather_table(spark, table_path).merge(latest) is not None


def weather_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge all responses into a persistent weather table and return its rows."""
    path = fresh_dir(spark, "weather_history")
    merge_weather(spark, _responses(spark, root), path)
    return weather_table(spark, path).read().select(*weather_ops.WEATHER_COLUMNS, "request_id")


def run_weather_load(spark: SparkSession, responses: DataFrame, out_dir: str, mode: str = "once") -> dict:
    """Flatten responses into the weather table and report dropped responses.

    ``mode='once'`` writes only when no weather output exists; ``mode='append'``
    adds the trains that have no weather yet.
    """
    rows = weather_ops.weather_rows(responses)
    target = f"{out_dir}/weather"
    if mode == "append" and tables.has_output(spark, target):
        existing = tables.read_output(spark, target, WEATHER_TABLE).select("train_no")
        missing = cut_lineage(weather_ops.weather_append_missing(rows, existing))
        written = missing.count()
        if written:
            missing.write.mode("append").parquet(target)
    else:
        written = spark.read.parquet(target).count() if tables.write_once(rows, target) else 0
    dropped = tables.overwrite(weather_source.dropped_responses(responses), f"{out_dir}/weather_dropped")
    return {"written": written, "dropped": dropped}


def weather_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load landed responses into a new weather table and return its rows."""
    out = fresh_dir(spark, "weather_load")
    run_weather_load(spark, _responses(spark, root), out)
    return tables.read_output(spark, f"{out}/weather", WEATHER_TABLE)


def write_weather_once(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write weather rows only if ``target`` holds no weather yet; return its rows."""
    target = target or f"{fresh_dir(spark, 'weather_once')}/weather"
    tables.write_once(weather_ops.weather_rows(_responses(spark, root)), target)
    return tables.read_output(spark, target, WEATHER_TABLE)


def weather_append_missing(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    """Weather rows of trains absent from ``existing`` (train numbers already loaded)."""
    existing = existing if existing is not None else spark.createDataFrame([], "train_no string")
    return weather_ops.weather_append_missing(weather_ops.weather_rows(_responses(spark, root)), existing)


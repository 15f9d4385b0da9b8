"""Weather responses flattened continuously into daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.schemas import schema
from delaylake.operators import weather as weather_ops
from delaylake.sinks import tables
from delaylake.sources import weather as weather_source
from delaylake.streaming.common import add_batch, landing_stream, run_available

WEATHER_RESPONSES = schema(
    "request_id bigint, train_no string, latitude double, longitude double, start_date string, "
    "end_date string, status int, requested_at timestamp, body string"
)
STREAM_WEATHER = schema(
    "request_id bigint, train_no string, date date, temp_max double, temp_min double, temp_mean double, "
    "precipitation_sum double, rain_sum double, wind_speed double, wind_gust double, humidity double, "
    "weather_code int, request_day date"
)
STREAM_DROPPED = schema("request_id bigint, train_no string, reason string, request_day date")


def _load_batch(out_dir: str):
    rows_path, dropped_path = f"{out_dir}/weather", f"{out_dir}/dropped"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["request_id"]).withColumn("request_day", F.to_date("requested_at")).persist()
        try:
            days = batch.select("request_id", "request_day")
            rows = weather_ops.weather_daily(batch, ("request_day",)).select(*STREAM_WEATHER.fieldNames())
            add_batch(rows.repartition("request_day"), rows_path, batch_id, "request_id", "request_day", STREAM_WEATHER, days)
            dropped = weather_source.dropped_responses(batch).join(days, "request_id")
            dropped = dropped.select(*STREAM_DROPPED.fieldNames())
            add_batch(dropped.repartition("request_day"), dropped_path, batch_id, "request_id", "request_day", STREAM_DROPPED, days)
        finally:
            batch.unpersist()

    return handle


def weather_stream_load(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Flatten every response landed so far into the stream's weather table; return its rows."""
    stream = landing_stream(spark, landing_dir, WEATHER_RESPONSES)
    run_available(stream, _load_batch(out_dir), f"{out_dir}/_checkpoint_load")
    return tables.read_output(spark, f"{out_dir}/weather", STREAM_WEATHER).select(*[c for c in STREAM_WEATHER.fieldNames() if c != "request_day"])

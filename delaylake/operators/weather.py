"""Daily weather rows from responses, and the latest-response merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions import literals, numbers
from delaylake.operators.merge import WEATHER_KEY, WEATHER_ORDER, latest_per_key
from delaylake.sources import weather as weather_source

# Output column -> archive array.  precipitation_sum, rain_sum and
# weather_code keep their names; daylight_duration is not kept.
MEASURES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "temp_mean": "temperature_2m_mean",
    "precipitation_sum": "precipitation_sum",
    "rain_sum": "rain_sum",
    "wind_speed": "wind_speed_10m_max",
    "wind_gust": "wind_gusts_10m_max",
    "humidity": "relative_humidity_2m_mean",
}
WEATHER_COLUMNS = ["train_no", "date", *MEASURES, "weather_code"]


def weather_daily(weather_responses: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per usable response and index of ``daily.time``, with the response's ``extra`` columns.

    Each response's arrays are read as numbers whole, then zipped by index into one struct per day before
    exploding, so an output row carries only its own day (exploding the whole
    ``daily`` object would copy every array into every row).  Measures are
    read at the day's index: a missing or short array gives NULL and values
    past the length of ``time`` are never read.
    """
    d = literals.keep_rows(
        weather_source.decoded(weather_responses, extra), F.col("reason").isNull() & F.col("daily").isNotNull()
    )
    daily = F.col("daily")
    time, days = daily["time"], F.size(daily["time"])
    arrays = {"_i": F.transform(time, lambda t, i: i), "date": F.transform(time, lambda t: F.try_to_date(t, "yyyy-MM-dd"))}
    arrays |= {out: numbers.to_doubles(daily[src], days) for out, src in MEASURES.items()}
    arrays["weather_code"] = numbers.to_doubles(daily["weather_code"], days)
    keys = ["request_id", "train_no", "requested_at", *extra]
    d = d.select(*keys, *[array.alias(name) for name, array in arrays.items()])
    # inline_outer: a plain generator would get an inferred size filter pushed
    # below the decoding; the padding row of an empty array has no day index.
    out = d.select(*keys, F.inline_outer(F.arrays_zip(*arrays)))
    return out.where(F.col("_i").isNotNull()).drop("_i").withColumn("weather_code", F.col("weather_code").cast("int"))


def weather_rows(weather_responses: DataFrame) -> DataFrame:
    """Daily rows of every usable response, without de-duplication."""
    return weather_daily(weather_responses).select(*WEATHER_COLUMNS)


def weather_history(weather_responses: DataFrame) -> DataFrame:
    """One row per (train_no, date): the latest response's values, NULLs included."""
    rows = weather_daily(weather_responses)
    values = [c for c in WEATHER_COLUMNS if c not in WEATHER_KEY] + ["request_id"]
    return latest_per_key(rows, WEATHER_KEY, WEATHER_ORDER, values).select(*WEATHER_COLUMNS, "request_id")


def weather_append_missing(rows: DataFrame, existing_trains: DataFrame) -> DataFrame:
    """Rows of trains that have no weather yet in the existing output."""
    return rows.join(existing_trains.select("train_no").distinct(), "train_no", "left_anti")

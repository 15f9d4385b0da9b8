"""Landed daily-weather archive responses.

An ok body holds ``daily``: parallel arrays indexed by day.  Every array is
decoded on its own and its cells as text, so an odd value, or a measure that is
no array, never voids a whole response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions import literals
from delaylake.session import spread

# Arrays of the ``daily`` object, as the archive names them.
DAILY_ARRAYS = [
    "time",
    "weather_code",
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "rain_sum",
    "daylight_duration",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "relative_humidity_2m_mean",
]
CORRUPT = "_corrupt_record"
BODY_TYPE = f"struct<daily:string,{CORRUPT}:string>"
DAILY_TYPE = "struct<" + ",".join(f"{a}:string" for a in DAILY_ARRAYS) + ">"


def decoded(weather_responses: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Responses with the decoded body and a ``reason`` for unusable ones.

    ``reason`` is 'failed_status' (no 2xx response), 'no_body', 'bad_json'
    or NULL for a usable response.  ``extra`` columns are kept.
    """
    body = F.from_json(F.col("body"), BODY_TYPE, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    out = spread(weather_responses).select(
        "request_id", "train_no", "requested_at", "status", *extra, "body", body.alias("b")
    )
    ok_status = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    reason = (
        F.when(~ok_status, F.lit("failed_status"))
        .when(F.col("body").isNull() | (F.length("body") == 0), F.lit("no_body"))
        .when(F.col("b").isNull() | F.col("b")[CORRUPT].isNotNull(), F.lit("bad_json"))
    )
    texts = F.when(F.col("b.daily").startswith("{"), F.from_json(F.col("b.daily"), DAILY_TYPE))
    out = out.select("request_id", "train_no", "requested_at", "status", *extra, texts.alias("d"), reason.alias("reason"))
    arrays = F.struct(*[F.from_json(F.col("d")[a], "array<string>").alias(a) for a in DAILY_ARRAYS])
    return out.select("request_id", "train_no", "requested_at", "status", *extra,
                      F.when(F.col("d").isNotNull(), arrays).alias("daily"), "reason")


def weather_response_scan(weather_responses: DataFrame) -> DataFrame:
    """Usable responses per request: day count and whether ``daily`` is present."""
    d = literals.keep_rows(decoded(weather_responses), F.col("reason").isNull())
    return d.select(
        "request_id", "train_no",
        F.when(F.col("daily.time").isNotNull(), F.size(F.col("daily.time"))).cast("int").alias("n_days"),
        F.col("daily").isNotNull().alias("has_daily"),
    )


def dropped_responses(weather_responses: DataFrame) -> DataFrame:
    """Responses that give no rows, with the reason (including a missing ``daily``)."""
    d = decoded(weather_responses)
    reason = F.coalesce(F.col("reason"), F.when(F.col("daily").isNull(), F.lit("no_daily")))
    out = d.select("request_id", "train_no", reason.alias("reason"))
    return literals.keep_rows(out, F.col("reason").isNotNull())


# Reference SQL (DuckDB) for the response scan.
WEATHER_RESPONSE_SCAN_SQL = """
SELECT request_id, train_no,
       CAST(CASE WHEN json_type(body, '$.daily') = 'OBJECT' THEN json_array_length(body, '$.daily.time') END AS INTEGER)
           AS n_days,
       coalesce(json_type(body, '$.daily') = 'OBJECT', false) AS has_daily
FROM weather_responses
WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body)
"""

"""Weather responses against Python's json module on the landing tables."""

import datetime as dt
import json

from delaylake.operators import weather as weather_ops
from delaylake.session import read_table
from delaylake.sources import weather as weather_source

RENAMES = {
    "temp_max": "temperature_2m_max", "temp_min": "temperature_2m_min", "temp_mean": "temperature_2m_mean",
    "precipitation_sum": "precipitation_sum", "rain_sum": "rain_sum", "wind_speed": "wind_speed_10m_max",
    "wind_gust": "wind_gusts_10m_max", "humidity": "relative_humidity_2m_mean",
}


def _num(v):
    try:
        return None if v is None else float(v)
    except (TypeError, ValueError):
        return None


def _expected(rows):
    out = []
    for r in rows:
        if r.status is None or not 200 <= r.status <= 299 or not r.body:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        daily = doc.get("daily") if isinstance(doc, dict) else None
        if not isinstance(daily, dict):
            continue
        for i, t in enumerate(daily.get("time") or []):
            def at(name):
                arr = daily.get(name)
                return arr[i] if isinstance(arr, list) and i < len(arr) else None
            code = _num(at("weather_code"))
            out.append((r.request_id, r.train_no, dt.date.fromisoformat(t) if t else None,
                        *[_num(at(src)) for src in RENAMES.values()], None if code is None else int(code)))
    return out


def test_weather_daily_matches_json(spark, tables_dir):
    df = read_table(spark, tables_dir, "weather_responses")
    expected = sorted(_expected(df.collect()), key=repr)
    got = sorted((tuple(r) for r in weather_ops.weather_daily(df).drop("requested_at").collect()), key=repr)
    assert got == expected


def test_history_keeps_latest_response(spark, tables_dir):
    df = read_table(spark, tables_dir, "weather_responses")
    meta = {r.request_id: (r.requested_at, r.request_id) for r in df.collect()}
    best = {}
    for row in _expected(df.collect()):
        key = (row[1], row[2])
        if key not in best or meta[row[0]] > meta[best[key][0]]:
            best[key] = row
    got = {(r.train_no, r.date): r.request_id for r in weather_ops.weather_history(df).collect()}
    assert got == {k: v[0] for k, v in best.items()}


def test_scan_and_drops_cover_every_response(spark, tables_dir):
    df = read_table(spark, tables_dir, "weather_responses")
    scanned = {r.request_id for r in weather_source.weather_response_scan(df).collect()}
    dropped = {r.request_id: r.reason for r in weather_source.dropped_responses(df).collect()}
    assert scanned | set(dropped) == {r.request_id for r in df.collect()}
    assert all(reason == "no_daily" for rid, reason in dropped.items() if rid in scanned)

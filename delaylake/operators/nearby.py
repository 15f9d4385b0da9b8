"""Weather near each stop: the nearest point with weather on the day, by great circle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.operators import geo
from delaylake.operators.merge import WEATHER_ORDER, latest_per_key, with_month
from delaylake.session import WorkTables, cut_lineage

MEASURES = ["temp_mean", "precipitation_sum", "rain_sum", "wind_gust", "humidity", "weather_code"]
POINT = ["latitude", "longitude"]
FIRST_RING_KM = 100.0
RING_GROWTH = 4


def cell(lat: Column, lon: Column, side: float) -> list[Column]:
    """The cube of a grid through the unit sphere that holds a place.

    Cubes know neither poles nor a date line, unlike cells of degrees.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis / side) for axis in place]


def places_within(stops: DataFrame, points: DataFrame, km: float) -> DataFrame:
    """Pairs of ``stops(lat, lon)`` and ``points(latitude, longitude)`` at most ``km`` apart, with their distance.

    Grid cubes are as wide as the distance, so both lie in the same or in adjacent cubes.
    """
    side = 2 * math.sin(min(km / geo.EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9)
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    seen = stops.select("lat", "lon", F.array(*cell(F.col("lat"), F.col("lon"), side)).alias("c"))
    for axis in range(3):
        seen = seen.withColumn(f"d{axis}", F.explode(around))
    seen = seen.select("lat", "lon", *[(F.col("c")[a] + F.col(f"d{a}")).alias(f"c{a}") for a in range(3)])
    held = points.select(*POINT, *[c.alias(f"c{a}") for a, c in enumerate(cell(F.col("latitude"), F.col("longitude"), side))])
    pairs = seen.join(held, ["c0", "c1", "c2"]).select(
        "lat", "lon", *POINT, geo.km_between(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")).alias("km"))
    return pairs.where(F.col("km") <= km)


def nearest_points(wanted: DataFrame, point_days: DataFrame, first_km: float = FIRST_RING_KM) -> DataFrame:
    """For each of ``wanted(lat, lon, date)`` the nearest of ``point_days(latitude, longitude, date)`` of that date.

    The search starts close by.  Only what finds nothing there goes on with a
    ring four times as wide, up to the whole sphere, so near places never meet
    far ones.  At equal distance the smaller latitude wins, then the smaller
    longitude.  Dates without any point give no row.
    """
    point_days = cut_lineage(point_days.select(*POINT, "date").distinct())
    points = cut_lineage(point_days.select(*POINT).distinct())
    left = cut_lineage(wanted.join(point_days.select("date").distinct(), "date", "left_semi").select("lat", "lon", "date").distinct())
    found, km = None, first_km
    while True:
        near = places_within(left.select("lat", "lon").distinct(), points, km)
        choices = left.join(near, ["lat", "lon"]).join(point_days, [*POINT, "date"], "left_semi")
        best = choices.groupBy("lat", "lon", "date").agg(F.min(F.struct("km", *POINT)).alias("p"))
        ring = cut_lineage(best.select("lat", "lon", "date", "p.*"))
        found = ring if found is None else found.unionAll(ring)
        left = cut_lineage(left.join(ring, ["lat", "lon", "date"], "left_anti"))
        if left.isEmpty() or km >= math.pi * geo.EARTH_RADIUS_KM:
            return found
        km *= RING_GROWTH


def stop_months(delays: DataFrame) -> DataFrame:
    """The delays of each train and stop by month, as arrays ``dates`` and ``delays`` of equal length.

    A month moves and is kept as one row instead of one per day.
    """
    days = F.collect_list(F.struct("date", "delay_min")).alias("days")
    months = with_month(delays).groupBy("train_no", "month", "station_seq", "station").agg(days)
    return months.select("train_no", "month", "station_seq", "station", F.col("days.date").alias("dates"), F.col("days.delay_min").alias("delays"))


def stop_weather_join(delays: DataFrame, weather: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every delay row with the day's weather at the point nearest to its stop.

    ``weather`` holds daily rows with the coordinates they were asked for; of
    several rows for a point and date the latest response counts, whichever
    train asked.  Distance and weather are NULL for a stop without coordinates
    and on a date without any weather.
    """
    dated = weather.where(F.col("date").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    at_points = cut_lineage(latest_per_key(dated, [*POINT, "date"], WEATHER_ORDER, MEASURES))
    # The delays are used to list the stops' days and again for the result.
    months = WorkTables(delays.sparkSession).write("stop_months", stop_months(delays))
    stop_days = months.select("station", F.explode("dates").alias("date")).distinct()
    coords = geo.first_feature_per_code(gazetteer).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    placed = cut_lineage(stop_days.join(coords.withColumnRenamed("code", "station"), "station"))
    nearest = nearest_points(placed, at_points)
    near = F.struct("km", *MEASURES).alias("near")
    per_stop = placed.join(nearest, ["lat", "lon", "date"]).join(at_points, [*POINT, "date"]).select("station", "date", near)
    per_month = with_month(per_stop).groupBy("station", "month").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "near"))).alias("weather"))
    joined = months.join(per_month, ["station", "month"], "left")
    # Each day takes its own weather before the month is split, so that no row carries the month's.
    near = F.transform("dates", lambda date: F.try_element_at("weather", date)).alias("near")
    days = joined.select("train_no", "station_seq", "station", "dates", "delays", near).select(
        "train_no", "station_seq", "station", F.inline(F.arrays_zip("dates", "delays", "near")).alias("date", "delay_min", "near"))
    return days.select("train_no", "date", "station_seq", "station", "delay_min", "near.*")

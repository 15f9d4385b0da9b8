"""Stops of each train's page, placed on the map by code or by station name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions import html
from delaylake.operators import geo
from delaylake.session import cut_lineage
from delaylake.sources import pages as page_source

PLACE = ["feature_seq", "lat", "lon"]


def page_stops(page_fetches: DataFrame) -> DataFrame:
    """Code and name of every stop in the table of each train's chosen page, in page order.

    The page is the train's ok page with the smallest path.  Pages are cut to
    their stops where they are read, so no body is exchanged.
    """
    stops = page_source.ok_page_rows(page_fetches).select("train_no", "path", "fetch_id", html.cell_rows(F.col("body"), 2).alias("stops"))
    chosen = stops.groupBy("train_no").agg(F.min_by("stops", F.struct("path", "fetch_id")).alias("stops"))
    rows = chosen.select("train_no", F.posexplode("stops").alias("stop_seq", "cells"))
    return rows.select(
        "train_no", "stop_seq", html.decoded_text(F.col("cells")[0]).alias("station"), html.decoded_text(F.col("cells")[1]).alias("station_name")
    )


def folded_name(name: Column) -> Column:
    """A station name in upper case, without outer and repeated white space; NULL if nothing is left."""
    return F.nullif(geo.folded_code(F.regexp_replace(name, r"(?U)\s+", " ")), F.lit(""))


def first_place(features: DataFrame, key: Column, out: str) -> DataFrame:
    """(key, out): the place of the first feature of each key."""
    return features.where(key.isNotNull()).groupBy(key.alias(f"{out}_key")).agg(F.min(F.struct(*PLACE)).alias(out))


def nearest_namesakes(stops: DataFrame, features: DataFrame) -> DataFrame:
    """For ``stops`` with the place ``near``: the nearest feature of the same name, the first one without ``near``."""
    named = features.select(folded_name(F.col("name")).alias("name_key"), *PLACE)
    pairs = stops.withColumn("name_key", folded_name(F.col("station_name"))).join(named, "name_key")
    km = geo.km_between(F.col("near.lat"), F.col("near.lon"), F.col("lat"), F.col("lon"))
    return pairs.groupBy("train_no", "stop_seq").agg(F.min(F.struct(km.alias("km"), *PLACE)).alias("by_name"))


def placed_stops(stops: DataFrame, station_features: DataFrame) -> DataFrame:
    """Every stop with its gazetteer feature and how it was found: code, folded, name or none.

    Names are not unique.  Of several namesakes the one nearest to the train's
    closest stop known by its exact code is meant.
    """
    features = station_features.select(
        "feature_seq", F.col("properties.code").alias("code"), F.col("properties.name").alias("name"),
        F.col("properties.lat").alias("lat"), F.col("properties.long").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    by_code = first_place(features, F.col("code"), "by_code")
    by_folded = first_place(features, geo.folded_code(F.col("code")), "by_folded")
    known = stops.join(by_code, stops["station"] == by_code["by_code_key"], "left")
    known = known.join(by_folded, geo.folded_code(F.col("station")) == F.col("by_folded_key"), "left")

    along = Window.partitionBy("train_no").orderBy("stop_seq")
    anchor = F.when(F.col("by_code").isNotNull(), F.struct("stop_seq", "by_code.lat", "by_code.lon"))
    known = known.withColumns({
        "before": F.last(anchor, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0)),
        "after": F.first(anchor, ignorenulls=True).over(along.rowsBetween(0, Window.unboundedFollowing)),
    })
    later = F.col("before").isNull() | (F.col("after.stop_seq") - F.col("stop_seq") < F.col("stop_seq") - F.col("before.stop_seq"))
    known = cut_lineage(known.select(
        *stops.columns, "by_code", "by_folded", F.when(later, F.col("after")).otherwise(F.col("before")).alias("near")
    ))
    unknown = known.where(F.col("by_code").isNull() & F.col("by_folded").isNull())
    found = known.join(nearest_namesakes(unknown, features), ["train_no", "stop_seq"], "left")
    ways = ("code", "folded", "name")
    match = F.coalesce(*[F.when(F.col(f"by_{way}").isNotNull(), F.lit(way)) for way in ways], F.lit("none"))
    return found.select(*stops.columns, match.alias("match"), *[F.coalesce(*[F.col(f"by_{way}.{c}") for way in ways]).alias(c) for c in PLACE])

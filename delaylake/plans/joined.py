"""Delays joined with the origin's daily weather, and models built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.operators import catalog, daily, impact, merge, models, nearby, stats, study
from delaylake.operators import weather as weather_ops
from delaylake.session import cut_lineage, fresh_dir, read_table
from delaylake.sinks import tables
from delaylake.sources import catalog as catalog_source
from delaylake.sources import gazetteer


def _delays(spark: SparkSession, root: str) -> DataFrame:
    return merge.delay_history(read_table(spark, root, "page_fetches"))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return daily.train_daily_delay(_delays(spark, root))


def _weather(spark: SparkSession, root: str) -> DataFrame:
    return weather_ops.weather_history(read_table(spark, root, "weather_responses"))


def delay_weather_join(spark: SparkSession, root: str) -> DataFrame:
    return stats.delay_weather_join(_delays(spark, root), _weather(spark, root))


def rain_delay_effect(spark: SparkSession, root: str) -> DataFrame:
    return stats.rain_delay_effect(_daily(spark, root), _weather(spark, root))


def weather_code_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.weather_code_delay_profile(_daily(spark, root), _weather(spark, root))


def delay_precip_correlation(spark: SparkSession, root: str) -> DataFrame:
    return stats.delay_precip_correlation(_daily(spark, root), _weather(spark, root))


def lagged_precip_correlation(spark: SparkSession, root: str) -> DataFrame:
    return stats.lagged_precip_correlation(_daily(spark, root), _weather(spark, root))


def weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    return stats.weather_gaps(_daily(spark, root), _weather(spark, root))


def delay_weather_regression(spark: SparkSession, root: str) -> DataFrame:
    return models.delay_weather_regression(_daily(spark, root), _weather(spark, root))


def station_weather_exposure(spark: SparkSession, root: str) -> DataFrame:
    return impact.station_weather_exposure(_delays(spark, root), _weather(spark, root))


def stop_weather_join(spark: SparkSession, root: str) -> DataFrame:
    """Every delay with the weather near its own stop instead of at the train's origin."""
    weather = weather_ops.weather_daily(read_table(spark, root, "weather_responses"), ("latitude", "longitude"))
    gaz = gazetteer.gazetteer_scan(read_table(spark, root, "station_features"))
    delays = merge.delay_history(read_table(spark, root, "page_fetches"), by_month=True)
    return nearby.stop_weather_join(delays, weather, gaz)


def delay_risk_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out train-days with the predicted risk of a very late arrival."""
    # The days are used for their delays and to list the stops; the pages are read once.
    days = cut_lineage(daily.train_daily_delay(_delays(spark, root), F.max("station_seq").alias("last_seq")))
    return models.delay_risk_classifier(days.drop("last_seq"), _weather(spark, root), daily.shown_stops(days))


def delay_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.delay_forecast(merge.delay_history(read_table(spark, root, "page_fetches"), by_month=True))


def run_impact_study(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the study table, the trains it cannot use and the effects; returns the effects."""
    trains = catalog.catalog_dedup(catalog_source.catalog_scan(read_table(spark, root, "catalog_files")))
    days = cut_lineage(_daily(spark, root))
    tables.overwrite(study.study_table(days, _weather(spark, root), trains), f"{out_dir}/study")
    rows = spark.read.parquet(f"{out_dir}/study")
    tables.overwrite(study.trains_without_rows(trains, days, rows), f"{out_dir}/unused_trains")
    tables.overwrite(study.factor_effects(rows), f"{out_dir}/effects")
    return spark.read.parquet(f"{out_dir}/effects")


def impact_study_job(spark: SparkSession, root: str) -> DataFrame:
    """How much rain, heat, wind, humidity and festivals delay each category of trains."""
    return run_impact_study(spark, root, fresh_dir(spark, "impact_study"))

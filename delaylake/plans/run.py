"""One full preparation run: every stage once, in order, with its counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylake.plans import catalog, extract, legacy, weather
from delaylake.session import fresh_dir, read_table


def run_all(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Plan fetches, parse pages, plan and load weather, consolidate legacy files.

    Each stage writes its tables under ``out_dir``; returns one row per
    (stage, measure) with the count the stage reported.
    """
    rows = []
    fetch = catalog.run_fetch_plan(spark, root, f"{out_dir}/fetch")
    rows += [("fetch_plan", k, int(v)) for k, v in fetch.items()]
    parse = extract.run_page_extract(spark, read_table(spark, root, "page_fetches"), f"{out_dir}/pages")
    rows += [("page_extract", k, int(v)) for k, v in parse.items()]
    plan = weather.run_weather_plan(spark, root, f"{out_dir}/weather_plan")
    rows += [("weather_plan", k, int(v)) for k, v in plan.items()]
    load = weather.run_weather_load(spark, read_table(spark, root, "weather_responses"), f"{out_dir}/weather")
    rows += [("weather_load", k, int(v)) for k, v in load.items()]
    counts = legacy.run_consolidate(spark, root, f"{out_dir}/legacy")
    rows += [("consolidate", r["table_name"], int(r["rows_written"])) for r in counts.collect()]
    return spark.createDataFrame(rows, "stage string, measure string, value bigint")


def end_to_end_run(spark: SparkSession, root: str) -> DataFrame:
    return run_all(spark, root, fresh_dir(spark, "run"))

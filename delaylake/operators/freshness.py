"""When to download again: days no download covers, and how long the site still changes a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions import names
from delaylake.operators import catalog, series
from delaylake.operators import pages as page_ops
from delaylake.sources import pages as page_source

# Days of history that each window of the site shows, the shortest first.
WINDOW_DAYS = {"1m": 30, "3m": 91, "6m": 182, "1y": 365}
PAST_DAYS = 365


def _utc_day(time: str):
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def covering_downloads(page_fetches: DataFrame) -> DataFrame:
    """(train_no, day, window_days): days on which a download gave delays, with the longest window of each."""
    windows = F.create_map(*[F.lit(x) for pair in WINDOW_DAYS.items() for x in pair])
    keys = ["train_no", "fetched_at", "duration"]
    payloads = page_ops.with_payloads(page_source.ok_page_rows(page_fetches, ["duration"]), ["duration"])
    rows = series.valid_rows(series.candidate_rows(series.decoded(payloads, keys), keys)).where(F.size("stations") > 0)
    covered = rows.select("train_no", _utc_day("fetched_at").alias("day"), F.try_element_at(windows, F.col("duration")).alias("window_days"))
    return covered.where(F.col("window_days").isNotNull()).groupBy("train_no", "day").agg(F.max("window_days").alias("window_days"))


def refetch_plan(entries: DataFrame, downloads: DataFrame, as_of: dt.date, base: str) -> DataFrame:
    """For every catalogue train with uncovered days in the past year, the shortest window that fills them.

    A download covers the days before its own.  Once all planned downloads have
    succeeded on ``as_of``, the plan is empty.
    """
    today = F.lit(as_of).cast("date")
    # At most one row per train and day of the past year, however often the train was fetched.
    recent = downloads.where((F.col("day") > F.date_sub(today, PAST_DAYS)) & (F.col("day") <= F.date_add(today, PAST_DAYS)))
    spans = recent.groupBy("train_no").agg(F.collect_list(F.struct(
        F.expr("date_sub(day, window_days)").alias("first"), F.date_sub("day", 1).alias("last"))).alias("spans"))
    trains = catalog.catalog_dedup(entries).join(spans, "train_no", "left")
    covered = lambda d: F.exists(F.coalesce("spans", F.array()), lambda s: (s["first"] <= d) & (d <= s["last"]))
    missing = F.filter(F.sequence(F.date_sub(today, PAST_DAYS), F.date_sub(today, 1)), lambda d: ~covered(d))
    plan = trains.select("train_no", "name", missing.alias("missing")).where(F.size("missing") > 0)
    plan = plan.select("train_no", "name", F.get("missing", F.lit(0)).alias("first_missing"), F.size("missing").cast("long").alias("missing_days"))
    age = F.date_diff(today, F.col("first_missing"))
    duration = F.coalesce(*[F.when(age <= days, F.lit(name)) for name, days in WINDOW_DAYS.items()])
    urls = F.create_map(*[x for d in WINDOW_DAYS for x in (F.lit(d), names.history_url(base, F.col("name"), F.col("train_no"), d))])
    return plan.withColumn("duration", duration).select(
        "train_no", "first_missing", "missing_days", "duration",
        names.page_file_name(F.col("name"), F.col("train_no")).alias("file_name"), urls[F.col("duration")].alias("url"))


def delay_revisions(page_fetches: DataFrame) -> DataFrame:
    """How often a delay differs between one fetch and the next, by the age of the day at the earlier one.

    A date that a page lists more than once is left out for that page.  Landing
    order and repeated landings do not matter.

    A page's delays of a date move as one array.  Pages may show different numbers
    of stops, so the arrays are cut at each such number: a part is then shown in
    full or not at all, and is compared with the next page that shows it.
    """
    day, fetch = ["train_no", "date"], ["fetched_at", "fetch_id"]
    days = series.payload_days(page_ops.one_per_fetch(series.fetch_payloads(page_fetches))).select(*day, *fetch, "delays")
    shown = days.withColumn("cuts", F.array_sort(F.collect_set(F.size("delays")).over(Window.partitionBy(*day))))
    shown = shown.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy(*day, *fetch))).where("times = 1")
    start = lambda i: F.coalesce(F.get("cuts", i - 1), F.lit(0))
    parts = F.transform(F.filter("cuts", lambda c: c <= F.size("delays")), lambda c, i: F.slice("delays", start(i) + 1, c - start(i)))
    parts = shown.select(*day, *fetch, F.posexplode(parts).alias("part", "delay"))
    following = F.lead("delay").over(Window.partitionBy(*day, "part").orderBy(*fetch))
    pairs = parts.select("date", "fetched_at", "delay", following.alias("next")).where(F.col("next").isNotNull())
    pairs = pairs.select(F.date_diff(_utc_day("fetched_at"), F.col("date")).alias("age_days"), F.inline(F.arrays_zip("delay", "next")))
    later = F.col("next")
    out = pairs.groupBy("age_days").agg(
        F.count(F.lit(1)).alias("comparisons"),
        F.count_if(~F.col("delay").eqNullSafe(later)).alias("changed"),
        F.count_if(F.col("delay").isNull() & later.isNotNull()).alias("filled"),
        F.avg(F.abs(later - F.col("delay"))).alias("mean_change"),
    )
    return out.select("age_days", "comparisons", "changed", "filled", (F.col("changed") / F.col("comparisons")).alias("changed_share"), "mean_change")

"""Keep the latest observation per key: the upsert rule for repeated fetches.

``max_by`` over a (time, id) struct is a partial aggregate, so each task folds
its own copies and overlapping windows before the shuffle, and the winner does
not depend on the order or batching of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions import literals
from delaylake.operators import series

DELAY_KEY = ["train_no", "date", "station_seq"]
DELAY_ORDER = ["fetched_at", "fetch_id"]
WEATHER_KEY = ["train_no", "date"]
WEATHER_ORDER = ["requested_at", "request_id"]


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the row that is last by ``order``."""
    winner = F.max_by(F.struct(*values), F.struct(*order))
    return rows.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*")


def with_month(delays: DataFrame) -> DataFrame:
    """``delays`` with the first day of their ``month``, unless they come with it."""
    return delays if "month" in delays.columns else delays.withColumn("month", F.trunc("date", "month"))


def latest_delays(days: DataFrame, keep_order: bool = False, by_month: bool = False) -> DataFrame:
    """One row per (train_no, date, station_seq) of ``days``, from the latest fetch that shows the stop.

    A fetch shows the stops of a date from the first on, so of each date only
    those fetches matter that show more stops than every later one, and each of
    them only for its last stops.  A date therefore moves as one row, not one per
    stop, and the result stays together by train and date for what follows; with
    ``by_month``, by train and a further column ``month``, so that sums over a
    month's days are complete without another shuffle.
    """
    day = ["train_no", "date"]
    if by_month:
        days, day = with_month(days).repartition("train_no", "month"), ["train_no", "month", "date"]
    newest_first = Window.partitionBy(*day).orderBy(*[F.col(c).desc() for c in DELAY_ORDER])
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    shown = days.withColumn("shown", F.coalesce(F.max(F.size("delays")).over(later), F.lit(0)))
    stops = shown.where(F.size("delays") > F.col("shown")).select(
        *series.FETCH_KEYS, *day[1:], "stations", "shown", *literals.explode_positions(F.col("delays"), "station_seq", "delay_min"))
    rows = stops.where(F.col("station_seq") >= F.col("shown"))
    values = [F.get("stations", F.col("station_seq")).alias("station"), "delay_min", "fetch_id"]
    return rows.select(*DELAY_KEY, *values, *(["fetched_at"] if keep_order else []), *day[1:-1])


def delay_history(page_fetches: DataFrame, keep_order: bool = False, by_month: bool = False) -> DataFrame:
    """Current delay per (train_no, date, station_seq) over every ok fetch.

    Copies of a fetch need no removal here: they carry identical rows, and the
    latest-fetch rule picks the same one either way.
    """
    return latest_delays(series.payload_days(series.fetch_payloads(page_fetches)), keep_order, by_month)

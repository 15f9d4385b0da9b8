"""Daily summaries of the current delay table, per train and per station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ON_TIME_MINUTES = 15.0


def train_daily_delay(delays: DataFrame, *more: Column) -> DataFrame:
    """Per train and day: stations reported, worst, mean and final delay, and ``more`` aggregates.

    The final delay is the one at the largest station position that reported;
    rows with a NULL delay carry no ordering, so ``max_by`` skips them.
    """
    reported = F.when(F.col("delay_min").isNotNull(), F.col("station_seq"))
    return delays.groupBy("train_no", "date").agg(
        F.count("delay_min").alias("stations_reported"),
        F.max("delay_min").alias("max_delay"),
        F.avg("delay_min").alias("mean_delay"),
        F.max_by("delay_min", reported).alias("final_delay"),
        *more,
    )


def shown_stops(days: DataFrame) -> DataFrame:
    """(train_no, station_seq): the stops of each train up to its largest ``last_seq``.

    The current delays of a day hold every stop from the first to the last one shown.
    """
    last = days.groupBy("train_no").agg(F.max("last_seq").alias("last_seq"))
    return last.select("train_no", F.explode(F.sequence(F.lit(0), "last_seq")).alias("station_seq"))


def train_days(daily: DataFrame) -> DataFrame:
    """Train-days with an arrival delay."""
    return daily.where(F.col("final_delay").isNotNull())


def station_daily_delay(delays: DataFrame) -> DataFrame:
    """Per station text and day, over non-NULL delays of all trains."""
    return (
        delays.where(F.col("delay_min").isNotNull())
        .groupBy("station", "date")
        .agg(
            F.countDistinct("train_no").alias("trains"),
            F.avg("delay_min").alias("mean_delay"),
            F.max("delay_min").alias("max_delay"),
        )
    )


def consecutive_reports(delays: DataFrame) -> DataFrame:
    """Every reported delay with the previous reporting station of the same run.

    The window is one train-day, so its size is bounded by a route's stops.
    """
    w = Window.partitionBy("train_no", "date").orderBy("station_seq")
    reported = delays.where(F.col("delay_min").isNotNull())
    out = reported.select(
        "train_no", "date", "station_seq", "station", "delay_min",
        F.lag("station_seq").over(w).alias("prev_station_seq"),
        F.lag("station").over(w).alias("prev_station"),
        (F.col("delay_min") - F.lag("delay_min").over(w)).alias("gained_min"),
    )
    return out.where(F.col("prev_station_seq").isNotNull())


def delay_propagation(delays: DataFrame) -> DataFrame:
    """Delay gained since the previous reporting station of the same run."""
    return consecutive_reports(delays).drop("prev_station")


def monthly_punctuality(delays: DataFrame, threshold: float = ON_TIME_MINUTES) -> DataFrame:
    """Share of each train's reported station-days per month within ``threshold``."""
    reported = delays.where(F.col("delay_min").isNotNull())
    out = reported.groupBy("train_no", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("station_days"),
        F.count_if(F.col("delay_min") <= threshold).alias("on_time"),
    )
    return out.withColumn("on_time_share", F.col("on_time") / F.col("station_days"))


def delay_by_weekday(daily: DataFrame) -> DataFrame:
    """Mean arrival delay of each train per ISO weekday (1 = Monday)."""
    days = train_days(daily)
    return days.groupBy("train_no", (F.weekday("date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("final_delay").alias("mean_final_delay")
    )


def delay_streaks(daily: DataFrame, late_minutes: float = 60.0, min_days: int = 2) -> DataFrame:
    """Maximal runs of consecutive calendar days with arrival delay above ``late_minutes``.

    Gaps-and-islands: among very late days, day number minus row number is
    constant within a run.  The window holds one train's very late days, at
    most one row per calendar day.
    """
    late = train_days(daily).where(F.col("final_delay") > late_minutes).select("train_no", "date")
    w = Window.partitionBy("train_no").orderBy("date")
    island = F.date_diff("date", F.lit("1970-01-01").cast("date")) - F.row_number().over(w)
    runs = late.withColumn("island", island).groupBy("train_no", "island").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days")
    )
    return runs.where(F.col("days") >= min_days).select("train_no", "start_date", "end_date", "days")


def delay_anomaly_days(daily: DataFrame, sigmas: float = 3.0, min_days: int = 10) -> DataFrame:
    """Days whose arrival delay exceeds the train's mean by ``sigmas`` sample deviations."""
    days = train_days(daily)
    stats = days.groupBy("train_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("final_delay").alias("train_mean"),
        F.stddev_samp("final_delay").alias("train_std"),
    ).where((F.col("n") >= min_days) & (F.col("train_std") > 0))
    joined = days.join(stats, "train_no")
    return joined.where(F.col("final_delay") > F.col("train_mean") + sigmas * F.col("train_std")).select(
        "train_no", "date", "final_delay", "train_mean", "train_std"
    )

"""Distribution statistics, rankings and weather effects over delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.operators.daily import train_days

# Relative rank error of the approximate percentiles is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def exact_delay_quantiles(delays: DataFrame) -> DataFrame:
    """Exact median and 90th percentile per train, linearly interpolated at (n-1)q.

    Spark's exact ``percentile`` aggregates partially, keeping one count per
    distinct value, so a train's state is bounded by its distinct delays in
    minutes rather than by its number of rows.
    """
    vals = delays.where(F.col("delay_min").isNotNull())
    q = F.percentile("delay_min", F.array(F.lit(0.5), F.lit(0.9)))
    out = vals.groupBy("train_no").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("delay_min").alias("max_delay")
    )
    return out.select("train_no", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "max_delay")


def arrival_outlook(delays: DataFrame, right_time: float = 15.0, very_late: float = 60.0) -> DataFrame:
    """How late a train arrives, given how late it is at a stop on the way.

    Every delay before the run's last report falls into a band; per train, stop
    position and band, the final delays of those runs are summed up.
    """
    reported = delays.where(F.col("delay_min").isNotNull())
    run = Window.partitionBy("train_no", "date")  # one train-day: bounded by the stops of a route
    ends = reported.select("train_no", "station_seq", "delay_min", F.max(F.struct("station_seq", "delay_min")).over(run).alias("end"))
    late = F.col("delay_min")
    band = F.when(late <= right_time, F.lit("right_time")).when(late <= very_late, F.lit("late")).otherwise(F.lit("very_late"))
    before = ends.where(F.col("station_seq") < F.col("end.station_seq")).select(
        "train_no", "station_seq", band.alias("band"), F.col("end.delay_min").alias("final"))
    q = F.percentile("final", F.array(F.lit(0.5), F.lit(0.9)))
    out = before.groupBy("train_no", "station_seq", "band").agg(
        F.count(F.lit(1)).alias("runs"), q.alias("q"), F.avg((F.col("final") <= right_time).cast("double")).alias("on_time_share"))
    return out.select("train_no", "station_seq", "band", "runs", F.col("q")[0].alias("median_final"), F.col("q")[1].alias("p90_final"), "on_time_share")


def approx_delay_quantiles(delays: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile per train from mergeable sketches."""
    vals = delays.where(F.col("delay_min").isNotNull())
    q = F.percentile_approx("delay_min", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    out = vals.groupBy("train_no").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("train_no", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_station_train_counts(delays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct trains reporting at each station."""
    vals = delays.where(F.col("delay_min").isNotNull())
    return vals.groupBy("station").agg(F.approx_count_distinct("train_no", rsd).alias("approx_trains"))


def _top(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def worst_stations(delays: DataFrame, k: int = 10, min_obs: int = 30) -> DataFrame:
    """The ``k`` stations with the highest mean delay among those with ``min_obs`` reports."""
    per = (
        delays.where(F.col("delay_min").isNotNull())
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("observations"), F.avg("delay_min").alias("mean_delay"))
        .where(F.col("observations") >= min_obs)
    )
    top = _top(per, [F.col("mean_delay").desc(), F.col("station").asc()], k)
    return top.select("rank", "station", "observations", "mean_delay")


def worst_trains(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` trains with the highest mean arrival delay per running day."""
    per = train_days(daily).groupBy("train_no").agg(
        F.count(F.lit(1)).alias("days"), F.avg("final_delay").alias("mean_final_delay")
    )
    top = _top(per, [F.col("mean_final_delay").desc(), F.col("train_no").asc()], k)
    return top.select("rank", "train_no", "days", "mean_final_delay")


def days_with_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Train-days with an arrival delay, joined to the origin's weather that day."""
    return train_days(daily).join(weather.drop("request_id"), ["train_no", "date"])


def rain_delay_effect(daily: DataFrame, weather: DataFrame, rain_mm: float = 1.0) -> DataFrame:
    """Mean arrival delay on rainy versus dry days, per train."""
    days = days_with_weather(daily, weather).where(F.col("rain_sum").isNotNull())
    rainy = F.col("rain_sum") >= rain_mm
    out = days.groupBy("train_no").agg(
        F.count_if(rainy).alias("rainy_days"),
        F.count_if(~rainy).alias("dry_days"),
        F.avg(F.when(rainy, F.col("final_delay"))).alias("rainy_mean"),
        F.avg(F.when(~rainy, F.col("final_delay"))).alias("dry_mean"),
    )
    return out.withColumn("effect", F.col("rainy_mean") - F.col("dry_mean"))


def weather_code_delay_profile(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean arrival delay by the day's weather code across all trains."""
    days = days_with_weather(daily, weather).where(F.col("weather_code").isNotNull())
    return days.groupBy("weather_code").agg(
        F.count(F.lit(1)).alias("train_days"),
        F.countDistinct("train_no").alias("trains"),
        F.avg("final_delay").alias("mean_final_delay"),
    )


def _correlations(pairs: DataFrame, measure: str) -> DataFrame:
    """Per train, pairs and sample correlation of ``measure`` and arrival delay; NULL below 3 pairs or if one is constant.

    Spark's own ``corr`` divides by the deviations before they can be tested, and
    fails on a constant column.
    """
    out = pairs.groupBy("train_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(measure, "final_delay").alias("cov"),
        F.stddev_samp(measure).alias("sx"),
        F.stddev_samp("final_delay").alias("sy"),
    )
    defined = (F.col("n") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return out.select("train_no", "n", F.when(defined, F.col("cov") / F.col("sx") / F.col("sy")).alias("corr"))


def delay_precip_correlation(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Sample Pearson correlation of precipitation and arrival delay, per train."""
    pairs = days_with_weather(daily, weather).where(F.col("precipitation_sum").isNotNull())
    return _correlations(pairs, "precipitation_sum").select("train_no", "n", "corr")


def weather_gaps(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Per train, its delay days and how many of them have no weather row."""
    keys = weather.select("train_no", "date").withColumn("has_weather", F.lit(True))
    days = daily.select("train_no", "date").join(keys, ["train_no", "date"], "left")
    return days.groupBy("train_no").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("has_weather").isNull()).alias("days_without_weather"),
    )


def delay_weather_join(delays: DataFrame, weather: DataFrame) -> DataFrame:
    """Every delay row with the origin's weather of the same train and day (left join)."""
    measures = [
        "temp_max", "temp_min", "temp_mean", "precipitation_sum", "rain_sum",
        "wind_speed", "wind_gust", "humidity", "weather_code",
    ]
    w = weather.select("train_no", "date", *measures)
    return delays.select("train_no", "date", "station_seq", "station", "delay_min").join(
        w, ["train_no", "date"], "left"
    )


def lagged_precip_correlation(daily: DataFrame, weather: DataFrame, lag_days: int = 1) -> DataFrame:
    """Correlation of arrival delay with precipitation ``lag_days`` earlier at the origin.

    Flooded or waterlogged track often slows trains the day after heavy rain;
    this pairs each train-day with the weather of the earlier day.
    """
    earlier = weather.select(
        "train_no", F.date_add("date", lag_days).alias("date"), F.col("precipitation_sum").alias("earlier_precip")
    )
    pairs = train_days(daily).join(earlier, ["train_no", "date"]).where(F.col("earlier_precip").isNotNull())
    out = _correlations(pairs, "earlier_precip")
    return out.select("train_no", "n", F.lit(lag_days).alias("lag_days"), "corr")

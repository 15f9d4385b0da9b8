"""Effects on delays of festivals, of the weather stations are exposed to, and of track sections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.operators import daily as daily_ops
from delaylake.operators import geo

# Festival, first day, last day; days without a year return every year.
FESTIVALS = (
    ("Magh Bihu", "01-13", "01-15"),
    ("Bohag Bihu", "04-13", "04-20"),
    ("Durga Puja", "2022-10-01", "2022-10-05"),
    ("Durga Puja", "2023-10-20", "2023-10-24"),
    ("Durga Puja", "2024-10-09", "2024-10-13"),
)
NEARBY_DAYS = 14
RAIN_MM = 1.0


def festival_days(dates: DataFrame, festivals=FESTIVALS, nearby: int = NEARBY_DAYS) -> DataFrame:
    """(date, festival, during): festival days, and ordinary days at most ``nearby`` days away.

    Spans are expanded to single days, so that other tables join them by date.
    A span that returns every year is laid out for the years of ``dates`` and
    the ones beside them; one that ends before it starts runs into the next year.
    """
    years = dates.select(F.explode(F.array(*[F.year("date") + k for k in (-1, 0, 1)])).alias("year")).distinct()
    spans = F.array(*[F.struct(F.lit(n).alias("festival"), F.lit(a).alias("a"), F.lit(b).alias("b")) for n, a, b in festivals])
    spans = years.select("year", F.inline(spans))

    def day(text: str, year):
        yearly = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.col(text))
        return F.try_to_date(F.when(F.length(text) > 5, F.col(text)).otherwise(yearly), "yyyy-MM-dd")

    next_year = F.col("year") + ((F.length("b") == 5) & (F.col("b") < F.col("a"))).cast("int")
    spans = spans.select("festival", day("a", F.col("year")).alias("first"), day("b", next_year).alias("last"))
    spans = spans.where(F.col("first") <= F.col("last")).distinct()
    during = spans.select("festival", F.explode(F.sequence("first", "last")).alias("date")).distinct()
    around = F.sequence(F.date_sub("first", nearby), F.date_add("last", nearby))
    near = spans.select("festival", F.explode(around).alias("date")).distinct()
    near = near.join(during.select("date").distinct(), "date", "left_anti")
    return during.select("date", "festival", F.lit(True).alias("during")).unionAll(
        near.select("date", "festival", F.lit(False).alias("during")))


def festival_delay_effect(daily: DataFrame, festivals=FESTIVALS) -> DataFrame:
    """Each train's mean arrival delay during a festival against ordinary days around it."""
    days = daily_ops.train_days(daily).select("train_no", "date", "final_delay")
    marked = days.join(festival_days(days.select("date").distinct(), festivals), "date")
    delay = F.col("final_delay")
    out = marked.groupBy("train_no", "festival").agg(
        F.count_if("during").alias("festival_days"),
        F.count_if(~F.col("during")).alias("nearby_days"),
        F.avg(F.when(F.col("during"), delay)).alias("festival_mean"),
        F.avg(F.when(~F.col("during"), delay)).alias("nearby_mean"),
    )
    return out.where("festival_days > 0").withColumn("effect", F.col("festival_mean") - F.col("nearby_mean"))


def station_weather_exposure(delays: DataFrame, weather: DataFrame, rain_mm: float = RAIN_MM) -> DataFrame:
    """Per station, the share of its running days with rain at the serving trains' origins.

    A train that calls twice on a day counts once.  Days without known rain are
    neither rainy nor dry.
    """
    calls = delays.where(F.col("delay_min").isNotNull() & F.col("station").isNotNull())
    days = calls.select("station", "train_no", "date").distinct()
    joined = days.join(weather.select("train_no", "date", "rain_sum"), ["train_no", "date"], "left")
    out = joined.groupBy("station").agg(
        F.count(F.lit(1)).alias("running_days"),
        F.count("rain_sum").alias("weather_days"),
        F.count_if(F.col("rain_sum") >= rain_mm).alias("rainy_days"),
    )
    return out.withColumn("rain_share", F.when(F.col("weather_days") > 0, F.col("rainy_days") / F.col("weather_days")))


def section_delay_hotspots(delays: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Delay gained between neighbouring stops, per section and per 100 km of it.

    A run counts when both stops reported; sections have a direction.
    """
    runs = daily_ops.consecutive_reports(delays).where(
        (F.col("prev_station_seq") == F.col("station_seq") - 1) & F.col("prev_station").isNotNull() & F.col("station").isNotNull())
    section = ["from_station", "to_station"]
    per_train = runs.groupBy(F.col("prev_station").alias("from_station"), F.col("station").alias("to_station"), "train_no").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("gained_min").alias("gained"))
    sections = per_train.groupBy(*section).agg(
        F.sum("runs").alias("runs"), F.count(F.lit(1)).alias("trains"), (F.sum("gained") / F.sum("runs")).alias("mean_gained_min"))
    coords = geo.first_feature_per_code(gazetteer)
    start = coords.select(F.col("code").alias("from_station"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    end = coords.select(F.col("code").alias("to_station"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    km = geo.km_between(*[F.col(c) for c in ("lat1", "lon1", "lat2", "lon2")])
    out = sections.join(start, "from_station", "left").join(end, "to_station", "left")
    return out.select(*section, "runs", "trains", "mean_gained_min", km.alias("km")).withColumn(
        "gained_per_100km", F.when(F.col("km") > 0, 100 * F.col("mean_gained_min") / F.col("km")))

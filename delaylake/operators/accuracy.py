"""How well the delay forecast would have done in every month of the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.operators.merge import with_month
from delaylake.operators.models import HALF_LIFE_DAYS

STOP = ["train_no", "station_seq"]


def monthly_sums(delays: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Per stop, month and weekday: the delays and their sums, plain and weighted by recency.

    A day's weight doubles with every half-life since a fixed day.  Means of
    weighted delays are then those of a forecast made at any later time, so past
    months never need to be summed again.
    """
    reported = with_month(delays).where(F.col("delay_min").isNotNull())
    weight = F.pow(F.lit(2.0), F.date_diff("date", F.lit("2020-01-01").cast("date")) / half_life_days)
    return reported.groupBy(*STOP, "month", F.weekday("date").alias("weekday")).agg(
        F.collect_list("delay_min").alias("delays"),  # at most five days of a month
        F.count(F.lit(1)).alias("days"),
        F.sum("delay_min").alias("total"),
        F.sum(weight).alias("weights"),
        F.sum(weight * F.col("delay_min")).alias("weighted"),
    )


def delay_forecast_accuracy(delays: DataFrame) -> DataFrame:
    """Per stop, the errors of forecasts made at the start of each month for the days of that month.

    The forecast is that of ``delay_forecast``: the mean of the same weekday, or
    of all days for a weekday not seen before, recent days counting more.  The
    plain mean of all earlier delays is the yardstick.  A stop's first month has
    nothing to forecast from and is not scored.
    """
    month = F.year("month") * 12 + F.month("month")
    earlier = Window.partitionBy(*STOP).orderBy(month).rangeBetween(Window.unboundedPreceding, -1)
    same_weekday = Window.partitionBy(*STOP, "weekday").orderBy(month).rangeBetween(Window.unboundedPreceding, -1)
    sums = monthly_sums(delays)
    known = sums.select(
        *STOP, "delays",
        (F.sum("total").over(earlier) / F.sum("days").over(earlier)).alias("plain"),
        F.coalesce(
            F.try_divide(F.sum("weighted").over(same_weekday), F.sum("weights").over(same_weekday)),
            F.try_divide(F.sum("weighted").over(earlier), F.sum("weights").over(earlier)),
            F.sum("total").over(earlier) / F.sum("days").over(earlier),  # all weights too small to tell from zero
        ).alias("forecast"),
    )
    scored = known.where(F.col("plain").isNotNull()).select(*STOP, "plain", "forecast", F.explode("delays").alias("delay"))
    return scored.groupBy(*STOP).agg(
        F.count(F.lit(1)).alias("scored_days"),
        F.avg(F.abs(F.col("delay") - F.col("forecast"))).alias("forecast_mae"),
        F.avg(F.col("delay") - F.col("forecast")).alias("forecast_bias"),
        F.avg(F.abs(F.col("delay") - F.col("plain"))).alias("plain_mae"),
    )


def forecast_verdict(accuracy: DataFrame) -> DataFrame:
    """One row: both errors over all scored delays and whether the forecast beats the plain mean."""
    def overall(error: str):
        return F.sum(F.col(error) * F.col("scored_days")) / F.sum("scored_days")

    out = accuracy.agg(F.coalesce(F.sum("scored_days"), F.lit(0)).alias("scored_days"),
                       overall("forecast_mae").alias("forecast_mae"), overall("plain_mae").alias("plain_mae"))
    return out.withColumn("forecast_is_better", F.col("forecast_mae") < F.col("plain_mae"))

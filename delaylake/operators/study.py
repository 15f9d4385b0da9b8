"""The study's question: what weather and festivals add to the delay of each category of trains."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.operators import daily as daily_ops
from delaylake.operators.impact import FESTIVALS, festival_days

WEATHER_FACTORS = ["rain_sum", "temp_mean", "wind_gust", "humidity"]
FACTORS = [*WEATHER_FACTORS, "festival"]
EFFECTS = "category string, factor string, trains long, train_days long, effect double, std_error double"


def study_table(daily: DataFrame, weather: DataFrame, trains: DataFrame, festivals=FESTIVALS) -> DataFrame:
    """One row per train-day with an arrival delay and all weather factors.

    ``trains(train_no, category)`` gives the categories; trains it lacks have NULL.
    """
    days = daily_ops.train_days(daily).select("train_no", "date", "final_delay")
    complete = weather.select("train_no", "date", *WEATHER_FACTORS).dropna(subset=WEATHER_FACTORS)
    feasts = festival_days(days.select("date").distinct(), festivals).where("during").select("date", F.lit(1.0).alias("festival")).distinct()
    rows = days.join(complete, ["train_no", "date"]).join(feasts, "date", "left").join(trains.select("train_no", "category"), "train_no", "left")
    return rows.select("train_no", "date", "final_delay", *WEATHER_FACTORS, F.coalesce("festival", F.lit(0.0)).alias("festival"), "category")


def trains_without_rows(trains: DataFrame, daily: DataFrame, study: DataFrame) -> DataFrame:
    """Catalogue trains that the study cannot use: no_delays, or no_weather on any day with a delay."""
    late = daily_ops.train_days(daily).select("train_no").distinct().withColumn("late", F.lit(True))
    missing = trains.select("train_no", "category").join(study.select("train_no").distinct(), "train_no", "left_anti")
    reason = F.when(F.col("late"), F.lit("no_weather")).otherwise(F.lit("no_delays"))
    return missing.join(late, "train_no", "left").select("train_no", "category", reason.alias("reason"))


def solved(products: np.ndarray, varies: list[bool], freedom: int) -> list[tuple[float | None, float | None]]:
    """(effect, standard error) per factor from cross products of [*factors, delay].

    A factor that never varies is left out.  If the others do not determine their
    effects, all are None.  The error is None without degrees of freedom.
    """
    used = [i for i, v in enumerate(varies) if v]
    out: list = [(None, None)] * len(varies)
    x, y = products[np.ix_(used, used)], products[used, -1]
    if not used:
        return out
    scale = np.sqrt(np.diag(x))
    correlated = x / np.outer(scale, scale)
    if np.linalg.matrix_rank(correlated, tol=1e-9, hermitian=True) < len(used):
        return out
    effects = np.linalg.solve(correlated, y / scale) / scale
    left = max(products[-1, -1] - effects @ y, 0.0)
    for i, effect, unit in zip(used, effects, np.diag(np.linalg.inv(correlated)) / scale**2):
        out[i] = (float(effect), float(np.sqrt(left / freedom * unit)) if freedom > 0 else None)
    return out


def factor_effects(study: DataFrame) -> DataFrame:
    """Minutes of delay per unit of each factor, by category.

    A train is only compared with itself in the same month: values are taken
    from their mean over the train's month, which leaves a free level for each.
    The sums of products per category, a few numbers each, are solved in one place.
    """
    month = Window.partitionBy("train_no", F.date_trunc("month", "date"))
    values = [*FACTORS, "final_delay"]
    rows = study.select(
        "category", "train_no", (1 / F.count(F.lit(1)).over(month)).alias("_level"),
        *[(F.col(v) - F.avg(v).over(month)).alias(v) for v in values],
        *[(F.max(v).over(month) > F.min(v).over(month)).alias(f"{v}_varies") for v in FACTORS])
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    sums = rows.groupBy("category").agg(
        F.countDistinct("train_no").alias("trains"), F.count(F.lit(1)).alias("days"), F.sum("_level").alias("levels"),
        *[F.max(f"{v}_varies").alias(f"{v}_varies") for v in FACTORS],
        *[F.sum(F.col(values[i]) * F.col(values[j])).alias(f"p{i}_{j}") for i, j in pairs])
    found = []
    for r in sums.collect():  # one row per category of the catalogue
        products = np.zeros((len(values), len(values)))
        for i, j in pairs:
            products[i, j] = products[j, i] = r[f"p{i}_{j}"]
        varies = [r[f"{v}_varies"] for v in FACTORS]
        effects = solved(products, varies, r.days - round(r.levels) - sum(varies))
        found += [(r.category, f, r.trains, r.days, *e) for f, e in zip(FACTORS, effects)]
    return study.sparkSession.createDataFrame(found, EFFECTS)

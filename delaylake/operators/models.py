"""Models of arrival delay: least squares on weather, a risk classifier and a forecast.

The regression reduces the observations to their sufficient statistics (sums
and cross products, one partial aggregate) and solves the small normal
equations on the driver; the classifier does the same once per Newton step.
Only small matrices ever leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.operators.daily import train_days
from delaylake.operators.merge import with_month
from delaylake.session import cut_lineage

REGRESSORS = ["precipitation_sum", "rain_sum", "temp_mean", "wind_gust", "humidity"]
VERY_LATE_MINUTES = 60.0


def regression_observations(daily: DataFrame, weather: DataFrame) -> DataFrame:
    obs = train_days(daily).join(weather.select("train_no", "date", *REGRESSORS), ["train_no", "date"])
    cond = F.lit(True)
    for c in REGRESSORS:
        cond = cond & F.col(c).isNotNull()
    return obs.where(cond).select(*REGRESSORS, F.col("final_delay").alias("y"))


def least_squares(obs: DataFrame, features: list[str], target: str = "y") -> tuple[np.ndarray, float, int]:
    """Ordinary least squares with intercept from one distributed aggregate.

    Centred cross products are solved with a pseudo-inverse, so collinear
    regressors get the minimum-norm solution instead of an error.
    """
    cols = features + [target]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(c)).alias(f"s_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"p_{i}_{j}"))
    row = obs.agg(*aggs).first()
    n = int(row["n"])
    k = len(cols)
    if n == 0:
        return np.full(len(features), np.nan), float("nan"), 0
    s = np.array([row[f"s_{i}"] for i in range(k)], dtype=float)
    p = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            p[i, j] = p[j, i] = row[f"p_{i}_{j}"]
    mean = s / n
    cov = p - n * np.outer(mean, mean)
    sxx, sxy = cov[:-1, :-1], cov[:-1, -1]
    beta = np.linalg.pinv(sxx) @ sxy
    intercept = mean[-1] - mean[:-1] @ beta
    return beta, float(intercept), n


def delay_weather_regression(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Coefficients of arrival delay on the origin's weather, over all trains."""
    beta, intercept, n = least_squares(regression_observations(daily, weather), REGRESSORS)
    rows = [("intercept", intercept, n)] + [(t, float(b), n) for t, b in zip(REGRESSORS, beta)]
    spark = daily.sparkSession
    return spark.createDataFrame(rows, "term string, coefficient double, n bigint")


# Kinds of weather among the archive's codes, which are classes and no quantity.
WEATHER_KINDS = {"fog": [(45, 48)], "rain": [(51, 67), (80, 82)], "snow": [(71, 77), (85, 86)], "thunder": [(95, 99)]}
CLASSIFIER_FEATURES = [
    "precipitation_sum", "rain_sum", "temp_mean", "temp_max", "wind_gust", "humidity",
    *WEATHER_KINDS, "n_stations", "weekday", "month_of_year",
]


def classifier_frame(daily: DataFrame, weather: DataFrame, stops: DataFrame) -> DataFrame:
    """Train-days with weather and route features, NULL where unknown, and the very-late label.

    ``stops(train_no, station_seq)`` may name a stop of a train any number of times.
    """
    stops = stops.groupBy("train_no").agg(F.countDistinct("station_seq").alias("n_stations"))
    code = F.col("weather_code")
    kinds = {
        kind: sum((code.between(a, b).cast("double") for a, b in spans), F.lit(0.0)) for kind, spans in WEATHER_KINDS.items()
    }
    return (
        train_days(daily)
        .join(weather.drop("request_id"), ["train_no", "date"])
        .join(stops, "train_no")
        .withColumn("weekday", F.weekday("date").cast("double"))
        .withColumn("month_of_year", F.month("date").cast("double"))
        .withColumns(kinds)
        .withColumn("label", (F.col("final_delay") > VERY_LATE_MINUTES).cast("double"))
    )


def _newton_sums(frame: DataFrame, cols: list[str], label: str, beta: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Rows, loss, gradient and Hessian of the logistic model ``beta``.

    Every task multiplies its rows as matrices and returns one row of sums.
    """
    k = len(cols)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(1 + k + k * k)
        for batch in batches:
            *x, y = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.column_stack(x)
            eta = x @ beta
            small = np.exp(-np.abs(eta))
            p = np.where(eta >= 0, 1.0, small) / (1.0 + small)
            loss = np.maximum(eta, 0.0) - eta * y + np.log1p(small)
            n += len(y)
            sums += np.concatenate([[loss.sum()], x.T @ (y - p), ((x.T * (p * (1.0 - p))) @ x).ravel()])
        yield pa.RecordBatch.from_pydict({"n": [n], "sums": [sums.tolist()]})

    parts = frame.select(*cols, label).mapInArrow(add_up, "n long, sums array<double>")
    total = parts.agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(1 + k + k * k)]).first()
    n, loss, *sums = total
    if not n:
        return 0, 0.0, np.zeros(k), np.zeros((k, k))
    return n, loss, np.array(sums[:k]), np.array(sums[k:]).reshape(k, k)


def fit_logistic(frame: DataFrame, features: list[str], label: str = "label",
                 l2: float = 1e-3, tol: float = 1e-8) -> np.ndarray:
    """L2-regularised logistic regression by Newton's method on standardised features.

    Every iteration adds up the loss, its gradient and its Hessian (a (k+1) x
    (k+1) matrix) in one distributed pass, so only those sums reach the driver.
    A step that does not lower the loss is halved; the fit ends when steps are
    below ``tol``.  Returns the weights for [intercept, *features] on the
    standardised scale.
    """
    cols = ["_one"] + [f"_z{i}" for i in range(len(features))]
    k = len(cols)
    beta, step, best = np.zeros(k), np.zeros(k), np.inf
    while True:
        n, loss, gradient, hessian = _newton_sums(frame, cols, label, beta)
        if not n:
            return beta
        total = loss + l2 / 2 * float(beta @ beta)
        if total > best:
            step = step / 2
            if np.max(np.abs(step)) < tol:
                return beta - step
            beta = beta - step
            continue
        best = total
        step = np.linalg.solve(hessian + l2 * np.eye(k), gradient - l2 * beta)
        beta = beta + step
        if np.max(np.abs(step)) < tol:
            return beta


def delay_risk_classifier(daily: DataFrame, weather: DataFrame, stops: DataFrame,
                          holdout_share: float = 0.2) -> DataFrame:
    """Fit a logistic model on earlier days; score the later, held-out days.

    Days after the ``1 - holdout_share`` date quantile are held out, so the
    model is evaluated on days it has not seen.  Returns one row per held-out
    train-day with its label, predicted probability and prediction.
    """
    spark = daily.sparkSession
    frame = classifier_frame(daily, weather, stops).withColumn("day_num", F.unix_date("date"))
    frame = cut_lineage(frame.select("train_no", "date", "day_num", "label", *CLASSIFIER_FEATURES))
    cutoff = frame.agg(F.percentile_approx("day_num", 1.0 - holdout_share, 10_000)).first()[0]
    empty = spark.createDataFrame(
        [], "train_no string, date date, very_late boolean, p_very_late double, predicted boolean"
    )
    if cutoff is None:
        return empty
    train = frame.where(F.col("day_num") <= cutoff)
    moments = train.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(CLASSIFIER_FEATURES)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(CLASSIFIER_FEATURES)],
    ).first()

    def standardised(df: DataFrame) -> DataFrame:
        cols = [F.lit(1.0).alias("_one")]
        for i, c in enumerate(CLASSIFIER_FEATURES):
            m = moments[f"m{i}"] or 0.0
            sd = moments[f"s{i}"] or 0.0
            # An unknown value counts as the mean.
            cols.append(F.coalesce((F.col(c) - F.lit(m)) / F.lit(sd if sd > 0 else 1.0), F.lit(0.0)).alias(f"_z{i}"))
        return df.select("train_no", "date", "label", *cols)

    beta = fit_logistic(cut_lineage(standardised(train)), CLASSIFIER_FEATURES)
    test = standardised(frame.where(F.col("day_num") > cutoff))
    names = ["_one"] + [f"_z{i}" for i in range(len(CLASSIFIER_FEATURES))]
    eta = sum((F.lit(float(b)) * F.col(c) for b, c in zip(beta, names)), F.lit(0.0))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return test.select(
        "train_no", "date",
        (F.col("label") == 1.0).alias("very_late"),
        p.alias("p_very_late"),
        (p > 0.5).alias("predicted"),
    )


HALF_LIFE_DAYS = 28.0


def delay_forecast(delays: DataFrame, horizon_days: int = 7, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Seasonal forecast of each train's delay per stop for the days after its history.

    The forecast for a day is the stop's weighted mean delay on the same weekday,
    falling back to its weighted mean over all days.  The whole history counts;
    a day's weight halves with every ``half_life_days`` of age.
    """
    stop = ["train_no", "station_seq"]
    reported = with_month(delays).where(F.col("delay_min").isNotNull())
    # Days are first summed by month, weighed from its first day on; the month's own age comes in once the last day is known.
    weight = F.pow(F.lit(2.0), F.date_diff("date", "month") / half_life_days)
    months = reported.groupBy(*stop, "month", F.weekday("date").alias("weekday")).agg(
        F.sum(weight).alias("weights"),
        F.sum(weight * F.col("delay_min")).alias("weighted"),
        F.count(F.lit(1)).alias("days"),
        F.max("date").alias("date"),
        F.max_by("station", "date").alias("station"),
    )
    months = months.withColumn("last_date", F.max("date").over(Window.partitionBy("train_no")))
    aged = F.pow(F.lit(0.5), F.date_diff("last_date", "month") / half_life_days)
    by_weekday = months.groupBy(*stop, "weekday").agg(
        F.sum(aged * F.col("weights")).alias("weights"),
        F.sum(aged * F.col("weighted")).alias("weighted"),
        F.sum("days").alias("days"),
        F.max("date").alias("date"),
        F.max_by("station", "date").alias("station"),
        F.max("last_date").alias("last_date"),
    )
    mean = F.try_divide("weighted", "weights").alias("mean")
    by_stop = by_weekday.groupBy(*stop).agg(
        F.max_by("station", "date").alias("station"),
        F.max("last_date").alias("last_date"),
        F.struct(F.try_divide(F.sum("weighted"), F.sum("weights")).alias("mean"), F.sum("days").alias("days")).alias("all_days"),
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct(mean, "days")))).alias("weekdays"),
    )
    horizon = by_stop.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("ahead")).withColumn(
        "forecast_date", F.date_add("last_date", F.col("ahead")))
    same_day = F.try_element_at("weekdays", F.weekday("forecast_date"))
    basis = F.when(same_day["mean"].isNotNull(), same_day).otherwise(F.col("all_days"))
    return horizon.select(*stop, "station", "forecast_date", basis["mean"].alias("forecast_delay"), basis["days"].alias("basis_days"))

"""Odd but valid input: nothing but the odd value itself may get lost."""

import pytest
from delaylake.functions import numbers
from delaylake.operators import pages as page_ops
from delaylake.operators import weather as weather_ops
from delaylake.sources import weather as weather_source
from pyspark.sql import functions as F


@pytest.mark.parametrize("text, expected", [
    ("5", 5.0), ("-3.5", -3.5), (" 7 ", 7.0), ("1e2", 100.0), (".5", 0.5), ("5d", None), ("3f", None), ("0x1p3", None),
    ("Infinity", None), ("NaN", None), ("1e999", None), ("", None), ("n/a", None), (None, None),
])
def test_numbers(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(numbers.to_double(F.col("t"))).first()[0] == expected


def test_weather_keeps_days_beside_odd_measures(spark):
    daily = '{"daily": {"time": ["2024-01-01", "2024-01-02"], "rain_sum": 3, "temperature_2m_max": [1.5, null]}}'
    rows = [(k, "01", None, 200, body) for k, body in enumerate([daily, '{"daily": []}', '{"x": 1}', '{"daily": '])]
    given = spark.createDataFrame(rows, "request_id long, train_no string, requested_at timestamp, status int, body string")
    days = [(r.request_id, str(r.date), r.temp_max, r.rain_sum) for r in weather_ops.weather_daily(given).collect()]
    assert sorted(days) == [(0, "2024-01-01", 1.5, None), (0, "2024-01-02", None, None)]
    usable = {r.request_id: (r.n_days, r.has_daily) for r in weather_source.weather_response_scan(given).collect()}
    assert usable == {0: (2, True), 1: (None, False), 2: (None, False)}


def test_page_bodies_stay_out_of_exchanges(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/page_fetches.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = page_ops.chosen_payloads(pages)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan

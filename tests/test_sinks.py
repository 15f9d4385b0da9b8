"""Writers: reruns add nothing, merges do not depend on order, write-once holds."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from delaylake.operators import merge
from delaylake.plans import history, weather
from delaylake.session import checkpoint_root, read_table
from delaylake.sinks import tables


def _fresh(spark, label):
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:8]}"


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_delay_merge_is_order_free_and_idempotent(spark, data_dir):
    pages = read_table(spark, f"{data_dir}/odd", "page_fetches")
    expected = _sorted(merge.delay_history(pages).select(*history.DELAY_COLUMNS))
    late_first = pages.where(F.col("fetched_at") >= F.lit("2024-01-01").cast("timestamp"))
    early = pages.where(~(F.col("fetched_at") >= F.lit("2024-01-01").cast("timestamp")))
    path = _fresh(spark, "merge")
    assert history.merge_delays(spark, late_first, path)
    history.merge_delays(spark, early, path)
    assert _sorted(history.read_delay_table(spark, path)) == expected
    assert history.merge_delays(spark, pages, path) is False
    assert _sorted(history.read_delay_table(spark, path)) == expected


def test_weather_merge_matches_latest(spark, data_dir):
    responses = read_table(spark, f"{data_dir}/odd", "weather_responses")
    path = _fresh(spark, "wmerge")
    weather.merge_weather(spark, responses.where("request_id % 2 = 0"), path)
    weather.merge_weather(spark, responses, path)
    got = weather.weather_table(spark, path).read().drop("requested_at")
    assert _sorted(got) == _sorted(weather.weather_ops.weather_history(responses))


def test_write_once_skips_existing_and_empty(spark):
    path = _fresh(spark, "once")
    rows = spark.createDataFrame([("1", dt.date(2024, 1, 1))], "train_no string, date date")
    assert tables.write_once(rows.limit(0), path) is False
    assert tables.write_once(rows, path) is True
    assert tables.write_once(rows.union(rows), path) is False
    assert spark.read.parquet(path).count() == 1


def test_weather_append_missing_only_new_trains(spark, data_dir):
    responses = read_table(spark, f"{data_dir}/sf0.001", "weather_responses")
    out = _fresh(spark, "wload")
    first = responses.where("train_no < '005'")
    weather.run_weather_load(spark, first, out)
    before = spark.read.parquet(f"{out}/weather").count()
    weather.run_weather_load(spark, responses, out, mode="append")
    after = spark.read.parquet(f"{out}/weather")
    expected = weather.weather_ops.weather_rows(responses).count()
    assert after.count() == expected
    assert before < expected
    weather.run_weather_load(spark, responses, out, mode="append")
    assert spark.read.parquet(f"{out}/weather").count() == expected


def test_interrupted_writes_are_replaced(spark, tmp_path):
    rows = spark.createDataFrame([("1", 1), ("1", 2), ("2", 3)], "train_no string, n int")
    # A half-written table: data files without a mark of success.
    once = str(tmp_path / "once")
    rows.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(once)
    assert tables.write_once(rows, once) is True
    assert spark.read.parquet(once).count() == 3
    # A train that is short of rows because the list of finished trains never got it.
    trains = str(tmp_path / "trains")
    rows.where("n = 1").write.partitionBy("train_no").parquet(trains)
    for _ in range(2):
        tables.append_pending(spark, rows, trains, order=["n"])
        assert spark.read.parquet(trains).count() == 3

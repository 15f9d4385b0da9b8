"""Statistics and plans over small tables whose results are worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from delaylake.operators import  daily, freshness, merge, stats, study
from tests.test_cases import pages_df, with_scripts

DELAYS = "train_no string, date date, station_seq int, station string, delay_min double"
DAILY = "train_no string, date date, stations_reported long, max_delay double, mean_delay double, final_delay double"
WEATHER = "train_no string, date date, precipitation_sum double, rain_sum double, weather_code int, request_id long"
MONDAY = dt.date(2024, 1, 1)


def day(n):
    return MONDAY + dt.timedelta(days=n)


def values(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def delays(spark):
    return spark.createDataFrame([
        ("1", day(0), 0, "A", 0.0), ("1", day(0), 1, "B", 20.0), ("1", day(0), 2, "C", None), ("1", day(0), 3, "A", 15.0),
        ("1", day(31), 0, "A", 40.0), ("2", day(0), 0, "A", 6.0), ("2", day(1), 0, "b ", None), ("3", day(0), 0, None, 9.0)], DELAYS)


def finals(spark, train, found):
    return spark.createDataFrame([(train, day(d), 1, v, v, v) for d, v in found.items()], DAILY)


def test_stations_and_propagation(delays):
    assert values(daily.station_daily_delay(delays.where("station = 'A'"))) == [("A", day(0), 2, 7.0, 15.0), ("A", day(31), 1, 40.0, 40.0)]
    assert values(daily.delay_propagation(delays)) == [("1", day(0), 1, "B", 20.0, 0, 20.0), ("1", day(0), 3, "A", 15.0, 1, -5.0)]


def test_punctuality_counts_the_threshold_as_on_time(delays):
    assert values(daily.monthly_punctuality(delays.where("train_no = '1'"))) == [("1", "2024-01", 3, 2, 2 / 3), ("1", "2024-02", 1, 0, 0.0)]


def test_weekdays_start_on_monday(spark):
    found = daily.delay_by_weekday(finals(spark, "1", {0: 4.0, 7: 6.0, 6: 1.0, 13: None}))
    assert values(found) == [("1", 1, 2, 5.0), ("1", 7, 1, 1.0)]


def test_anomalies_need_days_and_spread(spark):
    usual = {d: float(d % 2) for d in range(20)}
    found = daily.delay_anomaly_days(finals(spark, "1", usual | {20: 50.0}).unionAll(finals(spark, "2", {d: 3.0 for d in range(20)})))
    row = found.first()
    assert found.count() == 1 and (row.date, row.final_delay, row.train_mean) == (day(20), 50.0, pytest.approx(60 / 21))
    assert daily.delay_anomaly_days(finals(spark, "1", {0: 0.0, 1: 0.0, 2: 99.0})).isEmpty()


def test_rankings_break_ties_by_name(spark, delays):
    assert values(stats.worst_stations(delays, k=2, min_obs=1)) == [(1, "B", 1, 20.0), (2, "A", 4, 15.25)]
    days = finals(spark, "2", {0: 5.0, 1: None}).unionAll(finals(spark, "1", {0: 5.0})).unionAll(finals(spark, "3", {0: 1.0}))
    assert values(stats.worst_trains(days, k=2)) == [(1, "1", 1, 5.0), (2, "2", 1, 5.0)]


def test_approximate_counts_are_exact_for_few_trains(delays):
    assert values(stats.approx_station_train_counts(delays.where("station is not null"))) == [("A", 2), ("B", 1)]


def test_weather_effects(spark):
    days = finals(spark, "1", {0: 10.0, 1: 30.0, 2: 20.0, 3: None, 4: 7.0})
    weather = spark.createDataFrame(
        [("1", day(0), 0.0, 0.0, 3, 1), ("1", day(1), 2.0, 1.0, 63, 1), ("1", day(2), 1.0, 0.9, 3, 1), ("1", day(3), 5.0, 5.0, 3, 1)], WEATHER)
    assert values(stats.rain_delay_effect(days, weather)) == [("1", 1, 2, 30.0, 15.0, 15.0)]
    assert values(stats.weather_code_delay_profile(days, weather)) == [(3, 2, 1, 15.0), (63, 1, 1, 30.0)]
    found = stats.delay_precip_correlation(days, weather).first()
    assert (found.n, found.corr) == (3, pytest.approx(1.0))
    gaps = stats.weather_gaps(days, weather).first().asDict()
    assert gaps["train_no"] == "1" and 1 in gaps.values()


def dry_spell(spark):
    """Four train-days with different delays, all without rain."""
    weather = [("1", day(d), 0.0, 0.0, 3, 1) for d in range(-1, 4)]
    return finals(spark, "1", {0: 10.0, 1: 30.0, 2: 20.0, 3: 5.0}), spark.createDataFrame(weather, WEATHER)


def test_no_correlation_with_constant_precipitation(spark):
    assert values(stats.delay_precip_correlation(*dry_spell(spark))) == [("1", 4, None)]


def test_no_lagged_correlation_with_constant_precipitation(spark):
    assert values(stats.lagged_precip_correlation(*dry_spell(spark))) == [("1", 4, 1, None)]


def test_outlook_uses_stops_before_the_last_report(delays):
    assert values(stats.arrival_outlook(delays)) == [("1", 0, "right_time", 1, 15.0, 15.0, 1.0), ("1", 1, "late", 1, 15.0, 15.0, 1.0)]


# ---- invented pages -------------------------------------------------------------------

def page(rows, labels=("A", "B")):
    head = ",".join(f"{{'label':'{x}'}}" for x in labels)
    body = ",\n".join(f"[new Date({d.year},{d.month - 1},{d.day}),{','.join(map(str, v))}]" for d, v in rows)
    return with_scripts(f"[[{{'type':'date'}},{head}],\n{body}]", "[['Stations','late','x'],['A',1,4],['B','n/a',5]]")


def test_revisions_compare_fetches_in_order(spark):
    bodies = [("T_1", page([(day(0), [1, "null"]), (day(1), [5, 5])])), ("T_1", page([(day(0), [1, 8]), (day(1), [5, 5]), (day(1), [6, 6])])),
              ("T_1", page([(day(0), [4, "null"]), (day(1), [5, 7])]))]
    pages = pages_df(spark, bodies)  # fetched an hour apart on 2 January
    # 1 January: 1 -> 1 -> 4 and NULL -> 8 -> NULL; 2 January is listed twice by the second page.
    expected = [(0, 2, 1, 0, 0.5, 1.0), (1, 4, 3, 1, 0.75, 1.5)]
    assert values(freshness.delay_revisions(pages.unionAll(pages))) == expected


def test_revisions_move_a_day_as_one_row(spark):
    bodies = [("T_1", page([(day(0), [1, 2])])), ("T_1", page([(day(0), [3])], ["A"])), ("T_1", page([(day(0), [3, 5])]))]
    found = freshness.delay_revisions(pages_df(spark, bodies))
    # The second page lacks the second stop, so the first is compared with the third there.
    assert values(found) == [(1, 3, 2, 0, 2 / 3, 5 / 3)]
    assert "station_seq" not in found._jdf.queryExecution().executedPlan().toString()


def test_refetch_plan_fills_what_no_download_covers(spark):
    as_of = dt.date(2024, 3, 1)
    entries = [(n, f"Train {n}", "p", 0, i) for i, n in enumerate("1234")]
    entries = spark.createDataFrame(entries, "train_no string, name string, path string, category_seq int, item_seq int").selectExpr("*", "'c' as category")
    downloads = [("1", dt.date(2024, 2, 20), 365), ("2", as_of, 365), ("3", dt.date(2024, 1, 1), 365), ("3", dt.date(2024, 2, 10), 30), ("9", as_of, 30)]
    downloads = spark.createDataFrame(downloads, "train_no string, day date, window_days int")
    plan = {r.train_no: (r.first_missing, r.missing_days, r.duration) for r in freshness.refetch_plan(entries, downloads, as_of, "https://h").collect()}
    assert plan == {
        "1": (dt.date(2024, 2, 20), 10, "1m"), "3": (dt.date(2024, 1, 1), 10 + 20, "3m"), "4": (dt.date(2023, 3, 2), 365, "1y")}
    row = freshness.refetch_plan(entries, downloads, as_of, "https://h").where("train_no = '3'").first()
    assert (row.file_name, row.url) == ("Train_3_3.html", "https://h/train/Train_3-3/history?d=3m")
    answered = [(t, as_of, freshness.WINDOW_DAYS[d]) for t, (_, _, d) in plan.items()]
    assert freshness.refetch_plan(entries, downloads.unionAll(spark.createDataFrame(answered, downloads.schema)), as_of, "https://h").isEmpty()


def test_downloads_without_delays_cover_nothing(spark):
    pages = pages_df(spark, [("T_1", page([(day(0), [1, 2])])), ("T_1", "<html></html>"), ("T_2", "<html></html>")])
    assert values(freshness.covering_downloads(pages)) == [("1", day(1), 365)]
    assert freshness.covering_downloads(pages.drop("duration").selectExpr("*", "'2w' as duration")).isEmpty()


# ---- the study ------------------------------------------------------------------------

def test_effects_equal_a_regression_with_a_level_per_train_and_month(spark):
    rng = np.random.default_rng(4)
    rows = []
    for train, category in (("1", "Mail"), ("2", "Mail"), ("3", None), ("4", "steady")):
        for d in range(0, 90, 2):
            rain, temp, wind, humidity = rng.normal(size=4)
            feast = float(d % 10 == 0)
            late = 3 * rain - temp + 5 * feast + 40 * (d // 31) + 100 * int(train) + rng.normal()
            if category == "steady":
                humidity, wind = 50.1, 2 * temp  # one never varies, two are not told apart
            rows.append((train, day(d), float(late), float(rain), float(temp), float(wind), float(humidity), feast, category))
    table = spark.createDataFrame(rows, "train_no string, date date, final_delay double, rain_sum double, temp_mean double, "
                                        "wind_gust double, humidity double, festival double, category string")
    found = {(r.category, r.factor): r for r in study.factor_effects(table).collect()}
    assert len(found) == 15
    for category, count in (("Mail", 2), (None, 1)):
        own = [r for r in rows if r[-1] == category]
        levels = sorted({(r[0], r[1].month) for r in own})
        x = np.array([[*r[3:8], *[float((r[0], r[1].month) == lv) for lv in levels]] for r in own])
        y = np.array([r[2] for r in own])
        beta = np.linalg.solve(x.T @ x, x.T @ y)
        spread = ((y - x @ beta) ** 2).sum() / (len(own) - x.shape[1])
        errors = np.sqrt(spread * np.diag(np.linalg.inv(x.T @ x)))
        for k, factor in enumerate(study.FACTORS):
            r = found[category, factor]
            assert (r.trains, r.train_days) == (count, len(own))
            assert (r.effect, r.std_error) == pytest.approx((beta[k], errors[k]), rel=1e-6)
    assert all(found["steady", f].effect is None for f in study.FACTORS)


def test_a_factor_that_never_varies_is_left_out():
    products = np.diag([4.0, 0.0, 9.0])
    products[0, 2] = products[2, 0] = 6.0
    assert study.solved(products, [True, False], 5) == [(1.5, 0.0), (None, None)]
    assert study.solved(products, [False, False], 5) == [(None, None)] * 2
    assert study.solved(products, [True, False], 0) == [(1.5, None), (None, None)]


def test_trains_without_study_rows_have_a_reason(spark):
    trains = spark.createDataFrame([("1", "Mail"), ("2", "Mail"), ("3", "Mail")], "train_no string, category string")
    days = finals(spark, "1", {0: 1.0, 13: 2.0}).unionAll(finals(spark, "2", {0: 1.0})).unionAll(finals(spark, "3", {0: None})).unionAll(finals(spark, "8", {0: 3.0}))
    weather = spark.createDataFrame([("1", day(0), 1.0, 1.0, 1.0, 1.0), ("1", day(13), 1.0, 1.0, 1.0, 1.0), ("2", day(0), None, 1.0, 1.0, 1.0), ("8", day(0), 1.0, 1.0, 1.0, 1.0)],
                                    "train_no string, date date, rain_sum double, temp_mean double, wind_gust double, humidity double")
    table = study.study_table(days, weather, trains)
    assert {(r.train_no, r.date, r.festival, r.category) for r in table.collect()} == {
        ("1", day(0), 0.0, "Mail"), ("1", day(13), 1.0, "Mail"), ("8", day(0), 0.0, None)}
    assert values(study.trains_without_rows(trains, days, table)) == [("2", "Mail", "no_weather"), ("3", "Mail", "no_delays")]
    assert math.isclose(table.agg({"final_delay": "sum"}).first()[0], 6.0)

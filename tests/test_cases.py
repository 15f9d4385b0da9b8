"""Hand-written pages and documents covering the edge cases of each rule.

All pages, catalogues and responses below are made up for the tests.
"""

import datetime as dt

import pytest

from delaylake.operators import  series, summary
from delaylake.operators import weather as weather_ops
from delaylake.sources import pages as page_source
from delaylake.sources import weather as weather_source

BASE_PAGE = """<html><head><script>var t="</p>";</script>
<!-- <script>et.rsStat.primaryData = [['decoy']];</script> -->
<script>
et.rsStat.primaryData = [['Stations','band_low','band_high','x'],['ZED',2,0,3],['ABC',0,1,40]];
et.rsStat.tooltipData = [[{'type':'date'},{'label':'ZED'},{'label':'ABC'}],
[new Date(2023,11,31),-2,null],
[new Date(2024,0,1),8,40]];
</script></head><body></body></html>"""

PAGE_SCHEMA = (
    "fetch_id bigint, train_no string, path string, url string, duration string, status int, "
    "location string, fetched_at timestamp, landed_at timestamp, body string"
)


def pages_df(spark, bodies, status=200):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5)
    rows = []
    for i, (name, body) in enumerate(bodies):
        rows.append((i + 1, name.rsplit("_", 1)[-1], f"raw_html/2024/01/02/{i + 1}/{name}.html", "u", "1y",
                     status, None, ts + dt.timedelta(hours=i), ts + dt.timedelta(hours=i), body))
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def with_scripts(series_literal=None, summary_literal=None, extra=""):
    parts = []
    if summary_literal is not None:
        parts.append(f"et.rsStat.primaryData = {summary_literal};")
    if series_literal is not None:
        parts.append(f"et.rsStat.tooltipData = {series_literal};")
    return f"<html>{extra}<script>\n" + "\n".join(parts) + "\n</script></html>"


def test_base_page_delays(spark):
    df = pages_df(spark, [("Hill_Mail_01234", BASE_PAGE)])
    got = sorted((r.train_no, r.date, r.station_seq, r.station, r.delay_min) for r in series.page_delays(df).collect())
    assert got == [
        ("01234", dt.date(2023, 12, 31), 0, "ZED", -2.0),
        ("01234", dt.date(2023, 12, 31), 1, "ABC", None),
        ("01234", dt.date(2024, 1, 1), 0, "ZED", 8.0),
        ("01234", dt.date(2024, 1, 1), 1, "ABC", 40.0),
    ]


def test_marker_only_script_hides_later_assignment(spark):
    body = "<script>// primaryData will follow</script>" + with_scripts(
        "[[{'type':'date'},{'label':'A'}],[new Date(2024,0,5),1]]", "[['Stations','x'],['A',1]]"
    )
    df = pages_df(spark, [("T_1", body)])
    dec, _ = summary.chosen_candidates(df)
    assert dec.first().state == "no_payload"
    assert series.page_delays(df).count() == 1


def test_summary_over_lines_has_no_payload(spark):
    body = with_scripts(None, "[['Stations','x'],\n['A',1]]")
    df = pages_df(spark, [("T_1", body)])
    assert summary.chosen_candidates(df)[0].first().state == "no_payload"


def test_trailing_comma_and_apostrophe(spark):
    bad = with_scripts("[[{'type':'date'},{'label':'A'}],[new Date(2024,0,5),1],]")
    good = with_scripts(None, "[['Stations','x'],[\"St John's\",1]]")
    df = pages_df(spark, [("T_1", bad), ("U_2", good)])
    assert series.chosen_candidates(df)[0].where("train_no = '1'").first().state == "bad_json"
    assert summary.summary_table(df).where("train_no = '2'").first().station == "St John's"


def test_dates_impossible_and_spaced(spark):
    impossible = with_scripts("[[{'type':'date'},{'label':'A'}],[new Date(2024,12,5),1],[new Date(2024,1,29),2]]")
    spaced = with_scripts("[[{'type':'date'},{'label':'A'}],[new Date(2024, 0, 5),1]]")
    df = pages_df(spark, [("T_1", impossible), ("U_2", spaced)])
    rows = series.series_table(df).collect()
    assert [(r.train_no, r.date) for r in rows] == [("1", dt.date(2024, 2, 29))]
    dec, cand = series.chosen_candidates(df)
    reasons = {(r.train_no, r.reason) for r in series.rejects(dec, cand).collect()}
    assert reasons == {("1", "bad_date"), ("2", "bad_json")}


def test_widths_repeats_and_text_cells(spark):
    lit = ("[[{'type':'date'},{'label':'ZED'},{'label':'ABC'},{'label':'ZED'}],"
           "[new Date(2024,0,1),1],[new Date(2024,0,2),1,2,3,4],[new Date(2024,0,3),'n/a',2,3]]")
    df = pages_df(spark, [("T_1", with_scripts(lit))])
    rows = {r.row_seq: r for r in series.series_table(df).collect()}
    assert set(rows) == {0, 2}
    assert rows[0].delays == [1.0, None, None]
    assert rows[2].delays == [None, 2.0, 3.0]
    assert rows[2].stations == ["ZED", "ABC", "ZED"]
    dec, cand = series.chosen_candidates(df)
    reasons = sorted(r.reason for r in series.rejects(dec, cand).collect())
    assert reasons == ["bad_number", "bad_width"]


def test_bad_headers(spark):
    repeated = with_scripts(None, "[['Stations','x','x'],['A',1,2]]")
    missing = with_scripts(None, "[['Stop','x'],['A',1]]")
    df = pages_df(spark, [("T_1", repeated), ("U_2", missing)])
    dec, _ = summary.chosen_candidates(df)
    assert {r.state for r in dec.collect()} == {"bad_header"}


def test_smallest_path_wins_and_empty_body_skipped(spark):
    a = with_scripts("[[{'type':'date'},{'label':'A'}],[new Date(2024,0,1),1]]")
    b = with_scripts("[[{'type':'date'},{'label':'B'}],[new Date(2024,0,1),2]]")
    df = pages_df(spark, [("Old_Name_7", a), ("New_Name_7", b), ("Empty_8", "")])
    got = series.page_delays(df).collect()
    assert [(r.train_no, r.station) for r in got] == [("7", "A")]
    assert page_source.page_scan(df).count() == 2


def test_statuses(spark):
    rows = [(1, "1", "a/x_1.html", 200, "b"), (2, "1", "a/x_1.html", 302, "b"),
            (3, "1", "a/x_1.html", 404, "b"), (4, "1", "a/x_1.html", None, None)]
    df = spark.createDataFrame(rows, "fetch_id bigint, train_no string, path string, status int, body string")
    got = {r.fetch_id: r.outcome for r in page_source.response_triage(df).collect()}
    assert got == {1: "ok", 2: "redirect", 3: "failed", 4: "failed"}


CATALOG = """{"description": "made up", "total_trains": 9, "categories": {
 "b_cat": [{"train_no": "01234", "name": " Hill  Mail", "type": "Mail"},
           {"train_no": "555", "name": "Lake\\tExpress", "type": "Express"}],
 "a_cat": [{"train_no": "01234", "name": "Hill Mail", "type": "Mail", "distance_km": "~12 km"}]}}"""


def test_weather_daily_cut_pad_and_failures(spark):
    body = ('{"daily": {"time": ["2024-01-01", "2024-01-02"], "temperature_2m_max": [1.5, null, 9], '
            '"rain_sum": [0.5], "weather_code": [3, 61]}}')
    rows = [
        (1, "1", 200, body, dt.datetime(2024, 1, 1)),
        (2, "1", 200, '{"error": true}', dt.datetime(2024, 1, 2)),
        (3, "1", 500, '{"error": true}', dt.datetime(2024, 1, 3)),
        (4, "1", 200, "{not json", dt.datetime(2024, 1, 4)),
        (5, "1", None, None, dt.datetime(2024, 1, 5)),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, train_no string, status int, body string, requested_at timestamp")
    got = sorted((r.date, r.temp_max, r.rain_sum, r.weather_code) for r in weather_ops.weather_daily(df).collect())
    assert got == [(dt.date(2024, 1, 1), 1.5, 0.5, 3), (dt.date(2024, 1, 2), None, None, 61)]
    scan = {r.request_id: (r.n_days, r.has_daily) for r in weather_source.weather_response_scan(df).collect()}
    assert scan == {1: (2, True), 2: (None, False)}
    dropped = {r.request_id: r.reason for r in weather_source.dropped_responses(df).collect()}
    assert dropped == {2: "no_daily", 3: "failed_status", 4: "bad_json", 5: "failed_status"}

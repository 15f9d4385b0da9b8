"""Stops placed on the map by code and name, and the weather requests that follow."""

import math
import re
from html import unescape

from delaylake.operators import stops
from delaylake.plans import weather
from delaylake.session import read_table
from tests import bruteforce
from tests.test_cases import pages_df

FEATURES = "feature_seq int, properties struct<code: string, name: string, lat: double, long: double>"


def km(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1)))


def page(*rows):
    """A made-up page whose table has the given rows of cells."""
    cells = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>\n" for row in rows)
    return f"<html><script>var x = '<tr><td>NO</td><td>No</td></tr>';</script><table>{cells}</table></html>"


def test_stops_are_placed_by_code_then_name(spark):
    features = [
        (0, ("AB", "Abbey", None, 5.0)), (1, ("AB", "Abbey", 10.0, 70.0)), (2, ("AB", "Abbey", 11.0, 70.0)), (3, (" cd", "Cross", 20.0, 70.0)),
        (4, (None, "Fort &  Mill", 30.0, 70.0)), (5, ("X1", "fort & mill ", 12.0, 70.0)), (6, ("X2", "", 1.0, 1.0)), (7, ("EF", "Elm", 31.0, 70.0)),
    ]
    mill = ("??", "Fort &amp; Mill")
    bodies = [
        ("One_1", page(("AB", "Abbey"), mill, ("Cd ", "Cross"), mill, ("EF", "<b>Elm</b>"), ("one",), ("a", "b", "c"), ("ZZ", ""))),
        ("Two_2", page(mill) + "<!-- <tr><td>AB</td><td>Abbey</td></tr> -->"), ("Three_3", "<html></html>"),
    ]
    placed = stops.placed_stops(stops.page_stops(pages_df(spark, bodies)), spark.createDataFrame(features, FEATURES))
    assert sorted((r.train_no, r.stop_seq, r.station, r.station_name, r.match, r.feature_seq, r.lat) for r in placed.collect()) == [
        ("1", 0, "AB", "Abbey", "code", 1, 10.0),
        ("1", 1, "??", "Fort & Mill", "name", 5, 12.0),
        ("1", 2, "Cd ", "Cross", "folded", 3, 20.0),
        ("1", 3, "??", "Fort & Mill", "name", 4, 30.0),
        ("1", 4, "EF", "Elm", "code", 7, 31.0),
        ("1", 5, "ZZ", "", "none", None, None),
        ("2", 0, "??", "Fort & Mill", "name", 4, 30.0),
    ]


def expected_stops(pages, features):
    known = [(f.feature_seq, f.properties.code, f.properties.name, (f.properties.lat, f.properties.long)) for f in features]
    known = sorted(f for f in known if None not in f[3])
    fold = lambda text: " ".join((text or "").split()).upper()
    by_code, by_folded, by_name = {}, {}, {}
    for seq, code, name, at in known:
        if code is not None:
            by_code.setdefault(code, (seq, *at))
            by_folded.setdefault(code.strip().upper(), (seq, *at))
        by_name.setdefault(fold(name), []).append((seq, *at))
    for train, chosen in bruteforce.chosen_pages(pages).items():
        html = re.sub(r"(?is)<!--.*?-->|<script\b.*?</script\s*>", "", chosen["body"])
        rows = [re.findall(r"(?is)<td[^>]*>(.*?)</td>", r) for r in re.findall(r"(?is)<tr[^>]*>(.*?)</tr>", html)]
        rows = [tuple(map(unescape, r)) for r in rows if len(r) == 2]
        anchors = [k for k, (code, _) in enumerate(rows) if code in by_code]
        for k, (code, name) in enumerate(rows):
            near = by_code[rows[min(anchors, key=lambda a: (abs(a - k), a))][0]][1:] if anchors else None
            namesakes = by_name.get(fold(name), []) if fold(name) else []
            found = [("code", by_code.get(code)), ("folded", by_folded.get(code.strip().upper()))]
            found.append(("name", min(namesakes, key=lambda f: (km(near, f[1:]) if near else 0, f[0]), default=None)))
            match, place = next(((way, place) for way, place in found if place), ("none", (None,) * 3))
            yield (train, k, code, name, match, *place)


def test_station_match_equals_plain_search(spark, tables_dir, tmp_path):
    counts = weather.run_station_match(spark, tables_dir, str(tmp_path))
    pages = [r.asDict() for r in read_table(spark, tables_dir, "page_fetches").collect()]
    expected = sorted(expected_stops(pages, read_table(spark, tables_dir, "station_features").collect()), key=repr)
    found = spark.read.parquet(f"{tmp_path}/stops")
    assert sorted(map(tuple, found.collect()), key=repr) == expected
    assert counts["stops"] == len(expected) > 0
    assert {r.station for r in spark.read.parquet(f"{tmp_path}/unmatched_stops").collect()} == {e[2] for e in expected if e[4] == "none"}

    # Requests are for trains without coordinates so far, at the place of their first stop.
    rejected = {r.train_no for r in weather.weather_request_rejects(spark, tables_dir).where("reason = 'no_coords'").collect()}
    first = {e[0]: e[6:] for e in expected if e[1] == 0}
    requests = spark.read.parquet(f"{tmp_path}/weather_requests").collect()
    assert len(requests) == counts["requests"]
    assert all(r.train_no in rejected and (r.lat, r.lon) == first[r.train_no] for r in requests)
    spans = {r.train_no for r in weather._coords_and_spans(spark, tables_dir)[1].where("start_date <= end_date").collect()}
    assert {r.train_no for r in requests} == {t for t in rejected & spans if first.get(t, (None,))[0] is not None}

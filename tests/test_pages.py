"""Page parsing against the plain-Python rules on the landing tables."""

from collections import Counter

from delaylake.operators import pages as page_ops
from delaylake.operators import series, summary
from delaylake.session import read_table
from delaylake.sources import pages as page_source

from tests import bruteforce as bf


def _landing(spark, tables_dir):
    df = read_table(spark, tables_dir, "page_fetches")
    return df, [r.asDict() for r in df.collect()]


def test_page_scan_and_keys(spark, tables_dir):
    df, raw = _landing(spark, tables_dir)
    ok = bf.ok_pages(raw)
    got = {r.fetch_id: r for r in page_source.page_scan(df).collect()}
    assert set(got) == {p["fetch_id"] for p in ok}
    for p in ok:
        assert got[p["fetch_id"]].train_no_from_name == bf.stem_train(p["path"])
        assert got[p["fetch_id"]].html == p["body"]
    keys = {r.fetch_id: r.train_no for r in page_source.page_keys(df).collect()}
    assert keys == {p["fetch_id"]: bf.stem_train(p["path"]) for p in ok}


def test_script_blocks_match(spark, tables_dir):
    df, raw = _landing(spark, tables_dir)
    expected = Counter(
        (p["fetch_id"], i, s) for p in bf.ok_pages(raw) for i, s in enumerate(bf.scripts(p["body"]))
    )
    got = Counter((r.fetch_id, r.script_seq, r.script) for r in page_ops.script_blocks(df).collect())
    assert got == expected


def test_payloads_match(spark, tables_dir):
    df, raw = _landing(spark, tables_dir)
    expected = {p["fetch_id"]: bf.payloads(p["body"]) for p in bf.ok_pages(raw)}
    s = {r.fetch_id: r.payload for r in page_ops.summary_payload(df).collect()}
    t = {r.fetch_id: r.payload for r in page_ops.series_payload(df).collect()}
    assert s == {k: v[0] for k, v in expected.items()}
    assert t == {k: v[1] for k, v in expected.items()}


def test_delay_long_matches_row_rules(spark, tables_dir):
    df, raw = _landing(spark, tables_dir)
    expected = Counter(bf.delay_long(raw))
    got = Counter(
        (r.fetch_id, r.train_no, r.date, r.station_seq, r.station, r.delay_min)
        for r in series.delay_long(df).collect()
    )
    assert got == expected


def test_series_table_uses_smallest_path(spark, tables_dir):
    df, raw = _landing(spark, tables_dir)
    expected = {}
    for train, p in bf.chosen_pages(raw).items():
        for seq, date, stations, delays in bf.series_rows(bf.decode(bf.payloads(p["body"])[1], dates=True)):
            expected[(train, seq)] = (date, stations, delays)
    got = {(r.train_no, r.row_seq): (r.date, r.stations, r.delays) for r in series.series_table(df).collect()}
    assert got == expected


def test_summary_table_matches(spark, tables_dir):
    df, raw = _landing(spark, tables_dir)
    expected = {}
    for train, p in bf.chosen_pages(raw).items():
        for seq, station, metrics, avg in bf.summary_rows(bf.decode(bf.payloads(p["body"])[0])):
            expected[(train, seq)] = (station, metrics, avg)
    got = {
        (r.train_no, r.station_seq): (r.station, r.metrics, r.avg_delay_min)
        for r in summary.summary_table(df).collect()
    }
    assert got == expected


def test_rows_per_page_law(spark, tables_dir):
    """Rows per page equal valid data rows times labels."""
    df, _ = _landing(spark, tables_dir)
    _, cand = series.chosen_candidates(df)
    valid = series.valid_rows(cand)
    per_row = sum(len(r.stations) for r in valid.collect())
    assert series.page_delays(df).count() == per_row

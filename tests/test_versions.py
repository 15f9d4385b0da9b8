"""Merged tables: complete versions, reads of single months, stops and reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from delaylake.operators import merge, series
from delaylake.plans import history
from delaylake.session import read_table

ROWS = "train_no string, date date, station_seq int, station string, delay_min double, fetch_id long, fetched_at timestamp"


def row(fetch, month, delay, train="1"):
    return (train, dt.date(2024, month, 1), 0, "A", float(delay), fetch, dt.datetime(2024, 6, fetch))


@pytest.fixture
def table(spark, tmp_path):
    return history.delay_table(spark, str(tmp_path / "delays"))


def merged(spark, table, rows, inputs=None):
    new = None if inputs is None else spark.createDataFrame([(i,) for i in inputs], "input_id long")
    return table.merge(spark.createDataFrame(rows, ROWS), new)


def delays(table, version=None):
    return sorted((r.train_no, r.date.month, r.delay_min) for r in table.read(version).collect())


def test_versions_stay_readable_and_count_their_changes(spark, table):
    assert table.read().count() == 0 and table.facts().count() == 0
    first = merged(spark, table, [row(5, 1, 10), row(5, 2, 20)], [5])
    assert tuple(first)[2:] == (1, 2, 0, 2)
    second = merged(spark, table, [row(6, 1, 11), row(3, 2, 99), row(3, 3, 30)], [6, 3])
    assert tuple(second)[2:] == (2, 1, 1, 3)  # the older fetch inserts a row but replaces none
    assert delays(table) == [("1", 1, 11.0), ("1", 2, 20.0), ("1", 3, 30.0)]
    assert delays(table, 1) == [("1", 1, 10.0), ("1", 2, 20.0)]
    assert merged(spark, table, [row(6, 1, 11)]) is None
    assert table.versions() == [1, 2]
    assert {r.input_id for r in table.inputs().collect()} == {3, 5, 6}


def test_monthly_versions_end_in_the_merged_history(spark, data_dir, tmp_path):
    pages = read_table(spark, f"{data_dir}/odd", "page_fetches").where("landed_at < '2023-05-01' or landed_at > '2024-12-01'")
    out = str(tmp_path / "delays")
    facts = history.run_delay_versions(pages, out).orderBy("version").collect()
    fetches = series.fetch_long_rows(pages).select("fetch_id", *merge.DELAY_KEY, "fetched_at").collect()
    landed = {}
    for r in pages.where("status between 200 and 299 and length(body) > 0").select("fetch_id", F.date_format("landed_at", "yyyy-MM")).collect():
        landed[r[0]] = min(r[1], landed.get(r[0], r[1]))
    winner, total = {}, 0
    assert [f.label for f in facts] == sorted(set(landed.values()))
    for fact in facts:
        before = dict(winner)
        for r in fetches:
            key = tuple(r)[1:4]
            if landed[r.fetch_id] == fact.label and (key not in winner or (r.fetched_at, r.fetch_id) > winner[key]):
                winner[key] = (r.fetched_at, r.fetch_id)
        total += fact.inserted_rows
        updated = sum(winner[k] != v for k, v in before.items())
        new = sum(m == fact.label for m in landed.values())
        assert (fact.new_inputs, fact.inserted_rows, fact.updated_rows, fact.total_rows) == (new, len(winner) - len(before), updated, total)
    expected = merge.delay_history(pages).select(*history.DELAY_COLUMNS)
    assert history.read_delay_table(spark, out).exceptAll(expected).isEmpty() and expected.count() == total
    assert history.run_delay_versions(pages, out).count() == len(facts)

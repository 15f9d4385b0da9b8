"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

import re

import pytest

from delaylake.operators import accuracy, merge, series, summary
from delaylake.operators import pages as page_ops
from delaylake.operators import weather as weather_ops
from delaylake.plans import  pages
from delaylake.session import read_table
from delaylake.sources import pages as page_source


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_scan_is_pruned_and_filtered(spark, data_dir):
    df = series.delay_long(read_table(spark, f"{data_dir}/sf0.001", "page_fetches"))
    text = _plan(df)
    assert "ReadSchema: struct<fetch_id:bigint,path:string,status:int,fetched_at:timestamp,body:string>" in text
    assert "GreaterThanOrEqual(status,200)" in text


def _formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("query", [series.delay_long, series.series_table, summary.summary_table])
def test_no_filter_repeats_the_decoding(spark, data_dir, query):
    """Filters must not carry the regex or JSON work (it would run twice)."""
    text = _formatted(query(read_table(spark, f"{data_dir}/sf0.001", "page_fetches")))
    conditions = [line for line in text.splitlines() if line.startswith("Condition")]
    assert conditions
    assert not any("from_json" in c or "regexp_extract_all" in c for c in conditions)


@pytest.mark.parametrize("query", [page_source.page_scan, page_ops.script_blocks, page_ops.first_script_with])
@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_copies_are_removed_without_moving_pages(spark, data_dir, tmp_path, monkeypatch, query, broadcast_limit):
    monkeypatch.setattr(page_source, "MAX_BROADCAST_COPIES", broadcast_limit)
    pages = read_table(spark, f"{data_dir}/sf0.001", "page_fetches").limit(40)
    landed = pages.unionAll(pages.where("fetch_id % 3 = 0"))
    landed.repartition(16).write.parquet(str(tmp_path / "pages"))
    found = query(spark.read.parquet(str(tmp_path / "pages")))
    expected = query(landed.distinct().repartition(2))
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()
    if broadcast_limit:
        exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", _formatted(found))
        assert not any(re.search("body|html|script", columns) for columns in exchanges)


def test_sums_by_month_follow_the_merge_without_another_shuffle(spark, data_dir):
    delays = merge.delay_history(read_table(spark, f"{data_dir}/sf0.001", "page_fetches"), by_month=True)
    assert _plan(accuracy.monthly_sums(delays)).count("hashpartitioning") == 1


def test_the_date_of_a_row_is_read_once(spark, data_dir):
    days = series.payload_days(series.fetch_payloads(read_table(spark, f"{data_dir}/sf0.001", "page_fetches")))
    assert _plan(days).count("^js-date") == 1


def test_summaries_move_without_the_delay_matrix(spark, data_dir):
    found = summary.summary_table(read_table(spark, f"{data_dir}/sf0.001", "page_fetches"))
    assert "tooltipData" not in _plan(found)


def test_weather_measures_are_cast_as_whole_arrays(spark, data_dir):
    found = weather_ops.weather_daily(read_table(spark, f"{data_dir}/sf0.001", "weather_responses"))
    assert _plan(found).count("as array<double>") >= len(weather_ops.MEASURES)

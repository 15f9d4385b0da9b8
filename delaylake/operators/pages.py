"""Script elements and embedded literals of ok pages.

Everything here is narrow (row by row, inside the JVM).  The regular
expressions run once per page; only the compact literal texts travel further,
so later shuffles move payloads rather than whole HTML documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions import html, literals
from delaylake.sources import pages as page_source

PAGE_KEYS = ["fetch_id", "path", "file_name", "train_no", "fetched_at"]
PAYLOADS = ["summary_payload", "series_payload"]


def with_scripts(ok_rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Replace the body by its non-comment, non-empty script bodies; ``extra`` columns are kept."""
    return ok_rows.select(*PAGE_KEYS, *(extra or []), html.script_bodies(F.col("body")).alias("scripts"))


def with_payloads(ok_rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Cut both literals out of each page: first marker script, then the assignment."""
    scripted = with_scripts(ok_rows, extra)
    summary_script = html.first_with(F.col("scripts"), html.SUMMARY_MARKER)
    series_script = html.first_with(F.col("scripts"), html.SERIES_MARKER)
    return scripted.select(
        *PAGE_KEYS,
        *(extra or []),
        literals.cut_literal(summary_script, literals.SUMMARY_LITERAL).alias("summary_payload"),
        literals.cut_literal(series_script, literals.SERIES_LITERAL).alias("series_payload"),
    )


def one_per_fetch(rows: DataFrame) -> DataFrame:
    """Keep one row per fetch.

    Rows that share a fetch_id are copies of one landed row, so whole-row
    distinct removes them; unlike keeping the first row per key, it runs as a
    hash aggregate with map-side combining.
    """
    return rows.distinct()


def distinct_payloads(page_fetches: DataFrame) -> DataFrame:
    """Payloads of every ok fetch, each fetch once."""
    return one_per_fetch(with_payloads(page_source.ok_page_rows(page_fetches)))


def chosen_payloads(page_fetches: DataFrame, wanted: list[str] = PAYLOADS) -> DataFrame:
    """The ``wanted`` payloads of the one page used per train: its ok page with the smallest path.

    Pages are cut to their literals where they are read; one partial aggregate
    then keeps the smallest path, so a busy train folds before the shuffle, no
    page body is ever exchanged, and copies of a fetch need no step of their own.
    Payloads are sorted and moved with their page, so ask only for those needed.
    """
    payloads = with_payloads(page_source.ok_page_rows(page_fetches)).select(*PAGE_KEYS, *wanted)
    columns = payloads.columns
    chosen = F.min_by(F.struct(*columns), F.struct("path", "fetch_id")).alias("page")
    return payloads.groupBy("train_no").agg(chosen).select(*[F.col("page")[c].alias(c) for c in columns])


def script_blocks(page_fetches: DataFrame) -> DataFrame:
    """One row per ok fetch and non-empty script body, numbered in document order."""
    scripted = with_scripts(page_source.ok_page_rows(page_source.each_fetch_once(page_fetches)))
    rows = scripted.select("fetch_id", *literals.explode_positions(F.col("scripts"), "script_seq", "script"))
    return rows.where(literals.explode_kept("script_seq"))


def first_script_with(page_fetches: DataFrame, markers=(html.SUMMARY_MARKER, html.SERIES_MARKER)) -> DataFrame:
    """Per ok fetch and marker, the first script body containing the marker."""
    scripted = with_scripts(page_source.ok_page_rows(page_source.each_fetch_once(page_fetches)))
    picks = F.array(
        *[F.struct(F.lit(m).alias("marker"), html.first_with(F.col("scripts"), m).alias("script")) for m in markers]
    )
    return scripted.select("fetch_id", F.inline(picks))


def summary_payload(page_fetches: DataFrame) -> DataFrame:
    """The summary array literal of every ok fetch (NULL when absent)."""
    return distinct_payloads(page_fetches).select("fetch_id", F.col("summary_payload").alias("payload"))


def series_payload(page_fetches: DataFrame) -> DataFrame:
    """The delay-matrix array literal of every ok fetch (NULL when absent)."""
    return distinct_payloads(page_fetches).select("fetch_id", F.col("series_payload").alias("payload"))

"""Landed delay-history pages.

``page_fetches`` holds one row per landed fetch: its path, HTTP status and body.
A fetch may land more than once; such rows are identical copies.  Narrow rows
are made distinct whole; where page bodies or scripts are kept, copies are found
by id first (``each_fetch_once``).  An *ok page* is a fetch with a 2xx status and
a non-empty body.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions import names
from delaylake.session import cut_lineage, spread

MAX_BROADCAST_COPIES = 500_000  # ids with a file path each: about 100 MB


def is_ok_status(status: Column) -> Column:
    return status.between(200, 299)


def outcome(status: Column) -> Column:
    """'ok' for 2xx, 'redirect' for 3xx, 'failed' for anything else or no response."""
    return (
        F.when(status.between(200, 299), F.lit("ok"))
        .when(status.between(300, 399), F.lit("redirect"))
        .otherwise(F.lit("failed"))
    )


def is_usable(status: Column, body: Column) -> Column:
    return F.coalesce(is_ok_status(status) & body.isNotNull() & (F.length(body) > 0), F.lit(False))


def ok_page_rows(page_fetches: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every landed row of an ok page, copies included, keyed by its file name; ``extra`` columns are kept.

    ``train_no`` is taken from the file stem (the text after its last '_'),
    which is how pages are matched to trains everywhere downstream.
    """
    # Written without coalesce so the status and NULL-body tests reach the scan.
    ok = (F.col("status") >= 200) & (F.col("status") <= 299) & F.col("body").isNotNull() & (F.length("body") > 0)
    usable = spread(page_fetches.where(ok))
    return usable.select(
        "fetch_id",
        "path",
        names.last_segment(F.col("path")).alias("file_name"),
        names.train_from_stem(names.file_stem(F.col("path"))).alias("train_no"),
        "fetched_at",
        "landed_at",
        *(extra or []),
        "body",
    )


def each_fetch_once(page_fetches: DataFrame) -> DataFrame:
    """``page_fetches`` without copies, moving no page body.

    A first pass reads ids alone and notes, for those landed more than once,
    the place of the row to keep.  Up to ``MAX_BROADCAST_COPIES`` such ids are
    sent to the tasks that read the pages; more are joined by a shuffle.  Rows
    that don't come straight from Parquet files have no place and are compared whole.
    """
    try:
        placed = page_fetches.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return page_fetches.distinct()
    landed = placed.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_copies"), F.min("_place").alias("_kept"))
    repeated = cut_lineage(landed.where("_copies > 1").select("fetch_id", "_kept"))
    if repeated.count() <= MAX_BROADCAST_COPIES:
        repeated = F.broadcast(repeated)
    marked = placed.join(repeated, "fetch_id", "left")
    return marked.where(F.col("_kept").isNull() | (F.col("_kept") == F.col("_place"))).select(*page_fetches.columns)


def page_scan(page_fetches: DataFrame) -> DataFrame:
    """One row per distinct ok fetch: the page as a whole document with its keys."""
    pages = ok_page_rows(each_fetch_once(page_fetches))
    return pages.select(
        "fetch_id",
        "path",
        "file_name",
        F.col("train_no").alias("train_no_from_name"),
        F.col("body").alias("html"),
    )


def page_keys(page_fetches: DataFrame) -> DataFrame:
    """Train number of every ok fetch, from the file stem, kept as text."""
    rows = page_fetches.where(is_usable(F.col("status"), F.col("body"))).select(
        "fetch_id", names.file_stem(F.col("path")).alias("file_stem")
    )
    return rows.distinct().select(
        "fetch_id", "file_stem", names.train_from_stem(F.col("file_stem")).alias("train_no")
    )


def response_triage(page_fetches: DataFrame) -> DataFrame:
    """Outcome of every distinct fetch and whether its body can be parsed."""
    rows = page_fetches.select(
        "fetch_id",
        "train_no",
        outcome(F.col("status")).alias("outcome"),
        is_usable(F.col("status"), F.col("body")).alias("usable"),
    )
    return rows.distinct()


def landing_duplicates(page_fetches: DataFrame) -> DataFrame:
    """Fetches whose row landed more than once, with the number of copies."""
    return (
        page_fetches.groupBy("fetch_id")
        .agg(F.any_value("train_no").alias("train_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_landings(page_fetches: DataFrame, lag_hours: float = 24.0) -> DataFrame:
    """Fetches that reached the landing table more than ``lag_hours`` after fetching."""
    lag = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(3.6e9)
    rows = page_fetches.select(
        "fetch_id", "train_no", "fetched_at", "landed_at", lag.alias("lag_hours")
    ).where(F.col("lag_hours") > lag_hours)
    return rows.distinct()


# Reference SQL (DuckDB, tables as views) for the simplest audits above.
LANDING_DUPLICATES_SQL = """
SELECT fetch_id, any_value(train_no) AS train_no, count(*) AS copies
FROM page_fetches GROUP BY fetch_id HAVING count(*) > 1
"""

LATE_LANDINGS_SQL = """
SELECT DISTINCT fetch_id, train_no, fetched_at, landed_at,
       (epoch_us(landed_at) - epoch_us(fetched_at)) / 3.6e9 AS lag_hours
FROM page_fetches
WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) / 3.6e9 > 24
"""

RESPONSE_TRIAGE_SQL = """
SELECT DISTINCT fetch_id, train_no,
       CASE WHEN status BETWEEN 200 AND 299 THEN 'ok'
            WHEN status BETWEEN 300 AND 399 THEN 'redirect' ELSE 'failed' END AS outcome,
       coalesce(status BETWEEN 200 AND 299 AND body IS NOT NULL AND length(body) > 0, false) AS usable
FROM page_fetches
"""

PAGE_KEYS_SQL = """
SELECT DISTINCT fetch_id, stem AS file_stem, string_split(stem, '_')[-1] AS train_no
FROM (SELECT fetch_id, regexp_replace(string_split(path, '/')[-1], '\\.html$', '') AS stem
      FROM page_fetches
      WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL AND length(body) > 0)
"""

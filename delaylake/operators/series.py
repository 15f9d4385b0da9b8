"""The day-by-station delay matrix of a page, as rows and as long delays.

Row 0 of the literal is the header: one ignored cell, then one object per
station whose ``label`` names it.  Every later row is a date constructor
followed by delays in minutes.  Rows with an impossible date or more cells than
stations are dropped; short rows are padded with NULL; a cell that is not a
number becomes NULL.  Repeated labels stay, told apart by their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions import literals, numbers
from delaylake.operators import pages as page_ops
from delaylake.sources import pages as page_source

STAGE = "series"
FETCH_KEYS = ["fetch_id", "train_no", "fetched_at"]


def station_labels(table: Column) -> Column:
    header = F.get(table, 0)
    return F.transform(F.filter(header, lambda h, i: i > 0), lambda h: F.get_json_object(h, "$.label"))


def decoded(payloads: DataFrame, keys: list[str]) -> DataFrame:
    """Decode the series payload once per page; pages without a usable one stay.

    ``state`` is 'ok', 'no_payload' or 'bad_json'; ``stations`` are the header
    labels.  Both are derived from the decoded column in a later projection,
    so the JSON is parsed once (a decoded column used twice is not inlined).
    """
    table = literals.decode_table(F.col("series_payload"), with_dates=True)
    out = payloads.select(*keys, F.col("series_payload").isNull().alias("absent"), table.alias("series"))
    state = (
        F.when(F.col("absent"), F.lit("no_payload"))
        .when(F.col("series").isNull(), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )
    return out.select(*keys, "series", station_labels(F.col("series")).alias("stations"), state.alias("state"))


def candidate_rows(decoded_pages: DataFrame, keys: list[str]) -> DataFrame:
    """Every data row of every decodable series, before any row is dropped.

    Adds ``row_seq``, ``date``, ``stations``, ``delays`` (padded to the label
    count), ``reason`` (why the row is dropped: bad_date or bad_width, else
    NULL) and ``bad_number`` (some cell did not read as a number).  Pages that
    did not decode have a NULL table and explode to nothing, so no filter on
    the page state is needed here (such a filter would be pushed below the
    decoding and repeat it).
    """
    rows = decoded_pages.select(
        *keys,
        "stations",
        *literals.explode_positions(literals.data_rows(F.col("series")), "row_seq", "cells"),
    ).where(literals.explode_kept("row_seq"))
    n = F.size("stations")
    width = F.size("cells") - 1
    cells = F.col("cells")
    # As a generator's output the date is read once, also where rows are kept by it.
    rows = rows.select("*", F.explode(F.array(literals.js_date_cell(F.get(cells, 0)))).alias("date"))
    date = F.col("date")
    delays = numbers.to_doubles(F.slice(cells, 2, F.greatest(F.size(cells), F.lit(1))), n)
    bad_number = F.exists(
        F.filter(cells, lambda c, i: (i > 0) & (i <= n)), lambda c: numbers.is_bad_number(c)
    )
    reason = F.when(date.isNull(), F.lit("bad_date")).when(width > n, F.lit("bad_width"))
    return rows.select(
        *keys,
        "row_seq",
        "date",
        "stations",
        "cells",
        delays.alias("delays"),
        reason.alias("reason"),
        bad_number.alias("bad_number"),
    )


def valid_rows(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("reason").isNull())


def long_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot valid series rows: one row per label position, NULL delays kept.

    The delay is read straight from the row's cells after the explode, a
    compiled expression, rather than through a per-row array lambda.
    """
    exploded = rows.select(
        *keys, "date", "cells", *literals.explode_positions(F.col("stations"), "station_seq", "station")
    ).where(literals.explode_kept("station_seq"))
    delay = numbers.to_double(F.get(F.col("cells"), F.col("station_seq") + 1))
    return exploded.select(*keys, "date", "station_seq", "station", delay.alias("delay_min"))


def rejects(decoded_pages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rejected pages and rows: (train_no, fetch_id, stage, reason, row_seq)."""
    pages = literals.keep_rows(decoded_pages, F.col("state") != "ok").select(
        "train_no", "fetch_id", F.lit(STAGE).alias("stage"), F.col("state").alias("reason"),
        F.lit(None).cast("int").alias("row_seq"),
    )
    dropped = candidates.where(F.col("reason").isNotNull()).select(
        "train_no", "fetch_id", F.lit(STAGE).alias("stage"), "reason", "row_seq"
    )
    numbers_ = candidates.where(F.col("reason").isNull() & F.col("bad_number")).select(
        "train_no", "fetch_id", F.lit(STAGE).alias("stage"), F.lit("bad_number").alias("reason"), "row_seq"
    )
    return pages.unionByName(dropped).unionByName(numbers_)


# ---- queries over the landing table -------------------------------------------------

def js_dates(page_fetches: DataFrame) -> DataFrame:
    """Per ok fetch and series data row, the converted date (NULL if impossible)."""
    keys = ["fetch_id"]
    dec = decoded(page_ops.distinct_payloads(page_fetches).select("fetch_id", "series_payload"), keys)
    rows = dec.select(
        "fetch_id", *literals.explode_positions(literals.data_rows(F.col("series")), "row_seq", "cells")
    ).where(literals.explode_kept("row_seq"))
    return rows.select("fetch_id", "row_seq", literals.js_date_cell(F.get(F.col("cells"), 0)).alias("date"))


def chosen_candidates(page_fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded series and candidate rows of the one page chosen per train."""
    keys = ["train_no", "fetch_id", "path", "fetched_at"]
    dec = decoded(page_ops.chosen_payloads(page_fetches, ["series_payload"]), keys)
    return dec, candidate_rows(dec, keys)


def series_table(page_fetches: DataFrame) -> DataFrame:
    """Valid series rows of each train's chosen page."""
    _, cand = chosen_candidates(page_fetches)
    return valid_rows(cand).select("train_no", "row_seq", "date", "stations", "delays")


def page_delays(page_fetches: DataFrame) -> DataFrame:
    """Long delay rows of each train's chosen page (one page per train)."""
    _, cand = chosen_candidates(page_fetches)
    return long_rows(valid_rows(cand), ["train_no"])


def fetch_long_rows(page_fetches: DataFrame, dedupe: bool = True) -> DataFrame:
    """Long delay rows of every ok fetch, with the fetch's time for merging.

    With ``dedupe`` each fetch counts once; merges that keep the latest fetch
    per key may skip it, because copies of a fetch carry identical rows.
    """
    ok = fetch_payloads(page_fetches)
    if dedupe:
        ok = page_ops.one_per_fetch(ok)
    return payload_long_rows(ok)


def fetch_payloads(page_fetches: DataFrame) -> DataFrame:
    """The series literal of every landed row of an ok page, copies included, with the keys of its fetch."""
    return page_ops.with_payloads(page_source.ok_page_rows(page_fetches)).select(*FETCH_KEYS, "series_payload")


def payload_long_rows(payloads: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Long delay rows of series literals, with the keys of their fetches and ``extra`` columns."""
    keys = [*FETCH_KEYS, *(extra or [])]
    dec = decoded(payloads, keys)
    return long_rows(valid_rows(candidate_rows(dec, keys)), keys)


def payload_days(payloads: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per fetch and date of series literals: ``stations`` and their ``delays`` as arrays of equal length."""
    keys = [*FETCH_KEYS, *(extra or [])]
    return valid_rows(candidate_rows(decoded(payloads, keys), keys)).select(*keys, "date", "stations", "delays")


def delay_long(page_fetches: DataFrame) -> DataFrame:
    """Every ok fetch's matrix unpivoted: one row per fetch, date and station position."""
    return fetch_long_rows(page_fetches).select(
        "fetch_id", "train_no", "date", "station_seq", "station", "delay_min"
    )

"""The per-station summary literal of a page, as rows.

Row 0 is the header and must hold a ``Stations`` column, with no name twice.
Each later row is one stop: its station, count columns whose names come from
the page (kept as a map, because layouts differ between pages), and the
average delay in minutes as the last cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions import literals, numbers
from delaylake.operators import pages as page_ops

STAGE = "summary"
STATION_COLUMN = "Stations"


def decoded(payloads: DataFrame, keys: list[str]) -> DataFrame:
    """Decode the summary payload and check its header.

    ``state`` is 'ok', 'no_payload', 'bad_json' or 'bad_header'.
    """
    table = literals.decode_table(F.col("summary_payload"))
    out = payloads.select(*keys, F.col("summary_payload").isNull().alias("absent"), table.alias("summary"))
    header = F.get(F.col("summary"), 0)
    header_ok = F.coalesce(
        (F.array_position(header, STATION_COLUMN) > 0)
        & (F.size(F.array_distinct(header)) == F.size(header))
        & ~F.exists(header, lambda h: h.isNull()),
        F.lit(False),
    )
    state = (
        F.when(F.col("absent"), F.lit("no_payload"))
        .when(F.col("summary").isNull(), F.lit("bad_json"))
        .when(~header_ok, F.lit("bad_header"))
        .otherwise(F.lit("ok"))
    )
    # A bad header voids the table, so rows are only exploded from good ones.
    usable = F.when(F.col("state") == "ok", F.col("summary"))
    return out.select(*keys, "summary", state.alias("state")).select(
        *keys, usable.alias("summary"), "state"
    )


def candidate_rows(decoded_pages: DataFrame, keys: list[str]) -> DataFrame:
    """Every data row of every page with a good header, before width checks."""
    rows = decoded_pages.select(
        *keys,
        F.get(F.col("summary"), 0).alias("header"),
        *literals.explode_positions(literals.data_rows(F.col("summary")), "station_seq", "cells"),
    ).where(literals.explode_kept("station_seq"))
    header, cells = F.col("header"), F.col("cells")
    n = F.size(header)
    st = F.array_position(header, STATION_COLUMN) - 1
    entries = F.transform(header, lambda h, i: F.struct(h.alias("key"), F.get(cells, i).alias("value")))
    metrics = F.map_from_entries(F.filter(entries, lambda e, i: (i != st) & (i != n - 1)))
    last = F.get(cells, n - 1)
    reason = F.when(F.coalesce(F.size(cells), F.lit(0)) > n, F.lit("bad_width"))
    return rows.select(
        *keys,
        "station_seq",
        F.get(cells, st).alias("station"),
        metrics.alias("metrics"),
        numbers.to_double(last).alias("avg_delay_min"),
        "header",
        reason.alias("reason"),
        numbers.is_bad_number(last).alias("bad_number"),
    )


def valid_rows(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("reason").isNull())


def rejects(decoded_pages: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rejected pages and rows: (train_no, fetch_id, stage, reason, row_seq)."""
    pages = literals.keep_rows(decoded_pages, F.col("state") != "ok").select(
        "train_no", "fetch_id", F.lit(STAGE).alias("stage"), F.col("state").alias("reason"),
        F.lit(None).cast("int").alias("row_seq"),
    )
    dropped = candidates.where(F.col("reason").isNotNull()).select(
        "train_no", "fetch_id", F.lit(STAGE).alias("stage"), "reason", F.col("station_seq").alias("row_seq")
    )
    numbers_ = candidates.where(F.col("reason").isNull() & F.col("bad_number")).select(
        "train_no", "fetch_id", F.lit(STAGE).alias("stage"), F.lit("bad_number").alias("reason"),
        F.col("station_seq").alias("row_seq"),
    )
    return pages.unionByName(dropped).unionByName(numbers_)


# ---- queries over the landing table -------------------------------------------------

def chosen_candidates(page_fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    keys = ["train_no", "fetch_id", "path", "fetched_at"]
    dec = decoded(page_ops.chosen_payloads(page_fetches, ["summary_payload"]), keys)
    return dec, candidate_rows(dec, keys)


def summary_table(page_fetches: DataFrame) -> DataFrame:
    """Station summary rows of each train's chosen page."""
    _, cand = chosen_candidates(page_fetches)
    return valid_rows(cand).select("train_no", "station_seq", "station", "metrics", "avg_delay_min")


def origin_station(summary_rows: DataFrame) -> DataFrame:
    """Each train's first station: the summary row with the smallest position."""
    return summary_rows.groupBy("train_no").agg(F.min_by("station", "station_seq").alias("station"))


def summary_header_drift(page_fetches: DataFrame) -> DataFrame:
    """Distinct summary header layouts over all ok fetches, with when they were seen."""
    keys = ["fetch_id", "train_no", "fetched_at"]
    payloads = page_ops.distinct_payloads(page_fetches).select(*keys, "summary_payload")
    table = literals.decode_table(F.col("summary_payload"))
    headers = literals.keep_rows(payloads.select(*keys, F.get(table, 0).alias("header")), F.col("header").isNotNull())
    return headers.groupBy("header").agg(
        F.countDistinct("fetch_id").alias("pages"),
        F.countDistinct("train_no").alias("trains"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )



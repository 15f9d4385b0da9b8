"""Array literals embedded in delay-history pages, and their JavaScript dates.

A page assigns two JavaScript array literals: ``et.rsStat.primaryData`` (the
per-station summary, always on one line) and ``et.rsStat.tooltipData`` (the
day-by-station delay matrix, which may span lines).  Spark's JSON reader
accepts the single quotes the literals use, so the text is decoded directly as
``array<array<string>>``: numbers become text, header objects stay raw JSON and
``null`` stays NULL.  Date constructors are rewritten to quoted text first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The summary literal: shortest text from '[' to the first '];' on one line
# ((?d) makes '\n' the only line terminator).
SUMMARY_LITERAL = r"(?d)et\.rsStat\.primaryData\s*=\s*(\[.*?\]);"
# The series literal: shortest text from '[' to the first '];', across lines.
SERIES_LITERAL = r"(?s)et\.rsStat\.tooltipData\s*=\s*(\[.*?\]);"
# A JavaScript date constructor with digits only and no spaces; month is 0-based.
JS_DATE = r"new Date\((\d+),(\d+),(\d+)\)"
# A rewritten constructor, as decoded text; the prefix keeps it apart from data.
JS_DATE_REWRITE = "'js-date:$1,$2,$3'"
JS_DATE_TEXT = r"^js-date:(\d+),(\d+),(\d+)$"

TABLE_TYPE = "array<array<string>>"


def cut_literal(script: Column, pattern: str) -> Column:
    """The captured array text, or NULL when the assignment is absent."""
    return F.nullif(F.regexp_extract(script, pattern, 1), F.lit(""))


def decode_table(payload: Column, with_dates: bool = False) -> Column:
    """Decode an array literal as rows of text cells; invalid JSON gives NULL."""
    text = payload
    if with_dates:
        text = F.regexp_replace(payload, JS_DATE, JS_DATE_REWRITE)
    return F.from_json(text, TABLE_TYPE)


def js_date_cell(cell: Column) -> Column:
    """A rewritten ``new Date(Y,M,D)`` cell as the date Y-(M+1)-D, NULL if impossible.

    Built with date arithmetic instead of formatting and re-parsing text: the
    first of the month is made only when year and month are in range, the day
    is added to it, and a day that spills into the next month is rejected.
    """
    digits = F.split(F.substring_index(cell, ":", -1), ",")
    # The parts are bound as one lambda argument: they are matched once, however often the rule names them.
    parts = F.when(cell.rlike(JS_DATE_TEXT), digits.try_cast("array<int>"))

    def as_date(part: Column) -> Column:
        y, m, d = (F.get(part, k) for k in range(3))
        in_range = y.between(1, 9999) & m.between(0, 11) & d.between(1, 31)
        day = F.date_add(F.make_date(y, m + 1, F.lit(1)), d - 1)
        return F.when(in_range, F.when(F.month(day) == m + 1, day))

    return F.get(F.transform(F.array(parts), as_date), F.lit(0))


def data_rows(table: Column) -> Column:
    """All rows of a decoded table after the header row."""
    return F.filter(table, lambda row, i: i > 0)


def explode_positions(array: Column, pos: str, value: str) -> list[Column]:
    """``posexplode`` without an inferred pre-filter.

    For a plain generator Catalyst infers ``size(array) > 0`` and pushes it
    below the projections, where it repeats the whole decoding of the array.
    The outer form infers nothing; its padding row (NULL position) for an
    empty or NULL array is dropped by ``explode_kept``.
    """
    return [F.posexplode_outer(array).alias(pos, value)]


def explode_kept(pos: str) -> Column:
    return F.col(pos).isNotNull()


def keep_rows(df, condition: Column):
    """Filter ``df`` on a condition over decoded columns, without repeating the decoding.

    Catalyst pushes an ordinary filter below the projections it refers to and
    inlines their expressions, so a test on a decoded literal would parse the
    page again inside the filter.  Routing the condition through a one-element
    generator makes it a generator output, which stays above the decoding.
    """
    flagged = df.select("*", F.explode(F.array(condition)).alias("_keep"))
    return flagged.where(F.col("_keep")).drop("_keep")

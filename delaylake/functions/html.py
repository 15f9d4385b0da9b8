"""Script elements and table cells of an HTML page, found with regular expressions.

The alternation consumes HTML comments first, so a ``<script>`` inside
``<!-- ... -->`` is swallowed by the comment branch and yields an empty group;
those empty strings are then filtered out.  Tag names match case-insensitively.
"""

from __future__ import annotations

from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A comment, or a script element whose body is captured in group 1.
SCRIPT_ELEMENT = r"(?is)<!--.*?-->|<script\b[^>]*>(.*?)</script\s*>"

# A comment or script, or a table row whose content is captured in group 1.
TABLE_ROW = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<tr\b[^>]*>(.*?)</tr\s*>"
TABLE_CELL = r"(?is)<td\b[^>]*>(.*?)</td\s*>"

# Markers of the two tables embedded in a delay-history page.
SUMMARY_MARKER = "primaryData"
SERIES_MARKER = "tooltipData"


def script_bodies(html: Column) -> Column:
    """Non-empty script bodies of a page, in document order."""
    found = F.regexp_extract_all(html, F.lit(SCRIPT_ELEMENT), 1)
    return F.filter(found, lambda s: s != F.lit(""))


def first_with(scripts: Column, marker: str) -> Column:
    """The first script body containing ``marker`` (case-sensitive), else NULL."""
    return F.get(F.filter(scripts, lambda s: F.instr(s, marker) > 0), 0)


def cell_rows(html: Column, width: int) -> Column:
    """The cells of every table row with exactly ``width`` data cells, in document order, without inner tags."""
    rows = F.transform(F.regexp_extract_all(html, F.lit(TABLE_ROW), 1), lambda r: F.regexp_extract_all(r, F.lit(TABLE_CELL), 1))
    return F.transform(F.filter(rows, lambda r: F.size(r) == width), lambda r: F.transform(r, lambda c: F.regexp_replace(c, "<[^>]*>", "")))


def decoded_text(text: Column) -> Column:
    """``text`` with its HTML entities decoded."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([v and unescape(v) for v in values.to_pylist()], pa.string())

    return decode(text)

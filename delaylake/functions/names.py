"""File names, URLs and keys derived from paths and catalogue names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as str.strip() sees it: Unicode white space plus the
# information separators U+001C..U+001F.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

DEFAULT_DURATION = "1y"


def last_segment(path: Column) -> Column:
    """The last '/'-separated segment of a path."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """The path before its last '/' (empty when there is none)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_stem(path: Column) -> Column:
    """The last path segment without a final '.html'."""
    return F.regexp_replace(last_segment(path), r"\.html$", "")


def train_from_stem(stem: Column) -> Column:
    """Text after the last '_' of a file stem (the whole stem without one)."""
    return F.substring_index(stem, "_", -1)


def page_file_name(name: Column, train_no: Column) -> Column:
    """``<name>_<train_no>.html``: spaces become '_' first, then outer white space goes."""
    safe = F.regexp_replace(F.replace(name, F.lit(" "), F.lit("_")), _OUTER_SPACE, "")
    return F.concat(safe, F.lit("_"), train_no, F.lit(".html"))


def history_url(base: str, name: Column, train_no: Column, duration: str = DEFAULT_DURATION) -> Column:
    """``BASE/train/<name>-<train_no>/history?d=<duration>``; the name is not stripped."""
    return F.concat(
        F.lit(base.rstrip("/") + "/train/"),
        F.replace(name, F.lit(" "), F.lit("_")),
        F.lit("-"),
        train_no,
        F.lit("/history?d=" + duration),
    )

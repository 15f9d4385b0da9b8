"""Numeric parsing: text that is not a plain, finite decimal number becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A cast alone would also take type suffixes, hexadecimal floats and infinities.
DECIMAL = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def to_double(text: Column) -> Column:
    """Text as a double; anything but a plain decimal number in range gives NULL."""
    number = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def to_doubles(texts: Column, width: Column) -> Column:
    """The first ``width`` texts as doubles by the rule of ``to_double``, missing ones NULL.

    Rows of plain short numbers, nearly all, are cast as a whole; the others go
    text by text.
    """
    plain = (F.size(texts) == width) & ~F.array_join(texts, ",").rlike(r"[^0-9,.-]|[0-9]{16}")
    one_by_one = F.transform(F.sequence(F.lit(0), width - 1), lambda i: to_double(F.get(texts, i)))
    return F.when(width == 0, F.array().cast("array<double>")).when(plain, texts.try_cast("array<double>")).otherwise(one_by_one)


def is_bad_number(text: Column) -> Column:
    """True when a non-NULL cell does not read as a number."""
    return text.isNotNull() & to_double(text).isNull()

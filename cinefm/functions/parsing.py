"""Parsing of raw text columns: submitted ratings and stored feature lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# An ASCII decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def ascii_trim(col: Column) -> Column:
    """Trim ASCII white space from both ends (Spark's trim only removes spaces)."""
    return F.trim(col, F.lit(ASCII_WHITESPACE))


def is_blank(col: Column) -> Column:
    """True for null text or text that is empty after trimming ASCII white space."""
    return col.isNull() | (F.length(ascii_trim(col)) == 0)


def parse_decimal(col: Column) -> Column:
    """Read text as a finite double, or null when it is not an ASCII decimal number.

    Text such as 'abc', '4,5', full-width digits, 'NaN' and 'inf' gives null,
    as does a number that overflows to infinity ('1e999').
    """
    text = ascii_trim(col)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def _split_spaces(col: Column) -> Column:
    text = F.trim(col)
    return F.when(col.isNull(), F.lit(None)).when(text == "", F.array().cast("array<string>")) \
        .otherwise(F.split(text, " +"))


def parse_feature_ids(col: Column) -> Column:
    """Feature ids from a space-separated string: trimmed, split on runs of spaces."""
    return F.transform(_split_spaces(col), lambda s: s.try_cast("bigint"))


def parse_feature_values(col: Column) -> Column:
    """Feature values from a space-separated string ('1' and '1.0' both give 1.0)."""
    return F.transform(_split_spaces(col), lambda s: s.try_cast("double"))

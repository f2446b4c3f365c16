"""Typed parsing of text values: NULL on failure, never an error (ANSI mode safe)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklink.functions.text import strip_unicode

DATE_FORMAT = "yyyy-MM-dd"
# Strict shape of a yyyy-MM-dd date, checked before parsing so that lenient parsers cannot widen it.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(col: Column, fmt: str = DATE_FORMAT) -> Column:
    """Parse a date with an explicit format; NULL when the text is not a valid date."""
    if fmt == DATE_FORMAT:
        return F.when(col.rlike(_DATE_SHAPE), F.try_to_date(col, fmt))
    return F.try_to_date(col, fmt)


def whole_number(col: Column) -> Column:
    """Parse text to a long when it is a number with a whole value: '3.0' gives 3, '1e1' gives 10.

    Fractions, words and '' give NULL, however small the fraction. Plain notation is decided by the digits
    themselves; only numbers with an exponent are computed.
    """
    text = strip_unicode(col)
    plain = F.regexp_extract(text, r"^([+-]?[0-9]+)(\.0*)?$", 1)
    value = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"), text.try_cast("double"))
    zero = text.rlike(r"^[+-]?[0.]+([eE]|$)")
    exact = (value == F.floor(value)) & ((value != 0) | zero)
    return F.when(plain != "", plain.try_cast("bigint")).when(text.rlike(r"^[+-]?\.0+$"), F.lit(0).cast("bigint")).when(
        exact, value.try_cast("bigint"))


def int_or_null(col: Column) -> Column:
    """Parse integer text as a long, NULL unless the text is an integer."""
    return col.try_cast("bigint")


def zero_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(0))

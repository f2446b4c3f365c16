"""Text column functions: Unicode-aware stripping, normalization and validity checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII controls 09-0D and 1C-1F, space, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = ("[\\t\\n\\u000b\\f\\r\\u001c-\\u001f \\u0085\\u00a0\\u1680\\u2000-\\u200a"
                    "\\u2028\\u2029\\u202f\\u205f\\u3000]")
_EDGE_WHITESPACE = f"\\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z"

REPLACEMENT_CHAR = "\ufffd"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def normalize(col: Column) -> Column:
    """Strip surrounding Unicode white space, then lower-case."""
    return F.lower(strip_unicode(col))


def normalize_columns(df: DataFrame, cols) -> DataFrame:
    """Normalize the named columns that exist in ``df``; absent names are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: normalize(F.col(c)) for c in present}) if present else df


def blank_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def is_present(col: Column) -> Column:
    """True when a value is neither NULL nor ''."""
    return F.coalesce(col != F.lit(""), F.lit(False))


def has_invalid_text(col: Column) -> Column:
    """True when text holds U+FFFD (a replaced bad byte) or bytes that are not valid UTF-8."""
    return (F.instr(col, REPLACEMENT_CHAR) > 0) | ~F.is_valid_utf8(col)

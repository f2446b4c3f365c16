"""DuckDB expressions shared by the reference SQL of the jobs (used only by tests).

They spell out the same rules as the Spark column functions, so each job's reference SQL states its
result independently of the Spark code.
"""

from __future__ import annotations

# Python's str.strip() white space, as an RE2 character class.
WS_CLASS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
            r"\x{202f}\x{205f}\x{3000}]")


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def norm(expr: str) -> str:
    return f"lower({strip(expr)})"


def whole(expr: str) -> str:
    """Whole-number text to BIGINT, else NULL."""
    d = f"TRY_CAST({strip(expr)} AS DOUBLE)"
    return f"(CASE WHEN isfinite({d}) AND {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def ymd(expr: str) -> str:
    """yyyy-MM-dd text to DATE, else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(TRY_STRPTIME({expr}, '%Y-%m-%d') AS DATE) END)")

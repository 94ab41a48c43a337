"""Small builders for the cross-check SQL texts (DuckDB dialect)."""

from __future__ import annotations


def is_nan(expr: str) -> str:
    """NaN test that also catches NaN bit patterns DuckDB's isnan misses."""
    return f"(lower(CAST(CAST({expr} AS DOUBLE) AS VARCHAR)) LIKE '%nan')"


def zero(expr: str) -> str:
    """Null or NaN becomes 0, as a double."""
    return f"coalesce(CASE WHEN {is_nan(expr)} THEN 0.0 ELSE CAST({expr} AS DOUBLE) END, 0.0)"


def trimmed(expr: str) -> str:
    """Strip leading and trailing white space (spaces, tabs, newlines)."""
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def second_segment(expr: str) -> str:
    """Second non-empty path segment of a URL (the fund id after /funds/)."""
    path = f"regexp_replace(regexp_replace({expr}, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*', ''), '[?#].*$', '')"
    return f"list_filter(string_split({path}, '/'), lambda x: x <> '')[2]"

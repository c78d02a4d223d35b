"""Shared fragments of the reference SQL (DuckDB dialect) that states what
each operator returns.  The tests run these statements over the same raw
tables, registered as views under their table names, and compare results."""

from __future__ import annotations

from collections.abc import Iterable


def quote(text: str) -> str:
    """SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def contains_any(column: str, words: Iterable[str]) -> str:
    return "(" + " OR ".join(f"contains({column}, {quote(w)})" for w in words) + ")"


def first_match(column: str, rules: Iterable[tuple[str, str]], default: str) -> str:
    whens = " ".join(f"WHEN contains({column}, {quote(p)}) THEN {quote(label)}" for p, label in rules)
    return f"CASE {whens} ELSE {quote(default)} END"


DATE_REGEX = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'"


def valid_ts(column: str) -> str:
    """Timestamp of a valid date text (date alone is midnight), else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({column}, {DATE_REGEX}) THEN "
        f"CASE WHEN length({column}) = 10 THEN try_strptime({column}, '%Y-%m-%d') "
        f"ELSE try_strptime({column}, '%Y-%m-%d %H:%M:%S') END END)"
    )


def year_of(column: str) -> str:
    return f"CAST(year({valid_ts(column)}) AS INTEGER)"


def rounded_mean(column: str) -> str:
    """Mean of non-null values rounded half up to 2 places, for values in halves."""
    s2 = f"CAST(sum({column} * 2) AS BIGINT)"
    n = f"count({column})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(floor((100 * {s2} + {n}) / (2 * {n})) AS DOUBLE) / 100 END"
    )

"""Column functions for the date texts of reviews, tips and user accounts.

A date text is valid when it is a real calendar date written ``YYYY-MM-DD``,
alone or followed by one space and a real ``HH:MM:SS`` time.  Everything else
(empty text, ``n/a``, ``0000-00-00``, 30 February, ...) is invalid and yields
null instead of failing the job, whatever the ANSI setting.

The functions take a column name and return one parsed SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinewise.functions.sqlexpr import ident

DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def valid_timestamp_sql(c: str) -> str:
    """SQL: timestamp of a valid date text (a date alone is midnight), else null."""
    return (
        f"(CASE WHEN {c} RLIKE '{DATE_TEXT_PATTERN}' THEN "
        f"CASE WHEN length({c}) = 10 THEN try_to_timestamp({c}, '{DATE_FORMAT}') "
        f"ELSE try_to_timestamp({c}, '{TIMESTAMP_FORMAT}') END END)"
    )


def valid_timestamp(column: str) -> Column:
    """The text as a timestamp (a date alone is midnight), null when invalid."""
    return F.expr(valid_timestamp_sql(ident(column)))


def valid_date(column: str) -> Column:
    """The calendar date of a valid date text, else null."""
    return F.expr(f"to_date({valid_timestamp_sql(ident(column))})")


def is_valid_date(column: str) -> Column:
    """True for a valid date text, False for any other non-null text, null for null."""
    c = ident(column)
    return F.expr(f"CASE WHEN {c} IS NOT NULL THEN {valid_timestamp_sql(c)} IS NOT NULL END")


def is_date_only(column: str) -> Column:
    """True for a text of exactly ten characters (the date part alone)."""
    return F.expr(f"length({ident(column)}) = 10")


def year_of(column: str) -> Column:
    """Calendar year of a valid date text, else null."""
    return F.expr(f"year(to_date({valid_timestamp_sql(ident(column))}))")


def date_prefix(column: str) -> Column:
    """The text before the first space (the whole text if it has none)."""
    return F.expr(f"substring_index(CAST({ident(column)} AS STRING), ' ', 1)")

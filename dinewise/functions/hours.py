"""Column functions for opening-hours texts such as ``9:30-22:0``.

A day text is ``H:M-H:M`` with whole hours 0-23 and minutes 0-59; ``''`` is a
closed day.  Any other text, and null, is unknown.  When the closing time is not
after the opening time the interval runs past midnight, so ``0:0-0:0`` is open
all day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinewise.functions.sqlexpr import ident

MINUTES_PER_DAY = 1440
# As it stands in an SQL text, where a backslash is written twice.
DAY_TEXT_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})\\z"


def parse_day_sql(c: str) -> str:
    """SQL: struct(status, open, close) for a day text.

    ``status`` is 'closed', 'open' or 'unknown'; ``open`` and ``close`` are
    minutes after midnight, set only when open.
    """
    part = [f"TRY_CAST(regexp_extract({c}, '{DAY_TEXT_PATTERN}', {i}) AS INT)" for i in (1, 2, 3, 4)]
    oh, om, ch, cm = part
    ok = (
        f"({c} RLIKE '{DAY_TEXT_PATTERN}' AND {oh} <= 23 AND {om} <= 59 "
        f"AND {ch} <= 23 AND {cm} <= 59)"
    )
    status = f"CASE WHEN {c} = '' THEN 'closed' WHEN {ok} THEN 'open' ELSE 'unknown' END"
    return (
        f"named_struct('status', {status}, "
        f"'open', CASE WHEN {ok} THEN {oh} * 60 + {om} END, "
        f"'close', CASE WHEN {ok} THEN {ch} * 60 + {cm} END)"
    )


def parse_day(column: str) -> Column:
    return F.expr(parse_day_sql(ident(column)))


def open_minutes(day: Column) -> Column:
    """Minutes open for a parsed day: 0 when closed, null when unknown."""
    length = F.when(
        day["close"] > day["open"], day["close"] - day["open"]
    ).otherwise(day["close"] + MINUTES_PER_DAY - day["open"])
    return (
        F.when(day["status"] == "closed", F.lit(0))
        .when(day["status"] == "open", length)
    )


def covers_same_day(day: Column, t: Column) -> Column:
    """True when the day's own interval covers minute ``t`` of that day."""
    o, cl = day["open"], day["close"]
    within = F.when(cl > o, (o <= t) & (t < cl)).otherwise(o <= t)
    return F.coalesce((day["status"] == "open") & within, F.lit(False))


def covers_next_day(previous: Column, t: Column) -> Column:
    """True when the previous day's past-midnight interval still covers minute ``t``."""
    o, cl = previous["open"], previous["close"]
    spills = (cl <= o) & (t < cl)
    return F.coalesce((previous["status"] == "open") & spills, F.lit(False))

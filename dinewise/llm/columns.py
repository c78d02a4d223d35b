"""Helpers for working columns beside a caller's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

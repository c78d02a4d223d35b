"""Size checks that guard explicit broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    Use it for base tables whose size does not grow with the facts (a lexicon,
    a code list).  Beyond ``max_rows`` the table is returned unmarked and Spark
    plans a shuffle join, or a broadcast only if runtime statistics allow one.
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows of a table scan over at least ``min_partitions`` tasks.

    Call it on a scan (before joins or aggregations), where counting the
    splits plans the file listing only and runs no job.

    Large inputs already arrive in many splits and are returned unchanged (no
    shuffle).  A small input read as a handful of splits would leave most
    cores idle during tokenizing or scoring, so it is round-robin
    repartitioned to the session's default parallelism.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)

"""Grouping of joined facts that leaves skewed joins free to be split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """``df.groupBy(*keys).agg(*aggregates)``, safe behind a join on one of ``keys``.

    A plain grouping that contains the join key reuses the join's partitioning,
    and adaptive execution then keeps a very popular key in one task, because
    splitting it would cost another shuffle.  Grouping by one struct of the
    keys has its own shuffle: the join may be split, each task aggregates its
    share, and only the partial results move.
    """
    grouped = df.groupBy(F.struct(*keys).alias("_keys")).agg(*aggregates)
    return grouped.select("_keys.*", "*").drop("_keys")

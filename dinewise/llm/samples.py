"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, id_column: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label``, or all where there are fewer.

    A row is chosen by a hash of its id, so the same rows give the same sample
    on every run, and neither a sort nor a shuffle of the rows is needed.
    Rows without a label are left out.
    """
    known = rows.where(F.col(label).isNotNull())
    shares = known.groupBy(label).agg((F.lit(float(size)) / F.count(F.lit(1))).alias("share")).collect()  # one row a label
    if not shares:
        return known
    limits = F.create_map(*[F.lit(x) for row in shares for x in (row[0], row[1])])
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(1_000_000)) / 1_000_000
    return known.where(draw < limits[F.col(label)])

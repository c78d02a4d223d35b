"""Global row positions without funnelling the data through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinewise.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33 and the
# row's index within its partition below it.
_PARTITION_SHIFT = 33
_INDEX_MASK = (1 << _PARTITION_SHIFT) - 1


def with_positions(
    df: DataFrame, order: Sequence[Column], name: str = "position", keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the global ``order``.

    ``keep`` names the columns to return (default: all); wide columns that only
    serve the order are then dropped after the sort and never stored.

    The rows are range-partitioned and sorted by ``order`` (a distributed
    sort), so partition i holds only rows that sort before those of partition
    i + 1.  Each row's id is its partition index and its index within the
    partition; a table with one row per partition turns partition sizes into
    offsets, and position = offset + index.

    The sorted, tagged rows are checkpointed to the session's shared
    checkpoint folder: the sort runs once, both uses read the same rows, and
    a lost executor cannot renumber them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    kept = list(df.columns if keep is None else keep)
    tagged = tagged.select(
        *kept,
        F.shiftright(F.col("_mid"), _PARTITION_SHIFT).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(_INDEX_MASK)).alias("_idx"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    # One row per sort partition: bounded by the shuffle partition count.
    return tagged.join(F.broadcast(offsets), "_part").select(
        *kept, (F.col("_off") + F.col("_idx")).alias(name)
    )

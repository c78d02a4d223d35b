"""Current-review table: one row per review_id, the latest edited version.

The chosen version of a review is the greatest by (valid date as timestamp,
stars, text, useful, funny, cool), nulls lowest at each step, with the
remaining columns as final tie-breakers so the choice is total.  Taking a
maximum is commutative and idempotent, so applying the feed in any split of
batches, in any order, or twice, gives the same table.

``merge_into`` adds one folder per batch and never touches earlier ones, so a
failed write loses nothing and a small batch writes little.  ``compact``
folds the batches of a table into a new folder when they have become many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinewise.functions.dates import valid_timestamp
from dinewise.operators.marts import REVIEW_COLUMNS


def latest_versions(reviews: DataFrame) -> DataFrame:
    """Fold copies and edits: one row per review_id, its latest version."""
    ranked = reviews.select(
        "review_id",
        F.struct(
            valid_timestamp("date").alias("ts"),
            "stars", "text", "useful", "funny", "cool", "date", "user_id", "business_id",
        ).alias("_v"),
    )
    best = ranked.groupBy("review_id").agg(F.max("_v").alias("_v"))
    return best.select("review_id", *[F.col(f"_v.{c}").alias(c) for c in REVIEW_COLUMNS if c != "review_id"]).select(
        *REVIEW_COLUMNS
    )


def version_history(reviews: DataFrame) -> DataFrame:
    """Every version of each review with the period in which it was current.

    Rows of one review that agree in date, stars and text are one version.
    Versions are numbered from 1 in the order that ``latest_versions`` ranks
    them, so the last one is current.  ``valid_from`` is null where the date is
    null or invalid, and ``valid_to`` is the start of the next version.
    """
    versions = reviews.select(
        "review_id", valid_timestamp("date").alias("ts"), "stars", "text"
    ).distinct()
    order = Window.partitionBy("review_id").orderBy(*[F.asc_nulls_first(c) for c in ("ts", "stars", "text")])
    return versions.select(
        "review_id",
        F.row_number().over(order).alias("version"),
        "stars",
        "text",
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("valid_from"),
        F.date_format(F.lead("ts").over(order), "yyyy-MM-dd HH:mm:ss").alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(order).alias("is_current"),
    )


def merge_into(batch: DataFrame, table: str, batch_id: int | str) -> None:
    """Merge a batch of review rows into the current-review table at ``table``.

    A batch applied again under its ``batch_id`` replaces its own rows only.
    """
    latest_versions(batch).write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current reviews: the latest version in any batch, however late it arrived."""
    return latest_versions(spark.read.parquet(table))


def compact(spark: SparkSession, table: str, target: str) -> None:
    """Write the current reviews of ``table`` as the first batch of a new table, ``target``.

    The old table stays as it is; switch readers and writers once this returns.
    """
    read_current(spark, table).write.parquet(f"{target.rstrip('/')}/batch=base")

"""Structured Streaming jobs over the review and check-in feeds.

Every job records its progress in a checkpoint folder, so a restart resumes
from the last committed micro-batch, and every sink is idempotent per batch:

* the landing job uses Spark's file sink, whose commit log lists exactly the
  files of committed batches, so readers never see a replayed batch twice;
* the label job writes each micro-batch to its own ``batch=<id>`` folder with
  overwrite, so a batch replayed after a crash replaces its partial output;
* keyed tables are kept as one such folder for each micro-batch, with the
  groups or reviews that it changed; readers take the newest row of each key.
  No batch touches what an earlier one wrote, so a failed write loses nothing.

Run with ``trigger(availableNow=True)`` to drain what has arrived in several
micro-batches and stop, or with a processing-time trigger to keep running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dinewise.functions.dates import valid_timestamp, year_of
from dinewise.operators import sentiment, upsert
from dinewise.plans.sizing import spread
from dinewise.sources.tables import ROW_KEY, SCHEMAS

#: A review later than this after the previous one starts a new run.  Dates are whole seconds, and Spark joins
#: sessions that touch, so this is a day less one second.
BURST_GAP = "86399 seconds"


def read_stream(
    spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def land_reviews(
    stream: DataFrame, landing: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every arriving review row to the landing table exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", landing)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write the rows of one micro-batch; a replay of the batch replaces them."""
    rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")


def read_latest(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key in a table of micro-batches (null keys are equal)."""
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
    return newest.select(*keys, "_newest.*")


def maintain_current_reviews(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the latest version of each review; read it with ``read_current_reviews``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_into(batch, table, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_current_reviews(spark: SparkSession, table: str) -> DataFrame:
    """The current reviews: the latest version in any micro-batch, however late it arrived."""
    return upsert.read_current(spark, table)


def label_reviews(
    stream: DataFrame, lexicon: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Label arriving reviews and write review_id, business_id, response per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch is often one file, which a single task would score.
        rows = spread(batch.withColumn(ROW_KEY, F.monotonically_increasing_id()))
        labels = sentiment.review_sentiment(rows, lexicon)
        write_batch(labels, out, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_labels(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("review_id", "business_id", "response")


def _aggregate_into(
    aggregated: DataFrame, table: str, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def maintain_reviews_per_year(
    stream: DataFrame, restaurant_rows: DataFrame, table: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Review rows per restaurant and year, late rows included, kept in ``table``."""
    agg = (
        stream.join(restaurant_rows.select("business_id", "name"), "business_id")
        .select("business_id", "name", year_of("date").alias("year"))
        .groupBy("business_id", "name", "year")
        .agg(F.count(F.lit(1)).alias("total_count"))
    )
    return _aggregate_into(agg, table, checkpoint, trigger)


def maintain_checkin_totals(
    stream: DataFrame, restaurant_rows: DataFrame, table: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Restaurant check-ins and rows by weekday and hour, kept in ``table``."""
    agg = (
        stream.join(restaurant_rows.select("business_id"), "business_id", "left_semi")
        .groupBy("weekday", "hour")
        .agg(
            F.coalesce(F.sum("checkins"), F.lit(0)).cast("long").alias("total_checkins"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return _aggregate_into(agg, table, checkpoint, trigger)


def maintain_restaurant_rating(
    stream: DataFrame, restaurant_rows: DataFrame, table: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running review count and mean review stars per restaurant, upserted by business_id."""
    agg = (
        stream.join(restaurant_rows.select("business_id"), "business_id", "left_semi")
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"))
    )
    return _aggregate_into(agg, table, checkpoint, trigger)


def monthly_volume(
    stream: DataFrame, out: str, checkpoint: str, lateness: str = "31 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Reviews per calendar month of review date, closed after a lateness allowance.

    The event time is the first instant of the review's month.  A month is
    emitted once the watermark (latest month seen minus ``lateness``) passes
    it; reviews of a month that is already closed are dropped.  Invalid dates
    carry no event time and are not counted.
    """
    months = (
        stream.select(F.date_trunc("month", valid_timestamp("date")).alias("month"))
        .where(F.col("month").isNotNull())
        .withWatermark("month", lateness)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    writer = (
        months.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)


def maintain_review_bursts(
    stream: DataFrame, restaurant_rows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the runs of reviews of each restaurant; read them with ``read_review_bursts``.

    A review less than a day after the previous one belongs to the same run.
    Each micro-batch stores the runs among its own reviews, so it needs neither
    earlier batches nor a watermark, and no late review is dropped.  Reviews
    without a valid date are left out.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = batch.join(restaurant_rows.select("business_id"), "business_id", "left_semi").select(
            "business_id", "stars", valid_timestamp("date").alias("at")
        )
        runs = dated.where("at IS NOT NULL").groupBy("business_id", F.session_window("at", BURST_GAP)).agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("reviews"),
            F.sum("stars").alias("stars"), F.count("stars").alias("rated"),
        )
        write_batch(runs.drop("session_window"), table, batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_review_bursts(spark: SparkSession, table: str) -> DataFrame:
    """``business_id, first_at, last_at, reviews, avg_stars`` of runs of two reviews or more.

    Runs of different micro-batches that overlap or follow each other within a
    day are one.  ``avg_stars`` is null if no review has stars.
    """
    runs = spark.read.parquet(table)
    until = F.expr(f"concat(unix_timestamp(last_at + INTERVAL {BURST_GAP}) - unix_timestamp(first_at), ' seconds')")
    merged = runs.groupBy("business_id", F.session_window("first_at", until)).agg(
        F.min("first_at").alias("first"), F.max("last_at").alias("last"), F.sum("reviews").alias("reviews"),
        F.sum("stars").alias("stars"), F.sum("rated").alias("rated"),
    )
    return merged.where("reviews > 1").selectExpr(
        "business_id", "date_format(first, 'yyyy-MM-dd HH:mm:ss') AS first_at",
        "date_format(last, 'yyyy-MM-dd HH:mm:ss') AS last_at", "reviews", "IF(rated > 0, stars / rated, NULL) AS avg_stars",
    )

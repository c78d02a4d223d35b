"""The rating that a restaurant was known to have when each of its reviews was written.

An as-of join of reviews with the reviews known before them.  A very popular
restaurant isn't sorted in one task: its reviews are summed by day, the days,
few for any restaurant, give running totals, and only the reviews of one day are
put in order with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TOTALS = ("known", "stars_known", "rated")


def rating_seen_when_writing(reviews: DataFrame) -> DataFrame:
    """``review_id, business_id, stars, known_reviews, known_avg`` for every review with a time of writing.

    ``reviews`` has ``review_id, business_id, stars, written_at, known_at``.  A
    review counts for those written after the second in which it became known,
    and never for itself; a null ``known_at`` never counts.  ``known_avg`` is the
    mean of the known stars, or null if there are none.
    """
    own = "known_at < written_at"  # a review that was known before it was written, by a wrong clock
    written = reviews.where("written_at IS NOT NULL").selectExpr(
        "business_id", "written_at AS at", "review_id", "stars",
        f"IF({own}, -1L, 0L) AS known", f"IF({own}, -coalesce(CAST(stars AS double), 0D), 0D) AS stars_known",
        f"IF({own} AND stars IS NOT NULL, -1L, 0L) AS rated", "true AS asks",
    )
    known = reviews.where("known_at IS NOT NULL").selectExpr(
        "business_id", "known_at AS at", "NULL AS review_id", "NULL AS stars",
        "1L AS known", "coalesce(CAST(stars AS double), 0D) AS stars_known", "IF(stars IS NULL, 0L, 1L) AS rated", "false AS asks",
    )
    events = written.unionByName(known).withColumn("day", F.to_date("at")).withColumn("second", F.col("at").cast("long"))
    counted = [F.sum(F.when(~F.col("asks"), F.col(c)).otherwise(0)).alias(f"{c}_day") for c in _TOTALS]
    days = events.groupBy("business_id", "day").agg(*counted)
    earlier = Window.partitionBy("business_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("business_id", "day", *(F.coalesce(F.sum(f"{c}_day").over(earlier), F.lit(0)).alias(f"{c}_before") for c in _TOTALS))
    today = Window.partitionBy("business_id", "day").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(F.when(~F.col("asks"), F.col(c))).over(today), F.lit(0)).alias(f"{c}_today") for c in _TOTALS]
    found = events.select("*", *sums).where("asks").join(days, ["business_id", "day"])
    for c in _TOTALS:
        found = found.withColumn(c, F.expr(f"{c} + {c}_today + {c}_before"))
    return found.selectExpr(
        "review_id", "business_id", "stars", "known AS known_reviews", "IF(rated > 0, stars_known / rated, NULL) AS known_avg"
    )

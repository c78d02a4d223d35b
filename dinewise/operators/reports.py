"""Published reports: grouped aggregates and per-city rankings.

Every aggregate is partial-then-final, so a very popular restaurant or a big
city is pre-aggregated inside each input partition before the shuffle.  The
per-city rankings filter on ``row_number() <= k``, which Spark plans as a
window group limit that keeps at most ``k`` rows per city in each partition
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinewise.functions.dates import year_of
from dinewise.plans.grouping import aggregate_by

EXACT_STARS = "decimal(12,4)"


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values computed in decimals (exact before rounding)."""
    c = F.col(c) if isinstance(c, str) else c
    total = F.sum(c.cast(EXACT_STARS))
    n = F.count(c)
    return F.when(n > 0, total / n)


def rounded_mean(c: Column | str, places: int = 2) -> Column:
    """Mean of the non-null values rounded half up to ``places``, as double."""
    return F.round(exact_mean(c), places).cast("double")


def reviews_per_year(restaurant_review_rows: DataFrame) -> DataFrame:
    """Review rows per restaurant and calendar year (null year is its own group)."""
    return aggregate_by(
        restaurant_review_rows.select("business_id", "name", year_of("date").alias("year")),
        ["business_id", "name", "year"],
        F.count(F.lit(1)).alias("total_count"),
    )


def rating_sums(restaurant_review_rows: DataFrame) -> DataFrame:
    """``name, year, total, rated``: the stars and the number of rated reviews behind each yearly mean."""
    return (
        restaurant_review_rows.select("name", "stars", year_of("date").alias("year"))
        .groupBy("name", "year")
        .agg(F.sum(F.col("stars").cast(EXACT_STARS)).alias("total"), F.count("stars").alias("rated"))
    )


def merged_rating_sums(sums: DataFrame) -> DataFrame:
    """One row per name and year from several sets of ``rating_sums``."""
    total = F.sum("total").cast(sums.schema["total"].dataType)
    return sums.groupBy("name", "year").agg(total.alias("total"), F.sum("rated").alias("rated"))


def rating_from_sums(sums: DataFrame) -> DataFrame:
    """``business_name, year, average_rating`` from ``rating_sums``, by year."""
    mean = F.when(F.col("rated") > 0, F.col("total") / F.col("rated"))
    return sums.select(
        F.col("name").alias("business_name"), "year", F.round(mean, 2).cast("double").alias("average_rating")
    ).orderBy(F.col("year").asc_nulls_first())


def rating_per_year(restaurant_review_rows: DataFrame) -> DataFrame:
    """Mean review stars per restaurant name and year, rounded to 2 places, by year."""
    return rating_from_sums(rating_sums(restaurant_review_rows))


def businesses_per_sector(sector_rows: DataFrame) -> DataFrame:
    """Businesses with a non-null id per sector."""
    return sector_rows.groupBy("sector").agg(
        F.count("business_id").alias("total_businesses")
    ).select("total_businesses", F.col("sector").alias("business_category"))


def _ranked_per_city(restaurant_rows: DataFrame, stars_order: Column, k: int) -> DataFrame:
    w = Window.partitionBy("city").orderBy(stars_order, F.col("business_id").asc())
    return (
        restaurant_rows.select("city", "name", "stars", "business_id")
        .withColumn("row", F.row_number().over(w))
        .where(F.col("row") <= k)
        .select("city", "name", "stars", "row")
    )


def top_per_city(restaurant_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-rated restaurants of each city (stars desc, nulls last, then id)."""
    return _ranked_per_city(restaurant_rows, F.col("stars").desc_nulls_last(), k)


def bottom_per_city(restaurant_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest-rated restaurants of each city (nulls first, then id)."""
    return _ranked_per_city(restaurant_rows, F.col("stars").asc_nulls_first(), k)


def elite_split(reviewer_rows: DataFrame) -> DataFrame:
    """One row: reviewer rows with non-empty elite and with empty elite, in one pass."""
    return reviewer_rows.agg(
        F.count_if(F.col("elite") != "").alias("elite_member"),
        F.count_if(F.col("elite") == "").alias("non_elite_member"),
    )


def users_per_year(clean_user_rows: DataFrame) -> DataFrame:
    """Users per join year (null year is its own group), ordered by year."""
    return (
        clean_user_rows.select(year_of("member_since").alias("year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("total_users"))
        .orderBy(F.col("year").asc_nulls_first())
    )


def restaurant_performance(
    restaurant_rows: DataFrame,
    scored_review_rows: DataFrame,
    restaurant_checkin_rows: DataFrame,
) -> DataFrame:
    """One row per restaurant: review rows, mean review stars, check-ins, positive share.

    ``scored_review_rows`` are restaurant review rows with a ``response``
    label.  Each fact is aggregated per restaurant first and the small
    per-restaurant results are left-joined to the restaurants.
    """
    per_review = scored_review_rows.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_review_stars"),
        (F.count_if(F.col("response") == "Positive") / F.count(F.lit(1))).alias("positive_share"),
    )
    per_checkin = aggregate_by(
        restaurant_checkin_rows, ["business_id"], F.sum("checkins").cast("long").alias("total_checkins")
    )
    return (
        restaurant_rows.select("business_id", "name")
        .join(per_review, "business_id", "left")
        .join(per_checkin, "business_id", "left")
        .select(
            "business_id",
            "name",
            F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"),
            "avg_review_stars",
            F.coalesce(F.col("total_checkins"), F.lit(0)).cast("long").alias("total_checkins"),
            "positive_share",
        )
    )


def geo_distribution(restaurant_cuisine_rows: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Restaurants and mean stars per latitude/longitude cell of ``cell_degrees``."""
    d = F.lit(float(cell_degrees))
    return (
        restaurant_cuisine_rows.select(
            F.floor(F.col("latitude") / d).cast("long").alias("lat_cell"),
            F.floor(F.col("longitude") / d).cast("long").alias("lon_cell"),
            "stars",
        )
        .groupBy("lat_cell", "lon_cell")
        .agg(F.count(F.lit(1)).alias("restaurants"), F.avg("stars").alias("avg_stars"))
    )


def elite_status(elite: Column) -> Column:
    return (
        F.when(elite.isNull(), F.lit("unknown"))
        .when(elite == "", F.lit("non_elite"))
        .otherwise(F.lit("elite"))
    )


def reviewer_distribution(reviewer_rows: DataFrame) -> DataFrame:
    """Distinct reviewers and review rows by join year and elite status."""
    return (
        reviewer_rows.select(
            "user_id",
            year_of("member_since").alias("join_year"),
            elite_status(F.col("elite")).alias("elite_status"),
        )
        .groupBy("join_year", "elite_status")
        .agg(
            F.count_distinct("user_id").alias("reviewers"),
            F.count(F.lit(1)).alias("reviews"),
        )
    )


def rating_distribution(restaurant_cuisine_rows: DataFrame) -> DataFrame:
    """Restaurants by cuisine, open status and business stars."""
    return restaurant_cuisine_rows.groupBy("cuisine", "is_open", "stars").agg(
        F.count(F.lit(1)).alias("restaurants")
    )


def checkin_distribution(restaurant_checkin_rows: DataFrame) -> DataFrame:
    """Check-ins and rows by weekday and hour (texts; null hour is a group)."""
    return restaurant_checkin_rows.groupBy("weekday", "hour").agg(
        F.coalesce(F.sum("checkins"), F.lit(0)).cast("long").alias("total_checkins"),
        F.count(F.lit(1)).alias("rows"),
    )

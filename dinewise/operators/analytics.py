"""Restaurant analytics built on the marts: trends, hours, rankings and sketches.

Plans follow three rules: aggregate facts per key before any window or join
(so a restaurant with a tenth of all reviews becomes one row per group early),
keep windows on already-aggregated rows (per-restaurant months, per-cuisine
tokens), and use mergeable sketches where an estimate is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinewise import rules
from dinewise.functions import hours as H
from dinewise.functions.dates import valid_timestamp_sql, year_of
from dinewise.functions.sqlexpr import lit
from dinewise.functions.text import text_key, tokens
from dinewise.plans.grouping import aggregate_by


def _year(column: str = "date") -> Column:
    return year_of(column)


def cuisine_rating_trend(reviews_with_cuisine: DataFrame) -> DataFrame:
    """Review rows, distinct restaurants and mean review stars per cuisine and year."""
    per_restaurant = aggregate_by(
        reviews_with_cuisine.select("cuisine", "business_id", "stars", _year().alias("year")),
        ["cuisine", "year", "business_id"],
        F.count(F.lit(1)).alias("_rows"),
        F.sum("stars").alias("_sum"),
        F.count("stars").alias("_rated"),
    )
    return per_restaurant.groupBy("cuisine", "year").agg(
        F.sum("_rows").alias("reviews"),
        F.count("business_id").alias("restaurants"),
        F.try_divide(F.sum("_sum"), F.sum("_rated")).alias("avg_stars"),
    )


def rolling_rating(restaurant_review_rows: DataFrame, months: int = 12) -> DataFrame:
    """Trailing ``months``-month review count and mean stars per restaurant and month.

    Reviews are first reduced to one row per (restaurant, month); the window
    then runs over at most a few hundred months per restaurant.
    """
    month = F.expr(f"trunc(to_date({valid_timestamp_sql('date')}), 'MM')")
    per_month = aggregate_by(
        restaurant_review_rows.select("business_id", month.alias("month"), "stars").where(
            F.col("month").isNotNull()
        ),
        ["business_id", "month"],
        F.count(F.lit(1)).alias("reviews_in_month"),
        F.sum(F.col("stars").cast("double")).alias("_sum"),
        F.count("stars").alias("_cnt"),
    ).withColumn("_m", F.year("month") * 12 + F.month("month"))
    w = Window.partitionBy("business_id").orderBy("_m").rangeBetween(-(months - 1), 0)
    return per_month.select(
        "business_id",
        "month",
        "reviews_in_month",
        F.sum("reviews_in_month").over(w).cast("long").alias("reviews_12m"),
        F.try_divide(F.sum("_sum").over(w), F.sum("_cnt").over(w)).alias("avg_12m"),
    )


def _distinct_hours(restaurant_hour_rows: DataFrame) -> DataFrame:
    # Rows that share a business_id are exact copies: keep one per business.
    return restaurant_hour_rows.dropDuplicates(["business_id"])


def weekly_open_hours(restaurant_hour_rows: DataFrame) -> DataFrame:
    """Open days, unknown days and weekly open minutes per restaurant."""
    days = _distinct_hours(restaurant_hour_rows).select(
        "business_id", *[H.parse_day(d).alias(d) for d in rules.DAY_COLUMNS]
    )
    minutes = [H.open_minutes(F.col(d)) for d in rules.DAY_COLUMNS]
    open_days = sum((F.when(m > 0, 1).otherwise(0) for m in minutes), F.lit(0))
    unknown = sum((F.when(F.col(d)["status"] == "unknown", 1).otherwise(0) for d in rules.DAY_COLUMNS), F.lit(0))
    total = sum((F.coalesce(m, F.lit(0)) for m in minutes), F.lit(0))
    return days.select(
        "business_id",
        open_days.cast("int").alias("open_days"),
        unknown.cast("int").alias("unknown_days"),
        total.cast("long").alias("weekly_open_minutes"),
    )


def open_at(
    restaurant_rows: DataFrame, restaurant_hour_rows: DataFrame, day: str = "friday", minute: int = 1410
) -> DataFrame:
    """Restaurants open on ``day`` at ``minute`` after midnight, past-midnight hours included."""
    i = rules.DAY_COLUMNS.index(day)
    previous = rules.DAY_COLUMNS[i - 1]
    t = F.lit(minute)
    covered = _distinct_hours(restaurant_hour_rows).where(
        H.covers_same_day(H.parse_day(day), t) | H.covers_next_day(H.parse_day(previous), t)
    )
    return covered.select("business_id").join(
        restaurant_rows.select("business_id", "name", "city"), "business_id"
    )


def peak_checkin_slot(restaurant_checkin_rows: DataFrame) -> DataFrame:
    """Busiest (weekday, hour) slot per restaurant; ties to earlier weekday, then hour."""
    week = "array(" + ", ".join(lit(d) for d in rules.WEEKDAYS) + ")"
    slots = aggregate_by(
        restaurant_checkin_rows.where(F.col("hour").isNotNull()),
        ["business_id", "weekday", "hour"],
        F.sum(F.coalesce(F.col("checkins"), F.lit(0))).cast("long").alias("checkins"),
    )
    ranked = slots.selectExpr(
        "business_id",
        "weekday",
        "hour",
        "checkins",
        f"nullif(array_position({week}, weekday), 0) AS _wd",
        "try_cast(split(hour, ':', -1)[0] AS INT) AS _hr",
    )
    best = ranked.groupBy("business_id").agg(
        F.max(
            F.struct(
                F.col("checkins"),
                (-F.coalesce(F.col("_wd"), F.lit(99))).alias("wd"),
                (-F.coalesce(F.col("_hr"), F.lit(99))).alias("hr"),
                F.col("weekday"),
                F.col("hour"),
            )
        ).alias("_best")
    )
    return best.select(
        "business_id",
        F.col("_best.weekday").alias("weekday"),
        F.col("_best.hour").alias("hour"),
        F.col("_best.checkins").alias("checkins"),
    )


def attribute_profile_by_cuisine(attributes_with_cuisine: DataFrame, attributes=rules.KEPT_ATTRIBUTES) -> DataFrame:
    """Per cuisine and attribute: restaurants stating a value and the share stating True."""
    stacked = ", ".join(f"{lit(a)}, `{a}`" for a in attributes)
    long = attributes_with_cuisine.selectExpr(
        "cuisine", f"stack({len(attributes)}, {stacked}) AS (attribute, value)"
    ).where(F.col("value").isNotNull())
    return long.groupBy("cuisine", "attribute").agg(
        F.count(F.lit(1)).alias("restaurants_with_value"),
        (F.count_if(F.col("value") == "True") / F.count(F.lit(1))).alias("true_share"),
    )


def chain_restaurants(restaurant_rows: DataFrame) -> DataFrame:
    """Names held by two or more restaurants, with locations, cities, open ones and mean stars."""
    return (
        restaurant_rows.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count_distinct("business_id").alias("locations"),
            F.count_distinct("city").alias("cities"),
            F.count_if(F.col("is_open") == "open").alias("open_locations"),
            F.avg("stars").alias("avg_stars"),
        )
        .where(F.col("locations") >= 2)
    )


def elite_rating_gap(reviews_with_elite: DataFrame) -> DataFrame:
    """Mean review stars from elite and non-elite authors per restaurant, and the gap."""
    elite = F.col("elite") != ""
    plain = F.col("elite") == ""
    out = reviews_with_elite.groupBy("business_id").agg(
        F.count_if(elite).alias("elite_reviews"),
        F.avg(F.when(elite, F.col("stars"))).alias("elite_avg_stars"),
        F.count_if(plain).alias("non_elite_reviews"),
        F.avg(F.when(plain, F.col("stars"))).alias("non_elite_avg_stars"),
    )
    return out.where((F.col("elite_reviews") + F.col("non_elite_reviews")) > 0).select(
        "business_id", "elite_reviews", "elite_avg_stars", "non_elite_reviews", "non_elite_avg_stars",
        (F.col("elite_avg_stars") - F.col("non_elite_avg_stars")).alias("gap"),
    )


def reviewer_cohorts(reviews_with_member_since: DataFrame) -> DataFrame:
    """Active reviewers and review rows per join-year cohort and review year."""
    return (
        reviews_with_member_since.select(
            "user_id",
            year_of("member_since").alias("cohort_year"),
            year_of("date").alias("activity_year"),
        )
        .where(F.col("cohort_year").isNotNull() & F.col("activity_year").isNotNull())
        .groupBy("cohort_year", "activity_year")
        .agg(F.count_distinct("user_id").alias("active_reviewers"), F.count(F.lit(1)).alias("reviews"))
        .select(
            "cohort_year", "activity_year", "active_reviewers", "reviews",
            (F.col("activity_year") - F.col("cohort_year")).cast("int").alias("years_since_join"),
        )
    )


def top_reviewers(restaurant_review_rows: DataFrame, clean_user_rows: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with most distinct restaurant reviews (ties by user_id)."""
    per_user = restaurant_review_rows.groupBy("user_id").agg(
        F.count_distinct("review_id").alias("restaurant_reviews"),
        F.count_distinct("business_id").alias("restaurants"),
    )
    # A global top-k: each partition keeps its best k rows before the merge.
    top = per_user.orderBy(F.col("restaurant_reviews").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("restaurant_reviews").desc(), F.col("user_id").asc())),
    )
    return ranked.join(clean_user_rows.select("user_id", "name"), "user_id", "left").select(
        "rank", "user_id", "name", "restaurant_reviews", "restaurants"
    )


def top_words_per_cuisine(reviews_with_cuisine: DataFrame, k: int = 10, min_length: int = 4) -> DataFrame:
    """The ``k`` most frequent tokens of ``min_length``+ characters per cuisine."""
    words = reviews_with_cuisine.select("cuisine", F.explode(tokens("text")).alias("token")).where(
        F.length("token") >= min_length
    )
    counts = words.groupBy("cuisine", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("cuisine").orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "cuisine", "rank", "token", "occurrences"
    )


def city_cuisine_mix(restaurant_cuisine_rows: DataFrame) -> DataFrame:
    """Restaurants, open ones and mean stars per city and cuisine, with the city share."""
    per = restaurant_cuisine_rows.groupBy("city", "cuisine").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.count_if(F.col("is_open") == "open").alias("open_restaurants"),
        F.avg("stars").alias("avg_stars"),
    )
    return per.withColumn(
        "city_share", F.col("restaurants") / F.sum("restaurants").over(Window.partitionBy("city"))
    )


def sentiment_by_cuisine_year(scored_reviews: DataFrame) -> DataFrame:
    """Label counts per cuisine and year over scored restaurant reviews."""
    return scored_reviews.groupBy("cuisine", "year").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("response") == "Positive").alias("positive"),
        F.count_if(F.col("response") == "Negative").alias("negative"),
        F.count_if(F.col("response") == "Neutral").alias("neutral"),
    )


def sentiment_star_agreement(scored_reviews: DataFrame) -> DataFrame:
    """Rows per (stars, label) and their share within the stars value."""
    per = scored_reviews.groupBy("stars", "response").agg(F.count(F.lit(1)).alias("rows"))
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("stars")))


def tip_sentiment(scored_tips: DataFrame) -> DataFrame:
    """Tips and label counts per restaurant."""
    return scored_tips.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"),
        F.count_if(F.col("response") == "Positive").alias("positive"),
        F.count_if(F.col("response") == "Negative").alias("negative"),
        F.count_if(F.col("response") == "Neutral").alias("neutral"),
    )


def sentiment_trend(scored_reviews: DataFrame) -> DataFrame:
    """Yearly positive share per restaurant and its change from the previous year present."""
    per = scored_reviews.where(F.col("year").isNotNull()).groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.count_if(F.col("response") == "Positive") / F.count(F.lit(1))).alias("positive_share"),
    )
    w = Window.partitionBy("business_id").orderBy("year")
    return per.withColumn("change", F.col("positive_share") - F.lag("positive_share").over(w))


def approx_distinct_reviewers(restaurant_review_rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per restaurant from mergeable HLL sketches.

    The sketch keeps exact lists for small groups and about 0.8% relative
    standard error at ``lg_config_k`` 14 for large ones.
    """
    return aggregate_by(
        restaurant_review_rows,
        ["business_id"],
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_reviewers"),
    )


def approx_star_quantiles(reviews_with_city: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate median and 90th percentile of review stars per city.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at most
    n / accuracy, which is exact for small cities.
    """
    return (
        reviews_with_city.where(F.col("stars").isNotNull())
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.percentile_approx("stars", 0.5, accuracy).alias("median_stars"),
            F.percentile_approx("stars", 0.9, accuracy).alias("p90_stars"),
        )
    )


def duplicate_review_texts(reviews: DataFrame) -> DataFrame:
    """Texts (after case folding and white-space normalisation) shared by several reviews.

    Most texts are unique, so the first pass finds candidate keys on a narrow
    64-bit hash of the normalised text (hash, review_id only cross the
    shuffle); only rows whose hash is shared by two or more review ids are
    then grouped exactly on the text itself, so hash collisions cannot merge
    different texts.
    """
    # A text's key is empty exactly when the text is all white space; testing
    # the raw text keeps the optimizer from pushing the full normalisation
    # into the scan below the spread of the rows.
    keyed = reviews.where(F.col("text").rlike(r"\S")).select(
        text_key("text").alias("text_key"), "review_id", "business_id", "user_id"
    ).withColumn("_h", F.xxhash64("text_key"))
    shared = (
        keyed.select("_h", "review_id").distinct()
        .groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_h")
    )
    candidates = keyed.join(shared, "_h", "left_semi")
    return (
        candidates.groupBy("text_key")
        .agg(
            F.count_distinct("review_id").alias("reviews"),
            F.count_distinct("business_id").alias("businesses"),
            F.count_distinct("user_id").alias("users"),
        )
        .where(F.col("reviews") >= 2)
    )


def rating_consistency(restaurant_rows: DataFrame, restaurant_review_rows: DataFrame) -> DataFrame:
    """Business stars against the mean stars of the restaurant's delivered reviews.

    One row per restaurant with at least one review row: business_id, name,
    business_stars, reviews, mean_review_stars (null when all stars are null)
    and difference = mean_review_stars - business_stars.
    """
    per = aggregate_by(
        restaurant_review_rows,
        ["business_id"],
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("mean_review_stars"),
    )
    return restaurant_rows.select("business_id", "name", F.col("stars").alias("business_stars")).join(
        per, "business_id"
    ).select(
        "business_id", "name", "business_stars", "reviews", "mean_review_stars",
        (F.col("mean_review_stars") - F.col("business_stars")).alias("difference"),
    )


def open_status_by_city(restaurant_rows: DataFrame) -> DataFrame:
    """Open and closed restaurants per city (cleaned text) and the open share."""
    return restaurant_rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.count_if(F.col("is_open") == "open").alias("open_restaurants"),
        F.count_if(F.col("is_open") == "close").alias("closed_restaurants"),
    ).withColumn("open_share", F.col("open_restaurants") / F.col("restaurants"))


def tips_per_year(restaurant_tip_rows: DataFrame) -> DataFrame:
    """Restaurant tips, tipping users, tipped restaurants and likes per calendar year of the tip."""
    return (
        restaurant_tip_rows.select("user_id", "business_id", "likes", year_of("date").alias("year"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("tips"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("business_id").alias("restaurants"),
            F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("likes"),
        )
    )

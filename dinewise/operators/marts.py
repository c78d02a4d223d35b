"""Restaurant marts: fact tables restricted to restaurants.

``restaurants`` is a dimension keyed by ``business_id`` (the key is unique in
the business table).  Marts that take restaurant columns use an inner join;
marts that only keep their own columns use a left-semi join, which never
multiplies rows and lets Spark ship only the key column.  Spark's adaptive
execution picks broadcast or sort-merge at runtime from the measured size of
the restaurant side and splits the partition of a very popular restaurant
into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinewise import rules
from dinewise.sources.tables import carried_key

REVIEW_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "date", "text", "useful", "funny", "cool",
]
RESTAURANT_REVIEW_COLUMNS = [
    "review_id", "user_id", "name", "business_id", "stars", "date", "text", "useful", "funny", "cool",
]
REVIEWER_COLUMNS = [
    "user_id", "name", "review_count", "member_since", "fans", "useful", "funny", "cool",
    "elite", "average_stars",
]


def _names(restaurant_rows: DataFrame) -> DataFrame:
    return restaurant_rows.select("business_id", "name")


def _keys(restaurant_rows: DataFrame) -> DataFrame:
    return restaurant_rows.select("business_id")


def restaurant_reviews(restaurant_rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews of restaurants with the restaurant's cleaned name, one row per review row."""
    return reviews.join(_names(restaurant_rows), "business_id", "inner").select(
        *RESTAURANT_REVIEW_COLUMNS, *carried_key(reviews)
    )


def restaurant_checkins(restaurant_rows: DataFrame, checkins: DataFrame) -> DataFrame:
    """Check-in rows of restaurants with the restaurant's name."""
    return checkins.join(_names(restaurant_rows), "business_id", "inner").select(
        "name", "business_id", "weekday", "hour", "checkins"
    )


def restaurant_tips(restaurant_rows: DataFrame, clean_tip_rows: DataFrame) -> DataFrame:
    """Cleaned tips given to restaurants."""
    return clean_tip_rows.join(_keys(restaurant_rows), "business_id", "left_semi").select(
        "text", "date", "likes", "business_id", "user_id", *carried_key(clean_tip_rows)
    )


def restaurant_hours(restaurant_rows: DataFrame, clean_hour_rows: DataFrame) -> DataFrame:
    """Cleaned weekly opening hours of restaurants."""
    return clean_hour_rows.join(_keys(restaurant_rows), "business_id", "left_semi").select(
        "business_id", *rules.DAY_COLUMNS
    )


def restaurant_hours_split(restaurant_rows: DataFrame, split_hour_rows: DataFrame) -> DataFrame:
    """Split opening and closing times of restaurants."""
    return split_hour_rows.join(_keys(restaurant_rows), "business_id", "left_semi")


def restaurant_reviewers(clean_user_rows: DataFrame, restaurant_review_rows: DataFrame) -> DataFrame:
    """Cleaned author profile once per restaurant review row."""
    return (
        restaurant_review_rows.select("user_id")
        .join(clean_user_rows, "user_id", "inner")
        .select(*REVIEWER_COLUMNS)
    )


def restaurant_attributes(restaurant_rows: DataFrame, clean_attribute_rows: DataFrame) -> DataFrame:
    """Cleaned attributes of restaurants with the restaurant's name."""
    attrs = [c for c in clean_attribute_rows.columns if c != "business_id"]
    return clean_attribute_rows.join(_names(restaurant_rows), "business_id", "inner").select(
        "business_id", "name", *attrs
    )


def restaurant_sentiment(restaurant_rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Sentiment labels (business_id, review_id, response) of restaurant reviews."""
    return labelled.join(_keys(restaurant_rows), "business_id", "left_semi").select(
        "business_id", "review_id", "response"
    )


def only_restaurants(restaurant_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Fact rows whose business is a restaurant, columns unchanged."""
    return facts.join(_keys(restaurant_rows), "business_id", "left_semi")

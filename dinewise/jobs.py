"""Named jobs: each takes a SparkSession and the folder of raw tables.

These are the entry points a scheduler or the command line runs.  Each one
reads the raw tables it needs with their declared schemas and composes the
operators of :mod:`dinewise.operators` into one DataFrame; nothing runs until
the caller writes or collects the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinewise.functions.dates import valid_timestamp, year_of
from dinewise.operators import analytics, audits, classify, clean, marts, reports, sentiment
from dinewise.plans.sizing import spread
from dinewise.session import output_root
from dinewise.sources.files import write_labels
from dinewise.sources.tables import RAW_TABLES, Tables, with_row_key


# ----------------------------------------------------------------- building blocks
def _clean_business(t: Tables) -> DataFrame:
    return clean.clean_business(t.business)


def _restaurants(t: Tables) -> DataFrame:
    return classify.restaurants(_clean_business(t))


def _cuisines(t: Tables) -> DataFrame:
    return classify.restaurant_cuisines(_restaurants(t))


def _texts(t: Tables) -> DataFrame:
    """Reviews with their stable row key, spread over all cores before text
    scoring (the spread is a no-op on large inputs)."""
    return spread(with_row_key(t.reviews))


def _restaurant_reviews(t: Tables) -> DataFrame:
    return marts.restaurant_reviews(_restaurants(t), t.reviews)


def _restaurant_checkins(t: Tables) -> DataFrame:
    return marts.restaurant_checkins(_restaurants(t), t.checkins)


def _restaurant_reviewers(t: Tables) -> DataFrame:
    return marts.restaurant_reviewers(clean.clean_users(t.user_accounts), _restaurant_reviews(t))


def _review_labels(t: Tables) -> DataFrame:
    return sentiment.review_sentiment(_texts(t), t.sentiment_lexicon)


# ----------------------------------------------------------------- cleaning
def clean_business(spark: SparkSession, root: str) -> DataFrame:
    return _clean_business(Tables(spark, root))


def clean_tips(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_tips(Tables(spark, root).tips)


def clean_hours(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_hours(Tables(spark, root).opening_hours)


def split_hours(spark: SparkSession, root: str) -> DataFrame:
    return clean.split_hours(clean.clean_hours(Tables(spark, root).opening_hours))


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_users(Tables(spark, root).user_accounts)


def clean_attributes(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_attributes(Tables(spark, root).business_attributes)


# ----------------------------------------------------------------- classification
def restaurants(spark: SparkSession, root: str) -> DataFrame:
    return _restaurants(Tables(spark, root))


def restaurant_cuisines(spark: SparkSession, root: str) -> DataFrame:
    return _cuisines(Tables(spark, root))


def business_sectors(spark: SparkSession, root: str) -> DataFrame:
    return classify.business_sectors(_clean_business(Tables(spark, root)))


# ----------------------------------------------------------------- marts
def restaurant_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _restaurant_reviews(Tables(spark, root))


def restaurant_checkins(spark: SparkSession, root: str) -> DataFrame:
    return _restaurant_checkins(Tables(spark, root))


def restaurant_tips(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.restaurant_tips(_restaurants(t), clean.clean_tips(t.tips))


def restaurant_hours(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.restaurant_hours(_restaurants(t), clean.clean_hours(t.opening_hours))


def restaurant_hours_split(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.restaurant_hours_split(
        _restaurants(t), clean.split_hours(clean.clean_hours(t.opening_hours))
    )


def restaurant_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return _restaurant_reviewers(Tables(spark, root))


def restaurant_attributes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.restaurant_attributes(_restaurants(t), clean.clean_attributes(t.business_attributes))


def restaurant_sentiment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rest = _restaurants(t)
    # Only restaurant reviews are scored: the semi-join runs before the scorer.
    labelled = sentiment.review_sentiment(marts.only_restaurants(rest, _texts(t)), t.sentiment_lexicon)
    return labelled.select("business_id", "review_id", "response")


# ----------------------------------------------------------------- reports
def reviews_per_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.reviews_per_year(_restaurant_reviews(Tables(spark, root)))


def rating_per_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_per_year(_restaurant_reviews(Tables(spark, root)))


def businesses_per_sector(spark: SparkSession, root: str) -> DataFrame:
    return reports.businesses_per_sector(business_sectors(spark, root))


def top_per_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_per_city(_restaurants(Tables(spark, root)))


def bottom_per_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.bottom_per_city(_restaurants(Tables(spark, root)))


def elite_split(spark: SparkSession, root: str) -> DataFrame:
    return reports.elite_split(_restaurant_reviewers(Tables(spark, root)))


def users_per_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.users_per_year(clean.clean_users(Tables(spark, root).user_accounts))


def restaurant_performance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rest = _restaurants(t)
    rr = marts.restaurant_reviews(rest, _texts(t))
    scored = sentiment.scored_rows(rr, t.sentiment_lexicon, keep=["business_id", "stars"])
    return reports.restaurant_performance(rest, scored, marts.restaurant_checkins(rest, t.checkins))


def geo_distribution(spark: SparkSession, root: str, cell_degrees: float = 1.0) -> DataFrame:
    return reports.geo_distribution(_cuisines(Tables(spark, root)), cell_degrees)


def reviewer_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.reviewer_distribution(_restaurant_reviewers(Tables(spark, root)))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_distribution(_cuisines(Tables(spark, root)))


def checkin_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.checkin_distribution(_restaurant_checkins(Tables(spark, root)))


# ----------------------------------------------------------------- sentiment
def sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sentiment.sentiment_scores(_texts(t), t.sentiment_lexicon)


def sentiment_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sentiment.sentiment_labels(_texts(t), t.sentiment_lexicon)


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Label every review row, write the label table and return its rows."""
    path = f"{output_root(spark)}/review_labels/{uuid.uuid4().hex}"
    write_labels(_review_labels(Tables(spark, root)), path)
    return spark.read.parquet(path)


def sentiment_carry_forward(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sentiment.sentiment_carry_forward(_texts(t), t.sentiment_lexicon)


def sentiment_spot_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sentiment.sentiment_spot_check(t.reviews, t.sentiment_lexicon)


# ----------------------------------------------------------------- audits
def _raw(t: Tables, names) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in names}


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.null_profile(_raw(t, RAW_TABLES + ["sentiment_lexicon"]))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return audits.orphan_references(_raw(Tables(spark, root), RAW_TABLES))


def duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_reviews(Tables(spark, root).reviews)


def invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    return audits.invalid_dates(_raw(Tables(spark, root), ["reviews", "tips", "user_accounts"]))


def state_code_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.state_code_audit(Tables(spark, root).business)


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return audits.category_vocabulary(Tables(spark, root).business)


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return audits.city_name_variants(Tables(spark, root).business)


def friend_list_stats(spark: SparkSession, root: str) -> DataFrame:
    return audits.friend_list_stats(Tables(spark, root).user_accounts)


def attribute_value_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return audits.attribute_value_vocabulary(Tables(spark, root).business_attributes)


def review_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.review_count_reconciliation(t.business, t.reviews)


# ----------------------------------------------------------------- analytics
def _reviews_with_cuisine(t: Tables, reviews: DataFrame | None = None) -> DataFrame:
    """Restaurant review rows with the restaurant's cuisine (one join)."""
    reviews = t.reviews if reviews is None else reviews
    return reviews.join(_cuisines(t).select("business_id", "cuisine"), "business_id")


def _reviews_with_user(t: Tables, cols) -> DataFrame:
    users = clean.clean_users(t.user_accounts).select("user_id", *cols)
    return _restaurant_reviews(t).join(users, "user_id")


def cuisine_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cuisine_rating_trend(_reviews_with_cuisine(Tables(spark, root)))


def rolling_rating(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_rating(_restaurant_reviews(Tables(spark, root)))


def _restaurant_hours(t: Tables) -> DataFrame:
    return marts.restaurant_hours(_restaurants(t), clean.clean_hours(t.opening_hours))


def weekly_open_hours(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekly_open_hours(_restaurant_hours(Tables(spark, root)))


def open_at(spark: SparkSession, root: str, day: str = "friday", minute: int = 1410) -> DataFrame:
    t = Tables(spark, root)
    return analytics.open_at(_restaurants(t), _restaurant_hours(t), day, minute)


def peak_checkin_slot(spark: SparkSession, root: str) -> DataFrame:
    return analytics.peak_checkin_slot(_restaurant_checkins(Tables(spark, root)))


def attribute_profile_by_cuisine(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    attrs = marts.restaurant_attributes(_restaurants(t), clean.clean_attributes(t.business_attributes))
    return analytics.attribute_profile_by_cuisine(
        attrs.join(_cuisines(t).select("business_id", "cuisine"), "business_id")
    )


def chain_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return analytics.chain_restaurants(_restaurants(Tables(spark, root)))


def elite_rating_gap(spark: SparkSession, root: str) -> DataFrame:
    return analytics.elite_rating_gap(_reviews_with_user(Tables(spark, root), ["elite"]))


def reviewer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reviewer_cohorts(_reviews_with_user(Tables(spark, root), ["member_since"]))


def top_reviewers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.top_reviewers(_restaurant_reviews(t), clean.clean_users(t.user_accounts))


def top_words_per_cuisine(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analytics.top_words_per_cuisine(_reviews_with_cuisine(t, _texts(t)))


def city_cuisine_mix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.city_cuisine_mix(_cuisines(Tables(spark, root)))


def sentiment_by_cuisine_year(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = _reviews_with_cuisine(t, _texts(t)).withColumn("year", year_of("date"))
    scored = sentiment.scored_rows(rows, t.sentiment_lexicon, keep=["cuisine", "year"])
    return analytics.sentiment_by_cuisine_year(scored)


def sentiment_star_agreement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    scored = sentiment.scored_rows(_texts(t), t.sentiment_lexicon, keep=["stars"])
    return analytics.sentiment_star_agreement(scored)


def tip_sentiment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    tips = marts.restaurant_tips(_restaurants(t), clean.clean_tips(spread(with_row_key(t.tips))))
    scored = sentiment.scored_rows(tips, t.sentiment_lexicon, keep=["business_id"])
    return analytics.tip_sentiment(scored)


def sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = marts.restaurant_reviews(_restaurants(t), _texts(t)).withColumn("year", year_of("date"))
    scored = sentiment.scored_rows(rows, t.sentiment_lexicon, keep=["business_id", "year"])
    return analytics.sentiment_trend(scored)


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_reviewers(_restaurant_reviews(Tables(spark, root)))


def approx_star_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = t.reviews.join(_restaurants(t).select("business_id", "city"), "business_id")
    return analytics.approx_star_quantiles(rows)


def duplicate_review_texts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duplicate_review_texts(_texts(Tables(spark, root)))


# ----------------------------------------------------------------- pipeline
def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    from dinewise.plans import warehouse

    return warehouse.build_warehouse(spark, root)


def warehouse_restart(spark: SparkSession, root: str) -> DataFrame:
    from dinewise.plans import warehouse

    return warehouse.warehouse_restart(spark, root)


def reporting_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish restaurants, users, days, reviews, tips and check-ins as a star schema."""
    from dinewise.plans import star_schema

    return star_schema.publish_star_schema(spark, root)


def purge_closed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Erase closed accounts from copies of the raw tables and republish the report tables."""
    from dinewise.plans import closed_accounts

    return closed_accounts.purge_closed_accounts(spark, root)


def stage_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    from dinewise.sources.files import stage_raw_tables as stage

    t = Tables(spark, root)
    return stage(spark, {n: getattr(t, n) for n in RAW_TABLES}, f"{output_root(spark)}/landing")


def load_validated_sources(spark: SparkSession, root: str) -> DataFrame:
    from dinewise.sources.files import load_validated_sources as load

    return load(spark, root, f"{output_root(spark)}/validated")


def export_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the seven published report tables as CSV; tables not yet published from these inputs are built first."""
    from dinewise.plans import warehouse

    warehouse.build_warehouse(spark, root, resume=True)
    tables = warehouse.report_tables(spark)
    return warehouse.export_report_csv(spark, tables, f"{output_root(spark)}/report_csv")


def reviews_upsert(
    spark: SparkSession, root: str, table: str | None = None, batch_id: str = "feed"
) -> DataFrame:
    """Merge the review feed into the current-review table and return the table.

    ``table`` is the folder of a standing table, and ``batch_id`` names this
    delivery in it; without ``table`` the feed starts a new one.
    """
    from dinewise.operators import upsert

    table = table or f"{output_root(spark)}/current_reviews/{uuid.uuid4().hex}"
    upsert.merge_into(Tables(spark, root).reviews, table, batch_id)
    return upsert.read_current(spark, table)


def review_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each review, to rerun reports as of a past date."""
    from dinewise.operators import upsert

    return upsert.version_history(Tables(spark, root).reviews)


def rule_scored_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Score and label of every review by the rule-based scorer with its own word lists."""
    from dinewise.operators import rule_scorer

    t = Tables(spark, root)
    return rule_scorer.scored_reviews(spread(t.reviews), t.scorer_lexicon, t.scorer_terms)


# ----------------------------------------------------------------- friendship graph
def friend_graph_components(spark: SparkSession, root: str) -> DataFrame:
    from dinewise.operators import graph

    return graph.friend_components(Tables(spark, root).user_accounts)


def friend_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    from dinewise.operators import graph

    return graph.link_rank(Tables(spark, root).user_accounts)


# ----------------------------------------------------------------- text models
def star_prediction_from_text(spark: SparkSession, root: str) -> DataFrame:
    from dinewise.operators import text_models

    return text_models.star_prediction(_texts(Tables(spark, root)))


def text_sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    from dinewise.operators import text_models

    return text_models.sentiment_classifier(_texts(Tables(spark, root)))


def near_duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    from dinewise.operators import near_duplicates

    return near_duplicates.near_duplicate_groups(_texts(Tables(spark, root)))


def restaurant_geo_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Location clusters of the restaurants whose coordinates are known (not filled in)."""
    from dinewise.operators import learned

    t = Tables(spark, root)
    places = t.business.select("business_id", "latitude", "longitude")
    stars = _restaurants(t).select("business_id", "stars")
    return learned.restaurant_geo_clusters(stars.join(places, "business_id"), k)


def restaurant_recommendations(spark: SparkSession, root: str) -> DataFrame:
    from dinewise.operators import learned

    return learned.restaurant_recommendations(_restaurant_reviews(Tables(spark, root)))


def attribute_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Attributes that restaurants often offer together."""
    from dinewise.operators import attribute_sets

    return attribute_sets.attribute_combinations(restaurant_attributes(spark, root))


def nearby_rivals(spark: SparkSession, root: str) -> DataFrame:
    """Rivals within a kilometre of each restaurant whose coordinates are known (not filled in)."""
    from dinewise.operators import places

    t = Tables(spark, root)
    located = t.business.select("business_id", "latitude", "longitude")
    return places.nearby_rivals(_restaurants(t).select("business_id", "stars").join(located, "business_id"))


def duplicate_businesses(spark: SparkSession, root: str) -> DataFrame:
    """Businesses that are probably listed twice under different ids."""
    from dinewise.operators import places

    return places.duplicate_businesses(Tables(spark, root).business)


def reviewer_circles(spark: SparkSession, root: str) -> DataFrame:
    """Circles of app users who review the same restaurants."""
    from dinewise.operators import circles

    t = Tables(spark, root)
    return circles.reviewer_circles(marts.only_restaurants(_restaurants(t), t.app_reviews))


def rating_seen_when_writing(spark: SparkSession, root: str) -> DataFrame:
    """The rating each restaurant was known to have when a review of it was written, on the site or in the app."""
    from dinewise.operators import known_ratings, upsert

    t = Tables(spark, root)
    site = upsert.latest_versions(t.reviews).withColumn("received_at", F.col("date"))
    columns = ["review_id", "business_id", "stars", "date", "received_at"]
    rows = site.select(columns).unionByName(t.app_reviews.select(columns)).select(
        *columns[:3], valid_timestamp("date").alias("written_at"), valid_timestamp("received_at").alias("known_at")
    )
    return known_ratings.rating_seen_when_writing(marts.only_restaurants(_restaurants(t), rows))


# ----------------------------------------------------------------- further reports
def rating_consistency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rest = _restaurants(t)
    return analytics.rating_consistency(rest, marts.restaurant_reviews(rest, t.reviews))


def open_status_by_city(spark: SparkSession, root: str) -> DataFrame:
    return analytics.open_status_by_city(_restaurants(Tables(spark, root)))


def tips_per_year(spark: SparkSession, root: str) -> DataFrame:
    return analytics.tips_per_year(restaurant_tips(spark, root))

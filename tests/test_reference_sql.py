"""Each query against its reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from dinewise import jobs
from dinewise.operators import analytics_sql as AN
from dinewise.operators import audits_sql as AU
from dinewise.operators import clean_sql as C
from dinewise.operators import marts_sql as M
from dinewise.operators import places_sql as PL
from dinewise.operators import sentiment_sql as S
from dinewise.plans import pipeline_sql as P

from .oracle import assert_matches, connect

CASES = {
    "clean_business": (jobs.clean_business, C.CLEAN_BUSINESS),
    "restaurants": (jobs.restaurants, C.RESTAURANTS),
    "restaurant_cuisines": (jobs.restaurant_cuisines, C.RESTAURANT_CUISINES),
    "business_sectors": (jobs.business_sectors, C.BUSINESS_SECTORS),
    "clean_tips": (jobs.clean_tips, C.CLEAN_TIPS),
    "clean_hours": (jobs.clean_hours, C.CLEAN_HOURS),
    "split_hours": (jobs.split_hours, C.SPLIT_HOURS),
    "clean_users": (jobs.clean_users, C.CLEAN_USERS),
    "clean_attributes": (jobs.clean_attributes, C.CLEAN_ATTRIBUTES),
    "restaurant_reviews": (jobs.restaurant_reviews, M.RESTAURANT_REVIEWS),
    "restaurant_checkins": (jobs.restaurant_checkins, M.RESTAURANT_CHECKINS),
    "restaurant_tips": (jobs.restaurant_tips, M.RESTAURANT_TIPS),
    "restaurant_hours": (jobs.restaurant_hours, M.RESTAURANT_HOURS),
    "restaurant_hours_split": (jobs.restaurant_hours_split, M.RESTAURANT_HOURS_SPLIT),
    "restaurant_reviewers": (jobs.restaurant_reviewers, M.RESTAURANT_REVIEWERS),
    "restaurant_attributes": (jobs.restaurant_attributes, M.RESTAURANT_ATTRIBUTES),
    "reviews_per_year": (jobs.reviews_per_year, M.REVIEWS_PER_YEAR),
    "rating_per_year": (jobs.rating_per_year, M.RATING_PER_YEAR),
    "businesses_per_sector": (jobs.businesses_per_sector, M.BUSINESSES_PER_SECTOR),
    "top_per_city": (jobs.top_per_city, M.TOP_PER_CITY),
    "bottom_per_city": (jobs.bottom_per_city, M.BOTTOM_PER_CITY),
    "elite_split": (jobs.elite_split, M.ELITE_SPLIT),
    "users_per_year": (jobs.users_per_year, M.USERS_PER_YEAR),
    "geo_distribution": (jobs.geo_distribution, M.GEO_DISTRIBUTION),
    "reviewer_distribution": (jobs.reviewer_distribution, M.REVIEWER_DISTRIBUTION),
    "rating_distribution": (jobs.rating_distribution, M.RATING_DISTRIBUTION),
    "checkin_distribution": (jobs.checkin_distribution, M.CHECKIN_DISTRIBUTION),
    "sentiment_scores": (jobs.sentiment_scores, S.SENTIMENT_SCORES),
    "sentiment_labels": (jobs.sentiment_labels, S.SENTIMENT_LABELS),
    "review_sentiment": (jobs.review_sentiment, S.REVIEW_SENTIMENT),
    "restaurant_sentiment": (jobs.restaurant_sentiment, S.RESTAURANT_SENTIMENT),
    "restaurant_performance": (jobs.restaurant_performance, S.RESTAURANT_PERFORMANCE),
    "sentiment_carry_forward": (jobs.sentiment_carry_forward, S.SENTIMENT_CARRY_FORWARD),
    "sentiment_spot_check": (jobs.sentiment_spot_check, S.SENTIMENT_SPOT_CHECK),
    "null_profile": (jobs.null_profile, AU.NULL_PROFILE),
    "orphan_references": (jobs.orphan_references, AU.ORPHAN_REFERENCES),
    "duplicate_reviews": (jobs.duplicate_reviews, AU.DUPLICATE_REVIEWS),
    "invalid_dates": (jobs.invalid_dates, AU.INVALID_DATES),
    "state_code_audit": (jobs.state_code_audit, AU.STATE_CODE_AUDIT),
    "category_vocabulary": (jobs.category_vocabulary, AU.CATEGORY_VOCABULARY),
    "city_name_variants": (jobs.city_name_variants, AU.CITY_NAME_VARIANTS),
    "friend_list_stats": (jobs.friend_list_stats, AU.FRIEND_LIST_STATS),
    "attribute_value_vocabulary": (jobs.attribute_value_vocabulary, AU.ATTRIBUTE_VALUE_VOCABULARY),
    "review_count_reconciliation": (jobs.review_count_reconciliation, AU.REVIEW_COUNT_RECONCILIATION),
    "cuisine_rating_trend": (jobs.cuisine_rating_trend, AN.CUISINE_RATING_TREND),
    "rolling_rating": (jobs.rolling_rating, AN.ROLLING_RATING),
    "weekly_open_hours": (jobs.weekly_open_hours, AN.WEEKLY_OPEN_HOURS),
    "open_at": (jobs.open_at, AN.OPEN_AT),
    "peak_checkin_slot": (jobs.peak_checkin_slot, AN.PEAK_CHECKIN_SLOT),
    "attribute_profile_by_cuisine": (jobs.attribute_profile_by_cuisine, AN.ATTRIBUTE_PROFILE_BY_CUISINE),
    "chain_restaurants": (jobs.chain_restaurants, AN.CHAIN_RESTAURANTS),
    "elite_rating_gap": (jobs.elite_rating_gap, AN.ELITE_RATING_GAP),
    "reviewer_cohorts": (jobs.reviewer_cohorts, AN.REVIEWER_COHORTS),
    "top_reviewers": (jobs.top_reviewers, AN.TOP_REVIEWERS),
    "top_words_per_cuisine": (jobs.top_words_per_cuisine, AN.TOP_WORDS_PER_CUISINE),
    "city_cuisine_mix": (jobs.city_cuisine_mix, AN.CITY_CUISINE_MIX),
    "sentiment_by_cuisine_year": (jobs.sentiment_by_cuisine_year, AN.SENTIMENT_BY_CUISINE_YEAR),
    "sentiment_star_agreement": (jobs.sentiment_star_agreement, AN.SENTIMENT_STAR_AGREEMENT),
    "tip_sentiment": (jobs.tip_sentiment, AN.TIP_SENTIMENT),
    "sentiment_trend": (jobs.sentiment_trend, AN.SENTIMENT_TREND),
    "duplicate_review_texts": (jobs.duplicate_review_texts, AN.DUPLICATE_REVIEW_TEXTS),
    "reviews_upsert": (jobs.reviews_upsert, P.CURRENT_REVIEWS),
    "review_history": (jobs.review_history, P.REVIEW_HISTORY),
    "rating_consistency": (jobs.rating_consistency, AN.RATING_CONSISTENCY),
    "open_status_by_city": (jobs.open_status_by_city, AN.OPEN_STATUS_BY_CITY),
    "tips_per_year": (jobs.tips_per_year, AN.TIPS_PER_YEAR),
    "nearby_rivals": (jobs.nearby_rivals, PL.NEARBY_RIVALS),
    "rating_seen_when_writing": (jobs.rating_seen_when_writing, PL.RATING_SEEN_WHEN_WRITING),
    "build_warehouse": (jobs.build_warehouse, P.WAREHOUSE_MANIFEST),
    "stage_raw_tables": (jobs.stage_raw_tables, P.LANDING_MANIFEST),
    "load_validated_sources": (jobs.load_validated_sources, P.VALIDATED_SOURCES_MANIFEST),
    "export_report_csv": (jobs.export_report_csv, P.REPORT_CSV_MANIFEST),
}

ORDERED = {"rating_per_year": "year", "users_per_year": "year"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, root, name, folder):
    job, sql = CASES[name]
    path = f"{root}/{folder}"
    assert_matches(job(spark, path), connect(path), sql, ORDERED.get(name))

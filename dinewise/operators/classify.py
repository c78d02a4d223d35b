"""Restaurant selection and rule-based labelling of businesses.

All three operators are per-row expressions over the cleaned business table:
the keyword filter is pushed to the Parquet scan as an OR of string-contains
predicates, and the labels are one CASE expression each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinewise import rules
from dinewise.functions.text import contains_any, first_match

RESTAURANT_COLUMNS = [
    "business_id", "name", "address", "city", "state", "postal_code", "latitude",
    "longitude", "stars", "review_count", "is_open",
]


def restaurants(clean_business: DataFrame, keywords=rules.RESTAURANT_KEYWORDS) -> DataFrame:
    """Cleaned businesses whose categories contain any food or drink keyword."""
    return clean_business.filter(contains_any("categories", keywords))


def cuisine_label(categories="categories", cuisines=rules.CUISINE_RULES):
    return first_match(categories, [(c, c) for c in cuisines], rules.CUISINE_DEFAULT)


def restaurant_cuisines(restaurant_rows: DataFrame, cuisines=rules.CUISINE_RULES) -> DataFrame:
    """Restaurants labelled with the first cuisine word found in their categories."""
    return restaurant_rows.select(
        *RESTAURANT_COLUMNS, cuisine_label("categories", cuisines).alias("cuisine")
    )


def business_sectors(clean_business: DataFrame, sectors=rules.SECTOR_RULES) -> DataFrame:
    """Every business with the first matching sector label, else ``Others``."""
    return clean_business.select(
        "business_id",
        first_match("categories", sectors, rules.SECTOR_DEFAULT).alias("sector"),
    )

"""One made-up business per keyword and rule, against a plain-Python reading of the rules."""

from __future__ import annotations

from dinewise import rules
from dinewise.operators import classify, clean
from dinewise.sources.tables import SCHEMAS

TRAPS = [
    "Bars", "Soup", "Wine Bars", "Mexican", "Restaurant Supplies", "Food", "Food;Thai",
    "Food Trucks", "Latin American", "Asian Fusion;Thai", "Barbeque", "Mexican;Italian",
    "Pet Groomers", "Cocktail Bars", "", None,
]


def _python_restaurant(categories):
    return categories is not None and any(k in categories for k in rules.RESTAURANT_KEYWORDS)


def _python_first(categories, pairs, default):
    if categories is None:
        return default
    for pattern, label in pairs:
        if pattern in categories:
            return label
    return default


def _business(spark, categories):
    rows = [(f"b{i:03d}", "n", None, "a", "c", "AZ", "1", 1.0, 1.0, 3.0, 1, 1, c)
            for i, c in enumerate(categories)]
    return clean.clean_business(spark.createDataFrame(rows, SCHEMAS["business"]))


def test_every_rule_and_trap(spark):
    cats = (
        list(rules.RESTAURANT_KEYWORDS)
        + [c for c in rules.CUISINE_RULES]
        + [p for p, _ in rules.SECTOR_RULES]
        + TRAPS
    )
    business = _business(spark, cats)
    by_id = {f"b{i:03d}": c for i, c in enumerate(cats)}
    restaurants = {r.business_id for r in classify.restaurants(business).collect()}
    assert restaurants == {k for k, c in by_id.items() if _python_restaurant(c)}
    cuisine_pairs = [(c, c) for c in rules.CUISINE_RULES]
    for r in classify.restaurant_cuisines(classify.restaurants(business)).collect():
        assert r.cuisine == _python_first(by_id[r.business_id], cuisine_pairs, "Other")
    for r in classify.business_sectors(business).collect():
        assert r.sector == _python_first(by_id[r.business_id], rules.SECTOR_RULES, "Others")


def test_trap_examples(spark):
    business = _business(spark, TRAPS)
    by_cat = {c: r for c, r in zip(TRAPS, sorted(classify.business_sectors(business).collect()))}
    assert by_cat["Food"].sector == "Others"
    assert by_cat["Food;Thai"].sector == "Others"
    assert by_cat["Food Trucks"].sector == "Food"
    assert by_cat["Restaurant Supplies"].sector == "Restaurants"
    assert by_cat[None].sector == "Others"
    rest = {r.business_id for r in classify.restaurants(business).collect()}
    ids = {c: f"b{i:03d}" for i, c in enumerate(TRAPS)}
    for c in ["Bars", "Soup", "Wine Bars", "Mexican", "Restaurant Supplies"]:
        assert ids[c] not in rest, c
    for c in ["Cocktail Bars", "Barbeque"]:
        assert ids[c] in rest, c


def test_rule_lists_hold_their_published_values():
    assert "|".join(rules.RESTAURANT_KEYWORDS) == (
        "Pizza|Restaurants|Diners|Coffee & Tea|Ice Cream|Juice Bars & Smoothies|Seafood|Barbeque|Donuts|Thai|bars|"
        "Sushi Bars|Ramen|Taiwanese|Specialty Food|Vietnamese|Sandwiches|Vegetarian|Vegan|Tacos|"
        "American (Traditional)|Dim Sum|Breweries|Wine & Spirits|Italian|Persian/Iranian|Cafes|Indian|Delis|"
        "Canadian (New)|Soul Food|American (New)|Asian Fusion|Cheesesteaks|soup|Caterers|Breakfast & Brunch|"
        "Lounges|Cocktail Bars|Champagne Bars|Mediterranean|Poutineries"
    )
    assert "|".join(rules.CUISINE_RULES) == (
        "Italian|Mexican|Japanese|Indian|Chinese|American|Vegetarian|Korean|Vietnamese|Barbecue|Thai|Seafood|"
        "Turkish|Indonesian|Swedish|Asian|Irish|Russian|Spanish|French|Fast Food"
    )
    renamed = {"Restaurant": "Restaurants", "Health": "Health & medical", "Food ": "Food", "Pet": "Pets"}
    patterns = (
        "Restaurant|Health|Shopping|Real Estate|Home Services|Financial Services|Bars|Food |Beauty & Spas|"
        "Active Life|Arts & Entertainment|Automotive|Event Planning & Services|Security Systems|Education|"
        "Hotels & Travel|Local Services|Mass Media|Pet|Religious Organizations|Professional Services|"
        "Public Services & Government"
    ).split("|")
    assert rules.SECTOR_RULES == [(p, renamed.get(p, p)) for p in patterns]
    assert " ".join(rules.KEPT_ATTRIBUTES) == (
        "GoodForKids WheelchairAccessible BikeParking Alcohol HasTV NoiseLevel RestaurantsAttire "
        "Music_background_music Music_no_music Music_live Ambience_romantic Ambience_classy Ambience_casual "
        "RestaurantsGoodForGroups Caters WiFi RestaurantsReservations RestaurantsTakeOut HappyHour GoodForDancing "
        "RestaurantsTableService OutdoorSeating RestaurantsDelivery BestNights_friday BestNights_sunday "
        "BestNights_saturday GoodForMeal_dessert GoodForMeal_latenight GoodForMeal_lunch GoodForMeal_dinner "
        "GoodForMeal_breakfast Smoking DriveThru DogsAllowed BusinessAcceptsBitcoin Open24Hours Corkage"
    )
    assert len(rules.ALL_ATTRIBUTES) == len(set(rules.ALL_ATTRIBUTES)) == 81

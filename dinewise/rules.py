"""Business rules as data: fill values, recodes, keyword lists and column lists.

Every list here must keep its values and order for the published tables to be
right; the cleaning and classification operators take them as overridable
defaults.
"""

from __future__ import annotations

# Fill values for missing business location fields.
BUSINESS_FILLS = {
    "city": "Edinburgh",
    "state": "NV",
    "postal_code": "",
    "latitude": 43.651070,
    "longitude": -79.347015,
}

# State text recodes, applied in this order, each to every substring occurrence.
STATE_RECODES = [("6", "STE"), ("30", "OCC"), ("3", "NOE"), ("01", "Viken")]

# Open flag recodes, applied in this order to the flag's text.
OPEN_FLAG_RECODES = [("0", "close"), ("1", "open")]

# The 42 food and drink keywords that make a business a restaurant
# (case-sensitive substrings of its categories).
RESTAURANT_KEYWORDS = [
    "Pizza", "Restaurants", "Diners", "Coffee & Tea", "Ice Cream",
    "Juice Bars & Smoothies", "Seafood", "Barbeque", "Donuts", "Thai", "bars",
    "Sushi Bars", "Ramen", "Taiwanese", "Specialty Food", "Vietnamese",
    "Sandwiches", "Vegetarian", "Vegan", "Tacos", "American (Traditional)",
    "Dim Sum", "Breweries", "Wine & Spirits", "Italian", "Persian/Iranian",
    "Cafes", "Indian", "Delis", "Canadian (New)", "Soul Food", "American (New)",
    "Asian Fusion", "Cheesesteaks", "soup", "Caterers", "Breakfast & Brunch",
    "Lounges", "Cocktail Bars", "Champagne Bars", "Mediterranean", "Poutineries",
]

# Cuisine words in priority order; the label is the word itself.
CUISINE_RULES = [
    "Italian", "Mexican", "Japanese", "Indian", "Chinese", "American",
    "Vegetarian", "Korean", "Vietnamese", "Barbecue", "Thai", "Seafood",
    "Turkish", "Indonesian", "Swedish", "Asian", "Irish", "Russian", "Spanish",
    "French", "Fast Food",
]
CUISINE_DEFAULT = "Other"

# Sector patterns in priority order as (substring, label).
SECTOR_RULES = [
    ("Restaurant", "Restaurants"),
    ("Health", "Health & medical"),
    ("Shopping", "Shopping"),
    ("Real Estate", "Real Estate"),
    ("Home Services", "Home Services"),
    ("Financial Services", "Financial Services"),
    ("Bars", "Bars"),
    ("Food ", "Food"),
    ("Beauty & Spas", "Beauty & Spas"),
    ("Active Life", "Active Life"),
    ("Arts & Entertainment", "Arts & Entertainment"),
    ("Automotive", "Automotive"),
    ("Event Planning & Services", "Event Planning & Services"),
    ("Security Systems", "Security Systems"),
    ("Education", "Education"),
    ("Hotels & Travel", "Hotels & Travel"),
    ("Local Services", "Local Services"),
    ("Mass Media", "Mass Media"),
    ("Pet", "Pets"),
    ("Religious Organizations", "Religious Organizations"),
    ("Professional Services", "Professional Services"),
    ("Public Services & Government", "Public Services & Government"),
]
SECTOR_DEFAULT = "Others"

# The 37 restaurant-relevant attributes that the attribute cleaning keeps,
# in output order.
KEPT_ATTRIBUTES = [
    "GoodForKids", "WheelchairAccessible", "BikeParking", "Alcohol", "HasTV",
    "NoiseLevel", "RestaurantsAttire", "Music_background_music",
    "Music_no_music", "Music_live", "Ambience_romantic", "Ambience_classy",
    "Ambience_casual", "RestaurantsGoodForGroups", "Caters", "WiFi",
    "RestaurantsReservations", "RestaurantsTakeOut", "HappyHour",
    "GoodForDancing", "RestaurantsTableService", "OutdoorSeating",
    "RestaurantsDelivery", "BestNights_friday", "BestNights_sunday",
    "BestNights_saturday", "GoodForMeal_dessert", "GoodForMeal_latenight",
    "GoodForMeal_lunch", "GoodForMeal_dinner", "GoodForMeal_breakfast",
    "Smoking", "DriveThru", "DogsAllowed", "BusinessAcceptsBitcoin",
    "Open24Hours", "Corkage",
]

# The 44 attributes the cleaning drops.
DROPPED_ATTRIBUTES = [
    "AcceptsInsurance", "AgesAllowed", "Ambience_divey", "Ambience_hipster",
    "Ambience_intimate", "Ambience_touristy", "Ambience_trendy",
    "Ambience_upscale", "BYOB", "BYOBCorkage", "BestNights_monday",
    "BestNights_thursday", "BestNights_tuesday", "BestNights_wednesday",
    "BusinessAcceptsCreditCards", "BusinessParking_garage",
    "BusinessParking_lot", "BusinessParking_street", "BusinessParking_valet",
    "BusinessParking_validated", "ByAppointmentOnly", "CoatCheck",
    "DietaryRestrictions_dairy_free", "DietaryRestrictions_gluten_free",
    "DietaryRestrictions_halal", "DietaryRestrictions_kosher",
    "DietaryRestrictions_soy_free", "DietaryRestrictions_vegan",
    "DietaryRestrictions_vegetarian", "GoodForMeal_brunch",
    "HairSpecializesIn_africanamerican", "HairSpecializesIn_asian",
    "HairSpecializesIn_coloring", "HairSpecializesIn_curly",
    "HairSpecializesIn_extensions", "HairSpecializesIn_kids",
    "HairSpecializesIn_perms", "HairSpecializesIn_straightperms",
    "Music_dj", "Music_jukebox", "Music_karaoke", "Music_video",
    "RestaurantsCounterService", "RestaurantsPriceRange2",
]

ALL_ATTRIBUTES = sorted(KEPT_ATTRIBUTES + DROPPED_ATTRIBUTES)

# Placeholder texts and their replacements.
ATTRIBUTE_PLACEHOLDER = ("Na", "False")
HOURS_PLACEHOLDER = ("None", "")
USER_NAME_PLACEHOLDER = ("None", "Unknown")
USER_NAME_MISSING = "Unknown"
ELITE_PLACEHOLDER = ("None", "")

# Day columns of the opening-hours table and the prefixes of the split columns.
DAY_COLUMNS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
DAY_PREFIXES = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

# Check-in weekday labels in week order.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Canonical landing names of the raw tables.
LANDING_NAMES = {
    "business": "business",
    "reviews": "review",
    "user_accounts": "user",
    "tips": "tip",
    "checkins": "checkin",
    "opening_hours": "hours",
    "business_attributes": "attribute",
}

# Sentiment scoring parameters: negators, how far back they reach, the factor
# they apply, and the normalisation constant of the compound score.
NEGATION_WORDS = ["not", "no", "never"]
NEGATION_SUFFIX = "n't"
NEGATION_WINDOW = 3
NEGATION_FACTOR = -0.74
COMPOUND_ALPHA = 15

# Start positions of the labeller spot check and rows shown per start.
SPOT_CHECK_STARTS = [1, 400, 1000, 4000, 10000, 40100]
SPOT_CHECK_ROWS = 10

# Optional intensity rules of the rule-based scorer (off unless asked for):
# degree words that raise or lower the intensity of a following sentiment
# word, and the weights of the rules.
BOOSTERS_UP = [
    "absolutely", "completely", "deeply", "especially", "exceptionally", "extremely",
    "highly", "hugely", "incredibly", "particularly", "quite", "really", "remarkably",
    "so", "super", "thoroughly", "totally", "truly", "utterly", "very",
]
BOOSTERS_DOWN = [
    "barely", "hardly", "kinda", "less", "little", "marginally", "occasionally",
    "partly", "scarcely", "slightly", "somewhat", "sorta",
]
BOOSTER_WEIGHT = 0.293
BOOSTER_DECAY = (1.0, 0.95, 0.9)
CAPS_WEIGHT = 0.733
EXCLAMATION_WEIGHT = 0.292
MAX_EXCLAMATIONS = 4
BEFORE_BUT = 0.5
AFTER_BUT = 1.5

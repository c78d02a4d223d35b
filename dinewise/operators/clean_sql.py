"""Reference SQL (DuckDB) for the cleaners and classifiers."""

from dinewise import rules
from dinewise.operators.sqlparts import contains_any, first_match

CLEAN_BUSINESS = """
SELECT business_id,
       replace(name, '"', '') AS name,
       replace(address, '"', '') AS address,
       coalesce(city, 'Edinburgh') AS city,
       replace(replace(replace(replace(coalesce(state, 'NV'), '6', 'STE'), '30', 'OCC'),
               '3', 'NOE'), '01', 'Viken') AS state,
       coalesce(postal_code, '') AS postal_code,
       coalesce(latitude, CAST(43.651070 AS DOUBLE)) AS latitude,
       coalesce(longitude, CAST(-79.347015 AS DOUBLE)) AS longitude,
       stars,
       review_count,
       replace(replace(CAST(is_open AS VARCHAR), '0', 'close'), '1', 'open') AS is_open,
       categories
FROM business
"""

RESTAURANTS = f"""
SELECT * FROM ({CLEAN_BUSINESS}) b
WHERE {contains_any('categories', rules.RESTAURANT_KEYWORDS)}
"""

RESTAURANT_CUISINES = f"""
SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
       review_count, is_open,
       {first_match('categories', [(c, c) for c in rules.CUISINE_RULES], 'Other')} AS cuisine
FROM ({RESTAURANTS}) r
"""

BUSINESS_SECTORS = f"""
SELECT business_id, {first_match('categories', rules.SECTOR_RULES, 'Others')} AS sector
FROM ({CLEAN_BUSINESS}) b
"""

CLEAN_TIPS = """
SELECT coalesce(text, '') AS text, date, likes, business_id, user_id FROM tips
"""

CLEAN_HOURS = """
SELECT business_id,
       replace(monday, 'None', '') AS monday,
       replace(tuesday, 'None', '') AS tuesday,
       replace(wednesday, 'None', '') AS wednesday,
       replace(thursday, 'None', '') AS thursday,
       replace(friday, 'None', '') AS friday,
       replace(saturday, 'None', '') AS saturday,
       replace(sunday, 'None', '') AS sunday
FROM opening_hours
"""


def _split_day(day: str, prefix: str) -> str:
    return (
        f"split_part({day}, '-', 1) AS {prefix}_opening, "
        f"CASE WHEN contains({day}, '-') THEN string_split({day}, '-')[2] END AS {prefix}_closing"
    )


SPLIT_HOURS = (
    "SELECT business_id, "
    + ", ".join(_split_day(d, p) for d, p in zip(rules.DAY_COLUMNS, rules.DAY_PREFIXES))
    + f" FROM ({CLEAN_HOURS}) h"
)

CLEAN_USERS = """
SELECT user_id,
       replace(coalesce(name, 'Unknown'), 'None', 'Unknown') AS name,
       review_count,
       CASE WHEN member_since IS NULL THEN NULL
            ELSE string_split(member_since, ' ')[1] END AS member_since,
       useful, funny, cool,
       replace(elite, 'None', '') AS elite,
       average_stars,
       fans
FROM user_accounts
"""

CLEAN_ATTRIBUTES = (
    "SELECT business_id, "
    + ", ".join(f"replace({a}, 'Na', 'False') AS {a}" for a in rules.KEPT_ATTRIBUTES)
    + " FROM business_attributes"
)

"""Reference SQL (DuckDB) for the manifests of the pipeline jobs."""

from dinewise import rules
from dinewise.operators import clean_sql as C
from dinewise.operators import marts_sql as M
from dinewise.operators import sentiment_sql as S
from dinewise.operators.sqlparts import quote, valid_ts

_WAREHOUSE = [
    ("business", C.CLEAN_BUSINESS),
    ("business_restaurant", C.RESTAURANT_CUISINES),
    ("checkin_restaurant", M.RESTAURANT_CHECKINS),
    ("hours_restaurant", M.RESTAURANT_HOURS),
    ("hours_restaurant_split", M.RESTAURANT_HOURS_SPLIT),
    ("tip_restaurant", M.RESTAURANT_TIPS),
    ("attribute_restaurant", M.RESTAURANT_ATTRIBUTES),
    ("nlp_review", S.RESTAURANT_SENTIMENT),
    ("review_restaurant_counts", M.REVIEWS_PER_YEAR),
    ("rating_per_year", M.RATING_PER_YEAR),
    ("businesses_per_sector", M.BUSINESSES_PER_SECTOR),
    ("top_per_city", M.TOP_PER_CITY),
    ("bottom_per_city", M.BOTTOM_PER_CITY),
    ("elite_split", M.ELITE_SPLIT),
    ("users_per_year", M.USERS_PER_YEAR),
]


def _counts(items) -> str:
    return "\nUNION ALL ".join(
        f"SELECT {quote(name)} AS table_name, count(*) AS row_count FROM ({sql}) q{i}"
        for i, (name, sql) in enumerate(items)
    )


WAREHOUSE_MANIFEST = _counts(_WAREHOUSE)

_REPORTS = ["rating_per_year", "businesses_per_sector", "top_per_city", "bottom_per_city", "elite_split",
            "users_per_year", "review_restaurant_counts"]

REPORT_CSV_MANIFEST = _counts([(n, dict(_WAREHOUSE)[n]) for n in _REPORTS])

LANDING_MANIFEST = "\nUNION ALL ".join(
    f"SELECT {quote(landed)} AS table_name, count(*) AS row_count FROM {source}"
    for source, landed in rules.LANDING_NAMES.items()
)

_KEYS = {
    "business": ["business_id"], "reviews": ["review_id", "user_id"], "user_accounts": ["user_id"],
    "tips": ["business_id"], "checkins": ["business_id"], "opening_hours": ["business_id"],
    "business_attributes": ["business_id"],
}
_DATES = {"reviews": "date", "tips": "date", "user_accounts": "member_since"}


def _validated(table: str) -> str:
    bad = [f"{k} IS NULL" for k in _KEYS[table]]
    if table in _DATES:
        d = _DATES[table]
        bad.append(f"({d} IS NOT NULL AND {valid_ts(d)} IS NULL)")
    cond = " OR ".join(bad)
    return (
        f"SELECT {quote(table)} AS table_name, count(*) AS rows_read, "
        f"count(*) FILTER (WHERE NOT ({cond})) AS rows_accepted, "
        f"count(*) FILTER (WHERE {cond}) AS rows_quarantined FROM {table}"
    )


VALIDATED_SOURCES_MANIFEST = "\nUNION ALL ".join(_validated(t) for t in _KEYS)

CURRENT_REVIEWS = f"""
SELECT review_id, user_id, business_id, stars, date, text, useful, funny, cool FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY {valid_ts('date')} DESC NULLS LAST, stars DESC NULLS LAST, text DESC NULLS LAST,
             useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST,
             date DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn
  FROM reviews) x
WHERE rn = 1
"""

REVIEW_HISTORY = f"""
SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version, stars, text,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS valid_from,
       strftime(lead(ts) OVER w, '%Y-%m-%d %H:%M:%S') AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY review_id) AS is_current
FROM (SELECT DISTINCT review_id, {valid_ts('date')} AS ts, stars, text FROM reviews) v
WINDOW w AS (PARTITION BY review_id ORDER BY ts NULLS FIRST, stars NULLS FIRST, text NULLS FIRST)
"""

REVIEW_ROWS = """
SELECT review_id, user_id, business_id, stars, date, text, useful, funny, cool FROM reviews
"""

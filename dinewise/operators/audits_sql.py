"""Reference SQL (DuckDB) for the data-quality audits."""

from pyspark.sql import types as T

from dinewise import rules
from dinewise.operators.sqlparts import contains_any, quote, valid_ts
from dinewise.sources.tables import RAW_TABLES, SCHEMAS


def _profile(table: str) -> str:
    parts = []
    for f in SCHEMAS[table].fields:
        empty = (
            f"count(*) FILTER (WHERE \"{f.name}\" = '')"
            if isinstance(f.dataType, T.StringType) else "CAST(0 AS BIGINT)"
        )
        parts.append(
            f"SELECT {quote(table)} AS table_name, {quote(f.name)} AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS nulls, {empty} AS empty_strings "
            f"FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


NULL_PROFILE = "\nUNION ALL ".join(_profile(t) for t in RAW_TABLES + ["sentiment_lexicon"])

_LINKS = [
    ("reviews", "business_id", "business", "business_id"),
    ("tips", "business_id", "business", "business_id"),
    ("checkins", "business_id", "business", "business_id"),
    ("opening_hours", "business_id", "business", "business_id"),
    ("business_attributes", "business_id", "business", "business_id"),
    ("reviews", "user_id", "user_accounts", "user_id"),
    ("tips", "user_id", "user_accounts", "user_id"),
]

ORPHAN_REFERENCES = "\nUNION ALL ".join(
    f"""SELECT {quote(c)} AS child_table, {quote(col)} AS child_column, {quote(p)} AS parent_table,
       count(c.{col}) AS checked_rows,
       count(*) FILTER (WHERE c.{col} IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.{col}) FILTER (WHERE p.k IS NULL) AS orphan_keys,
       count(*) FILTER (WHERE c.{col} IS NULL) AS null_rows
FROM {c} c LEFT JOIN (SELECT DISTINCT {pcol} AS k FROM {p}) p ON c.{col} = p.k"""
    for c, col, p, pcol in _LINKS
)

DUPLICATE_REVIEWS = f"""
WITH r AS (SELECT review_id, count(*) AS rows FROM reviews GROUP BY review_id HAVING count(*) > 1),
v AS (SELECT review_id, count(*) AS versions FROM (SELECT DISTINCT * FROM reviews) d GROUP BY review_id),
l AS (SELECT review_id, max(CASE WHEN {valid_ts('date')} IS NOT NULL THEN date END) AS latest_date
      FROM reviews GROUP BY review_id)
SELECT r.review_id, r.rows, v.versions, l.latest_date
FROM r JOIN v ON r.review_id = v.review_id JOIN l ON r.review_id = l.review_id
"""


def _date_audit(table: str, column: str) -> str:
    ts = valid_ts(column)
    return f"""SELECT {quote(table)} AS table_name, {quote(column)} AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS null_values,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {ts} IS NULL) AS invalid_values,
       count(*) FILTER (WHERE {ts} IS NOT NULL AND length({column}) = 10) AS date_only,
       min(CAST({ts} AS DATE)) AS min_date, max(CAST({ts} AS DATE)) AS max_date
FROM {table}"""


INVALID_DATES = "\nUNION ALL ".join(
    _date_audit(t, c) for t, c in [("reviews", "date"), ("tips", "date"), ("user_accounts", "member_since")]
)

STATE_CODE_AUDIT = """
SELECT state AS raw_state,
       replace(replace(replace(replace(coalesce(state, 'NV'), '6', 'STE'), '30', 'OCC'),
               '3', 'NOE'), '01', 'Viken') AS clean_state,
       count(*) AS businesses
FROM business GROUP BY state
"""

CATEGORY_VOCABULARY = f"""
SELECT category, count(*) AS businesses, count(*) FILTER (WHERE rest) AS restaurants
FROM (SELECT DISTINCT business_id, rest, category FROM (
        SELECT business_id, coalesce({contains_any('categories', rules.RESTAURANT_KEYWORDS)}, false) AS rest,
               unnest(string_split(categories, ';')) AS category
        FROM business) x
      WHERE category <> '') d
GROUP BY category
"""

CITY_NAME_VARIANTS = r"""
WITH s AS (SELECT city, count(*) AS n FROM business WHERE city IS NOT NULL GROUP BY city)
SELECT lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_key,
       count(*) AS spellings, CAST(sum(n) AS BIGINT) AS businesses,
       first(city ORDER BY n DESC, city) AS main_spelling
FROM s GROUP BY 1 HAVING count(*) >= 2
"""

FRIEND_LIST_STATS = """
WITH l AS (
  SELECT user_id,
         list_filter(list_transform(string_split(friends, ','), lambda x: trim(x)),
                     lambda x: x <> '' AND x <> 'None') AS pieces
  FROM user_accounts),
d AS (SELECT user_id, unnest(list_distinct(pieces)) AS f FROM l),
u AS (SELECT d.user_id, count(*) AS unknown
      FROM d LEFT JOIN user_accounts a ON a.user_id = d.f
      WHERE a.user_id IS NULL GROUP BY d.user_id)
SELECT l.user_id,
       CAST(coalesce(len(l.pieces), 0) AS INTEGER) AS listed,
       CAST(coalesce(len(list_distinct(l.pieces)), 0) AS INTEGER) AS distinct_friends,
       CAST(coalesce(u.unknown, 0) AS INTEGER) AS unknown_friends,
       coalesce(list_contains(l.pieces, l.user_id), false) AS self_listed
FROM l LEFT JOIN u ON l.user_id = u.user_id
"""

ATTRIBUTE_VALUE_VOCABULARY = f"""
SELECT attribute, value, count(*) AS businesses
FROM business_attributes
UNPIVOT INCLUDE NULLS (value FOR attribute IN ({', '.join(rules.ALL_ATTRIBUTES)}))
GROUP BY attribute, value
"""

REVIEW_COUNT_RECONCILIATION = """
SELECT b.business_id, b.review_count AS stated, CAST(coalesce(o.n, 0) AS BIGINT) AS observed,
       CAST(coalesce(o.n, 0) - b.review_count AS BIGINT) AS difference
FROM business b
LEFT JOIN (SELECT business_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY business_id) o
  ON b.business_id = o.business_id
"""

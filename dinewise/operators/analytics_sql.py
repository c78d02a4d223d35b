"""Reference SQL (DuckDB) for the restaurant analytics."""

from dinewise import rules
from dinewise.operators.clean_sql import CLEAN_USERS, RESTAURANT_CUISINES, RESTAURANTS
from dinewise.operators.marts_sql import (
    RESTAURANT_ATTRIBUTES, RESTAURANT_CHECKINS, RESTAURANT_HOURS, RESTAURANT_REVIEWS, RESTAURANT_TIPS,
)
from dinewise.operators.sentiment_sql import response, scored
from dinewise.operators.sqlparts import quote, valid_ts, year_of

_REVIEWS_WITH_CUISINE = f"""
SELECT v.*, c.cuisine FROM reviews v JOIN ({RESTAURANT_CUISINES}) c ON v.business_id = c.business_id
"""

CUISINE_RATING_TREND = f"""
SELECT cuisine, {year_of('date')} AS year, count(*) AS reviews,
       count(DISTINCT business_id) AS restaurants, avg(stars) AS avg_stars
FROM ({_REVIEWS_WITH_CUISINE}) x GROUP BY 1, 2
"""

ROLLING_RATING = f"""
WITH m AS (
  SELECT business_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n,
         sum(CAST(stars AS DOUBLE)) AS s, count(stars) AS c
  FROM (SELECT business_id, stars, {valid_ts('date')} AS ts FROM ({RESTAURANT_REVIEWS}) v) x
  WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT business_id, month, n AS reviews_in_month,
       CAST(sum(n) OVER w AS BIGINT) AS reviews_12m,
       CASE WHEN sum(c) OVER w > 0 THEN sum(s) OVER w / sum(c) OVER w END AS avg_12m
FROM m
WINDOW w AS (PARTITION BY business_id ORDER BY year(month) * 12 + month(month)
             RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

_DAY = "'^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$'"


def _parts(d: str) -> tuple[str, str, str]:
    p = [f"TRY_CAST(regexp_extract({d}, {_DAY}, {i}) AS INTEGER)" for i in (1, 2, 3, 4)]
    ok = f"(regexp_matches({d}, {_DAY}) AND {p[0]} <= 23 AND {p[1]} <= 59 AND {p[2]} <= 23 AND {p[3]} <= 59)"
    return ok, f"({p[0]} * 60 + {p[1]})", f"({p[2]} * 60 + {p[3]})"


def _minutes(d: str) -> str:
    ok, o, c = _parts(d)
    return f"(CASE WHEN {d} = '' THEN 0 WHEN {ok} THEN CASE WHEN {c} > {o} THEN {c} - {o} ELSE {c} + 1440 - {o} END END)"


_HOURS_ONCE = f"SELECT DISTINCT * FROM ({RESTAURANT_HOURS}) h"

WEEKLY_OPEN_HOURS = f"""
SELECT business_id,
       CAST({' + '.join(f'(CASE WHEN {_minutes(d)} > 0 THEN 1 ELSE 0 END)' for d in rules.DAY_COLUMNS)} AS INTEGER)
         AS open_days,
       CAST({' + '.join(f'(CASE WHEN {_minutes(d)} IS NULL THEN 1 ELSE 0 END)' for d in rules.DAY_COLUMNS)} AS INTEGER)
         AS unknown_days,
       CAST({' + '.join(f'coalesce({_minutes(d)}, 0)' for d in rules.DAY_COLUMNS)} AS BIGINT)
         AS weekly_open_minutes
FROM ({_HOURS_ONCE}) x
"""


def _open_at(day: str, t: int) -> str:
    previous = rules.DAY_COLUMNS[rules.DAY_COLUMNS.index(day) - 1]
    ok, o, c = _parts(day)
    pok, po, pc = _parts(previous)
    same = f"({ok} AND CASE WHEN {c} > {o} THEN {o} <= {t} AND {t} < {c} ELSE {o} <= {t} END)"
    spill = f"({pok} AND {pc} <= {po} AND {t} < {pc})"
    return f"""
SELECT h.business_id, r.name, r.city
FROM ({_HOURS_ONCE}) h JOIN ({RESTAURANTS}) r ON h.business_id = r.business_id
WHERE coalesce({same}, false) OR coalesce({spill}, false)
"""


OPEN_AT = _open_at("friday", 1410)

_WEEK = "[" + ", ".join(quote(d) for d in rules.WEEKDAYS) + "]"

PEAK_CHECKIN_SLOT = f"""
WITH s AS (
  SELECT business_id, weekday, hour, CAST(sum(coalesce(checkins, 0)) AS BIGINT) AS checkins
  FROM ({RESTAURANT_CHECKINS}) c WHERE hour IS NOT NULL GROUP BY 1, 2, 3)
SELECT business_id, weekday, hour, checkins FROM (
  SELECT *, row_number() OVER (
    PARTITION BY business_id
    ORDER BY checkins DESC,
             coalesce(nullif(list_position({_WEEK}, weekday), 0), 99),
             coalesce(TRY_CAST(split_part(hour, ':', 1) AS INTEGER), 99),
             weekday DESC, hour DESC) AS rn
  FROM s) x
WHERE rn = 1
"""

ATTRIBUTE_PROFILE_BY_CUISINE = f"""
WITH a AS (
  SELECT c.cuisine, ra.* EXCLUDE (business_id, name)
  FROM ({RESTAURANT_ATTRIBUTES}) ra JOIN ({RESTAURANT_CUISINES}) c ON ra.business_id = c.business_id)
SELECT cuisine, attribute, count(*) AS restaurants_with_value,
       count(*) FILTER (WHERE value = 'True') / count(*) AS true_share
FROM (UNPIVOT a ON COLUMNS(* EXCLUDE cuisine) INTO NAME attribute VALUE value) u
GROUP BY 1, 2
"""

CHAIN_RESTAURANTS = f"""
SELECT name, count(DISTINCT business_id) AS locations, count(DISTINCT city) AS cities,
       count(*) FILTER (WHERE is_open = 'open') AS open_locations, avg(stars) AS avg_stars
FROM ({RESTAURANTS}) r WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT business_id) >= 2
"""

_REVIEWS_WITH_USER = f"""
SELECT v.*, u.elite, u.member_since
FROM ({RESTAURANT_REVIEWS}) v JOIN ({CLEAN_USERS}) u ON v.user_id = u.user_id
"""

ELITE_RATING_GAP = f"""
SELECT business_id,
       count(*) FILTER (WHERE elite <> '') AS elite_reviews,
       avg(stars) FILTER (WHERE elite <> '') AS elite_avg_stars,
       count(*) FILTER (WHERE elite = '') AS non_elite_reviews,
       avg(stars) FILTER (WHERE elite = '') AS non_elite_avg_stars,
       avg(stars) FILTER (WHERE elite <> '') - avg(stars) FILTER (WHERE elite = '') AS gap
FROM ({_REVIEWS_WITH_USER}) x
GROUP BY business_id HAVING count(*) FILTER (WHERE elite IS NOT NULL) > 0
"""

REVIEWER_COHORTS = f"""
SELECT cohort_year, activity_year, count(DISTINCT user_id) AS active_reviewers, count(*) AS reviews,
       CAST(activity_year - cohort_year AS INTEGER) AS years_since_join
FROM (SELECT user_id, {year_of('member_since')} AS cohort_year, {year_of('date')} AS activity_year
      FROM ({_REVIEWS_WITH_USER}) x) y
WHERE cohort_year IS NOT NULL AND activity_year IS NOT NULL
GROUP BY 1, 2
"""

TOP_REVIEWERS = f"""
WITH p AS (
  SELECT user_id, count(DISTINCT review_id) AS restaurant_reviews,
         count(DISTINCT business_id) AS restaurants
  FROM ({RESTAURANT_REVIEWS}) v GROUP BY user_id),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY restaurant_reviews DESC, user_id) AS INTEGER) AS rank, *
  FROM p)
SELECT r.rank, r.user_id, u.name, r.restaurant_reviews, r.restaurants
FROM r LEFT JOIN ({CLEAN_USERS}) u ON r.user_id = u.user_id
WHERE r.rank <= 100
"""

TOP_WORDS_PER_CUISINE = f"""
WITH w AS (
  SELECT cuisine, unnest(regexp_extract_all(lower(text), '[\\p{{L}}'']+')) AS token
  FROM ({_REVIEWS_WITH_CUISINE}) x),
c AS (SELECT cuisine, token, count(*) AS occurrences FROM w WHERE length(token) >= 4 GROUP BY 1, 2)
SELECT cuisine, rank, token, occurrences FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cuisine ORDER BY occurrences DESC, token) AS INTEGER)
         AS rank
  FROM c) x
WHERE rank <= 10
"""

CITY_CUISINE_MIX = f"""
SELECT city, cuisine, count(*) AS restaurants,
       count(*) FILTER (WHERE is_open = 'open') AS open_restaurants, avg(stars) AS avg_stars,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share
FROM ({RESTAURANT_CUISINES}) r GROUP BY city, cuisine
"""

_REVIEW_COLUMNS = "business_id, stars, date, text, cuisine"

SENTIMENT_BY_CUISINE_YEAR = f"""
SELECT cuisine, year, count(*) AS reviews,
       count(*) FILTER (WHERE {response()} = 'Positive') AS positive,
       count(*) FILTER (WHERE {response()} = 'Negative') AS negative,
       count(*) FILTER (WHERE {response()} = 'Neutral') AS neutral
FROM ({scored(f"SELECT cuisine, text, {year_of('date')} AS year FROM ({_REVIEWS_WITH_CUISINE}) v", 'cuisine, year')}) x
GROUP BY 1, 2
"""

SENTIMENT_STAR_AGREEMENT = f"""
SELECT stars, {response()} AS response, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY stars) AS share
FROM ({scored('SELECT * FROM reviews', 'stars')}) x
GROUP BY 1, 2
"""

TIP_SENTIMENT = f"""
SELECT business_id, count(*) AS tips,
       count(*) FILTER (WHERE {response()} = 'Positive') AS positive,
       count(*) FILTER (WHERE {response()} = 'Negative') AS negative,
       count(*) FILTER (WHERE {response()} = 'Neutral') AS neutral
FROM ({scored(RESTAURANT_TIPS, 'business_id')}) x
GROUP BY 1
"""

SENTIMENT_TREND = f"""
WITH p AS (
  SELECT business_id, year, count(*) AS reviews,
         count(*) FILTER (WHERE {response()} = 'Positive') / count(*) AS positive_share
  FROM ({scored(f"SELECT business_id, text, {year_of('date')} AS year FROM ({RESTAURANT_REVIEWS}) v", 'business_id, year')}) x
  WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT business_id, year, reviews, positive_share,
       positive_share - lag(positive_share) OVER (PARTITION BY business_id ORDER BY year) AS change
FROM p
"""

DUPLICATE_REVIEW_TEXTS = r"""
SELECT text_key, count(DISTINCT review_id) AS reviews, count(DISTINCT business_id) AS businesses,
       count(DISTINCT user_id) AS users
FROM (SELECT trim(regexp_replace(lower(text), '\s+', ' ', 'g')) AS text_key, review_id, business_id,
             user_id
      FROM reviews WHERE text IS NOT NULL) x
WHERE text_key <> ''
GROUP BY text_key HAVING count(DISTINCT review_id) >= 2
"""

RESTAURANT_RATING = f"""
SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars
FROM ({RESTAURANT_REVIEWS}) v GROUP BY business_id
"""

RATING_CONSISTENCY = f"""
SELECT r.business_id, r.name, r.stars AS business_stars, v.reviews, v.mean_review_stars,
       v.mean_review_stars - r.stars AS difference
FROM ({RESTAURANTS}) r
JOIN (SELECT business_id, count(*) AS reviews, avg(stars) AS mean_review_stars
      FROM ({RESTAURANT_REVIEWS}) x GROUP BY business_id) v ON r.business_id = v.business_id
"""

OPEN_STATUS_BY_CITY = f"""
SELECT city, count(*) AS restaurants, count(*) FILTER (WHERE is_open = 'open') AS open_restaurants,
       count(*) FILTER (WHERE is_open = 'close') AS closed_restaurants,
       count(*) FILTER (WHERE is_open = 'open') / count(*) AS open_share
FROM ({RESTAURANTS}) r GROUP BY city
"""

TIPS_PER_YEAR = f"""
SELECT {year_of('date')} AS year, count(*) AS tips, count(DISTINCT user_id) AS users,
       count(DISTINCT business_id) AS restaurants, CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes
FROM ({RESTAURANT_TIPS}) t GROUP BY 1
"""

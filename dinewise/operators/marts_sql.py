"""Reference SQL (DuckDB) for the restaurant marts and published reports."""

from dinewise import rules
from dinewise.operators.clean_sql import (
    BUSINESS_SECTORS, CLEAN_ATTRIBUTES, CLEAN_HOURS, CLEAN_TIPS, CLEAN_USERS, RESTAURANT_CUISINES,
    RESTAURANTS, SPLIT_HOURS,
)
from dinewise.operators.sqlparts import rounded_mean, year_of

RESTAURANT_REVIEWS = f"""
SELECT v.review_id, v.user_id, r.name, v.business_id, v.stars, v.date, v.text, v.useful,
       v.funny, v.cool
FROM reviews v JOIN ({RESTAURANTS}) r ON v.business_id = r.business_id
"""

RESTAURANT_CHECKINS = f"""
SELECT r.name, c.business_id, c.weekday, c.hour, c.checkins
FROM checkins c JOIN ({RESTAURANTS}) r ON c.business_id = r.business_id
"""

RESTAURANT_TIPS = f"""
SELECT t.text, t.date, t.likes, t.business_id, t.user_id
FROM ({CLEAN_TIPS}) t JOIN ({RESTAURANTS}) r ON t.business_id = r.business_id
"""

RESTAURANT_HOURS = f"""
SELECT h.business_id, h.monday, h.tuesday, h.wednesday, h.thursday, h.friday, h.saturday,
       h.sunday
FROM ({CLEAN_HOURS}) h JOIN ({RESTAURANTS}) r ON h.business_id = r.business_id
"""

_SPLIT_COLS = ", ".join(
    f"h.{p}_opening, h.{p}_closing" for p in rules.DAY_PREFIXES
)

RESTAURANT_HOURS_SPLIT = f"""
SELECT h.business_id, {_SPLIT_COLS}
FROM ({SPLIT_HOURS}) h JOIN ({RESTAURANTS}) r ON h.business_id = r.business_id
"""

RESTAURANT_REVIEWERS = f"""
SELECT u.user_id, u.name, u.review_count, u.member_since, u.fans, u.useful, u.funny, u.cool,
       u.elite, u.average_stars
FROM ({RESTAURANT_REVIEWS}) v JOIN ({CLEAN_USERS}) u ON v.user_id = u.user_id
"""

_ATTR_COLS = ", ".join(f"a.{c}" for c in rules.KEPT_ATTRIBUTES)

RESTAURANT_ATTRIBUTES = f"""
SELECT a.business_id, r.name, {_ATTR_COLS}
FROM ({CLEAN_ATTRIBUTES}) a JOIN ({RESTAURANTS}) r ON a.business_id = r.business_id
"""

REVIEWS_PER_YEAR = f"""
SELECT business_id, name, year, count(*) AS total_count
FROM (SELECT business_id, name, {year_of('date')} AS year FROM ({RESTAURANT_REVIEWS}) v) x
GROUP BY business_id, name, year
"""

RATING_PER_YEAR = f"""
SELECT name AS business_name, year, {rounded_mean('stars')} AS average_rating
FROM (SELECT name, stars, {year_of('date')} AS year FROM ({RESTAURANT_REVIEWS}) v) x
GROUP BY name, year
ORDER BY year NULLS FIRST
"""

BUSINESSES_PER_SECTOR = f"""
SELECT count(business_id) AS total_businesses, sector AS business_category
FROM ({BUSINESS_SECTORS}) s
GROUP BY sector
"""

TOP_PER_CITY = f"""
SELECT city, name, stars, row FROM (
  SELECT city, name, stars,
         CAST(row_number() OVER (PARTITION BY city ORDER BY stars DESC NULLS LAST, business_id)
              AS INTEGER) AS row
  FROM ({RESTAURANTS}) r) x
WHERE row <= 10
"""

BOTTOM_PER_CITY = f"""
SELECT city, name, stars, row FROM (
  SELECT city, name, stars,
         CAST(row_number() OVER (PARTITION BY city ORDER BY stars ASC NULLS FIRST, business_id)
              AS INTEGER) AS row
  FROM ({RESTAURANTS}) r) x
WHERE row <= 10
"""

ELITE_SPLIT = f"""
SELECT CAST(count(*) FILTER (WHERE elite <> '') AS BIGINT) AS elite_member,
       CAST(count(*) FILTER (WHERE elite = '') AS BIGINT) AS non_elite_member
FROM ({RESTAURANT_REVIEWERS}) u
"""

USERS_PER_YEAR = f"""
SELECT year, count(*) AS total_users
FROM (SELECT {year_of('member_since')} AS year FROM ({CLEAN_USERS}) u) x
GROUP BY year
ORDER BY year NULLS FIRST
"""

GEO_DISTRIBUTION = f"""
SELECT CAST(floor(latitude) AS BIGINT) AS lat_cell, CAST(floor(longitude) AS BIGINT) AS lon_cell,
       count(*) AS restaurants, avg(stars) AS avg_stars
FROM ({RESTAURANT_CUISINES}) r
GROUP BY 1, 2
"""

REVIEWER_DISTRIBUTION = f"""
SELECT {year_of('member_since')} AS join_year,
       CASE WHEN elite IS NULL THEN 'unknown' WHEN elite = '' THEN 'non_elite' ELSE 'elite' END
         AS elite_status,
       count(DISTINCT user_id) AS reviewers,
       count(*) AS reviews
FROM ({RESTAURANT_REVIEWERS}) u
GROUP BY 1, 2
"""

RATING_DISTRIBUTION = f"""
SELECT cuisine, is_open, stars, count(*) AS restaurants
FROM ({RESTAURANT_CUISINES}) r
GROUP BY cuisine, is_open, stars
"""

CHECKIN_DISTRIBUTION = f"""
SELECT weekday, hour, CAST(coalesce(sum(checkins), 0) AS BIGINT) AS total_checkins,
       count(*) AS rows
FROM ({RESTAURANT_CHECKINS}) c
GROUP BY weekday, hour
"""

"""Reference SQL (DuckDB) for nearby restaurants and the ratings known at a time."""

from dinewise.operators.clean_sql import RESTAURANTS
from dinewise.operators.places import distance_sql
from dinewise.operators.sqlparts import valid_ts
from dinewise.plans.pipeline_sql import CURRENT_REVIEWS

NEARBY_RIVALS = f"""
WITH r AS (
    SELECT business_id, latitude, longitude, stars FROM business
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND business_id IN (SELECT business_id FROM ({RESTAURANTS}) q)
), pairs AS (
    SELECT a.business_id, b.business_id AS other_id, b.stars,
           CASE WHEN a.latitude = b.latitude AND a.longitude = b.longitude THEN 0 ELSE {distance_sql('a', 'b')} END AS m
    FROM r a JOIN r b ON a.business_id <> b.business_id AND abs(a.latitude - b.latitude) < 0.01
), near AS (
    SELECT business_id, count(*) AS rivals, avg(stars) AS avg_stars,
           min(struct_pack(m := m, id := other_id)) AS nearest
    FROM pairs WHERE m <= 1000 GROUP BY 1
)
SELECT r.business_id, coalesce(rivals, 0) AS rivals, avg_stars AS rivals_avg_stars,
       nearest.id AS nearest_id, nearest.m AS nearest_m
FROM r LEFT JOIN near ON r.business_id = near.business_id
"""

RATING_SEEN_WHEN_WRITING = f"""
WITH every AS (
    SELECT review_id, business_id, stars, {valid_ts('date')} AS written_at, {valid_ts('date')} AS known_at
    FROM ({CURRENT_REVIEWS}) c
    UNION ALL
    SELECT review_id, business_id, stars, {valid_ts('date')}, {valid_ts('received_at')} FROM app_reviews
), r AS (SELECT * FROM every WHERE business_id IN (SELECT business_id FROM ({RESTAURANTS}) q))
SELECT a.review_id, a.business_id, a.stars, count(b.review_id) AS known_reviews, avg(b.stars) AS known_avg
FROM r a LEFT JOIN r b ON a.business_id = b.business_id AND b.known_at < a.written_at AND a.review_id <> b.review_id
WHERE a.written_at IS NOT NULL GROUP BY 1, 2, 3
"""

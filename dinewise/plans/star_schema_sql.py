"""Reference SQL (DuckDB) for the manifest of the star schema."""

from dinewise.operators import clean_sql as C
from dinewise.operators import marts_sql as M
from dinewise.operators.sqlparts import valid_ts
from dinewise.plans.pipeline_sql import CURRENT_REVIEWS

STAR_SCHEMA = f"""
WITH r AS ({C.RESTAURANT_CUISINES}), u AS ({C.CLEAN_USERS}),
reviews_now AS (SELECT * FROM ({CURRENT_REVIEWS}) v WHERE business_id IN (SELECT business_id FROM r)),
facts AS (
  SELECT 'fact_review' AS fact, user_id, CAST({valid_ts('date')} AS DATE) AS day FROM reviews_now
  UNION ALL
  SELECT 'fact_tip', user_id, CAST({valid_ts('date')} AS DATE) FROM ({M.RESTAURANT_TIPS}) t)
SELECT 'dim_restaurant' AS table_name, count(*) AS row_count, 0 AS unknown_links FROM r
UNION ALL SELECT 'dim_user', count(*) + 1, 0 FROM u
UNION ALL SELECT 'dim_date', coalesce(max(day) - min(day) + 1, 0) + 1, 0 FROM facts
UNION ALL SELECT 'fact_checkin', count(*), 0 FROM ({M.RESTAURANT_CHECKINS}) c
UNION ALL
SELECT names.fact, count(facts.fact),
       count(*) FILTER (WHERE facts.fact IS NOT NULL AND facts.user_id NOT IN (SELECT user_id FROM u))
       + count(*) FILTER (WHERE facts.fact IS NOT NULL AND day IS NULL)
FROM (VALUES ('fact_review'), ('fact_tip')) names(fact) LEFT JOIN facts ON facts.fact = names.fact
GROUP BY names.fact
"""

"""Reference SQL (DuckDB) for the report of erased accounts."""

PURGED_TABLES = r"""
WITH lists AS (
  SELECT user_id AS owner, unnest(list_distinct(list_transform(
    string_split(friends, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')))) AS user_id
  FROM user_accounts),
listed AS (SELECT * FROM lists WHERE user_id NOT IN ('', 'None')),
closed AS (
  SELECT user_id FROM reviews UNION SELECT user_id FROM tips UNION SELECT user_id FROM app_reviews
  UNION SELECT user_id FROM listed
  EXCEPT SELECT user_id FROM user_accounts)
SELECT 'reviews' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM closed)) AS rows_removed, 0 AS rows_changed
FROM reviews
UNION ALL
SELECT 'tips', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM closed)), 0 FROM tips
UNION ALL
SELECT 'app_reviews', count(*), count(*) FILTER (WHERE user_id IN (SELECT user_id FROM closed)), 0 FROM app_reviews
UNION ALL
SELECT 'user_accounts', count(*), 0, count(*) FILTER (
  WHERE user_id IN (SELECT owner FROM listed WHERE user_id IN (SELECT user_id FROM closed)))
FROM user_accounts
"""

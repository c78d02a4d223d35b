"""Reference SQL (DuckDB) for the friendship-graph components (reachability closure)."""

FRIEND_GRAPH_COMPONENTS = """
WITH RECURSIVE
l AS (
  SELECT user_id,
         list_distinct(list_filter(list_transform(string_split(friends, ','), lambda x: trim(x)),
                                   lambda x: x <> '' AND x <> 'None')) AS pieces
  FROM user_accounts),
p AS (SELECT user_id, unnest(pieces) AS f FROM l),
d AS (SELECT DISTINCT p.user_id AS src, p.f AS dst
      FROM p JOIN user_accounts u ON u.user_id = p.f WHERE p.user_id <> p.f),
e AS (SELECT src, dst FROM d UNION SELECT dst, src FROM d),
reach(u, v) AS (
  SELECT user_id, user_id FROM user_accounts
  UNION
  SELECT r.u, e.dst FROM reach r JOIN e ON r.v = e.src),
c AS (SELECT u AS user_id, min(v) AS component_id FROM reach GROUP BY u)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c
"""

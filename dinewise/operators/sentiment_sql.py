"""Reference SQL (DuckDB) for the sentiment scorer, labels and reports built on them."""

from dinewise.operators.clean_sql import RESTAURANTS
from dinewise.operators.marts_sql import RESTAURANT_CHECKINS, RESTAURANT_REVIEWS


def _negator(tok: str) -> str:
    return f"({tok} IN ('not', 'no', 'never') OR suffix({tok}, 'n''t'))"


def scored(source: str, keep: str) -> str:
    """Rows of ``source`` (with a text column) with ``keep`` columns and the exact sum ``s``."""
    neg = " OR ".join(f"(pos > {k} AND {_negator(f'toks[pos - {k}]')})" for k in (1, 2, 3))
    return f"""
WITH src AS (
  SELECT row_number() OVER () AS rid, {keep},
         regexp_extract_all(lower(text), '[\\p{{L}}'']+') AS toks
  FROM ({source}) q),
tok AS (
  SELECT rid, toks, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS pos
  FROM src),
hit AS (
  SELECT t.rid,
         CAST(l.valence AS DECIMAL(18, 8)) * CASE WHEN {neg} THEN -0.74 ELSE 1.00 END AS v
  FROM tok t JOIN sentiment_lexicon l ON l.token = t.tok),
agg AS (SELECT rid, sum(v) AS s FROM hit GROUP BY rid)
SELECT {', '.join('src.' + c.strip() for c in keep.split(','))},
       coalesce(CAST(agg.s AS DOUBLE), 0.0) AS sd
FROM src LEFT JOIN agg ON src.rid = agg.rid
"""


def compound(sd: str = "sd") -> str:
    return f"({sd} / sqrt({sd} * {sd} + 15.0))"


def response(sd: str = "sd") -> str:
    return f"(CASE WHEN {sd} > 0 THEN 'Positive' WHEN {sd} < 0 THEN 'Negative' ELSE 'Neutral' END)"


SENTIMENT_SCORES = f"""
SELECT review_id, {compound()} AS compound FROM ({scored('SELECT * FROM reviews', 'review_id')}) x
"""

SENTIMENT_LABELS = f"""
SELECT review_id, {compound()} AS compound, {response()} AS response
FROM ({scored('SELECT * FROM reviews', 'review_id')}) x
"""

REVIEW_SENTIMENT = f"""
SELECT review_id, business_id, {response()} AS response
FROM ({scored('SELECT * FROM reviews', 'review_id, business_id')}) x
"""

RESTAURANT_SENTIMENT = f"""
SELECT x.business_id, x.review_id, {response('x.sd')} AS response
FROM ({scored('SELECT * FROM reviews', 'review_id, business_id')}) x
JOIN ({RESTAURANTS}) r ON x.business_id = r.business_id
"""

RESTAURANT_PERFORMANCE = f"""
WITH rv AS (
  SELECT business_id, count(*) AS reviews, avg(stars) AS avg_review_stars,
         count(*) FILTER (WHERE {response()} = 'Positive') / count(*) AS positive_share
  FROM ({scored(RESTAURANT_REVIEWS, 'business_id, stars')}) x
  GROUP BY business_id),
ck AS (
  SELECT business_id, CAST(sum(checkins) AS BIGINT) AS total_checkins
  FROM ({RESTAURANT_CHECKINS}) c GROUP BY business_id)
SELECT r.business_id, r.name, coalesce(rv.reviews, 0) AS reviews, rv.avg_review_stars,
       coalesce(ck.total_checkins, 0) AS total_checkins, rv.positive_share
FROM ({RESTAURANTS}) r
LEFT JOIN rv ON r.business_id = rv.business_id
LEFT JOIN ck ON r.business_id = ck.business_id
"""

_ORDERED = """
SELECT review_id, date, text,
       row_number() OVER (ORDER BY review_id NULLS FIRST, date NULLS FIRST, text NULLS FIRST) - 1
         AS position
FROM reviews
"""

SENTIMENT_CARRY_FORWARD = f"""
SELECT position, review_id,
       last_value(CASE WHEN sd > 0 THEN 'Positive' WHEN sd < 0 THEN 'Negative' END IGNORE NULLS)
         OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS response
FROM ({scored(_ORDERED, 'position, review_id')}) x
"""

SENTIMENT_SPOT_CHECK = f"""
SELECT CAST(CASE WHEN position BETWEEN 1 AND 10 THEN 1
                 WHEN position BETWEEN 400 AND 409 THEN 400
                 WHEN position BETWEEN 1000 AND 1009 THEN 1000
                 WHEN position BETWEEN 4000 AND 4009 THEN 4000
                 WHEN position BETWEEN 10000 AND 10009 THEN 10000
                 WHEN position BETWEEN 40100 AND 40109 THEN 40100 END AS INTEGER) AS start,
       position, review_id, text, {response()} AS response
FROM ({scored(_ORDERED, 'position, review_id, text')}) x
WHERE position BETWEEN 1 AND 10 OR position BETWEEN 400 AND 409
   OR position BETWEEN 1000 AND 1009 OR position BETWEEN 4000 AND 4009
   OR position BETWEEN 10000 AND 10009 OR position BETWEEN 40100 AND 40109
"""

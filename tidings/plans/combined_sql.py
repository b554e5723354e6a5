"""Reference SQL (DuckDB dialect) for merged collections and the way from statuses to keywords, used to test the Spark jobs."""

from tidings.plans.analysis_sql import tfidf_ctes
from tidings.plans.collection_sql import COLLECT_SEARCH, READ_STREAM_CSV, SEARCH_POSTS_CTE, TRACK, flat_sql, line_time_sql

MERGE_COLLECTIONS = f"""
WITH {SEARCH_POSTS_CTE},
streamed AS (
  SELECT k.topic, s.* FROM ({READ_STREAM_CSV}) s
  LEFT JOIN (SELECT DISTINCT s.row_no AS post_id, k.topic FROM stream_rows s JOIN {TRACK} k ON contains(lower(s.text), k.kw)) k
    USING (post_id)),
collected AS (
  SELECT topic, ts, author, text, 1 AS searched FROM posts
  UNION ALL SELECT topic, ts, author, text, 0 FROM streamed)
SELECT topic, ts, author, text, CAST(sum(searched) AS BIGINT) AS n_search, CAST(sum(1 - searched) AS BIGINT) AS n_stream
FROM collected WHERE ts IS NOT NULL AND text IS NOT NULL AND {flat_sql('text')} <> '' GROUP BY ALL"""

SEARCH_TO_KEYWORDS = f"""
WITH collected AS ({COLLECT_SEARCH}),
first_texts AS (
  SELECT * FROM collected WHERE tweet IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, tweet ORDER BY keyword_id, date DESC, status_id DESC) = 1),
prepared AS (
  SELECT row_number() OVER () AS line_no, topic AS file_name, {line_time_sql('date')} || ' ' || {flat_sql('tweet')} AS value
  FROM first_texts WHERE {flat_sql('tweet')} <> ''),
{tfidf_ctes('prepared')}
SELECT file_name AS topic, doc, word, n, tfidf FROM weights"""

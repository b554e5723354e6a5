"""Reference SQL (DuckDB dialect) for the collection jobs, used to test the Spark jobs.

Keyword matching is a join on ``contains``, first-of-group choices are
window ``row_number`` filters, and per-topic caps rank whole topics -- the
straightforward statements the distributed plans must agree with.
"""

from tidings.plans.analysis_sql import date_sql, preprocess_ctes, scored_ctes, tfidf_ctes

# Unicode white space as Python's str.strip() sees it, for trimming texts.
USPACE = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def flat_sql(x: str) -> str:
    """Line feeds (pairs first) to spaces, then both ends stripped of Unicode white space."""
    one_line = f"regexp_replace(regexp_replace({x}, '\\n\\n', ' ', 'g'), '\\n', ' ', 'g')"
    return f"regexp_replace({one_line}, '^{USPACE}+|{USPACE}+$', '', 'g')"


def line_time_sql(ts: str) -> str:
    return f"strftime({ts}, '%-m/%-d/%Y %H:%M')"


SEARCH_TS = "try_strptime(regexp_replace(date, '\\+00:00$', ''), '%Y-%m-%d %H:%M:%S')"
STREAM_TS = "try_strptime(time, '%Y-%m-%d %H:%M:%S')"
SEARCH_HEADER = "coalesce(date = 'date' AND username = 'username' AND tweet = 'tweet', false)"
STREAM_HEADER = "coalesce(time = 'time' AND \"user\" = 'user' AND text = 'text', false)"

SEARCH_POSTS_CTE = f"""posts AS (
  SELECT row_no AS post_id, regexp_replace(file_name, '\\.csv$', '') AS topic, {SEARCH_TS} AS ts,
         username AS author, tweet AS text
  FROM search_rows WHERE NOT {SEARCH_HEADER})"""

READ_SEARCH_CSV = f"WITH {SEARCH_POSTS_CTE} SELECT * FROM posts"

READ_STREAM_CSV = f"""
SELECT row_no AS post_id, {STREAM_TS} AS ts, "user" AS author, text
FROM stream_rows WHERE NOT {STREAM_HEADER}"""

DEDUP_POSTS = f"""
WITH {SEARCH_POSTS_CTE}
SELECT post_id, topic, ts, author, text FROM posts
QUALIFY row_number() OVER (PARTITION BY topic, text ORDER BY post_id) = 1"""

FLATTEN_TEXT = f"SELECT row_no, {flat_sql('tweet')} AS text FROM search_rows"

DROP_BLANK_POSTS = f"""
WITH {SEARCH_POSTS_CTE}
SELECT * FROM posts WHERE ts IS NOT NULL AND text IS NOT NULL AND {flat_sql('text')} <> ''"""

TO_DATED_LINES = f"""
WITH {SEARCH_POSTS_CTE}
SELECT post_id, topic, {line_time_sql('ts')} || ' ' || {flat_sql('text')} AS value
FROM posts WHERE ts IS NOT NULL AND text IS NOT NULL"""

CAP_POSTS = f"""
WITH {SEARCH_POSTS_CTE}
SELECT post_id, topic, ts, author, text FROM posts WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY ts DESC, post_id DESC) <= 10000"""

DESCRIBE_POSTS = f"""
WITH body AS (SELECT * FROM search_rows WHERE NOT {SEARCH_HEADER}),
staged AS (
  SELECT *, 'before' AS stage FROM body
  UNION ALL
  SELECT *, 'after' AS stage FROM body
  QUALIFY row_number() OVER (PARTITION BY file_name, tweet ORDER BY row_no) = 1),
long AS (
  SELECT file_name, stage, 'date' AS "column", date AS value FROM staged
  UNION ALL SELECT file_name, stage, 'username', username FROM staged
  UNION ALL SELECT file_name, stage, 'tweet', tweet FROM staged),
freq AS (SELECT file_name, stage, "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name, stage, "column" ORDER BY n DESC, value) AS r FROM freq)
SELECT file_name, stage, "column", CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS "unique",
       any_value(value) FILTER (WHERE r = 1) AS top, CAST(any_value(n) FILTER (WHERE r = 1) AS BIGINT) AS freq
FROM ranked GROUP BY ALL"""


def prepared_sql(layout: str) -> str:
    """``prepared (file_name, row_no, value)`` CTE for search or stream rows."""
    if layout == "search":
        table, header, ts, text, name = "search_rows", SEARCH_HEADER, SEARCH_TS, "tweet", "file_name"
    else:
        table, header, ts, text, name = "stream_rows", STREAM_HEADER, STREAM_TS, "text", "''"
    return f"""body AS (SELECT *, {name} AS fname FROM {table} WHERE NOT {header} AND {text} IS NOT NULL),
firsts AS (SELECT * FROM body QUALIFY row_number() OVER (PARTITION BY fname, {text} ORDER BY row_no) = 1),
flat AS (SELECT fname AS file_name, row_no, {ts} AS ts, {flat_sql(text)} AS f FROM firsts),
prepared AS (
  SELECT file_name, row_no, {line_time_sql('ts')} || ' ' || f AS value FROM flat WHERE ts IS NOT NULL AND f <> '')"""


PREPARE_SEARCH_POSTS = f"WITH {prepared_sql('search')} SELECT file_name, row_no, value FROM prepared"

PREPARE_STREAM_POSTS = f"WITH {prepared_sql('stream')} SELECT row_no, value FROM prepared"

_PREPARED_LINES = "(SELECT row_no AS line_no, file_name, value FROM prepared)"

SEARCH_DAILY_SENTIMENT = f"""
WITH {prepared_sql('search')}, {scored_ctes(_PREPARED_LINES)}
SELECT file_name, {date_sql('date_token')} AS date, label, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY ALL"""

SEARCH_PERIOD_KEYWORDS = f"""
WITH {prepared_sql('search')}, {tfidf_ctes(_PREPARED_LINES)}
SELECT file_name, CAST(doc AS INTEGER) AS doc, word, n, tfidf FROM weights"""

CAPTURE_FILE_DAILY_SENTIMENT = f"""
WITH {prepared_sql('stream')}, {scored_ctes(_PREPARED_LINES)}
SELECT {date_sql('date_token')} AS date, label, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY ALL"""

APPEND_POSTS_CSV = READ_SEARCH_CSV

PROJECT_STATUSES = 'SELECT status_id, created_at AS time, "user".screen_name AS "user", text FROM statuses'

DROP_RETWEETS = """
SELECT status_id, created_at, received_at, "user", text, lang FROM statuses WHERE retweeted_status IS NULL"""

TRACK = "(SELECT DISTINCT topic, lower(keyword) AS kw FROM tracked_keywords WHERE mode = 'track')"

FILTER_KEYWORDS = f"""
WITH numbered AS (SELECT row_number() OVER () AS rid, * FROM statuses),
hits AS (SELECT DISTINCT s.rid, k.topic FROM numbered s JOIN {TRACK} k ON contains(lower(s.text), k.kw))
SELECT s.status_id, s.received_at, h.topic, s.text FROM hits h JOIN numbered s USING (rid)"""

SEARCH_MATCH = """
JOIN tracked_keywords k ON k.mode = 'search' AND contains(lower(s.text), lower(k.keyword))
  AND s.created_at >= CAST(k.since AS TIMESTAMPTZ) AND s.created_at < CAST(k.until AS TIMESTAMPTZ)"""

SEARCH_POSTS = f"SELECT k.keyword_id, s.status_id, s.created_at, s.text FROM statuses s {SEARCH_MATCH}"

COLLECT_SEARCH = f"""
WITH firsts AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, text NULLS FIRST, lang NULLS FIRST) = 1)
SELECT k.keyword_id, k.topic, s.status_id, s.created_at AS date, s."user".screen_name AS username, s.text AS tweet
FROM firsts s {SEARCH_MATCH}
QUALIFY row_number() OVER (PARTITION BY k.keyword_id ORDER BY s.created_at DESC, s.status_id DESC) <= k.max_posts"""

CAPTURED_CTE = f"""captured AS (
  SELECT * FROM statuses s WHERE retweeted_status IS NULL
    AND EXISTS (SELECT 1 FROM {TRACK} k WHERE contains(lower(s.text), k.kw)))"""

CAPTURE_STREAM = f'WITH {CAPTURED_CTE} SELECT created_at AS time, "user".screen_name AS "user", text FROM captured'

STREAM_POSTS = f"""
WITH numbered AS (SELECT row_number() OVER () AS rid, * FROM statuses WHERE retweeted_status IS NULL),
hits AS (SELECT DISTINCT s.rid, k.topic FROM numbered s JOIN {TRACK} k ON contains(lower(s.text), k.kw))
SELECT h.topic, s.created_at AS time, s."user".screen_name AS "user", s.text FROM hits h JOIN numbered s USING (rid)"""

STREAM_DEDUP_STATUSES = """
SELECT * FROM statuses
QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, text NULLS FIRST, lang NULLS FIRST) = 1"""

CAPTURE_TO_DATED_LINES = f"""
WITH {CAPTURED_CTE},
firsts AS (
  SELECT * FROM captured WHERE text IS NOT NULL AND text <> ''
  QUALIFY row_number() OVER (PARTITION BY text ORDER BY received_at, status_id) = 1),
flat AS (SELECT created_at, {flat_sql('text')} AS f FROM firsts)
SELECT {line_time_sql('created_at')} || ' ' || f AS value FROM flat WHERE f <> ''"""


def topic_posts_sql(dedup_text: bool) -> str:
    """``tposts (topic, status_id, created_at, flat)``: tracked originals per topic, flattened."""
    text_rule = "QUALIFY row_number() OVER (PARTITION BY topic, text ORDER BY created_at, status_id) = 1" if dedup_text else ""
    return f"""{CAPTURED_CTE},
firsts AS (
  SELECT * FROM captured
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, text NULLS FIRST, lang NULLS FIRST) = 1),
per_topic AS (SELECT DISTINCT f.status_id, k.topic FROM firsts f JOIN {TRACK} k ON contains(lower(f.text), k.kw)),
uniq AS (SELECT p.topic, f.* FROM per_topic p JOIN firsts f USING (status_id) {text_rule}),
tposts AS (
  SELECT topic, status_id, created_at, {flat_sql('text')} AS flat FROM uniq WHERE {flat_sql('text')} <> '')"""


_TOPIC_LINES = "(SELECT topic || '|' || status_id AS line_no, topic AS file_name, flat AS value FROM tposts)"

TOPIC_DAILY_SENTIMENT = f"""
WITH {topic_posts_sql(True)}, {scored_ctes(_TOPIC_LINES)}
SELECT t.topic, CAST(t.created_at AS DATE) AS date, l.label, CAST(count(*) AS BIGINT) AS n
FROM labelled l JOIN tposts t ON l.line_no = t.topic || '|' || t.status_id GROUP BY ALL"""

STREAM_DAILY_SENTIMENT = f"""
WITH {topic_posts_sql(False)}, {scored_ctes(_TOPIC_LINES)}
SELECT t.topic, CAST(t.created_at AS DATE) AS date, l.label, CAST(count(*) AS BIGINT) AS n
FROM labelled l JOIN tposts t ON l.line_no = t.topic || '|' || t.status_id GROUP BY ALL"""

TOPIC_PERIOD_KEYWORDS = f"""
WITH {topic_posts_sql(True)}, {preprocess_ctes(_TOPIC_LINES)},
bucketed AS (
  SELECT t.topic, CASE WHEN abs(15 - dayofmonth(t.created_at)) < 5 THEN 15 WHEN abs(20 - dayofmonth(t.created_at)) < 5 THEN 20
    WHEN abs(25 - dayofmonth(t.created_at)) < 5 THEN 25 ELSE 30 END AS doc, k.tok AS word
  FROM kept k JOIN tposts t ON k.line_no = t.topic || '|' || t.status_id),
counts AS (SELECT topic, doc, word, CAST(count(*) AS BIGINT) AS n FROM bucketed GROUP BY ALL),
sizes AS (SELECT topic, doc, sum(n) AS doc_size FROM counts GROUP BY ALL),
dfs AS (SELECT topic, word, count(*) AS df FROM counts GROUP BY ALL)
SELECT c.topic, CAST(c.doc AS INTEGER) AS doc, c.word, c.n, (c.n / s.doc_size) * ln(15 / f.df) AS tfidf
FROM counts c JOIN sizes s USING (topic, doc) JOIN dfs f USING (topic, word)"""

LATE_ARRIVALS = f"""
WITH numbered AS (SELECT row_number() OVER () AS rid, * FROM statuses WHERE retweeted_status IS NULL),
hits AS (SELECT DISTINCT s.rid, k.topic FROM numbered s JOIN {TRACK} k ON contains(lower(s.text), k.kw)),
d AS (SELECT h.topic, CAST(s.created_at AS DATE) AS date, epoch_us(s.received_at) - epoch_us(s.created_at) AS delay
      FROM hits h JOIN numbered s USING (rid))
SELECT topic, date, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE delay > 3600000000) AS BIGINT) AS n_late,
       CAST(max(floor(delay / 1000000)) AS BIGINT) AS max_delay_s
FROM d GROUP BY ALL"""

HOURLY_VOLUME = f"""
SELECT k.topic, date_trunc('hour', s.created_at) AS hour, count(DISTINCT s.status_id) AS posts, count(DISTINCT s."user".id) AS authors
FROM statuses s JOIN {TRACK} k ON contains(lower(s.text), k.kw)
WHERE s.retweeted_status IS NULL GROUP BY ALL"""

KEYWORD_YIELD = """
WITH records AS (SELECT row_number() OVER () AS rid, text FROM statuses WHERE retweeted_status IS NULL),
tracks AS (SELECT row_number() OVER () AS kid, keyword_id, topic, keyword FROM tracked_keywords WHERE mode = 'track'),
hits AS (SELECT r.rid, t.kid, count(*) OVER (PARTITION BY r.rid, t.topic) AS matching
         FROM records r JOIN tracks t ON contains(lower(r.text), lower(t.keyword)))
SELECT t.keyword_id, t.topic, t.keyword, count(h.rid) AS records, count(h.rid) FILTER (WHERE h.matching = 1) AS only_records
FROM tracks t LEFT JOIN hits h USING (kid) GROUP BY t.kid, t.keyword_id, t.topic, t.keyword"""

AUTHOR_SHARE = f"""
WITH {CAPTURED_CTE},
firsts AS (
  SELECT * FROM captured
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, text NULLS FIRST, lang NULLS FIRST) = 1),
per_topic AS (SELECT DISTINCT f.status_id, k.topic FROM firsts f JOIN {TRACK} k ON contains(lower(f.text), k.kw)),
p AS (SELECT t.topic, CAST(f.created_at AS DATE) AS date, f."user".id AS author_id, f."user".screen_name AS sn
      FROM per_topic t JOIN firsts f USING (status_id)),
c AS (SELECT topic, date, author_id, min(sn) AS author, count(*) AS n FROM p GROUP BY topic, date, author_id),
a AS (SELECT *, n / sum(n) OVER (PARTITION BY topic, date) AS share FROM c)
SELECT topic, date, author_id, author, CAST(n AS BIGINT) AS n, share FROM a WHERE share >= 0.05"""

REPEATED_TEXT_SHARE = f"""
WITH {CAPTURED_CTE},
firsts AS (
  SELECT * FROM captured
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at, text NULLS FIRST, lang NULLS FIRST) = 1),
per_topic AS (SELECT DISTINCT f.status_id, k.topic FROM firsts f JOIN {TRACK} k ON contains(lower(f.text), k.kw)),
p AS (SELECT t.topic, f.status_id, f.created_at, f.text FROM per_topic t JOIN firsts f USING (status_id)),
r AS (SELECT topic, CAST(created_at AS DATE) AS date,
             row_number() OVER (PARTITION BY topic, text ORDER BY created_at, status_id) AS k FROM p)
SELECT topic, date, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS n_repeat,
       count(*) FILTER (WHERE k > 1) / count(*) AS share
FROM r GROUP BY ALL"""

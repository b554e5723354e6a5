"""Reference SQL (DuckDB dialect) for the dated-lines analysis, used to test the Spark jobs.

Each constant is one query over the tables registered as views under their
own names.  They state the results independently of the Spark plans: the
dictionaries are applied by joins on unnested words and regrouped, dates
are parsed by pattern, and labels come from a floating-point quotient.
"""

# White space and non-white space as Java regular expressions define them.
WS = r"[ \t\n\x0B\f\r]"
NWS = r"[^ \t\n\x0B\f\r]"


def clean_sql(x: str) -> str:
    """The current cleaning of SQL expression ``x``."""
    return (
        "lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace("
        f"regexp_replace({x}, '^RT{WS}+', ''), '#', ''), '@{NWS}+', '', 'g'), "
        f"'https?://{NWS}+', '', 'g'), 'www\\.{NWS}+', '', 'g'), '[^a-zA-Z]+', ' ', 'g'))"
    )


def clean_alnum_sql(x: str) -> str:
    """The older cleaning of SQL expression ``x``."""
    return (
        "lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace("
        f"regexp_replace({x}, '^RT{WS}+', ''), '#', ''), '@{NWS}+', '', 'g'), "
        f"'https?://{NWS}+', '', 'g'), 'www\\.{NWS}+', '', 'g'), '[^a-zA-Z0-9-]+', ' ', 'g'))"
    )


def date_sql(t: str) -> str:
    """Month-first date of a date token: M/d/yyyy, M/d/yy (20yy) or yyyy-MM-dd; else NULL."""
    parts = f"string_split({t}, '/')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_cast({parts}[3] || '-' || lpad({parts}[1], 2, '0') || '-' || lpad({parts}[2], 2, '0') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') "
        f"THEN try_cast('20' || {parts}[3] || '-' || lpad({parts}[1], 2, '0') || '-' || lpad({parts}[2], 2, '0') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({t} AS DATE) END"
    )


def bucket_sql(day: str) -> str:
    """The first anchor of 15, 20, 25, 30 within 5 days, else 30; NULL for a NULL day."""
    return (
        f"CASE WHEN {day} IS NULL THEN NULL WHEN abs(15 - {day}) < 5 THEN 15 WHEN abs(20 - {day}) < 5 THEN 20 "
        f"WHEN abs(25 - {day}) < 5 THEN 25 WHEN abs(30 - {day}) < 5 THEN 30 ELSE 30 END"
    )


LEMMAS_MULTI_CTE = """lemmas AS (
  SELECT form, arg_max(lemma, line_no) AS lemma FROM (
    SELECT line_no, unnest(list_slice(f, 1, len(f) - 1)) AS form, f[len(f)] AS lemma
    FROM (SELECT line_no, string_split(rtrim(line, ' '), ' ') AS f FROM lemma_lines) WHERE len(f) >= 2)
  GROUP BY form)"""

LEMMAS_PAIR_CTE = """lemmas AS (
  SELECT form, arg_max(lemma, line_no) AS lemma FROM (
    SELECT line_no, f[1] AS form, f[2] AS lemma
    FROM (SELECT line_no, string_split(rtrim(line, ' '), ' ') AS f FROM lemma_lines) WHERE len(f) >= 2)
  GROUP BY form)"""

LEXICON_CTE = "lex AS (SELECT term, arg_max(score, line_no) AS score FROM lexicon GROUP BY term)"


def preprocess_ctes(source: str = "dated_lines") -> str:
    """CTEs ``words``, ``mapped``, ``kept`` and ``pre`` over ``(line_no, file_name, value)`` rows."""
    return f"""{LEMMAS_MULTI_CTE},
words AS (
  SELECT line_no, file_name, split_part(value, ' ', 1) AS date_token,
         regexp_extract_all({clean_sql('value')}, '[a-z]+') AS ws
  FROM {source}),
toks AS (SELECT line_no, file_name, date_token, unnest(ws) AS w, generate_subscripts(ws, 1) AS pos FROM words),
mapped AS (
  SELECT t.line_no, t.file_name, t.date_token, t.pos, coalesce(l.lemma, t.w) AS tok
  FROM toks t LEFT JOIN lemmas l ON l.form = t.w),
kept AS (SELECT * FROM mapped WHERE tok NOT IN (SELECT word FROM stopwords) AND length(tok) >= 3),
pre AS (
  SELECT line_no, any_value(file_name) AS file_name, any_value(date_token) AS date_token,
         list(tok ORDER BY pos) AS tokens
  FROM kept GROUP BY line_no)"""


def scored_ctes(source: str = "dated_lines") -> str:
    """Adds ``scored (line_no, file_name, date_token, score, n_tokens)`` and ``labelled``."""
    return f"""{preprocess_ctes(source)},
{LEXICON_CTE},
scored AS (
  SELECT k.line_no, any_value(k.file_name) AS file_name, any_value(k.date_token) AS date_token,
         CAST(sum(coalesce(x.score, 0)) AS BIGINT) AS score, CAST(count(*) AS INTEGER) AS n_tokens
  FROM kept k LEFT JOIN lex x ON x.term = k.tok GROUP BY k.line_no),
labelled AS (
  SELECT *, CASE WHEN trunc(score::DOUBLE / (n_tokens + 1)) > 0 THEN 'Positive'
                 WHEN trunc(score::DOUBLE / (n_tokens + 1)) < 0 THEN 'Negative' ELSE 'Neutral' END AS label,
            CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS sum_label
  FROM scored)"""


def counts_ctes(source: str = "dated_lines") -> str:
    """Adds ``counts (file_name, doc, word, n)``: bucket word counts."""
    return f"""{preprocess_ctes(source)},
counts AS (
  SELECT file_name, {bucket_sql(f"dayofmonth({date_sql('date_token')})")} AS doc, tok AS word,
         CAST(count(*) AS BIGINT) AS n
  FROM kept GROUP BY ALL)"""


def tfidf_ctes(source: str = "dated_lines", n_docs: int = 15) -> str:
    """Adds ``weights (file_name, doc, word, n, doc_size, tf, df, idf, tfidf)`` over dated buckets."""
    return f"""{counts_ctes(source)},
dated AS (SELECT * FROM counts WHERE doc IS NOT NULL),
sizes AS (SELECT file_name, doc, CAST(sum(n) AS BIGINT) AS doc_size FROM dated GROUP BY ALL),
dfs AS (SELECT file_name, word, CAST(count(*) AS BIGINT) AS df FROM dated GROUP BY ALL),
weights AS (
  SELECT d.file_name, d.doc, d.word, d.n, s.doc_size, d.n / s.doc_size AS tf, f.df,
         ln({n_docs} / f.df) AS idf, (d.n / s.doc_size) * ln({n_docs} / f.df) AS tfidf
  FROM dated d JOIN sizes s USING (file_name, doc) JOIN dfs f USING (file_name, word))"""


READ_DATED_LINES = """
SELECT line_no, file_name, split_part(value, ' ', 1) AS date_token,
       CASE WHEN strpos(value, ' ') > 0 THEN substr(value, strpos(value, ' ') + 1) END AS text
FROM dated_lines"""

CLEAN_TEXT = f"SELECT line_no, {clean_sql('value')} AS cleaned FROM dated_lines"

CLEAN_TEXT_ALNUM = f"SELECT line_no, {clean_alnum_sql('value')} AS cleaned FROM dated_lines"

DATE_TOKEN = "split_part(value, ' ', 1)"

EXTRACT_DAY = f"""
SELECT line_no, d AS date, CAST(dayofmonth(d) AS INTEGER) AS day
FROM (SELECT line_no, {date_sql(DATE_TOKEN)} AS d FROM dated_lines)"""

ASSIGN_DAY_BUCKET = f"""
SELECT line_no, CAST({bucket_sql(f"dayofmonth({date_sql(DATE_TOKEN)})")} AS INTEGER) AS doc FROM dated_lines"""

LEMMATIZE_TOKENS = f"""
WITH {LEMMAS_MULTI_CTE},
words AS (SELECT line_no, regexp_extract_all({clean_sql('value')}, '[a-z]+') AS ws FROM dated_lines),
toks AS (SELECT line_no, unnest(ws) AS w, generate_subscripts(ws, 1) AS pos FROM words)
SELECT w.line_no, coalesce(m.tokens, []::VARCHAR[]) AS tokens
FROM dated_lines w LEFT JOIN (
  SELECT t.line_no, list(coalesce(l.lemma, t.w) ORDER BY t.pos) AS tokens
  FROM toks t LEFT JOIN lemmas l ON l.form = t.w GROUP BY t.line_no) m USING (line_no)"""

REMOVE_STOPWORDS = f"""
WITH {LEMMAS_MULTI_CTE},
words AS (SELECT line_no, regexp_extract_all({clean_sql('value')}, '[a-z]+') AS ws FROM dated_lines),
toks AS (SELECT line_no, unnest(ws) AS w, generate_subscripts(ws, 1) AS pos FROM words),
mapped AS (SELECT t.line_no, t.pos, coalesce(l.lemma, t.w) AS tok FROM toks t LEFT JOIN lemmas l ON l.form = t.w)
SELECT d.line_no, coalesce(m.tokens, []::VARCHAR[]) AS tokens
FROM dated_lines d LEFT JOIN (
  SELECT line_no, list(tok ORDER BY pos) AS tokens FROM mapped
  WHERE tok NOT IN (SELECT word FROM stopwords) GROUP BY line_no) m USING (line_no)"""

PREPROCESS_LINES = f"WITH {preprocess_ctes()} SELECT line_no, file_name, date_token, tokens FROM pre"

SCORE_SENTIMENT = f"WITH {scored_ctes()} SELECT line_no, score, n_tokens FROM scored"

LABEL_BY_MEAN = f"WITH {scored_ctes()} SELECT line_no, label FROM labelled"

LABEL_BY_SUM = f"WITH {scored_ctes()} SELECT line_no, sum_label AS label FROM labelled"

DAILY_SENTIMENT = f"""
WITH {scored_ctes()}
SELECT file_name, {date_sql('date_token')} AS date, label, CAST(count(*) AS BIGINT) AS n
FROM labelled GROUP BY ALL"""

SENTIMENT_TOTALS = f"""
WITH {scored_ctes()}
SELECT file_name, sum_label AS label, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY ALL"""

BUCKET_WORD_COUNTS = f"WITH {counts_ctes()} SELECT file_name, CAST(doc AS INTEGER) AS doc, word, n FROM counts"

DOC_SIZE = f"WITH {tfidf_ctes()} SELECT file_name, CAST(doc AS INTEGER) AS doc, doc_size FROM sizes"

DOC_FREQUENCY = f"WITH {tfidf_ctes()} SELECT file_name, word, df FROM dfs"

TERM_FREQUENCY = f"""
WITH {tfidf_ctes()} SELECT file_name, CAST(doc AS INTEGER) AS doc, word, n, doc_size, tf FROM weights"""

INVERSE_DOC_FREQUENCY = f"WITH {tfidf_ctes()} SELECT file_name, word, df, ln(15 / df) AS idf FROM dfs"

TFIDF_BY_BUCKET = f"WITH {tfidf_ctes()} SELECT file_name, CAST(doc AS INTEGER) AS doc, word, tfidf FROM weights"

DISTINCT_LINES = f"""
WITH {preprocess_ctes()}
SELECT file_name, date_token || ' ' || array_to_string(tokens, ' ') AS line, CAST(count(*) AS BIGINT) AS n
FROM pre GROUP BY ALL"""

TOP_WORDS_BY_TOPIC = f"""
WITH {preprocess_ctes()},
c AS (SELECT file_name, tok AS word, CAST(count(*) AS BIGINT) AS n FROM kept GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS INTEGER) AS rank FROM c)
SELECT file_name, rank, word, n FROM r WHERE rank <= 10"""

RAW_WORDS_CTE = """raw AS (
  SELECT w AS word, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS w FROM dated_lines) GROUP BY w)"""

WORD_COUNT = f"WITH {RAW_WORDS_CTE} SELECT word, n FROM raw"

MAX_WORD = f"WITH {RAW_WORDS_CTE} SELECT word, n FROM raw ORDER BY n DESC, word LIMIT 1"

TOP_K_WORDS = f"""
WITH {RAW_WORDS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM raw ORDER BY n DESC, word LIMIT 10"""

WORD_COUNT_BY_POST = """
SELECT line_no, w AS word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT line_no, unnest(string_split(value, ' ')) AS w FROM dated_lines)
WHERE w <> '' GROUP BY ALL"""

LOAD_LEXICON = f"WITH {LEXICON_CTE} SELECT term, CAST(score AS INTEGER) AS score FROM lex"

LOAD_STOPWORDS = "SELECT DISTINCT word FROM stopwords"

LOAD_LEMMAS_MULTI = f"WITH {LEMMAS_MULTI_CTE} SELECT form, lemma FROM lemmas"

LOAD_LEMMAS_PAIR = f"WITH {LEMMAS_PAIR_CTE} SELECT form, lemma FROM lemmas"

"""Reference SQL (DuckDB dialect) for the file-corpus jobs, used to test the Spark jobs."""

RAW_WORD = "'[^ \\t\\n\\r\\f]+'"

DOCS_CTE = "docs AS (SELECT * FROM corpus_lines WHERE NOT (file_name LIKE '\\_%' ESCAPE '\\' OR file_name LIKE '.%'))"

COUNTS_CTE = f"""{DOCS_CTE},
counts AS (
  SELECT file_name AS doc, w AS word, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT file_name, unnest(regexp_extract_all(line, {RAW_WORD})) AS w FROM docs WHERE line IS NOT NULL)
  GROUP BY ALL)"""

WEIGHTS_CTE = f"""{COUNTS_CTE},
sizes AS (SELECT doc, sum(n) AS doc_size FROM counts GROUP BY doc),
dfs AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
nd AS (SELECT count(DISTINCT file_name) AS n_docs FROM docs),
weights AS (
  SELECT c.doc, c.word, (c.n / s.doc_size) * ln(nd.n_docs / f.df) AS tfidf
  FROM counts c JOIN sizes s USING (doc) JOIN dfs f USING (word), nd)"""

TOKENIZE_LINES = f"""
SELECT file_name, line_no,
       CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS space_tokens,
       regexp_extract_all(line, {RAW_WORD}) AS ws_tokens
FROM corpus_lines WHERE line IS NOT NULL"""

WORD_COUNT_BY_FILE = f"WITH {COUNTS_CTE} SELECT doc, word, n FROM counts"

CORPUS_SIZE = f"WITH {DOCS_CTE} SELECT CAST(count(DISTINCT file_name) AS BIGINT) AS n_docs FROM docs"

TFIDF_BY_FILE = f"WITH {WEIGHTS_CTE} SELECT doc, word, tfidf FROM weights"

SORTED_TFIDF_EXPORT = f"""
WITH {WEIGHTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY doc, word) AS BIGINT) AS pos, doc, word, tfidf FROM weights"""

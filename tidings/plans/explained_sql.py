"""Reference SQL (DuckDB dialect) for the words behind each day's sentiment, used to test the Spark job."""

from tidings.plans.analysis_sql import LEXICON_CTE, date_sql, preprocess_ctes

SENTIMENT_DRIVERS = f"""
WITH {preprocess_ctes()}, {LEXICON_CTE},
dated AS (SELECT line_no, file_name, {date_sql('date_token')} AS date, tokens FROM pre),
days AS (
  SELECT file_name, date, count(*) AS lines, lag(date) OVER (PARTITION BY file_name ORDER BY date) AS previous
  FROM dated WHERE date IS NOT NULL GROUP BY file_name, date),
spoken AS (SELECT file_name, date, unnest(tokens) AS word FROM dated WHERE date IS NOT NULL),
impacts AS (
  SELECT w.file_name, w.date, w.word, count(*) * any_value(x.score) / any_value(d.lines) AS impact
  FROM spoken w JOIN lex x ON x.term = w.word AND x.score <> 0 JOIN days d USING (file_name, date) GROUP BY ALL),
shown AS (
  SELECT file_name, date, word FROM impacts
  UNION SELECT d.file_name, d.date, i.word FROM days d JOIN impacts i ON i.file_name = d.file_name AND i.date = d.previous)
SELECT s.file_name, s.date, s.word, coalesce(i.impact, 0.0) AS impact,
       CASE WHEN d.previous IS NOT NULL THEN coalesce(p.impact, 0.0) END AS previous_impact
FROM shown s JOIN days d USING (file_name, date)
LEFT JOIN impacts i ON i.file_name = s.file_name AND i.date = s.date AND i.word = s.word
LEFT JOIN impacts p ON p.file_name = s.file_name AND p.date = d.previous AND p.word = s.word"""

"""Reference SQL (DuckDB dialect) for the older jobs, used to test the Spark jobs."""

from tidings.plans.analysis_sql import LEMMAS_MULTI_CTE, LEMMAS_PAIR_CTE, LEXICON_CTE, clean_alnum_sql


def java_split_sql(x: str) -> str:
    """Split on single spaces; trailing empty pieces dropped, '' gives [''] and all-space gives []."""
    return (
        f"CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({x}, ' '), ' ') END"
    )


CLEANED_CTE = f"""cleaned AS (
  SELECT line_no, file_name, {clean_alnum_sql('value')} AS line FROM dated_lines),
pieced AS (SELECT *, {java_split_sql('line')} AS pieces FROM cleaned)"""

STAGED_PREPROCESS = f"WITH {CLEANED_CTE} SELECT line_no, file_name, line FROM pieced WHERE len(pieces) <> 1"

STOP_WORD_JOB = f"""
WITH {CLEANED_CTE}
SELECT DISTINCT file_name,
  array_to_string(list_filter(pieces, lambda p: length(p) >= 2 AND NOT list_contains(s.sw, p)), ' ') AS line
FROM pieced, (SELECT list(word) AS sw FROM stopwords) s WHERE len(pieces) <> 1"""

LEMMA_JOB = f"""
WITH {LEMMAS_PAIR_CTE}, {CLEANED_CTE},
kept AS (SELECT * FROM pieced WHERE len(pieces) <> 1),
toks AS (SELECT line_no, unnest(pieces) AS p, generate_subscripts(pieces, 1) AS pos FROM kept),
mapped AS (
  SELECT t.line_no, array_to_string(list(coalesce(l.lemma, t.p) ORDER BY t.pos), ' ') AS line
  FROM toks t LEFT JOIN lemmas l ON l.form = t.p GROUP BY t.line_no)
SELECT k.line_no, k.file_name, coalesce(m.line, '') AS line FROM kept k LEFT JOIN mapped m USING (line_no)"""

STAGED_SENTIMENT = f"""
WITH {LEMMAS_MULTI_CTE}, {LEXICON_CTE}, {CLEANED_CTE},
toks AS (SELECT line_no, file_name, unnest(pieces) AS p FROM pieced WHERE len(pieces) >= 2),
scored AS (
  SELECT t.line_no, any_value(t.file_name) AS file_name, sum(coalesce(x.score, 0)) AS score
  FROM toks t LEFT JOIN lemmas l ON l.form = t.p LEFT JOIN lex x ON x.term = coalesce(l.lemma, t.p)
  GROUP BY t.line_no)
SELECT file_name, CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS label,
       CAST(count(*) AS BIGINT) AS n
FROM scored GROUP BY ALL"""

UNREACHABLE_LEXICON_TERMS = f"""
WITH {LEMMAS_MULTI_CTE}, {LEXICON_CTE}
SELECT term, CAST(score AS INTEGER) AS score, reason FROM (
  SELECT term, score, CASE
    WHEN NOT regexp_full_match(term, '[a-z]+') THEN 'characters'
    WHEN length(term) < 3 THEN 'short'
    WHEN term IN (SELECT word FROM stopwords) THEN 'stop word'
    WHEN term IN (SELECT form FROM lemmas)
         AND term NOT IN (SELECT lemma FROM lemmas WHERE regexp_full_match(form, '[a-z]+')) THEN 'lemmatized away'
  END AS reason FROM lex)
WHERE reason IS NOT NULL"""

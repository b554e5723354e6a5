"""Physical-plan checks: no Python in batch plans, and no branch re-reads its source table."""

import re

import pytest

from tidings.plans import analysis, collection, corpus, staged

QUERIES = [
    analysis.run_daily_sentiment, analysis.run_tfidf_by_bucket, analysis.run_top_words_by_topic,
    analysis.run_approx_top_words, collection.run_topic_daily_sentiment, collection.run_topic_period_keywords,
    collection.run_collect_search, collection.run_cap_posts, collection.run_search_period_keywords,
    collection.run_capture_to_dated_lines, collection.run_author_share, collection.run_late_arrivals,
    collection.run_repeated_text_share, corpus.run_tfidf_by_file,
    corpus.run_sorted_tfidf_export, staged.run_staged_sentiment,
]
DICTIONARIES = {"lexicon.parquet", "stopwords.parquet", "lemma_lines.parquet", "tracked_keywords.parquet"}


@pytest.mark.parametrize("job", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_python_and_reads_each_source_once(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    scans = re.findall(r"FileScan parquet .*?Location: \w+\(1 paths\)\[file:[^\]]*/([^/\]]+)\]", plan)
    sources = [s for s in scans if s not in DICTIONARIES]
    assert len(sources) == len(set(sources)), sources

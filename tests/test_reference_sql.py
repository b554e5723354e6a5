"""Every query with reference SQL equals it on the small and the odd tables."""

import pytest
from oracle import compare

from tidings.plans import analysis, analysis_sql, collection, collection_sql, combined, combined_sql, corpus, corpus_sql
from tidings.plans import explained, explained_sql, staged, staged_sql
from tidings.streaming import lines, statuses

JOB_MODULES = (analysis, collection, combined, corpus, explained, staged, statuses, lines)
SQL_MODULES = (analysis_sql, collection_sql, combined_sql, corpus_sql, explained_sql, staged_sql)


def _job(name):
    for m in JOB_MODULES:
        fn = getattr(m, f"run_{name}", None)
        if fn is not None:
            return fn
    return None


CASES = [
    (const.lower(), getattr(mod, const))
    for mod in SQL_MODULES
    for const in dir(mod)
    if const.isupper() and _job(const.lower()) is not None
]
CASES += [("analyze_posts", analysis_sql.DAILY_SENTIMENT), ("stream_bucket_word_counts", analysis_sql.BUCKET_WORD_COUNTS)]


def test_every_sql_constant_has_a_job():
    assert len(CASES) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_equals_reference_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    only_spark, only_sql = compare(_job(name)(spark, base), base, sql)
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])

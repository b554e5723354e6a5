"""Top-k, per-group caps, keep-first, profiles and sketches against brute-force answers.

The rows are made up for the tests, with ties and hot groups on purpose.
"""

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidings.operators import posts as po
from tidings.operators import sketches, terms
from tidings.plans import analysis as an
from tidings.plans import collection, corpus
from tidings.sources.tables import TABLE_SCHEMAS


def test_top_k_per_group_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(g, f"w{rng.randint(0, 60)}", rng.randint(1, 5)) for g in ("a", "b", "c") for _ in range(200)]
    counts = spark.createDataFrame(rows, "g string, word string, n bigint").groupBy("g", "word").agg(F.sum("n").alias("n"))
    got = {(r.g, r.rank): (r.word, r.n) for r in terms.top_k(counts, 7, by=("g",)).collect()}
    totals = Counter()
    for g, w, n in rows:
        totals[(g, w)] += n
    for g in ("a", "b", "c"):
        expected = sorted(((w, n) for (gg, w), n in totals.items() if gg == g), key=lambda x: (-x[1], x[0]))[:7]
        assert [got[(g, r)] for r in range(1, 8)] == expected


def test_global_top_k_and_max_word_ties(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 2), ("é", 3)], "word string, n bigint")
    assert [(r.rank, r.word) for r in terms.top_k(counts, 2).collect()] == [(1, "a"), (2, "b")]
    assert terms.max_word(counts).first().word == "a"


@pytest.mark.parametrize("n", [1, 3, 10, 1000])
def test_newest_per_group_is_exact(spark, n):
    base = datetime.datetime(2020, 10, 25)
    rng = random.Random(n)
    rows = [(i, "hot" if i % 3 else "cold", base + datetime.timedelta(seconds=rng.randint(0, 20))) for i in range(300)]
    df = spark.createDataFrame(rows, "post_id bigint, topic string, ts timestamp")
    got = sorted(r.post_id for r in po.newest_per_group(df, "topic", n).collect())
    expected = []
    for t in ("hot", "cold"):
        group = sorted((r for r in rows if r[1] == t), key=lambda r: (r[2], r[0]), reverse=True)
        expected += [r[0] for r in group[:n]]
    assert got == sorted(expected)


def test_keep_first_handles_null_keys_and_is_idempotent(spark):
    rows = [(1, "t", "x"), (2, "t", "x"), (3, "t", None), (4, "t", None), (5, "u", "x"), (6, "t", "x ")]
    df = spark.createDataFrame(rows, "post_id bigint, topic string, text string")
    once = po.keep_first(df, ["topic", "text"], ["post_id"])
    assert sorted(r.post_id for r in once.collect()) == [1, 3, 5, 6]
    twice = po.keep_first(once, ["topic", "text"], ["post_id"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_describe_columns(spark):
    rows = [("f", "a", None), ("f", "b", "x"), ("f", "b", "x"), ("f", "a", "y")]
    df = spark.createDataFrame(rows, "file_name string, c1 string, c2 string")
    got = {r.column: (r["count"], r.unique, r.top, r.freq) for r in po.describe_columns(df, ["c1", "c2"], ("file_name",)).collect()}
    assert got == {"c1": (4, 2, "a", 2), "c2": (3, 2, "x", 2)}


def test_number_in_order_is_dense(spark):
    rows = [(d, w) for d in ("b", "a", "c") for w in ("z", "y", "x")]
    df = spark.createDataFrame(rows, "doc string, word string")
    got = [(r.pos, r.doc, r.word) for r in corpus.number_in_order(df, "doc", "word").orderBy("pos").collect()]
    assert got == [(i + 1, d, w) for i, (d, w) in enumerate(sorted(rows))]


def test_frequent_words_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    pre, _ = an.preprocessed_lines(spark, base)
    got = {(r.file_name, r.word): r.est_n for r in sketches.frequent_words(pre, "tokens", by=("file_name",)).collect()}
    counts = Counter()
    totals = Counter()
    for r in pre.select("file_name", "tokens").collect():
        for t in r.tokens:
            counts[(r.file_name, t)] += 1
            totals[r.file_name] += 1
    for (f, w), n in counts.items():
        if n >= 0.01 * totals[f]:
            assert (f, w) in got
        if (f, w) in got:
            assert n >= 0.005 * totals[f]
            assert abs(got[(f, w)] - n) <= 0.005 * totals[f]


def test_approx_distinct_authors_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = {(r.topic, r.date): r.approx_authors for r in collection.run_approx_distinct_authors(spark, base).collect()}
    keywords = po.Keywords(collection.read_table(spark, base, "tracked_keywords"))
    per_topic = po.match_topics(collection.captured(collection.read_table(spark, base, "statuses"), keywords), keywords)
    exact = per_topic.groupBy("topic", collection.utc_date("created_at").alias("date")).agg(F.countDistinct("user.id").alias("n"))
    for r in exact.collect():
        assert abs(approx[(r.topic, r.date)] - r.n) <= 0.05 * r.n


def test_token_search_matches_whole_tokens(spark):
    day = datetime.datetime(2020, 10, 25, 12)
    texts = ["hi @VantorForAll!", "hi @VantorForAllX", "bob@vantorforall", "#Quillon2020 yes", "#quillon2020s",
             "vantor's plan", "vantorian", None]
    rows = [(i, day, day, {"id": 1, "screen_name": "u"}, t, "en", None) for i, t in enumerate(texts)]
    statuses = spark.createDataFrame(rows, TABLE_SCHEMAS["statuses"])
    kw = spark.createDataFrame(
        [(1, "v", "@VantorForAll", "search", day.date(), (day + datetime.timedelta(days=1)).date(), 5),
         (2, "q", "#Quillon2020", "search", day.date(), (day + datetime.timedelta(days=1)).date(), 5),
         (3, "v", "Vantor", "search", day.date(), (day + datetime.timedelta(days=1)).date(), 5)],
        TABLE_SCHEMAS["tracked_keywords"])
    got = sorted((r.keyword_id, r.status_id) for r in po.search_service_matches(statuses, kw).collect())
    assert got == [(1, 0), (2, 3), (3, 5)]


def test_thousands_of_keywords_match_brute_force(spark):
    # Made-up posts and keywords.
    day = datetime.date(2020, 10, 25)
    words = [(i, f"t{i % 3}", f"Key{i:04d}x", None if i % 2 else day, None, None) for i in range(5000)]
    table = "keyword_id int, topic string, keyword string, since date, until date, max_posts int, mode string"
    tracked = spark.createDataFrame([(w[0], *w[1:], mode) for w in words for mode in ("track", "search")], table)
    times = [datetime.datetime(2020, 10, 24, 12), datetime.datetime(2020, 10, 26)]
    texts = ["key0003X and KEY0004x", "key4999x", "nothing", None, "", "key0001xkey0002x"]
    posts = [(i, t, times[i % 2]) for i, t in enumerate(texts * 2 + ["key0004x"])]
    df = spark.createDataFrame(posts, "id int, text string, created_at timestamp")
    hits = [(i, w, at) for i, t, at in posts for w in words if w[2].lower() in (t or "").lower()]
    assert hits
    assert {(r.id, r.topic) for r in po.match_topics(df, tracked).collect()} == {(i, w[1]) for i, w, _ in hits}
    assert {r.id for r in po.keep_tracked(df, tracked).collect()} == {i for i, _, _ in hits}
    found = sorted((r.id, r.keyword_id) for r in po.match_search_keywords(df, tracked).collect())
    assert found == sorted((i, w[0]) for i, w, at in hits if w[3] is None or at.date() >= w[3])


def test_no_cap_for_a_null_limit(spark):
    second = datetime.datetime(2020, 10, 25, 12)
    rows = [(i, "a" if i % 2 else "b", second, 2 if i % 2 else None) for i in range(20)]
    df = spark.createDataFrame(rows, "post_id bigint, topic string, ts timestamp, cap int")
    kept = po.newest_per_group(df, "topic", F.col("cap")).groupBy("topic").count().collect()
    assert {r[0]: r[1] for r in kept} == {"a": 2, "b": 10}


def test_number_in_order_across_many_partitions_with_a_hot_document(spark):
    rng = random.Random(3)
    rows = sorted({("hot" if rng.random() < 0.4 else f"d{rng.randint(0, 30):02d}", f"w{rng.randint(0, 5000):05d}")
                   for _ in range(6000)})
    df = spark.createDataFrame(rows, "doc string, word string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = corpus.number_in_order(df, "doc", "word")
        assert numbered.rdd.getNumPartitions() > 1
        got = [(r.pos, r.doc, r.word) for r in numbered.orderBy("pos").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == [(i + 1, d, w) for i, (d, w) in enumerate(rows)]


def test_newest_per_group_with_one_hot_second(spark):
    second = datetime.datetime(2020, 10, 25, 12, 0, 0)
    rows = [(i, "hot", second + datetime.timedelta(microseconds=i % 7)) for i in range(2000)]
    df = spark.createDataFrame(rows, "post_id bigint, topic string, ts timestamp")
    got = sorted(r.post_id for r in po.newest_per_group(df, "topic", 37).collect())
    expected = sorted(r[0] for r in sorted(rows, key=lambda r: (r[2], r[0]), reverse=True)[:37])
    assert got == expected


def test_stringify_columns_keeps_nulls(spark):
    df = spark.createDataFrame([(1, True, None), (None, None, "x")], "a int, b boolean, c string")
    assert [tuple(r) for r in po.stringify_columns(df).collect()] == [("1", "true", None), (None, None, "x")]


def test_author_share_of_a_small_day(spark):
    """Six posts by one author and four by another; a retweet and a redelivery do not count."""
    from datetime import datetime, timezone

    from tidings.plans import collection
    from tidings.sources.tables import TABLE_SCHEMAS

    at = datetime(2020, 10, 3, 12, tzinfo=timezone.utc)
    rows = [(i, at, at, (1 if i < 6 else 2, f"author{1 if i < 6 else 2}"), "hello @vantor", "en", None) for i in range(10)]
    rows += [rows[0], (11, at, at, (2, "author2"), "hello @vantor", "en", (1, "author1"))]
    tracked = spark.createDataFrame([(1, "vantor", "vantor", "track", None, None, None)], TABLE_SCHEMAS["tracked_keywords"])
    shares = collection.author_share(spark.createDataFrame(rows, TABLE_SCHEMAS["statuses"]), tracked, 0.5).collect()
    assert [(r.topic, r.author, r.n, r.share) for r in shares] == [("vantor", "author1", 6, 0.6)]

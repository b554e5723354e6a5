"""Readers and writers: CSV round trips, dictionary files, text jobs.

Every file written here holds rows made up for the test.
"""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tidings.plans import analysis as an
from tidings.plans import collection, corpus
from tidings.sources import csv_posts as cp
from tidings.sources import dictionaries as dic
from tidings.sources import text_files as tf

POSTS = [
    (1, "alpha", datetime.datetime(2020, 10, 25, 1, 2, 3, 456789), "u1", '  say "hi",\n\nok\t '),
    (2, "alpha", datetime.datetime(2020, 10, 25, 1, 2, 3), "u2", None),
    (3, "beta", datetime.datetime(2020, 10, 26), "", ""),
    (4, "beta", None, None, "nan"),
    (5, "alpha", datetime.datetime(2020, 10, 27), "x", "a,b\r\nc"),
    (6, "beta", datetime.datetime(2020, 10, 28), "y", "date"),
]


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_append_posts_csv_round_trip_and_second_append(spark, tmp_path):
    posts = spark.createDataFrame(POSTS, cp.POSTS_SCHEMA)
    out = str(tmp_path / "posts")
    cp.append_posts_csv(posts, out)
    back = cp.read_appended_posts(spark, out).select("post_id", "topic", "ts", "author", "text")
    assert sorted(back.collect()) == sorted(posts.collect())
    cp.append_posts_csv(posts, out)
    assert cp.read_appended_posts(spark, out).count() == 2 * len(POSTS)


def test_read_posts_csv_drops_repeated_headers(spark, tmp_path):
    folder = tmp_path / "search"
    folder.mkdir()
    _write(folder / "alpha.csv", 'date,username,tweet\n2020-10-25 10:00:00+00:00,u1,"multi\nline"\n'
           'date,username,tweet\n2020-10-25 11:00:00+00:00,u2,"say ""hi"""\nbad-date,u3,\n')
    posts = cp.read_posts_csv(spark, str(folder), cp.SEARCH).orderBy("ts").collect()
    assert [(p.topic, p.author, p.text) for p in posts] == [
        ("alpha", "u3", None), ("alpha", "u1", "multi\nline"), ("alpha", "u2", 'say "hi"')]
    assert posts[1].ts == datetime.datetime(2020, 10, 25, 10, 0)
    assert len({p.post_id for p in posts}) == 3


def test_dictionary_files(spark, tmp_path):
    _write(tmp_path / "lex.txt", "good\t3\nbad\t-3\ngood\t2\nhappy \t1\n")
    _write(tmp_path / "stop.txt", "the\r\nThe\r\nthe\r\n")
    _write(tmp_path / "lem.txt", "loved loves love\nleaves leaf\nleaves leave\n")
    lex = {r.term: r.score for r in dic.load_lexicon(dic.read_lexicon_file(spark, str(tmp_path / "lex.txt"))).collect()}
    assert lex == {"good": 2, "bad": -3, "happy ": 1}
    stop = {r.word for r in dic.load_stopwords(dic.read_stopwords_file(spark, str(tmp_path / "stop.txt"))).collect()}
    assert stop == {"the", "The"}
    lem = {r.form: r.lemma for r in dic.load_lemmas(dic.read_lemma_file(spark, str(tmp_path / "lem.txt"))).collect()}
    assert lem == {"loved": "love", "loves": "love", "leaves": "leave"}


def test_tfidf_by_file_job_counts_empty_files_but_not_markers(spark, tmp_path):
    docs = tmp_path / "docs"
    docs.mkdir()
    _write(docs / "a.txt", "x y x\n")
    _write(docs / "b.txt", "y z\n")
    _write(docs / "e.txt", "")
    _write(docs / "_SUCCESS", "")
    out = str(tmp_path / "weights")
    corpus.tfidf_by_file_job(spark, str(docs), out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    rows = [line.rstrip("\n").split("\t") for line in open(os.path.join(out, parts[0]), encoding="utf-8")]
    got = [(d, w, round(float(v), 6)) for d, w, v in rows]
    assert got == [("a.txt", "x", 0.732408), ("a.txt", "y", 0.135155), ("b.txt", "y", 0.202733), ("b.txt", "z", 0.549306)]


def test_analyze_posts_job_writes_three_results(spark, tmp_path):
    _write(tmp_path / "lines.txt", "10/25/2020 12:00 we won good\n10/20/2020 11:00 bad debate\n10/20/2020 11:00 !!!\n")
    _write(tmp_path / "lex.txt", "good\t3\nbad\t-3\nwin\t4\n")
    _write(tmp_path / "stop.txt", "we\nthe\n")
    _write(tmp_path / "lem.txt", "won win\n")
    out = str(tmp_path / "out")
    for _ in range(2):
        an.analyze_posts_job(spark, str(tmp_path / "lines.txt"), str(tmp_path / "lem.txt"), str(tmp_path / "stop.txt"),
                             str(tmp_path / "lex.txt"), out)
    pre = sorted(r.value for r in spark.read.text(f"{out}/preprocessed").collect())
    assert pre == ["10/20/2020 bad debate", "10/25/2020 win good"]
    daily = spark.read.option("sep", "\t").csv(f"{out}/sentiment")
    assert sorted(tuple(r) for r in daily.select("_c0", "_c1", "_c2", "file_name").collect()) == [
        ("2020-10-20", "Negative", "1", "lines.txt"), ("2020-10-25", "Positive", "1", "lines.txt")]
    counts = spark.read.option("sep", "\t").csv(f"{out}/wordcount").count()
    assert counts == 4


def test_prepare_search_job_writes_lines_per_file(spark, tmp_path):
    folder = tmp_path / "search"
    folder.mkdir()
    _write(folder / "alpha.csv", 'date,username,tweet\n2020-10-25 10:00:00+00:00,u1,"a\n\nb"\n'
           '2020-10-25 10:05:00+00:00,u2,"a\n\nb"\n2020-10-25 10:06:00+00:00,u3,"  "\n')
    out = str(tmp_path / "prepared")
    profile = collection.prepare_search_job(spark, str(folder), out)
    lines = [r.value for r in spark.read.text(f"{out}/lines").collect()]
    assert lines == ["10/25/2020 10:00 a b"]
    tweet = {r.stage: (r["count"], r["unique"]) for r in profile.filter(F.col("column") == "tweet").collect()}
    assert tweet == {"before": (3, 2), "after": (2, 2)}


def test_term_counts_round_trip(spark, tmp_path):
    rows = [(15, "win", 2), (20, 'a"b', 1)]
    df = spark.createDataFrame(rows, "doc int, word string, n bigint")
    tf.write_results(df, str(tmp_path / "counts"))
    back = tf.read_term_counts(spark, str(tmp_path / "counts"), doc_type="int")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)

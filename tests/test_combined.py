"""Merged collections and the chain from statuses to keywords, on posts and dictionaries made up for the tests."""

import datetime
import os

import pytest

from tidings.plans import collection, combined, staged
from tidings.sources import csv_posts as cp
from tidings.sources import text_files as tf
from tidings.streaming import statuses

TRACKED = "keyword_id int, topic string, keyword string, mode string, since date, until date, max_posts int"
WINDOW = datetime.date(2020, 10, 1), datetime.date(2020, 11, 1)


@pytest.fixture()
def dictionaries(tmp_path):
    for name, text in {"lemmas": "bridges bridge", "stops": "the", "lexicon": "good\t3\nbad\t-3"}.items():
        (tmp_path / name).write_text(text + "\n")
    return [str(tmp_path / n) for n in ("lemmas", "stops", "lexicon")]


def test_merge_collections_job(spark, tmp_path):
    (tmp_path / "007.csv").write_bytes(
        b'date,username,tweet\n2020-10-25 10:00:00+00:00,ann,"Alpha, ""good""\r\nnews"\ndate,username,tweet\n'
        b'2020-10-25 10:00:00+00:00,ann,"Alpha, ""good""\r\nnews"\nnever,ann,text\n2020-10-25 10:00:00+00:00,,Alpha\n2020-10-25 10:00:00+00:00,ann,\n'
    )
    (tmp_path / "stream.csv").write_bytes(
        b'time,user,text\n2020-10-25 10:00:00,ann,"Alpha, ""good""\r\nnews"\n2020-10-25 10:00:00,,Alpha\n2020-10-25 10:00:00,ann,alpha and beta\n'
        b'2020-10-25 10:00:00,ann,neither\n2020-10-25 10:00:00,ann," \n "\n'
    )
    tracked = spark.createDataFrame([(1, "007", "alpha", "track", None, None, None), (2, "7", "BETA", "track", None, None, None)], TRACKED)
    out = f"{tmp_path}/out"
    for _ in range(2):  # the second run replaces what the first one wrote
        combined.merge_collections_job(spark, f"{tmp_path}/007.csv", f"{tmp_path}/stream.csv", tracked, out)
    schema = "ts timestamp, author string, text string, n_search bigint, n_stream bigint, topic string"
    posts = spark.read.schema(schema).options(**cp.READ_OPTIONS).csv(f"{out}/posts").collect()
    assert {(r["topic"], r["author"], r["text"], r["n_search"], r["n_stream"]) for r in posts} == {
        ("007", "ann", 'Alpha, "good"\r\nnews', 2, 1), ("007", None, "Alpha", 1, 1), ("007", "ann", "alpha and beta", 0, 1),
        ("7", "ann", "alpha and beta", 0, 1), (None, "ann", "neither", 0, 1),
    }
    left_out = spark.read.schema("collector string, reason string, author string, text string").options(**cp.READ_OPTIONS).csv(f"{out}/unusable")
    assert {tuple(r)[:2] for r in left_out.collect()} == {("search", "no time"), ("search", "no text"), ("stream", "blank text")}


def test_files_keep_order_and_texts(spark, tmp_path, dictionaries):
    """Of equal texts the one of the earlier keyword, then the newer one, gives its time; nothing in a text breaks a row."""
    at = datetime.datetime(2020, 10, 12, 9, 30, 0, 100)
    odd = 'good "quoted", tab\tline\nreturn\rend @alpha\\'
    rows = [
        (1, at, at, (1, "a"), odd, "en", None),
        (2, at.replace(day=27), at, (1, "b"), "@alpha good bridges", "en", None),
        (3, at, at, (1, "c"), "@alpha good bridges", "en", None),
        (4, at.replace(day=2), at, (1, "d"), "@alpha @first good bridges", "en", None),
        (5, at.replace(day=1), at, (1, "d"), "@alpha @first good bridges", "en", None),
    ]
    words = [(1, "007", "@first", "search", *WINDOW, 1), (2, "007", "@alpha", "search", *WINDOW, None), (3, "7", "@first", "search", *WINDOW, None)]
    landed, tracked = spark.createDataFrame(rows, statuses.STATUS_SCHEMA), spark.createDataFrame(words, TRACKED)
    out = f"{tmp_path}/out"
    combined.search_to_keywords_job(spark, landed, tracked, *dictionaries, out)
    assert {n for n in os.listdir(f"{out}/collected") if n.endswith(".csv")} == {"007.csv", "7.csv"}
    lines = {r["file_name"]: [] for r in tf.read_text_lines(spark, f"{out}/prepared/lines").select("file_name").collect()}
    for r in tf.read_text_lines(spark, f"{out}/prepared/lines").orderBy("line_no").collect():
        lines[r["file_name"]].append(r["value"])
    assert lines["007.csv"] == [
        "10/2/2020 09:30 @alpha @first good bridges", "10/27/2020 09:30 @alpha good bridges",
        '10/12/2020 09:30 good "quoted", tab\tline return\rend @alpha\\',
    ]
    assert lines["7.csv"] == ["10/2/2020 09:30 @alpha @first good bridges"]
    counts = {(r["topic"], r["doc"], r["word"]): r["n"] for r in combined.read_keywords(spark, out).collect()}
    assert [counts["007", doc, "good"] for doc in (15, 25, 30)] == [1, 1, 1] and counts["7", 30, "bridge"] == 1


def test_reused_output_folder_holds_no_old_topics(spark, tmp_path, dictionaries):
    (tmp_path / "alpha.csv").write_text("date,username,tweet\n2020-10-25 10:00:00+00:00,ann,good news\n")
    (tmp_path / "capture.csv").write_text("time,user,text\n2020-10-26T10:00:00.5Z,ann,bad news\n2020-10-26T10:00:00.1234567Z,ann,bad day\n")
    out = f"{tmp_path}/out"
    collection.search_daily_sentiment_job(spark, f"{tmp_path}/alpha.csv", *dictionaries, out)
    collection.capture_daily_sentiment_job(spark, f"{tmp_path}/capture.csv", *dictionaries, out)
    written = spark.read.csv(f"{out}/sentiment", sep="\t").collect()
    assert [(r["file_name"], r["_c0"], r["_c1"], r["_c2"]) for r in written] == [("capture", "2020-10-26", "Negative", "2")]


def test_stop_word_lines_keep_their_file(spark, tmp_path, dictionaries):
    lines = tmp_path / "lines"
    lines.mkdir()
    for name in ("007", "7"):
        (lines / name).write_text(f"1/2/2020 the good bridges of {name}\n")
    staged.staged_sentiment_job(spark, str(lines), *dictionaries, f"{tmp_path}/out")
    written = tf.read_text_lines(spark, f"{tmp_path}/out/stopwords_removed").collect()
    assert {r["file_name"] for r in written} == {"007", "7"}

"""The file jobs fed with each other's output, and streams over tables of several part files."""

import datetime
import os

from tidings.functions.dates import parse_date_token
from tidings.plans import collection
from tidings.sources.text_files import write_results
from tidings.streaming import lines, statuses


def test_from_landed_statuses_to_weights_through_files(spark, tmp_path):
    at = datetime.datetime(2020, 10, 25, 9, 30, 0, 123456)
    # Made-up posts of two topics; "good" is in one period document of each.
    texts = {
        1: "@Alpha good news today\rreally", 2: "@alpha bad weather", 3: "@beta good good bridge", 4: "@beta\nquiet",
    }
    rows = [(i, at, at, (i, f"user{i}"), t, "en", None) for i, t in texts.items()]
    landed = spark.createDataFrame(rows, statuses.STATUS_SCHEMA)
    window = datetime.date(2020, 10, 1), datetime.date(2020, 11, 1)
    keywords = [(1, "alpha", "@alpha", "search", *window, None), (2, "beta", "@beta", "search", *window, 10)]
    schema = "keyword_id int, topic string, keyword string, mode string, since date, until date, max_posts int"
    collection.collect_search_job(spark, landed, spark.createDataFrame(keywords, schema), f"{tmp_path}/csv")
    for name, text in {"lemmas": "bridges bridge", "stops": "the", "lexicon": "good\t3\nbad\t-3"}.items():
        (tmp_path / name).write_text(text + "\n")
    dictionaries = [str(tmp_path / n) for n in ("lemmas", "stops", "lexicon")]
    out = f"{tmp_path}/out"
    collection.search_period_keywords_job(spark, f"{tmp_path}/csv", *dictionaries, out)
    assert {n for n in os.listdir(f"{out}/prepared/lines") if n[0] not in "._"} == {"alpha.csv", "beta.csv"}  # a text file each
    daily = spark.read.csv(f"{out}/sentiment", sep="\t").collect()
    assert sum(int(r[2]) for r in daily) == 4
    weights = {(r.file_name, r._c1): float(r._c2) for r in spark.read.csv(f"{out}/tfidf", sep="\t").collect()}
    # tf * ln(15): "good" is one of six words of the one file and two of four of the other.
    assert round(weights["alpha.csv", "good"], 3) == 0.451 and round(weights["beta.csv", "good"], 3) == 1.354


def test_streams_read_folder_tables_as_they_read_files(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("statuses", "dated_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("tracked_keywords", "stopwords", "lemma_lines", "lexicon"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (statuses.run_stream_posts, statuses.run_capture_stream, lines.run_stream_bucket_word_counts):
        one, many = query(spark, source), query(spark, str(tmp_path))
        assert one.count() > 0 and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_date_tokens_of_another_form_are_not_dates(spark):
    tokens = ["010/25/2020", "10/25/+12020", "10/25/2020", "1/2/20", "2020-10-25", "2020-10-25\n"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    assert [r[0] is not None for r in df.select(parse_date_token("t")).collect()] == [False, False, True, True, True, False]


def test_results_with_line_breaks_stay_one_row(spark, tmp_path):
    write_results(spark.createDataFrame([("a\nb\tc", 1), ("", 2)], "t string, n int"), f"{tmp_path}/r")
    assert sorted(r[0] for r in spark.read.text(f"{tmp_path}/r").collect()) == ["\t2", "a b c\t1"]

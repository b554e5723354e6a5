"""Jobs that bring collections together: both collectors' posts in one table, and the whole way from statuses to keywords.

``run_*`` functions take ``(spark, base_dir)`` and read the tables under ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import flatten_newlines
from tidings.operators import posts as po
from tidings.plans import collection as co
from tidings.session import fresh_folder, stored
from tidings.sources import csv_posts as cp
from tidings.sources import text_files as tf
from tidings.sources.single_files import write_named_files
from tidings.sources.tables import read_table, spread

# ---------------------------------------------------------------- both collectors


def collected_posts(search: DataFrame, stream: DataFrame, tracked: DataFrame | po.Keywords) -> DataFrame:
    """Typed posts of both collectors as ``(collector, post_id, topics, ts, author, text, reason)``.

    A search post has its file's topic, a stream post every topic with a track
    keyword in its text. ``reason`` says why a post can't be used, null if it can.
    """
    flat = flatten_newlines("text")
    reason = F.when(F.col("ts").isNull(), "no time").when(F.col("text").isNull(), "no text").when(flat == "", "blank text")
    columns = ["post_id", "topics", "ts", "author", "text", reason.alias("reason")]
    searched = search.withColumn("topics", F.array("topic")).select(F.lit("search").alias("collector"), *columns)
    streamed = stream.withColumn("topics", po.topics_named("text", tracked)).select(F.lit("stream").alias("collector"), *columns)
    return searched.unionByName(streamed)


def merge_collections(collected: DataFrame) -> DataFrame:
    """``(topic, ts, author, text, n_search, n_stream)``: each usable post once, with its rows from each collector.

    Posts are the same if topic, time, author and text are equal exactly, nulls
    included. A stream post without a topic has the null topic.
    """
    usable = collected.where("reason is null").select("collector", F.explode_outer("topics").alias("topic"), "ts", "author", "text")
    return usable.groupBy("topic", "ts", "author", "text").agg(
        F.count_if(F.col("collector") == "search").alias("n_search"), F.count_if(F.col("collector") == "stream").alias("n_stream")
    )


def run_merge_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything that both collectors gathered, each post once."""
    keywords = po.Keywords(read_table(spark, base_dir, "tracked_keywords"))
    return merge_collections(collected_posts(co.run_read_search_csv(spark, base_dir), co.run_read_stream_csv(spark, base_dir), keywords))


def merge_collections_job(spark: SparkSession, search_path: str, stream_path: str, tracked: DataFrame, output_dir: str) -> None:
    """Merge the CSV files of both collectors.

    Writes ``posts``, a CSV dataset with a folder for each topic, and ``unusable``, the rows
    left out (collector, reason, author, text), replacing earlier output.
    """
    search, stream = cp.read_posts_csv(spark, search_path, cp.SEARCH), cp.read_posts_csv(spark, stream_path, cp.STREAM)
    collected = stored(collected_posts(search, stream, tracked), "collected-posts")
    merged = merge_collections(collected)
    merged.write.mode("overwrite").options(**cp.WRITE_OPTIONS).partitionBy("topic").csv(f"{output_dir}/posts")
    left_out = collected.where("reason is not null").select("collector", "reason", "author", "text")
    left_out.write.mode("overwrite").options(**cp.WRITE_OPTIONS).csv(f"{output_dir}/unusable")


# ---------------------------------------------------------------- from statuses to keywords


def search_to_keywords_job(
    spark: SparkSession, statuses: DataFrame, tracked: DataFrame, lemma_path: str, stopwords_path: str, lexicon_path: str, output_dir: str
) -> None:
    """From landed statuses to each topic's characteristic words, every step reading the files of the one before.

    Writes under ``output_dir``, replacing earlier output: ``collected``, a CSV file for each
    topic, rows by search keyword and newest first; then all that
    :func:`~tidings.plans.collection.search_period_keywords_job` makes of these: ``prepared`` lines, ``preprocessed`` lines,
    daily ``sentiment``, ``wordcount`` and ``tfidf``. A failing step raises.
    """
    found = co.collected_search(statuses, tracked)
    newest = found.withColumns({"file": F.concat("topic", F.lit(".csv")), "age": -F.unix_micros("date"), "older": -F.col("status_id")})
    layout = cp.LAYOUT_COLUMNS[cp.SEARCH]
    folder = f"{output_dir}/collected"
    write_named_files(newest, folder, "file", cp.csv_line(*layout), ["keyword_id", "age", "older"], head=",".join(layout))
    co.search_period_keywords_job(spark, folder, lemma_path, stopwords_path, lexicon_path, output_dir)


def read_keywords(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(topic, doc, word, n, tfidf)`` from the files that :func:`search_to_keywords_job` wrote."""
    counts = tf.read_term_counts(spark, f"{output_dir}/wordcount", doc_type="int")
    weights = tf.read_term_counts(spark, f"{output_dir}/tfidf", doc_type="int", value="tfidf double")
    topic = F.regexp_replace("file_name", r"\.csv$", "").alias("topic")
    return counts.join(weights, ["file_name", "doc", "word"]).select(topic, "doc", "word", "n", "tfidf")


def run_search_to_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic's words per period of the month, by way of the files of every step."""
    folder = fresh_folder(spark, "search-to-keywords")
    lines = {"lemma_lines": F.col("line"), "stopwords": F.col("word"), "lexicon": F.concat_ws("\t", "term", "score")}
    for table, line in lines.items():
        rows = read_table(spark, base_dir, table).withColumn("file", F.lit(f"{table}.txt"))
        write_named_files(rows, f"{folder}/{table}", "file", line, ["line_no"])
    statuses, tracked = spread(read_table(spark, base_dir, "statuses")), read_table(spark, base_dir, "tracked_keywords")
    dictionaries = [f"{folder}/{table}/{table}.txt" for table in lines]
    search_to_keywords_job(spark, statuses, tracked, *dictionaries, f"{folder}/run")
    return read_keywords(spark, f"{folder}/run")

"""From collected posts to dated lines and topic reports.

Three inputs feed the analysis:

* ``statuses`` -- status records landed from the live feed (nested author and
  retweet structs, redeliveries, late arrivals);
* ``search_rows`` -- rows of the search collector's CSV files (``date,
  username, tweet``; one file per topic, headers repeated inside files);
* ``stream_rows`` -- rows of the stream collector's CSV file (``time, user,
  text``).

The jobs here select tracked posts, deduplicate them, flatten their text and
write dated lines, or go straight on to daily sentiment and period keywords
per topic.  ``run_*`` functions take ``(spark, base_dir)`` and read the tables
under ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.dates import dated_line_time, day_bucket, utc_date, utc_day_of_month
from tidings.functions.text import flatten_newlines
from tidings.operators import posts as po
from tidings.operators import preprocess as pp
from tidings.operators import sentiment as sn
from tidings.operators import terms, tfidf
from tidings.operators.rows import keep_where
from tidings.plans import analysis as an
from tidings.session import fresh_folder, materialize
from tidings.sources import csv_posts as cp
from tidings.sources import text_files as tf
from tidings.sources.single_files import write_named_files
from tidings.sources.tables import read_table, spread
from tidings.streaming import sinks
from tidings.streaming import statuses as status_stream

# ---------------------------------------------------------------- CSV rows


def search_posts_from_rows(rows: DataFrame) -> DataFrame:
    """Typed posts ``(post_id, topic, ts, author, text)`` from search-layout rows."""
    return cp.type_search_rows(cp.drop_header_rows(rows, cp.SEARCH))


def stream_posts_from_rows(rows: DataFrame) -> DataFrame:
    """Typed posts ``(post_id, ts, author, text)`` from stream-layout rows."""
    return cp.type_stream_rows(cp.drop_header_rows(rows, cp.STREAM))


def prepare_rows(rows: DataFrame, layout: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Dated lines from collector rows: ``(*by, row_no, value)``.

    Header rows and rows without text go; the lowest ``row_no`` of each exact
    raw text (per ``by`` group) is kept; the text is flattened; rows whose
    time does not parse or whose flattened text is empty go.
    """
    t, _, x = cp.LAYOUT_COLUMNS[layout]
    body = cp.drop_header_rows(rows, layout).filter(F.col(x).isNotNull())
    firsts = po.keep_first(body, [*by, x], ["row_no"])
    ts = cp.parse_post_time(t, optional_utc_suffix=(layout == cp.SEARCH))
    flat = firsts.select(*by, "row_no", ts.alias("_ts"), flatten_newlines(x).alias("_flat"))
    kept = keep_where(flat, lambda r: r["_ts"].isNotNull() & (r["_flat"] != ""))
    return kept.select(*by, "row_no", F.concat(dated_line_time("_ts"), F.lit(" "), "_flat").alias("value"))


def prepared_search_lines(rows: DataFrame) -> DataFrame:
    """``(file_name, row_no, value)``: each search file prepared on its own."""
    return prepare_rows(rows, cp.SEARCH, by=("file_name",)).select("file_name", "row_no", "value")


def prepared_stream_lines(rows: DataFrame) -> DataFrame:
    """``(row_no, value)``: the stream capture prepared as one file."""
    return prepare_rows(rows, cp.STREAM).select("row_no", "value")


def _as_dated_lines(prepared: DataFrame, file_name: str | None = None) -> DataFrame:
    cols = [F.col("row_no").alias("line_no")]
    cols.append(F.col("file_name") if file_name is None else F.lit(file_name).alias("file_name"))
    return prepared.select(*cols, "value")


def _search_rows(spark, base_dir):
    return spread(read_table(spark, base_dir, "search_rows"))


def _stream_rows(spark, base_dir):
    return spread(read_table(spark, base_dir, "stream_rows"))


def run_read_search_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search rows as typed posts with their topic."""
    return search_posts_from_rows(_search_rows(spark, base_dir))


def run_read_stream_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream rows as typed posts."""
    return stream_posts_from_rows(_stream_rows(spark, base_dir))


def run_dedup_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first post (lowest ``post_id``) of each exact raw text within a topic."""
    return po.keep_first(run_read_search_csv(spark, base_dir), ["topic", "text"], ["post_id"])


def run_flatten_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(row_no, text)``: every search row's text with newlines flattened and ends stripped."""
    return _search_rows(spark, base_dir).select("row_no", flatten_newlines("tweet").alias("text"))


def run_drop_blank_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search posts with a time and a non-blank text, unchanged."""
    return po.drop_blank_posts(run_read_search_csv(spark, base_dir))


def run_to_dated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(post_id, topic, value)``: each timed post with text as one dated line."""
    posts = run_read_search_csv(spark, base_dir).filter(F.col("ts").isNotNull() & F.col("text").isNotNull())
    return posts.select("post_id", "topic", po.dated_line().alias("value"))


def run_cap_posts(spark: SparkSession, base_dir: str, n: int = 10_000) -> DataFrame:
    """At most ``n`` newest timed posts per topic (ties: higher ``post_id``)."""
    posts = run_read_search_csv(spark, base_dir).filter(F.col("ts").isNotNull())
    return po.newest_per_group(posts, "topic", n, ts="ts", tiebreak="post_id")


def describe_search_rows(rows: DataFrame) -> DataFrame:
    """Profiles of ``date``, ``username`` and ``tweet`` per file, before and after deduplication."""
    before = cp.drop_header_rows(rows, cp.SEARCH)
    after = po.keep_first(before, ["file_name", "tweet"], ["row_no"])
    staged = before.withColumn("stage", F.lit("before")).unionByName(after.withColumn("stage", F.lit("after")))
    return po.describe_columns(staged, ["date", "username", "tweet"], by=("file_name", "stage"))


def run_describe_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, stage, column, count, unique, top, freq)``."""
    return describe_search_rows(_search_rows(spark, base_dir))


def run_prepare_search_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, row_no, value)``: search rows prepared as dated lines."""
    return prepared_search_lines(_search_rows(spark, base_dir))


def run_prepare_stream_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(row_no, value)``: stream rows prepared as dated lines."""
    return prepared_stream_lines(_stream_rows(spark, base_dir))


def run_search_daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, date, label, n)`` from prepared search rows."""
    vocab = an.load_vocabulary(spark, base_dir)
    lines = _as_dated_lines(prepared_search_lines(_search_rows(spark, base_dir)))
    pre = pp.preprocess_dated_lines(lines, vocab)
    return an.daily_sentiment(an.scored_lines(pre, vocab))


def run_search_period_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, doc, word, n, tfidf)`` from prepared search rows, N = 15."""
    vocab = an.load_vocabulary(spark, base_dir, lexicon=False)
    lines = _as_dated_lines(prepared_search_lines(_search_rows(spark, base_dir)))
    counts = an.bucket_word_counts(pp.preprocess_dated_lines(lines, vocab)).filter(F.col("doc").isNotNull())
    weights = tfidf.tfidf(counts, tfidf.FIXED_CORPUS_SIZE, by=("file_name",))
    return weights.select("file_name", "doc", "word", "n", "tfidf")


def run_capture_file_daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(date, label, n)`` from the prepared stream capture."""
    vocab = an.load_vocabulary(spark, base_dir)
    lines = _as_dated_lines(prepared_stream_lines(_stream_rows(spark, base_dir)), file_name="")
    pre = pp.preprocess_dated_lines(lines, vocab)
    return an.daily_sentiment(an.scored_lines(pre, vocab)).select("date", "label", "n")


def run_append_posts_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search posts appended once to a fresh CSV dataset by topic, then read back."""
    path = fresh_folder(spark, "posts-csv")
    cp.append_posts_csv(run_read_search_csv(spark, base_dir), path)
    return cp.read_appended_posts(spark, path).select("post_id", "topic", "ts", "author", "text")


def prepare_search_job(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Read search CSV files, write one text file of dated lines for each and return the profile.

    Writes ``<output_dir>/lines/<name>``, lines in the order of the CSV file, and
    ``<output_dir>/profile`` (tab-separated), replacing earlier output.
    """
    raw = cp.read_raw_csv(spark, csv_path, cp.SEARCH).withColumn("row_no", F.monotonically_increasing_id())
    lines = prepared_search_lines(raw)
    write_named_files(lines, f"{output_dir}/lines", "file_name", F.col("value"), ["row_no"])
    profile = describe_search_rows(raw)
    tf.write_results(profile, f"{output_dir}/profile")
    return profile


def prepare_stream_job(spark: SparkSession, csv_path: str, output_path: str) -> None:
    """Read the stream capture CSV and write its dated lines as text, replacing earlier output."""
    tf.write_lines(_captured_csv_lines(spark, csv_path).select("value"), output_path)


def _captured_csv_lines(spark: SparkSession, csv_path: str) -> DataFrame:
    raw = cp.read_raw_csv(spark, csv_path, cp.STREAM).withColumn("row_no", F.monotonically_increasing_id())
    return prepared_stream_lines(raw)


def search_daily_sentiment_job(
    spark: SparkSession, csv_path: str, lemma_path: str, stopwords_path: str, lexicon_path: str, output_dir: str
) -> None:
    """From search CSV files to daily sentiment: prepare dated lines, preprocess and count them.

    Writes ``prepared`` (lines and profile) and the results of
    :func:`analyze_posts_job`, each within its file and replacing earlier output.
    """
    prepare_search_job(spark, csv_path, f"{output_dir}/prepared")
    an.analyze_posts_job(spark, f"{output_dir}/prepared/lines", lemma_path, stopwords_path, lexicon_path, output_dir)


def search_period_keywords_job(
    spark: SparkSession, csv_path: str, lemma_path: str, stopwords_path: str, lexicon_path: str, output_dir: str
) -> None:
    """From search CSV files to each file's characteristic words: as the daily job, then ``tfidf`` weights."""
    search_daily_sentiment_job(spark, csv_path, lemma_path, stopwords_path, lexicon_path, output_dir)
    an.tfidf_by_bucket_job(spark, f"{output_dir}/wordcount", f"{output_dir}/tfidf")


def capture_daily_sentiment_job(
    spark: SparkSession, csv_path: str, lemma_path: str, stopwords_path: str, lexicon_path: str, output_dir: str
) -> None:
    """From a stream capture's CSV to daily sentiment; its lines count as one file, ``capture``."""
    lines = _captured_csv_lines(spark, csv_path).withColumn("file_name", F.lit("capture"))
    write_named_files(lines, f"{output_dir}/prepared/lines", "file_name", F.col("value"), ["row_no"])
    an.analyze_posts_job(spark, f"{output_dir}/prepared/lines", lemma_path, stopwords_path, lexicon_path, output_dir)


# ---------------------------------------------------------------- status records


def _statuses(spark, base_dir):
    return spread(read_table(spark, base_dir, "statuses"))


def _keywords(spark, base_dir):
    return po.Keywords(read_table(spark, base_dir, "tracked_keywords"))


def captured(statuses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Records the stream collector keeps: originals mentioning a track keyword."""
    return po.keep_tracked(po.drop_retweets(statuses), tracked)


def run_project_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(status_id, time, user, text)`` for every status record."""
    return po.project_statuses(_statuses(spark, base_dir))


def run_drop_retweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status records without a retweeted status."""
    return po.drop_retweets(_statuses(spark, base_dir))


def run_filter_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(status_id, received_at, topic, text)``: one row per record and matching topic."""
    matched = po.match_topics(_statuses(spark, base_dir), _keywords(spark, base_dir))
    return matched.select("status_id", "received_at", "topic", "text")


def run_search_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(keyword_id, status_id, created_at, text)`` per search keyword row and match."""
    matched = po.match_search_keywords(_statuses(spark, base_dir), _keywords(spark, base_dir))
    return matched.select("keyword_id", "status_id", "created_at", "text")


def run_service_equivalent_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(keyword_id, status_id, created_at, text)`` as a token-based search service selects them."""
    matched = po.search_service_matches(_statuses(spark, base_dir), _keywords(spark, base_dir))
    return matched.select("keyword_id", "status_id", "created_at", "text")


def collected_search(statuses: DataFrame, tracked: DataFrame) -> DataFrame:
    """``(keyword_id, topic, status_id, date, username, tweet)``, capped per keyword row.

    Each status counts once (its earliest arrival), then each search keyword
    row keeps its ``max_posts`` newest matches (ties: higher status id).
    """
    # The cap reads the posts more than once, so ties in arrival are settled down to the time of posting.
    firsts = po.keep_first(statuses, ["status_id"], [*po.ARRIVAL_ORDER, "created_at"])
    matched = po.match_search_keywords(firsts, tracked)
    capped = po.newest_per_group(matched, "keyword_id", F.col("max_posts"), ts="created_at", tiebreak="status_id")
    return capped.select(
        "keyword_id",
        "topic",
        "status_id",
        F.col("created_at").alias("date"),
        F.col("user.screen_name").alias("username"),
        F.col("text").alias("tweet"),
    )


def run_collect_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The capped search collection per keyword row."""
    return collected_search(_statuses(spark, base_dir), _keywords(spark, base_dir))


def collect_search_job(spark: SparkSession, statuses: DataFrame, tracked: DataFrame, output_path: str) -> None:
    """Append one collection run to a CSV dataset by topic (``date, username, tweet``)."""
    rows = collected_search(statuses, tracked).select("topic", "date", "username", "tweet")
    cp.append_posts_csv(rows, output_path)


def topic_posts(statuses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Captured originals, each status once, per matching topic, first of each raw text.

    ``(topic, status_id, created_at, author, flat)`` with the flattened text;
    posts whose text flattens to nothing are dropped.
    """
    firsts = po.keep_first(captured(statuses, tracked), ["status_id"], po.ARRIVAL_ORDER)
    per_topic = po.match_topics(firsts, tracked)
    unique_text = po.keep_first(per_topic, ["topic", "text"], ["created_at", "status_id"])
    flat = unique_text.select(
        "topic", "status_id", "created_at", F.col("user.id").alias("author_id"), flatten_newlines("text").alias("flat")
    )
    return keep_where(flat, lambda r: r["flat"] != "")


def topic_tokens(statuses: DataFrame, tracked: DataFrame, vocab: pp.Vocabulary) -> DataFrame:
    """Topic posts preprocessed from their flattened text, with at least one token."""
    return pp.preprocess(topic_posts(statuses, tracked), vocab, "flat", keys=["topic", "status_id"])


def topic_daily_sentiment(tokens: DataFrame, vocab: pp.Vocabulary) -> DataFrame:
    """``(topic, date, label, n)`` by the truncated mean score and UTC date."""
    scored = pp.score_tokens(tokens, vocab, keys=["topic", "status_id"]).withColumn("n_tokens", F.size("tokens"))
    labelled = sn.label_by_mean(scored).withColumn("date", utc_date("created_at"))
    return sn.count_by_label(labelled, "topic", "date").select("topic", "date", "label", "n")


def topic_period_keywords(tokens: DataFrame) -> DataFrame:
    """``(topic, doc, word, n, tfidf)`` over the period buckets of each topic, N = 15."""
    bucketed = tokens.withColumn("doc", day_bucket(utc_day_of_month("created_at")))
    counts = terms.count_words(bucketed, "tokens", by=("topic", "doc"))
    return tfidf.tfidf(counts, tfidf.FIXED_CORPUS_SIZE, by=("topic",)).select("topic", "doc", "word", "n", "tfidf")


def run_topic_daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily positive, negative and neutral counts per tracked topic from landed statuses."""
    vocab = an.load_vocabulary(spark, base_dir)
    tokens = topic_tokens(_statuses(spark, base_dir), _keywords(spark, base_dir), vocab)
    return topic_daily_sentiment(tokens, vocab)


def run_topic_period_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Characteristic words per tracked topic and period from landed statuses."""
    vocab = an.load_vocabulary(spark, base_dir, lexicon=False)
    tokens = topic_tokens(_statuses(spark, base_dir), _keywords(spark, base_dir), vocab)
    return topic_period_keywords(tokens)


def run_approx_distinct_authors(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """``(topic, date, approx_authors)``: HyperLogLog++ estimate of distinct author ids.

    The sketch merges map-side, so each task ships one small register set per
    group whatever the number of posts.
    """
    keywords = _keywords(spark, base_dir)
    per_topic = po.match_topics(captured(_statuses(spark, base_dir), keywords), keywords)
    return per_topic.groupBy("topic", utc_date("created_at").alias("date")).agg(
        F.approx_count_distinct("user.id", rsd).cast("double").alias("approx_authors")
    )


def capture_lines(statuses: DataFrame, tracked: DataFrame) -> DataFrame:
    """``(value)``: the captured posts as dated lines, first arrival of each raw text."""
    kept = captured(statuses, tracked).filter(F.col("text").isNotNull() & (F.col("text") != ""))
    firsts = po.keep_first(kept, ["text"], ["received_at", "status_id"])
    flat = keep_where(firsts.select("created_at", flatten_newlines("text").alias("_flat")), lambda r: r["_flat"] != "")
    return flat.select(F.concat(dated_line_time("created_at"), F.lit(" "), "_flat").alias("value"))


def capture_to_dated_lines_job(
    spark: SparkSession, landing_dir: str, tracked: DataFrame, capture_dir: str, checkpoint_dir: str, lines_path: str
) -> None:
    """Capture the landed statuses to CSV as the stream collector does, then write their dated lines.

    The capture runs as a stream over everything landed so far (restartable
    from ``checkpoint_dir``); the dated lines are computed from the landed
    records themselves, whose arrival times fix which copy of a text is first.
    """
    keywords = po.as_keywords(tracked)
    stream = status_stream.read_landing(spark, landing_dir)
    rows = status_stream.capture_rows(stream, keywords)
    sinks.run_to_end(status_stream.start_capture(rows, capture_dir, checkpoint_dir, available_now=True))
    landed = spark.read.schema(status_stream.STATUS_SCHEMA).parquet(landing_dir)
    tf.write_lines(capture_lines(landed, keywords), lines_path)


def run_capture_to_dated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed statuses to the dated lines handed to the analysis."""
    return capture_lines(_statuses(spark, base_dir), _keywords(spark, base_dir))


# ---------------------------------------------------------------- arrival and author profiles

# Delay after which a landed record counts as late.
LATE_AFTER_SECONDS = 3600

# Share of a topic-day's posts from which an author is reported.
AUTHOR_SHARE_THRESHOLD = 0.05


def late_arrivals(statuses: DataFrame, tracked, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """``(topic, date, n, n_late, max_delay_s)`` over tracked original records as they landed.

    Every delivery counts, redeliveries included; ``n_late`` counts records
    landing more than ``late_after`` seconds after they were posted.  A
    streaming daily report must hold its counts open at least ``max_delay_s``.
    """
    keywords = po.as_keywords(tracked)
    per_topic = po.match_topics(captured(statuses, keywords), keywords)
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    return per_topic.groupBy("topic", utc_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(delay > late_after * 1_000_000, True)).alias("n_late"),
        F.max(F.floor(delay / 1_000_000)).cast("long").alias("max_delay_s"),
    )


def author_share(statuses: DataFrame, tracked, threshold: float = AUTHOR_SHARE_THRESHOLD) -> DataFrame:
    """``(topic, date, author_id, author, n, share)`` for authors writing at least ``threshold`` of a topic-day.

    Posts are tracked originals, each status once; an automated account that
    dominates a topic stands out.  Per-author counts are a map-side combined
    aggregate, stored once; the days' totals are summed from them and joined back.
    """
    keywords = po.as_keywords(tracked)
    firsts = po.keep_first(captured(statuses, keywords), ["status_id"], po.ARRIVAL_ORDER)
    per_topic = po.match_topics(firsts, keywords).withColumn("date", utc_date("created_at"))
    by_author = materialize(per_topic.groupBy("topic", "date", F.col("user.id").alias("author_id")).agg(
        F.count(F.lit(1)).alias("n"), F.min("user.screen_name").alias("author")
    ))
    totals = by_author.groupBy("topic", "date").agg(F.sum("n").alias("total"))
    shared = by_author.join(totals, ["topic", "date"]).withColumn("share", F.col("n") / F.col("total"))
    return shared.filter(F.col("share") >= threshold).select("topic", "date", "author_id", "author", "n", "share")


def repeated_text_share(statuses: DataFrame, tracked) -> DataFrame:
    """``(topic, date, n, n_repeat, share)``: tracked original posts per topic and UTC day, and
    how many repeat an exact raw text the topic already had (by posting time, then status id).

    The posts are materialized once, as the day totals and the first-of-text
    counts both read them; first-of-text is a map-side combined ``min_by``,
    so a headline repeated thousands of times costs a row per task.
    """
    keywords = po.as_keywords(tracked)
    firsts = po.keep_first(captured(statuses, keywords), ["status_id"], po.ARRIVAL_ORDER)
    per_topic = materialize(po.match_topics(firsts, keywords).select("topic", "status_id", "created_at", "text"))
    totals = per_topic.groupBy("topic", utc_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    text_firsts = po.keep_first(per_topic, ["topic", "text"], ["created_at", "status_id"])
    new = text_firsts.groupBy("topic", utc_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("_new"))
    out = totals.join(new, ["topic", "date"], "left").withColumn("n_repeat", F.col("n") - F.coalesce("_new", F.lit(0)))
    return out.select("topic", "date", "n", F.col("n_repeat").cast("long"), (F.col("n_repeat") / F.col("n")).alias("share"))


def hourly_volume(statuses: DataFrame, tracked) -> DataFrame:
    """``(topic, hour, posts, authors)``: distinct tracked original posts and their distinct authors per UTC hour of posting."""
    seconds = F.unix_seconds("created_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    return (
        po.match_topics(po.drop_retweets(statuses), tracked)
        .groupBy("topic", hour.alias("hour"))
        .agg(F.count_distinct("status_id").alias("posts"), F.count_distinct("user.id").alias("authors"))
    )


def run_hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and authors per topic and hour, which show when activity peaks."""
    return hourly_volume(_statuses(spark, base_dir), _keywords(spark, base_dir))


def keyword_yield(statuses: DataFrame, tracked: DataFrame) -> DataFrame:
    """``(keyword_id, topic, keyword, records, only_records)`` for every ``track`` keyword, also those without a match.

    ``records`` are the original records a keyword matches, ``only_records``
    those that no other keyword of its topic matches.
    """
    hits = po.match_track_keywords(po.drop_retweets(statuses), tracked)
    counts = hits.groupBy("keyword_id").agg(F.count("*").alias("records"), F.count_if("alone").alias("only_records"))
    listed = tracked.filter(F.col("mode") == "track").select("keyword_id", "topic", "keyword")
    return listed.join(counts, "keyword_id", "left").fillna(0, ["records", "only_records"])


def run_keyword_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each track keyword adds to a capture."""
    return keyword_yield(_statuses(spark, base_dir), read_table(spark, base_dir, "tracked_keywords"))


def run_repeated_text_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each topic-day's tracked posts that repeat an earlier text."""
    return repeated_text_share(_statuses(spark, base_dir), _keywords(spark, base_dir))


def run_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late tracked records land, per topic and day."""
    return late_arrivals(_statuses(spark, base_dir), _keywords(spark, base_dir))


def run_author_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors holding at least 5% of a topic-day's tracked original posts."""
    return author_share(_statuses(spark, base_dir), _keywords(spark, base_dir))

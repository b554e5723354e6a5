"""The main analysis over dated text lines: preprocessing, daily sentiment and period keywords.

A dated line is ``<date> [time] <text>``; everything before the first space
is the date token.  The jobs clean each line, lemmatize it, drop stop words
and short tokens, then either score and label it (daily sentiment) or count
its tokens per period of the month (bucket word counts and TF-IDF).  Each
input file -- one per tracked topic -- is reported separately.

Functions named ``run_*`` take ``(spark, base_dir)`` and read the tables
``dated_lines``, ``lemma_lines``, ``stopwords`` and ``lexicon`` under
``base_dir``; the others are DataFrame -> DataFrame steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.dates import after_date_token, date_token, day_bucket, parse_date_token
from tidings.functions.text import clean_text, clean_text_alnum, join_tokens, letter_words, raw_words
from tidings.operators import preprocess as pp
from tidings.operators import sentiment as sn
from tidings.operators import sketches, terms, tfidf
from tidings.sources import dictionaries as dic
from tidings.sources import text_files as tf
from tidings.sources.tables import read_table, spread

# ---------------------------------------------------------------- steps


def split_dated_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, file_name, date_token, text)``: date token and the rest of each line.

    Only the space character splits; ``text`` is null when there is no space.
    """
    return lines.select(
        "line_no", "file_name", date_token("value").alias("date_token"), after_date_token("value").alias("text")
    )


def with_date_and_bucket(df: DataFrame, token: str = "date_token") -> DataFrame:
    """Add ``date``, ``day`` and the period bucket ``doc`` parsed from the date token."""
    return (
        df.withColumn("date", parse_date_token(token))
        .withColumn("day", F.dayofmonth("date"))
        .withColumn("doc", day_bucket("day"))
    )


def scored_lines(pre: DataFrame, vocab: pp.Vocabulary) -> DataFrame:
    """Preprocessed lines with ``score`` and ``n_tokens``."""
    out = pp.score_tokens(pre, vocab, "tokens", "score", keys=["line_no"])
    return out.withColumn("n_tokens", F.size("tokens").cast("int"))


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """``(file_name, date, label, n)``: lines per file, date and truncated-mean label."""
    labelled = sn.label_by_mean(scored).withColumn("date", parse_date_token("date_token"))
    return sn.count_by_label(labelled, "file_name", "date").select("file_name", "date", "label", "n")


def bucket_word_counts(pre: DataFrame) -> DataFrame:
    """``(file_name, doc, word, n)``: token occurrences per file and period bucket."""
    bucketed = with_date_and_bucket(pre)
    return terms.count_words(bucketed, "tokens", by=("file_name", "doc"))


def tfidf_by_bucket(counts: DataFrame, n_docs: int | None = tfidf.FIXED_CORPUS_SIZE) -> DataFrame:
    """``(file_name, doc, word, tfidf)`` within each file over its period documents.

    Lines without a parsed date (null ``doc``) are left out.
    """
    dated = counts.filter(F.col("doc").isNotNull())
    return tfidf.tfidf(dated, n_docs, by=("file_name",)).select("file_name", "doc", "word", "tfidf")


def preprocessed_line_text(pre: DataFrame) -> DataFrame:
    """``(file_name, line)``: the date token, a space, then the tokens joined by spaces."""
    return pre.select("file_name", join_tokens("tokens", "date_token").alias("line"))


def load_vocabulary(spark: SparkSession, base_dir: str, lexicon: bool = True) -> pp.Vocabulary:
    """The lemma list (multi layout), stop words and, optionally, the lexicon under ``base_dir``."""
    return pp.Vocabulary(
        lemmas=dic.load_lemmas(read_table(spark, base_dir, "lemma_lines"), dic.LAYOUT_MULTI),
        stopwords=dic.load_stopwords(read_table(spark, base_dir, "stopwords")),
        lexicon=dic.load_lexicon(read_table(spark, base_dir, "lexicon")) if lexicon else None,
    )


def _lines(spark, base_dir):
    return spread(read_table(spark, base_dir, "dated_lines"))


def preprocessed_lines(spark: SparkSession, base_dir: str, lexicon: bool = False):
    """Preprocessed dated lines under ``base_dir`` and the vocabulary that made them."""
    vocab = load_vocabulary(spark, base_dir, lexicon)
    return pp.preprocess_dated_lines(_lines(spark, base_dir), vocab), vocab


# ---------------------------------------------------------------- entry points over tables


def run_read_dated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dated line split into its date token and the rest."""
    return split_dated_lines(_lines(spark, base_dir))


def run_clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, cleaned)``: the current cleaning of each whole line."""
    return _lines(spark, base_dir).select("line_no", clean_text("value").alias("cleaned"))


def run_clean_text_alnum(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, cleaned)``: the older cleaning, keeping digits and hyphens."""
    return _lines(spark, base_dir).select("line_no", clean_text_alnum("value").alias("cleaned"))


def run_extract_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, date, day)`` parsed from each line's date token."""
    df = with_date_and_bucket(split_dated_lines(_lines(spark, base_dir)))
    return df.select("line_no", "date", F.col("day").cast("int").alias("day"))


def run_assign_day_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, doc)``: the period of the month of each line."""
    df = with_date_and_bucket(split_dated_lines(_lines(spark, base_dir)))
    return df.select("line_no", F.col("doc").cast("int").alias("doc"))


def run_lemmatize_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, tokens)``: cleaned words with lemmas substituted, possibly empty."""
    vocab = load_vocabulary(spark, base_dir, lexicon=False)
    df = _lines(spark, base_dir).select("line_no", letter_words(clean_text("value")).alias("tokens"))
    return pp.lemmatize(df, vocab, "tokens", keys=["line_no"]).select("line_no", "tokens")


def run_remove_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, tokens)``: lemmatized tokens without stop words, possibly empty."""
    vocab = load_vocabulary(spark, base_dir, lexicon=False)
    df = _lines(spark, base_dir).select("line_no", letter_words(clean_text("value")).alias("tokens"))
    df = pp.lemmatize(df, vocab, "tokens", keys=["line_no"])
    return pp.remove_stopwords(df, vocab, "tokens", keys=["line_no"]).select("line_no", "tokens")


def run_preprocess_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, file_name, date_token, tokens)``: the current preprocessing."""
    pre, _ = preprocessed_lines(spark, base_dir)
    return pre


def run_score_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, score, n_tokens)`` for each preprocessed line."""
    pre, vocab = preprocessed_lines(spark, base_dir, lexicon=True)
    return scored_lines(pre, vocab).select("line_no", "score", "n_tokens")


def run_label_by_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, label)`` by the truncated mean score."""
    pre, vocab = preprocessed_lines(spark, base_dir, lexicon=True)
    return sn.label_by_mean(scored_lines(pre, vocab)).select("line_no", "label")


def run_label_by_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, label)`` by the sign of the summed score."""
    pre, vocab = preprocessed_lines(spark, base_dir, lexicon=True)
    return sn.label_by_sum(scored_lines(pre, vocab)).select("line_no", "label")


def run_daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, date, label, n)``: the daily sentiment report."""
    pre, vocab = preprocessed_lines(spark, base_dir, lexicon=True)
    return daily_sentiment(scored_lines(pre, vocab))


def run_sentiment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, label, n)``: lines per file and summed-score label."""
    pre, vocab = preprocessed_lines(spark, base_dir, lexicon=True)
    labelled = sn.label_by_sum(scored_lines(pre, vocab))
    return sn.count_by_label(labelled, "file_name").select("file_name", "label", "n")


def run_bucket_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, doc, word, n)``: token counts per file and period."""
    pre, _ = preprocessed_lines(spark, base_dir)
    return bucket_word_counts(pre)


def _dated_counts(spark, base_dir):
    return run_bucket_word_counts(spark, base_dir).filter(F.col("doc").isNotNull())


def run_doc_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, doc, doc_size)``: tokens per period document."""
    return tfidf.doc_size(_dated_counts(spark, base_dir), by=("file_name",))


def run_doc_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, word, df)``: period documents of the file holding each word."""
    return tfidf.doc_frequency(_dated_counts(spark, base_dir), by=("file_name",))


def run_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, doc, word, n, doc_size, tf)``."""
    out = tfidf.term_frequency(_dated_counts(spark, base_dir), by=("file_name",))
    return out.select("file_name", "doc", "word", "n", "doc_size", "tf")


def run_inverse_doc_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, word, df, idf)`` with the fixed corpus size."""
    return tfidf.inverse_doc_frequency(_dated_counts(spark, base_dir), by=("file_name",))


def run_tfidf_by_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, doc, word, tfidf)`` with the fixed corpus size of 15."""
    pre, _ = preprocessed_lines(spark, base_dir)
    return tfidf_by_bucket(bucket_word_counts(pre))


def run_analyze_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main job's headline result: the daily sentiment report."""
    return run_daily_sentiment(spark, base_dir)


def run_distinct_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, line, n)``: identical preprocessed lines collapsed."""
    pre, _ = preprocessed_lines(spark, base_dir)
    return preprocessed_line_text(pre).groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("n"))


def run_top_words_by_topic(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """``(file_name, rank, word, n)``: the k most frequent preprocessed tokens per file."""
    pre, _ = preprocessed_lines(spark, base_dir)
    counts = terms.count_words(pre, "tokens", by=("file_name",))
    return terms.top_k(counts, k, by=("file_name",))


def raw_word_counts(lines: DataFrame) -> DataFrame:
    """``(word, n)`` over uncleaned white-space-separated words of every line."""
    return terms.count_words(lines.select(raw_words("value").alias("w")), "w")


def run_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(word, n)``: raw words over all dated lines, case and punctuation kept."""
    return raw_word_counts(_lines(spark, base_dir))


def run_max_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(word, n)``: the most frequent raw word."""
    return terms.max_word(raw_word_counts(_lines(spark, base_dir)))


def run_top_k_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """``(rank, word, n)``: the k most frequent raw words."""
    return terms.top_k(raw_word_counts(_lines(spark, base_dir)), k)


def run_word_count_by_post(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, word, n)``: each single-space-separated piece counted within its line."""
    pieces = _lines(spark, base_dir).select("line_no", F.filter(F.split("value", " "), lambda w: w != "").alias("w"))
    return terms.count_words(pieces, "w", by=("line_no",))


def run_load_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(term, score)``: one score per exact term, the later line winning."""
    return dic.load_lexicon(read_table(spark, base_dir, "lexicon"))


def run_load_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(word)``: the distinct stop words."""
    return dic.load_stopwords(read_table(spark, base_dir, "stopwords"))


def run_load_lemmas_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(form, lemma)`` in the layout where every field maps to the last."""
    return dic.load_lemmas(read_table(spark, base_dir, "lemma_lines"), dic.LAYOUT_MULTI)


def run_load_lemmas_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(form, lemma)`` in the layout where the first field maps to the second."""
    return dic.load_lemmas(read_table(spark, base_dir, "lemma_lines"), dic.LAYOUT_PAIR)


# ---------------------------------------------------------------- the file-to-file job


def analyze_posts(lines: DataFrame, vocab: pp.Vocabulary) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The main job on ``(line_no, file_name, value)`` lines.

    Returns ``(preprocessed, daily, counts)``: the preprocessed lines, the
    daily sentiment report and the bucket word counts, all from one
    preprocessing of the input.
    """
    pre = pp.preprocess_dated_lines(lines, vocab)
    return pre, daily_sentiment(scored_lines(pre, vocab)), bucket_word_counts(pre)


def analyze_posts_job(
    spark: SparkSession,
    input_path: str,
    lemma_path: str,
    stopwords_path: str,
    lexicon_path: str,
    output_dir: str,
) -> None:
    """Run the main job from text files and write its three results under ``output_dir``.

    Writes, per input file (a ``file_name=<name>`` folder), ``preprocessed``
    (date token and tokens per line), ``sentiment`` (date, label, count;
    tab-separated) and ``wordcount`` (bucket, word, count; tab-separated),
    replacing earlier output.  The preprocessed lines are written first and
    read back, so both reports reuse them without recomputing the cleaning.
    Any failing stage raises.
    """
    vocab = pp.Vocabulary(
        lemmas=dic.load_lemmas(dic.read_lemma_file(spark, lemma_path), dic.LAYOUT_MULTI),
        stopwords=dic.load_stopwords(dic.read_stopwords_file(spark, stopwords_path)),
        lexicon=dic.load_lexicon(dic.read_lexicon_file(spark, lexicon_path)),
    )
    out = output_dir.rstrip("/")
    pre = pp.preprocess_dated_lines(tf.read_text_lines(spark, input_path), vocab)
    pre.write.mode("overwrite").parquet(f"{out}/preprocessed_table")
    pre = spark.read.parquet(f"{out}/preprocessed_table")
    tf.write_lines(preprocessed_line_text(pre), f"{out}/preprocessed", partition_by="file_name")
    daily = daily_sentiment(scored_lines(pre, vocab))
    tf.write_results(daily.select("file_name", "date", "label", "n"), f"{out}/sentiment", partition_by="file_name")
    counts = bucket_word_counts(pre)
    tf.write_results(counts.select("file_name", "doc", "word", "n"), f"{out}/wordcount", partition_by="file_name")


def tfidf_by_bucket_job(spark: SparkSession, counts_path: str, output_dir: str, n_docs: int | None = 15) -> None:
    """Weight bucket word counts read as tab-separated ``doc, word, n`` triples; write the weights.

    Counts written by ``file_name`` are weighted, and their weights written, within each file.
    """
    counts = tf.read_term_counts(spark, counts_path, doc_type="int")
    if "file_name" in counts.columns:
        weights = tfidf_by_bucket(counts, n_docs)
        tf.write_results(weights.select("file_name", "doc", "word", "tfidf"), output_dir, partition_by="file_name")
    else:
        weights = tfidf_by_bucket(counts.withColumn("file_name", F.lit("")), n_docs)
        tf.write_results(weights.select("doc", "word", "tfidf"), output_dir)


def run_approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(file_name, word, est_n)``: each file's frequent preprocessed tokens, by sketch."""
    pre, _ = preprocessed_lines(spark, base_dir)
    return sketches.frequent_words(pre, "tokens", by=("file_name",))

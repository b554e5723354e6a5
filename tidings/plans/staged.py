"""The older, step-by-step jobs over dated lines, kept for their different results.

They clean with digits and hyphens kept, split on single spaces (Java-style:
trailing empty pieces dropped, a leading empty piece kept) and apply the
dictionaries piece by piece.  Stop-word removal and lemmatization are
separate jobs here, and the older sentiment job labels lines by the sign of
the summed score and skips stop-word removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import clean_text_alnum, split_on_spaces
from tidings.operators import preprocess as pp
from tidings.operators import sentiment as sn
from tidings.operators.rows import keep_where
from tidings.plans.analysis import load_vocabulary
from tidings.sources import dictionaries as dic
from tidings.sources import text_files as tf
from tidings.sources.tables import read_table, spread


def staged_clean(lines: DataFrame) -> DataFrame:
    """``(line_no, file_name, line, pieces)``: the older cleaning of each whole line."""
    cleaned = clean_text_alnum("value")
    return lines.select("line_no", "file_name", cleaned.alias("line")).withColumn("pieces", split_on_spaces("line"))


def staged_preprocess(lines: DataFrame) -> DataFrame:
    """``(line_no, file_name, line)``: cleaned lines, dropping those of exactly one piece.

    A line of only punctuation has no pieces and stays.
    """
    return keep_where(staged_clean(lines), lambda r: F.size(r["pieces"]) != 1).select("line_no", "file_name", "line")


def stop_word_job(cleaned: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``(file_name, line)``: stop words and pieces under 2 characters removed, lines collapsed."""
    vocab = pp.Vocabulary(stopwords=dic.load_stopwords(stopwords))
    df = cleaned.select("line_no", "file_name", split_on_spaces("line").alias("pieces"))
    df = pp.drop_short_tokens(pp.remove_stopwords(df, vocab, "pieces", keys=["line_no"]), 2, "pieces")
    return df.select("file_name", F.array_join("pieces", " ").alias("line")).distinct()


def lemma_job(cleaned: DataFrame, lemmas: DataFrame) -> DataFrame:
    """``(line_no, file_name, line)``: each piece replaced once through a ``(form, lemma)`` map."""
    vocab = pp.Vocabulary(lemmas=lemmas)
    df = cleaned.withColumn("pieces", split_on_spaces("line"))
    df = pp.lemmatize(df, vocab, "pieces", keys=["line_no"])
    return df.select("line_no", "file_name", F.array_join("pieces", " ").alias("line"))


def staged_sentiment(lines: DataFrame, vocab: pp.Vocabulary) -> DataFrame:
    """``(file_name, label, n)``: lines of two or more pieces, lemmatized, scored, labelled by sum."""
    df = keep_where(staged_clean(lines), lambda r: F.size(r["pieces"]) >= 2)
    df = pp.lemmatize(df, vocab, "pieces", keys=["line_no"])
    scored = pp.score_tokens(df, vocab, "pieces", keys=["line_no"])
    return sn.count_by_label(sn.label_by_sum(scored), "file_name").select("file_name", "label", "n")


def unreachable_terms(lexicon: DataFrame, stopwords: DataFrame, lemmas: DataFrame, min_len: int = 3) -> DataFrame:
    """``(term, score, reason)``: lexicon terms no token of the current preprocessing can equal.

    The first failing test names the reason: ``characters`` (not only
    lower-case ASCII letters), ``short``, ``stop word``, then ``lemmatized
    away`` (a lemma form that is not itself the lemma of a letters-only form).
    """
    terms = dic.load_lexicon(lexicon)
    stops = dic.load_stopwords(stopwords).select(F.col("word").alias("term"), F.lit(True).alias("_stop"))
    forms = lemmas.select(F.col("form").alias("term"), F.lit(True).alias("_form")).distinct()
    targets = (
        lemmas.filter(F.col("form").rlike(r"\A[a-z]+\z"))
        .select(F.col("lemma").alias("term"), F.lit(True).alias("_target"))
        .distinct()
    )
    df = terms.join(stops, "term", "left").join(forms, "term", "left").join(targets, "term", "left")
    reason = (
        F.when(~F.col("term").rlike(r"\A[a-z]+\z"), F.lit("characters"))
        .when(F.length("term") < min_len, F.lit("short"))
        .when(F.col("_stop").isNotNull(), F.lit("stop word"))
        .when(F.col("_form").isNotNull() & F.col("_target").isNull(), F.lit("lemmatized away"))
    )
    return df.select("term", "score", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _lines(spark, base_dir):
    return spread(read_table(spark, base_dir, "dated_lines"))


def run_staged_preprocess(spark: SparkSession, base_dir: str) -> DataFrame:
    """The older cleaning job's kept lines."""
    return staged_preprocess(_lines(spark, base_dir))


def run_stop_word_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The older stop-word job over the older cleaning."""
    return stop_word_job(staged_preprocess(_lines(spark, base_dir)), read_table(spark, base_dir, "stopwords"))


def run_lemma_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The older lemma job with the two-column lemma list."""
    lemmas = dic.load_lemmas(read_table(spark, base_dir, "lemma_lines"), dic.LAYOUT_PAIR)
    return lemma_job(staged_preprocess(_lines(spark, base_dir)), lemmas)


def run_staged_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The older sentiment job's label counts per file."""
    return staged_sentiment(_lines(spark, base_dir), load_vocabulary(spark, base_dir))


def run_unreachable_lexicon_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon terms the current preprocessing can never produce, with the reason."""
    lemmas = dic.load_lemmas(read_table(spark, base_dir, "lemma_lines"), dic.LAYOUT_MULTI)
    return unreachable_terms(read_table(spark, base_dir, "lexicon"), read_table(spark, base_dir, "stopwords"), lemmas)


def staged_sentiment_job(
    spark: SparkSession, input_path: str, lemma_path: str, stopwords_path: str, lexicon_path: str, output_dir: str
) -> DataFrame:
    """Run the older jobs from files: cleaned, lemmatized and stop-word lines, then label counts.

    Writes ``cleaned``, ``lemmatized`` and, by ``file_name``, ``stopwords_removed`` as text and
    ``sentiment`` tab-separated under ``output_dir``, replacing earlier output.
    """
    lines = tf.read_text_lines(spark, input_path)
    vocab = pp.Vocabulary(
        lemmas=dic.load_lemmas(dic.read_lemma_file(spark, lemma_path), dic.LAYOUT_MULTI),
        stopwords=dic.load_stopwords(dic.read_stopwords_file(spark, stopwords_path)),
        lexicon=dic.load_lexicon(dic.read_lexicon_file(spark, lexicon_path)),
    )
    out = output_dir.rstrip("/")
    two_piece = keep_where(staged_clean(lines), lambda r: F.size(r["pieces"]) >= 2)
    tf.write_lines(two_piece.select("line"), f"{out}/cleaned")
    lemmatized = pp.lemmatize(two_piece, vocab, "pieces", keys=["line_no"])
    tf.write_lines(lemmatized.select(F.array_join("pieces", " ").alias("line")), f"{out}/lemmatized")
    stops = stop_word_job(staged_preprocess(lines), dic.read_stopwords_file(spark, stopwords_path))
    tf.write_lines(stops.select("file_name", "line"), f"{out}/stopwords_removed", partition_by="file_name")
    counts = staged_sentiment(lines, vocab)
    tf.write_results(counts, f"{out}/sentiment")
    return counts

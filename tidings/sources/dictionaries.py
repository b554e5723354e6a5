"""Sentiment lexicon, stop-word list and lemma list, from tables or text files.

Tables carry an explicit ``line_no`` so that "the later line wins" is a
deterministic aggregate (``max_by(..., line_no)``) rather than a property
of read order.  The file readers number lines themselves by reading each
(small) dictionary file whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import split_on_spaces

LAYOUT_MULTI = "multi"  # form form ... lemma: every field maps to the last one
LAYOUT_PAIR = "pair"  # form lemma: the first field maps to the second


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no INT, line STRING)`` for every line of a small text file.

    The file is read whole so line numbers follow file order; LF and CRLF
    line ends both work.  A final line end does not add an empty line.
    """
    whole = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return whole.select(F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def load_lexicon(lexicon: DataFrame) -> DataFrame:
    """``(term, score)``: one score per exact term, the highest ``line_no`` winning.

    Terms are kept exactly as written (case, inner and trailing spaces,
    hyphens, digits and accents), so some can never match a cleaned token.
    """
    return lexicon.groupBy("term").agg(F.max_by("score", "line_no").cast("int").alias("score"))


def load_stopwords(stopwords: DataFrame) -> DataFrame:
    """``(word)``: the distinct stop words, exactly as written (no trimming or case folding)."""
    return stopwords.select("word").distinct()


def load_lemmas(lemma_lines: DataFrame, layout: str = LAYOUT_MULTI) -> DataFrame:
    """``(form, lemma)`` from ``(line_no, line)`` rows; a later line wins for a form.

    Lines are split on single spaces with trailing empty pieces removed.
    ``multi``: every field but the last maps to the last.  ``pair``: the first
    field maps to the second and further fields are ignored.  Lines with fewer
    than two fields map nothing.
    """
    fields = lemma_lines.select("line_no", split_on_spaces("line").alias("f")).filter(F.size("f") >= 2)
    if layout == LAYOUT_MULTI:
        pairs = fields.select(
            "line_no",
            F.explode(F.slice("f", 1, F.size("f") - 1)).alias("form"),
            F.element_at("f", -1).alias("lemma"),
        )
    elif layout == LAYOUT_PAIR:
        pairs = fields.select("line_no", F.element_at("f", 1).alias("form"), F.element_at("f", 2).alias("lemma"))
    else:
        raise ValueError(f"unknown lemma layout {layout!r}")
    return pairs.groupBy("form").agg(F.max_by("lemma", "line_no").alias("lemma"))


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, term, score)`` from a ``term<TAB>score`` file."""
    lines = numbered_lines(spark, path).filter(F.col("line") != "")
    parts = F.split("line", "\t")
    return lines.select(
        "line_no",
        F.element_at(parts, 1).alias("term"),
        F.try_element_at(parts, F.lit(2)).try_cast("int").alias("score"),
    ).filter(F.col("score").isNotNull())


def read_stopwords_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, word)`` from a one-word-per-line file."""
    return numbered_lines(spark, path).select("line_no", F.col("line").alias("word"))


def read_lemma_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` from a lemma file in either layout."""
    return numbered_lines(spark, path)

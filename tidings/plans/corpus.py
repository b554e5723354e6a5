"""The file-corpus jobs: raw word counts and TF-IDF with one document per file.

The corpus is a directory of text files; each data file is a document and
names starting with ``_`` or ``.`` are markers, not documents.  Words are
the raw white-space-separated pieces, uncleaned, so ``@`` and ``=`` stay
inside words.  Empty files hold no words but still count as documents.

``run_*`` functions read the ``corpus_lines`` table ``(file_name, line_no,
line)`` under ``base_dir``, where an empty file is a single row with
``line_no`` 0 and a null line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import raw_words, split_on_spaces
from tidings.operators import terms, tfidf
from tidings.session import materialize
from tidings.sources import text_files as tf
from tidings.sources.tables import read_table, spread


def documents(corpus: DataFrame) -> DataFrame:
    """``(doc, line)``: lines of data files only, tagged with their document."""
    return corpus.filter(tf.is_data_file("file_name")).select(F.col("file_name").alias("doc"), "line")


def word_count_by_file(corpus: DataFrame) -> DataFrame:
    """``(doc, word, n)``: raw-word occurrences per document; null lines hold no words."""
    docs = documents(corpus).filter(F.col("line").isNotNull())
    return terms.count_words(docs.select("doc", raw_words("line").alias("w")), "w", by=("doc",))


def corpus_size(corpus: DataFrame) -> DataFrame:
    """``(n_docs)``: distinct documents, empty ones included, markers excluded."""
    return documents(corpus).agg(F.countDistinct("doc").cast("long").alias("n_docs"))


def tfidf_by_file(corpus: DataFrame) -> DataFrame:
    """``(doc, word, tfidf)`` with N counted from the corpus (``tf * ln(N / df)``).

    N enters as a scalar subquery, so the plan stays lazy and no join to a
    one-row table is needed.  A word in every document weighs 0.
    """
    counts = word_count_by_file(corpus)
    n_docs = corpus_size(corpus).scalar()
    weights = tfidf.tfidf(counts, n_docs, by=(), doc="doc")
    return weights.select("doc", "word", "tfidf")


def number_in_order(df: DataFrame, major: str, minor: str) -> DataFrame:
    """Add ``pos``: 1-based position in ``(major, minor)`` order, with no gaps.

    The rows are range-partitioned and sorted on ``(major, minor)`` -- Spark
    samples the boundaries, so even one huge document is split over many
    tasks -- and materialized.  Each row's position is then the number of rows
    in earlier partitions (a running sum over one count per partition) plus
    its place inside its own partition.
    """
    ordered = df.repartitionByRange(major, minor).sortWithinPartitions(major, minor)
    numbered = materialize(
        ordered.withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    pos = (F.col("_offset") + F.col("_row") + 1).cast("long").alias("pos")
    return numbered.join(F.broadcast(offsets), "_part").select(*df.columns, pos)


def sorted_tfidf_export(corpus: DataFrame) -> DataFrame:
    """``(pos, doc, word, tfidf)``: the weights numbered in doc, then word order."""
    return number_in_order(tfidf_by_file(corpus), "doc", "word").select("pos", "doc", "word", "tfidf")


def tokenize_lines(corpus: DataFrame) -> DataFrame:
    """``(file_name, line_no, space_tokens, ws_tokens)`` for every non-null line."""
    return corpus.filter(F.col("line").isNotNull()).select(
        "file_name", "line_no", split_on_spaces("line").alias("space_tokens"), raw_words("line").alias("ws_tokens")
    )


def _corpus(spark, base_dir):
    return spread(read_table(spark, base_dir, "corpus_lines"))


def run_tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus lines split on single spaces and on white-space runs."""
    return tokenize_lines(_corpus(spark, base_dir))


def run_word_count_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw-word counts per corpus file."""
    return word_count_by_file(_corpus(spark, base_dir))


def run_corpus_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of documents of the corpus."""
    return corpus_size(_corpus(spark, base_dir))


def run_tfidf_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of raw words per corpus file."""
    return tfidf_by_file(_corpus(spark, base_dir))


def run_sorted_tfidf_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus weights numbered in output order."""
    return sorted_tfidf_export(_corpus(spark, base_dir))


def tfidf_by_file_job(spark: SparkSession, corpus_dir: str, output_path: str) -> None:
    """Weight every file of ``corpus_dir``; write ``doc, word, weight`` sorted, replacing output.

    Documents are listed from the directory itself, so empty files count.
    """
    lines = tf.read_corpus(spark, corpus_dir)
    empty = tf.list_corpus_files(spark, corpus_dir).select("file_name", F.lit(None).cast("string").alias("line"))
    weights = tfidf_by_file(lines.unionByName(empty))
    tf.write_sorted_results(weights, output_path, "doc", "word")

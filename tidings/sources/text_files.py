"""Text-file sources and sinks: dated lines, file corpora, term counts and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.single_files import write_named_files
from tidings.sources.tables import read_with_folders

# Tab-separated output without quoting, so values are written exactly.
_TSV_OPTIONS = {
    "sep": "\t",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_data_file(file_name) -> F.Column:
    """False for marker files: names starting with '_' or '.'."""
    return ~(F.col(file_name).startswith("_") | F.col(file_name).startswith("."))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, file_name, value)`` for every line of the text files under ``path``.

    ``line_no`` is unique per line and stable for the same input files. Lines
    written by ``file_name`` keep that name; others are named for their file.
    Only a line feed ends a line, so carriage returns in posts stay.
    """
    df = read_with_folders(spark.read.option("lineSep", "\n"), "text", path, "value string")
    name = F.col("file_name") if "file_name" in df.columns else F.col("_metadata.file_name")
    return df.select(F.monotonically_increasing_id().alias("line_no"), name.alias("file_name"), "value")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line)`` for every line of every data file of a directory corpus."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def list_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name)`` for every data file under ``path``, empty files included.

    File scans skip zero-length files, so the names come from the source's
    file index instead -- the listing Spark keeps for any file scan -- and
    file contents are never read.  Spark's listing already leaves out names
    starting with ``_`` or ``.``; they are filtered again for other sources.
    """
    names = sorted({p.rstrip("/").rsplit("/", 1)[-1] for p in spark.read.text(path).inputFiles()})
    files = spark.createDataFrame([(n,) for n in names], "file_name string")
    return files.filter(is_data_file("file_name"))


def read_term_counts(spark: SparkSession, path: str, doc_type: str = "string", value: str = "n bigint") -> DataFrame:
    """``(doc, word, n)`` from headerless tab-separated triples (or another ``value``), with ``file_name`` where they were written by it."""
    return read_with_folders(spark.read.options(**_TSV_OPTIONS), "csv", path, f"doc {doc_type}, word string, {value}")


def write_lines(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a string column as text, one value per line, replacing earlier output.

    With ``partition_by`` each value of that column gets its own folder.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def write_results(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write rows as tab-separated values without quoting, replacing earlier output.

    Tabs and line breaks inside values become spaces, so each row stays one line.

    With ``partition_by`` each value of that column gets its own folder.
    """
    text = [name for name, kind in df.dtypes if kind == "string"]
    df = df.withColumns({c: F.translate(c, "\t\n\r", "   ") for c in text})
    writer = df.write.mode("overwrite").options(**_TSV_OPTIONS).option("nullValue", "").option("emptyValue", "")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def write_sorted_results(df: DataFrame, path: str, *order) -> None:
    """Write one tab-separated file, in the given order, replacing earlier output.

    Rows are sorted in parallel; the one task that a single file needs only appends
    the sorted parts. Use :func:`write_results` when several files will do.
    """
    line = F.to_csv(F.struct(*df.columns), _TSV_OPTIONS)
    write_named_files(df.withColumn("_name", F.lit("part-00000.csv")), path, "_name", line, order)

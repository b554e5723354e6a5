"""The Parquet tables an analysis reads, by name, under one base folder.

Each table is one Parquet dataset named ``<name>.parquet``; reading through
``spark.read.parquet`` keeps column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Tables of collected posts and of the dictionaries the jobs apply.
POST_TABLES = ("statuses", "search_rows", "stream_rows", "dated_lines", "corpus_lines")
DICTIONARY_TABLES = ("lexicon", "stopwords", "lemma_lines", "tracked_keywords")


# Declared schemas of the tables the jobs read, so a scan needs no footer
# reads to infer them and types stay fixed whatever files are present.
TABLE_SCHEMAS = {
    "statuses": (
        "status_id bigint, created_at timestamp, received_at timestamp, "
        "user struct<id: bigint, screen_name: string>, text string, lang string, "
        "retweeted_status struct<id: bigint, screen_name: string>"
    ),
    "search_rows": "row_no bigint, file_name string, date string, username string, tweet string",
    "stream_rows": "row_no bigint, time string, user string, text string",
    "dated_lines": "line_no bigint, file_name string, value string",
    "corpus_lines": "file_name string, line_no int, line string",
    "lexicon": "line_no int, term string, score int",
    "stopwords": "line_no int, word string",
    "lemma_lines": "line_no int, line string",
    "tracked_keywords": (
        "keyword_id int, topic string, keyword string, mode string, since date, until date, max_posts int"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``, with its declared schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_with_folders(reader: DataFrameReader, kind: str, path: str, schema: str) -> DataFrame:
    """Files of the declared ``schema``, with a string column for each level of ``column=value`` folders.

    Left to guess, Spark takes folders named ``007`` and ``7`` for one number.
    """
    found = reader.schema(schema).format(kind).load(path)
    folders = found.columns[len(schema.split(",")) :]
    return reader.schema(", ".join([schema, *[f"`{c}` string" for c in folders]])).format(kind).load(path) if folders else found


# A table that arrives in this many splits is large, and is never dealt anew.
LARGE_TABLE_SPLITS = 64


def spread(df: DataFrame) -> DataFrame:
    """Spread the scan of a small table over all cores when it yields fewer partitions than cores.

    A small table stored as one Parquet row group is read by a single task;
    the text work that follows is CPU-bound, so a round-robin repartition of
    the (small) input pays for itself.  A large table is returned unchanged, with
    no shuffle, however many cores the cluster has.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df  # sessions without RDD access (Spark Connect) keep the scan as it is
    if splits >= min(cores, LARGE_TABLE_SPLITS):
        return df
    return df.repartition(cores)

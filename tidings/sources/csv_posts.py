"""Post CSV files in the two collector layouts, read and appended losslessly.

Layouts (column names as the collectors write them):

* ``search``: ``date, username, tweet`` -- one file (or folder) per topic;
* ``stream``: ``time, user, text``.

Files are UTF-8 with a header row and quoted multi-line fields.  Collection
runs that append to a file write the header again, so header rows inside
the data are dropped after reading.  Writing keeps leading and trailing
spaces, quotes, commas, tabs and newlines exactly; reading treats only an
unquoted empty field as null, so null and '' stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.dates import TIMESTAMP_FORMAT, parse_post_time
from tidings.sources.tables import read_with_folders

SEARCH = "search"
STREAM = "stream"

# Raw column names of each layout: (time, author, text).
LAYOUT_COLUMNS = {
    SEARCH: ("date", "username", "tweet"),
    STREAM: ("time", "user", "text"),
}

# A null marker that never occurs in text; an unquoted empty field reads as it.
_NULL_MARK = "\u0001"

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}
READ_OPTIONS = {**_COMMON, "nullValue": _NULL_MARK, "mode": "PERMISSIVE"}
WRITE_OPTIONS = dict(_COMMON)

POSTS_SCHEMA = "post_id bigint, topic string, ts timestamp, author string, text string"


def drop_header_rows(raw: DataFrame, layout: str) -> DataFrame:
    """Drop rows whose three layout columns equal the header names exactly."""
    t, a, x = LAYOUT_COLUMNS[layout]
    is_header = (F.col(t) == t) & (F.col(a) == a) & (F.col(x) == x)
    return raw.filter(~F.coalesce(is_header, F.lit(False)))


def read_raw_csv(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """The CSV rows as strings, with ``file_name``; header rows inside files dropped.

    Multi-line CSV files cannot be split, so each file is read by one task;
    convert large captures to Parquet once and analyse that.
    """
    t, a, x = LAYOUT_COLUMNS[layout]
    raw = read_with_folders(spark.read.options(**READ_OPTIONS), "csv", path, f"`{t}` string, `{a}` string, `{x}` string")
    # A dataset written by topic has a folder, and so a column, for each topic.
    name = F.concat("topic", F.lit(".csv")) if "topic" in raw.columns else F.col("_metadata.file_name")
    raw = raw.withColumn("file_name", name).drop("topic")
    return drop_header_rows(raw, layout)


def type_search_rows(raw: DataFrame, row_no: str = "row_no") -> DataFrame:
    """``posts`` from search-layout rows: ``topic`` is the file name without ``.csv``.

    ``ts`` parses ``yyyy-MM-dd HH:mm:ss`` with an optional ``+00:00`` as UTC,
    null when it does not parse; text is kept unchanged, null included.
    """
    return raw.select(
        F.col(row_no).cast("long").alias("post_id"),
        F.regexp_replace("file_name", r"\.csv$", "").alias("topic"),
        parse_post_time("date").alias("ts"),
        F.col("username").alias("author"),
        F.col("tweet").alias("text"),
    )


def type_stream_rows(raw: DataFrame, row_no: str = "row_no") -> DataFrame:
    """``posts`` (without topic) from stream-layout rows; ``ts`` parses ``yyyy-MM-dd HH:mm:ss``."""
    return raw.select(
        F.col(row_no).cast("long").alias("post_id"),
        parse_post_time("time", optional_utc_suffix=False).alias("ts"),
        F.col("user").alias("author"),
        "text",
    )


def read_posts_csv(spark: SparkSession, path: str, layout: str = SEARCH) -> DataFrame:
    """Typed posts from collector CSV files.

    ``post_id`` numbers rows uniquely and stably for the same files (each
    multi-line file is one partition, read in file order).
    """
    raw = read_raw_csv(spark, path, layout).withColumn("row_no", F.monotonically_increasing_id())
    if layout == SEARCH:
        return type_search_rows(raw)
    return type_stream_rows(raw)


def csv_line(*columns: str) -> Column:
    """The columns as one line of CSV text, as :func:`append_posts_csv` writes them."""
    per_file = ("header", "encoding", "multiLine")
    return F.to_csv(F.struct(*columns), {k: v for k, v in WRITE_OPTIONS.items() if k not in per_file})


def append_posts_csv(posts: DataFrame, path: str, partition_by: str | None = "topic") -> None:
    """Append posts to a CSV dataset (one folder per topic), never overwriting earlier appends."""
    writer = posts.write.mode("append").options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_appended_posts(spark: SparkSession, path: str, schema: str = POSTS_SCHEMA) -> DataFrame:
    """Read a dataset written by :func:`append_posts_csv` back with its declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)

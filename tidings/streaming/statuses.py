"""Streaming jobs over a landing folder of status records.

The collector lands status records as files (Parquet or JSON lines) in a
folder; these jobs follow it with Structured Streaming.  Every job
checkpoints its progress under the shared folder, so a restart resumes
where it stopped without losing or repeating rows, and each equals its
batch counterpart once the whole folder is consumed.

``run_*`` functions follow the ``statuses`` table under ``base_dir`` to its
end and return the sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.dates import utc_date
from tidings.functions.text import flatten_newlines
from tidings.operators import posts as po
from tidings.operators import preprocess as pp
from tidings.operators import sentiment as sn
from tidings.operators.rows import keep_where
from tidings.plans.analysis import load_vocabulary
from tidings.session import fresh_folder
from tidings.sources import csv_posts as cp
from tidings.sources.tables import TABLE_SCHEMAS, read_table, table_path
from tidings.streaming import sinks

STATUS_SCHEMA = TABLE_SCHEMAS["statuses"]

# Run time of a capture before it stops.
CAPTURE_SECONDS = 3600


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: str = STATUS_SCHEMA,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files landing in ``folder``, with a declared schema.

    Files are taken oldest first, so records are processed in arrival order
    across micro-batches.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stream_posts(stream: DataFrame, tracked: DataFrame) -> DataFrame:
    """``(topic, time, user, text)``: tracked originals, one row per matching topic."""
    originals = po.drop_retweets(stream)
    return po.match_topics(originals, tracked).select(
        "topic", F.col("created_at").alias("time"), F.col("user.screen_name").alias("user"), "text"
    )


def capture_rows(stream: DataFrame, tracked: DataFrame) -> DataFrame:
    """``(time, user, text)``: tracked originals, once each, text exactly as received."""
    kept = po.keep_tracked(po.drop_retweets(stream), tracked)
    return kept.select(F.col("created_at").alias("time"), F.col("user.screen_name").alias("user"), "text")


CAPTURE_SCHEMA = "time timestamp, user string, text string"


def start_capture(rows: DataFrame, csv_dir: str, checkpoint_dir: str, available_now: bool = False):
    """Append captured rows to a CSV folder with a header, quoting text unchanged."""
    writer = (
        rows.writeStream.format("csv")
        .options(**cp.WRITE_OPTIONS)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(csv_dir)


def capture_stream(
    stream: DataFrame,
    tracked: DataFrame,
    csv_dir: str,
    checkpoint_dir: str,
    seconds: float = CAPTURE_SECONDS,
) -> None:
    """Capture tracked originals to CSV for ``seconds``, then stop; restartable from the checkpoint."""
    query = start_capture(capture_rows(stream, tracked), csv_dir, checkpoint_dir)
    sinks.run_to_end(query, seconds)


def read_capture(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The committed rows of a capture folder, with their declared types."""
    return spark.read.schema(CAPTURE_SCHEMA).options(**cp.READ_OPTIONS).csv(csv_dir)


# ---------------------------------------------------------------- first arrival of each status

_STATUS_COLUMNS = ["status_id", "created_at", "received_at", "user", "text", "lang", "retweeted_status"]


def first_arrival_updates(stream: DataFrame) -> DataFrame:
    """Update-mode aggregate per ``status_id``: its preferred record and when it was first seen.

    ``first`` is the smallest record in arrival order (earliest
    ``received_at``, then text and language, nulls first) over everything
    seen; ``_first_seen`` and ``_last_seen`` are the timestamps of the
    micro-batches in which the status was first and last seen -- Spark fixes
    ``current_timestamp()`` per micro-batch and replays it on restart.  A
    status is new in a micro-batch exactly when the two are equal, so a sink
    can append each status once.  All of it runs in the JVM; the state per
    status is one record, kept without a watermark, so ``stream`` should hold
    only ``status_id``, the columns of the arrival order and what the sink needs.
    """
    order = [*po.ARRIVAL_ORDER, *(c for c in stream.columns if c not in po.ARRIVAL_ORDER)]
    stamped = stream.withColumn("_batch_ts", F.current_timestamp())
    return stamped.groupBy("status_id").agg(
        F.min(F.struct(*[F.col(c) for c in order])).alias("first"),
        F.min("_batch_ts").alias("_first_seen"),
        F.max("_batch_ts").alias("_last_seen"),
    )


def new_first_arrivals(updates: DataFrame) -> DataFrame:
    """From one micro-batch of :func:`first_arrival_updates`, the statuses first seen in it."""
    new = updates.filter(F.col("_first_seen") == F.col("_last_seen"))
    return new.select("first.*")


def start_dedup(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Append each status's first arrival to a Parquet table, once.

    Each micro-batch writes the statuses first seen in it to its own
    ``epoch=<id>`` folder (overwritten if the batch is retried), so a restart
    from the checkpoint neither loses nor repeats a status.
    """

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        new_first_arrivals(batch).select(*_STATUS_COLUMNS).write.mode("overwrite").parquet(f"{table_dir}/epoch={epoch_id}")

    writer = (
        first_arrival_updates(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir).foreachBatch(write_epoch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_dedup_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The deduplicated status records written by :func:`start_dedup`."""
    return sinks.read_epochs(spark, table_dir, STATUS_SCHEMA).select(*_STATUS_COLUMNS)


# ---------------------------------------------------------------- running daily sentiment


def label_new_posts(firsts: DataFrame, tracked, vocab: pp.Vocabulary) -> DataFrame:
    """``(topic, date, label, n)`` for a batch of first-arrival records of tracked originals."""
    per_topic = po.match_topics(firsts, tracked)
    flat = per_topic.select("topic", "status_id", "created_at", flatten_newlines("text").alias("flat"))
    tokens = pp.preprocess(keep_where(flat, lambda r: r["flat"] != ""), vocab, "flat", keys=["topic", "status_id"])
    scored = pp.score_tokens(tokens, vocab, keys=["topic", "status_id"]).withColumn("n_tokens", F.size("tokens"))
    labelled = sn.label_by_mean(scored).withColumn("date", utc_date("created_at"))
    return sn.count_by_label(labelled, "topic", "date").select("topic", "date", "label", "n")


def start_daily_sentiment(
    stream: DataFrame, tracked, vocab: pp.Vocabulary, output_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Running daily sentiment over tracked originals, each status counted once.

    Every micro-batch labels the statuses first seen in it and writes the
    count increments to ``epoch=<id>`` (idempotent on retry); the running
    counts are the sums over epochs (:func:`running_counts`).
    """
    keywords = po.as_keywords(tracked)
    kept = po.keep_tracked(stream.filter(F.col("retweeted_status").isNull()), keywords)
    kept = kept.select("status_id", "created_at", *po.ARRIVAL_ORDER)

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        label_new_posts(new_first_arrivals(batch), keywords, vocab).write.mode("overwrite").parquet(
            f"{output_dir}/epoch={epoch_id}"
        )

    writer = (
        first_arrival_updates(kept).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir).foreachBatch(write_epoch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


DAILY_COUNTS_SCHEMA = "topic string, date date, label string, n bigint"


def running_counts(spark: SparkSession, output_dir: str, keys: list[str], schema: str = DAILY_COUNTS_SCHEMA) -> DataFrame:
    """The current counts: increments summed over all committed epochs."""
    increments = sinks.read_epochs(spark, output_dir, schema)
    return increments.groupBy(*keys).agg(F.sum("n").cast("long").alias("n"))


# ---------------------------------------------------------------- entry points over the table


def read_table_stream(spark: SparkSession, base_dir: str, name: str, schema: str) -> DataFrame:
    """A stream over table ``name`` of ``base_dir``, be it one Parquet file or a folder of part files."""
    path = table_path(base_dir, name)
    first = spark.read.schema(schema).parquet(path).select("_metadata.file_path").first()
    if first is not None and not first[0].endswith(f"/{name}.parquet"):
        return read_landing(spark, path, schema)
    return read_landing(spark, base_dir, schema, file_glob=f"{name}.parquet")


def _landing(spark, base_dir):
    return read_table_stream(spark, base_dir, "statuses", STATUS_SCHEMA)


def _sink_and_checkpoint(spark, name):
    root = fresh_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def run_stream_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked originals per topic from the status stream, read back from the sink."""
    out, ck = _sink_and_checkpoint(spark, "stream-posts")
    rows = stream_posts(_landing(spark, base_dir), po.Keywords(read_table(spark, base_dir, "tracked_keywords")))
    query = rows.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out)
    sinks.run_to_end(query)
    return spark.read.parquet(out)


def run_capture_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CSV capture of the status stream, read back."""
    out, ck = _sink_and_checkpoint(spark, "capture")
    rows = capture_rows(_landing(spark, base_dir), po.Keywords(read_table(spark, base_dir, "tracked_keywords")))
    sinks.run_to_end(start_capture(rows, out, ck, available_now=True))
    return read_capture(spark, out)


def run_stream_dedup_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrivals of each status from the stream, read back from the table."""
    out, ck = _sink_and_checkpoint(spark, "dedup")
    sinks.run_to_end(start_dedup(_landing(spark, base_dir), out, ck))
    return read_dedup_table(spark, out)


def run_stream_daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running daily sentiment counts per topic over the status stream."""
    out, ck = _sink_and_checkpoint(spark, "daily")
    vocab = load_vocabulary(spark, base_dir)
    keywords = po.Keywords(read_table(spark, base_dir, "tracked_keywords"))
    sinks.run_to_end(start_daily_sentiment(_landing(spark, base_dir), keywords, vocab, out, ck))
    return running_counts(spark, out, ["topic", "date", "label"])

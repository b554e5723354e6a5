"""Running period word counts over dated text lines arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.operators import preprocess as pp
from tidings.plans.analysis import load_vocabulary, with_date_and_bucket
from tidings.session import fresh_folder
from tidings.streaming import sinks
from tidings.streaming.statuses import read_table_stream, running_counts

DATED_LINE_SCHEMA = "line_no bigint, file_name string, value string"


def start_bucket_word_counts(
    lines: DataFrame, vocab: pp.Vocabulary, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Running ``(file_name, doc, word, n)`` over streamed dated lines.

    Every micro-batch is preprocessed and counted as a table of its own, so
    dictionaries of any size can be joined to it, and writes its counts to
    ``epoch=<id>`` (idempotent on retry); the running counts are the sums over epochs.
    """

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        bucketed = with_date_and_bucket(pp.preprocess_dated_lines(batch, vocab))
        words = bucketed.select("file_name", "doc", F.explode("tokens").alias("word"))
        counts = words.groupBy("file_name", "doc", "word").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{output_dir}/epoch={epoch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_epoch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def bucket_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current counts written by :func:`start_bucket_word_counts`."""
    return running_counts(spark, output_dir, ["file_name", "doc", "word"], "file_name string, doc int, word string, n bigint")


def run_stream_bucket_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running bucket word counts after the ``dated_lines`` table is streamed."""
    root = fresh_folder(spark, "bucket-counts")
    vocab = load_vocabulary(spark, base_dir, lexicon=False)
    stream = read_table_stream(spark, base_dir, "dated_lines", DATED_LINE_SCHEMA)
    sinks.run_to_end(start_bucket_word_counts(stream, vocab, f"{root}/out", f"{root}/checkpoint"))
    return bucket_word_counts(spark, f"{root}/out")

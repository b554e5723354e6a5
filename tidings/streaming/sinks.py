"""Restart-safe sinks for streaming jobs.

Each micro-batch writes its rows to its own ``epoch=<id>`` folder, overwriting
that folder if the batch is retried after a failure, so a restart from the
checkpoint never duplicates or loses a row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_epochs(spark: SparkSession, output_dir: str, schema: str | None = None) -> DataFrame:
    """Everything the epochs under ``output_dir`` wrote; empty when no epoch ran yet."""
    try:
        return spark.read.parquet(output_dir)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], f"{schema}, epoch int")


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, or stop it after ``timeout_seconds``."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
    if query.exception() is not None:
        raise query.exception()

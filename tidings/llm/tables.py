"""Staged tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.session import fresh_folder


def saved(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it from there.

    A lost executor re-reads the files instead of recomputing the plan, later
    joins see the real size of the table, and both of their sides get a shuffle
    of their own, which adaptive execution can split at a hot key.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(files: DataFrame) -> DataFrame:
    """Rows that each name a file to read, spread over the cluster; adaptive execution would put them in one task."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism * 4)


def file_system(uri: str):
    """The pyarrow file system and the path in it of a shared folder's URI or absolute path.

    Executors write archives and token files through it, since Spark has no
    writer for binary formats; local, HDFS, S3 and GCS folders are supported.
    """
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if "://" in uri or not uri.startswith("file:") else uri[len("file:"):])


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")

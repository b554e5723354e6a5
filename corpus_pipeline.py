"""Turn the documents table into packed training sequences.

Each stage takes the documents that the stage before it kept, and the folder of
tables for what else it needs. ``run`` writes every stage's result as Parquet
under the shared checkpoint folder and hands it on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.llm import contamination, packing, personal_data, quality, simhash
from tidings.llm.tables import read_documents, saved


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return quality.keep_good(docs, quality.fit_from_tables(docs, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return contamination.drop_contaminated(docs, contamination.read_benchmark(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, capacity=2048)


STAGES = [
    ("quality", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("contamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

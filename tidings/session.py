"""Session helpers: the shared folder for checkpoints, stream sinks and staged tables.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local session with no such setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When it is unset and Spark runs in local mode, a new private folder is
    created and registered as the checkpoint folder; on a cluster an unset
    value is an error, since a machine-local folder would not be shared.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tidings-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run's output or state."""
    return f"{shared_root(spark)}/tidings/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where several aggregates read the same intermediate result: Catalyst
    prunes each branch differently, so without this the whole upstream plan
    (scan, cleaning, lookups, first shuffle) would run once per branch.  The
    checkpoint is reliable -- lost executors re-read it rather than recompute.
    """
    sc = _context(df.sparkSession)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str, *measures: Column) -> DataFrame | tuple[DataFrame, Row]:
    """Write ``df`` once as Parquet under the shared folder and read it from there.

    Like :func:`materialize`, but computed in a single job and with a known size
    for later joins. ``measures`` are aggregates over the rows, taken while they
    are written and returned beside the table.
    """
    path = fresh_folder(df.sparkSession, purpose)
    seen = Observation() if measures else None
    (df.observe(seen, *measures) if seen else df).write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    return (out, Row(**seen.get)) if seen else out

"""Whitening of vectors by a covariance recovered from exact sums of squares.

No product of two different dimensions is ever summed. With the variance of
every dimension and of every sum of two dimensions, polarisation gives the
covariances: var(a + b) - var(a) - var(b) = 2 cov(a, b). The squares are whole
numbers, so their sums are exact however the rows are spread, and the same on
every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.quantized import matrix, quantized
from tidings.llm.tables import saved

OUT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _exact(x: np.ndarray, terms: int) -> np.ndarray:
    """``x`` as Python integers if ``terms`` squares of its sums of two might not fit 64 bits."""
    most = int(np.abs(x).max(initial=0))
    return x if 4 * most * most * max(terms, 1) < 2**63 else x.astype(object)


def squares(fit: DataFrame, centre: np.ndarray) -> dict[tuple[int, int], int]:
    """Sums over ``fit`` of (x_i - c_i + x_j - c_j)^2 for i < j, and of (x_i - c_i)^2 under (i, i).

    Each task adds up its rows first and returns one number for each pair of
    dimensions, so the shuffle does not grow with the rows.
    """
    d = len(centre)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(d - i, object) for i in range(d)]
        for batch in batches:
            y = np.asfortranarray(_exact(matrix(batch.column(0)) - centre, batch.num_rows))
            for i in range(d):
                pairs = y[:, i:] + y[:, i : i + 1]
                pairs[:, 0] = y[:, i]
                totals[i] += (pairs * pairs).sum(0)
        if any(t.any() for t in totals):
            i, j = np.triu_indices(d)
            found = pa.array([Decimal(int(v)) for t in totals for v in t], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), found], ["i", "j", "total"])

    sums = fit.select("x").mapInArrow(add, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return {(r["i"], r["j"]): int(r["total"]) for r in sums.collect()}


def covariance(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of the ``n`` rows of ``fit`` with column sums ``sums``, each entry rounded once.

    Rows are centred on the mean rounded to whole numbers before squaring;
    what rounding left over is taken off exactly afterwards.
    """
    centre = np.array([(2 * int(s) + n) // (2 * n) for s in sums], np.int64)
    rest = [int(s) - n * int(c) for s, c in zip(sums, centre)]
    total = squares(fit, centre)
    d = len(centre)
    own = [n * total.get((i, i), 0) - rest[i] ** 2 for i in range(d)]  # n^2 times the variance
    out = np.zeros((d, d))
    for i in range(d):
        out[i, i] = own[i] / n**2
        for j in range(i + 1, d):
            both = n * total.get((i, j), 0) - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return out


def _identity_error(fit: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> float:
    """Largest difference between the covariance of the whitened ``fit`` and the identity."""
    k = basis.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = (matrix(batch.column(0)) - mean) @ basis
            total += np.vstack([w.T @ w, w.sum(0)])
        places = pa.array(np.arange(total.size), pa.int32())
        yield pa.RecordBatch.from_arrays([places, pa.array(total.ravel())], ["place", "total"])

    sums = fit.select("x").mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.array([r["total"] for r in sums.orderBy("place").collect()]).reshape(k + 1, k) / n
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256.0) -> DataFrame:
    """Project ``vectors`` (vec_id, embedding) on their main components, each scaled to variance 1.

    Vectors are first turned into whole numbers x (see :func:`quantized`, which
    also says which rows are dropped). The mean and covariance are those of the
    distinct x, so copies carry no weight. Returns for each remaining row and
    component, numbered from 1 by falling variance: vec_id, component, n (distinct x),
    deviation (sum of (n * x - sum of x)^2, null if it does not fit a bigint), whitened, explained
    (the component's share of the variance) and identity_error (how far the
    covariance of the whitened x is from the identity). Components without
    variance are left out, so equal vectors alone, or no rows, give no rows.
    Repeated rows and null ids are returned like any other.
    """
    rows = quantized(vectors.select(F.col("vec_id").cast("bigint"), "embedding"), scale)
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    first = fit.first()
    d = len(first["x"]) if first else 0
    counted = fit.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(d)]).first()
    n, sums = counted[0], np.array(counted[1:], np.int64)
    if not n:
        return vectors.sparkSession.createDataFrame([], OUT)
    values, axes = np.linalg.eigh(covariance(fit, n, sums))
    share = values[::-1] / (values.sum() or 1.0)
    k = int((share[:components] > d * np.finfo(float).eps).sum())
    if not k:
        return vectors.sparkSession.createDataFrame([], OUT)
    basis = axes[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])
    mean = sums / n
    error = _identity_error(fit, n, mean, basis)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
            whole = x if d * most * most < 2**63 else x.astype(object)
            deviation = ((whole * n - sums) ** 2).sum(1)
            deviation = pa.array([v if v < 2**63 else None for v in deviation.tolist()], pa.int64())
            place = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(place)),
                    pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                    pa.array(np.full(len(place), n)),
                    deviation.take(pa.array(place)),
                    pa.array(((x - mean) @ basis).ravel()),
                    pa.array(np.tile(share[:k], len(x))),
                    pa.array(np.full(len(place), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select("vec_id", "x").mapInArrow(project, OUT)


def run_whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four main components of all embeddings, whitened."""
    return whiten(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"), components=4)

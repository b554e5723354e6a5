"""Vectors with whole-number components, whose products and sums are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0**40  # components from here on are left out, so that sums over all rows fit a decimal


def quantized(vectors: DataFrame, scale: float = 256.0, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``x``, each component times ``scale`` rounded down to a bigint, in place of ``column``.

    Rows whose vector is null, empty or holds a null, non-finite or huge component
    (2^40 and more after scaling) are dropped, as are those whose length is not the most common
    one, the shorter of two equally common ones.
    """
    scaled = F.transform(F.col(column), lambda c: F.lit(scale) * c.cast("double"))
    fits = F.forall(scaled, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    usable = vectors.where(F.coalesce(fits & (F.size(column) > 0), F.lit(False)))
    most = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable.where(F.size(column) == (most["length"] if most else 0))
    kept = [F.col(c) for c in vectors.columns if c != column]
    return usable.select(*kept, F.transform(scaled, lambda c: F.floor(c)).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """One row for each list of an Arrow column of lists of equal length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

"""Row filters on computed columns that do not recompute them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Callable[[Column], Column]) -> DataFrame:
    """Keep the rows for which ``condition(row)`` holds; ``row`` is a struct of ``df``'s columns.

    A plain ``filter`` on a column derived by an expensive expression (a
    regex cleaning chain, a token lookup) is pushed below the projection that
    computes it -- and below any repartition -- so the expression would run
    again inside the filter, once per reference.  Generating the zero or one
    surviving row from the computed values keeps a single evaluation.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), condition)))


# Rows that are sent to every executor at most.
MAX_BROADCAST_ROWS = 10_000


def broadcast_if_few(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast join if it has few rows, else unchanged.

    For one narrow row per group: a few large groups would skew a shuffle
    join, and a great many would not fit a broadcast.
    """
    few = df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return F.broadcast(df) if few else df

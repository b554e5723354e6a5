"""Approximate aggregates with stated error bounds, for corpora too large to count exactly.

Both sketches merge map-side, so each task ships one bounded-size sketch per
group to the shuffle, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items tracked by the frequent-items sketch; its error is at most about
# 3.5 / (the power of two above items / 0.75) of the group's total, here
# about 0.0002 T.
TRACKED_ITEMS = 10_000


def frequent_words(
    df: DataFrame,
    tokens: str,
    by: Sequence[str],
    report_share: float = 0.01,
    exclude_share: float = 0.005,
    tracked_items: int = TRACKED_ITEMS,
) -> DataFrame:
    """``(*by, word, est_n)``: words holding at least ``report_share`` of their group's tokens.

    Every word with ``n >= report_share * T`` is reported, none with
    ``n < exclude_share * T``, and ``est_n`` lies within the sketch error of
    ``n``.  Words are cut at the midpoint of the two shares, which the
    sketch error (far below half their gap) cannot cross.
    """
    exploded = df.select(*by, F.explode(tokens).alias("word"))
    top = max(1, int(2.0 / (report_share + exclude_share)) + 1)
    cut = (report_share + exclude_share) / 2.0
    sketched = exploded.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(word, {top}, {tracked_items})").alias("_top"),
    )
    items = sketched.select(*by, "_total", F.explode("_top").alias("_it"))
    return items.filter(F.col("_it.count") >= F.lit(cut) * F.col("_total")).select(
        *by, F.col("_it.item").alias("word"), F.col("_it.count").cast("double").alias("est_n")
    )


def approx_distinct(df: DataFrame, value: str, by: Sequence[str], rsd: float = 0.01, out: str = "approx") -> DataFrame:
    """``(*by, out)``: HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))

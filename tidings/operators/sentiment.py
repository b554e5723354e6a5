"""Sentiment labels and counts over scored posts or lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIVE, NEGATIVE, NEUTRAL = "Positive", "Negative", "Neutral"


def _sign_label(x: Column) -> Column:
    return F.when(x > 0, F.lit(POSITIVE)).when(x < 0, F.lit(NEGATIVE)).otherwise(F.lit(NEUTRAL))


def mean_label(score: Column, n_tokens: Column) -> Column:
    """Label by the sign of ``score div (n_tokens + 1)``, truncated toward zero.

    The divisor also counts the line's date token, so a line of n tokens is
    Positive only when score >= n + 1 and Negative only when score <= -(n + 1).
    The divisor is at least 1, so these two comparisons give the sign of the
    truncated quotient exactly, with no division.
    """
    divisor = n_tokens.cast("long") + 1
    return (
        F.when(score >= divisor, F.lit(POSITIVE))
        .when(score <= -divisor, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def label_by_mean(scored: DataFrame, score: str = "score", n_tokens: str = "n_tokens", out: str = "label") -> DataFrame:
    """Add ``out`` from the truncated mean score (see :func:`mean_label`)."""
    return scored.withColumn(out, mean_label(F.col(score), F.col(n_tokens)))


def label_by_sum(scored: DataFrame, score: str = "score", out: str = "label") -> DataFrame:
    """Add ``out`` from the sign of the summed score, as the older jobs do."""
    return scored.withColumn(out, _sign_label(F.col(score)))


def count_by_label(labelled: DataFrame, *by: str | Column, label: str = "label") -> DataFrame:
    """``(*by, label, n)``: rows per group and label; absent labels get no zero rows.

    A partial aggregate runs before the shuffle, so only one small row per
    task, group and label crosses the network.
    """
    return labelled.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))

"""Word counts, most frequent words and top-k lists.

Counts are ``groupBy(...).count()`` over exploded words, so Spark combines
map-side before the shuffle and a hot word costs one row per task.
Top-k per group never sorts a whole group in one task: a first round keeps
the top k of each (group, word-hash slice), a second round ranks only
those survivors.  Ties are broken by word in code-point order, which is
how Spark compares strings (UTF-8 byte order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash slices per group in the first top-k round.
TOP_K_SLICES = 64


def count_words(df: DataFrame, words: str, by: Sequence[str] = (), word: str = "word") -> DataFrame:
    """``(*by, word, n)``: occurrences of each element of the ``words`` array per group.

    Repeated rows and repeated words count each time.
    """
    exploded = df.select(*by, F.explode(words).alias(word))
    return exploded.groupBy(*by, word).agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int = 10, by: Sequence[str] = (), word: str = "word", n: str = "n") -> DataFrame:
    """``(*by, rank, word, n)``: the k highest counts per group, n descending, ties by word.

    Ranks are 1..k without gaps even when counts are equal; fewer rows when
    a group has fewer words.  Without ``by`` this is a single ordered limit
    (each task keeps its own top k before the merge).
    """
    order = [F.col(n).desc(), F.col(word).asc()]
    if not by:
        top = counts.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        return ranked.select("rank", word, n)
    slice_col = F.pmod(F.xxhash64(F.col(word)), F.lit(TOP_K_SLICES))
    first = (
        counts.withColumn("_slice", slice_col)
        .withColumn("_r", F.row_number().over(Window.partitionBy(*by, "_slice").orderBy(*order)))
        .filter(F.col("_r") <= k)
        .drop("_slice", "_r")
    )
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(*by, "rank", word, n)


def max_word(counts: DataFrame, word: str = "word", n: str = "n") -> DataFrame:
    """``(word, n)``: the most frequent word; a tie goes to the smallest word."""
    return top_k(counts, 1, (), word, n).select(word, n)

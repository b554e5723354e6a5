"""TF-IDF over sparse ``(doc, word, n)`` counts.

``tf = n / doc_size`` and ``idf = ln(N / df)``, unsmoothed (unlike
``pyspark.ml.feature.IDF``, which uses ``ln((N + 1) / (df + 1))``).  Sizes
and document frequencies are aggregates joined back to the counts.  The sizes
are broadcast when there are few documents and joined by a shuffle otherwise.  The
document-frequency aggregate and its join share one shuffle of the counts
on ``(group, word)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.operators.rows import broadcast_if_few
from tidings.session import materialize

# The corpus size fixed by the period-keyword job, kept although at most
# four period documents exist, so every weight stays positive.
FIXED_CORPUS_SIZE = 15


def doc_size(counts: DataFrame, by: Sequence[str] = (), doc: str = "doc", n: str = "n") -> DataFrame:
    """``(*by, doc, doc_size)``: total token count of each document."""
    return counts.groupBy(*by, doc).agg(F.sum(n).cast("long").alias("doc_size"))


def doc_frequency(counts: DataFrame, by: Sequence[str] = (), doc: str = "doc", word: str = "word") -> DataFrame:
    """``(*by, word, df)``: number of documents of the group that contain the word.

    ``counts`` has one row per (group, doc, word), so a plain count suffices.
    """
    return counts.groupBy(*by, word).agg(F.count(F.col(doc)).cast("long").alias("df"))


def term_frequency(
    counts: DataFrame, by: Sequence[str] = (), doc: str = "doc", n: str = "n", reuse: bool = True
) -> DataFrame:
    """Counts with ``doc_size`` and ``tf = n / doc_size`` attached.

    With ``reuse`` the counts are materialized first, as both the sizes and
    the joined rows read them.
    """
    if reuse:
        counts = materialize(counts)
    sizes = broadcast_if_few(doc_size(counts, by, doc, n))
    return counts.join(sizes, [*by, doc]).withColumn("tf", F.col(n) / F.col("doc_size"))


def inverse_doc_frequency(
    counts: DataFrame, n_docs: int | Column = FIXED_CORPUS_SIZE, by: Sequence[str] = (), doc: str = "doc", word: str = "word"
) -> DataFrame:
    """``(*by, word, df, idf)`` with ``idf = ln(n_docs / df)``."""
    dfs = doc_frequency(counts, by, doc, word)
    n_col = n_docs if isinstance(n_docs, Column) else F.lit(float(n_docs))
    return dfs.withColumn("idf", F.log(n_col.cast("double") / F.col("df")))


def tfidf(
    counts: DataFrame,
    n_docs: int | Column | None = FIXED_CORPUS_SIZE,
    by: Sequence[str] = (),
    doc: str = "doc",
    word: str = "word",
    n: str = "n",
) -> DataFrame:
    """Counts with ``doc_size``, ``df``, ``tf`` and ``tfidf = tf * ln(N / df)``.

    ``n_docs=None`` counts the group's documents instead of fixing N.  The
    counts are materialized once, since sizes, frequencies and the weighted
    rows all read them.
    """
    counts = materialize(counts)
    if n_docs is None:
        per_group = counts.groupBy(*by).agg(F.countDistinct(doc).alias("_n_docs"))
        idf = inverse_doc_frequency(counts, F.lit(1.0), by, doc, word).drop("idf")
        idf = idf.join(per_group, list(by)) if by else idf.withColumn("_n_docs", per_group.scalar())
        idf = idf.withColumn("idf", F.log(F.col("_n_docs").cast("double") / F.col("df"))).drop("_n_docs")
    else:
        idf = inverse_doc_frequency(counts, n_docs, by, doc, word)
    weighted = term_frequency(counts, by, doc, n, reuse=False).join(idf, [*by, word])
    return weighted.withColumn("tfidf", F.col("tf") * F.col("idf"))

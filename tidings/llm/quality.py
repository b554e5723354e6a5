"""Document quality by the vote of labelled neighbours in a latent-semantic space.

A document's terms are the pairs of adjacent character classes in its text
(letter cases, digits, white space, each punctuation mark), its repeated words
and its repeated lines: marks of markup debris, shouting, tables and loops that
do not depend on a language's words.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.tables import read_documents

CLASSES = 64
TERMS = CLASSES * CLASSES + 4
_LOWER, _UPPER, _DIGIT, _SPACE, _LINE, _MARK = range(6)
_CLASS_OF = bytes(
    _UPPER if chr(b) in string.ascii_uppercase
    else _DIGIT if chr(b) in string.digits
    else _LINE if b in (10, 13)
    else _SPACE if b <= 32
    else _MARK + string.punctuation.index(chr(b)) if chr(b) in string.punctuation
    else _LOWER
    for b in range(256)
)


def terms(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a text and their weights before the inverse document frequency.

    Weights are square roots of shares, so a long text weighs as a short one.
    """
    text = text or b""
    words = text.split()
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    classes = np.frombuffer(text.translate(_CLASS_OF), np.uint8)
    pairs = np.bincount(classes[:-1].astype(np.uint16) * CLASSES + classes[1:], minlength=CLASSES * CLASSES)
    same = sum(map(eq, words, words[1:]))
    lines = text.split(b"\n")
    once = len(set(lines)) / len(lines)
    share = np.append(pairs / max(1, len(text) - 1), [same / len(words), 1 - same / len(words), 1 - once, once])
    found = np.flatnonzero(share)
    return found, np.sqrt(share[found]).astype(np.float32)


@dataclass
class NeighbourVote:
    """Labelled documents in the latent space. Its size is set by the number of examples, not by the corpus."""

    axes: np.ndarray  # inverse document frequency times the latent axes, one row a term
    examples: np.ndarray  # unit vectors of the labelled documents
    labels: np.ndarray
    neighbours: int

    def place(self, texts) -> np.ndarray:
        """Unit vectors of texts; zero for a text without words."""
        out = np.zeros((len(texts), self.axes.shape[1]), np.float32)
        for row, text in zip(out, texts):
            found, weight = terms(text)
            row += weight @ self.axes[found]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)

    def score(self, texts) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, each weighted by its cosine to the eighth."""
        scores = []
        for start in range(0, len(texts), 1024):
            cosine = self.place(texts[start : start + 1024]) @ self.examples.T
            near = np.argpartition(cosine, -self.neighbours, axis=1)[:, -self.neighbours :]
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(np.float64) ** 8
            scores.append((weight * self.labels[near]).sum(1) / np.maximum(weight.sum(1), 1e-300))
        return np.clip(np.concatenate(scores), 0, 1) if scores else np.empty(0)


def latent_axes(matrix: np.ndarray, size: int, seed: int = 11) -> np.ndarray:
    """Leading right singular vectors of ``matrix``, by randomised range finding."""
    draw = np.random.default_rng(seed).standard_normal((matrix.shape[1], size + 10)).astype(np.float32)
    for _ in range(4):
        draw = np.linalg.qr(matrix.T @ (matrix @ draw))[0]
    _, _, axes = np.linalg.svd(matrix @ draw, full_matrices=False)
    return (draw @ axes.T)[:, :size]


def fit_quality(
    docs: DataFrame, labels: DataFrame, examples: int = 4096, dimensions: int = 48, neighbours: int = 15
) -> NeighbourVote:
    """Fit on at most ``examples`` documents of ``docs`` with a ``quality`` of 0 or 1 in ``labels``, half of each if possible.

    They are drawn by a hash of doc_id before any text is read. Only the text is an input.
    """

    @F.pandas_udf("struct<term: array<int>, weight: array<float>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [terms(t) for t in texts]
        return pd.DataFrame({"term": [f[0] for f in found], "weight": [f[1] for f in found]})

    known = labels.select("doc_id", "quality").distinct().join(docs.select("doc_id").distinct(), "doc_id")
    good, bad = (
        known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples // 2) for label in (1, 0)
    )
    drawn = docs.select("doc_id", "text").join(F.broadcast(good.union(bad)), "doc_id")
    rows = drawn.select(of(F.col("text").cast("binary")).alias("t"), "quality").collect()
    rows = [r for r in rows if r[0].term]
    if not rows:
        return NeighbourVote(np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.zeros(1), 1)
    matrix = np.zeros((len(rows), TERMS), np.float32)
    for row, (t, _) in zip(matrix, rows):
        row[t.term] = t.weight
    rarity = np.log((1 + len(rows)) / (1 + (matrix > 0).sum(0))).astype(np.float32) + 1
    matrix *= rarity
    axes = latent_axes(matrix, min(dimensions, len(rows)))
    placed = matrix @ axes
    placed /= np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-12)
    return NeighbourVote(rarity[:, None] * axes, placed, np.array([y for _, y in rows], float), min(neighbours, len(rows)))


def quality_of(model: NeighbourVote, text: str = "text") -> Column:
    """Score from 0 to 1 of a whole text, higher for better text.

    A null text or one without words has no neighbours and scores 0.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.to_list()), dtype="float64")

    return score.asNondeterministic()(F.col(text).cast("binary"))


def with_quality(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """``docs`` with a ``score`` of its ``text`` (see :func:`quality_of`), in place of any column of that name."""
    return docs.withColumn("score", quality_of(model))


def keep_good(docs: DataFrame, model: NeighbourVote, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more; all of them if the model has seen no good document to compare with."""
    return docs.where(quality_of(model) >= least) if model.labels.any() else docs


def label_fold(doc_id: str = "doc_id"):
    """The fold, 0 to 2, of a document; labels of fold 1 are never learnt from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3))


def fit_from_tables(docs: DataFrame, labels: DataFrame) -> NeighbourVote:
    """Fit on the labelled documents outside the held-out fold."""
    return fit_quality(docs, labels.where(label_fold() != 1))


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document, learning from the labels outside the held-out fold."""
    docs = read_documents(spark, base_dir)
    model = fit_from_tables(docs, spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet"))
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (label_fold() == 1).alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )

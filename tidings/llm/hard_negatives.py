"""Hard negatives for contrastive training, searched in an R-tree.

An anchor's positives are its nearest rows of the same label. Rows of other
labels that score nearly as high as a positive, but not so high that they are
probably positives with a wrong label, teach a model most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.quantized import matrix, quantized
from tidings.llm.rtree import Queries, Tree, write_tree
from tidings.llm.tables import saved

BLOCK = 128  # anchors that search the tree together
OUT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _mine(tree: Tree, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, positives: int, negatives: int, window: tuple) -> list:
    """The columns of :func:`hard_negatives` for one block of anchors."""
    anywhere = np.full(len(ids), np.inf)
    anchor, positive, score = tree.search(Queries(x, labels, ids, -anywhere, anywhere, True), positives)
    score = score.astype(np.int64)
    least, most = -(-window[0] * score // 100), window[1] * score // 100
    pair, negative, found = tree.search(Queries(x[anchor], labels[anchor], ids[anchor], least, most, False), negatives)
    rank = np.arange(len(pair)) - np.searchsorted(pair, pair) + 1
    return [ids[anchor[pair]], positive[pair], rank.astype(np.int32), negative, score[pair], found.astype(np.int64)]


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: float = 256.0
) -> DataFrame:
    """The hardest negatives of each anchor and positive among ``vectors`` (vec_id, label, embedding).

    Scores are inner products of the vectors in whole numbers (see
    :func:`~tidings.llm.quantized.quantized`); higher scores come first, ties go to the smaller id.
    Anchors are the rows that meet the condition ``anchors``. For each anchor and each of
    its first ``positives`` other rows of the same label, the first ``negatives``
    rows of other labels are returned whose score lies within ``window`` percent of
    the positive's, with their rank from 1. Fewer rows than asked for are returned whole.

    Rows without an id, a label or a usable vector take no part, nor do vectors
    with a squared length of 2^48 or more after scaling. Of rows that share an id
    the one with the smallest label, then vector, counts.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding")
    rows = quantized(vectors.where("vec_id is not null and label is not null"), scale)
    short = F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c) < 2.0**48
    rows = rows.where(short).groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row"))
    rows = saved(rows.select("vec_id", "row.label", "row.x"), "labelled-vectors")
    folder = write_tree(rows)
    asked = rows.where(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree(folder)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                found = _mine(tree, ids, labels, matrix(part.column(2)), positives, negatives, window)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], [c.split()[0] for c in OUT.split(", ")])

    return asked.repartition(-(-asked.count() // BLOCK) or 1).mapInArrow(search, OUT)

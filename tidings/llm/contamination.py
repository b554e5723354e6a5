"""Benchmark passages in documents, by latent semantic retrieval.

Passages of every document and the benchmark items are compared in the latent
space of their TF-IDF vectors. Pairs with a high cosine are then checked word
by word: the item must be mostly a subsequence of the passage, and the passage
must hold the item's answer, here its rarest words. This finds paraphrases that
drop, add or move words as well as verbatim copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.tables import read_documents, saved

WINDOWS = (16, 32, 64, 128)  # passage lengths in words; an item is sought in passages near its own length
ITEMS_AT_ONCE = 20_000
_WORD = re.compile(r"[^\W_]+")
MATCH_SCHEMA = "doc_id bigint, item_id bigint, cosine double, common double"


def words_of(text: str | None) -> list[str]:
    """Lower-cased words without punctuation, so that copies with other marks have the same words."""
    return _WORD.findall((text or "").lower().replace("'", "").replace("\u2019", ""))


@dataclass
class LatentIndex:
    """Benchmark items in the latent space; its size is set by the benchmark, not by the corpus."""

    rarity: np.ndarray  # inverse document frequency over all documents
    axes: np.ndarray  # latent axes, one row a word
    item_ids: np.ndarray
    item_words: list[np.ndarray]
    answers: np.ndarray  # the rarest words of each item

    def place(self, found: list[np.ndarray]) -> np.ndarray:
        out = np.array([(self.rarity[f, None] * self.axes[f]).sum(0) for f in found], np.float32)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def _ids(found: list[str], words: dict[str, int]) -> np.ndarray:
    """The item words of a text by number; -1 for others."""
    return np.fromiter(map(words.get, found, repeat(-1)), np.int32, len(found))


def _held(ids: np.ndarray, words: int) -> np.ndarray:
    """Whether a text holds each of the item words."""
    held = np.zeros(words, bool)
    held[ids[ids >= 0]] = True
    return held


def number_words(docs: DataFrame, words: dict[str, int]) -> DataFrame:
    """(doc_id, ids): the texts as numbers of item words, -1 for other words; texts without item words are left out."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": [_ids(words_of(t), words) for t in batch["text"]]})
            yield out[[bool((ids >= 0).any()) for ids in out["ids"]]]

    return saved(docs.mapInPandas(number, "doc_id bigint, ids array<int>"), "numbered-words")


def document_frequency(numbered: DataFrame, words: int) -> np.ndarray:
    """Number of documents that hold each of the item words, over all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(words, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                total += _held(ids, words)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"word": held, "n": total[held]})

    counted = numbered.select("ids").mapInPandas(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(words, np.int64)
    for row in counted.collect():
        out[row["word"]] = row["n"]
    return out


def _cut(texts: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The item words of ``texts`` and the number of the passage, ``size`` words long, that each stands in."""
    lengths = np.array([len(t) for t in texts])
    passages = -(-lengths // size)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ids = np.concatenate(texts)
    return ids[ids >= 0], (np.repeat(np.cumsum(passages) - passages, lengths) + place // size)[ids >= 0]


def _product(ids: np.ndarray, passage: np.ndarray, weighted: np.ndarray, rows: int = 128) -> np.ndarray:
    """The matrix of word counts by passage, transposed, times itself times ``weighted``."""
    out = np.zeros(weighted.shape)
    ends = np.searchsorted(passage, np.arange(0, passage.max(initial=0) + rows + 1, rows))
    for start, end in zip(ends, ends[1:]):
        if start < end:
            held, column = np.unique(ids[start:end], return_inverse=True)
            counts = np.bincount(passage[start:end] % rows * len(held) + column, minlength=rows * len(held))
            counts = counts.reshape(rows, len(held)).astype(np.float32)
            out[held] += counts.T @ (counts @ weighted[held])
    return out


def _add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for batch in parts:
        for first, sums in zip(batch["first"], batch["sums"]):
            total[first] = total.get(first, 0) + np.frombuffer(sums, np.float32).astype(np.float64)
    yield pd.DataFrame({"first": list(total), "sums": [t.astype(np.float32).tobytes() for t in total.values()]})


def fit_axes(numbered: DataFrame, rarity: np.ndarray, items: list[np.ndarray], size: int) -> np.ndarray:
    """Leading axes of the TF-IDF matrix of passages and items, by distributed randomised SVD.

    The matrix has the 64-word passages of all documents, and the items. Each
    step multiplies it in tasks with a thin matrix. The products have one row
    for each item word and are added up in the cluster, some words at a time.
    """
    basis = np.random.default_rng(5).standard_normal((len(rarity), size + 10))
    for _ in range(3):
        weighted = (rarity[:, None] * basis).astype(np.float32)

        def multiply(batches: Iterator[pd.DataFrame], weighted=weighted) -> Iterator[pd.DataFrame]:
            total = np.zeros(weighted.shape)
            for batch in batches:
                for start in range(0, len(batch), 500):
                    total += _product(*_cut(list(batch["ids"][start : start + 500]), 64), weighted)
            first = np.arange(0, len(total), 512)
            yield pd.DataFrame({"first": first, "sums": [total[f : f + 512].astype(np.float32).tobytes() for f in first]})

        schema = "first int, sums binary"
        parts = numbered.select("ids").mapInPandas(multiply, schema).repartition("first").mapInPandas(_add_up, schema)
        total = _product(*_cut(items, max(map(len, items))), weighted)
        for part in parts.collect():
            total[part["first"] : part["first"] + 512] += np.frombuffer(part["sums"], np.float32).reshape(-1, total.shape[1])
        basis, scale, _ = np.linalg.svd(rarity[:, None] * total, full_matrices=False)
    return basis[:, : min(size, int((scale > 1e-6 * scale[0]).sum()) or 1)].astype(np.float32)


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in passage.tolist():
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _matches(ids: np.ndarray, index: LatentIndex, placed: np.ndarray, sizes: np.ndarray, least: dict) -> Iterator[tuple]:
    """(item, cosine, common) of the items that one document holds."""
    possible = _held(ids, len(index.rarity))[index.answers].mean(1) >= 0.5  # an item whose answer the text lacks is in none of its passages
    if not possible.any():
        return
    known = ids >= 0
    safe = np.where(known, ids, 0)
    weighted = index.axes[safe] * (index.rarity[safe] * known)[:, None]
    sums = np.zeros((len(ids) + 1, weighted.shape[1]), np.float64)
    np.cumsum(weighted, axis=0, out=sums[1:])
    best: dict[int, tuple] = {}
    for window in WINDOWS:
        items = np.flatnonzero((sizes == window) & possible)
        if not len(items):
            continue
        starts = np.arange(0, max(1, len(ids) - window // 2), window // 4)
        passages = (sums[np.minimum(starts + window, len(ids))] - sums[starts]).astype(np.float32)
        passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-12)
        cosine = passages @ placed[items].T
        for at, i in zip(*np.nonzero(cosine >= least["cosine"])):
            item = items[i]
            if item in best and best[item][1] >= 1:
                continue
            words = index.item_words[item]
            start = max(0, starts[at] - len(words) // 2)
            passage = ids[start : starts[at] + window + len(words) // 2]
            around = set(passage.tolist())
            if 2 * sum(w in around for w in index.answers[item].tolist()) < len(index.answers[item]):
                continue
            share = common_words(words, passage) / len(words)
            if share >= least["common"] and share > best.get(item, (0, 0))[1]:
                best[item] = float(cosine[at, i]), share
    yield from ((int(index.item_ids[item]), *found) for item, found in best.items())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    cosine: float = 0.2,
    common: float = 0.8,
    answer_words: int = 5,
    dimensions: int = 96,
) -> DataFrame:
    """(doc_id, item_id, cosine, common) for each document of ``docs`` that holds an item of ``benchmark``.

    ``common`` is the share of the item's words, in order, that the best passage
    holds. Whole texts are searched. Null or empty texts and items match
    nothing; a repeated row is reported as often as it occurs. The benchmark is
    the query set: it is searched in blocks of a fixed number of items.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("trim(text) <> '' and item_id is not null").distinct()
    items = saved(items, "items")
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("text is not null")
    out = docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = [r for r in rows if words_of(r["text"])]
        if rows:
            out = out.union(_search(docs, rows, {"cosine": cosine, "common": common}, answer_words, dimensions))
    return out


def _search(docs: DataFrame, rows: list, least: dict, answer_words: int, dimensions: int) -> DataFrame:
    words: dict[str, int] = {}
    for r in rows:
        for w in words_of(r["text"]):
            words.setdefault(w, len(words))
    item_words = [_ids(words_of(r["text"]), words) for r in rows]
    numbered = number_words(docs, words)
    frequency = document_frequency(numbered, len(words))
    rarity = np.log((2 + frequency.max()) / (1 + frequency)).astype(np.float32)
    axes = fit_axes(numbered, rarity, item_words, dimensions)
    answers = np.array([np.resize(w[np.argsort(-rarity[w], kind="stable")[:answer_words]], answer_words) for w in item_words])
    index = LatentIndex(rarity, axes, np.array([r["item_id"] for r in rows]), item_words, answers)
    lengths = np.array([len(w) for w in item_words])
    # The longest passage length covers longer items in part; the word check then looks around it.
    sizes = np.array(WINDOWS)[np.minimum(np.searchsorted(np.array(WINDOWS) * 1.25, lengths), len(WINDOWS) - 1)]
    shipped = docs.sparkSession.sparkContext.broadcast((index, index.place(item_words), sizes))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, placed, sizes = shipped.value
        for batch in batches:
            found = [
                (doc_id, *match)
                for doc_id, ids in zip(batch["doc_id"].astype("Int64"), batch["ids"])
                for match in _matches(ids, index, placed, sizes, least)
            ]
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "cosine", "common"]).astype({"doc_id": "Int64"})

    return numbered.mapInPandas(search, MATCH_SCHEMA)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark item; ids may be missing or repeat."""
    key = F.xxhash64("doc_id", "text")
    found = find_contamination(docs.select(key.alias("doc_id"), "text"), benchmark)
    found = saved(found.select(F.col("doc_id").alias("_key")).distinct(), "contaminated")
    return docs.join(found, key == F.col("_key"), "left_anti").select(docs.columns)


def read_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")


def run_contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how closely it matches."""
    return find_contamination(read_documents(spark, base_dir), read_benchmark(spark, base_dir))

"""Best-fit packing of documents into training sequences, with conflicts.

A sequence never holds two documents of the same source or two copies or near
copies of one text, so that no sequence is dominated by one voice. Documents longer than a
sequence fill sequences of their own; their rest is packed like any other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.components import connected_components
from tidings.llm.tables import read_documents, saved

SLOTS = 64  # bits in a bin's source bitmap
BANDS, ROWS = 25, 6  # texts that share four fifths of their shingles agree in a band nearly always
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length int, bin string, place int"


class Bins:
    """Open bins ordered by the room left in them.

    A bin carries a bitmap of its sources and one of its duplicate clusters. For
    each source, ``roomy`` has a bit for every amount of room at which some bin
    lacks that source, so the successor search skips full and conflicting bins
    together; it goes on from the tightest bin until one is compatible.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        # room -> source bitmap -> bins, each [number, filled, cluster bitmap, clusters]
        self.levels: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        self.roomy = [0] * SLOTS
        self.lacking = [defaultdict(int) for _ in range(SLOTS)]

    def _count(self, room: int, sources: int, by: int) -> None:
        """Keep ``roomy`` right as a bin comes to or leaves its level."""
        for slot in range(SLOTS):
            if not sources >> slot & 1:
                self.lacking[slot][room] += by
                if self.lacking[slot][room] == (by > 0):
                    self.roomy[slot] ^= 1 << room

    def _take(self, length: int, source: int, cluster: int) -> tuple[list, int]:
        """Remove and return the tightest compatible bin and its source bitmap, or a new bin."""
        bit, copy = 1 << source, 1 << (cluster & 63)
        rooms = self.roomy[source] >> length << length
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            for sources, bins in self.levels[room].items():
                if sources & bit:
                    continue
                for i in range(len(bins) - 1, -1, -1):
                    found = bins[i]
                    if not (found[2] & copy and cluster in found[3]):
                        bins[i] = bins[-1]
                        bins.pop()
                        if not bins:
                            del self.levels[room][sources]
                        self._count(room, sources, -1)
                        return found, sources
            rooms &= rooms - 1
        self.opened += 1
        return [self.opened - 1, 0, 0, []], 0

    def add(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Pack a piece; returns its bin and its place in it."""
        found, sources = self._take(length, source, cluster)
        number, place = found[0], found[1]
        found[1] += length
        found[2] |= 1 << (cluster & 63)
        found[3].append(cluster)
        sources |= 1 << source
        room = self.capacity - found[1]
        if room:
            self.levels[room][sources].append(found)
            self._count(room, sources, 1)
        return number, place


def word_count(text: str = "text") -> Column:
    """Length of a text in white-space separated words and one end mark."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")) + 1


def near_copies(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """(print, cluster) of each text of ``docs`` that has near copies; ``print`` is the text's xxhash64.

    Texts link when their MinHash signatures agree in a band. Some links join
    texts that are less alike, which can only add conflicts.
    """

    @F.pandas_udf("array<bigint>")
    def bands(texts: pd.Series) -> pd.Series:
        from xxhash import xxh64_intdigest

        factors = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        out = []
        for text in texts:
            words = (text or "").lower().split()
            shingles = {" ".join(words[i : i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))} if words else ()
            hashes = np.fromiter(map(xxh64_intdigest, shingles), np.uint64, len(shingles))
            parts = np.array_split(hashes, len(hashes) // 4096 + 1)
            least = np.min([(p[:, None] * factors).min(0) for p in parts], axis=0) if words else factors[:0]
            keys = [xxh64_intdigest(band.tobytes(), i) for i, band in enumerate(least.reshape(-1, ROWS))]
            out.append(np.array(keys, np.uint64).view(np.int64))
        return pd.Series(out, dtype=object)

    print_of = F.xxhash64("text")
    keyed = saved(docs.select(print_of.alias("print"), F.explode(bands("text")).alias("band")).distinct(), "text-bands")
    firsts = keyed.groupBy("band").agg(F.min("print").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = keyed.join(saved(firsts, "shared-bands"), "band").select(F.col("first").alias("a"), F.col("print").alias("b"))
    return connected_components(links).select(F.col("node").alias("print"), F.col("component").alias("cluster"))


def pack(
    docs: DataFrame, capacity: int = 2048, length: Column | None = None, per_task: int = 50_000, copies: DataFrame | None = None
) -> DataFrame:
    """Pack ``docs`` (doc_id, text, source) into bins of ``capacity`` tokens.

    Returns a row for each piece: doc_id, piece (from 0), start in the document,
    length, bin and place in the bin. ``length`` counts a document's tokens; by
    default its words and an end mark. A null or empty text is its end mark; a
    null source is a source of its own; sources share bits when there are more
    than 64, which can only add conflicts. ``copies``, as :func:`near_copies` returns
    them, are kept apart as equal texts are. Documents are dealt to tasks of about
    ``per_task`` at random, which spreads sources and copies evenly, and each
    task packs its longest pieces first.
    """
    narrow = docs.select(
        F.col("doc_id").cast("bigint"),
        (word_count() if length is None else F.greatest(length, F.lit(1))).cast("bigint").alias("length"),
        F.pmod(F.xxhash64("source"), F.lit(SLOTS)).cast("int").alias("slot"),
        F.xxhash64("text").alias("cluster"),
    )
    if copies is not None:  # joined to lengths, not to texts
        groups = copies.select(F.col("print").alias("cluster"), F.col("cluster").alias("group"))
        grouped = saved(narrow, "document-lengths").join(groups, "cluster", "left")
        narrow = grouped.select("doc_id", "length", "slot", F.coalesce("group", "cluster").alias("cluster"))
    narrow = saved(narrow, "document-lengths")
    tasks = max(1, -(-narrow.count() // per_task))
    rest = F.when(F.col("length") % capacity == 0, capacity).otherwise(F.col("length") % capacity)
    dealt = narrow.withColumn("rest", rest).repartition(tasks).sortWithinPartitions(F.desc("rest"), "cluster", "doc_id")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, whole, task = Bins(capacity), 0, TaskContext.get().partitionId()
        for batch in batches:
            out = []
            for doc_id, length, slot, cluster, rest in batch.itertuples(index=False):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                number, place = bins.add(int(rest), slot, cluster)
                last = (length - 1) // capacity
                for piece in range(last):
                    out.append((doc_id, piece, piece * capacity, capacity, f"{task}-whole-{whole}", 0))
                    whole += 1
                out.append((doc_id, last, last * capacity, rest, f"{task}-{number}", place))
            pieces = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "bin", "place"])
            yield pieces.astype({"doc_id": "Int64"})

    return dealt.mapInPandas(fill, PIECE_SCHEMA)


def run_packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 words."""
    docs = read_documents(spark, base_dir)
    return pack(docs, capacity=2048, copies=near_copies(docs))

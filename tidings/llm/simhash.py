"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.components import connected_components
from tidings.llm.tables import read_documents, saved

SEED = 42
BLOCKS = 4  # a fingerprint's population counts are taken over this many 16-bit blocks
TILE = 2048  # fingerprints in a tile, about


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash, as a signed number, of a text's word shingles.

    ASCII letters are lower-cased and words split at ASCII white space. A text
    of fewer words is one shingle; one without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with a ``fingerprint`` of its whole ``text``; a null text counts as empty."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of.asNondeterministic()(F.col("text").cast("binary")))


def near_steps(radius: int) -> list[tuple[int, ...]]:
    """The differences of block population counts that ``radius`` bits can make, one of each mirrored pair."""
    steps = product(range(-radius, radius + 1), repeat=BLOCKS)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * BLOCKS]


def spanning_links(near: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Links (row, column) that connect all that ``near`` connects, at most one for each row and column.

    Yields (side, index, row): the member ``index`` of the rows (0) or columns
    (1) belongs with the given row.
    """
    rows_left, cols_left = near.any(1), near.any(0)
    for first in np.flatnonzero(rows_left):
        if not rows_left[first]:
            continue
        rows_left[first], rows = False, np.array([first])
        while len(rows):
            cols = np.flatnonzero(near[rows].any(0) & cols_left)
            cols_left[cols] = False
            yield from ((1, c, first) for c in cols)
            rows = np.flatnonzero(near[:, cols].any(1) & rows_left)
            rows_left[rows] = False
            yield from ((0, r, first) for r in rows)


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between ids of distinct ``prints`` (id, fingerprint) that differ by ``radius`` bits or fewer.

    Fingerprints are tiled by the population counts of their blocks. Flipping a
    bit moves one count by one, so tile pairs whose counts differ by more than
    the radius are skipped; all others are compared in full by exclusive-or
    and bit count. A tile pair returns links that connect its near
    fingerprints, not every pair of them.
    """
    blocks = [F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(BLOCKS)]
    counts = sum((F.bit_count(block) * 64**i for i, block in enumerate(blocks)), F.lit(0)).cast("int").alias("counts")
    prints = saved(prints.select("id", "fingerprint", counts), "prints")
    # At most 17^4 population counts exist, so their sizes always fit a broadcast.
    sizes = prints.groupBy("counts").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = (
        prints.join(F.broadcast(sizes), "counts")
        .groupBy("counts", F.pmod(F.xxhash64("id"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("id", "fingerprint")).alias("items"))
        .select("counts", "part", F.col("items.id").alias("ids"), F.col("items.fingerprint").alias("prints"))
    )
    tiles = saved(tiles, "tiles")
    steps = F.array(*[F.lit(sum(s * 64**i for i, s in enumerate(step))) for step in near_steps(radius)])
    left = tiles.select(
        F.col("counts").alias("own"), F.col("part").alias("own_part"), F.col("ids").alias("a_ids"),
        F.col("prints").alias("a_prints"), F.explode(F.transform(steps, lambda s: s + F.col("counts"))).alias("counts"),
    )
    pairs = left.join(tiles, "counts").where("own <> counts or own_part <= part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for row in range(batch.num_rows):
                a_ids, a_prints, b_ids, b_prints = (batch.column(c)[row].values.to_numpy() for c in range(4))
                # Unsigned, as numpy counts the bits of a negative number's absolute value.
                near = np.bitwise_count(a_prints.view(np.uint64)[:, None] ^ b_prints.view(np.uint64)) <= radius
                for side, member, first in spanning_links(near):
                    a.append(a_ids[first])
                    b.append((b_ids if side else a_ids)[member])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return pairs.select("a_ids", "a_prints", "ids", "prints").mapInArrow(compare, "a bigint, b bigint").where("a <> b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of each document of ``docs`` (doc_id, text).

    Returns doc_id, print (a hash of the text), fingerprint (signed 64-bit) and
    component_id, the smallest id that a chain of links reaches. Documents link when their fingerprints
    differ by ``radius`` bits or fewer; those without words link to each other.
    Rows without an id are left out, other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("print")).where("doc_id is not null")
    marks = saved(with_fingerprints(docs, shingle_words).select("doc_id", "print", "fingerprint"), "fingerprints")
    prints = saved(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(prints, radius))
    named = prints.join(groups, prints["id"] == groups["node"], "left")
    named = saved(named.select("fingerprint", F.coalesce("component", "id").alias("component_id")), "named-fingerprints")
    return marks.join(named, "fingerprint").select("doc_id", "print", "fingerprint", "component_id")


def as_hex(fingerprint: str | Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and all rows without an id.

    Where an id repeats with another text, each text is judged by itself. Exactly repeated rows are kept or dropped together.
    """
    groups = near_duplicates(docs, shingle_words, radius)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"))
    dropped = saved(dropped.distinct(), "near-duplicates")
    return docs.join(dropped, (docs["doc_id"] == dropped["_id"]) & (F.xxhash64(docs["text"]) == dropped["_print"]), "left_anti")


def run_simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles and two bits."""
    groups = near_duplicates(read_documents(spark, base_dir), shingle_words=3, radius=2)
    return groups.withColumn("fingerprint", as_hex("fingerprint"))

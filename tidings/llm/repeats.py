"""Passages that occur more than once anywhere in a corpus, found exactly to the byte.

Every start of a passage of ``width`` bytes is a suffix, known by a 64-bit
fingerprint of its first ``width`` bytes: two suffixes match when these agree.
Most suffixes cannot match any other, and three steps leave them out early:

1. Each suffix is named by the lowest fingerprint of the short strings within
   its first ``width`` bytes. Matching suffixes have equal names, and
   neighbours mostly share one, so a text is a few runs of equal names.
2. A run whose whole content occurs twice matches throughout.
3. Only runs that share a name but differ in content, and those that repeat
   themselves, are searched suffix by suffix, one run of each content.

For the search, batches of runs get suffix arrays, ordered by fingerprint, and
are cut into ranges of fingerprints. The task of a range keeps a logarithmic
family of sorted levels: a new array is merge-scanned against each level, and
levels of equal size merge. Ranges are even however common a passage is.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.tables import read_documents, saved

WIDTH = 400
SHORT = 64  # length of the short strings that name a suffix
PIECE = 1 << 18  # bytes of a text that are fingerprinted at a time
BATCH = 2 << 20  # bytes of the runs in one suffix array
RANGE = 2_000_000  # suffixes searched by a task, about
BASE = 0x9E3779B97F4A7C15

RUN = "struct<start: bigint, suffixes: int, name: bigint, content: bigint, loops: boolean>"
SPAN = "struct<start: bigint, end: bigint>"


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    size = PIECE + WIDTH
    up, down = np.full(size + 1, BASE, np.uint64), np.full(size + 1, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the fingerprint of any substring follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers()[0][: len(data)], out=sums[1:])
    return sums


def fingerprints(data: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of the ``width`` bytes from each position; depends on these bytes alone."""
    sums = _sums(data)
    return _mix((sums[width:] - sums[:-width]) * _powers()[1][: len(sums) - width])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _close_repeats(values: np.ndarray, sought: np.ndarray, within: int) -> np.ndarray:
    """Those of the ``sought`` values that occur twice in ``values`` at a distance of ``within`` or less."""
    sought = np.unique(sought)
    places = np.flatnonzero(sought[np.minimum(np.searchsorted(sought, values), len(sought) - 1)] == values)
    order = places[np.argsort(values[places], kind="stable")]
    close = (values[order[1:]] == values[order[:-1]]) & (np.diff(order) <= within)
    return values[order[1:][close]]


def runs(text: bytes) -> list[tuple[int, int, int, int, bool]]:
    """Runs of suffixes of equal name: start, number of suffixes, name, fingerprint of the content, loops.

    Only a run that loops, which has its naming string twice, can hold equal suffixes.
    """
    out, data = [], np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - WIDTH + 1, PIECE):
        piece = data[at : at + PIECE + WIDTH - 1]
        sums, inverse = _sums(piece), _powers()[1]
        short = _mix((sums[SHORT:] - sums[:-SHORT]) * inverse[: len(sums) - SHORT])
        names = _lowest(short, WIDTH - SHORT + 1)
        starts = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
        ends = np.append(starts[1:], len(names))
        content = _mix((sums[ends + WIDTH - 1] - sums[starts]) * inverse[starts])
        loops = np.isin(names[starts], _close_repeats(short, names[starts], WIDTH))
        columns = starts + at, ends - starts, names[starts].view(np.int64), content.view(np.int64), loops
        out += zip(*(c.tolist() for c in columns))
    return out


def suffix_array(text: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, fingerprints in that order) of the suffixes of runs that lie end to end in ``text``."""
    data, ends = np.frombuffer(text, np.uint8), np.cumsum(lengths)
    prints = [fingerprints(data[end - n : end], WIDTH) for end, n in zip(ends, lengths)]
    prints = np.concatenate(prints)
    order = np.argsort(prints, kind="stable")
    return order, prints[order]


class Levels:
    """Sorted arrays of distinct fingerprints whose sizes grow geometrically, and those found twice."""

    def __init__(self):
        self.levels: list[np.ndarray] = []
        self.found: list[np.ndarray] = []

    def add(self, new: np.ndarray) -> None:
        for level in self.levels:
            place = np.minimum(np.searchsorted(level, new), len(level) - 1)
            self.found.append(new[level[place] == new])
        while self.levels and len(self.levels[-1]) <= 2 * len(new):
            new = np.union1d(self.levels.pop(), new)
        if len(new):
            self.levels.append(new)

    def repeated(self) -> np.ndarray:
        return np.unique(np.concatenate([np.empty(0, np.uint64), *self.found]))


def _collect_runs(texts: DataFrame) -> DataFrame:
    """(doc_id, print, text) with wanted ``runs`` to rows of about BATCH bytes of run contents."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc_id, key, text, wanted in batch.itertuples(index=False):
                for r in wanted:
                    part = text[r["start"] : r["start"] + r["suffixes"] + WIDTH - 1]
                    held.append((doc_id, key, r["start"], part))
                    size += len(part)
                    if size >= BATCH:
                        yield pack(held)
                        held, size = [], 0
        if held:
            yield pack(held)

    def pack(held: list[tuple]) -> pd.DataFrame:
        ids, keys, starts, parts = zip(*held)
        row = uuid.uuid4().hex, ids, keys, starts, [len(p) for p in parts], b"".join(parts)
        return pd.DataFrame([row], columns=["batch", "ids", "prints", "starts", "lengths", "content"])

    schema = "batch string, ids array<bigint>, prints array<bigint>, starts array<bigint>, lengths array<int>, content binary"
    return texts.mapInPandas(gather, schema)


def _search(batches: DataFrame, ranges: int) -> DataFrame:
    """(batch, range, hits): a bit for each distinct fingerprint of a batch in a range that another batch holds too."""

    def cut(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for batch, lengths, content in frame.itertuples(index=False):
                prints = np.unique(suffix_array(content, lengths)[1])
                edges = np.searchsorted(prints, _edges(ranges))
                ends = np.append(edges[1:], len(prints))
                held = np.flatnonzero(ends > edges)
                parts = [prints[edges[i] : ends[i]].tobytes() for i in held]
                yield pd.DataFrame({"range": held, "batch": batch, "prints": parts})

    def scan(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, arrays, levels = None, [], Levels()

        def hits() -> pa.RecordBatch:
            repeated = levels.repeated()
            bits = [np.packbits(np.isin(a, repeated, assume_unique=True)).tobytes() for _, a in arrays]
            columns = [pa.array([b for b, _ in arrays], pa.string()), pa.array([current] * len(arrays), pa.int32()), pa.array(bits, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["batch", "range", "hits"])

        for row in rows:
            for number, batch, packed in zip(*(c.to_pylist() for c in row.columns)):
                if number != current:
                    if arrays:
                        yield hits()
                    current, arrays, levels = number, [], Levels()
                array = np.frombuffer(packed, np.uint64)
                arrays.append((batch, array))
                levels.add(array)
        if arrays:
            yield hits()

    arrays = batches.select("batch", "lengths", "content").mapInPandas(cut, "range int, batch string, prints binary")
    dealt = arrays.repartition(ranges, "range").sortWithinPartitions("range")
    return dealt.mapInArrow(scan, "batch string, range int, hits binary")


def _edges(ranges: int) -> np.ndarray:
    return np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)


def _found_spans(batches: DataFrame) -> DataFrame:
    """(doc_id, print, span) covered by the repeated suffixes of the collected runs."""
    count = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n - WIDTH + 1)
    ranges = max(1, -(-(batches.agg(F.sum(count)).first()[0] or 0) // RANGE))
    hits = _search(batches, ranges).groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("range", "hits"))).alias("hits"))
    hits = saved(hits.select("batch", "hits.range", "hits.hits"), "repeated-suffixes")

    def spans(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for ids, keys, starts, lengths, content, bits in frame.itertuples(index=False):
                order, prints = suffix_array(content, lengths)
                distinct, which, times = np.unique(prints, return_inverse=True, return_counts=True)
                sizes = np.diff(np.append(np.searchsorted(distinct, _edges(ranges)), len(distinct)))
                parts = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(bits, sizes[sizes > 0])]
                repeated = np.zeros(len(prints), bool)
                repeated[order] = ((times > 1) | (np.concatenate(parts) > 0))[which]
                at = 0
                out = []
                for doc_id, key, start, n in zip(ids, keys, starts, np.asarray(lengths) - WIDTH + 1):
                    out += [(doc_id, key, start + a, start + b + WIDTH - 1) for a, b in _stretches(repeated[at : at + n])]
                    at += n
                yield pd.DataFrame(out, columns=["doc_id", "print", "start", "end"])

    joined = batches.join(hits, "batch").select("ids", "prints", "starts", "lengths", "content", "hits")
    return joined.mapInPandas(spans, "doc_id bigint, print bigint, start bigint, end bigint")


def _stretches(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return zip(edges[::2].tolist(), edges[1::2].tolist())


def with_repeats_removed(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes of any passage of 400 bytes that also starts elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept,
    the remaining bytes; they may cut a character in two. Passages never cross
    documents, overlaps count, and repeats are judged on the input. A null text
    is empty. Every row is a document, also one without an id or a repeated row.
    """
    null = F.lit(-(2**63))
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), null).alias("doc_id"), F.xxhash64("text").alias("print"), text.alias("text"))

    @F.pandas_udf(f"array<{RUN}>")
    def find(texts: pd.Series) -> pd.Series:
        names = "start", "suffixes", "name", "content", "loops"
        return pd.Series([[dict(zip(names, r)) for r in runs(t)] for t in texts], dtype=object)

    found = keyed.where(F.length("text") >= WIDTH).select("doc_id", "print", F.explode(find("text")).alias("r"))
    found = saved(found.select("doc_id", "print", "r.*"), "runs")
    first = F.min(F.struct("doc_id", "print", "start", "suffixes")).alias("first")
    contents = saved(found.groupBy("name", "content").agg(F.count("*").alias("n"), first), "run-contents-counts")
    names = found.groupBy("name").agg(F.count("*").alias("all"), F.bool_or("loops").alias("loops")).where("all > 1 or loops")
    names = saved(names, "shared-names")
    contents = saved(contents.join(names, "name"), "shared-runs")
    whole = found.join(contents.where("n > 1").select("name", "content"), ["name", "content"])
    whole = whole.select("doc_id", "print", "start", (F.col("start") + F.col("suffixes") + WIDTH - 1).alias("end"))
    mixed = contents.where("n < all or loops").select("first.*").groupBy("doc_id", "print")
    mixed = saved(mixed.agg(F.collect_list(F.struct("start", "suffixes")).alias("wanted")), "runs-to-search")
    batches = saved(_collect_runs(keyed.dropDuplicates(["doc_id", "print"]).join(mixed, ["doc_id", "print"])), "run-contents")
    spans = whole.union(_found_spans(batches)).groupBy("doc_id", "print")
    spans = saved(spans.agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")

    @F.pandas_udf("struct<n_spans: bigint, kept: binary>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            parts, done, n = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
                if start > done or not n:
                    parts.append(text[done:start])
                    n += 1
                done = max(done, end)
            rows.append((n, b"".join([*parts, text[done:]])))
        return pd.DataFrame(rows, columns=["n_spans", "kept"])

    out = keyed.join(spans, ["doc_id", "print"], "left").withColumn("cut", cut.asNondeterministic()("text", "spans"))
    size = F.length("text").cast("bigint")
    return out.select(
        F.nullif("doc_id", null).alias("doc_id"),
        size.alias("n_bytes"),
        (size - F.length("cut.kept")).alias("n_removed"),
        "cut.n_spans",
        "cut.kept",
    )


def run_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses with the passages that occur more than once, and a digest of the rest."""
    removed = with_repeats_removed(read_documents(spark, base_dir))
    return removed.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")

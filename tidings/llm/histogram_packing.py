"""Packing of documents into training sequences by the histogram of their lengths.

Which document goes where is decided for lengths, not for documents: a few
thousand counts are packed shortest pack first, however many documents there
are. Documents are then ranked within their length, and each looks up its place
by length and rank. Documents are cut only where a sequence would otherwise be
padded.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.tables import read_documents, saved
from tidings.sources.tables import spread

CHUNKS = "doc_id bigint, start bigint, length int, doc_tokens bigint, ids binary"
PIECES = "doc_id bigint, start bigint, length int, doc_tokens bigint, sequence_id bigint, offset int, ids binary"
SLICE = 1_024  # chunks of one length that are ranked together


class WordEncoder:
    """Token ids of texts, for tokenizers that never join characters across white space, or letters with punctuation.

    Each distinct word is encoded once while at most ``max_words`` are kept.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.max_words = max_words
        self.words: dict[str, bytes] = {"": b""}
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, words: list[str]) -> Iterator[bytes]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        packed = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = list(accumulate(4 * len(ids) for ids in found))
        return (packed[a:b] for a, b in zip([0, *ends], ends))

    def _encode_letters(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words of letters alone, which are faster to encode together where a word's last token shows."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
        if len(ends) != len(words):  # some letters turn into several characters, or this tokenizer marks no ends
            return self._encode(words)
        packed, ends = ids.tobytes(), ends.tolist()
        return (packed[a:b] for a, b in zip([0, *ends], ends))

    def _learn(self, words: list[str]) -> None:
        """Add ``words`` to those known. Punctuation after a word of letters never changes the word's ids."""
        stems = [w.rstrip(",.;:!?") for w in words]
        letters = [stem for stem in set(stems) if stem.isalpha()]
        ids = {}
        for start in range(0, len(letters), 1_000):
            some = letters[start : start + 1_000]
            ids.update(zip(some, self._encode_letters(some)))
        tails = [w[len(stem) :] if stem in ids else w for w, stem in zip(words, stems)]
        rest = list(set(tails))
        others = dict(zip(rest, self._encode(rest)))
        self.words.update(zip(words, [ids.get(stem, b"") + others[tail] for stem, tail in zip(stems, tails)]))

    def __call__(self, texts: list[str], together: int = 1 << 18) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers; about ``together`` characters are split at a time."""
        start, size = 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size < together and end < len(texts):
                continue
            if len(self.words) > self.max_words:
                self.words = {"": b""}
            known, split = self.words, [t.replace("\n", " ").split(" ") for t in texts[start:end]]
            self._learn(list(set().union(*split).difference(known)))
            yield from (b"".join(map(known.__getitem__, words)) for words in split)
            start, size = end, 0


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_json)


def tokenized_chunks(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's token ids and ``end_id``, in chunks of ``capacity`` ids and a shorter last one."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(shipped.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder([t or "" for t in batch.column(1).to_pylist()])):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc_id, start // 4, len(part) // 4, len(ids) // 4, part))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in CHUNKS.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, CHUNKS)


def pack_lengths(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Pack ``histogram`` (how many chunks have each length) into sequences of ``capacity`` tokens.

    Returns rows of (length, start, rank, count, size, sequence, offset): of the
    chunks with that length, the ``count`` from ``rank`` on put ``size`` tokens
    from ``start`` on at ``offset`` of the sequences from ``sequence`` on, one each.

    Lengths are placed longest first, each into the shortest pack it fits. A
    new pack is opened only while enough tokens are left to fill it; after that,
    what fits nowhere is cut to fill the shortest pack, and the rest waits for
    its turn as a shorter length. Tokens too few for a whole sequence at the end
    go into sequences with a length of a power of two, so that none is padded.
    """
    todo = defaultdict(list, {length: [(length, 0, 0, n)] for length, n in histogram.items() if n})
    left = sum(length * n for length, n in histogram.items())
    packs: dict[int, list] = defaultdict(list)  # room -> runs of alike packs: (first sequence, count, filled)
    rooms: list[int] = []  # a heap of the rooms in ``packs``, negated
    room_in_all = opened = 0
    out = []

    def add(room: int, run: tuple) -> None:
        if room:
            if not packs[room]:
                heapq.heappush(rooms, -room)
            packs[room].append(run)

    for length in range(capacity, 0, -1):
        while todo[length]:
            origin, start, rank, n = todo[length].pop()
            while rooms and not packs[-rooms[0]]:
                heapq.heappop(rooms)
            room = -rooms[0] if rooms else 0
            spare = left - room_in_all
            if room < length and spare >= capacity or not room:
                size = capacity if spare >= capacity else 1 << spare.bit_length() - 1
                count = min(n, spare // size)
                add(size, (opened, count, 0))
                opened += count
                room_in_all += count * size
                todo[length].append((origin, start, rank, n))
                continue
            sequence, count, filled = packs[room].pop()
            placed, size = min(n, count), min(length, room)
            out.append((origin, start, rank, placed, size, sequence, filled))
            if placed < count:
                packs[room].append((sequence + placed, count - placed, filled))
            if placed < n:
                todo[length].append((origin, start, rank + placed, n - placed))
            add(room - size, (sequence, placed, filled + size))
            if size < length:
                todo[length - size].append((origin, start + size, rank, placed))
            left -= placed * size
            room_in_all -= placed * size
    return np.array(out, np.int64).reshape(-1, 7)


class Places:
    """Looks up where chunks go, in the rows of :func:`pack_lengths`."""

    def __init__(self, plan: np.ndarray, capacity: int):
        self.width = capacity + 1
        self.plan = plan[np.lexsort((plan[:, 2], plan[:, 1], plan[:, 0]))]
        self.kinds, of = np.unique(self.plan[:, 0] * self.width + self.plan[:, 1], return_inverse=True)
        self.keys = (of << 42) + self.plan[:, 2]

    def find(self, length: np.ndarray, start: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The plan's rows for what lies from ``start`` on in the chunks of the given lengths and ranks."""
        kind = np.searchsorted(self.kinds, length * self.width + start)
        return self.plan[np.searchsorted(self.keys, (kind << 42) + rank, "right") - 1]


def ranked_in_length(chunks: DataFrame, histogram: dict[int, int], capacity: int) -> DataFrame:
    """``chunks`` with ``rank``, numbered from 0 within each length.

    Frequent lengths are ranked in slices, so no task sees all chunks of one.
    """
    slices = F.lit([-(-histogram.get(length, 0) // SLICE) or 1 for length in range(capacity + 1)])
    sliced = chunks.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start", "ids"), slices[F.col("length")]))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sliced.groupBy("length", "slice").agg(F.count("*").alias("n"))
    firsts = saved(sizes.select("length", "slice", F.coalesce(before, F.lit(0)).alias("first")), "slice-starts")
    place = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "start"))
    ranked = sliced.withColumn("place", place).join(firsts, ["length", "slice"])
    return ranked.withColumn("rank", F.col("first") + F.col("place") - 1).drop("slice", "place", "first")


def pack_by_length(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the tokens of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns a row for each piece of a document: doc_id, start (its place in the
    document), length, doc_tokens (length of the document), sequence_id, offset
    (its place in the sequence) and ids (its token ids, little-endian 32-bit numbers).
    ``end_id`` ends each document; a null text is empty. No sequence is padded: each
    holds ``capacity`` tokens, but for a few at the end whose length is a
    power of two. Repeated rows are documents of their own, and so are rows
    without an id.

    The tokenizer must never join characters across white space, or letters with punctuation.
    """
    chunks = saved(tokenized_chunks(docs, tokenizer_path, capacity, end_id), "token-chunks")
    histogram = {r["length"]: r["count"] for r in chunks.groupBy("length").count().collect()}  # ``capacity`` rows at most
    plan = chunks.sparkSession.sparkContext.broadcast(pack_lengths(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(plan.value, capacity)
        for batch in batches:
            doc, begin, length, tokens, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in (1, 2, 0, 3, 5))
            row, start, ids = np.arange(len(length)), np.zeros(len(length), np.int64), batch.column(4)
            while len(row):
                found = places.find(length[row].astype(np.int64), start, rank[row])
                size = found[:, 4]
                parts = [ids[r].as_py()[4 * a : 4 * b] for r, a, b in zip(row.tolist(), start.tolist(), (start + size).tolist())]
                sequence = found[:, 5] + rank[row] - found[:, 2]
                columns = [
                    batch.column(1).take(pa.array(row)), pa.array(begin[row] + start), pa.array(size.astype(np.int32)),
                    pa.array(tokens[row]), pa.array(sequence), pa.array(found[:, 6].astype(np.int32)), pa.array(parts, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])
                more = start + size < length[row]
                row, start = row[more], (start + size)[more]

    ranked = ranked_in_length(chunks, histogram, capacity)
    return ranked.select("length", "doc_id", "start", "doc_tokens", "ids", "rank").mapInArrow(place, PIECES)


def run_length_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_by_length(spread(read_documents(spark, base_dir).select("doc_id", "text")), tokenizer, capacity=2048, end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

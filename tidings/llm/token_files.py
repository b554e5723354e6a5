"""Token ids as length-delimited binary records with an offset index.

A shard file is a series of records, each framed as TFRecord files are: the
payload's length, a masked checksum of the length, the payload, and a masked
checksum of the payload. The checksum is CRC-32. A payload holds the document
id and its token ids. Beside each shard lies an index file of (document id,
offset, number of tokens), so a loader can read records in any order.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.tables import dealt, file_system, read_documents, saved
from tidings.session import fresh_folder

INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n_tokens", "<u4")])
SHARD_SCHEMA = "shard int, name string, n_records bigint, n_tokens bigint"
NO_ID = -(2**63)  # stands for a null document id in the files
_MASK_DELTA = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and offset, so that a checksum of data that holds checksums stays strong."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF


def frame_record(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def read_record(file) -> bytes | None:
    """The next record's payload, or None at the end of the file; raises on a wrong checksum."""
    head = file.read(12)
    if not head:
        return None
    length, crc = struct.unpack("<QI", head)
    if crc != masked_crc(head[:8]):
        raise ValueError("corrupt record length")
    payload = file.read(length)
    if struct.unpack("<I", file.read(4))[0] != masked_crc(payload):
        raise ValueError("corrupt record")
    return payload


class WordCachingEncoder:
    """Encodes texts as a byte-level BPE does, each distinct space-led word once.

    Such a tokenizer never merges across a single space between two words, so
    the ids of a text are those of its words in a row. New words are encoded
    together, and a token that starts with a space starts the next word. Texts
    with other runs of white space around spaces are encoded whole. Once the
    cache holds ``max_words``, further words are encoded for each batch, which
    bounds its memory and never changes a result.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype, max_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype, self.max_words = dtype, max_words
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # a space
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([r"^ ", r" $", r" \s", r"\s ", *map(re.escape, specials)]))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = np.frombuffer(self._encode(["".join([f" {w}" for w in words])])[0], self.dtype)
        edges = (np.append(np.flatnonzero(self.starts_word[ids]), len(ids)) * self.dtype.itemsize).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip(edges, edges[1:])]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        split = [None if self.whole.search(text) else text.split(" ") for text in texts]
        known = self.words
        new = [w for w in {w for words in split if words for w in words[1:]} if w not in known]
        for start in range(0, len(new), 10_000):
            some = new[start : start + 10_000]
            known.update(zip(some, self._encode_words(some), strict=True))
        firsts = iter(self._encode([text if words is None else words[0] for text, words in zip(texts, split)]))
        out = [first + b"".join([known[w] for w in (words or ())[1:]]) for first, words in zip(firsts, split)]
        for word in new[max(0, self.max_words - len(known) + len(new)) :]:
            del known[word]
        return out


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str, dtype: str) -> WordCachingEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordCachingEncoder(tokenizer_json, np.dtype(dtype))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write shards in ascending document order; returns the shards.

    ``end_id`` is appended to each document; a null text is empty. Rows without
    an id come first and repeated ids stay separate records. The tokenizer file
    is read here and shipped to the tasks. Shards hold ids as 16-bit numbers
    when the vocabulary fits, else as 32-bit ones.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = shared_encoder(shipped.value, dtype.str)
        end = np.array([end_id], dtype).tobytes()
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:05d}-{uuid.uuid4().hex}"
        system, path = file_system(folder)
        entries, offset, file = [], 0, None
        for batch in batches:
            file = file or system.open_output_stream(f"{path}/{name}.rec")
            ids = batch["doc_id"].fillna(NO_ID).astype("int64")
            for doc_id, tokens in zip(ids, encode(batch["text"].fillna("").to_list())):
                tokens += end
                record = frame_record(struct.pack("<qB", doc_id, dtype.itemsize) + tokens)
                file.write(record)
                entries.append((doc_id, offset, len(tokens) // dtype.itemsize))
                offset += len(record)
        if file:
            file.close()
            index = np.array(entries, INDEX_ENTRY)
            with system.open_output_stream(f"{path}/{name}.idx") as out:
                out.write(index.tobytes())
            total = int(index["n_tokens"].sum())
            yield pd.DataFrame({"shard": [shard], "name": [name], "n_records": [len(index)], "n_tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
    return saved(ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first()).mapInPandas(write, SHARD_SCHEMA), "token-shards")


def parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of one record."""
    doc_id, width = struct.unpack_from("<qB", payload)
    return None if doc_id == NO_ID else doc_id, np.frombuffer(payload, f"<u{width}", offset=9)


def read_index(folder: str, name: str) -> np.ndarray:
    """The offset index of one shard."""
    system, path = file_system(folder)
    with system.open_input_file(f"{path}/{name}.idx") as file:
        return np.frombuffer(file.read(), INDEX_ENTRY)


def read_at(folder: str, name: str, offsets) -> Iterator[tuple[int | None, np.ndarray]]:
    """The records of one shard at the given offsets, in the order given."""
    system, path = file_system(folder)
    with system.open_input_file(f"{path}/{name}.rec") as file:
        for offset in offsets:
            file.seek(int(offset))
            yield parse_payload(read_record(file))


def describe_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Read every record back: its first token's place in the whole corpus, length and checksum of ids."""
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("name", F.coalesce(before, F.lit(0)).alias("start"))  # one row per file

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(folder)
        for batch in batches:
            for name, start in zip(batch["name"], batch["start"]):
                rows = []
                with system.open_input_stream(f"{path}/{name}.rec", buffer_size=1 << 20) as file:
                    while (payload := read_record(file)) is not None:
                        doc_id, ids = parse_payload(payload)
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})

    return dealt(saved(placed, "token-starts")).mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, in document order, and describe each from the files."""
    folder = fresh_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = write_token_files(read_documents(spark, base_dir), folder, tokenizer)
    return describe_token_files(shards, folder)

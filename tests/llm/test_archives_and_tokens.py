"""Round trips of web archives and token files on small tables."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest

from tidings.llm import token_files, warc

# Made-up pages: equal payloads, null and empty html, a null id, a repeated row.
PAGES = [
    (3, "http://a.example/x y", "<p>one</p>"),
    (1, "http://a.example/1", "<p>one</p>"),
    (2, None, None),
    (5, "http://a.example/5", ""),
    (None, "http://a.example/n", "<p>one</p>"),
    (7, "http://a.example/7", "é" * 5000 + "\r\n\r\nWARC/1.1"),
    (7, "http://a.example/7", "é" * 5000 + "\r\n\r\nWARC/1.1"),
]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")


@pytest.mark.parametrize("frame_bytes", [1, 1 << 20])
def test_archives_round_trip(spark, tmp_path, frame_bytes):
    index = warc.write_archives(pages(spark), str(tmp_path), frame_bytes=frame_bytes, bundle_bytes=500)
    found = warc.read_archives(index, str(tmp_path), payloads=True).collect()
    assert len(found) == len(PAGES)
    first = {"<p>one</p>": 1, "": 2, PAGES[5][2]: 7}
    html = {p[0]: p[2] or "" for p in PAGES}
    for r in found:
        text = html[r.page_id]
        revisit = r.page_id != first[text]
        assert r.payload_bytes == len(text.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert (r.record_type, r.refers_to) == (("revisit", first[text]) if revisit and r.page_id else ("revisit", 1) if revisit else ("response", None))
        assert r.payload == (b"" if revisit else text.encode())


def test_archives_fetch_one_frame(spark, tmp_path):
    index = warc.write_archives(pages(spark), str(tmp_path), frame_bytes=100)
    rows = warc.fetch_records(index.where("page_id = 1"), str(tmp_path)).collect()
    assert [(r.page_id, bytes(r.payload)) for r in rows] == [(1, b"<p>one</p>")]


def test_archives_small_payloads_stay_responses(spark, tmp_path):
    index = warc.write_archives(pages(spark), str(tmp_path), min_revisit_bytes=11)
    found = warc.read_archives(index, str(tmp_path)).where("page_id in (1, 3)").collect()
    assert {r.record_type for r in found} == {"response"}


def test_archives_of_no_pages(spark, tmp_path):
    index = warc.write_archives(pages(spark, []), str(tmp_path))
    assert warc.read_archives(index, str(tmp_path)).count() == 0


TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with white space that the word cache must not split at.
TEXTS = [
    "It's a  test", " lead", "trail ", "a \n b", "a\nb c", None, "", "x <|endoftext|> y", "tab\t q", "no  break", "é ü 漢字 12 3,4!",
    "word " * 3000 + "end",
]


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    rows = [(i * 7 % len(TEXTS), t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (3, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int").repartition(3)
    shards = token_files.write_token_files(docs, str(tmp_path), TOKENIZER)
    found = token_files.describe_token_files(shards, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {}
    for doc_id, text, _ in rows:
        encoded = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ids.setdefault(doc_id, []).append((len(encoded), zlib.crc32(np.array(encoded, "<u4").tobytes())))
    assert [r.doc_id for r in found] == sorted([r[0] for r in rows], key=lambda i: -1 if i is None else i)
    start = 0
    for r in found:
        assert r.start == start and (r.n_tokens, r.ids_crc32) in ids[r.doc_id]
        start += r.n_tokens


def test_token_files_random_access_and_corruption(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id bigint, text string").coalesce(1)
    name = token_files.write_token_files(docs, str(tmp_path), TOKENIZER).first()["name"]
    index = token_files.read_index(str(tmp_path), name)[::-1]
    records = list(token_files.read_at(str(tmp_path), name, index["offset"]))
    assert [r[0] for r in records] == index["doc_id"].tolist()
    assert [len(r[1]) for r in records] == index["n_tokens"].tolist()
    data = bytearray((tmp_path / f"{name}.rec").read_bytes())
    data[20] ^= 1  # corrupted on purpose
    (tmp_path / f"{name}.rec").write_bytes(data)
    with pytest.raises(ValueError, match="corrupt"):
        list(token_files.read_at(str(tmp_path), name, [0]))


def test_token_files_of_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    shards = token_files.write_token_files(docs, str(tmp_path), TOKENIZER)
    assert token_files.describe_token_files(shards, str(tmp_path)).count() == 0

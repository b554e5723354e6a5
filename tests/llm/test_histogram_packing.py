"""Packing by length: every token is in one piece, no sequence is padded, and ids are the tokenizer's own."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidings.llm import histogram_packing as hp

TEXTS = [
    None, "", " ", "one", "a b\nc\td  e", "Don't stop, it's 3.14!", "naïve café İstanbul ΣΣ", "<|endoftext|> x<|startoftext|>",
    "word, " * 700, "tail... " * 3, "你好 世界。", "a b c", "?!", "e ́ mark",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@given(st.dictionaries(st.integers(1, 64), st.integers(0, 40)))
def test_plan_fills_every_sequence(histogram):
    plan = hp.pack_lengths(histogram, 64)
    filled, parts = defaultdict(list), defaultdict(list)
    for length, start, rank, count, size, sequence, offset in plan.tolist():
        for i in range(count):
            filled[sequence + i].append((offset, size))
            parts[length, rank + i].append((start, size))
    assert len(parts) == sum(histogram.values())
    for pieces, total in [(filled[s], None) for s in filled] + [(p, length) for (length, _), p in parts.items()]:
        end = 0
        for start, size in sorted(pieces):
            assert start == end
            end += size
        assert end == total if total else end <= 64 and end & (end - 1) == 0


def test_plan_cuts_nothing_that_fits():
    assert not hp.pack_lengths({40: 5, 24: 5, 64: 2}, 64)[:, 1].any()


def test_pieces_hold_the_tokenizers_ids(spark, tokenizer_path, monkeypatch):
    monkeypatch.setattr(hp, "SLICE", 3)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string")
    got = hp.pack_by_length(docs, tokenizer_path, capacity=64, end_id=1).toPandas()
    plain = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, _ in rows:
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        own = got[got.doc_id.isna() if doc_id is None else got.doc_id == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == want
        assert own.start.tolist() == [0, *own.length.cumsum()][:-1] and set(own.doc_tokens) == {len(want)}
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()][:-1]
        assert sequence.length.sum() in (64, 32, 16, 8, 4, 2, 1)


def test_no_documents(spark, tokenizer_path):
    assert hp.pack_by_length(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_path).count() == 0

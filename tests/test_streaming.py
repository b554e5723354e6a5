"""Streams over a landing folder equal their batch rules, across a restart from the checkpoint.

The landing files are the small test table cut into arrival-ordered pieces.
"""

import pyarrow.parquet as pq
import pytest
from oracle import multiset

from tidings.operators import posts as po
from tidings.plans import analysis as an
from tidings.plans import collection
from tidings.sources.tables import read_table
from tidings.streaming import lines as line_stream
from tidings.streaming import sinks
from tidings.streaming import statuses as st

PIECES = 4


def land(src: str, folder, order: str, first: int, last: int):
    """Write pieces [first, last) of the table, sorted by ``order``, as separate files."""
    table = pq.read_table(src).sort_by(order)
    size = -(-table.num_rows // PIECES)
    folder.mkdir(exist_ok=True)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), folder / f"piece-{i:03d}.parquet")


def run_in_two_parts(spark, tmp_path, src, order, start, schema=st.STATUS_SCHEMA):
    landing = tmp_path / "landing"
    for first, last in ((0, PIECES // 2), (PIECES // 2, PIECES)):
        land(src, landing, order, first, last)
        stream = st.read_landing(spark, str(landing), schema, max_files_per_trigger=1)
        sinks.run_to_end(start(stream))


@pytest.fixture()
def base(data_root):
    return f"{data_root}/odd"


def test_dedup_restart_equals_batch(spark, tmp_path, base):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_in_two_parts(spark, tmp_path, f"{base}/statuses.parquet", "received_at",
                     lambda s: st.start_dedup(s, out, ck))
    got = st.read_dedup_table(spark, out)
    expected = po.keep_first(read_table(spark, base, "statuses"), ["status_id"], po.ARRIVAL_ORDER)
    assert multiset(got.collect()) == multiset(expected.select(*got.columns).collect())


def test_capture_restart_equals_batch(spark, tmp_path, base):
    out, ck = str(tmp_path / "csv"), str(tmp_path / "ck")
    keywords = po.Keywords(read_table(spark, base, "tracked_keywords"))
    run_in_two_parts(spark, tmp_path, f"{base}/statuses.parquet", "received_at",
                     lambda s: st.start_capture(st.capture_rows(s, keywords), out, ck, available_now=True))
    got = st.read_capture(spark, out)
    expected = st.capture_rows(read_table(spark, base, "statuses"), keywords)
    assert multiset(got.collect()) == multiset(expected.collect())


def test_daily_sentiment_restart_equals_batch(spark, tmp_path, base):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    keywords = po.Keywords(read_table(spark, base, "tracked_keywords"))
    vocab = an.load_vocabulary(spark, base)
    run_in_two_parts(spark, tmp_path, f"{base}/statuses.parquet", "received_at",
                     lambda s: st.start_daily_sentiment(s, keywords, vocab, out, ck))
    got = st.running_counts(spark, out, ["topic", "date", "label"])
    firsts = po.keep_first(collection.captured(read_table(spark, base, "statuses"), keywords), ["status_id"], po.ARRIVAL_ORDER)
    per_topic = po.match_topics(firsts, keywords)
    flat = per_topic.withColumn("flat", collection.flatten_newlines("text"))
    tokens = collection.pp.preprocess(flat.filter("flat != ''"), vocab, "flat", keys=["topic", "status_id"])
    expected = collection.topic_daily_sentiment(tokens, vocab)
    assert multiset(got.collect()) == multiset(expected.select(*got.columns).collect())


@pytest.mark.parametrize("max_inline_entries", [100_000, 3])
def test_bucket_counts_restart_equals_batch(spark, tmp_path, base, max_inline_entries):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    vocab = an.load_vocabulary(spark, base, lexicon=False)
    vocab.max_inline_entries = max_inline_entries  # beyond it, dictionaries are joined
    run_in_two_parts(spark, tmp_path, f"{base}/dated_lines.parquet", "line_no",
                     lambda s: line_stream.start_bucket_word_counts(s, vocab, out, ck),
                     schema=line_stream.DATED_LINE_SCHEMA)
    got = line_stream.bucket_word_counts(spark, out)
    expected = an.run_bucket_word_counts(spark, base)
    assert multiset(got.collect()) == multiset(expected.select(*got.columns).collect())


def test_capture_to_dated_lines_job(spark, tmp_path, base):
    landing = tmp_path / "landing"
    land(f"{base}/statuses.parquet", landing, "received_at", 0, PIECES)
    keywords = read_table(spark, base, "tracked_keywords")
    lines_path = str(tmp_path / "lines")
    collection.capture_to_dated_lines_job(spark, str(landing), keywords, str(tmp_path / "csv"), str(tmp_path / "ck"), lines_path)
    got = [r.value for r in spark.read.text(lines_path).collect()]
    expected = [r.value for r in collection.capture_lines(read_table(spark, base, "statuses"), keywords).collect()]
    assert sorted(got) == sorted(expected)
    assert st.read_capture(spark, str(tmp_path / "csv")).count() == st.capture_rows(read_table(spark, base, "statuses"), keywords).count()


def test_streams_over_an_empty_landing_folder(spark, tmp_path, base):
    landing = tmp_path / "landing"
    landing.mkdir()
    sinks.run_to_end(st.start_dedup(st.read_landing(spark, str(landing)), str(tmp_path / "d"), str(tmp_path / "c1")))
    assert st.read_dedup_table(spark, str(tmp_path / "d")).count() == 0
    keywords = po.Keywords(read_table(spark, base, "tracked_keywords"))
    vocab = an.load_vocabulary(spark, base)
    sinks.run_to_end(st.start_daily_sentiment(st.read_landing(spark, str(landing)), keywords, vocab,
                                              str(tmp_path / "s"), str(tmp_path / "c2")))
    assert st.running_counts(spark, str(tmp_path / "s"), ["topic", "date", "label"]).count() == 0

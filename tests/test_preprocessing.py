"""Cleaning, preprocessing, scoring, labels and buckets on small hand-made rows.

All posts, dictionaries and dates below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from tidings.functions.dates import day_bucket, parse_date_token
from tidings.functions.text import clean_text, clean_text_alnum, flatten_newlines, raw_words, split_on_spaces, strip_markup
from tidings.operators import preprocess as pp
from tidings.operators import sentiment as sn
from tidings.plans import analysis as an
from tidings.sources import dictionaries as dic

STOPWORDS = ["a", "amp", "and", "be", "is", "not", "rt", "the", "this", "we", "won"]
LEXICON = [("love", 3), ("great", 3), ("good", 3), ("win", 4), ("like", 2), ("ha", 2), ("bad", -3),
           ("fraud", -4), ("not good", -2), ("rewh", 2), ("orre", -2)]
LEMMA_LINES = ["loved loves loving love", "won winning win", "ran running run", "was were be", "oxen ox",
               "leaves leaf", "leaves leave", "hehely rewh"]

LINES = [
    (1, "10/15/2020 09:00 RT @amy: We LOVED this #Great win! https://t.co/x1"),
    (2, "10/19/2020 10:30 fraud &amp; bad www.example.com/a"),
    (3, "10/20/2020 11:00 The debate was not good tonight"),
    (4, "10/24/2020 16:00 like debate"),
    (5, "10/25/2020 12:00 we won"),
    (6, "10/25/2020 12:05 We WON!!!"),
    (7, "10/30/2020 13:00 bad debate, long night"),
    (8, "11/3/2020 08:00 café oxen running ha"),
    (9, "10/25/2020 14:00 @bob https://t.co/y 123"),
    (10, "10/25/2020 15:00 the and is"),
]

EXPECTED_TOKENS = {
    1: ["love", "great", "win"], 2: ["fraud", "bad"], 3: ["debate", "good", "tonight"], 4: ["like", "debate"],
    5: ["win"], 6: ["win"], 7: ["bad", "debate", "long", "night"], 8: ["caf", "run"],
}
EXPECTED_SCORE = {1: 10, 2: -7, 3: 3, 4: 2, 5: 4, 6: 4, 7: -3, 8: 0}
EXPECTED_MEAN = {1: "Positive", 2: "Negative", 3: "Neutral", 4: "Neutral", 5: "Positive", 6: "Positive",
                 7: "Neutral", 8: "Neutral"}
EXPECTED_SUM = {1: "Positive", 2: "Negative", 3: "Positive", 4: "Positive", 5: "Positive", 6: "Positive",
                7: "Negative", 8: "Neutral"}
EXPECTED_BUCKET = {1: 15, 2: 15, 3: 20, 4: 20, 5: 25, 6: 25, 7: 30, 8: 30}


@pytest.fixture(scope="module")
def tables(spark):
    lines = spark.createDataFrame([(n, "t.txt", v) for n, v in LINES], "line_no bigint, file_name string, value string")
    stop = spark.createDataFrame([(i, w) for i, w in enumerate(STOPWORDS)], "line_no int, word string")
    lex = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(LEXICON)], "line_no int, term string, score int")
    lem = spark.createDataFrame([(i, x) for i, x in enumerate(LEMMA_LINES)], "line_no int, line string")
    return lines, stop, lex, lem


def vocabulary(tables, max_inline=None):
    _, stop, lex, lem = tables
    kw = {} if max_inline is None else {"max_inline_entries": max_inline}
    return pp.Vocabulary(dic.load_lemmas(lem), dic.load_stopwords(stop), dic.load_lexicon(lex), **kw)


CLEANING = [
    ("RT @a: hi there", " hi there", " hi there"),
    ("go RT now", "go rt now", "go rt now"),
    ("a#b #Tag", "ab tag", "ab tag"),
    ("bob@example.com ok", "bob ok", "bob ok"),
    ("HTTP://X.CO up", "http x co up", "http x co up"),
    ("awww.nice day", "a day", "a day"),
    ("don't cover-up 2020", "don t cover up ", "don t cover-up 2020"),
    ("!!!", " ", " "),
    ("RTnot a prefix", "rtnot a prefix", "rtnot a prefix"),
    ("tab nbsp@x y z", "tab nbsp z", "tab nbsp z"),
]


@pytest.mark.parametrize("text,letters,alnum", CLEANING)
def test_cleaning_cases(spark, text, letters, alnum):
    row = spark.createDataFrame([(text,)], "t string").select(
        clean_text("t").alias("a"), clean_text_alnum("t").alias("b")
    ).first()
    assert (row.a, row.b) == (letters, alnum)


def test_markup_order_mentions_before_links(spark):
    row = spark.createDataFrame([("x @https://a.b y",)], "t string").select(strip_markup("t").alias("s")).first()
    assert row.s == "x  y"


@pytest.mark.parametrize("max_inline", [None, 0])
def test_main_pipeline_rows(spark, tables, max_inline):
    vocab = vocabulary(tables, max_inline)
    pre = pp.preprocess_dated_lines(tables[0], vocab)
    scored = an.scored_lines(pre, vocab)
    out = sn.label_by_sum(sn.label_by_mean(scored), out="sum_label")
    out = an.with_date_and_bucket(out)
    rows = {r.line_no: r for r in out.collect()}
    assert set(rows) == set(EXPECTED_TOKENS)
    for n, r in rows.items():
        assert r.tokens == EXPECTED_TOKENS[n]
        assert r.score == EXPECTED_SCORE[n]
        assert r.label == EXPECTED_MEAN[n]
        assert r.sum_label == EXPECTED_SUM[n]
        assert r.doc == EXPECTED_BUCKET[n]


def test_daily_counts_and_totals(spark, tables):
    vocab = vocabulary(tables)
    scored = an.scored_lines(pp.preprocess_dated_lines(tables[0], vocab), vocab)
    daily = {(str(r.date), r.label): r.n for r in an.daily_sentiment(scored).collect()}
    assert len(daily) == 7 and daily[("2020-10-25", "Positive")] == 2
    assert sum(daily.values()) == 8
    totals = {r.label: r.n for r in sn.count_by_label(sn.label_by_sum(scored)).collect()}
    assert totals == {"Positive": 5, "Negative": 2, "Neutral": 1}


TFIDF_15 = {("15", "bad"): 0.402981, ("15", "win"): 0.402981, ("15", "fraud"): 0.541610, ("15", "love"): 0.541610,
            ("20", "debate"): 0.805961, ("20", "good"): 0.541610, ("25", "win"): 2.014903,
            ("30", "bad"): 0.335817, ("30", "caf"): 0.451342, ("30", "run"): 0.451342}
TFIDF_COUNTED = {("15", "bad"): 0.138629, ("20", "debate"): 0.277259, ("25", "win"): 0.693147, ("30", "run"): 0.231049}


def test_bucket_tfidf(spark, tables):
    vocab = vocabulary(tables)
    counts = an.bucket_word_counts(pp.preprocess_dated_lines(tables[0], vocab))
    assert counts.count() == 16
    fixed = {(str(r.doc), r.word): round(r.tfidf, 6) for r in an.tfidf_by_bucket(counts).collect()}
    counted = {(str(r.doc), r.word): round(r.tfidf, 6) for r in an.tfidf_by_bucket(counts, n_docs=None).collect()}
    for key, value in TFIDF_15.items():
        assert fixed[key] == pytest.approx(value, abs=1e-6)
    for key, value in TFIDF_COUNTED.items():
        assert counted[key] == pytest.approx(value, abs=1e-6)


def test_lemmas_last_line_wins_without_chaining(spark, tables):
    lemmas = {r.form: r.lemma for r in dic.load_lemmas(tables[3]).collect()}
    assert lemmas["leaves"] == "leave" and lemmas["won"] == "win" and "love" not in lemmas
    pair = {r.form: r.lemma for r in dic.load_lemmas(tables[3], dic.LAYOUT_PAIR).collect()}
    assert pair["loved"] == "loves" and pair["leaves"] == "leave"


def test_date_tokens_and_buckets(spark):
    cases = [("10/25/2020", "2020-10-25", 25), ("1/5/20", "2020-01-05", 30), ("2020-10-11", "2020-10-11", 15),
             ("25/10/2020", None, None), ("2020/10/25", None, None), ("nan", None, None), ("", None, None),
             ("2/30/2020", None, None), ("10/20/2020", "2020-10-20", 20), ("10/31/2020", "2020-10-31", 30)]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    out = df.select(parse_date_token("t").alias("d")).select("d", day_bucket(F.dayofmonth("d")).alias("b")).collect()
    for (t, date, bucket), r in zip(cases, out):
        assert (None if r.d is None else str(r.d), r.b) == (date, bucket), t


def test_splitters_follow_java_and_whitespace_rules(spark):
    cases = [(" a  b ", ["", "a", "", "b"]), ("", [""]), ("   ", []), ("x\ty", ["x\ty"])]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.s for r in df.select(split_on_spaces("t").alias("s")).collect()]
    assert got == [c[1] for c in cases]
    words = spark.createDataFrame([(" a\tb c\x0bd\n",)], "t string").select(raw_words("t").alias("w")).first().w
    assert words == ["a", "b c\x0bd"]


def test_flatten_newlines(spark):
    cases = [('say "hi",\n\nok', 'say "hi", ok'), ('say "hi",\nok', 'say "hi", ok'), ("\n", ""),
             ("  x \x1f", "x"), ("a\r\nb", "a\r b"), (None, None)]
    df = spark.createDataFrame(cases, "t string, e string")
    for r in df.select(flatten_newlines("t").alias("f"), "e").collect():
        assert r.f == r.e


def test_preprocessing_is_shuffle_free_and_python_free(spark, tables):
    vocab = vocabulary(tables)
    scored = an.scored_lines(pp.preprocess_dated_lines(tables[0], vocab), vocab)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan

"""Themes and sentiment drivers on lines made up for the tests."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np

from tidings.operators import themes as th
from tidings.plans import explained

LINES = "line_no bigint, file_name string, date_token string, tokens array<string>"


def check_themes(rows, placed, k):
    """Every file's themes have settled, none is empty, and equal lines are together."""
    theme = {r["line_no"]: r["theme"] for r in placed}
    assert len(placed) == len(rows) and set(theme) == {r[0] for r in rows}
    for name in {r[1] for r in rows}:
        lines = [(theme[r[0]], Counter(r[3])) for r in rows if r[1] == name]
        holding = Counter(w for _, c in lines for w in c)
        x = np.array([[c[w] * math.log(len(lines) / holding[w]) for w in holding] for _, c in lines])
        length = np.linalg.norm(x, axis=1)
        lines, x = [line for line, kept in zip(lines, length > 0) if kept], x[length > 0] / length[length > 0, None]
        own = np.array([t for t, _ in lines]) - 1
        centres = np.stack([x[own == t].sum(0) for t in range(k)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        cosine = x @ centres.T
        assert (cosine[np.arange(len(x)), own] >= cosine.max(1) - 1e-9).mean() >= 0.95
        assert len(set(own)) == min(k, len(np.unique(x.round(9), axis=0)))
        together = defaultdict(set)
        for t, counts in lines:
            together[frozenset(counts.items())].add(t)
        assert all(len(t) == 1 for t in together.values())


def test_themes_settle(spark, monkeypatch):
    monkeypatch.setattr(th, "SAMPLE", 12)  # so that first centres miss some subjects
    rng = np.random.default_rng(4)
    rows = []
    for i in range(500):
        subject = int(rng.integers(0, 9))
        words = [f"s{subject}w{int(w)}" for w in rng.integers(0, 6, 5)] + [f"common{int(rng.integers(0, 4))}", "always"]
        rows.append((i, "large.txt", "1/2/2020", words))
    rows += [(1000 + i, "small.txt", "1/2/2020", [f"w{i % 3}", "x"]) for i in range(8)]  # three vectors, four themes
    rows += [(2000 + i, "same.txt", "1/2/2020", ["x"]) for i in range(4)]  # no word tells these apart
    placed, words = explained.post_themes(spark.createDataFrame(rows, LINES), k=4)
    placed = placed.collect()
    check_themes([r for r in rows if r[1] != "same.txt"], [r for r in placed if r["file_name"] != "same.txt"], 4)
    assert {r["theme"] for r in placed if r["file_name"] == "same.txt"} == {1}
    heaviest = words.where("file_name = 'large.txt'").collect()
    assert max(r["rank"] for r in heaviest) == 10 and all(r["weight"] > 0 for r in heaviest)


def test_empty_themes_are_filled(spark):
    """All vectors but two are close to each other, so centres run together."""
    rows = [(i, "a.txt", "", ["near", "near", "near", f"w{i}"]) for i in range(12)] + [(20, "a.txt", "", ["far"]), (21, "a.txt", "", ["far", "off"])]
    placed = explained.post_themes(spark.createDataFrame(rows, LINES), k=10)[0].collect()
    assert len({r["theme"] for r in placed}) == 10


def test_no_lines(spark):
    assert explained.post_themes(spark.createDataFrame([], LINES))[0].count() == 0


def test_sentiment_drivers(spark):
    rows = [
        (1, "a.txt", "10/1/2020", ["good", "good", "plain"]), (2, "a.txt", "10/1/2020", ["bad"]),
        (3, "a.txt", "10/4/2020", ["good"]), (4, "a.txt", "10/4/2020", ["plain"]), (5, "a.txt", "10/4/2020", ["plain"]),
        (6, "a.txt", "10/4/2020", ["plain", "zero"]), (7, "a.txt", "10/9/2020", ["plain"]), (8, "a.txt", "nan", ["bad"]),
        (9, "b.txt", "10/4/2020", ["bad"]),
    ]
    lexicon = spark.createDataFrame([("good", 3), ("bad", -2), ("zero", 0)], "term string, score int")
    got = {tuple(r) for r in explained.sentiment_drivers(spark.createDataFrame(rows, LINES), lexicon).collect()}
    first, second, third = date(2020, 10, 1), date(2020, 10, 4), date(2020, 10, 9)
    assert got == {
        ("a.txt", first, "good", 3.0, None), ("a.txt", first, "bad", -1.0, None),
        ("a.txt", second, "good", 0.75, 3.0), ("a.txt", second, "bad", 0.0, -1.0),
        ("a.txt", third, "good", 0.0, 0.75), ("b.txt", second, "bad", -2.0, None),
    }

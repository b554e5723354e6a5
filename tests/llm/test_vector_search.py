"""Hard negatives and whitening against plain numpy versions, on made-up vectors with odd rows among them."""

import numpy as np
from pyspark.sql import functions as F

from tidings.llm import rtree
from tidings.llm.hard_negatives import hard_negatives
from tidings.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int"
ODD = [
    (900, None, 1), (901, [0.5, None, 0.5], 1), (902, [0.5, float("nan"), 0.5], 1), (903, [float("inf"), 0.0, 0.0], 2),
    (904, [], 1), (905, [0.5, 0.5], 1), (906, [1e30, 0.0, 0.0], 1),
]


def made_up(n, seed, copies=0):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(0, 0.4, 3).astype(np.float32).tolist(), int(rng.integers(0, 3))) for i in range(n)]
    return rows + [(n + i, rows[0][1], i % 3) for i in range(copies)]


def brute_force_negatives(rows):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(ids[a], ids[p], rank + 1, ids[i], score[p], score[i]) for rank, i in enumerate(fits[:3])}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(rtree, "TILE", 64)  # several tiles, one of them overfull with copies
    rows = made_up(400, seed=1, copies=200)
    odd = ODD + [(None, [0.1, 0.2, 0.3], 1), (950, [0.1, 0.2, 0.3], None), rows[10], rows[10]]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).withColumn("x", F.lit("a column of another meaning"))
    found = {tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()}
    assert found == brute_force_negatives(rows)


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame(ODD[:5], SCHEMA), F.lit(True)).count() == 0


def test_tree_pages_are_skipped(spark):
    """Two far clusters: a search near one never reads the pages of the other."""
    near = [(i, 0, [1000 + i % 7, i % 5]) for i in range(3000)]
    far = [(5000 + i, 0, [-1000 - i % 7, i % 5]) for i in range(3000)]
    tree = rtree.Tree(rtree.write_tree(spark.createDataFrame(near + far, "vec_id bigint, label bigint, x array<bigint>")))
    read, least = [], tree.read
    tree.read = lambda *page: read.append(page) or least(*page)
    one = np.ones(1)
    query = rtree.Queries(np.array([[3, 1]]), one, -one, -np.inf * one, np.inf * one, False)
    assert len(tree.search(query, 4)[1]) == 4
    assert all(page[1][5] > 0 for page in read) and 0 < len(read) < 6


def test_whitening_equals_numpy(spark):
    rows = made_up(300, seed=2, copies=150)
    odd = [r for r in ODD if r[0] != 906] + [(None, [0.25, -0.5, 0.0], 1)]
    got = whiten(spark.createDataFrame(rows + odd + ODD[-1:], SCHEMA).withColumn("n", F.lit(5)), components=2).collect()
    kept = rows + odd[-1:]
    x = np.floor(256 * np.array([r[1] for r in kept])).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 2 * len(kept) and {r["n"] for r in got} == {n}
    assert max(r["identity_error"] for r in got) < 1e-9
    by_row = {(r["vec_id"], r["component"]): r for r in got}
    for component in (1, 2):
        want = (x - total / n) @ axes[:, -component] / np.sqrt(values[-component])
        found = np.array([by_row[r[0], component]["whitened"] for r in kept])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-9
        assert abs(by_row[0, component]["explained"] - values[-component] / values.sum()) < 1e-12
    assert all(by_row[r[0], 1]["deviation"] == ((n * v - total) ** 2).sum() for r, v in zip(kept, x))


def test_whitening_is_exact_for_large_values(spark):
    """Squares of these sums do not fit 64 bits."""
    rows = [(i, [2.0**33 * (i % 5), -(2.0**33) * (i % 2), 2.0**33 * (i % 3) + i], 0) for i in range(30)]
    got = whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), components=3, scale=1.0).collect()
    assert len(got) == 90 and got[0]["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [0.5, 0.5], 1), (2, [0.5, 0.5], 1)], SCHEMA)).count() == 0

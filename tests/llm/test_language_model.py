"""The language model's counts against plain Python, and its fit to held-out text."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidings.llm import language_model as lm


def table(spark, seed=3):
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    follows = {w: draw.sample(vocabulary, 12) for w in vocabulary}
    texts = [None, "", " \t\n", "É UNKNOWN Word", "a\x1cb \x0b c"]
    for _ in range(150):
        word, words = draw.choice(vocabulary), []
        for _ in range(draw.randint(1, 200)):
            words.append(word)
            word = draw.choice(follows[word]) if draw.random() < 0.9 else f"r{draw.randrange(3000)}"
            follows.setdefault(word, draw.sample(vocabulary, 12))
        texts.append(" ".join(words))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(9, texts[9], 0), (None, texts[10], 0)]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, key int")


def test_counts_and_base_score_match_plain_python(spark):
    rows, docs = table(spark)
    split = {t: [w.encode() for w in (t or "").encode().lower().decode().split(" ") if w] for _, t, _ in rows}
    split = {t: lm.tokens((t or "").encode()) + ["end"] for t in split}
    learn = [t for i, t, _ in rows if i is not None and i % 7 != 2]
    counts = Counter(w for t in learn for w in split[t])
    total, distinct = sum(counts.values()), len(counts)
    found = lm.score_texts(docs, F.col("doc_id") % 7 != 2, frequent=50, chains=2).collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, _ in rows}
    for r in found:
        words = split[texts[r.doc_id]]
        assert (r.n_tokens, r.train_tokens) == (len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel_tol=1e-9)
    held_out = [r for r in found if r.doc_id is not None and r.doc_id % 7 == 2]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_predictions_sum_to_one():
    draw = np.random.default_rng(0)
    counts = draw.integers(0, 50, (6, 40)) ** 2
    parents = draw.dirichlet(np.ones(40), (2, 6))
    mean = lm.mean_predictions(np.arange(240), counts.ravel(), parents, burn_in=2, seed=1)
    assert np.allclose(mean.reshape(6, 40).sum(1), 1)


def test_every_preceding_word_is_a_context(spark):
    # 600 equally rare preceding words each lead to one of four frequent words.
    rows = [(i, f"p{i % 600} f{i % 600 % 4}") for i in range(6000)] + [(6000, "p599 f3"), (6001, "p599 f0")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.score for r in lm.score_texts(docs, F.col("doc_id") < 6000, frequent=4, chains=2).collect()}
    assert found[6000] > found[6001] + 1


def test_each_task_gathers_one_range_of_contexts(spark):
    docs = table(spark)[1].selectExpr("doc_id", "cast(coalesce(text, '') as binary) text", "xxhash64(doc_id, text) key", "true learn")
    dishes = lm.Dishes(lm.frequent_words(docs, 50))
    contexts = lm.gather_contexts(lm.pack_texts(docs, dishes, 12), 12, dishes.size)
    files = contexts.groupBy(F.input_file_name()).count().collect()  # a task writes one file
    assert [r["count"] for r in files] == [1] * 12


def shuffled_rows(node):
    """Rows that the shuffles of an executed plan wrote."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec" or kind.endswith("QueryStageExec"):
        return shuffled_rows(node.executedPlan() if kind == "AdaptiveSparkPlanExec" else node.plan())
    written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_tasks_exchange_blocks_rather_than_a_row_for_each_text(spark):
    # A row for each text and range of words would grow with the square of the corpus.
    rows, docs = table(spark)
    scores = lm.score_texts(docs, F.col("doc_id") % 7 != 2, frequent=50, chains=2)
    assert len(scores.collect()) == len(rows)
    assert 0 < shuffled_rows(scores._jdf.queryExecution().executedPlan()) < len(rows) / 2


def test_seating_one_by_one_has_the_same_distribution():
    draw, n, pull = np.random.default_rng(1), 40, 2.0
    fast = lm.seat(np.full(20_000, n), np.full(20_000, pull), draw)
    slow = np.ones(20_000)
    for seated in range(1, n):
        slow += draw.random(20_000) < pull / (pull + seated - lm.DISCOUNT * slow)
    assert abs(fast.mean() - slow.mean()) < 0.1 and abs(fast.std() - slow.std()) < 0.1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert lm.score_texts(docs, F.lit(True)).count() == 0

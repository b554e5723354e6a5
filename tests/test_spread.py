"""Influence and copied posts against plain versions on small tables made up for the tests."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np

from tidings.operators import similar_sets
from tidings.operators.influence import rank_accounts
from tidings.plans import spread

STATUS = (
    "status_id bigint, created_at timestamp, received_at timestamp, user struct<id: bigint, screen_name: string>, text string,"
    " retweeted_status struct<id: bigint, screen_name: string>"
)
TRACKED = "keyword_id int, topic string, keyword string, mode string, since date, until date, max_posts int"
START = datetime(2020, 10, 3, tzinfo=timezone.utc)


def exact_influence(pairs):
    names = sorted({x for a, b, _ in pairs for x in (a, b)})
    size = len(names)
    flow = np.zeros((size, size))
    for sharer, author, n in pairs:
        flow[names.index(author), names.index(sharer)] += n
    total = flow.sum(0)
    flow = np.where(total > 0, flow / np.where(total > 0, total, 1), 1 / size)
    return dict(zip(names, np.linalg.solve(np.eye(size) - 0.85 * flow, np.full(size, 0.15 / size))))


def check_influence(spark, pairs):
    rows = rank_accounts(spark.createDataFrame(pairs, "sharer string, author string, n bigint")).collect()
    want = exact_influence(pairs)
    assert {r["account"] for r in rows} == set(want) and len(rows) == len(want)
    assert all(abs(r["influence"] / want[r["account"]] - 1) < 1e-3 for r in rows)
    assert abs(sum(r["influence"] for r in rows) - 1) < 1e-9


def test_influence_with_cycles_and_chains(spark):
    cycle = [("a", "b", 1), ("b", "a", 1)]  # nothing leaves this pair
    chain = [(f"c{i}", f"c{i + 1}", 2) for i in range(6)]
    rng = random.Random(5)
    crowd = {(f"u{rng.randrange(40)}", f"u{rng.randrange(8)}"): rng.randrange(1, 9) for _ in range(90)}
    check_influence(spark, cycle + chain + [(a, b, n) for (a, b), n in crowd.items() if a != b])


def test_influence_without_cycles_is_exact(spark):
    check_influence(spark, [("a", "b", 3), ("a", "c", 1), ("b", "c", 1)])


def test_account_influence_counts_statuses_once(spark):
    def retweet(status_id, by, of):
        return (status_id, START, START, (1, by), "RT", (9, of))

    rows = [
        retweet(1, "a", "b"), retweet(1, "a", "b"), retweet(2, "a", "b"), retweet(3, "a", "B"), retweet(4, "b", "b"),
        retweet(5, None, "b"), retweet(6, "c", None), (7, START, START, (2, "d"), "original", None),
    ]
    got = {r["account"]: r["retweets"] for r in spread.account_influence(spark.createDataFrame(rows, STATUS)).collect()}
    assert got == {"a": 0, "b": 2, "B": 1}
    assert spread.account_influence(spark.createDataFrame([], STATUS)).count() == 0


def brute_force_sources(sets):
    out = {}
    for a, words in sets.items():
        for b in sorted(sets):
            if b < a and len(words & sets[b]) / len(words | sets[b]) >= 0.8:
                out[a] = (b, len(words & sets[b]) / len(words | sets[b]))
                break
    return out


def test_earliest_similar_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "SINGLE_FROM", 12)  # so that small sets meet on both kinds of key
    rng = random.Random(3)
    vocabulary = [f"w{int(60 * rng.random() ** 2)}" for _ in range(2000)]
    sets = {}
    for i in range(400):
        words = set(rng.sample(vocabulary, rng.randrange(1, 30)))
        if i > 50 and rng.random() < 0.7:  # a variant of an earlier set
            words = set(sets[rng.randrange(i)]) ^ set(rng.sample(vocabulary, rng.randrange(0, 4)))
        sets[i] = frozenset(words or {"w0"})
    sets = {i: w for w, i in {w: i for i, w in reversed(sets.items())}.items()}  # different sets
    rows = spark.createDataFrame([(i, sorted(w)) for i, w in sets.items()], "id bigint, words array<string>")
    got = {r["id"]: (r["source"], r["similarity"]) for r in similar_sets.earliest_similar(rows).collect()}
    assert got == brute_force_sources(sets) and len(got) > 100


def test_earliest_similar_among_sets_of_all_sizes(spark):
    rng = random.Random(4)
    sets = [frozenset(rng.sample(range(900), rng.choice([5, 8, 9, 12, 20, 45, 60, 90, 200, 300]))) for _ in range(60)]
    for _ in range(300):  # up to a quarter of the words of an earlier set are left out or new
        words = rng.choice(sets)
        changes = rng.randrange(1, len(words) // 4 + 2)
        lost = rng.randrange(changes + 1)
        sets.append(words - set(rng.sample(sorted(words), min(lost, len(words) - 1))) | set(rng.sample(range(900), changes - lost)))
    sets = dict(enumerate(dict.fromkeys(sets)))
    rows = spark.createDataFrame([(i, [f"w{x}" for x in w]) for i, w in sets.items()], "id bigint, words array<string>")
    got = {r["id"]: (r["source"], r["similarity"]) for r in similar_sets.earliest_similar(rows).collect()}
    assert got == brute_force_sources(sets) and len(got) > 100


def test_sets_of_a_small_vocabulary_hardly_meet_by_chance(spark):
    # However many sets draw on the same 300 words, few are compared unless they are alike.
    rng = random.Random(5)
    rows = [(i, [f"w{x}" for x in rng.sample(range(300), rng.randrange(10, 25))]) for i in range(3000)]
    keyed = similar_sets._keyed(similar_sets._hashed(spark.createDataFrame(rows, "id bigint, words array<string>")), 0.8)
    pairs = keyed.groupBy("key").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert pairs < len(rows)


def test_copied_posts(spark):
    def post(status_id, minute, text, received=0):
        at = START + timedelta(minutes=minute)
        return (status_id, at, at + timedelta(minutes=received), (1, "a"), text, None)

    rows = [
        post(10, 0, "Vantor wins the first debate"),
        post(11, 5, "the FIRST debate: vantor wins! https://example.com/1 @b"),  # the same words
        post(12, 6, "vantor wins first debate"),  # four of five words
        post(13, 7, "vantor wins first round debate"),  # four of six, but four of five of the post before
        post(9, 0, "something else about vantor"),
        post(14, 8, "vantor 2020 #vantor"), post(15, 9, "Vantor"), post(16, 9, "@vantor 123"),
        post(17, 1, "vantor wins the first debate", received=50), post(17, 3, "vantor on something else", received=5),
    ]
    rows += [post(100 + i, 20, "Vantor wins the first debate tonight") for i in range(300)]
    tracked = spark.createDataFrame([(1, "vantor", "vantor", "track", None, None, None)], TRACKED)
    got = {r[0]: (r[1], r[2]) for r in spread.copied_posts(spark.createDataFrame(rows, STATUS), tracked).collect()}
    want = {11: (10, 1.0), 12: (10, 0.8), 13: (12, 0.8), 15: (14, 1.0)}
    assert got == want | {100 + i: (10, 5 / 6) for i in range(300)}

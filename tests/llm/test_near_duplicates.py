"""SimHash groups and vector groups against brute-force versions."""

import random
import re

import numpy as np
import xxhash

from tidings.llm import simhash, vectors
from tidings.llm.components import connected_components


def groups(ids, linked):
    """Smallest reachable id of each id, by repeated passes over all pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[b] < root[a] and linked(a, b):
                    root[a] = root[b]
                    changed = True
    return root


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(200, i) for i in range(100, 200)]
    links = spark.createDataFrame(chain[::-1] + star + [(300, 300)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 201)}


def test_simhash_groups_match_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \t", "One", "one two", "ONE two", "É é", "\x1c a b"]
    for _ in range(25):
        base = [draw.choice(words) for _ in range(120)]
        texts.append(" ".join(base))
        for _ in range(3):  # copies with a few words changed
            copy = list(base)
            copy[draw.randrange(120)] = draw.choice(words)
            texts.append("  ".join(copy))
    texts += [texts[-1]] * 5 + ["long " * 70000 + "text"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, id int")
    found = simhash.near_duplicates(docs).withColumn("hex", simhash.as_hex("fingerprint")).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.hex for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(texts) - 20
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())


def test_fingerprint_tiles_link_all_within_the_radius(spark):
    draw = random.Random(9)
    prints = {draw.getrandbits(64) for _ in range(40)} | {0, 2**64 - 1}
    prints |= {p ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for p in list(prints) for _ in range(3)}
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    for radius in (0, 1, 2, 3):
        links = simhash.link_fingerprints(spark.createDataFrame(rows, "id bigint, fingerprint bigint"), radius).collect()
        p = dict(enumerate(sorted(prints)))
        expected = groups(p, lambda a, b: (p[a] ^ p[b]).bit_count() <= radius)
        joined = {frozenset(link) for link in links}
        assert groups(p, lambda a, b: frozenset((a, b)) in joined) == expected


def test_empty_documents_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = []
    for size in [40, 5, 2] + [1] * 60:
        centre = draw.standard_normal(16)
        rows += [(centre + 0.1 * draw.standard_normal(16)).tolist() for _ in range(size)]
    rows += [rows[0]] * 4 + [[2 * x for x in rows[50]], None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1e200] * 16]
    table = spark.createDataFrame([(i, r, 1) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>, id int")
    found = {r.vec_id: r for r in vectors.near_vectors(table).collect()}

    def usable(v):
        return bool(v) and None not in v and np.isfinite(v).all() and any(v)

    units = {i: np.array(r) / max(r) / np.linalg.norm(np.array(r) / max(r)) for i, r in enumerate(rows) if usable(r)}
    near = {(a, b) for a in units for b in units if a != b and units[a] @ units[b] >= 0.95}
    assert {i: r.n_links for i, r in found.items()} == {i: sum(a == i for a, _ in near) for i in range(len(rows))}
    expected = groups(range(len(rows)), lambda a, b: (a, b) in near)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_audit_sees_missed_pairs_beside_a_large_group(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((101, 32))
    rows = [centres[0] + 0.01 * draw.standard_normal(32) for _ in range(400)]
    rows += [c + 0.01 * draw.standard_normal(32) for c in centres[1:] for _ in range(2)]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>")
    units = vectors.distinct_unit_vectors(table)
    large = [(i, 0) for i in range(400)]
    pairs = [(i, i - i % 2) for i in range(400, 600)]
    missed, whole = (spark.createDataFrame(g, "node bigint, component bigint") for g in (large, large + pairs))
    assert 0.5 < vectors.audit_recall(units, missed, 0.95) < 0.8
    assert vectors.audit_recall(units, whole, 0.95) == 1


def test_vectors_of_an_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0

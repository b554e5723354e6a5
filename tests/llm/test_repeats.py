"""Removal of repeated passages against a brute-force version."""

import random

from tidings.llm import repeats

WIDTH = repeats.WIDTH


def brute_force(texts):
    """(kept bytes, removed stretches) of each text."""
    places = {}
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for p in range(len(d) - WIDTH + 1):
            places.setdefault(d[p : p + WIDTH], []).append((i, p))
    covered = [bytearray(len(d)) for d in data]
    for found in places.values():
        if len(found) > 1:
            for i, p in found:
                covered[i][p : p + WIDTH] = b"\1" * WIDTH
    return [(bytes(b for b, c in zip(d, m) if not c), sum(s != b"" for s in bytes(m).split(b"\0"))) for d, m in zip(data, covered)]


def prose(draw, words):
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(words))


def test_removed_passages_match_brute_force(spark):
    draw = random.Random(4)
    base = [prose(draw, 300) for _ in range(12)]
    texts = [*base, None, "", "short", base[0], base[0], "x" * 399, "y" * 401, "ab" * 700, prose(draw, 100) * 5]
    texts.append(texts[1][100:600] + prose(draw, 50) + texts[2][200:1200])
    for size in (399, 400, 401, 450):  # just too short and just long enough
        texts.append(prose(draw, 30) + "#" + base[3].encode()[60 : 60 + size].decode(errors="ignore") + "#" + prose(draw, 30))
    for _ in range(12):  # near copies
        words = base[5].split()
        words[draw.randrange(len(words))] = "zz"
        texts.append(" ".join(words))
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int")
    found = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.with_repeats_removed(docs).collect()}
    assert found == dict(enumerate(brute_force(texts)))


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = prose(random.Random(1), 200)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[:700]), (2, text[-300:])], "doc_id bigint, text string")
    found = repeats.with_repeats_removed(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in found) == [(0, 0), (1, 0), (1, 0), (2, len(text[-300:].encode()))]
    assert repeats.with_repeats_removed(docs.where("doc_id > 5")).count() == 0


def test_runs_across_pieces_cover_every_suffix():
    text = prose(random.Random(2), 90_000).encode()
    covered = [s for start, n, *_ in repeats.runs(text) for s in range(start, start + n)]
    assert len(text) > repeats.PIECE and covered == list(range(len(text) - WIDTH + 1))


def test_levels_grow_geometrically_and_find_repeats():
    import numpy as np

    levels, draw = repeats.Levels(), np.random.default_rng(0)
    arrays = [np.unique(draw.integers(0, 4000, 50).astype(np.uint64)) for _ in range(64)]
    for a in arrays:
        levels.add(a)
    values, times = np.unique(np.concatenate(arrays), return_counts=True)
    assert levels.repeated().tolist() == values[times > 1].tolist()
    assert len(levels.levels) <= 8

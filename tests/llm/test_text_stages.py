"""Quality votes, personal data, contamination, packing and the pipeline on small made-up tables."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidings.llm import contamination, packing, personal_data, quality, simhash


def prose(draw, words, of=4000):
    return " ".join(f"{draw.choice('bcdfgl')}a{draw.randrange(of)}n".translate(str.maketrans("0123456789", "aeiouklmrs")) for _ in range(words))


def test_quality_separates_held_out_text(spark):
    draw = random.Random(1)
    rows = []
    for i in range(240):
        text = prose(draw, draw.randint(20, 200)).capitalize() + "."
        junk = [text.upper().replace(" ", "!! "), text.replace(" ", " | "), " ".join([text.split()[0]] * 80)][i % 3]
        rows.append((i, junk if i % 2 else text, 1 - i % 2, 0.5))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, score double")
    model = quality.fit_quality(docs.where("doc_id < 160"), docs, examples=100)
    found = quality.with_quality(docs.where("doc_id >= 160").drop("score"), model).collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in quality.with_quality(odd, model).collect()}
    assert scores[1] == scores[2] == 0 and 0 <= scores[3] <= 1
    unfitted = quality.fit_quality(docs.where("doc_id < 0"), docs)
    assert quality.with_quality(odd, unfitted).count() == 3


def plain_spans(text):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[ -]", "", m)) <= 19 and personal_data.luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in patterns.items() for m in re.finditer(p, text) if ok(m[0])]


def test_fixed_forms_match_plain_patterns():
    draw = random.Random(2)
    pieces = ["a.b", "@", "x-y", ".", "com", "_", " ", "1", "22", "255", "999", "+", "4111 1111 1111 1111", "(0) 55-5", "\n", "é", "-", "%"]
    for _ in range(4000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 25)))
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_patterns_lead_to_unseen_identifiers_and_are_masked(spark):
    draw = random.Random(3)
    # Made-up contact details; the last rows hold an account handle of no fixed form.
    texts = [f"{prose(draw, 5)} contact address u{i}@mail.example {prose(draw, 3)}" for i in range(40)]
    texts += ["see contact address joe99812[at]mail now", "order number 123456 shipped", None, ""]
    docs = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars int, base string")
    masked = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert masked[40].text == "see contact address <email> now" and masked[40].n_chars == len(masked[40].text)
    assert masked[41].text == texts[41] and masked[42].text is None and masked[43].text == ""
    assert all("<email>" in masked[i].text and "@" not in masked[i].text for i in range(40))
    assert personal_data.redact(docs.where("doc_id > 99")).count() == 0


def test_benchmark_items_and_paraphrases_are_found(spark):
    draw = random.Random(4)
    items = [(i, prose(draw, draw.randint(15, 60))) for i in range(12)]
    docs = [(i, prose(draw, 150)) for i in range(60)]
    for i, text in items:
        words = text.split()
        del words[3], words[9]  # a paraphrase drops words and adds others
        words.insert(6, "really")
        docs += [(100 + i, f"{prose(draw, 70)} {text} {prose(draw, 90)}"), (200 + i, f"{prose(draw, 40)} {' '.join(words)}")]
    table = spark.createDataFrame([*docs, (300, None), (301, "")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*items, (50, None), (51, " ")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_contamination(table, benchmark).collect()}
    assert found == {(base + i, i) for base in (100, 200) for i in range(12)}
    assert contamination.drop_contaminated(table, benchmark).count() == 62
    assert contamination.find_contamination(table, benchmark.where("item_id < 0")).count() == 0


def test_copies_with_other_punctuation_and_case_are_found(spark):
    draw = random.Random(8)
    marks = [",", ".", ";", "!", "?", ":", '"', ")"]
    items = [(i, " ".join(w + draw.choice(marks) for w in prose(draw, 30).split())) for i in range(8)]
    docs = [(i, prose(draw, 150)) for i in range(60)]
    docs += [(100 + i, f"{prose(draw, 50)} {re.sub(r'[^a-z ]', '', text).upper()} {prose(draw, 50)}") for i, text in items]
    docs += [(200 + i, f"{prose(draw, 50)} {re.sub(r'[^a-z]+', ' - ', text)} {prose(draw, 50)}") for i, text in items]
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = contamination.find_contamination(table, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(base + i, i) for base in (100, 200) for i in range(8)}


def test_latent_axes_come_from_all_documents(spark):
    import numpy as np

    draw = random.Random(12)
    words = [f"w{c}" for c in "abcdefghijkl"]
    items = [(i, " ".join(draw.sample(words, 6))) for i in range(5)]
    texts = [[draw.choice(words[draw.randrange(12) :]) for _ in range(draw.choice([3, 20, 60]))] for _ in range(9000)]
    for i in range(0, 9000, 300):  # short enough for one passage
        texts[i] = items[i % 7 % 5][1].split() + draw.sample(words, 4)
    counts = np.array([[t.count(w) for w in words] for t in [*texts, *(text.split() for _, text in items)]], float)
    documents = (counts[:9000] > 0).sum(0)
    rarity = np.log((2 + documents.max()) / (1 + documents))
    axes = np.linalg.eigh((counts * rarity).T @ (counts * rarity))[1][:, -3:]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    items = spark.createDataFrame(items, "item_id bigint, text string")
    found = contamination.find_contamination(docs, items, cosine=-1.0, common=1.0, dimensions=3).where("doc_id % 300 = 0").collect()
    assert len(found) >= 30
    for r in found:
        a, b = counts[r.doc_id] * rarity @ axes, counts[9000 + r.item_id] * rarity @ axes
        assert abs(a @ b / np.linalg.norm(a) / np.linalg.norm(b) - r.cosine) < 1e-4


def test_longest_common_subsequence():
    import numpy as np

    draw = random.Random(5)
    for _ in range(200):
        a, b = ([draw.randrange(5) for _ in range(draw.randint(1, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert contamination.common_words(np.array(a), np.array(b)) == best[-1][-1]


def test_packing_keeps_all_text_without_conflicts(spark):
    draw = random.Random(6)
    rows = [(i, "w " * draw.choice([0, 3, 40, 64, 99, 100, 250, 777]), draw.choice(["hot", "hot", "a", "b", "c", None]), 1) for i in range(400)]
    rows += [(None, None, "a", 1), (7, rows[7][1], rows[7][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, length int")
    found = packing.pack(docs, capacity=100, per_task=150).collect()
    bins, total, sources = defaultdict(list), Counter(), {i: s for i, _, s, _ in rows}
    for r in found:
        bins[r.bin].append(r)
        total[r.doc_id] += r.length
    wanted = Counter()
    for i, text, _, _ in rows:
        wanted[i] += len((text or "").split()) + 1
    assert total == wanted
    for pieces in bins.values():
        ends = sorted((r.place, r.place + r.length) for r in pieces)
        assert ends[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
        assert len({sources[r.doc_id] for r in pieces}) == len(pieces)
    assert packing.pack(docs.where("length > 1")).count() == 0


def test_near_copies_never_share_a_sequence(spark):
    draw = random.Random(10)
    base, rows = prose(draw, 120).split(), []
    for i in range(12):  # made-up copies, each with another word changed
        words = list(base)
        words[draw.randrange(120)] = f"edit{i}"
        rows += [(i, " ".join(words), f"s{i}"), (100 + i, prose(draw, 120), f"t{i}")]
    docs = spark.createDataFrame([*rows, (200, None, "u"), (201, "", "v")], "doc_id bigint, text string, source string")
    found = packing.pack(docs.withColumn("cluster", F.lit("x")), capacity=2048, copies=packing.near_copies(docs)).collect()
    assert len(found) == 26 and len({r.bin for r in found if r.doc_id < 100}) == 12


def test_rows_without_an_id_or_with_a_repeated_one_are_cleaned(spark):
    draw = random.Random(12)
    item = prose(draw, 30)
    # Made-up addresses.
    rows = [(None, "mail a@b.example now"), (7, "c@d.example"), (7, "write to longer.name@e.example today"), (7, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    masked = sorted(r.text for r in personal_data.redact(docs).collect())
    assert masked == ["<email>", "mail <email> now", "nothing here", "write to <email> today"]
    rows = [(None, f"{prose(draw, 40)} {item}"), (7, f"{item} {prose(draw, 40)}"), (7, "clean"), (None, "clean too")]
    rows += [(100 + i, prose(draw, 100)) for i in range(40)]
    kept = contamination.drop_contaminated(
        spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(1, item)], "item_id bigint, text string")
    )
    assert {r.text for r in kept.collect()} == {t for _, t in rows[2:]}


def test_grouped_numbers_and_patterns_of_later_rounds_are_learnt(spark, monkeypatch):
    # Made-up phone numbers.
    texts = [f"see office line +1 555 010 {i:04}, thanks" for i in range(100)]
    shared = [f"555 020 {i:04}" for i in range(20)]
    texts += [f"see office line {n} now" for n in shared] + [f"see front desk {n} now" for n in shared]
    texts += ["see office line (555) 123-4567.", "see front desk 555 123 9999", "the total was 555 123 8888"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    masked = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert masked[140] == "see office line <phone>."
    assert masked[141] == "see front desk <phone>"
    assert masked[142] == texts[142]
    monkeypatch.setattr(personal_data, "MAX_PATTERNS", 1)  # patterns sent in groups mask the same
    assert {r.doc_id: r.text for r in personal_data.redact(docs).collect()} == masked


def test_filters_with_odd_columns_and_no_labels(spark):
    """Without labels nothing is judged; a column that happens to be named like a result keeps its values."""
    rows = [(1, "some plain words here", "mine"), (2, None, "mine")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    nothing = quality.fit_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {tuple(r) for r in quality.keep_good(docs, nothing).collect()} == set(rows)
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    assert [tuple(r) for r in quality.keep_good(docs, quality.fit_quality(docs, labels)).collect()] == rows[:1]
    named = spark.createDataFrame([(1, "call +1 555 123 4567 now", "mine", "too")], "doc_id bigint, text string, print string, spans string")
    assert [tuple(r) for r in personal_data.redact(named).collect()] == [(1, "call <phone> now", "mine", "too")]


def test_a_repeated_id_with_another_text_stays(spark):
    draw = random.Random(8)
    copy, other = prose(draw, 60), prose(draw, 60)
    docs = spark.createDataFrame([(1, copy), (2, copy), (2, other), (None, copy)], "doc_id bigint, text string")
    kept = {tuple(r) for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == {(1, copy), (2, other), (None, copy)}

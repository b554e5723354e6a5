"""Personal data in texts: fixed forms, and identifiers learnt from the words before them.

Every email address, IP address, card number and phone number of a fixed form
is found. These seed the learning: the words that lead up to known identifiers
become patterns, patterns and identifiers score each other in turn, and tokens
that follow a trusted pattern are taken as identifiers of an unknown form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.tables import read_documents, saved

KINDS = ("email", "ip", "card", "phone")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A token that could be an identifier: a long number with marks, or a written-out address.
_IDENTIFIER = re.compile(r"(?<!\S)(?=\S*[0-9@])\S++")
# Several groups of digits in a row, such as a phone number without its country.
_GROUPS = re.compile(r"(?<!\S)\(?[0-9]{1,8}\)?(?:[\x20.-]{1,2}\(?[0-9]{1,8}\)?)+(?![^\s.,;:!?)\"'])")
_WORD = re.compile(r"\w+", re.UNICODE)
MAX_PATTERNS = 100_000  # sent to every task at once
SPAN = "struct<kind: string, start: int, end: int>"
MENTION = "struct<kind: string, start: int, end: int, pattern: string, value: string>"


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses left to right: around each @, as far left as a local part reaches."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed forms, by kind and start; offsets are code points.

    Matches are leftmost and do not overlap within a kind. One that fails its
    check (parts of an IP above 255, a card's length or check digit, a phone's
    number of digits) is dropped, not tried again elsewhere.
    """
    found = [("email", *span) for span in _emails(text)]
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            for m in _IP.finditer(text, run.start(), run.end()):
                if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                    found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _before(text: str, start: int) -> str:
    """The last two words before a place, lower-cased: the pattern that leads up to it."""
    return " ".join(_WORD.findall(text[max(0, start - 60) : start])[-2:]).lower()


def mentions(text: str, spans: list[tuple[str, int, int]]) -> list[tuple]:
    """Known identifiers, and unknown tokens that look like one, with the pattern before each."""
    known = [(kind, a, b, _before(text, a), text[a:b].lower()) for kind, a, b in spans]
    covered = sorted((a, b) for _, a, b in spans)
    unknown, i = [], 0
    for m in _GROUPS.finditer(text):
        while i < len(covered) and covered[i][1] <= m.start():
            i += 1
        if (i == len(covered) or covered[i][0] >= m.end()) and 7 <= sum(c.isdigit() for c in m[0]) <= 19:
            unknown.append((None, *m.span(), _before(text, m.start()), m[0].lower()))
    covered, i = sorted(covered + [(a, b) for _, a, b, _, _ in unknown]), 0
    for m in _IDENTIFIER.finditer(text):
        while i < len(covered) and covered[i][1] <= m.start():
            i += 1
        if i < len(covered) and covered[i][0] < m.end():
            continue
        token = m[0].rstrip(".,;:!?)\"'")
        if sum(c.isdigit() for c in token) >= 5 or "@" in token[1:-1]:
            end = m.start() + len(token)
            unknown.append((None, m.start(), end, _before(text, m.start()), token.lower()))
    return known + unknown


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, print, base, mentions) of each document's whole text, stored; a null text is empty.

    ``print`` is a hash of the text; with doc_id it names a row's text where ids are missing or repeat.
    """

    @F.pandas_udf(f"struct<base: array<{SPAN}>, mentions: array<{MENTION}>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        base = [base_spans(t or "") for t in texts]
        return pd.DataFrame({"base": base, "mentions": [mentions(t or "", b) for t, b in zip(texts, base)]})

    found = docs.select("doc_id", F.xxhash64("text").alias("print"), find.asNondeterministic()("text").alias("found"))
    return saved(found.select("doc_id", "print", "found.base", "found.mentions"), "personal-data")


def _same_text(a: DataFrame, b: DataFrame):
    """Join condition on the id, which may be null in both, and the text's hash."""
    return a["doc_id"].eqNullSafe(b["_id"]) & (a["print"] == b["_print"])


def trusted_patterns(scanned: DataFrame, rounds: int = 3, trust: float = 0.8, support: int = 5) -> DataFrame:
    """(pattern, kind) of the word patterns that lead up to identifiers of one kind and little else.

    Patterns and values form a graph. A value's belief in a kind starts at 1
    for known identifiers and 0 for others. In each round a pattern's score is
    the mean belief of its distinct values, over two more doubtful ones, and an
    unknown value believes the best pattern that leads to it. Patterns need
    ``support`` distinct values that are known or believed by ``trust``, so values
    found in one round lead to new patterns in the next, and a final score of ``trust``.
    """
    rows = scanned.select(F.explode("mentions").alias("m")).select("m.pattern", "m.value", "m.kind").where("pattern <> ''")
    edges = saved(rows.distinct(), "pattern-graph")
    known = edges.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("known"))
    known = saved(known, "known-identifiers")
    totals = saved(edges.groupBy("pattern").agg(F.count("*").alias("n")), "pattern-sizes")
    scores = known.join(totals, "pattern").where(F.col("known") >= support)
    scores = saved(scores.select("pattern", "kind", (F.col("known") / (F.col("n") + 2)).alias("score")), "pattern-scores")
    open_edges = saved(edges.where("kind is null").select("pattern", "value"), "open-edges")
    for _ in range(rounds - 1):
        belief = open_edges.join(scores, "pattern").groupBy("value", "kind").agg(F.max("score").alias("belief"))
        belief = saved(belief, "beliefs")
        gained = open_edges.join(belief, "value").groupBy("pattern", "kind")
        gained = gained.agg(F.sum("belief").alias("gained"), F.count_if(F.col("belief") >= trust).alias("trusted"))
        better = known.join(gained, ["pattern", "kind"], "full").na.fill(0, ["known", "gained", "trusted"]).join(totals, "pattern")
        better = better.where(F.col("known") + F.col("trusted") >= support)
        score = (F.col("known") + F.col("gained")) / (F.col("n") + 2)
        scores = saved(better.select("pattern", "kind", score.alias("score")), "pattern-scores")
    return scores.where(F.col("score") >= trust).groupBy("pattern").agg(F.max_by("kind", "score").alias("kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, print, base, spans) of every row of ``docs`` (doc_id, text).

    ``base`` holds the fixed forms, ``spans`` these and the identifiers that
    follow a trusted pattern, both as arrays of (kind, start, end) by kind and
    start. ``print`` is a hash of the text. Ids may be missing or repeat.
    """
    scanned = scan(docs)
    patterns = saved(trusted_patterns(scanned), "trusted-patterns")
    unknown = scanned.select("doc_id", "print", F.explode("mentions").alias("m")).where("m.kind is null")
    unknown = unknown.select("doc_id", "print", "m.start", "m.end", "m.pattern").join(patterns, "pattern")
    learnt = unknown.groupBy(F.col("doc_id").alias("_id"), F.col("print").alias("_print")).agg(F.collect_set(F.struct("kind", "start", "end")).alias("learnt"))
    learnt = saved(learnt, "learnt-identifiers")
    joined = scanned.join(learnt, _same_text(scanned, learnt), "left")
    spans = F.concat("base", F.coalesce("learnt", F.array().cast(f"array<{SPAN}>")))
    return joined.select("doc_id", "print", "base", in_order(spans).alias("spans"))


def in_order(spans):
    """Spans by kind, as KINDS lists them, then start."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("k"), s["start"].alias("a"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda k: k["s"])


def joined_spans(spans: str):
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def spans_after(text: str, kinds: dict[str, str]) -> list[tuple[str, int, int]]:
    """The fixed forms in ``text``, and what follows one of the patterns in ``kinds``."""
    base = base_spans(text)
    return base + [(kinds[p], a, b) for kind, a, b, p, _ in mentions(text, base) if kind is None and p in kinds]


def _masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    Overlapping spans become one, named for the first. ``n_chars``, where there
    is such a column, is the new length. Columns and their order stay, whatever
    their names; a null text stays null.

    Trusted patterns are sent to the tasks that read the texts, so that no text
    is shuffled. Beyond ``MAX_PATTERNS`` they are sent in groups, and
    each further group reads the texts once more.
    """
    patterns = saved(trusted_patterns(scan(docs)), "trusted-patterns")
    groups = max(1, -(-patterns.count() // MAX_PATTERNS))
    group = F.pmod(F.xxhash64("pattern"), F.lit(groups))
    first, *others = ({r["pattern"]: r["kind"] for r in patterns.where(group == g).collect()} for g in range(groups))

    @F.pandas_udf("string")
    def mask(texts: pd.Series, *more: pd.Series) -> pd.Series:
        out = []
        for i, text in enumerate(texts):
            further = [(s["kind"], s["start"], s["end"]) for spans in more for s in spans[i]]
            out.append(None if text is None else _masked(text, spans_after(text, first) + further))
        return pd.Series(out, dtype=object)

    out = docs.withColumn("text", mask("text", *[_finder(kinds)("text") for kinds in others]))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def _finder(kinds: dict[str, str]):
    """:func:`spans_after` as a function of a text column."""

    @F.pandas_udf(f"array<{SPAN}>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([spans_after(t or "", kinds) for t in texts], dtype=object)

    return find


def run_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the fixed forms, and all spans."""
    found = find_personal_data(read_documents(spark, base_dir))
    return found.select(
        "doc_id",
        *(_count("base", kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined_spans("base"), 256).alias("base_sha256"),
        joined_spans("spans").alias("spans"),
    )

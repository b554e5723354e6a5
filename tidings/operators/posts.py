"""Operators on collected posts and status records: projection, keyword matching,
deduplication, per-topic caps, text flattening and profiling.

Deduplication keeps the first row of each group with ``min_by`` in a grouped
aggregate, so Spark reduces every group map-side before the shuffle and a
hot group (one account posting the same headline thousands of times) costs
one row per task.  The per-topic cap finds each topic's cut-off through a
per-second histogram, so no task ever ranks a whole topic.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.dates import dated_line_time
from tidings.functions.text import flatten_newlines
from tidings.operators.rows import broadcast_if_few
from tidings.session import materialize, stored


# ---------------------------------------------------------------- status records


def project_statuses(statuses: DataFrame) -> DataFrame:
    """``(status_id, time, user, text)``: a status flattened to time, author and text."""
    return statuses.select(
        "status_id",
        F.col("created_at").alias("time"),
        F.col("user.screen_name").alias("user"),
        "text",
    )


def drop_retweets(statuses: DataFrame) -> DataFrame:
    """Original records only: those without a ``retweeted_status`` (which is then dropped)."""
    return statuses.filter(F.col("retweeted_status").isNull()).drop("retweeted_status")


@dataclass(frozen=True)
class Keyword:
    keyword_id: int
    topic: str
    keyword: str
    since: object = None
    until: object = None
    max_posts: int | None = None


def collect_keywords(tracked: DataFrame, mode: str) -> list[Keyword]:
    """The keyword rows of one mode (``track`` or ``search``), which are configuration and do not grow with the posts."""
    rows = tracked.filter(F.col("mode") == mode).select("keyword_id", "topic", "keyword", "since", "until", "max_posts")
    return sorted((Keyword(**r.asDict()) for r in rows.collect()), key=lambda k: k.keyword_id)


class Keywords:
    """The tracked-keywords table, with each mode's rows collected once on first use."""

    def __init__(self, table: DataFrame):
        self.table = table
        self._rows: dict[str, list[Keyword]] = {}

    def rows(self, mode: str) -> list[Keyword]:
        if mode not in self._rows:
            self._rows[mode] = collect_keywords(self.table, mode)
        return self._rows[mode]


def as_keywords(tracked: DataFrame | Keywords) -> Keywords:
    return tracked if isinstance(tracked, Keywords) else Keywords(tracked)


def _mentioned(text: Column, keywords: list[Keyword], condition=None) -> Column:
    """The keywords, as an array of structs, that occur in ``text``, ignoring case; null text holds none.

    The list is one constant of the plan, so the expression is the same for
    two keywords and for thousands, in batch and on streams. ``condition``
    can narrow the keywords further.
    """
    fields = "keyword_id: int, topic: string, max_posts: int, since: timestamp, until: timestamp, word: string"
    midnight = "{}T00:00:00.000Z".format
    rows = [
        {
            "keyword_id": k.keyword_id, "topic": k.topic, "max_posts": k.max_posts, "word": k.keyword.lower(),
            "since": k.since and midnight(k.since), "until": k.until and midnight(k.until),
        }
        for k in keywords
    ]
    listed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")

    def holds(lowered: Column) -> Column:
        return F.filter(listed, lambda k: lowered.contains(k["word"]) if condition is None else lowered.contains(k["word"]) & condition(k))

    # Bound once as the only element of an array, so the text is lower-cased once, not for each keyword.
    return F.flatten(F.transform(F.array(F.coalesce(F.lower(text), F.lit(""))), holds))


def topics_named(text: Column | str, tracked: DataFrame | Keywords) -> Column:
    """The topics with a ``track`` keyword that occurs in ``text``, sorted; none for null text."""
    text = F.col(text) if isinstance(text, str) else text
    found = _mentioned(text, as_keywords(tracked).rows("track"), lambda k: text.isNotNull())
    return F.array_sort(F.array_distinct(found["topic"]))


def match_topics(df: DataFrame, tracked: DataFrame | Keywords, text: str = "text") -> DataFrame:
    """One row per record and topic with a matching ``track`` keyword; adds ``topic``.

    A record naming both topics gives two rows; one matching several
    keywords of a topic gives one.
    """
    return df.select("*", F.explode(topics_named(text, tracked)).alias("topic"))


def match_track_keywords(df: DataFrame, tracked: DataFrame | Keywords, text: str = "text") -> DataFrame:
    """``(keyword_id, alone)``: one row per record and matching ``track`` keyword.

    ``alone`` tells whether no other ``track`` row of the same topic matches the record.
    """
    found = _mentioned(F.col(text), as_keywords(tracked).rows("track"), lambda k: F.col(text).isNotNull())
    hits = df.select(F.transform(found, lambda k: F.struct(k["keyword_id"].alias("keyword_id"), k["topic"].alias("topic"))).alias("hits"))

    def alone(k: Column) -> Column:
        return F.size(F.filter("hits", lambda other: other["topic"] == k["topic"])) == 1

    marked = F.transform("hits", lambda k: F.struct(k["keyword_id"].alias("keyword_id"), alone(k).alias("alone")))
    return hits.select(F.inline(F.array_distinct(marked)))


def keep_tracked(df: DataFrame, tracked: DataFrame | Keywords, text: str = "text") -> DataFrame:
    """Records that mention at least one ``track`` keyword, each kept once."""
    found = _mentioned(F.col(text), as_keywords(tracked).rows("track"))
    return df.filter(F.col(text).isNotNull() & (F.size(found) > 0))


def match_search_keywords(
    statuses: DataFrame, tracked: DataFrame | Keywords, text: str = "text", ts: str = "created_at"
) -> DataFrame:
    """One row per ``search`` keyword row and matching record within [since, until).

    Adds ``keyword_id``, ``topic`` and ``max_posts``; dates mean 00:00 UTC, a
    null date leaves its end open.
    """

    def in_window(k: Column) -> Column:
        after = k["since"].isNull() | (F.col(ts) >= k["since"])
        return F.col(text).isNotNull() & after & (k["until"].isNull() | (F.col(ts) < k["until"]))

    found = _mentioned(F.col(text), as_keywords(tracked).rows("search"), in_window)
    named = F.transform(found, lambda k: F.struct(k["keyword_id"].alias("keyword_id"), k["topic"].alias("topic"), k["max_posts"].alias("max_posts")))
    return statuses.select("*", F.inline(named))


# Characters that continue a mention, hashtag or word token.
_TOKEN_CHAR = "A-Za-z0-9_"


def token_pattern(keyword: str) -> str:
    """A case-insensitive Java regex matching ``keyword`` as whole tokens.

    ``@name`` matches that mention and ``#tag`` that hashtag, not longer
    ones; a plain term matches the word wherever it stands, inside a hashtag
    or mention too.  Several terms must all occur, in any order.
    """
    parts = []
    for term in keyword.split():
        quoted = "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"
        parts.append(f"(?=.*(?<![{_TOKEN_CHAR}]){quoted}(?![{_TOKEN_CHAR}]))")
    return "(?is)^" + "".join(parts)


def search_service_matches(statuses: DataFrame, tracked: DataFrame | Keywords, text: str = "text",
                           ts: str = "created_at") -> DataFrame:
    """Records a token-based search service returns for each ``search`` keyword row.

    The collectors' search service matched whole tokens, ignored case, left
    out native retweets and treated the window as UTC dates ``[since,
    until)``; each status is returned once, as first delivered.
    """
    tracked = as_keywords(tracked)
    keywords = tracked.rows("search")
    originals = keep_first(statuses.filter(F.col("retweeted_status").isNull()), ["status_id"], ARRIVAL_ORDER)
    hits = []
    for k in keywords:
        cond = F.coalesce(F.col(text).rlike(token_pattern(k.keyword)), F.lit(False))
        if k.since is not None:
            cond = cond & (F.col(ts) >= _utc_midnight(k.since))
        if k.until is not None:
            cond = cond & (F.col(ts) < _utc_midnight(k.until))
        hits.append(F.when(cond, F.lit(k.keyword_id)))
    if not hits:
        return originals.select(F.lit(None).cast("int").alias("keyword_id"), "*").limit(0)
    matched = F.filter(F.array(*hits), lambda h: h.isNotNull())
    return originals.select(F.explode(matched).alias("keyword_id"), "*")


def _utc_midnight(d) -> Column:
    return F.to_timestamp(F.lit(f"{d.isoformat()} 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


# ---------------------------------------------------------------- first-of-group and caps

# Hash slices for ranking the boundary second of a per-group cap.
BOUNDARY_SLICES = 64

# Order of preference among the records of one status: earliest arrival,
# then text and language (nulls first), so tied arrivals resolve the same
# way in batch and streaming runs.
ARRIVAL_ORDER = ["received_at", "text", "lang"]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the row with the smallest ``order`` values.

    A grouped ``min_by`` aggregate, combined map-side, so hot groups are
    reduced before the shuffle.  Null keys form groups of their own.
    """
    cols = df.columns
    order_key = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("_r")
    )
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def newest_per_group(df: DataFrame, group: str, n: int | Column, ts: str = "ts", tiebreak: str = "post_id") -> DataFrame:
    """The ``n`` rows of each group with the latest ``ts`` (ties: higher ``tiebreak``, unique within a group).

    Exactly n rows when the group has more, all timed rows otherwise; a null n
    is no cap.  A per-second histogram (small: bounded by the time span, not
    the row count) finds, per group, the oldest second to keep and, where only
    a part of it fits, its oldest row.  ``df`` is computed once and stored: these
    steps read its narrow columns, and full rows are read once, cut by the limits.
    """
    cap = F.coalesce(n if isinstance(n, Column) else F.lit(n), F.lit(2**62))
    columns = df.columns
    df = stored(df.withColumn("_cap", cap), "posts-to-cap")
    sec = F.unix_seconds(F.col(ts))
    hist = df.groupBy(group, sec.alias("_sec")).agg(F.count(F.lit(1)).alias("_cnt"), F.max("_cap").alias("_n"))
    w = Window.partitionBy(group).orderBy(F.col("_sec").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = materialize(hist.withColumn("_above", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).filter(F.col("_above") < F.col("_n")))

    need = (F.col("_n") - F.col("_above")).alias("_need")
    partly = hist.filter(F.col("_above") + F.col("_cnt") > F.col("_n")).select(group, "_sec", need)
    age = F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("tiebreak"))
    # That second is ranked in hash slices first, so even a second holding a
    # large share of a group's rows is spread over many tasks.
    part = F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(BOUNDARY_SLICES)).alias("_slice")
    ranked = df.select(group, sec.alias("_sec"), age.alias("_oldest"), part).join(broadcast_if_few(partly), [group, "_sec"])
    for keys in ([group, "_slice"], [group]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_oldest").desc()))
        ranked = ranked.withColumn("_r", rank).filter(F.col("_r") <= F.col("_need"))
    oldest = ranked.filter(F.col("_r") == F.col("_need")).select(group, "_oldest")

    limits = materialize(hist.groupBy(group).agg(F.min("_sec").alias("_from")).join(oldest, group, "left"))
    kept = (sec >= F.col("_from")) & (F.col("_oldest").isNull() | (age >= F.col("_oldest")))
    return df.join(broadcast_if_few(limits), group).filter(kept).select(*columns)


# ---------------------------------------------------------------- text preparation


def flatten_text(df: DataFrame, text: str = "text", out: str | None = None) -> DataFrame:
    """Line feeds (pairs first) become spaces; both ends stripped of Unicode white space."""
    return df.withColumn(out or text, flatten_newlines(text))


def drop_blank_posts(posts: DataFrame, ts: str = "ts", text: str = "text") -> DataFrame:
    """Drop posts with no time, no text, or text that flattens to nothing; others unchanged."""
    return posts.filter(F.col(ts).isNotNull() & F.col(text).isNotNull() & (flatten_newlines(text) != ""))


def dated_line(ts: str = "ts", text: str = "text") -> Column:
    """A post as one dated line: ``M/d/yyyy HH:mm`` (UTC), one space, then the flattened text."""
    return F.concat(dated_line_time(F.col(ts)), F.lit(" "), flatten_newlines(text))


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column cast to string; nulls stay null."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


# ---------------------------------------------------------------- profiling


def describe_columns(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(*by, column, count, unique, top, freq)`` per string column.

    count: non-null values; unique: distinct non-null values; top: the most
    frequent non-null value (ties to the smallest); freq: its count.  Values
    are counted with one grouped aggregate per (group, column, value) and
    then summarised, so no value list is ever collected.
    """
    long = df.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_cv"),
    ).select(*by, "_cv.column", "_cv.value").filter(F.col("value").isNotNull())
    per_value = long.groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*by, "column").agg(
        F.sum("_n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("unique"),
        F.min_by(F.struct("_n", "value"), F.struct((-F.col("_n")).alias("_neg"), F.col("value"))).alias("_top"),
    ).select(*by, "column", "count", "unique", F.col("_top.value").alias("top"), F.col("_top._n").cast("long").alias("freq"))

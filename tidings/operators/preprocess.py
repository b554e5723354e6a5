"""Token preprocessing: clean, split into words, lemmatize, drop stop words and short tokens.

All steps work on an ``ARRAY<STRING>`` column inside each row.  Dictionaries
are applied as row-local hashed lookups (see :mod:`tidings.functions.lookup`),
so preprocessing is a narrow, shuffle-free stage however large the corpus.
When a dictionary is too large to inline, the same step runs as an
explode / join / regroup on the caller's unique row key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import lookup as lk
from tidings.functions.dates import date_token
from tidings.functions.text import clean_text, letter_words
from tidings.operators.rows import keep_where

# Shortest token kept by the current preprocessing.
MIN_TOKEN_LENGTH = 3


@dataclass
class Vocabulary:
    """The dictionaries the preprocessing and scoring apply.

    ``lemmas`` is ``(form, lemma)`` with unique forms, ``stopwords`` is
    ``(word)`` and ``lexicon`` is ``(term, score)`` with unique terms, as
    produced by :mod:`tidings.sources.dictionaries`.  All of them are
    collected together, in one small Spark job, the first time any is
    needed; each one larger than ``max_inline_entries`` is left out and
    applied by joins instead.
    """

    lemmas: DataFrame | None = None
    stopwords: DataFrame | None = None
    lexicon: DataFrame | None = None
    max_inline_entries: int = lk.MAX_INLINE_ENTRIES

    @cached_property
    def _collected(self) -> dict[str, list]:
        parts = []
        limit = self.max_inline_entries + 1
        if self.lemmas is not None:
            parts.append(lk.dictionary_rows(self.lemmas, "lemma", "form", "lemma", None, limit))
        if self.stopwords is not None:
            parts.append(lk.dictionary_rows(self.stopwords, "stop", "word", None, None, limit))
        if self.lexicon is not None:
            parts.append(lk.dictionary_rows(self.lexicon, "lex", "term", None, "score", limit))
        if not parts:
            return {}
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        grouped: dict[str, list] = {"lemma": [], "stop": [], "lex": []}
        for r in union.collect():
            grouped[r["kind"]].append(r)
        return grouped

    def _fits(self, kind: str) -> bool:
        return len(self._collected.get(kind, [])) <= self.max_inline_entries

    @cached_property
    def lemma_lookup(self) -> lk.Lookup | None:
        if not self._fits("lemma"):
            return None
        return lk.build_lookup([(r["k"], r["s"], r["h"]) for r in self._collected["lemma"]], "string")

    @cached_property
    def stopword_set(self) -> frozenset | None:
        if not self._fits("stop"):
            return None
        return frozenset(r["k"] for r in self._collected["stop"])

    @cached_property
    def lexicon_lookup(self) -> lk.Lookup | None:
        if not self._fits("lex"):
            return None
        return lk.build_lookup([(r["k"], r["i"], r["h"]) for r in self._collected["lex"]], "int")


def _regroup_tokens(
    df: DataFrame, keys: list[str], tokens: str, table: DataFrame, key: str, value: str | None, mode: str
) -> DataFrame:
    """Apply a dictionary by exploding tokens, joining and regrouping on ``keys``.

    ``mode`` is ``replace`` (token becomes its value when found), ``drop``
    (tokens found in the table are removed) or ``score`` (sum of values).
    ``keys`` must identify rows of ``df`` uniquely.
    """
    exploded = df.select(*keys, F.posexplode_outer(tokens).alias("_pos", "_tok"))
    right = table.select(F.col(key).alias("_tok"), (F.col(value) if value else F.lit(True)).alias("_val"))
    joined = exploded.join(right, "_tok", "left")
    present = F.col("_pos").isNotNull()
    if mode == "replace":
        item = F.when(present, F.struct("_pos", F.coalesce("_val", "_tok").alias("t")))
        agg = F.transform(F.array_sort(F.collect_list(item)), lambda s: s["t"]).alias("_new")
    elif mode == "drop":
        item = F.when(present & F.col("_val").isNull(), F.struct("_pos", F.col("_tok").alias("t")))
        agg = F.transform(F.array_sort(F.collect_list(item)), lambda s: s["t"]).alias("_new")
    elif mode == "score":
        agg = F.sum(F.coalesce(F.col("_val").cast("long"), F.lit(0))).alias("_new")
    else:
        raise ValueError(mode)
    regrouped = joined.groupBy(*keys).agg(agg)
    return df.join(regrouped, keys, "left")


def lemmatize(df: DataFrame, vocab: Vocabulary, tokens: str = "tokens", keys: list[str] | None = None) -> DataFrame:
    """Replace each token found as a form by its lemma, once (no chaining); keep order."""
    lookup = vocab.lemma_lookup
    if lookup is not None:
        return df.withColumn(tokens, F.transform(tokens, lambda t: F.coalesce(lookup.get(t), t)))
    _need_keys(keys)
    out = _regroup_tokens(df, keys, tokens, vocab.lemmas, "form", "lemma", "replace")
    return out.withColumn(tokens, F.coalesce("_new", F.array().cast("array<string>"))).drop("_new")


def remove_stopwords(df: DataFrame, vocab: Vocabulary, tokens: str = "tokens", keys: list[str] | None = None) -> DataFrame:
    """Drop tokens equal to a stop word (exact, case-sensitive); keep repeats of others."""
    words = vocab.stopword_set
    if words is not None:
        return df.withColumn(tokens, F.filter(tokens, lambda t: ~lk.membership(t, words)))
    _need_keys(keys)
    out = _regroup_tokens(df, keys, tokens, vocab.stopwords.select("word").distinct(), "word", None, "drop")
    return out.withColumn(tokens, F.coalesce("_new", F.array().cast("array<string>"))).drop("_new")


def drop_short_tokens(df: DataFrame, min_len: int = MIN_TOKEN_LENGTH, tokens: str = "tokens") -> DataFrame:
    """Keep tokens of at least ``min_len`` characters."""
    return df.withColumn(tokens, F.filter(tokens, lambda t: F.length(t) >= min_len))


def token_score(vocab: Vocabulary, tokens: Column) -> Column | None:
    """Sum of lexicon scores over token occurrences (0 for none), or None if not inlinable."""
    lookup = vocab.lexicon_lookup
    if lookup is None:
        return None
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda acc, t: acc + F.coalesce(lookup.get(t), F.lit(0)))


def score_tokens(
    df: DataFrame, vocab: Vocabulary, tokens: str = "tokens", out: str = "score", keys: list[str] | None = None
) -> DataFrame:
    """Add ``out``: the summed lexicon score of every token occurrence; no match scores 0.

    Whole tokens only, so phrase terms never match; no negation handling.
    """
    expr = token_score(vocab, F.col(tokens))
    if expr is not None:
        return df.withColumn(out, expr)
    _need_keys(keys)
    scored = _regroup_tokens(df, keys, tokens, vocab.lexicon, "term", "score", "score")
    return scored.withColumn(out, F.coalesce("_new", F.lit(0).cast("long"))).drop("_new")


def _need_keys(keys):
    if not keys:
        raise ValueError("dictionary too large to inline: pass keys= that identify each row uniquely")


def preprocess(
    df: DataFrame,
    vocab: Vocabulary,
    text: str = "value",
    keys: list[str] | None = None,
    min_len: int = MIN_TOKEN_LENGTH,
    keep_empty: bool = False,
) -> DataFrame:
    """The current preprocessing of a text column into ``tokens``.

    Clean (markup removed, ASCII letters only, lower case), take the letter
    runs as words, replace each word once by its lemma, drop stop words, then
    tokens shorter than ``min_len``.  Rows left without tokens are dropped
    unless ``keep_empty``.  Order and repeats are kept; nothing is deduplicated.
    """
    out = df.withColumn("tokens", letter_words(clean_text(text)))
    out = lemmatize(out, vocab, "tokens", keys)
    out = remove_stopwords(out, vocab, "tokens", keys)
    out = drop_short_tokens(out, min_len)
    if keep_empty:
        return out
    return keep_nonempty_tokens(out)


def keep_nonempty_tokens(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Drop rows whose token array is empty, computing the tokens only once.

    See :func:`tidings.operators.rows.keep_where` for why this is not a plain filter.
    """
    return keep_where(df, lambda r: F.size(r[tokens]) > 0)


def preprocess_dated_lines(lines: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``(line_no, file_name, date_token, tokens)`` for dated lines with at least one token.

    The whole value, date token included, is cleaned: a numeric date cleans
    away, while letters of a junk date such as ``nan`` become tokens.
    """
    out = preprocess(lines, vocab, "value", keys=["line_no"])
    return out.select("line_no", "file_name", date_token("value").alias("date_token"), "tokens")

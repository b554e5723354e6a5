"""Small dictionaries as row-local lookup expressions.

Lexicons, stop-word lists and lemma lists are small and fixed in size, but
they are applied to every token of every post.  Joining exploded tokens to
them and regrouping the tokens by post would shuffle the entire corpus.
Instead a dictionary with a checked size is collected once and turned into
a constant expression that each task evaluates locally:

* membership is an ``IN`` list, which Spark turns into a hashed ``InSet``;
* key-to-value lookup is a constant array of small maps addressed by
  ``pmod(xxhash64(key), n_buckets)``, so each probe hashes once and
  compares against only a handful of keys.

Dictionaries beyond the size limit are not inlined (``collect_lookup`` gives
``None``); callers then apply them with a join instead.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most entries turned into a constant expression; larger dictionaries
# are applied with joins instead.  The constant travels inside the stage's
# task binary (broadcast once per executor) but is rebuilt in every task, so
# its cost grows with the dictionary; past about this size the join is cheaper.
MAX_INLINE_ENTRIES = 100_000

# Target number of keys per hash bucket.
KEYS_PER_BUCKET = 2


@dataclass(frozen=True)
class Lookup:
    """A key -> value dictionary held as a constant, hashed lookup expression."""

    value_type: str
    n_buckets: int
    buckets: list[dict] = field(repr=False)
    keys: frozenset = field(repr=False)

    def __len__(self) -> int:
        return len(self.keys)

    def _table(self) -> Column:
        return F.from_json(
            F.lit(json.dumps(self.buckets, ensure_ascii=False)),
            f"array<map<string,{self.value_type}>>",
        )

    def get(self, key: Column) -> Column:
        """The value for ``key``, or null when the key is absent."""
        slot = (F.pmod(F.xxhash64(key), F.lit(self.n_buckets)) + 1).cast("int")
        return F.element_at(self._table(), slot)[key]

    def contains(self, key: Column) -> Column:
        """True when ``key`` is one of the dictionary's keys."""
        return membership(key, self.keys)


def membership(key: Column, values) -> Column:
    """Hashed set membership; false (not null) for an empty set."""
    values = sorted(values)
    if not values:
        return F.lit(False)
    return key.isin(values)


def dictionary_rows(
    table: DataFrame, kind: str, key: str, text_value: str | None, int_value: str | None, limit: int
) -> DataFrame:
    """``(kind, k, s, i, h)`` rows of one dictionary, at most ``limit`` of them.

    Several dictionaries in this shape can be unioned and collected in one
    job; ``h`` is the Spark hash that places each key in its lookup bucket.
    """
    return (
        table.filter(F.col(key).isNotNull())
        .select(
            F.lit(kind).alias("kind"),
            F.col(key).cast("string").alias("k"),
            (F.col(text_value).cast("string") if text_value else F.lit(None).cast("string")).alias("s"),
            (F.col(int_value).cast("int") if int_value else F.lit(None).cast("int")).alias("i"),
            F.xxhash64(F.col(key).cast("string")).alias("h"),
        )
        .limit(limit)
    )


def build_lookup(entries: list[tuple[str, object, int]], value_type: str) -> Lookup:
    """A :class:`Lookup` from ``(key, value, spark_hash)`` triples with unique keys."""
    n_buckets = max(1, len(entries) // KEYS_PER_BUCKET)
    buckets: list[dict] = [{} for _ in range(n_buckets)]
    for k, v, h in entries:
        buckets[h % n_buckets][k] = v
    return Lookup(value_type, n_buckets, buckets, frozenset(k for k, _, _ in entries))


def collect_lookup(
    table: DataFrame,
    key: str,
    value: str,
    value_type: str,
    max_entries: int = MAX_INLINE_ENTRIES,
) -> Lookup | None:
    """Collect one dictionary with unique keys into a :class:`Lookup`.

    Returns ``None`` when the dictionary holds more than ``max_entries`` keys,
    so that the caller takes its join-based path.
    """
    text_value, int_value = (value, None) if value_type == "string" else (None, value)
    rows = dictionary_rows(table, "d", key, text_value, int_value, max_entries + 1).collect()
    if len(rows) > max_entries:
        return None
    return build_lookup([(r["k"], r["s"] if value_type == "string" else r["i"], r["h"]) for r in rows], value_type)


def collect_word_set(table: DataFrame, word: str, max_entries: int = MAX_INLINE_ENTRIES) -> frozenset | None:
    """Collect a word list for membership tests; ``None`` when it is too large."""
    rows = table.select(F.col(word).alias("w")).filter(F.col("w").isNotNull()).distinct() \
        .limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        return None
    return frozenset(r["w"] for r in rows)

"""Exact search for the earliest similar set of words, by parts of the sets that must be equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.session import stored

# Sets about this large or larger meet on one equal part; smaller ones, which have fewer parts, on two.
SINGLE_FROM = 54


def _apart(sizes: Column, least: float) -> Column:
    """The words that only one of two similar sets can hold, at most; ``sizes`` is the sum of their sizes."""
    return F.floor((1 - least) / (1 + least) * sizes + 1e-9).cast("int")


def _hashed(sets: DataFrame) -> DataFrame:
    """``sets`` (id, words) as (id, size, hashes, bits).

    ``bits`` are 256 bits, each the parity of the words that fall on it. Two
    sets differ by at least as many words as bits.
    """
    hashes = F.array_sort(F.transform("words", lambda w: F.xxhash64(w)))
    hashed = stored(sets.select("id", F.size("words").alias("size"), hashes.alias("hashes")), "set-hashes")

    def parity(number: int) -> Column:
        mine = F.filter("hashes", lambda h: F.pmod(F.shiftright(h, 40), F.lit(4)) == number)
        bit = F.transform(mine, lambda h: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(h, 48), F.lit(64)).cast("int")))
        return F.aggregate(bit, F.lit(0).cast("bigint"), lambda all_bits, b: all_bits.bitwiseXOR(b))

    return hashed.select("*", F.array(*map(parity, range(4))).alias("bits"))


def _differing_bits(a: Column, b: Column) -> Column:
    return sum((F.coalesce(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))), F.lit(0)) for i in range(4)), F.lit(0))


def _one_word_apart(hashed: DataFrame, least: float) -> DataFrame:
    """Pairs (id, other) of small sets of which the larger has one more word; such sets can't differ by more.

    A set has no more such pairs with smaller sets than it has words.
    """
    without = F.transform("hashes", lambda _, i: F.xxhash64(F.filter("hashes", lambda _, j: i != j)))
    larger = hashed.where(_apart(2 * F.col("size") - 1, least) == 1).select(F.col("id").alias("a"), F.explode(without).alias("key"))
    smaller = hashed.where(_apart(2 * F.col("size") + 1, least) == 1).select(F.col("id").alias("b"), F.xxhash64("hashes").alias("key"))
    return larger.join(smaller, "key").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("other"))


def _keyed(hashed: DataFrame, least: float) -> DataFrame:
    """``(key, id, size, bits)``: similar sets that can differ by two words or more share a key.

    All words are dealt to parts by their hashes. If two sets differ by n words,
    they differ in n parts at most, so of n + 2 parts two are equal. A key is what
    a set has in two parts. Unlike single words, which ever more sets share
    in a vocabulary of limited size, equal parts hardly occur by chance. Large sets
    would have too many pairs of parts, and their keys are single parts.

    How far two sets can differ depends on both sizes, so a set has keys for each
    number that is possible with a similar set. Large numbers are rounded up.
    """
    size = F.col("size")
    smallest, largest = F.ceil(least * size - 1e-9), F.floor(size / least + 1e-9)

    def rounded(n: Column) -> Column:
        step = F.greatest(F.lit(1), F.floor(n / 8)).cast("int")
        return (F.ceil(n / step) * step).cast("int")

    differ = F.sequence(F.greatest(_apart(size + smallest, least), F.lit(2)), _apart(size + largest, least))
    each = hashed.where(_apart(size + largest, least) >= 2)
    each = each.select("*", F.explode(F.array_distinct(F.transform(differ, rounded))).alias("apart"))

    apart = F.col("apart")
    small = apart < _apart(F.lit(2 * SINGLE_FROM), least)
    count = F.when(small, apart + 2).otherwise(apart + 1)
    parts = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(F.filter("hashes", lambda h: F.pmod(h, count) == i)))

    def pairs(held: Column) -> Column:
        return F.flatten(F.transform(held, lambda p, i: F.transform(F.slice(held, i + 2, F.size(held)), lambda q, j: F.xxhash64(apart, i, j, p, q))))

    def singles(held: Column) -> Column:
        return F.transform(held, lambda p, i: F.xxhash64(apart, i, p))

    # Bound once as the only element of an array, so the parts are not computed again for each pair.
    keys = F.flatten(F.transform(F.array(parts), lambda held: F.when(small, pairs(held)).otherwise(singles(held))))
    folded = F.array(F.col("bits")[0].bitwiseXOR(F.col("bits")[1]).bitwiseXOR(F.col("bits")[2]).bitwiseXOR(F.col("bits")[3]))
    bits = F.when(small, folded).otherwise(F.col("bits"))
    return each.select(F.explode(keys).alias("key"), "id", "size", bits.alias("bits"))


def earliest_similar(sets: DataFrame, least: float = 0.8) -> DataFrame:
    """``(id, source, similarity)``: the smallest id of another set that is similar to each set, if it is smaller.

    ``sets`` is (id, words) with different sets of distinct words and ids in
    any type that has an order. Similarity is the number of shared words divided by the number in
    either set, and must be at least ``least`` (above a half). No pair of similar sets is missed.

    Sets meet on keys of parts that they have in common. Each is first compared with the
    earliest set of each of its keys only. In a campaign that settles nearly
    all copies. After that, a set is compared only with those that are earlier than
    what it has found, so thousands of variants of one text make no pairs among each other.
    """
    hashed = _hashed(sets)
    keyed = stored(_keyed(hashed, least), "set-keys")

    def near(a: str, b: str) -> Column:
        """Whether two sets may be similar by their sizes and bits."""
        size, other = F.col(f"{a}size"), F.col(f"{b}size")
        fits = (other >= least * size - 1e-9) & (size >= least * other - 1e-9)
        return fits & (_differing_bits(F.col(f"{a}bits"), F.col(f"{b}bits")) <= _apart(size + other, least))

    def best(pairs: DataFrame) -> DataFrame:
        """The earliest of the sets in ``pairs`` (id, other) that is similar, by their words."""
        both = pairs.distinct().join(sets.select("id", "words"), "id")
        both = both.join(sets.select(F.col("id").alias("other"), F.col("words").alias("other_words")), "other")
        shared = F.size(F.array_intersect("words", "other_words"))
        alike = both.withColumn("similarity", shared / (F.size("words") + F.size("other_words") - shared)).where(F.col("similarity") >= least)
        return alike.groupBy("id").agg(F.min(F.struct(F.col("other").alias("source"), "similarity")).alias("found"))

    firsts = keyed.groupBy("key").agg(F.min(F.struct("id", "size", "bits")).alias("first"), F.count("*").alias("n")).where("n > 1")
    met = stored(keyed.join(firsts, "key"), "sets-with-keys-in-common")
    with_first = met.where((F.col("first.id") < F.col("id")) & near("", "first.")).select("id", F.col("first.id").alias("other"))
    found = stored(best(with_first.union(_one_word_apart(hashed, least))), "first-matches")
    # Keys of which only the first set is left to look at are done.
    several = met.where("n > 2")
    bound = F.coalesce("found.source", "id").alias("bound")
    rest = several.join(found, "id", "left").select("key", "id", "size", "bits", bound, F.col("first.id").alias("first")).where("first < bound")
    others = several.select("key", F.struct("id", "size", "bits").alias("other"))
    earlier = (F.col("other.id") < F.col("bound")) & (F.col("other.id") > F.col("first"))
    more = best(rest.join(others, "key").where(earlier & near("", "other.")).select("id", F.col("other.id").alias("other")))
    both = found.union(more).groupBy("id").agg(F.min("found").alias("found"))
    return both.select("id", "found.source", "found.similarity")

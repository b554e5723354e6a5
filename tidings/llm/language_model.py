"""A hierarchical Pitman-Yor language model of a whole corpus, and the texts' probabilities under it.

Words are seated in restaurants, one for each preceding word; they share a
parent, which backs off to a uniform base. The restaurants stay distributed by
ranges of hashes of the preceding word, and only their numbers of tables are
summed for the parent. They tell the frequent words apart and serve all others
as one dish. A restaurant of its own splits that dish among the rare words. A
word occurs as often as its restaurant has customers, since a word or an end mark
follows each word. So its count, too, comes from where the restaurant is. Seatings
are drawn by Gibbs sampling in several independent chains, and predictive
probabilities are averaged.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.tables import read_documents, saved

BLOCK = 4_000_000  # bytes of text in a block, about
CONTEXTS = 8_000_000  # bytes of text for each range of contexts, about
CODEC = "zstd"  # packed numbers take about half the disk that they take with Spark's default
CELLS = "cell int, n bigint"
STRENGTH = 1.0
DISCOUNT, RARE_DISCOUNT = 0.5, 0.75  # rare words are mostly new ones


def tokens(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def frequent_words(docs: DataFrame, size: int) -> list[bytes]:
    """About the ``size`` most frequent words of the documents to learn from, most frequent first.

    Each batch of documents reports its own most frequent words, so a word
    that is nowhere among the first can be missed; the model stays exact
    whichever words are chosen.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = Counter()
            for text in batch["text"]:
                total.update(tokens(text))
            yield pd.DataFrame(total.most_common(2 * size), columns=["word", "n"])

    counted = docs.where("learn").select("text").mapInPandas(count, "word binary, n bigint")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [bytes(r["word"]) for r in top.collect()]


def to_bytes(numbers: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then their next ones, and so on; the high bytes are much alike and compress to little."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def from_bytes(parts: Iterable[bytes], kind: type) -> np.ndarray:
    """The numbers of all ``parts``, each made by ``to_bytes``."""
    size = np.dtype(kind).itemsize
    places = np.concatenate([np.frombuffer(p, np.uint8).reshape(size, len(p) // size) for p in parts], axis=1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


class Dishes:
    """Numbers words as dishes: frequent words, then all rare ones, then the end of a text."""

    def __init__(self, words: list[bytes]):
        self.words = {w: i for i, w in enumerate(words)}
        self.rare, self.end = len(words), len(words) + 1
        self.size = len(words) + 2


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in groups of about ``BLOCK`` bytes of text."""
    for batch in batches:
        group = batch["text"].str.len().cumsum() // BLOCK
        yield from (rows for _, rows in batch.groupby(group.to_numpy()))


def pack_texts(docs: DataFrame, dishes: Dishes, ranges: int) -> DataFrame:
    """The texts in blocks, as numbers of the block's distinct pairs of a preceding word and a dish.

    A block has a row for its texts (doc_ids, sizes, cells) and one for its
    pairs in each range of hashes of the preceding word (contexts, rare, widths,
    dishes, n). Pairs are numbered in the order of these rows.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh64_intdigest

        task = TaskContext.get().partitionId()
        for block, rows in enumerate(_blocks(batches)):
            numbers = defaultdict(count(1).__next__)  # 0 is the end of a text, which also precedes the next one
            # Only one text at a time is held as words.
            parts = [np.fromiter(chain(map(numbers.__getitem__, t), (0,)), np.int32, len(t) + 1) for t in map(tokens, rows["text"])]
            sizes, word = np.array([len(p) for p in parts], np.int32), np.concatenate(parts)
            del parts
            hashes = np.array([xxh64_intdigest(b" "), *map(xxh64_intdigest, numbers)], np.uint64)
            served = np.array([dishes.end, *map(dishes.words.get, numbers, repeat(dishes.rare))], np.int64)
            pairs, cells = np.unique(np.append(np.int64(0), word[:-1]) * dishes.size + served[word], return_inverse=True)
            n = np.bincount(cells, np.repeat(rows["learn"].to_numpy(np.int8), sizes), len(pairs)).astype(np.int32)
            before, dish = np.divmod(pairs, dishes.size)
            where = (hashes[before] % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(where, kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            dish = dish.astype(np.int32)
            name, out = f"{task}-{block}", []
            for part in np.split(order, np.flatnonzero(np.diff(where[order])) + 1):
                held, widths = np.unique(before[part], return_counts=True)
                columns = hashes[held], served[held] == dishes.rare, widths.astype(np.int32), dish[part], n[part]
                out.append((name, int(where[part[0]]), *map(to_bytes, columns), None, None, None))
            ids = rows["doc_id"].astype("Int64").astype(object).where(rows["doc_id"].notna(), None).tolist()
            out.append((name, None, None, None, None, None, None, ids, to_bytes(sizes), to_bytes(place[cells])))
            table = pd.DataFrame(out, columns=["block", "range", "contexts", "rare", "widths", "dishes", "n", "doc_ids", "sizes", "cells"])
            yield table.astype({"range": "Int32"})

    schema = "block string, range int, contexts binary, rare binary, widths binary, dishes binary, n binary"
    schema += ", doc_ids array<bigint>, sizes binary, cells binary"
    return saved(docs.select(F.col("doc_id").cast("bigint"), "learn", "text").mapInPandas(cut, schema), "packed-texts", CODEC)


def gather_contexts(packed: DataFrame, ranges: int, size: int) -> DataFrame:
    """The pairs of all blocks by range of contexts, each once with its number of occurrences.

    ``rare`` tells which contexts are rare words; ``blocks``, ``lengths`` and
    ``entries`` tell which pairs each block asked for.
    """

    def whole(rows: list[tuple]) -> pd.DataFrame:
        number, blocks, *columns = zip(*rows)
        hashes, is_rare, widths, dish, n = map(from_bytes, columns, (np.uint64, np.bool_, np.int32, np.int32, np.int32))
        _, first, held = np.unique(hashes, return_index=True, return_inverse=True)
        context = np.repeat(held, widths)
        pairs, entries = np.unique(context * size + dish, return_inverse=True)
        n = np.bincount(entries, n, len(pairs)).astype(np.int64)
        lengths = [len(d) // 4 for d in columns[3]]
        packed = map(to_bytes, (pairs, n, is_rare[first], entries.astype(np.int32)))
        return pd.DataFrame([(number[0], list(blocks), lengths, *packed)], columns=["range", "blocks", "lengths", "pairs", "n", "rare", "entries"])

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for _, held in groupby(rows, key=itemgetter(0)):
            yield whole(list(held))

    parts = packed.where("range is not null").select("range", "block", "contexts", "rare", "widths", "dishes", "n")
    # By number, since hashes would send several ranges to one task, which holds all that it gets.
    parts = parts.repartitionById(ranges, "range").sortWithinPartitions("range")
    schema = "range int, blocks array<string>, lengths array<int>, pairs binary, n binary, rare binary, entries binary"
    return saved(parts.mapInPandas(join, schema), "contexts", CODEC)


def word_counts(pairs: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    """How often each context's word occurs in the texts to learn from."""
    return np.bincount(pairs // size, n).astype(np.int64)


def count_of_counts(contexts: DataFrame, size: int) -> pd.DataFrame:
    """Each number of occurrences (times), from 1, and how many rare and how many other words have it (rare, words)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pairs, n, rare in batch.itertuples(index=False):
                counts = word_counts(from_bytes([pairs], np.int64), from_bytes([n], np.int64), size)
                found = pd.DataFrame({"rare": from_bytes([rare], np.bool_), "times": counts})
                yield found.groupby(["rare", "times"]).size().reset_index(name="words")

    found = contexts.select("pairs", "n", "rare").mapInPandas(count, "rare boolean, times bigint, words bigint").where("times > 0")
    return found.groupBy("rare", "times").agg(F.sum("words").alias("words")).orderBy("times").toPandas()


def seat(customers: np.ndarray, pull: np.ndarray, draw: np.random.Generator, discount: float = DISCOUNT) -> np.ndarray:
    """Tables that the customers of each dish take when they are seated anew, one after the other.

    The customer after n others at t tables opens a table with odds ``pull``
    to n - t * ``discount``. From the 32nd on they come in groups of a
    sixteenth of those seated, within which the odds are taken as constant.
    """
    tables = np.minimum(customers, 1)
    active = np.flatnonzero(customers > 1)
    seated, opened = np.ones(len(active), np.int64), np.ones(len(active), np.int64)
    left, draws = customers[active] - 1, pull[active]
    while len(active):
        group = np.minimum(np.maximum(seated // 16, 1), left)
        opened += draw.binomial(group, draws / (draws + seated - discount * opened))
        seated, left = seated + group, left - group
        if not left.all():
            done, on = left == 0, left > 0
            tables[active[done]] = opened[done]
            active, seated, opened, left, draws = (x[on] for x in (active, seated, opened, left, draws))
    return tables


class Restaurants:
    """The restaurants of some contexts in one Gibbs chain, from the (context, dish) pairs that occur or are asked for."""

    def __init__(self, pairs: np.ndarray, n: np.ndarray, size: int, seed: list[int]):
        context, self.dish = np.divmod(pairs, size)
        self.context = np.unique(context, return_inverse=True)[1]
        self.n, self.tables = n, np.minimum(n, 1)
        self.total = np.bincount(self.context, n)
        self.open = np.flatnonzero(n > 1)  # others have as many tables as customers
        self.draw = np.random.default_rng(seed)

    def pull(self) -> np.ndarray:
        """Weight of the parent in each context."""
        return STRENGTH + DISCOUNT * np.bincount(self.context, self.tables)

    def reseat(self, parent: np.ndarray) -> None:
        spread = self.pull()[self.context[self.open]] * parent[self.dish[self.open]]
        self.tables[self.open] = seat(self.n[self.open], spread, self.draw)

    def predictions(self, parent: np.ndarray) -> np.ndarray:
        spread = self.pull()[self.context] * parent[self.dish]
        return (self.n - DISCOUNT * self.tables + spread) / (STRENGTH + self.total[self.context])


def mean_predictions(pairs: np.ndarray, n: np.ndarray, parents: np.ndarray, burn_in: int, seed: int) -> np.ndarray:
    """Probability of each pair's dish in its context, averaged over the chains and sweeps of ``parents``."""
    mean = np.zeros(len(pairs))
    for chain_no, chain_parents in enumerate(parents):
        seated = Restaurants(pairs, n, parents.shape[2], [chain_no, seed])
        for sweep, parent in enumerate(chain_parents):
            if sweep:
                seated.reseat(chain_parents[sweep - 1])
            if sweep >= burn_in:
                mean += seated.predictions(parent)
    return mean / (len(parents) * (parents.shape[1] - burn_in))


def sample_parents(contexts: DataFrame, size: int, chains: int, sweeps: int) -> np.ndarray:
    """The shared parent's probability of each dish, by chain and sweep.

    In each sweep the tasks seat their contexts anew and only the numbers of
    tables are summed. A task repeats the earlier sweeps from the same seed
    instead of storing its seating.
    """
    parents = np.zeros((chains, 0, size))
    draws = [np.random.default_rng(c) for c in range(chains)]
    root, spare = None, None
    for _ in range(sweeps):

        def count_tables(batches: Iterator[pd.DataFrame], parents=parents) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for number, pairs, n in batch.itertuples(index=False):
                    pairs, n = from_bytes([pairs], np.int64), from_bytes([n], np.int64)
                    for chain_no, chain_parents in enumerate(parents):
                        seated = Restaurants(pairs, n, size, [chain_no, number])
                        for parent in chain_parents:
                            seated.reseat(parent)
                        tables = np.bincount(seated.dish, seated.tables, size).astype(np.int64)
                        yield pd.DataFrame({"cell": chain_no * size + np.arange(size), "n": tables})

        guests = sum_cells(contexts.select("range", "pairs", "n").mapInPandas(count_tables, CELLS), chains * size).reshape(chains, size)
        if root is None:
            root = np.minimum(guests, 1)
        else:
            root = np.array([seat(g, np.full(size, s), d) for g, s, d in zip(guests, spare.ravel(), draws)])
        spare = (STRENGTH + DISCOUNT * root.sum(1, keepdims=True)) / size
        parent = (guests - DISCOUNT * root + spare) / (STRENGTH + guests.sum(1, keepdims=True))
        parents = np.concatenate([parents, parent[:, None]], axis=1)
    return parents


def sum_cells(counted: DataFrame, size: int) -> np.ndarray:
    found = counted.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, np.int64)
    out[found["cell"]] = found["n"]
    return out


def rare_predictions(times: np.ndarray, words: np.ndarray, distinct: int, sweeps: int, seed: int = 1) -> tuple[np.ndarray, float]:
    """Probability of a rare word by its number of occurrences, and of an unknown one, given that it is rare."""
    draw, tables = np.random.default_rng(seed), np.ones(len(times))
    mean, unknown, total = np.zeros(len(times)), 0.0, STRENGTH + (times * words).sum()
    for _ in range(sweeps):
        spare = (STRENGTH + RARE_DISCOUNT * (tables * words).sum()) / (distinct + 1)
        mean += (times - RARE_DISCOUNT * tables + spare) / total / sweeps
        unknown += spare / total / sweeps
        seatings = seat(np.repeat(times, 16), np.full(16 * len(times), spare), draw, RARE_DISCOUNT)  # words of equal counts are alike
        tables = seatings.reshape(-1, 16).mean(1)
    return mean, unknown


def score_texts(docs: DataFrame, learn: Column, frequent: int = 8192, chains: int = 3, sweeps: int = 6, burn_in: int = 2) -> DataFrame:
    """Log10 probability of each text of ``docs`` (doc_id, text) under a model of the rows where ``learn`` holds.

    ASCII letters are lower-cased and words split at ASCII white space; each
    text ends in an end mark, which counts as a token. A null text is empty.
    Returns doc_id, n_tokens, n_known (tokens that occur in the texts to learn
    from), train_tokens, base_score (a unigram model with add-one smoothing) and
    score. Rows may lack an id or repeat; each is scored. ``frequent`` bounds
    the dishes, and with them the tables that every task holds; every preceding
    word is a context of its own.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.select("doc_id", text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    dishes = Dishes(frequent_words(docs, frequent))
    ranges = max(1, -(-(docs.select(F.sum(F.length("text"))).first()[0] or 0) // CONTEXTS))
    texts = pack_texts(docs, dishes, ranges)
    contexts = gather_contexts(texts, ranges, dishes.size)
    counts = count_of_counts(contexts, dishes.size)
    train, distinct = int((counts["times"] * counts["words"]).sum()), int(counts["words"].sum())
    times, words = counts.loc[counts["rare"].astype(bool), ["times", "words"]].to_numpy(np.int64).T
    rare, unknown = rare_predictions(times, words, distinct, sweeps)
    parents = sample_parents(contexts, dishes.size, chains, sweeps)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, blocks, lengths, pairs, n, is_rare, entries in batch.itertuples(index=False):
                pairs, n, entries = from_bytes([pairs], np.int64), from_bytes([n], np.int64), from_bytes([entries], np.int32)
                logs = np.log10(mean_predictions(pairs, n, parents, burn_in, number)).astype(np.float32)
                counts, is_rare, context = word_counts(pairs, n, dishes.size), from_bytes([is_rare], np.bool_), pairs // dishes.size
                columns, cuts = {"logs": logs, "counts": counts[context], "rare": is_rare[context]}, np.cumsum(lengths)[:-1]
                parts = {c: list(map(to_bytes, np.split(x[entries], cuts))) for c, x in columns.items()}
                yield pd.DataFrame({"block": blocks, "range": number} | parts)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_count = np.log10(np.append(unknown, rare))
        for batch in batches:
            for ids, sizes, cells, logs, counts, is_rare in batch.itertuples(index=False):
                sizes, cells = from_bytes([sizes], np.int32), from_bytes([cells], np.int32)
                # The words and end marks that precede a text's tokens are, in another order, the tokens themselves.
                logs, counts, is_rare = map(from_bytes, (logs, counts, is_rare), (np.float32, np.int64, np.bool_))
                logs = logs.astype(np.float64)
                logs[is_rare] += by_count[np.searchsorted(np.append(0, times), counts[is_rare])]  # their shares of the rare words' dish
                smooth = np.log10(counts + 1.0) - np.log10(train + distinct + 1.0)
                first = np.cumsum(sizes) - sizes
                each = (counts > 0).astype(np.int64), smooth, logs
                is_known, base, log = (np.add.reduceat(x[cells], first) for x in each)
                columns = {"doc_id": pd.array([None if pd.isna(i) else int(i) for i in ids], "Int64"), "n_tokens": sizes, "n_known": is_known}
                yield pd.DataFrame(columns | {"train_tokens": train, "base_score": base, "score": log})

    answers = contexts.mapInPandas(answer, "block string, range int, logs binary, counts binary, rare binary").groupBy("block")
    answers = answers.agg(F.array_sort(F.collect_list(F.struct("range", "logs", "counts", "rare"))).alias("answers"))
    asked = texts.where("range is null").select("block", "doc_ids", "sizes", "cells").join(answers, "block")
    return asked.select("doc_ids", "sizes", "cells", "answers.logs", "answers.counts", "answers.rare").mapInPandas(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def run_text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; one of seven folds, by a checksum of doc_id, is held out from learning."""
    docs = read_documents(spark, base_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    scores = score_texts(docs, learn=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])

"""Grouping of sparse word vectors into themes by cosine, within each group of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import stored

SAMPLE = 1_000  # vectors of a group at most from which its first centres are found
SETTLED = 0.95


def _unit_rows(words: pd.Series, weights: pd.Series) -> tuple[np.ndarray, list]:
    places: dict = {}
    for row in words:
        for w in row:
            places.setdefault(w, len(places))
    x = np.zeros((len(words), len(places)), np.float32)
    for i, (row, values) in enumerate(zip(words, weights)):
        x[i, [places[w] for w in row]] = values
    return x, list(places)


def _sample_centres(k: int, rounds: int = 30):
    """Centres of one group's sample: they start at vectors far from each other and follow their members."""

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        (x, words), n = _unit_rows(rows["words"], rows["weights"]), rows["n"].to_numpy(np.float32)
        picked, nearest = [0], x @ x[0]
        while len(picked) < min(k, len(x)):
            picked.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, x @ x[picked[-1]])
        centres = x[picked]
        for _ in range(rounds):
            theme = (x @ centres.T).argmax(1)
            sums = np.stack([n[theme == t] @ x[theme == t] for t in range(len(centres))])
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            moved = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
            if np.allclose(moved, centres, atol=1e-5):
                break
            centres = moved
        theme, word = np.nonzero(centres)
        found = {"group": rows["group"].iloc[0], "theme": theme, "word": [words[w] for w in word], "c": centres[theme, word]}
        return pd.DataFrame(found)

    return group


class _Centres:
    """The centres of all groups' themes, as large as the groups' vocabularies, and vectors placed apart from them."""

    def __init__(self, centres: DataFrame, k: int):
        table, self.k, self.groups = centres.toArrow(), k, {}
        self.moved: list[tuple] = []  # (group, id, theme)
        for group in pc.unique(table["group"]).to_pylist():
            own = table.filter(pc.equal(table["group"], group))
            words = own["word"].combine_chunks().dictionary_encode()
            matrix = np.zeros((len(words.dictionary), k))
            matrix[words.indices.to_numpy(), own["theme"].to_numpy()] = own["c"].to_numpy()
            length = np.linalg.norm(matrix, axis=0)
            self.groups[group] = words.dictionary, matrix / np.where(length > 0, length, 1), length > 0

    def cosines(self, rows: pa.RecordBatch) -> np.ndarray:
        """The cosine of each vector with each centre of its group; -1 for themes without one."""
        out = np.full((len(rows), self.k), -1.0)
        for group in pc.unique(rows["group"]).to_pylist():
            at = np.flatnonzero(pc.equal(rows["group"], group).to_numpy(zero_copy_only=False))
            part = rows.take(pa.array(at))
            words, matrix, used = self.groups[group]
            place = pc.index_in(part["words"].flatten(), value_set=words)
            weight = np.where(place.is_valid().to_numpy(zero_copy_only=False), part["weights"].flatten().to_numpy(), 0)
            ends = np.cumsum(pc.list_value_length(part["words"]).to_numpy())
            products = np.add.reduceat(weight[:, None] * matrix[place.fill_null(0).to_numpy()], np.append(0, ends[:-1]))
            out[at] = np.where(used, products, -1.0)
        return out

    def themes(self, rows: pa.RecordBatch) -> np.ndarray:
        theme = self.cosines(rows).argmax(1)
        for group, id, to in self.moved:
            theme[pc.and_(pc.equal(rows["group"], group), pc.equal(rows["id"], id)).to_numpy(zero_copy_only=False)] = to
        return theme


def _with_columns(vectors: DataFrame, keep: list[str], columns: str, of: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """The columns ``keep`` of ``vectors`` and those that ``of`` computes for a batch of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if len(rows):
                found = [pa.array(c) for c in of(rows)]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in keep), *found], [*keep, *names])

    names = [c.split()[0] for c in columns.split(", ")]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*keep).schema)
    return vectors.mapInArrow(add, f"{kept}, {columns}")


def _centres_of(vectors: DataFrame, places: _Centres) -> DataFrame:
    """``(group, theme, word, c)``: the sums of the vectors that ``places`` puts in each theme."""
    placed = _with_columns(vectors, ["group", "n", "words", "weights"], "theme bigint", lambda rows: [places.themes(rows)])
    each = placed.select("group", "theme", "n", F.explode(F.arrays_zip("words", "weights")).alias("w"))
    sums = each.groupBy("group", "theme", F.col("w.words").alias("word")).agg(F.sum(F.col("n") * F.col("w.weights")).alias("c"))
    return stored(sums, "centres")


def _judged(vectors: DataFrame, places: _Centres, centres: _Centres) -> DataFrame:
    """Each vector's theme, the theme whose centre is closest now, how close that is, and whether its own is as close."""

    def judge(rows: pa.RecordBatch) -> list:
        theme, cosine = places.themes(rows), centres.cosines(rows)
        fit = cosine.max(1)
        return [theme, cosine.argmax(1), fit, cosine[np.arange(len(theme)), theme] >= fit - 1e-12]

    return _with_columns(vectors, ["group", "id", "n"], "theme bigint, closest bigint, fit double, stays boolean", judge)


def _fill_empty(near: DataFrame, k: int) -> list:
    """(group, id, theme) of vectors that fit their own themes worst, for the themes that nothing came closest to."""
    groups = near.groupBy("group").agg(F.collect_set("closest").alias("used"), F.count("*").alias("vectors"))
    empty = F.array_except(F.sequence(F.lit(0).cast("bigint"), F.lit(k - 1).cast("bigint")), "used")
    empty = F.slice(empty, 1, F.least(F.lit(k), "vectors").cast("int") - F.size("used"))
    groups = groups.select("group", empty.alias("empty")).where("size(empty) > 0")
    stay = near.groupBy("group", "closest").agg(F.max_by("id", F.struct("fit", "id")).alias("id")).select("group", "id")
    order = F.row_number().over(Window.partitionBy("group").orderBy("fit", "id"))
    worst = near.select("group", "id", "fit").join(stay, ["group", "id"], "left_anti").withColumn("place", order).where(F.col("place") <= k)
    moved = worst.join(groups, "group").where(F.col("place") <= F.size("empty"))
    return moved.select("group", "id", F.col("empty")[F.col("place") - 1]).collect()


def find_themes(vectors: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """``(group, id, theme)`` and the centres ``(group, theme, word, c)``, themes numbered from 0 to ``k`` - 1 within each group.

    ``vectors`` is (group, id, n, words, weights): different vectors of length 1
    and how many rows have each. A theme's centre is the sum of its rows'
    vectors. Members and centres are found in turn until for 95% of each
    group's rows no other theme's centre is closer than their own. No theme is
    empty in a group with ``k`` vectors or more.

    The first centres come from a sample of at most 1,000 vectors of each group. After
    that, every round takes all vectors. Tasks get the centres, which grow
    with the vocabulary only, so vectors are read where they lie and never shuffled.
    """
    draw = F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64("id"), "id"))
    sample = vectors.withColumn("draw", draw).where(F.col("draw") <= SAMPLE).drop("draw")
    schema = f"group {vectors.schema['group'].dataType.simpleString()}, theme bigint, word string, c double"
    first = stored(sample.groupBy("group").applyInPandas(_sample_centres(k), schema), "centres")
    places = _Centres(first, k)
    while True:
        table = _centres_of(vectors, places)
        centres = _Centres(table, k)
        near = _judged(vectors, places, centres)
        most = F.least(F.lit(k), F.count("*"))
        groups = near.groupBy("group").agg(
            (F.sum(F.when(F.col("stays"), F.col("n")).otherwise(0)) / F.sum("n")).alias("settled"),
            (most - F.size(F.collect_set("theme"))).alias("empty"),
            (most - F.size(F.collect_set("closest"))).alias("to_fill"),
        )
        settled, empty, to_fill = groups.agg(F.min("settled"), F.max("empty"), F.max("to_fill")).first()
        if settled is None or settled >= SETTLED and empty <= 0:
            return stored(_with_columns(vectors, ["group", "id"], "theme bigint", lambda rows: [places.themes(rows)]), "themes"), table
        if to_fill > 0:
            centres.moved = [tuple(m) for m in _fill_empty(stored(near, "themes"), k)]
        places = centres

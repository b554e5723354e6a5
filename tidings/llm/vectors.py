"""Near-duplicate vectors through a nearest-neighbour graph refined by NN-descent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.components import connected_components
from tidings.llm.tables import saved

LINK_SCHEMA = "a bigint, b bigint, cosine double"
BLOCK = 512  # vectors compared with each other at the start, and in a tile of the exact check


def _matrix(batch: pa.RecordBatch, column: int, row: int) -> np.ndarray:
    """Unit vectors, one a row, from a list of packed vectors."""
    packed = batch.column(column)[row].as_py()
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def distinct_unit_vectors(vectors: DataFrame) -> DataFrame:
    """(id, n, unit) of each distinct usable vector: smallest vec_id, number of rows, packed unit vector.

    Null, empty and zero vectors and those with null or non-finite components
    are left out. Equal vectors are one class, however many rows hold them.
    """

    @F.pandas_udf("binary")
    def unit(values: pd.Series) -> pd.Series:
        out = []
        for v in values:
            v = np.asarray(v, np.float64)
            with np.errstate(all="ignore"):
                v = v / np.abs(v).max() if len(v) else v  # so that squares neither overflow nor vanish
                v = v / np.linalg.norm(v)
            out.append(v.tobytes() if len(v) and np.isfinite(v).all() else None)
        return pd.Series(out, dtype=object)

    usable = vectors.where("embedding is not null and not exists(embedding, x -> x is null) and vec_id is not null")
    classes = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    return classes.select("id", "n", unit(F.col("embedding").cast("array<double>")).alias("unit")).where("unit is not null")


def _best(links: DataFrame, size: int) -> DataFrame:
    """The ``size`` nearest neighbours of each node."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return links.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")


def _compare_all(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """For each row's set of vectors, every member's ``keep`` nearest others in the set, in both directions.

    Members of one group are known to be connected and are not compared.
    """
    for batch in batches:
        out = []
        for row in range(batch.num_rows):
            ids = batch.column(0)[row].values.to_numpy()
            if len(ids) < 2:
                continue
            unit = _matrix(batch, 1, row)
            cosine = unit @ unit.T
            group = batch.column(2)[row].values.to_numpy()
            cosine[group[:, None] == group] = -2
            k = min(keep, len(ids) - 1)
            near = np.argpartition(cosine, -k, axis=1)[:, -k:]
            a, b, c = np.repeat(ids, k), ids[near].ravel(), np.take_along_axis(cosine, near, 1).ravel()
            a, b, c = (x[c > -2] for x in (a, b, c))
            out.append((np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([c, c])))
        if out:
            a, b, c = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(c)], ["a", "b", "cosine"])


def _sets(members: DataFrame, *keys: str) -> DataFrame:
    grouped = members.groupBy(*keys).agg(F.collect_list(F.struct("id", "unit", "component")).alias("m"))
    return grouped.select("m.id", "m.unit", "m.component")


def starting_graph(units: DataFrame, neighbours: int, orders: int, seed: int = 7) -> DataFrame:
    """Neighbours found within blocks of vectors that lie on the same side of random planes."""
    sample = units.select("unit").first()
    rows = units.count()
    bits = max(1, int(np.ceil(np.log2(max(2, rows / BLOCK * 4)))))
    planes = np.random.default_rng(seed).standard_normal((len(sample["unit"]) // 8 if sample else 1, orders * bits))

    @F.pandas_udf("array<bigint>")
    def sides(packed: pd.Series) -> pd.Series:
        signs = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1) @ planes > 0
        return pd.Series(list(signs.reshape(len(packed), orders, bits) @ (1 << np.arange(bits))))

    keyed = saved(units.select("id", "unit", F.posexplode(sides("unit")).alias("order", "side")), "sides")
    sizes = saved(keyed.groupBy("order", "side").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "side-sizes")
    part = F.pmod(F.xxhash64("id", "order"), "parts").alias("part")
    blocks = keyed.join(sizes, ["order", "side"]).select("order", "side", part, "id", "unit", F.col("id").alias("component"))
    links = _sets(blocks, "order", "side", "part").mapInArrow(lambda b: _compare_all(b, neighbours), LINK_SCHEMA)
    return saved(_best(links.distinct(), neighbours), "neighbours")


def refine(graph: DataFrame, units: DataFrame, groups: DataFrame, neighbours: int) -> DataFrame:
    """One NN-descent round: compare the neighbours of each node with each other, keep the nearest.

    ``groups`` (node, component) names the groups that links connect so far. A
    list that a node's own group saturates is enlarged: it has ``neighbours``
    places for that group and as many for nodes outside it. A node's set holds
    its neighbours and at most twice as many of the nodes that list it, drawn
    by hash; that bounds the sets of hubs.
    """
    listed = graph.select(F.col("b").alias("a"), F.col("a").alias("b"))
    drawn = Window.partitionBy("a").orderBy(F.xxhash64("a", "b"))
    listed = listed.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= 2 * neighbours).drop("place")
    around = graph.select("a", "b").union(listed).union(units.select(F.col("id").alias("a"), F.col("id").alias("b")))
    named = units.join(groups, units["id"] == groups["node"], "left").select("id", "unit", F.coalesce("component", "id").alias("component"))
    members = around.distinct().join(named, F.col("b") == named["id"]).select("a", "id", "unit", "component")
    found = _sets(members, "a").mapInArrow(lambda b: _compare_all(b, 3), LINK_SCHEMA)
    links = graph.union(found).distinct()
    for end in ("a", "b"):
        links = links.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    own = F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False))
    order = Window.partitionBy("a", "own").orderBy(F.desc("cosine"), "b")
    links = links.withColumn("own", own).withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours)
    return saved(links.select("a", "b", "cosine"), "neighbours")


def count_links(units: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, links): for each vector the rows it links with, counted in its connected group.

    Every link lies inside a group, so comparing the tiles of each group with
    each other gives complete neighbour lists even where those of the graph
    are full. A tile pair returns one count for each vector, not the pairs.
    """
    members = saved(units.join(groups, units["id"] == groups["node"]).select("component", "id", "n", "unit"), "members")
    sizes = saved(members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "group-sizes")
    part = F.pmod(F.xxhash64("id"), "parts").alias("part")
    tiles = (
        members.join(sizes, "component")
        .select("component", "parts", part, F.struct("id", "n", "unit").alias("m"))
        .groupBy("component", "parts", "part")
        .agg(F.collect_list("m").alias("m"))
    )
    tiles = saved(tiles.select("component", "parts", "part", "m.id", "m.n", "m.unit"), "tiles")
    others = tiles.select("component", F.col("part").alias("other"), F.col("n").alias("other_n"), F.col("unit").alias("other_unit"))
    pairs = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).join(others, ["component", "other"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes = (batch.column(c)[row].values.to_numpy() for c in (0, 2))
                links = (_matrix(batch, 1, row) @ _matrix(batch, 3, row).T >= threshold) @ sizes
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["id", "links"])

    found = pairs.select("id", "unit", "other_n", "other_unit").mapInArrow(count, "id bigint, links bigint")
    return found.groupBy("id").agg(F.sum("links").alias("links"))


def audit_recall(units: DataFrame, groups: DataFrame, threshold: float, every: int = 50, least: int = 256) -> float:
    """Mean share of a vector's links that ``groups`` (node, component) joins, over drawn vectors that have links.

    One vector in ``every`` is drawn by hash, or more if that gives fewer than
    ``least``, and compared with all vectors. Each counts once, however many
    links it has, so a large group does not hide missed pairs.
    """
    named = units.join(groups, units["id"] == groups["node"], "left").select("id", "unit", F.coalesce("component", "id").alias("component"))
    named = saved(named, "named-units")
    rows = named.count()
    every = max(1, min(every, rows // least))

    def tiles(members: DataFrame, size: int) -> DataFrame:
        return saved(_sets(members.withColumn("part", F.pmod(F.hash("id"), F.lit(size // BLOCK + 1))), "part"), "audit-tiles")

    queries = tiles(named.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0), rows // every)
    pairs = tiles(named, rows).crossJoin(queries.toDF("query", "query_unit", "query_component"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, names, queries, query_names = (batch.column(c)[row].values.to_numpy() for c in (0, 2, 3, 5))
                near = (_matrix(batch, 1, row) @ _matrix(batch, 4, row).T >= threshold) & (ids[:, None] != queries)
                found = near & (names[:, None] == query_names)
                columns = [pa.array(queries), pa.array(near.sum(0)), pa.array(found.sum(0))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "links", "found"])

    counted = pairs.mapInArrow(search, "id bigint, links bigint, found bigint").groupBy("id")
    counted = counted.agg(F.sum("links").alias("links"), F.sum("found").alias("found")).where("links > 0")
    recall = counted.agg(F.avg(F.col("found") / F.col("links")).alias("recall")).first()["recall"]
    return 1.0 if recall is None else recall


def near_vectors(
    vectors: DataFrame, threshold: float = 0.95, neighbours: int = 8, orders: int = 4, least_recall: float = 0.99
) -> DataFrame:
    """Links and near-duplicate group of each row of ``vectors`` (vec_id, embedding).

    Returns vec_id, n_links (other rows with a cosine of at least ``threshold``),
    component_id (smallest vec_id that links reach) and kept (vec_id is
    component_id). Unusable vectors link with nothing. The graph is refined
    until no new link connects two groups, and again from more random planes
    while an audit against all vectors finds less than ``least_recall`` of a vector's links on average. Vectors
    are taken to be of one length: those of another length than the most common
    one link with nothing.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    units = saved(distinct_unit_vectors(vectors), "unit-vectors")
    lengths = units.groupBy(F.length("unit").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    units = units.where(F.length("unit") == (lengths["bytes"] if lengths else 0))
    graph, before = starting_graph(units, neighbours, orders), -1
    while True:
        groups = connected_components(graph.where(F.col("cosine") >= threshold))
        connected = groups.where("node <> component").count()
        if connected > before:
            before = connected
            graph = refine(graph, units, groups, neighbours)
            continue
        if audit_recall(units, groups, threshold) >= least_recall:
            break
        orders, before = 2 * orders, -1
        graph = saved(graph.union(starting_graph(units, neighbours, orders, seed=orders)).distinct(), "neighbours")
    links = saved(count_links(units, groups, threshold), "link-counts")
    classes = units.join(groups, units["id"] == groups["node"], "left").join(links, "id", "left")
    # A class of several rows links them with each other; a count within a group already holds the class itself.
    classes = classes.select("id", F.coalesce("component", "id").alias("component_id"), F.coalesce("links", "n").alias("around"))
    firsts = vectors.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("id"))
    named = saved(firsts.join(classes, "id").select("embedding", "component_id", "around"), "named-vectors")
    out = vectors.join(named, vectors["embedding"] == named["embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce(F.col("around") - 1, F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def run_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups at a cosine of 0.95 over all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"), threshold=0.95)

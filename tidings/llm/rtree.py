"""An R-tree over whole-number vectors, packed by sort-tile-recursive and kept in files.

The tree has three levels. Spark deals the vectors to tiles by the cuts of a
bounded sample; each tile becomes one file of leaf pages, packed in the same
way; and one table lists the tiles. Tiles and pages carry the smallest and
largest value of every component, so the inner product of any of their vectors
with a query lies in an interval known without reading them. Files lie in the
shared checkpoint folder, where every task can read single pages.
"""

from __future__ import annotations

import heapq
import uuid
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.quantized import matrix
from tidings.llm.tables import file_system, saved
from tidings.session import fresh_folder

SAMPLE = 16_384  # vectors that the cuts between tiles are taken from
TILE = 16_384  # vectors in a tile at most, about
PAGE = 1_024  # vectors in a leaf page at most
TILE_COLUMNS = ["name", "low", "high", "first_label", "last_label", "pages"]
TILE_SCHEMA = "name string, low array<bigint>, high array<bigint>, first_label bigint, last_label bigint, pages binary"


def _slabs(parts: int, axes: int) -> int:
    return int(np.ceil(parts ** (1 / axes) - 1e-9))


def pack(x: np.ndarray, parts: int, axes: int = 3) -> list[np.ndarray]:
    """Row numbers of ``x`` in about ``parts`` groups of equal size: sorted by one component, cut, and so on within each cut."""
    if parts <= 1 or not len(x):
        return [np.arange(len(x))]
    widest = np.argsort(-np.ptp(x, axis=0), kind="stable")[0]
    slabs = parts if axes == 1 else _slabs(parts, axes)
    out = []
    for rows in np.array_split(np.argsort(x[:, widest], kind="stable"), slabs):
        out += [rows[inner] for inner in pack(x[rows], -(-parts // slabs), axes - 1)]
    return out


def _cuts(sample: np.ndarray, parts: int, axes: int) -> tuple | None:
    """Nested (component, edges, inner cuts) that deal vectors to tiles as :func:`pack` does the sample."""
    if parts <= 1 or not axes or not len(sample):
        return None
    widest = int(np.argsort(-np.ptp(sample, axis=0), kind="stable")[0])
    slabs = _slabs(parts, axes)
    values = np.sort(sample[:, widest])
    edges = values[np.arange(1, slabs) * len(values) // slabs]
    at = np.searchsorted(edges, sample[:, widest], "right")
    return widest, edges, [_cuts(sample[at == slab], -(-parts // slabs), axes - 1) for slab in range(slabs)]


def _deal(x: np.ndarray, cuts: tuple | None) -> np.ndarray:
    """The tile of each row of ``x``."""
    if cuts is None:
        return np.zeros(len(x), np.int64)
    widest, edges, inner = cuts
    at = np.searchsorted(edges, x[:, widest], "right")
    out = np.empty(len(x), np.int64)
    for slab, deeper in enumerate(inner):
        out[at == slab] = _deal(x[at == slab], deeper) * len(inner) + slab
    return out


def _write_tile(rows: pa.Table, folder: str) -> pa.Table:
    """Write one tile as a file of pages; returns its entry for the table of tiles."""
    x, ids, labels = matrix(rows["x"].combine_chunks()), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    kind = next(k for k in (np.int16, np.int32, np.int64) if np.abs(x).max(initial=0) <= np.iinfo(k).max)
    pages, offset, name = [], 0, f"{uuid.uuid4().hex}.tile"
    system, path = file_system(folder)
    with system.open_output_stream(f"{path}/{name}") as file:
        for page in pack(x, -(-len(x) // PAGE)):
            page = page[np.argsort(ids[page], kind="stable")]
            data = ids[page].tobytes() + labels[page].tobytes() + x[page].astype(kind).tobytes()
            file.write(data)
            own = x[page]
            pages.append([offset, len(page), np.dtype(kind).itemsize, labels[page].min(), labels[page].max(), *own.min(0), *own.max(0)])
            offset += len(data)
    entry = {
        "name": [name], "low": [x.min(0).tolist()], "high": [x.max(0).tolist()],
        "first_label": [int(labels.min())], "last_label": [int(labels.max())], "pages": [np.array(pages, np.int64).tobytes()],
    }
    return pa.table(entry)


def write_tree(vectors: DataFrame) -> str:
    """Index ``vectors`` (vec_id, label, x); returns the folder of the tree.

    Squared lengths must stay below 2^48, so that inner products are exact. A tile that equal or crowded vectors overfill is split by id.
    """
    spark = vectors.sparkSession
    rows = vectors.count()
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("x").toArrow()
    sample = matrix(drawn["x"].combine_chunks()) if drawn.num_rows else np.zeros((0, 1), np.int64)
    cuts = _cuts(sample, -(-rows // TILE), axes=3)

    @F.pandas_udf("bigint")
    def tile(x: pd.Series) -> pd.Series:
        return pd.Series(_deal(np.stack(x.to_list()), cuts))

    dealt = saved(vectors.select("vec_id", "label", "x", tile("x").alias("tile")), "tiled-vectors")
    sizes = saved(dealt.groupBy("tile").agg(F.ceil(F.count("*") / TILE).alias("parts")), "tile-sizes")
    split = dealt.join(sizes, "tile").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    folder = fresh_folder(spark, "vector-tree")
    system, path = file_system(folder)
    system.create_dir(f"{path}/tiles", recursive=True)
    written = split.groupBy("tile", "part").applyInArrow(lambda rows: _write_tile(rows, f"{folder}/tiles"), TILE_SCHEMA)
    written.write.parquet(f"{folder}/list")
    return folder


@dataclass
class Queries:
    """Query vectors with what each still looks for: scores from ``low`` to ``high`` among rows of its own label, or of others."""

    x: np.ndarray
    label: np.ndarray
    own_id: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def intervals(self, low: np.ndarray, high: np.ndarray, first: np.ndarray, last: np.ndarray, kth: np.ndarray) -> np.ndarray:
        """For each query and box the largest inner product possible, or -inf where the box can't add to the result."""
        up, down = np.maximum(self.x, 0), np.minimum(self.x, 0)
        most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        own = self.label[:, None]
        labels = (first <= own) & (own <= last) if self.same_label else ~((first == own) & (own == last))
        useful = labels & (most >= np.maximum(self.low, kth)[:, None]) & (least <= self.high[:, None])
        return np.where(useful, most, -np.inf)


class Tree:
    """A tree's upper levels in memory, its pages in files."""

    def __init__(self, folder: str):
        import pyarrow.parquet as pq

        self.system, path = file_system(folder)
        self.path = f"{path}/tiles"
        tiles = pq.read_table(f"{path}/list", filesystem=self.system, columns=TILE_COLUMNS)
        self.names, self.listed = tiles["name"].to_pylist(), tiles["pages"]
        self.tiles = [tiles["first_label"].to_numpy(), tiles["last_label"].to_numpy()]
        if self.names:
            self.tiles = [matrix(tiles["low"].combine_chunks()), matrix(tiles["high"].combine_chunks()), *self.tiles]

    def exact_type(self, x: np.ndarray) -> type:
        """The narrowest type in which no inner product of ``x`` and an indexed vector is rounded."""
        largest = np.maximum(np.abs(self.tiles[0]), np.abs(self.tiles[1])).max(0) if self.names else np.zeros(x.shape[1])
        return np.float32 if (np.abs(x) @ largest).max(initial=0) < 2**24 else np.float64

    def pages(self, tile: int, d: int) -> np.ndarray:
        return np.frombuffer(self.listed[tile].as_py(), np.int64).reshape(-1, 5 + 2 * d)

    def read(self, tile: int, page: np.ndarray, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and vectors of a page, ordered by id."""
        offset, n, width = (int(v) for v in page[:3])
        with self.system.open_input_file(f"{self.path}/{self.names[tile]}") as file:
            data = file.read_at(n * (16 + width * d), offset)
        ids, labels = np.frombuffer(data, np.int64, 2 * n).reshape(2, n)
        return ids, labels, np.frombuffer(data, f"<i{width}", offset=16 * n).reshape(n, d)

    def search(self, queries: Queries, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows of each query, as (query number, row id, score), best first.

        One queue serves all queries: the box that may hold the highest score
        of any of them comes first. A box is skipped by the queries whose score
        window it lies outside of, and by those whose k-th score it can't reach.
        """
        m, d = queries.x.shape
        queries = replace(queries, x=queries.x.astype(self.exact_type(queries.x)))
        who, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        kth = np.full(m, -np.inf)
        heap, number = [], count()

        def push(tile: int | None, boxes: list[np.ndarray], refs) -> None:
            most = queries.intervals(*boxes, kth).max(0, initial=-np.inf)
            for at in np.flatnonzero(most > -np.inf):
                heapq.heappush(heap, (-most[at], next(number), int(at), tile, refs[at]))

        if self.names and m:
            push(None, self.tiles, self.names)
        while heap:
            _, _, at, tile, ref = heapq.heappop(heap)
            if tile is None:
                pages = self.pages(at, d)
                push(at, [pages[:, 5 : 5 + d], pages[:, 5 + d :], pages[:, 3], pages[:, 4]], pages)
                continue
            box = [ref[None, 5 : 5 + d], ref[None, 5 + d :], ref[None, 3], ref[None, 4]]
            active = np.flatnonzero(queries.intervals(*box, kth)[:, 0] > -np.inf)
            if not len(active):
                continue
            page_ids, labels, x = self.read(tile, ref, d)
            found = queries.x[active] @ x.T.astype(queries.x.dtype)
            fits = (labels == queries.label[active, None]) == queries.same_label
            fits &= (page_ids != queries.own_id[active, None]) & (found >= queries.low[active, None]) & (found <= queries.high[active, None])
            found = np.where(fits, found, -np.inf)
            least = np.partition(found, -k, axis=1)[:, -k] if found.shape[1] > k else np.full(len(active), -np.inf)
            q, r = np.nonzero(fits & (found >= np.maximum(least, kth[active])[:, None]))
            who, ids, scores = (np.concatenate(p) for p in ((who, active[q]), (ids, page_ids[r]), (scores, found[q, r])))
            order = np.lexsort((ids, -scores, who))
            who, ids, scores = who[order], ids[order], scores[order]
            place = np.arange(len(who)) - np.searchsorted(who, who)
            kth[who[place == k - 1]] = scores[place == k - 1]
            who, ids, scores = who[place < k], ids[place < k], scores[place < k]
        return who, ids, scores

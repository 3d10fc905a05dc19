"""Exact top-k by inner product with M-trees.

Vectors get one more coordinate that brings them all to the same length, so that a larger
inner product with a query is a smaller Euclidean distance to it. Blocks of vectors become
M-trees: pages of entries with a centre, a covering radius and the distance of every entry to
its parent's centre. A query takes pages in the order of their lower bounds and stops at the
first that can't hold a better entry; by the triangle inequality the stored distances to the
centre exclude entries before any distance to the query is computed.

Near vectors share a tree. A bounded sample gives every query a score that its results reach at
least, so it goes only to trees whose covering ball can hold such a score. Each tree is built once
and answers its queries as they stream by.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE = 2048
FANOUT = 8
TREE_ROWS = 8_000
#: A page's rows are picked out where the bounds leave less than one in so many.
COPY_BELOW = 4
#: Vectors in the sample that gives the trees' centres and each query's least score.
SAMPLE_ROWS = 1_000
#: Trees share tasks beyond this number of them.
MOST_TASKS = 20_000
#: Bounds are floating-point; no entry within this share of a bound is excluded.
SLACK = 1e-9


class Page:
    """A node: ``children`` or, in a leaf, the ``ids`` and ``vectors`` of its rows; with their distances to the centre."""

    __slots__ = ("centre", "centres", "children", "ids", "radii", "radius", "to_centre", "vectors")

    def __init__(self, centre: np.ndarray, to_centre: np.ndarray, radius: float):
        self.centre, self.to_centre, self.radius = centre, to_centre, radius
        self.children = None


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


class MTree:
    """Vectors of one block, for searches by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = PAGE, fanout: int = FANOUT):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        squares = (vectors**2).sum(1)
        self.square = float(squares.max(initial=0))
        self.page, self.fanout = page, fanout
        self.random = np.random.default_rng(len(ids))
        points = np.column_stack([vectors, np.sqrt(np.maximum(self.square - squares, 0))])
        self.root = self._build(ids, points)

    def _build(self, ids: np.ndarray, points: np.ndarray) -> Page:
        centre = points.mean(0) if len(ids) else np.zeros(points.shape[1])
        away = _lengths(points - centre)
        radius = float(away.max(initial=0))
        if len(ids) <= self.page:
            leaf = Page(centre, away, radius)
            leaf.ids, leaf.vectors = ids, np.ascontiguousarray(points[:, :-1])
            return leaf
        pivots = points[self.random.choice(len(ids), self.fanout, replace=False)]
        nearest = ((pivots**2).sum(1) - 2 * points @ pivots.T).argmin(1)
        parts = [np.flatnonzero(nearest == i) for i in range(self.fanout)]
        if max(map(len, parts)) > 0.9 * len(ids):  # (almost) equal vectors: no pivot parts them
            parts = np.array_split(np.arange(len(ids)), self.fanout)
        children = [self._build(ids[part], points[part]) for part in parts if len(part)]
        centres = np.array([child.centre for child in children])
        node = Page(centre, _lengths(centres - centre), radius)
        node.children, node.centres, node.radii = children, centres, np.array([child.radius for child in children])
        return node

    def search(self, query: np.ndarray, k: int, own: int, least: float = -math.inf) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, id)`` from ``least`` on; ties go to the smaller id, ``own`` isn't a candidate."""
        point = np.append(query, 0.0)
        base = float(query @ query) + self.square
        best: list[tuple[float, int]] = []  # heap of (score, -id), the worst first

        def within(score: float) -> float:
            """Distance of the entries that have this score."""
            return math.sqrt(max(0.0, base - 2 * score)) * (1 + SLACK) + SLACK * math.sqrt(base + 1)

        reach = within(least)
        start = float(_lengths((self.root.centre - point)[None])[0])
        pages = [(max(0.0, start - self.root.radius), 0, start, self.root)]
        count = 0
        while pages and pages[0][0] <= reach:
            _, _, away, page = heapq.heappop(pages)
            apart = np.abs(page.to_centre - away)
            if page.children is not None:
                near = np.flatnonzero(apart - page.radii <= reach)
                to_child = _lengths(page.centres[near] - point)
                for i, distance, bound in zip(near.tolist(), to_child.tolist(), (to_child - page.radii[near]).tolist()):
                    if bound <= reach:
                        count += 1
                        heapq.heappush(pages, (max(0.0, bound), count, distance, page.children[i]))
                continue
            near = apart <= reach
            # Copying rows costs more than their products, unless few are left.
            few = np.count_nonzero(near) * COPY_BELOW < len(near)
            ids, vectors = (page.ids[near], page.vectors[near]) if few else (page.ids, page.vectors)
            scores = vectors @ query
            better = np.flatnonzero((scores >= (best[0][0] if len(best) == k else least)) & (ids != own))
            if len(better) > k:  # rows ascend by id, so a stable order breaks ties
                better = better[np.argsort(-scores[better], kind="stable")[:k]]
            for score, key in zip(scores[better].tolist(), ids[better].tolist()):
                if len(best) < k:
                    heapq.heappush(best, (score, -key))
                elif (score, -key) > best[0]:
                    heapq.heapreplace(best, (score, -key))
            if len(best) == k:
                reach = min(reach, within(best[0][0]))
        return [(int(score), -key) for score, key in best]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of one width, filled up with zeros."""
    values = np.zeros((len(column), width))
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False) if len(column) else np.zeros(0)
    values[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values


class Cells:
    """Balls around sampled vectors; each holds the vectors nearest to its centre, in one or more trees."""

    def __init__(self, ids: np.ndarray, sample: np.ndarray, cells: int):
        self.ids, self.sample = ids, sample
        distinct = np.sort(np.unique(sample, axis=0, return_index=True)[1]) if len(sample) else []
        self.centres = sample[distinct[:cells]]
        self.squares = (self.centres**2).sum(1)
        self.radius = np.full(len(self.centres), -math.inf)
        self.trees = np.zeros(len(self.centres), int)
        self.first = np.zeros(len(self.centres), int)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector and the distance to its centre."""
        apart = self.squares - 2 * vectors @ self.centres.T
        cell = apart.argmin(1)
        return cell, np.sqrt(np.maximum(apart[np.arange(len(cell)), cell] + (vectors**2).sum(1), 0))

    def measure(self, sizes: list[tuple[int, int, float]], tree_rows: int) -> None:
        """Take the number of vectors and the radius of each cell; large cells get several trees."""
        for cell, rows, radius in sizes:
            self.trees[cell], self.radius[cell] = -(-rows // tree_rows), radius
        self.first = np.cumsum(self.trees) - self.trees

    def least_scores(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """A score that ``k`` sampled vectors reach, other than the query itself."""
        if len(self.ids) < k:
            return np.full(len(ids), -math.inf)
        scores = queries @ self.sample.T
        scores[ids[:, None] == self.ids] = -math.inf
        return np.partition(scores, -k, axis=1)[:, -k]

    def reached(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Which cells can hold the least score of which query."""
        length = np.sqrt((queries**2).sum(1))[:, None]
        most = queries @ self.centres.T + length * self.radius
        return most + SLACK * (length * (np.sqrt(self.squares) + np.maximum(self.radius, 0)) + 1) >= least[:, None]


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 256.0,
    tree_rows: int = TREE_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Components become ``floor(scale * x)``; scores are exact while they stay below 2^53.
    Both tables have integer ids and vectors; queries carry ids of ``vectors`` and don't find
    rows of their own id. Vectors that are null or hold null, infinite or NaN components take
    no part; missing components at the end of a shorter vector count as 0. Ties go to the
    smaller id. Fewer rows than ``k`` give all of them. Queries that repeat an id count once, by the
    smallest of their vectors; rows of ``vectors`` that repeat an id are results of their own.

    Every vector is dealt to one tree of about ``tree_rows`` vectors. Only the sample, of at most
    ``sample_rows`` vectors, and the sizes of its cells come to the driver. Returns ``query_id``,
    ``rank`` from 1, the row's id and ``score``.
    """
    valid = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))

    def usable(table: DataFrame) -> DataFrame:
        named = table.where(F.col(id_col).isNotNull() & valid)
        return named.select(F.col(id_col).cast("long").alias("id"), scaled.alias("vector"))

    rows = usable(vectors)
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    # Components beyond the longest row meet only zeros.
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector")).select("id", F.slice("vector", 1, width).alias("vector"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    cells = Cells(sample["id"].to_numpy(), _matrix(sample["vector"], width), -(-count // tree_rows))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = cells.nearest(_matrix(batch["vector"], width))
            radius = np.zeros(len(cells.centres))
            np.maximum.at(radius, cell, away)
            held = np.bincount(cell, minlength=len(radius))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(radius))), pa.array(held), pa.array(radius)], ["cell", "held", "radius"])

    by_cell = rows.mapInArrow(sizes, "cell long, held long, radius double").where("held > 0").groupBy("cell")
    measured = by_cell.agg(F.sum("held"), F.max("radius")).collect()
    cells.measure([tuple(row) for row in measured], tree_rows)
    names = ["tree", "asks", "id", "vector", "least"]
    schema = "tree long, asks boolean, id long, vector array<double>, least double"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, _ = cells.nearest(_matrix(batch["vector"], width))
            tree = cells.first[cell] + batch["spread"].to_numpy() % cells.trees[cell]
            n = len(batch)
            columns = [pa.array(tree), pa.array(np.zeros(n, bool)), batch["id"], batch["vector"], pa.nulls(n, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asking = _matrix(batch["vector"], width)
            least = cells.least_scores(batch["id"].to_numpy(), asking, k)
            reached = cells.reached(asking, least)
            for cell in np.flatnonzero(reached.any(0)):
                here = np.flatnonzero(reached[:, cell])
                n, chosen = len(here), batch.take(pa.array(here))
                for tree in range(cells.first[cell], cells.first[cell] + cells.trees[cell]):
                    columns = [pa.array(np.full(n, tree)), pa.array(np.ones(n, bool)), chosen["id"], chosen["vector"], pa.array(least[here])]
                    yield pa.RecordBatch.from_arrays(columns, names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree, current = [], None, None
        for batch in batches:
            found = []
            numbers, asks = batch["tree"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            ids, values = batch["id"].to_numpy(), _matrix(batch["vector"], width)
            least = batch["least"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(numbers)]):
                if a == b:
                    continue
                if numbers[a] != current:
                    held, tree, current = [], None, numbers[a]
                if not asks[a]:
                    held.append((ids[a:b], values[a:b]))
                    continue
                if tree is None:
                    tree = MTree(np.concatenate([np.zeros(0, int), *(part[0] for part in held)]), np.concatenate([np.zeros((0, width)), *(part[1] for part in held)]))
                    held = []
                for own, query, floor in zip(ids[a:b].tolist(), values[a:b], least[a:b]):
                    found += [(own, key, score) for score, key in tree.search(query, k, own, floor)]
            columns = [pa.array(column, pa.int64()) for column in (zip(*found) if found else ([], [], []))]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "id", "score"])

    dealt = rows.withColumn("spread", F.xxhash64("id").bitwiseAND(2**62 - 1)).mapInArrow(deal, schema)
    tasks = min(max(1, int(cells.trees.sum())), MOST_TASKS)
    together = dealt.union(asked.mapInArrow(send, schema)).repartitionById(tasks, (F.col("tree") % tasks).cast("int"))
    # A tree's vectors come before its queries.
    found = together.sortWithinPartitions("tree", "asks").mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")

"""Exact top-k search by inner product with M-trees.

Vectors are placed so that a larger inner product with a query means a smaller distance. They are
divided among regions around routing vectors, and each region is an M-tree: pages of entries that
keep their covering radius and their distance to the page above. Queries visit pages in blocks, from
the nearest page on. The stored distances and the triangle inequality tell which pages and entries
can't hold a better match for any query of the block. What is left of a page is compared with what is
left of the block by one matrix product.

A query first searches one tree of the region it falls into. Only trees of regions that could still
improve its result are searched afterwards.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardyjet.llm.storage import stored

# Vectors in a tree, regions at most, entries on a page, and queries that are searched together. The
# regions' centres are sent to every task; a region that many vectors fall into has several trees.
TREE_SIZE = 8192
MAX_REGIONS = 256
PAGE_SIZE = 128
QUERY_BLOCK = 1024

# Distances are rounded, so a bound must fail by more than this share to rule anything out.
_SLACK = 1e-9


@dataclass
class _Page:
    """Entries below one centre; a leaf holds rows of vectors, an inner page other pages."""

    centre: int
    radius: float
    rows: np.ndarray
    to_centre: np.ndarray
    pages: list["_Page"]


class MetricTree:
    """An M-tree over integer vectors whose squared norms are at most ``norm_bound``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norm_bound: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.norm_bound = ids[order], vectors[order], norm_bound
        # the extra coordinate that gives every vector the same norm
        self.lift = np.sqrt(np.maximum(norm_bound - (self.vectors**2).sum(axis=1), 0))
        everything = np.arange(len(ids))
        self.root = self._build(everything, 0)

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        gap = ((self.vectors[rows] - self.vectors[centre]) ** 2).sum(axis=1) + (self.lift[rows] - self.lift[centre]) ** 2
        return np.sqrt(gap)

    def _build(self, rows: np.ndarray, centre: int) -> _Page:
        away = self._distances(rows, centre)
        page = _Page(centre, float(away.max()), rows, away, [])
        if len(rows) <= PAGE_SIZE or not away.any():
            return page
        # the farthest vector from all centres so far is the next centre
        centres, nearest, best = [], np.zeros(len(rows), dtype=np.int64), np.full(len(rows), np.inf)
        following = int(away.argmax())
        while len(centres) < min(16, -(-len(rows) // PAGE_SIZE) + 1):
            distance = self._distances(rows, int(rows[following]))
            closer = distance < best
            nearest[closer], best[closer] = len(centres), distance[closer]
            centres.append(int(rows[following]))
            following = int(best.argmax())
            if best[following] == 0:
                break
        page.pages = [self._build(rows[nearest == i], c) for i, c in enumerate(centres) if (nearest == i).any()]
        page.to_centre = self._distances(np.array([p.centre for p in page.pages]), centre)
        page.rows = page.rows[:0]
        return page

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, at_least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Query ids, item ids and scores of each query's best ``k`` that score ``at_least`` so much, its own id excluded."""
        own, at_least = (queries**2).sum(axis=1) + self.norm_bound, at_least.copy()
        limit = _reach(own, at_least)

        def distances(asking: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(own[asking, None] - 2 * queries[asking] @ self.vectors[rows].T, 0))

        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        everyone, waiting, pushed = np.arange(len(queries)), 0, 1
        queue = [(0.0, 0.0, 0, everyone, distances(everyone, np.array([self.root.centre]))[:, 0], self.root)]
        while queue:
            *_, asking, away, page = heapq.heappop(queue)
            near = away - page.radius <= limit[asking]
            asking, away = asking[near], away[near]
            # |d(query, centre) - d(entry, centre)| bounds d(query, entry) from below
            radii = np.array([p.radius for p in page.pages]) if page.pages else 0
            possible = np.abs(away[:, None] - page.to_centre) - radii <= limit[asking, None]
            entries = np.flatnonzero(possible.any(axis=0))
            if page.pages:
                below = [page.pages[i] for i in entries]
                for part, d in zip(below, distances(asking, np.array([p.centre for p in below], np.int64)).T, strict=True):
                    heapq.heappush(queue, (max(float(d.min()) - part.radius, 0), float(d.mean()), pushed, asking, d, part))
                    pushed += 1
                continue
            rows = page.rows[entries]
            found = queries[asking] @ self.vectors[rows].T
            q, r = np.nonzero(found >= at_least[asking, None])
            other = self.ids[rows[r]] != query_ids[asking[q]]
            q, r = q[other], r[other]
            best.append((asking[q], self.ids[rows[r]], found[q, r]))
            waiting += len(q)
            if waiting > k * len(queries):
                best, waiting = [_best_of(best, k, at_least)], 0
                limit = _reach(own, at_least)
        asked, ids, scores = _best_of(best, k, at_least)
        return query_ids[asked], ids, scores


def _reach(own: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The distance within which an item scores at least so much."""
    return np.sqrt(np.maximum(own - 2 * scores, 0)) * (1 + _SLACK) + _SLACK


def _best_of(parts: list[tuple[np.ndarray, ...]], k: int, at_least: np.ndarray) -> tuple[np.ndarray, ...]:
    """The best ``k`` matches of each query; ``at_least`` rises to the last of them."""
    asked, ids, scores = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.lexsort((ids, -scores, asked))
    asked, ids, scores = asked[order], ids[order], scores[order]
    rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
    last = rank == k - 1
    at_least[asked[last]] = np.maximum(at_least[asked[last]], scores[last])
    return asked[rank < k], ids[rank < k], scores[rank < k]


def top_inner_products(items: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` items of largest inner product.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; the scores are exact.
    Ties go to the smaller id. An item with the query's own id is no match for it. Fewer items give
    fewer rows. Rows repeated in full count once. Rows without an id or vector, or with a null in it,
    take no part; a shorter vector counts as ending in zeros.
    """
    items, queries = (_usable(x) for x in (items, queries))
    # of equal vectors only the smallest ids can be among the best k, one of which may be the query
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    items = stored(items.withColumn("copy", F.row_number().over(by_id)).where(F.col("copy") <= k + 1).drop("copy"), "search-items")
    norm = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    count, norm_bound, width = items.agg(F.count(F.lit(1)), F.max(norm), F.max(F.size("vector"))).first()
    kind = "query_id long, vec_id long, score long"
    if not count:
        return items.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, queries.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0], 1)

    regions = min(-(-count // TREE_SIZE), MAX_REGIONS)
    routing = _matrix(items.orderBy(F.xxhash64("vec_id"), "vec_id").limit(regions).select("vector").toArrow()["vector"], width)

    @F.arrow_udf("region int, away double")
    def nearest(vectors: pa.Array) -> pa.Array:
        gaps = _gaps(_matrix(vectors, width), routing, norm_bound)
        region = gaps.argmin(axis=1)
        away = np.sqrt(np.maximum(gaps[np.arange(len(gaps)), region], 0))
        return pa.StructArray.from_arrays([pa.array(region, pa.int32()), pa.array(away, pa.float64())], names=["region", "away"])

    placed = items.withColumn("near", nearest("vector")).select("vec_id", "vector", "near.region", "near.away")
    crowd = stored(
        placed.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / (2 * TREE_SIZE)).alias("parts"), F.max("away").alias("radius")),
        "search-regions",
    )
    trees = stored(
        placed.drop("away")
        .join(F.broadcast(crowd), "region")
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        .groupBy("region", "part")
        .applyInArrow(lambda t: _tree_of(t, width, norm_bound), "region int, part long, tree binary"),
        "search-trees",
    )
    filled = crowd.select("region", "radius").toArrow()  # at most MAX_REGIONS rows
    names = filled["region"].to_numpy()
    # rounding may make a radius too small by this much
    centres, radii = routing[names], filled["radius"].to_numpy() + 1e-7 * np.sqrt(norm_bound)

    @F.arrow_udf("int")
    def own_region(vectors: pa.Array) -> pa.Array:
        return pa.array(names[_query_distances(_matrix(vectors, width), centres, norm_bound).argmin(axis=1)], pa.int32())

    @F.arrow_udf("array<int>")
    def open_regions(vectors: pa.Array, least: pa.Array) -> pa.Array:
        q = _matrix(vectors, width)
        least = least.to_numpy(zero_copy_only=False).astype(np.float64)
        limit = _reach((q**2).sum(axis=1) + norm_bound, np.where(np.isnan(least), -np.inf, least))
        possible = _query_distances(q, centres, norm_bound) - radii <= limit[:, None]
        return pa.array([names[row].tolist() for row in possible], pa.list_(pa.int32()))

    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def searched(asked: DataFrame) -> DataFrame:
        grouped = (
            asked.select("region", "part", F.struct("vec_id", "vector", "least").alias("query"))
            .groupBy("region", "part", F.pmod(F.xxhash64("query.vec_id"), F.lit(blocks)).alias("block"))
            .agg(F.collect_list("query").alias("queries"))
        )
        return grouped.join(trees, ["region", "part"]).select("tree", "queries").mapInArrow(_search(k, width), kind)

    parts = F.broadcast(crowd.select("region", "parts"))
    own_part = F.pmod(F.xxhash64("vec_id"), "parts")
    homes = queries.withColumn("region", own_region("vector")).join(parts, "region").withColumn("part", own_part).drop("parts")
    homes = stored(homes, "search-queries")
    first = stored(searched(homes.withColumn("least", F.lit(None).cast("long"))), "search-first")
    reached = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
    home = F.struct("region", "part").alias("home")
    others = (
        homes.select("vec_id", "vector", home)
        .join(reached, "vec_id", "left")
        .withColumn("region", F.explode(open_regions("vector", "least")))
        .join(parts, "region")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .where(F.struct("region", "part") != F.col("home"))
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.unionByName(searched(others))
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(vectors: DataFrame) -> DataFrame:
    complete = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where(complete).distinct()


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(n) for n in sizes] or [sizes])] = vectors.flatten().to_numpy()
    return out


def _gaps(a: np.ndarray, b: np.ndarray, norm_bound: float) -> np.ndarray:
    """Squared distances between placed vectors."""
    one, two = (a**2).sum(axis=1), (b**2).sum(axis=1)
    lifts = np.sqrt(np.maximum(norm_bound - one, 0))[:, None] - np.sqrt(np.maximum(norm_bound - two, 0))
    return one[:, None] + two - 2 * a @ b.T + lifts**2


def _query_distances(queries: np.ndarray, centres: np.ndarray, norm_bound: float) -> np.ndarray:
    return np.sqrt(np.maximum((queries**2).sum(axis=1)[:, None] + norm_bound - 2 * queries @ centres.T, 0))


def _tree_of(table: pa.Table, width: int, norm_bound: float) -> pa.Table:
    tree = MetricTree(table["vec_id"].to_numpy(), _matrix(table["vector"], width), norm_bound)
    return table.select(["region", "part"]).slice(0, 1).append_column("tree", pa.array([pickle.dumps(tree)], pa.binary()))


def _search(k: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, asked in zip(batch.column(0), batch.column(1), strict=True):
                tree, asked = pickle.loads(packed.as_py()), asked.values
                least = asked.field("least").to_numpy(zero_copy_only=False).astype(np.float64)
                query_ids, ids, scores = tree.search(
                    asked.field("vec_id").to_numpy(), _matrix(asked.field("vector"), width), k, np.where(np.isnan(least), -np.inf, least)
                )
                columns = [pa.array(query_ids), pa.array(ids), pa.array(scores.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return run

"""Approximate nearest neighbours by inner product, from balanced posting lists.

Vectors are dealt to lists around centroids, which halving a bounded sample again and again keeps of
even size. A vector near a boundary is filed under every centroid that is almost as near as the
nearest. A query walks a graph of the centroids in memory to those near it, and reads only the lists
whose distance is within a ratio of the nearest one's. The ratio is measured: it is the one that
would have found the true neighbours of some sample queries.

Vectors get one more component that makes their lengths equal, so that the largest inner product is the smallest
distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import Workspace
from tessera.llm.vectors import matrix, products, usable_vectors

LIST = 256
"""Aimed number of vectors for a list."""
MOST_LISTS = 16_384
"""Centroids that the driver and each task hold; beyond, lists grow and are read in more blocks."""
SAMPLE_PER_LIST = 16
"""Sampled vectors for a centroid, at least; small tables are taken whole."""
SAMPLE = 50_000
REPLICAS = 6
"""Lists that a vector on a boundary is filed under at most."""
BOUNDARY = 1.15
"""Distance of such a list, relative to the nearest."""
TESTED = 200
"""Sample queries that the ratio is measured on."""
RECALL = 0.97
"""Share of their true neighbours that the ratio has to find."""
DEGREE = 16
BLOCK = 1024
QUERY_BLOCK = 256


class CentroidGraph:
    """Centroids, each joined to its nearest ones and to a few random ones."""

    def __init__(self, centroids: np.ndarray, seed: int = 0):
        self.centroids = centroids.astype(np.float32)
        self.sizes = np.zeros(len(centroids), np.int64)
        n = len(centroids)
        self._squares = (self.centroids**2).sum(1)
        near = []
        for i in range(0, n, 1024):
            apart = self._squares - 2 * self.centroids[i : i + 1024] @ self.centroids.T
            near.append(np.argsort(apart, axis=1)[:, 1 : DEGREE + 1])
        random = np.random.default_rng(seed).integers(0, n, (n, 4))
        self._near = np.hstack([np.concatenate(near), random]).astype(np.int32)

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids that best-first search finds for each point, and their distances, nearest first."""
        n, rows, width = len(self.centroids), np.arange(len(points))[:, None], min(width, len(self.centroids))
        squares = (points**2).sum(1)[:, None]
        seen = np.zeros((len(points), n + 1), bool)
        pool = np.broadcast_to(np.linspace(0, n - 1, min(n, max(width, 16))).astype(np.int32), (len(points), min(n, max(width, 16))))
        seen[rows, pool] = True
        apart = self._squares[pool] - 2 * points @ self.centroids[pool[0]].T
        opened = np.zeros(pool.shape, bool)
        while True:
            order = np.argsort(apart, axis=1, kind="stable")[:, :width]
            pool, apart, opened = pool[rows, order], apart[rows, order], opened[rows, order]
            next_up = np.argsort(opened, axis=1, kind="stable")[:, :8]
            fresh = ~opened[rows, next_up]
            if not fresh.any():
                return pool, np.sqrt(np.maximum(apart + squares, 0))
            opened[rows, next_up] = True
            found = np.where(fresh[:, :, None], self._near[pool[rows, next_up]], n).reshape(len(points), -1)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = n
            found[seen[rows, found]] = n
            seen[rows, found] = True
            seen[:, n] = False
            real = found < n
            keep = np.argsort(~real, axis=1, kind="stable")[:, : max(1, int(real.sum(1).max()))]
            found = found[rows, keep]
            real = found < n
            safe = np.where(real, found, 0)
            more = np.where(real, self._squares[safe] - 2 * np.einsum("bd,bmd->bm", points, self.centroids[safe]), np.inf)
            pool, apart = np.hstack([pool, safe]), np.hstack([apart, more])
            opened = np.hstack([opened, ~real])

    def within(self, points: np.ndarray, ratio: float, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(point, centroid) for all centroids within ``ratio`` of the nearest one's distance.

        The search widens until a centroid beyond the ratio is in sight. One list with more than
        ``least`` vectors is always among them, or all lists if there is none.
        """
        out, todo, width = [], np.arange(len(points)), 32
        while len(todo):
            lists, apart = self.nearest(points[todo], width)
            inside = apart <= np.maximum(apart[:, :1] * ratio, 1e-6)
            done = ~inside[:, -1] | (lists.shape[1] == len(self.centroids))
            i, j = np.nonzero(inside & done[:, None])
            out.append((todo[i], lists[i, j]))
            todo, width = todo[~done], width * 2
        point, chosen = (np.concatenate(v) for v in zip(*out, strict=True)) if out else (np.zeros(0, int),) * 2
        if least:
            largest = np.zeros(len(points), np.int64)
            np.maximum.at(largest, point, self.sizes[chosen])
            short = np.flatnonzero(largest <= least)
            large = np.flatnonzero(self.sizes > least)
            if len(short) and len(large):
                best = large[np.argmin(self._squares[large] - 2 * points[short] @ self.centroids[large].T, axis=1)]
                point, chosen = np.r_[point, short], np.r_[chosen, best]
            elif len(short):
                kept = ~np.isin(point, short)
                every = np.arange(len(self.centroids))
                point, chosen = np.r_[point[kept], np.repeat(short, len(every))], np.r_[chosen[kept], np.tile(every, len(short))]
        return point, chosen


def balanced_centroids(x: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """Means of ``lists`` equal parts of ``x``: each part is halved between two centres until there are enough."""
    rng, parts = np.random.default_rng(seed), [(np.arange(len(x)), lists)]
    means = []
    while parts:
        rows, n = parts.pop()
        if n <= 1 or len(rows) < 2:
            means.append(x[rows].mean(0))
            continue
        first, own = len(rows) * (n // 2) // n, x[rows]
        centres = own[rng.choice(len(rows), 2, replace=False)]
        for _ in range(6):
            order = np.argsort(own @ (centres[1] - centres[0]), kind="stable")
            centres = np.stack([own[order[:first]].mean(0), own[order[first:]].mean(0)]) if first else centres
        parts += [(rows[order[: max(first, 1)]], n // 2), (rows[order[max(first, 1) :]], n - n // 2)]
    return np.array(means)


def level(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that brings them all to the length ``longest``."""
    rest = np.maximum(longest**2 - (x.astype(np.float64) ** 2).sum(1), 0)
    return np.hstack([x, np.sqrt(rest)[:, None]]).astype(np.float32)


def _pointed(x: np.ndarray, longest: float) -> np.ndarray:
    """Queries of the length ``longest``; their own length doesn't change which products are largest."""
    unit = x / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True) * longest
    return np.hstack([unit, np.zeros((len(x), 1))]).astype(np.float32)


def best_products(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> pa.ListArray:
    """For each query its ``k`` largest products with other rows, ties to the smaller id; ``less`` is the negative product. Repeated rows count once.

    A matrix product, which rounds differently from place to place, finds the rows that can be among the largest; only those are multiplied as ``products`` does.
    """
    if len(np.unique(ids)) < len(ids):
        once = list({(i, v.tobytes()): at for at, (i, v) in enumerate(zip(ids.tolist(), x, strict=True))}.values())
        ids, x = ids[once], x[once]
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    a, b = queries.astype(np.float64), x.astype(np.float64)
    rough = a @ b.T
    rough[query_ids[:, None] == ids] = -np.inf
    limit = np.full(len(a), -np.inf)
    if k < len(ids):
        rounding = 4 * a.shape[1] * np.finfo(np.float64).eps * np.sqrt((a**2).sum(1) * (b**2).sum(1).max())
        limit = np.partition(rough, -k, axis=1)[:, -k] - rounding
    query, near = np.nonzero((rough >= limit[:, None]) & (rough > -np.inf))
    starts = np.searchsorted(query, np.arange(len(a) + 1))
    less = np.concatenate([np.zeros(0), *[-products(queries[i : i + 1], x[near[start:end]])[0] for i, (start, end) in enumerate(zip(starts, starts[1:], strict=False))]])
    best = np.lexsort((less, query))
    best = best[np.arange(len(best)) - starts[query] < k]
    found = pa.StructArray.from_arrays([pa.array(less[best]), pa.array(ids[near[best]])], ["less", "vec_id"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.minimum(np.diff(starts), k))].astype(np.int32)), found)


def _merge(found: DataFrame, k: int) -> DataFrame:
    """(query_id, best) with the ``k`` best of all lists of a query."""
    every = found.groupBy("query_id").agg(F.sort_array(F.flatten(F.collect_list("best"))).alias("best"))
    # A vector filed under several lists is found several times, with the same product each time.
    once = F.expr("filter(best, (x, i) -> i = 0 or x.vec_id != best[i - 1].vec_id)")
    return every.select("query_id", F.slice(once, 1, k).alias("best"))


def exact_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """(query_id, best) by comparing a bounded number of queries with every vector."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = best_products(queries, ids, matrix(batch["vector"], len(batch)), batch["vec_id"].to_numpy(), k)
                yield pa.RecordBatch.from_arrays([pa.array(ids), found], names=["query_id", "best"])

    return _merge(vectors.select("vec_id", "vector").mapInArrow(compare, "query_id long, best array<struct<less: double, vec_id: long>>"), k)


def search_ratio(graph: CentroidGraph, vectors: DataFrame, k: int, longest: float) -> float:
    """The smallest ratio of list distances that finds the share RECALL of the true neighbours of sample queries."""
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit("query")), "vec_id").limit(TESTED).collect()
    ids, queries = np.array([r[0] for r in sample], np.int64), np.array([r[1] for r in sample], np.float32)
    pairs = [(i, b["vec_id"]) for i, best in exact_neighbours(vectors, ids, queries, k).collect() for b in best]
    rows = {r[0]: r[1] for r in vectors.where(F.col("vec_id").isin(sorted({b for _, b in pairs}))).collect()} if pairs else {}
    if not rows:
        return 1.0
    names = list(rows)
    point, chosen = file_under(graph, level(np.array(list(rows.values()), np.float32), longest))
    lists = {name: chosen[point == i] for i, name in enumerate(names)}
    apart = np.sqrt(np.maximum(((_pointed(queries, longest)[:, None] - graph.centroids) ** 2).sum(2) if len(graph.centroids) * len(queries) < 1e6 else _far(queries, graph, longest), 0))
    apart /= np.maximum(apart.min(axis=1, keepdims=True), 1e-9)
    place = {name: i for i, name in enumerate(ids.tolist())}
    needed = [apart[place[q], lists[b]].min() for q, b in pairs]
    return float(np.quantile(needed, RECALL, method="higher")) + 1e-4


def _far(queries: np.ndarray, graph: CentroidGraph, longest: float) -> np.ndarray:
    """Squared distances of queries from all centroids."""
    points = _pointed(queries, longest)
    return (points**2).sum(1)[:, None] + (graph.centroids**2).sum(1) - 2 * points @ graph.centroids.T


def file_under(graph: CentroidGraph, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, list): the nearest list of each vector, and up to REPLICAS in all that are almost as near."""
    lists, apart = graph.nearest(x, 32)
    lists, apart = lists[:, :REPLICAS], apart[:, :REPLICAS]
    i, j = np.nonzero(apart <= np.maximum(apart[:, :1] * BOUNDARY, 1e-6))
    return i, lists[i, j]


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of ``rows`` with the largest inner product for each of ``queries`` (both vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision; ties go to the smaller
    vec_id, and a query is no neighbour of its own id. With fewer than ``k`` other vectors all are returned.

    Vectors that are NULL, zero, of odd length, or hold NULL or non-finite components take no part, nor do rows without a
    vec_id. Repeated rows count once. Further columns are ignored; empty tables give no rows.
    """
    work = Workspace(rows.sparkSession, "posting-lists")
    vectors = work.save(usable_vectors(rows), "vectors")
    count, longest = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not count:
        return rows.sparkSession.createDataFrame([], result)
    longest, lists = float(longest) ** 0.5, int(min(max(1, count // LIST), MOST_LISTS))
    size = max(SAMPLE, SAMPLE_PER_LIST * lists)
    sample = vectors.select("vector").where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(2**30 * min(1.0, size / count))).toArrow()["vector"].combine_chunks()
    graph = CentroidGraph(balanced_centroids(level(matrix(sample, len(sample)), longest), lists))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 512):
                part = batch.slice(i, 512)
                row, chosen = file_under(graph, level(matrix(part["vector"], len(part)), longest))
                yield pa.RecordBatch.from_arrays([pa.array(chosen.astype(np.int32)), part["vec_id"].take(pa.array(row)), part["vector"].take(pa.array(row))], names=["list", "vec_id", "vector"])

    filed = work.save(vectors.mapInArrow(file, "list int, vec_id long, vector array<float>"), "filed")
    sizes = filed.groupBy("list").count()
    for r in sizes.collect():
        graph.sizes[r[0]] = r[1]
    ratio = search_ratio(graph, vectors, k, longest)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 512):
                part = batch.slice(i, 512)
                row, chosen = graph.within(_pointed(matrix(part["vector"], len(part)), longest), ratio, k)
                yield pa.RecordBatch.from_arrays([pa.array(chosen.astype(np.int32)), part["vec_id"].take(pa.array(row)), part["vector"].take(pa.array(row))], names=["list", "vec_id", "vector"])

    routed = usable_vectors(queries).mapInArrow(route, "list int, vec_id long, vector array<float>")

    def blocks(filed: DataFrame, most: int, name: str) -> DataFrame:
        """Lists as blocks of about ``most`` vectors."""
        parts = F.broadcast(filed.groupBy("list").agg(F.ceil(F.count("*") / most).alias("parts")))
        salted = filed.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
        return salted.groupBy("list", "parts", "part").agg(F.collect_list(F.struct("vec_id", "vector")).alias(name))

    # The queries of a list go to each of its blocks, which have keys of their own: many tasks share a long list.
    entries = blocks(filed, BLOCK, "entries").select("list", "part", "entries")
    parts = F.broadcast(filed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("parts")))
    asked = blocks(work.save(routed, "routed"), QUERY_BLOCK, "queries").select("list", "queries").join(parts, "list")
    asked = asked.select("list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "queries")
    meetings = asked.join(entries, ["list", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["queries"], batch["entries"], strict=True):
                a, b = left.values, right.values
                ids = a.field("vec_id").to_numpy()
                found = best_products(matrix(a.field("vector"), len(a)), ids, matrix(b.field("vector"), len(b)), b.field("vec_id").to_numpy(), k)
                yield pa.RecordBatch.from_arrays([pa.array(ids), found], names=["query_id", "best"])

    found = _merge(meetings.select("queries", "entries").mapInArrow(compare, "query_id long, best array<struct<less: double, vec_id: long>>"), k)
    ranked = found.select("query_id", F.posexplode("best").alias("place", "one"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", (-F.col("one.less")).alias("score"))

"""Find the vectors with the greatest inner products, exactly, by best-first search in metric trees."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitlens.session import materialize

#: Numbers (rows times dimensions) that one tree and one block of queries hold: 16 MB and 4 MB as doubles.
TREE_NUMBERS = 2_000_000
BLOCK_NUMBERS = 500_000

#: Vectors that route rows to trees, and vectors that give each query a first bound, at most. Both only save work.
ROUTERS = 1_000
SEEDS = 4_000

#: Entries of a page.
PAGE = 128


@dataclass
class Page:
    """A node of a metric tree. Each entry is a vector, or a routing vector with the page of those nearest to it.

    ``away`` holds the entries' distances from the page's own routing vector, ``radius`` how far the vectors below an
    entry are from it (0 for a single vector), and ``square`` their greatest squared length.
    """
    entries: np.ndarray
    away: np.ndarray
    radius: np.ndarray
    square: np.ndarray
    ids: np.ndarray | None = None
    below: list[Page] | None = None


def _plain(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(float, copy=False)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of every row of a from every row of b."""
    a, b = _plain(a), _plain(b)
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def build(ids: np.ndarray, vectors: np.ndarray, router: np.ndarray) -> Page:
    """The page of some vectors that ``router`` leads to, with all pages below it."""
    if len(ids) <= PAGE:
        return Page(vectors, distances(vectors, router[None])[:, 0], np.zeros(len(ids)),
                    (_plain(vectors) ** 2).sum(axis=1), ids=ids)
    ways = min(PAGE, -(-2 * len(ids) // PAGE))
    routers = vectors[np.linspace(0, len(ids) - 1, ways).astype(int)]
    nearest = distances(vectors, routers).argmin(axis=1)
    if (nearest == nearest[0]).all():  # equal vectors: any even cut will do
        nearest = np.arange(len(ids)) % ways
    below, radius, square = [], [], []
    used = np.unique(nearest)
    for way in used:
        at = nearest == way
        below.append(build(ids[at], vectors[at], routers[way]))
        radius.append(distances(vectors[at], routers[way][None]).max())
        square.append(below[-1].square.max())
    routers = routers[used]
    return Page(routers, distances(routers, router[None])[:, 0], np.array(radius), np.array(square), below=below)


def best_scores(square: np.ndarray, most: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Greatest inner product of a query with a vector at ``distance`` or more, from their squared lengths.

    A little is added for rounding, so that no vector is missed.
    """
    lengths = square + most
    return (lengths - np.maximum(distance, 0) ** 2) / 2 + 1e-9 * lengths + 1e-6


class Search:
    """The k best vectors of a tree for each query. ``least`` has scores that k vectors are known to reach."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.query_ids, self.queries, self.least, self.k = query_ids, queries, least, k
        self.square = (_plain(queries) ** 2).sum(axis=1)
        self.scores = np.zeros((len(queries), 0), dtype=queries.dtype)
        self.ids = np.zeros((len(queries), 0), dtype=np.int64)
        self.found = np.zeros((len(queries), 0), dtype=bool)

    def run(self, root: Page, router: np.ndarray) -> None:
        """Follow the most promising page first, for all queries that may find something there."""
        everyone = np.arange(len(self.queries))
        nth = count()
        waiting = [(0.0, next(nth), root, everyone, distances(self.queries, router[None])[:, 0],
                    np.full(len(everyone), np.inf))]
        while waiting:
            _, _, page, who, distance, hope = heapq.heappop(waiting)
            alive = hope >= self.least[who]
            who, distance = who[alive], distance[alive]
            # The stored distances show, before any new one is computed, which entries are too far away.
            apart = np.abs(distance[:, None] - page.away) - page.radius
            near = best_scores(self.square[who][:, None], page.square, apart) >= self.least[who][:, None]
            rows, columns = near.any(axis=1), np.flatnonzero(near.any(axis=0))
            who = who[rows]
            if not len(who):
                continue
            scores = self.queries[who] @ page.entries[columns].T
            if page.below is None:
                self._take(who, page.ids[columns], scores)
                continue
            lengths = self.square[who][:, None] + (_plain(page.entries[columns]) ** 2).sum(axis=1)
            distance = np.sqrt(np.maximum(lengths - 2 * _plain(scores), 0))
            hope = best_scores(self.square[who][:, None], page.square[columns], distance - page.radius[columns])
            for column, entry in enumerate(columns):
                there = hope[:, column] >= self.least[who]
                if there.any():
                    heapq.heappush(waiting, (-hope[there, column].max(), next(nth), page.below[entry], who[there],
                                             distance[there, column], hope[there, column]))

    def _take(self, who, ids, scores):
        """Keep the best of what is known and what a page holds; equal scores go to the smaller id."""
        good = (scores >= self.least[who][:, None]) & (self.query_ids[who][:, None] != ids)
        most = int(good.sum(axis=1).max(initial=0))
        if not most:
            return
        first = np.argsort(~good, axis=1, kind="stable")[:, :most]
        row = np.arange(len(who))[:, None]
        scores, ids, good = scores[row, first], ids[first], good[row, first]
        changed = good.any(axis=1)
        who, scores, ids, good = who[changed], scores[changed], ids[changed], good[changed]
        if self.scores.shape[1] < self.k:
            wider = ((0, 0), (0, self.k - self.scores.shape[1]))
            self.scores, self.ids, self.found = (np.pad(a, wider) for a in (self.scores, self.ids, self.found))
        scores, ids, good = (np.concatenate(p, axis=1) for p in ((self.scores[who], scores), (self.ids[who], ids),
                                                                 (self.found[who], good)))
        order = np.lexsort((ids, -scores, ~good), axis=1)[:, :self.k]
        row = np.arange(len(who))[:, None]
        self.scores[who], self.ids[who], self.found[who] = scores[row, order], ids[row, order], good[row, order]
        full = self.found[who, -1]
        self.least[who[full]] = np.maximum(self.least[who[full]], _plain(self.scores[who[full], -1]))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros. Numbers are exact in every product."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    if np.abs(values.astype(float)).max(initial=0) ** 2 * max(width, 1) >= 2 ** 52:
        values = values.astype(object)  # whole numbers of any size
    else:
        values = values.astype(float)
    rows = np.zeros((len(sizes), width), dtype=values.dtype)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def _search_tree(width: int, k: int):
    def work(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        """The best of one tree for each query of one block."""
        if not len(candidates) or not len(queries):
            return pa.table({"query": [], "nth": [], "id": [], "score": []}, schema=_FOUND)
        vectors, asked = _matrix(candidates["v"], width), _matrix(queries["v"], width)
        if object in (vectors.dtype, asked.dtype):
            vectors, asked = (np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape)
                              for m in (vectors, asked))
        tree = build(candidates["id"].to_numpy(), vectors, vectors[0])
        search = Search(queries["id"].to_numpy(), asked, queries["least"].to_numpy().copy(), k)
        search.run(tree, vectors[0])
        row, place = np.nonzero(search.found)
        limit = 2 ** 63 - 1
        scores = pa.array([min(limit, max(-limit, int(s))) for s in search.scores[row, place]], pa.int64())
        return pa.table([queries["id"].take(row), queries["nth"].take(row), pa.array(search.ids[row, place]), scores], schema=_FOUND)

    return work


_FOUND = pa.schema([("query", pa.int64()), ("nth", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def top_products(rows: DataFrame, asks: Column, key: str = "vec_id", vector: str = "vector", k: int = 20) -> DataFrame:
    """For each row that ``asks``, the k other rows whose vectors have the greatest inner products with its own.

    Vectors are lists of whole numbers; shorter ones count as followed by zeros. Rows without a key, without a vector or
    with a null in it take no part. Columns: query_id, rank (from 1), ``key`` and score; equal scores go to the smaller
    key, and scores beyond 64 bits are held at the limit. Rows that repeat another one count once; a key with several
    vectors is asked once for each and never finds itself. Other columns are ignored.

    Rows are dealt to trees by the nearest of some routing vectors, queries to blocks. A tree and a block have a size
    that fits a task, whatever the number of rows, and meet unless the tree's radius shows that nothing in it can be
    among the best.
    """
    known = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"), asks.alias("asks"))
    known = known.where("id IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)")
    known = materialize(known.groupBy("id", "v").agg(F.bool_or(F.coalesce("asks", F.lit(False))).alias("asks")))
    total, queries, width = known.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    trees = -(-total * max(width, 1) // TREE_NUMBERS)
    blocks = max(1, -(-queries * max(width, 1) // BLOCK_NUMBERS))
    sample = known.orderBy(F.xxhash64("id"), "id", "v").limit(max(1, min(SEEDS, BLOCK_NUMBERS // max(width, 1)))).toArrow()
    shared = rows.sparkSession.sparkContext.broadcast((sample["id"].to_numpy(), _matrix(sample["v"], width)))
    routers = min(max(trees, 1), ROUTERS)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routes = shared.value[1][:routers]
        for batch in batches:
            vectors = _matrix(batch.column("v"), width)
            away = distances(vectors, routes)
            nearest = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest), pa.array(away[np.arange(len(away)), nearest]),
                 pa.array((_plain(vectors) ** 2).sum(axis=1))], [*batch.schema.names, "cell", "away", "square"])

    routed = materialize(known.mapInArrow(route, "id long, v array<long>, asks boolean, cell long, away double, square double"))
    cells = routed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius"), F.max("square").alias("square"))
    cells = cells.toArrow().sort_by("cell")  # one row for each routing vector
    cell, radius, square = (cells[c].to_numpy() for c in ("cell", "radius", "square"))
    parts = -(-cells["n"].to_numpy() * max(width, 1) // TREE_NUMBERS)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each query the trees to search, and a score that k rows are known to reach."""
        ids, seeds = shared.value
        for batch in batches:
            vectors, own = _matrix(batch.column("v"), width), batch.column("id").to_numpy()
            scores = np.where(own[:, None] == ids, -np.inf, _plain(vectors) @ _plain(seeds).T)
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(own), -np.inf)
            least -= 1e-9 * np.abs(least)
            lengths = (_plain(vectors) ** 2).sum(axis=1)[:, None]
            hope = best_scores(lengths, square, distances(vectors, seeds[cell]) - radius)
            row, there = np.nonzero(hope >= least[:, None])
            size = parts[there]
            part = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            row, there = np.repeat(row, size), np.repeat(there, size)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in ("id", "nth", "v")), pa.array(least[row]),
                 pa.array(cell[there]), pa.array(part)], ["id", "nth", "v", "least", "cell", "part"])

    asked = routed.where("asks").select("id", F.xxhash64("v").alias("nth"), "v").mapInArrow(
        ask, "id long, nth long, v array<long>, least double, cell long, part long")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id", "nth"), F.lit(blocks)))
    size = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(cell, parts) for x in pair]), F.col("cell")) if len(cell) else F.lit(1)
    dealt = routed.select("id", "v", "cell", F.pmod(F.xxhash64("id", "v"), size).alias("part"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    place = ["cell", "part", "block"]
    found = dealt.groupBy(place).cogroup(asked.groupBy(place)).applyInArrow(
        _search_tree(width, k), "query long, nth long, id long, score long")
    rank = F.expr("row_number() OVER (PARTITION BY query, nth ORDER BY score DESC, id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product in steps of 1/64 per component.

    Embeddings with a component that is null or not finite take no part.
    """
    rows = spark.read.parquet(os.path.join(tables, "embeddings.parquet"))
    finite = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    return top_products(rows.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)

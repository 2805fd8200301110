"""Exact search for the largest inner products, by best-first search of M-trees.

One extra coordinate puts all vectors at the same distance from the origin; the largest
inner product is then the smallest distance, so a metric tree can find it.  Vectors
are split into blocks, and each block becomes a small M-tree: pages of vectors around a
pivot with a covering radius, under parent pivots.  Every member knows its distance to
its pivot, and every pivot that to its parent.  By the triangle inequality these stored
distances rule out pages and members without computing anything for them.

Queries run in batches, each against every block: a query opens its most promising page
first and stops when no page can beat its k-th score.  Scores are exact integers: what
doubles cannot hold is computed in whole numbers.  Outsized vectors widen every distance
of their tree, so they get blocks of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.session import cut_lineage


LEAST, MOST = -2 ** 63, 2 ** 63 - 1
OUTSIZED = 2 ** 20


@dataclass(frozen=True)
class TreeConfig:
    block_rows: int = 20_000
    query_rows: int = 4_000
    page_rows: int = 256
    seed: int = 3


@dataclass
class Page:
    pivot: np.ndarray
    radius: float
    parent: int
    to_parent: float
    ids: np.ndarray
    rows: np.ndarray
    to_pivot: np.ndarray


def _split(points: np.ndarray, rows: np.ndarray, most: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Groups of at most ``most`` rows, each near one of its own; copies are split anyhow."""
    if len(rows) <= most:
        return [rows]
    pivots = points[rng.choice(rows, min(16, -(-len(rows) // most) + 1), replace=False)]
    near = np.argmin((pivots ** 2).sum(1) - 2 * points[rows] @ pivots.T, axis=1)
    groups = [rows[near == k] for k in range(len(pivots)) if (near == k).any()]
    if len(groups) == 1:
        return np.array_split(rows, -(-len(rows) // most))
    return [page for group in groups for page in _split(points, group, most, rng)]


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact, and cut to the range of a long above its least value."""
    asked, held = queries.astype(float), vectors.astype(float)
    size = np.linalg.norm(asked, axis=1) * np.linalg.norm(held, axis=1).max(initial=0)
    plain, long = size < 2 ** 52, size < 2 ** 62
    scores = np.empty((len(queries), len(vectors)), np.int64)
    scores[plain] = asked[plain] @ held.T
    if not plain.all():
        scores[long & ~plain] = queries[long & ~plain] @ vectors.T
        scores[~long] = np.clip(queries[~long].astype(object) @ vectors.T.astype(object), LEAST + 1, MOST).astype(np.int64)
    return scores


class MTree:
    """Pages under parent pivots, over integer vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: TreeConfig = TreeConfig()):
        rng = np.random.default_rng(config.seed)
        self.vectors = vectors.astype(np.int64)
        vectors = vectors.astype(float)
        norms = (vectors ** 2).sum(1)
        self.limit = norms.max(initial=0)
        points = np.c_[vectors, np.sqrt(self.limit - norms)]
        self.pages, parents = [], []
        for group in _split(points, np.arange(len(ids)), config.page_rows * 16, rng):
            parents.append(points[group].mean(0))
            for rows in _split(points, group, config.page_rows, rng):
                pivot = points[rows].mean(0)
                away = np.linalg.norm(points[rows] - pivot, axis=1)
                self.pages.append(Page(pivot, away.max(), len(parents) - 1, np.linalg.norm(pivot - parents[-1]), ids[rows], rows, away))
        self.parents = np.array(parents)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best rows per query but its own; score ``LEAST`` and id -1 where there are fewer."""
        n, queries = len(queries), queries.astype(np.int64)
        flat = np.c_[queries.astype(float), np.zeros(n)]
        reach = (flat ** 2).sum(1) + self.limit
        slack = 4e-6 * (1 + np.sqrt(reach))  # above the rounding of distances
        to_parent = np.stack([np.linalg.norm(flat - p, axis=1) for p in self.parents], axis=1)
        parent = np.array([p.parent for p in self.pages])
        radius = np.array([p.radius for p in self.pages])
        bound = np.abs(to_parent[:, parent] - np.array([p.to_parent for p in self.pages])) - radius
        to_page = np.full(bound.shape, np.nan)
        best_id, best = np.full((n, k), -1), np.full((n, k), LEAST)
        active = np.arange(n)
        while len(active):
            page = np.argmin(bound[active], axis=1)
            last = np.where(best[active, -1] == LEAST, -np.inf, best[active, -1])
            cut = np.sqrt(np.maximum(reach[active] - 2 * last, 0)) + slack[active]
            go = bound[active, page] <= cut
            active, page, cut = active[go], page[go], cut[go]
            for p in np.unique(page):
                rows, cuts, leaf = active[page == p], cut[page == p], self.pages[p]
                fresh = np.isnan(to_page[rows, p])
                if fresh.any():  # the bound through the parent was not enough: measure, and queue again
                    new = rows[fresh]
                    to_page[new, p] = np.linalg.norm(flat[new] - leaf.pivot, axis=1)
                    bound[new, p] = np.maximum(bound[new, p], to_page[new, p] - leaf.radius)
                    rows, cuts = rows[~fresh], cuts[~fresh]
                if not len(rows):
                    continue
                bound[rows, p] = np.inf
                member = (np.abs(to_page[rows, p][:, None] - leaf.to_pivot) <= cuts[:, None]).any(0)
                ids = leaf.ids[member]
                scores = _products(queries[rows], self.vectors[leaf.rows[member]])
                scores[query_ids[rows][:, None] == ids] = LEAST
                useful = (scores >= best[rows, -1:]).any(1)
                rows, scores = rows[useful], scores[useful]
                all_ids = np.c_[best_id[rows], np.broadcast_to(ids, scores.shape)]
                all_scores = np.c_[best[rows], scores]
                top = np.lexsort((all_ids, ~all_scores), axis=-1)[:, :k]
                best_id[rows], best[rows] = np.take_along_axis(all_ids, top, 1), np.take_along_axis(all_scores, top, 1)
            active = active[np.isfinite(bound[active]).any(1)]
        return np.where(best > LEAST, best_id, -1), best


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, config: TreeConfig = TreeConfig()) -> DataFrame:
    """``(query_id, rank, id, score)``: the k rows of ``vectors`` with the largest inner products per query.

    Both tables have ``id`` (long) and ``vector`` (array of longs).  Ties go to the smaller id.  Scores beyond the
    range of a long count as its limits.
    A row is never its own match: rows with the query's id are left out.  Null ids or vectors and vectors with
    null components take no part; only vectors of equal length are compared.  Fewer than k rows are all returned.
    Repeated rows of ``queries`` are one query.  Rows that share an id but not the vector are queries of their own,
    each with its k rows.
    """
    def usable(table: DataFrame) -> DataFrame:
        table = table.where("id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
        return table.selectExpr("id", "transform(vector, x -> bigint(x)) AS vector", "size(vector) AS length")

    def placed(table: DataFrame, rows: int, block: str) -> tuple[DataFrame, int]:
        table = cut_lineage(table, block)
        large = F.expr(f"exists(vector, x -> x NOT BETWEEN -{OUTSIZED} AND {OUTSIZED})")
        counts = {kind: -(-n // rows) for kind, n in table.groupBy(large).count().collect()}
        usual, outsized = counts.get(False, 0), counts.get(True, 0)
        number = lambda count: F.pmod(F.xxhash64("id"), F.lit(max(1, count))).cast("int")
        return table.withColumn(block, F.when(large, usual + number(outsized)).otherwise(number(usual))), max(1, usual + outsized)

    vectors, blocks = placed(usable(vectors), config.block_rows, "block")
    queries, batches = placed(usable(queries).distinct().withColumn("query", F.monotonically_increasing_id()), config.query_rows, "batch")
    every = lambda name, count: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    vectors = vectors.select("id", "vector", "length", "block", every("batch", batches))
    queries = queries.select("query", "id", "vector", "length", every("block", blocks), "batch")
    schema = "query long, query_id long, id long, score long"

    def rows_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table.column("vector").combine_chunks()
        return table.column("id").to_numpy(), column.flatten().to_numpy().reshape(len(table), -1)

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        if len(held) and len(asked):
            asked_ids, points = rows_of(asked)
            ids, scores = MTree(*rows_of(held), config).search(asked_ids, points, k)
            there = scores > LEAST
            asked_rows = np.repeat(np.arange(len(asked_ids)), there.sum(1))
            columns = asked.column("query").to_numpy()[asked_rows], asked_ids[asked_rows], ids[there], scores[there]
        else:
            columns = (np.zeros(0, np.int64),) * 4
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query", "query_id", "id", "score"), columns)})

    keys = ("block", "batch", "length")
    found = vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, schema)
    ranked = found.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query ORDER BY score DESC, id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

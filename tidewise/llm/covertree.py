"""Near copies among embeddings: all pairs above a cosine, by traversing pairs of cover trees.

Vectors are scaled to length 1, so that a cosine is a distance and the triangle inequality holds.

1. Equal vectors become one, with its number of copies.
2. Vectors go to the nearest of some centres, and each of these cells is cut into blocks of bounded size.
   A block gets its cover tree once: every level halves the radius, and the centre of a node is also the
   centre of one of its children.
3. Two blocks meet in a task of their own unless their cells lie too far apart.  There both trees are
   walked together.  A pair of nodes is dropped when its covering radii cannot bridge the distance of the
   centres; when all of both must be near, their links are counted without looking at members.
4. A task returns one row per vector that has links: how many, and one vector of the same group.  Spark adds the
   counts up and joins the groups, so no list of pairs is ever made.

The search is exact.  Where vectors show no structure at all, no bound can drop any two blocks, and the
work grows with the square of their number; near copies and topics are what the trees save.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.operators.components import connected_components
from tidewise.session import cut_lineage

TILE = 1024
ERROR = 4e-6  # of a cosine in single precision
SLACK = 4e-3  # of a distance from such a cosine


@dataclass(frozen=True)
class CoverConfig:
    """Pairs link at ``cosine``.  A block holds about ``block_rows`` vectors; ``cells`` bounds the number of centres."""

    cosine: float = 0.95
    block_rows: int = 8192
    cells: int = 1024


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1, in double precision, for numbers of any size."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class CoverTree:
    """Nested levels of nodes over unit vectors; node 0 covers all of them.

    ``order`` lists the rows so that each node covers order[start:stop].  ``centre`` is the row of a node's centre and
    ``radius`` the distance of the farthest row that it covers.  Its children are ``many`` nodes from ``child`` on;
    a node without children is a single row.  Levels wider than ``reach`` are left out where they would hardly join any
    rows, because such nodes are too wide to be dropped.
    """

    FIELDS = ("start", "stop", "centre", "child", "many")

    def __init__(self, points: np.ndarray, nodes: np.ndarray, radius: np.ndarray, order: np.ndarray):
        self.points, self.nodes, self.radius, self.order = points, nodes, radius, order
        self.start, self.stop, self.centre, self.child, self.many = nodes
        self.light = points.astype(np.float32)

    @classmethod
    def build(cls, points: np.ndarray, reach: float, leaf_rows: int = 12) -> CoverTree:
        order, light = np.arange(len(points)), points.astype(np.float32)
        nodes, radii, levels, at = [[0, len(points), 0, 0, 0]], [2.0], [2.0], 0
        while at < len(nodes):
            start, stop, centre = nodes[at][:3]
            rows, level = order[start:stop], levels[at]
            radii[at] = float(distance(points[rows] @ points[centre]).max()) if len(rows) > 1 else 0.0
            if len(rows) > 1:
                while level / 2 >= radii[at] > SLACK or (level / 2 > reach and len(rows) > leaf_rows and not _condenses(light, rows, level / 2)):
                    level /= 2
                if len(rows) <= leaf_rows or radii[at] <= SLACK:
                    centres, owner = rows, np.arange(len(rows))
                else:
                    centres, owner = _net(light, rows, centre, level / 2)
                size = np.bincount(owner, minlength=len(centres))
                ends = start + np.cumsum(size)
                order[start:stop] = rows[np.argsort(owner, kind="stable")]
                nodes[at][3:] = len(nodes), len(centres)
                nodes += [[b - n, b, c, 0, 0] for n, b, c in zip(size.tolist(), ends.tolist(), centres.tolist())]
                radii += [0.0] * len(centres)
                levels += [level / 2] * len(centres)
            at += 1
        return cls(points, np.array(nodes, np.int64).T.copy(), np.array(radii), order)

    def children(self, node: int) -> np.ndarray:
        return np.arange(self.child[node], self.child[node] + self.many[node]) if self.many[node] else np.array([node])


def _net(points: np.ndarray, rows: np.ndarray, centre: int, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres more than ``radius`` apart that cover all rows, ``centre`` first, and the number of the one that covers each row."""
    least = 1 - radius * radius / 2
    centres, owner = np.full(len(rows), centre), np.zeros(len(rows), np.int64)
    found = 1
    for a in range(0, len(rows), TILE // 2):
        part = rows[a:a + TILE // 2]
        near = points[part] @ points[centres[:found]].T
        mine, open_ = near.argmax(1), (near.max(1) < least) & (part != centre)
        mine[part == centre] = 0
        left = np.flatnonzero(open_)
        among = points[part[left]] @ points[part[left]].T >= least
        for k in range(len(left)):
            if open_[left[k]]:
                covered = left[among[k] & open_[left]]
                mine[covered] = mine[left[k]] = found
                open_[covered] = open_[left[k]] = False
                centres[found] = part[left[k]]
                found += 1
        owner[a:a + TILE // 2] = mine
    return centres[:found], owner


def _condenses(points: np.ndarray, rows: np.ndarray, radius: float) -> bool:
    """Whether a level has at most a quarter as many nodes as rows, by a few of the rows; this affects speed only."""
    rows = rows[:TILE // 2]
    return len(_net(points, rows, rows[0], radius)[0]) <= max(1, len(rows) // 4)


class Links:
    """Counts links per row of two trees, and joins linked rows into groups, named by their smallest member."""

    def __init__(self, one: CoverTree, two: CoverTree, copies: tuple[np.ndarray, np.ndarray]):
        self.same, self.trees = one is two, (one, two)
        self.count = [np.zeros(len(one.points), np.int64), np.zeros(len(two.points), np.int64)]
        self.copies = copies
        self.sums = [np.r_[0, np.cumsum(c[t.order])] for c, t in zip(copies, (one, two))]
        self.shift = 0 if self.same else len(one.points)
        self.group = np.arange(len(one.points) + (0 if self.same else len(two.points)))

    def _join(self, one: np.ndarray, two: np.ndarray) -> None:
        """Join the groups of one[k] and two[k] for all k."""
        while True:
            a, b = self.group[one], self.group[two]
            apart = a != b
            if not apart.any():
                return
            np.minimum.at(self.group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while not np.array_equal(flat := self.group[self.group], self.group):
                self.group = flat

    def all_of(self, one: np.ndarray, two: np.ndarray) -> None:
        """Every row of ``one`` is linked with every row of ``two``."""
        self.count[0][one] += self.copies[1][two].sum()
        if not self.same:
            self.count[1][two] += self.copies[0][one].sum()
        two = two + self.shift
        self._join(one, np.full(len(one), two[0]))
        self._join(np.full(len(two), one[0]), two)

    def some_of(self, one: np.ndarray, two: np.ndarray, linked: np.ndarray) -> None:
        """one[i] is linked with two[j] where linked[i, j]."""
        self.count[0][one] += linked @ self.copies[1][two]
        if not self.same:
            self.count[1][two] += self.copies[0][one] @ linked
        two = two + self.shift
        while True:
            apart = linked & (self.group[one][:, None] != self.group[two][None, :])
            rows = np.flatnonzero(apart.any(1))
            if not len(rows):
                return
            self._join(one[rows], two[apart[rows].argmax(1)])


def traverse(one: CoverTree, two: CoverTree, copies: tuple[np.ndarray, np.ndarray], cosine: float) -> Links:
    """All links between the rows of two trees; of a tree with itself, each row is also linked with itself."""
    reach, links = float(distance(np.array(cosine))), Links(one, two, copies)
    open_ = [(0, 0)]
    while open_:
        left, right = open_.pop()
        # The wider node is opened, both if they are alike.
        wide, narrow = one.radius[left], two.radius[right]
        a = one.children(left) if 2 * wide >= narrow else np.array([left])
        b = two.children(right) if 2 * narrow >= wide else np.array([right])
        for x in _tiles(one, a):
            for y in _tiles(two, b):
                near = one.light[one.centre[x]] @ two.light[two.centre[y]].T
                if not one.many[x[0]] and not two.many[y[0]]:
                    _link_rows(links, one.centre[x], two.centre[y], near, cosine)
                    continue
                cover, away = one.radius[x][:, None] + two.radius[y][None, :], distance(near)
                for i, j in np.argwhere(away - cover <= reach + SLACK).tolist():
                    if away[i, j] + cover[i, j] <= reach - SLACK:
                        links.all_of(one.order[one.start[x[i]]:one.stop[x[i]]], two.order[two.start[y[j]]:two.stop[y[j]]])
                    else:
                        open_.append((x[i], y[j]))
    return links


def _tiles(tree: CoverTree, nodes: np.ndarray) -> list[np.ndarray]:
    """The nodes in pieces of bounded size, with single rows apart from the others."""
    parts = nodes[tree.many[nodes] > 0], nodes[tree.many[nodes] == 0]
    return [part[k:k + TILE] for part in parts for k in range(0, len(part), TILE)]


def _link_rows(links: Links, a: np.ndarray, b: np.ndarray, near: np.ndarray, cosine: float) -> None:
    """Links between single rows; cosines too close to call are taken again in double precision."""
    linked = near >= cosine - ERROR
    if not linked.any():
        return
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    a, b, near, linked = a[rows], b[columns], near[np.ix_(rows, columns)], linked[np.ix_(rows, columns)]
    i, j = np.nonzero(linked & (near < cosine + ERROR))
    for k in range(0, len(i), 64 * TILE):
        i_, j_ = i[k:k + 64 * TILE], j[k:k + 64 * TILE]
        linked[i_, j_] = (links.trees[0].points[a[i_]] * links.trees[1].points[b[j_]]).sum(1) >= cosine
    links.some_of(a, b, linked)


# --- blocks and their meetings --------------------------------------------------------------

_BLOCK = "cell int, part int, id binary, tie binary, copies binary, points binary, nodes binary, radius binary, places binary"
_FOUND = "id long, tie long, n_links long, group_id long, group_tie long"


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return scaled(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1))


def _grow(table: pa.Table, reach: float) -> pa.Table:
    """One block as a single row, with its tree."""
    tree = CoverTree.build(_matrix(table.column("vector"), len(table)), reach)
    numbers = {c: table.column(c).to_numpy().astype(np.int64) for c in ("id", "tie", "copies")}
    packed = {**numbers, "points": tree.points, "nodes": tree.nodes.astype(np.int32), "radius": tree.radius, "places": tree.order.astype(np.int32)}
    keys = {c: pa.array([table.column(c)[0].as_py()], pa.int32()) for c in ("cell", "part")}
    return pa.table(keys | {c: pa.array([v.tobytes()], pa.binary()) for c, v in packed.items()})


def _tree(row: dict) -> tuple[CoverTree, dict[str, np.ndarray]]:
    numbers = {c: np.frombuffer(row[c], np.int64) for c in ("id", "tie", "copies")}
    points = np.frombuffer(row["points"], np.float64).reshape(len(numbers["id"]), -1)
    nodes = np.frombuffer(row["nodes"], np.int32).astype(np.int64).reshape(len(CoverTree.FIELDS), -1)
    return CoverTree(points, nodes, np.frombuffer(row["radius"], np.float64), np.frombuffer(row["places"], np.int32).astype(np.int64)), numbers


def _meet(table: pa.Table, cosine: float) -> pa.Table:
    """The links between two blocks, or within one."""
    trees = [_tree(row) for row in table.to_pylist()]
    (one, first), (two, second) = trees[0], trees[-1]
    links = traverse(one, two, (first["copies"], second["copies"]), cosine)
    if one is two:
        count, names = links.count[0] - 1, {c: first[c] for c in ("id", "tie")}
    else:
        count, names = np.concatenate(links.count), {c: np.r_[first[c], second[c]] for c in ("id", "tie")}
    rows = np.flatnonzero(count > 0)
    group = links.group[rows]
    columns = names["id"][rows], names["tie"][rows], count[rows], names["id"][group], names["tie"][group]
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("id", "tie", "n_links", "group_id", "group_tie"), columns)})


def _cells(vectors: DataFrame, config: CoverConfig) -> tuple[DataFrame, list[tuple[int, int, int, int]]]:
    """``vectors`` with the cell and part of each, and all (cell, its parts, other cell, its parts) that can hold links."""
    many = min(config.cells, -(-vectors.count() // config.block_rows))
    drawn = [np.array(row.vector, float)[None] for row in vectors.orderBy("tie", "id").limit(many).select("vector").collect()]
    centres = [scaled(c)[0] for c in drawn]
    lengths = {n: np.array([k for k, c in enumerate(centres) if len(c) == n]) for n in {len(c) for c in centres}}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch.column("vector").offsets.to_numpy())
            cell, away = -size.astype(np.int64), np.full(len(size), 2.0)  # vectors of a length without a centre share a cell
            for n in set(size.tolist()) & set(lengths):
                rows = np.flatnonzero(size == n)
                near = _matrix(batch.column("vector").take(pa.array(rows)), len(rows)) @ np.stack([centres[k] for k in lengths[n]]).T
                cell[rows], away[rows] = lengths[n][near.argmax(1)], distance(near.max(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(away)], [*batch.schema.names, "cell", "away"])

    schema = f"id long, tie long, copies long, vector {vectors.schema['vector'].dataType.simpleString()}, cell int, away double"
    placed = cut_lineage(vectors.select("id", "tie", "copies", "vector").mapInArrow(place, schema), "cells")
    sizes = [(r.cell, -(-r.many // config.block_rows), r.away) for r in placed.groupBy("cell").agg(F.count("*").alias("many"), F.max("away").alias("away")).collect()]
    reach, meetings = float(distance(np.array(config.cosine))) + SLACK, []
    for a, parts, radius in sizes:
        for b, others, far in sizes:
            if a == b or (0 <= a < b and len(centres[a]) == len(centres[b]) and distance(centres[a] @ centres[b]) <= radius + far + reach):
                meetings.append((a, parts, b, others))
    parts = F.broadcast(vectors.sparkSession.createDataFrame([s[:2] for s in sizes], "cell int, parts int"))
    return placed.join(parts, "cell").withColumn("part", F.expr("int(pmod(tie, parts))")), meetings


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", config: CoverConfig = CoverConfig()) -> DataFrame:
    """``(<id_col>, n_links, component_id)`` per row of ``vectors``.

    Two rows link if the cosine of their vectors, in double precision, is ``config.cosine`` or more.  ``n_links`` counts
    the other rows linked directly, and ``component_id`` is the smallest id reachable by links, the row's own included.
    Vectors that are null, empty, zero or hold null or non-finite components link with nothing, nor do rows without an id;
    vectors of different lengths never link.  Repeated rows, and rows that share an id, are rows like any other.
    """
    spark, vector = vectors.sparkSession, F.col(vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    usable = F.expr("id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(double(x)) < double('infinity'))"
                    " AND exists(vector, x -> x <> 0)")
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = cut_lineage(rows.where("usable").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn(
        "tie", F.xxhash64("vector")), "vectors")
    placed, meetings = _cells(distinct, config)
    blocks = cut_lineage(placed.groupBy("cell", "part").applyInArrow(lambda t: _grow(t, float(distance(np.array(config.cosine)))), _BLOCK), "trees")
    pairs = F.broadcast(spark.createDataFrame(meetings, "a int, a_parts int, b int, b_parts int"))
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = blocks.join(pairs, F.col("cell") == F.col("a")).select("*", F.col("part").alias("p"), upto("b_parts").alias("q"))
    right = blocks.join(pairs, F.col("cell") == F.col("b")).select("*", upto("a_parts").alias("p"), F.col("part").alias("q"))
    met = left.where("a < b OR p <= q").union(right.where("a < b OR p < q"))
    found = cut_lineage(met.groupBy("a", "p", "b", "q").applyInArrow(lambda t: _meet(t.select([c.split()[0] for c in _BLOCK.split(", ")]), config.cosine), _FOUND), "links")

    node = lambda a, b: F.struct(F.col(a).alias("id"), F.col(b).alias("tie"))
    groups = connected_components(found.select(node("id", "tie").alias("a"), node("group_id", "group_tie").alias("b")))
    linked = found.groupBy(node("id", "tie").alias("node")).agg(F.sum("n_links").alias("n_links")).join(groups, "node", "left")
    known = distinct.select("vector", node("id", "tie").alias("node")).join(linked, "node").select(
        "vector", "n_links", F.coalesce("component.id", "node.id").alias("component_id"))
    out = rows.where("usable").join(known, "vector", "left").select("id", "n_links", "component_id").union(
        rows.where("NOT usable").select("id", F.lit(None), F.lit(None)))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))

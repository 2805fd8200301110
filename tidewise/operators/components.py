"""Connected components of an edge table, as Spark jobs whose rounds are written out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: the smallest node it can reach.

    Each round points every node at its smallest neighbour and replaces the ends of
    every edge by what they point at, so that the graph shrinks until no edge is left.
    All steps are grouped minima and equi-joins: a node with very many neighbours is
    pre-aggregated before the shuffle, and nothing is gathered per component.  Loops
    and repeated edges are harmless; edges with a null end are ignored.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    hooks = []
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        hook = cut_lineage(both.groupBy("node").agg(F.least("node", F.min("other")).alias("parent")), "hooks")
        hooks.append(hook)
        left = hook.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = hook.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        moved = edges.join(left, "a").join(right, "b").where("pa <> pb")
        edges = cut_lineage(moved.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "edges")
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = hooks[0].select("node", F.col("parent").alias("component"))
    for hook in hooks[1:]:
        step = hook.select(F.col("node").alias("component"), "parent")
        labels = labels.join(step, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
    return labels

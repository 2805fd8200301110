"""A Merkle manifest of a dataset: one root for all rows, and a short proof for each.

Rows become leaves: the SHA-256 of their fields.  The leaves of a partition stand in key order,
and every ``fanout`` neighbours are hashed to their parent until one node, the partition's root, is
left.  The partition roots are joined to the dataset's root in the same way.  Whoever holds
the root can check a single row with the few digests of its proof.

Nodes are handled in aligned blocks.  A block keeps each of its levels as one string of 64
hexadecimal digits a node, so that parents are hashes of fixed-width substrings, and the
siblings of a node are the substrings left and right of it.  The top nodes of the blocks are the
leaves of the next, far smaller round.  All of it runs in Spark's built-in functions, and a task
holds single blocks only, however large a partition is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewise.session import cut_lineage

DIGITS = 64


@dataclass(frozen=True)
class MerkleConfig:
    """``fanout`` children a node; a block spans ``levels`` levels, so fanout ** levels nodes."""

    fanout: int = 2
    levels: int = 8


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text; null is ``-``."""
    def written(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*(written(f) for f in fields)), 256)


def folded_root(leaf: Column | str, steps: Column | str) -> Column:
    """The root that a leaf leads to: hashed with its siblings, level by level."""
    leaf, steps = (F.col(c) if isinstance(c, str) else c for c in (leaf, steps))
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(steps: Column | str) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes(tree, key, node, row)`` with the place ``pos`` of each in its tree and the tree's size ``n``.

    Rows are dealt out in ranges of (tree, key), so that a large tree is spread over many tasks; each
    range is numbered on its own and starts where the ranges before it end.
    """
    dealt = nodes.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange("tree", "key", "node", "tie")
    dealt = cut_lineage(dealt.withColumn("part", F.spark_partition_id()), "leaves")
    parts = dealt.groupBy("tree", "part").agg(F.count("*").alias("many")).selectExpr(
        "tree", "part", "sum(many) OVER (PARTITION BY tree ORDER BY part) - many AS before", "sum(many) OVER (PARTITION BY tree) AS n")
    place = F.expr("before + row_number() OVER (PARTITION BY tree, part ORDER BY key, node, tie) - 1")
    return dealt.join(parts, ["tree", "part"]).select("tree", place.alias("pos"), "n", "node", "row")


def _climb(nodes: DataFrame, config: MerkleConfig, joined: bool) -> DataFrame:
    """``(tree, pos, row, steps, subroot, root)`` for ``nodes(tree, pos, n, node, row)``.

    ``joined`` says that the trees are partitions whose roots go on to one tree of their own.
    """
    fanout, width = config.fanout, config.fanout ** config.levels
    spans = F.array(*(F.lit(fanout ** k).cast("long") for k in range(config.levels)))

    def parents(level: Column) -> Column:
        last = F.ceil(F.length(level) / (DIGITS * fanout)) - 1
        return F.array_join(F.transform(F.sequence(F.lit(0), last.cast("int")), lambda i: F.sha2(
            F.substr(level, i * (DIGITS * fanout) + 1, F.lit(DIGITS * fanout)), 256)), "")

    blocks = nodes.groupBy("tree", "n", F.expr(f"pos div {width}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "node", "row"))).alias("items"))
    whole = F.array(F.array_join(F.col("items.node"), ""))
    # A level lies above the leaves for every span that is smaller than the tree.
    levels = F.aggregate(F.filter(spans, lambda span: span < F.col("n")), whole,
                         lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
    blocks = cut_lineage(blocks.withColumn("levels", levels).withColumn("top", F.element_at("levels", -1)), "blocks")

    largest = blocks.agg(F.max("n")).first()[0] or 0
    if largest > width:
        higher = blocks.select("tree", F.col("block").alias("pos"), F.expr(f"(n + {width - 1}) div {width}").alias("n"),
                               F.col("top").alias("node"), F.struct("block").alias("row"))
        above = _climb(higher, config, joined).select("tree", F.col("pos").alias("block"), F.col("steps").alias("higher"), "subroot", "root")
        blocks = blocks.join(above, ["tree", "block"])
    elif joined and largest:
        roots = blocks.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("node"), F.struct("tree").alias("row"))
        above = _climb(_numbered(roots), config, False).select("row.tree", F.col("steps").alias("higher"), "root")
        blocks = blocks.withColumn("subroot", F.col("top")).join(above, "tree")
    else:
        none = F.array().cast("array<struct<left: string, right: string>>")
        blocks = blocks.select("*", none.alias("higher"), F.col("top").alias("subroot"), F.col("top").alias("root"))

    def flanks(level: Column, k: Column, place: Column) -> Column:
        i = F.floor(place / F.element_at(spans, k + 1))
        first = i - i % fanout
        cut = lambda start, many: F.substr(level, (start * DIGITS + 1).cast("int"), (many * DIGITS).cast("int"))
        return F.struct(cut(first, i - first).alias("left"), cut(i + 1, first + fanout - 1 - i).alias("right"))

    lower = F.slice("levels", F.lit(1), F.size("levels") - 1)
    rows = blocks.select("tree", "subroot", "root", "higher", lower.alias("levels"), F.explode("items").alias("item"))
    steps = F.transform("levels", lambda level, k: flanks(level, k, F.col("item.pos") % width))
    return rows.select("tree", "item.pos", "item.row", F.concat(steps, "higher").alias("steps"), "subroot", "root")


def merkle_manifest(rows: DataFrame, leaf: Column, partition: str = "lang", key: str = "doc_id", carry: tuple[str, ...] = (),
                    config: MerkleConfig = MerkleConfig()) -> DataFrame:
    """``(<key>, <carry...>, leaf, subroot, root, steps)`` per row of ``rows``.

    ``leaf`` is the digest of a row, as by :func:`record_digest`.  ``steps`` has the siblings ``left`` and ``right``
    of each level from the leaf to the root, as joined hexadecimal digits; a node alone in its run has none
    but is hashed all the same.  Leaves stand in the order of ``key``, null first; rows that share a key
    stand in the order of their digests, so the root does not depend on the order of the input.  Partitions
    stand in the byte order of their names, null first.  An empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit(""))
    kept = F.struct(F.col(key).alias("key"), leaf.alias("leaf"), F.struct(F.lit(True).alias("present"), *carry).alias("carry"))
    nodes = rows.select(tree.alias("tree"), F.col(key).alias("key"), kept.alias("row")).select("tree", "key", "row.leaf", "row").withColumnRenamed("leaf", "node")
    found = _climb(_numbered(nodes), config, True)
    return found.select(F.col("row.key").alias(key), *(F.col(f"row.carry.{c}").alias(c) for c in carry), "row.leaf", "subroot", "root", "steps")

"""Finding benchmark items in training texts, by spaced seeds.

A mask such as ``11011`` hashes five neighbouring words but ignores the third, so a
changed word there does no harm.  Training and benchmark hashes are joined.  At every
hit, the words of the item around the seed are laid over the text, position by
position, and the share that agrees decides.  Everything is DataFrame expressions, and
the texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeedConfig:
    """``window`` words around a hit must agree to the share ``agreement``.

    The benchmark's seeds are broadcast, ``broadcast_seeds`` at most at a time: a larger benchmark
    is compared in several parts.
    """

    masks: tuple[str, ...] = ("11011", "110101")
    window: int = 15
    agreement: float = 0.8
    broadcast_seeds: int = 500_000


def _words(text: Column) -> Column:
    """Lower-case words; white space and ASCII punctuation marks separate them."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")


def _with_seeds(words: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """One row per position ``at`` and mask, with the ``seed`` of the words that the mask keeps."""
    shortest = min(map(len, masks))
    # Texts too short for a mask get a position without seeds; filtering them here would split every text twice.
    placed = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - shortest, F.lit(0)))))
    seeds = [F.when(F.col("at") + len(m) <= F.size("words"), F.xxhash64(
        F.lit(k), *(F.get("words", F.col("at") + i) for i, kept in enumerate(m) if kept == "1"))) for k, m in enumerate(masks)]
    return placed.withColumn("seed", F.explode(F.array(*seeds))).where("seed IS NOT NULL")


def find_leaks(docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig(), id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(<id_col>, <item_col>, start, agreeing, compared)``: each item found in each document, at its best place.

    ``start`` is the word of the text at which the item begins (negative if its head is cut off),
    and ``agreeing`` of ``compared`` words are the same.  Items shorter than the window are compared
    whole; those shorter than every mask, and empty or null texts, are never found.  Rows that share
    an id are one document; null ids are reported as null.
    """
    seeds = _with_seeds(benchmark.select(F.col(item_col).alias("item"), _words(F.col(item_text_col)).alias("words")), config.masks)
    first = F.greatest(F.lit(0), F.least(F.col("at") - config.window // 3, F.size("words") - config.window))
    seeds = seeds.select("seed", "item", F.col("at").alias("item_at"), first.alias("first"),
                         F.slice("words", first + 1, config.window).alias("around")).distinct()
    parts = max(1, -(-seeds.count() // config.broadcast_seeds))
    texts = _with_seeds(docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words")), config.masks)
    found = None
    for part in range(parts):
        hits = texts.join(F.broadcast(seeds.where(F.expr(f"pmod(seed, {parts}) = {part}"))), "seed").withColumn(
            "start", F.expr("at - item_at")).withColumn("begin", F.expr("greatest(start + first, 0)")).select(
            "id", "item", "start", "first", "begin", "around", F.slice("words", F.col("begin") + 1, config.window).alias("seen"))
        found = hits if found is None else found.union(hits)
    # Only the few places that were hit are kept past this point, each once, with the words there.
    found = found.groupBy("id", "item", "start", "first", "begin").agg(F.first("around").alias("around"), F.first("seen").alias("seen"))
    agreeing = F.expr("size(filter(sequence(0, size(around) - 1), k -> get(seen, start + first - begin + k) <=> around[k]))")
    found = found.select("id", "item", "start", agreeing.alias("agreeing"), F.size("around").alias("compared")).where(
        F.col("agreeing") >= config.agreement * F.col("compared"))
    best = F.max(F.struct((F.col("agreeing") / F.col("compared")).alias("share"), (-F.col("start")).alias("early"), "agreeing", "compared"))
    return found.groupBy("id", "item").agg(best.alias("best")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.early")).alias("start"), "best.agreeing", "best.compared")


def without_leaks(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not among ``leaks``; a leak with a null id stands for all null ids."""
    gone = leaks.select(F.col(id_col).alias("leaked")).distinct()
    return docs.join(gone, docs[id_col].eqNullSafe(gone["leaked"]), "left_anti")

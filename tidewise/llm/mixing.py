"""Mixing sources to target weights along a curriculum that changes over training.

Every source class has a weight schedule: its weight at equally spaced moments of
training, linear in between.  The integral of the schedule is the source's overall
weight, which sets how many words it gives.  Inverting the running integral turns
the n-th word demanded of a source into the moment of training at which it is due.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewise.session import cut_lineage

WORDS = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Curriculum:
    """Schedules are dealt to the sources in name order, over and over.

    ``share`` is the size of the mix relative to all words; no source gives more than
    ``most`` times its own words.
    """

    schedules: tuple[tuple[float, ...], ...] = ((8.0, 5.0, 2.0), (1.0, 2.0, 3.0), (0.5, 1.0, 1.5))
    share: float = 1.5
    most: float = 2.0
    bucket_rows: int = 5_000
    seed: int = 17

    def areas(self, k: int) -> list[float]:
        weights = self.schedules[k]
        return [(a + b) / 2 / (len(weights) - 1) for a, b in zip(weights, weights[1:])]


def training_time(done: Column, plan: Column, curriculum: Curriculum) -> Column:
    """The moment, from 0 to 1, by which the share ``done`` of a source's words is demanded."""
    moment = F.lit(None).cast("double")
    for k, weights in enumerate(curriculum.schedules):
        areas, steps, before = curriculum.areas(k), len(weights) - 1, 0.0
        found = F.lit(1.0)
        for i in reversed(range(steps)):
            before = sum(areas[:i])
            wanted = F.greatest(done * sum(areas) - before, F.lit(0.0)) * steps
            rise = weights[i + 1] - weights[i]
            root = weights[i] + F.sqrt(F.greatest(F.lit(weights[i] ** 2) + 2 * rise * wanted, F.lit(0.0)))
            inside = F.when(root > 0, 2 * wanted / root).otherwise(0.0)
            found = F.when(done * sum(areas) <= before + areas[i], (i + F.least(inside, F.lit(1.0))) / steps).otherwise(found)
        moment = F.when(plan == k, found).otherwise(moment)
    return moment


def source_targets(sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """``(source, source_size, plan, target)`` from one row (source, source_size, n) per source.

    The mix is shared out by weight; sources above their limit stop there and the excess is shared
    among the others.  With sources sorted by limit per weight, each is tested against the level
    that holds once all before it have stopped.
    """
    weight = F.element_at(F.array(*(F.lit(float(sum(curriculum.areas(k)))) for k in range(len(curriculum.schedules)))),
                          F.col("plan") + 1)
    ranked = sizes.withColumn("plan", F.expr(
        f"int((row_number() OVER (ORDER BY source ASC NULLS LAST) - 1) % {len(curriculum.schedules)})")).select(
        "*", weight.alias("weight"), (F.col("source_size") * curriculum.most).alias("limit"))
    order = "(ORDER BY limit / weight, source NULLS LAST ROWS BETWEEN {})"
    ahead, rest = order.format("UNBOUNDED PRECEDING AND 1 PRECEDING"), order.format("CURRENT ROW AND UNBOUNDED FOLLOWING")
    level = ranked.withColumn("level", F.expr(
        f"(sum(source_size) OVER () * double({curriculum.share}) - coalesce(sum(limit) OVER {ahead}, 0)) / sum(weight) OVER {rest}"))
    # Past the first source under its limit, levels can only fall: the true one is the highest.
    level = level.withColumn("level", F.expr("max(if(limit > level * weight, level, NULL)) OVER ()"))
    return level.select("source", "source_size", "plan", "n",
                        F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))


def mix_sources(docs: DataFrame, curriculum: Curriculum = Curriculum(), id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``, in training order: id, source, size, source_size, target, taken, positions.

    ``size`` counts words (runs of characters other than ASCII white space; null: 0).  A source is
    read in a fixed random order, from the start again once used up, until its target is reached;
    the last document is cut at the target, so ``taken`` adds up to the rounded target.  ``positions``
    are the moments at which the document is due, one for each reading, and the rows are sorted by the
    first.  Documents that the mix leaves out, empty ones included, have none and come last.
    A null source is a source like any other.  Sums run over buckets of each source, so no task holds
    all of a large source.
    """
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(curriculum.seed), id_col, text_col).alias("draw")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), curriculum)
    targets = cut_lineage(targets, "targets")
    known = F.broadcast(targets) if targets.count() <= 100_000 else targets
    rows = sized.join(known, sized["source"].eqNullSafe(known["source"])).drop(known["source"]).withColumn(
        "bucket", F.expr(f"pmod(draw, 1 + n div {curriculum.bucket_rows})"))
    before = rows.groupBy("source", "bucket").agg(F.sum("size").alias("all")).selectExpr(
        "source AS s", "bucket AS b",
        "sum(all) OVER (PARTITION BY source ORDER BY bucket ROWS UNBOUNDED PRECEDING) - all AS before")
    rows = rows.join(before, rows["source"].eqNullSafe(before["s"]) & (rows["bucket"] == before["b"])).withColumn(
        "start", F.expr("before - size + sum(size) OVER (PARTITION BY source, bucket ORDER BY draw, id, size ROWS UNBOUNDED PRECEDING)"))
    rows = rows.withColumn("words", F.round("target").cast("long")).withColumn(
        "full", F.expr("if(source_size > 0, words div source_size, 0)")).withColumn(
        "part", F.expr("greatest(least(words - full * source_size - start, size), 0)"))
    reading = F.expr("filter(sequence(0L, full), k -> size > 0 AND (k < full OR part > 0))")
    due = F.transform(reading, lambda k: training_time(F.least(
        (k * F.col("source_size") + F.col("start") + F.when(k < F.col("full"), F.col("size")).otherwise(F.col("part")) / 2)
        / F.col("words"), F.lit(1.0)), F.col("plan"), curriculum))
    return rows.select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                       F.expr("size * full + part").alias("taken"), due.alias("positions")).orderBy(
        F.try_element_at("positions", F.lit(1)).asc_nulls_last(), id_col)

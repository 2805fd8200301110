"""Reply-ordered conversations from messages that quote each other.

Mail and forum messages repeat what they answer, each line marked with one ``>`` per
level.  The quoted passages of all levels, as single lines and pairs of adjacent lines, are hashed
in a normal form, and each is linked to the last message before that said it; the best match of the
shallowest level is the message answered.  Following these links gives every message its path from the
start of its thread, and sorting by path puts replies after what they answer.

A line that n messages say and m quote gives n + m rows, not n * m: they are sorted by time in ranges of
about equal size, and what was last said is carried from range to range.  Everything is DataFrame expressions,
windows and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.session import cut_lineage

MARKS = r"^\s*(>[>\s]*)"
# What a quoted line counts that one message has said; if n messages have, it counts this divided by n.
WHOLE_VOTE = 1 << 30


def parsed_lines(text: Column) -> Column:
    """Array of (level, body): quote level, and the line without its marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r\n|\r|\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", "")).alias("level"),
        F.regexp_replace(line, MARKS, "").alias("body")))


def _key(body: Column) -> Column:
    """Hash of a line's letters, digits and marks in lower case, white space aside; null if nothing is left."""
    plain = F.regexp_replace(F.lower(body), r"\s+", "")
    return F.when(plain != "", F.xxhash64(plain))


def with_passages(messages: DataFrame) -> DataFrame:
    """Adds ``passages`` to parsed ``lines``: distinct (level, key) of those that say anything, and of pairs of neighbours among them of one level."""
    keyed = messages.withColumn("keys", F.filter(
        F.transform("lines", lambda line: F.struct(line.level.alias("level"), _key(line.body).alias("key"))), lambda line: line.key.isNotNull()))
    after = F.slice("keys", 2, F.greatest(F.size("keys"), F.lit(1)))
    pairs = F.zip_with("keys", after, lambda a, b: F.when(a.level == b.level, F.struct(a.level.alias("level"), F.xxhash64(a.key, b.key).alias("key"))))
    return keyed.withColumn("passages", F.array_distinct(F.concat("keys", F.filter(pairs, lambda pair: pair.isNotNull())))).drop("keys")


def answered_messages(said: DataFrame) -> DataFrame:
    """``(thread, at, reply_to)`` of the messages in ``(thread, at, passages)`` that quote an earlier one of their thread."""
    parts = said.where("thread IS NOT NULL AND at IS NOT NULL").select("thread", "at", F.explode("passages").alias("part")).select(
        F.xxhash64("thread", "part.key").alias("passage"), "at", "part.level", "thread")
    # At one time, quotations come before what is said, as no message answers itself.
    order = ["at", F.desc("level")]
    parts = cut_lineage(parts.repartitionByRange("passage", *order).withColumn("range", F.spark_partition_id()), "passages")
    speaker = F.when(F.col("level") == 0, F.col("at"))
    before = Window.partitionBy("passage", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = parts.groupBy("passage", "range").agg(F.max(speaker).alias("latest"), F.count(speaker).alias("times"))
    earlier = Window.partitionBy("passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("passage", "range", F.max("latest").over(earlier).alias("carried"), F.sum("times").over(earlier).alias("carried_times"))
    votes = parts.withColumn("latest", F.max(speaker).over(before)).withColumn("times", F.count(speaker).over(before)).where("level > 0").join(
        carried.where("carried IS NOT NULL"), ["passage", "range"], "left").select(
        "thread", "at", "level", F.coalesce("latest", "carried").alias("original"),
        (F.col("times") + F.coalesce("carried_times", F.lit(0))).alias("times")).where("original IS NOT NULL")
    return votes.groupBy("thread", "at", "level", "original").agg(F.sum(F.expr(f"{WHOLE_VOTE} div times")).alias("votes")).groupBy("thread", "at").agg(
        F.max(F.struct((-F.col("level")).alias("shallow"), "votes", "original")).getField("original").alias("reply_to"))


def link_quotations(messages: DataFrame, thread_col: str = "conv_id", order_col: str = "turn", text_col: str = "text",
                    carry: tuple[str, ...] = ("role",)) -> DataFrame:
    """One row per message, sorted in reply order, with its own words only.

    Returns ``thread_col``, ``order_col``, the ``carry`` columns, ``reply_to`` (the order of the message
    answered, null at the start of a thread), ``path`` (the orders from the thread's start to the message), ``depth``,
    ``quoted_lines`` and ``text`` without quotations.

    Each line quoted at the first level, and each pair of adjacent ones, votes for the last message before in the
    thread that said it, the less the more messages have said it, so that greetings and signatures hardly count.  The
    message with the most votes is the one answered; of several, the latest.  Where no earlier message said any of that, as when
    the one answered is missing, the next deeper level that has a match decides.  Quoted lines that no earlier message has are dropped like others.
    Null texts are empty.  Messages without a thread or an order stand alone, and repeated rows are kept.
    """
    lines = parsed_lines(F.col(text_col))
    said = messages.select(F.col(thread_col).alias("thread"), F.col(order_col).alias("at"), *carry, lines.alias("lines")).withColumn(
        "own", F.expr("filter(lines, l -> l.level = 0)"))
    said = cut_lineage(with_passages(said).select(
        "thread", "at", *carry, "passages", (F.size("lines") - F.size("own")).alias("quoted_lines"),
        F.trim(F.array_join("own.body", "\n")).alias("own_text")), "messages")
    nodes = said.select("thread", "at").distinct().where("thread IS NOT NULL AND at IS NOT NULL")
    paths = nodes.join(answered_messages(said), ["thread", "at"], "left").select(
        "thread", "at", "reply_to", F.col("reply_to").alias("top"), F.array("at").alias("path"))
    # Each round joins a path that is not complete to the one that ends where it begins, which doubles its length.
    paths = cut_lineage(paths, "paths")
    complete, rest = paths.where("top IS NULL"), paths.where("top IS NOT NULL")
    while not rest.isEmpty():
        above = complete.unionByName(rest).select("thread", F.col("at").alias("top"), F.col("top").alias("next"), F.col("path").alias("head"))
        longer = cut_lineage(rest.join(above, ["thread", "top"]).select(
            "thread", "at", "reply_to", F.col("next").alias("top"), F.concat("head", "path").alias("path")), "paths")
        complete, rest = complete.unionByName(longer.where("top IS NULL")), longer.where("top IS NOT NULL")
    out = said.join(complete, ["thread", "at"], "left").select(
        F.col("thread").alias(thread_col), F.col("at").alias(order_col), *carry, "reply_to",
        F.coalesce("path", F.array("at")).alias("path"), F.coalesce(F.size("path"), F.lit(1)).alias("depth"),
        "quoted_lines", F.col("own_text").alias("text"))
    return out.orderBy(thread_col, "path")

"""Similarity join of documents on word n-grams, by grouped prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Both then share at least one shingle of a short *prefix*, the few
rarest shingles of each set in one global order.  The join

1. counts shingles over the whole corpus in a table of fixed size, which gives
   the order (any order is right; rare first keeps candidates few),
2. collapses equal sets, then documents with the same prefix and size, into one
   group, and joins groups that share a prefix shingle,
3. drops group pairs that cannot reach the threshold, by their sizes and by parity
   bitmaps: where two bitmaps differ in d bits, the sets differ in d shingles at least,
4. expands the groups left to their members and verifies these exactly.

Verification walks each cluster breadth first over the members not reached yet.
It finds the components without listing all pairs of a large group of near
copies.  A cluster too large for one task is cut into parts, and every two parts
meet in a task of their own, so memory stays bounded and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.sums import corpus_sum
from tidewise.llm.textbytes import LOWER, mix, prefix_hash, runs, span_hash, word_spans
from tidewise.operators.components import connected_components
from tidewise.session import cut_lineage


@dataclass(frozen=True)
class JaccardConfig:
    words: int = 5
    percent: int = 80
    count_slots: int = 1 << 20
    part_shingles: int = 1_500_000
    part_groups: int = 20_000


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in order.

    Letters A-Z are lowered first.  A text with fewer words than a shingle has its
    whole word sequence as its only shingle; a text without words has none.
    """
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in runs(column):
        data = LOWER[data]
        starts, ends, text = word_spans(data, offsets)
        hashes = span_hash(prefix_hash(data), starts, ends)
        n = max(len(hashes) - words + 1, 0)
        grams = np.zeros(n, np.uint64)
        for k in range(words):
            grams += hashes[k:k + n] * weights[k]
        grams = mix(grams)
        bounds = np.searchsorted(text, np.arange(len(offsets)))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            elif b > a:
                yield mix((hashes[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield hashes[:0]


def _slot_counts(docs: DataFrame, config: JaccardConfig) -> np.ndarray:
    """How often the corpus has the shingles of each hash slot: a table of fixed size."""

    def count(batches):
        total = np.zeros(config.count_slots)
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), config.words))
            if sets:
                slots = np.concatenate(sets) % np.uint64(config.count_slots)
                total += np.bincount(slots.astype(np.int64), minlength=config.count_slots)
        return total

    return corpus_sum(docs.select("text"), count, config.count_slots)


def parity_bits(grams: np.ndarray) -> np.ndarray:
    """About one bit per shingle, each the parity of the shingles that fall on it, as 64-bit words."""
    size = 1 << max(6, int(len(grams)).bit_length())
    odd = np.bincount((grams >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _profiles(docs: DataFrame, config: JaccardConfig, counts: np.ndarray) -> DataFrame:
    """Per row of docs(id, text): set size, 128-bit set key, the prefix in global order and parity bits."""
    slots = np.uint64(config.count_slots)
    rank = counts.astype(np.int64)

    def profile(batches):
        for batch in batches:
            sizes, one, two, prefixes, bits = [], [], [], [], []
            for grams in shingle_sets(batch.column(1), config.words):
                n = len(grams)
                length = n - -(-config.percent * n // 100) + 1 if n else 0
                order = np.lexsort((grams, rank[(grams % slots).astype(np.int64)]))[:length]
                sizes.append(n)
                one.append(grams.sum(dtype=np.uint64))
                two.append(mix(grams ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))
                prefixes.append(grams[order].view(np.int64))
                bits.append(parity_bits(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
                 pa.array(np.array(two, np.uint64).view(np.int64)), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(bits, pa.list_(pa.int64()))],
                ["id", "n", "key1", "key2", "prefix", "bits"])

    return docs.mapInArrow(profile, "id long, n long, key1 long, key2 long, prefix array<long>, bits array<long>")


def _folded(bits: int, size: int, to: int) -> int:
    """The bitmap that ``to`` bits would have given."""
    while size > to:
        size //= 2
        bits = (bits >> size) ^ (bits & ((1 << size) - 1))
    return bits


def possible_links(groups: list[tuple[int, int, int, int, int]], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all groups which may hold linked members, as a forest.

    A group is (name, set size, bitmap, bits in it, radius): no member's bitmap differs from the
    group's in more bits than its radius.  Like the exact check, this walks over the groups
    not reached yet, so that a family of near copies costs little more than its size.
    """
    waiting, links = sorted(groups, key=lambda g: g[1]), []
    while waiting:
        queue = [waiting.pop()]
        while queue and waiting:
            name, n, bits, size, radius = queue.pop()
            rest = []
            for other in waiting:
                m = other[1]
                if 100 * min(n, m) >= percent * max(n, m):
                    short = min(size, other[3])
                    apart = (_folded(bits, size, short) ^ _folded(other[2], other[3], short)).bit_count() - radius - other[4]
                    if apart * (100 + percent) <= (100 - percent) * (n + m):
                        links.append((name, other[0]))
                        queue.append(other)
                        continue
                rest.append(other)
            waiting = rest
    return links


def _chains(groups: DataFrame, config: JaccardConfig) -> DataFrame:
    """Edges(a, b) that connect all groups(grp, n, prefix, bits, radius) which may hold linked members."""
    posting = groups.select("grp", F.explode("prefix").alias("gram"))
    shared = posting.groupBy("gram").agg(F.count("*").alias("size")).where("size > 1").selectExpr(
        "gram", f"int(ceil(size / {config.part_groups})) AS parts")
    met = posting.join(shared, "gram").withColumn("part", F.expr("int(pmod(xxhash64(grp), parts))")).withColumn(
        "other", F.explode(F.expr("sequence(0, parts - 1)"))).where("part <> other OR parts = 1").select(
        "grp", "gram", F.xxhash64("gram", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"))
    met = met.join(groups.select("grp", "n", "bits", "radius"), "grp")
    buckets = max(16, 8 * groups.count() // config.part_groups)

    def join(table):
        meetings: dict[int, list] = {}
        bits = table.column("bits").to_pylist()
        for meeting, name, n, word, radius in zip(*(table.column(c).to_pylist() for c in ("meeting", "grp", "n")), bits, table.column("radius").to_pylist()):
            meetings.setdefault(meeting, []).append((name, n, int.from_bytes(np.array(word, np.int64).tobytes(), "little"), 64 * len(word), radius))
        links = sorted({link for groups in meetings.values() for link in possible_links(groups, config.percent)})
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return met.withColumn("bucket", F.expr(f"pmod(meeting, {buckets})")).groupBy("bucket").applyInArrow(join, "a long, b long")


def linked_members(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that span the components of ``sets`` under the exact threshold.

    Walks breadth first: each member is compared, through an index from shingle to
    members, with only those members that no walk has reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    if not len(sets):
        return []
    grams, gram_of = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = np.bincount(gram_of, minlength=len(grams))
    keep = common[gram_of] > 1
    index = np.split(owner[keep][np.argsort(gram_of[keep], kind="stable")], np.cumsum(common[common > 1])[:-1])
    slot = np.cumsum(common > 1) - 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    waiting = np.ones(len(sets), bool)
    links = []
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        waiting[start] = False
        queue = [start]
        while queue:
            x = queue.pop()
            mine = gram_of[first[x]:first[x + 1]]
            mine = slot[mine[common[mine] > 1]]
            if not len(mine):
                continue
            others = np.concatenate([index[g] for g in mine])
            others = others[waiting[others]]
            if not len(others):
                continue
            shared = np.bincount(others, minlength=len(sets))
            near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[x] - shared))
            near = near[waiting[near]]
            waiting[near] = False
            links.extend((int(ids[x]), int(ids[y])) for y in near)
            queue.extend(near.tolist())
            if len(near) > 64:
                index = [g[waiting[g]] if len(g) > 64 else g for g in index]
    return links


def _verified(docs: DataFrame, members: DataFrame, config: JaccardConfig) -> DataFrame:
    """Exact links(a, b) among members(id, n, cluster), whose texts come from docs(id, text)."""
    weight = members.groupBy("cluster").agg(F.sum("n").alias("weight"), F.count("*").alias("size")).where("size > 1")
    placed = members.join(weight, "cluster").selectExpr(
        "id", "cluster", f"int(ceil(weight / {config.part_shingles})) AS parts").withColumn(
        "part", F.expr("int(pmod(xxhash64(id), parts))"))

    def gather(batches):
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(3), config.words)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], batch.column(4), pa.array(sets, pa.binary())],
                                             ["id", "cluster", "parts", "part", "grams"])

    sets = docs.join(placed, "id").select("id", "cluster", "parts", "text", "part").mapInArrow(
        gather, "id long, cluster long, parts int, part int, grams binary")
    met = sets.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).where("part <> other OR parts = 1").select(
        "id", "cluster", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "grams")

    def verify(table):
        links = linked_members(table.column("id").to_numpy(),
                               [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()], config.percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return met.groupBy("cluster", "p", "q").applyInArrow(verify, "a long, b long")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       config: JaccardConfig = JaccardConfig()) -> DataFrame:
    """``(<id_col>, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable by links.  Rows without words, a null
    text included, have no shingles and link with nothing.  A row with a null id counts
    as a document but never names a component; alone, its component is null.
    Repeated rows give repeated results, and rows that share an id link through it.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = cut_lineage(_profiles(docs, config, _slot_counts(docs, config)), "profiles")
    sets = profiles.where("n > 0 AND id IS NOT NULL").groupBy("key1", "key2", "n").agg(
        F.min("id").alias("set"), F.first("prefix").alias("prefix"), F.first("bits").alias("bits"))
    sets = cut_lineage(sets.withColumn("prefix_key", F.xxhash64("prefix")), "sets")
    heads = sets.groupBy("n", "prefix_key").agg(F.min(F.struct("set", "prefix", "bits")).alias("head"), F.count("*").alias("size"))
    apart = F.expr("aggregate(zip_with(bits, head.bits, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)")
    radius = sets.select("n", "prefix_key", "bits").join(heads.where("size > 1"), ["n", "prefix_key"]).groupBy("n", "prefix_key").agg(
        F.max(apart).alias("radius"))
    grouped = cut_lineage(heads.join(radius, ["n", "prefix_key"], "left").select(
        "n", "prefix_key", "size", F.col("head.set").alias("grp"), "head.prefix", "head.bits", F.coalesce("radius", F.lit(0)).alias("radius")), "groups")
    clusters = connected_components(_chains(grouped, config))
    members = sets.select("n", "prefix_key", "set").join(
        grouped.select("n", "prefix_key", "grp", "size"), ["n", "prefix_key"]).join(
        clusters.withColumnRenamed("node", "grp"), "grp", "left").where("size > 1 OR component IS NOT NULL").select(
        F.col("set").alias("id"), "n", F.coalesce("component", "grp").alias("cluster"))
    same_id = profiles.where("n > 0").select("id", "key1", "key2", "n").join(
        sets.select("key1", "key2", "n", "set"), ["key1", "key2", "n"], "left")
    links = _verified(docs, cut_lineage(members, "members"), config)
    found = cut_lineage(connected_components(links), "components")
    return same_id.join(found.withColumnRenamed("node", "set"), "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "set").alias("component_id")).union(
        profiles.where("n = 0").select("id", "n", "id"))

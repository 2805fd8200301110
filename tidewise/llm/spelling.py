"""Spelling variants: words of a corpus that differ in one character, by an index of variable-length grams.

A word is read as a ring: its characters, an end mark, and its beginning again.  Every place of the ring
starts one gram, which grows until few words share it.  Short grams serve where letters are rare, longer
ones where they are common, so every list of the index stays short.

1. Grams that many words share make up the dictionary, length by length; only those that begin with a shared
   gram are counted.  A gram is the shortest string at its place that the dictionary does not hold; past
   ``longest`` characters it takes all of the ring but one character.
2. One edit can only change the grams that read the edited place.  The largest number of grams over any
   place bounds what an edit affects in this word.  A near word shares all others.
3. By that bound, only the first of a word's grams, in a fixed random order, need to be looked up: two near
   words have one of these in common.  Lists are merged on them, and every pair found is verified.

Words are compared within classes: those of one length with each other and with those one shorter.  In
its class, the grown gram behind an edit never reaches around to the edited character, so each near pair
shares at least that one, however common its parts are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.textbytes import RUN_BYTES, mix, prefix_hash, span_hash
from tidewise.session import cut_lineage

WORD = re.compile("[a-zÀ-ÿ]+")


@dataclass(frozen=True)
class SpellingConfig:
    """Words of ``letters`` characters and ``count`` occurrences at least; a form is ``ratio`` (above 1) times as frequent.

    Grams have ``shortest`` to ``longest`` characters.  Those that more than ``shared`` words have are in the
    dictionary, a table of ``table_bits`` bits (a power of 2) that holds their hashes.  Grams that meet there by chance only
    grow longer, alike in all words, so its size affects speed and not results.
    """

    letters: int = 5
    count: int = 3
    ratio: int = 2
    shortest: int = 3
    longest: int = 10
    shared: int = 24
    table_bits: int = 1 << 25
    pending: int = 500_000


def count_words(docs: DataFrame, text_col: str = "text", config: SpellingConfig = SpellingConfig()) -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts, A-Z lower-cased; rare and short words are left out.

    Words are maximal runs of A-Z, a-z and the characters from U+00C0 to U+00FF.  A null text has none.
    """

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, pa.schema([("word", pa.string()), ("n", pa.int64())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = pc.ascii_lower(text).as_py() or ""
                at = 0
                while at < len(text):  # a long text goes piece by piece, each up to the end of a word
                    end = at + RUN_BYTES
                    if end < len(text) and (rest := WORD.match(text, end)):
                        end = rest.end()
                    counts.update(WORD.findall(text, at, end))
                    at = end
                if len(counts) > config.pending:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    words = docs.select(text_col).mapInArrow(count, "word string, n long")
    return words.where(F.length("word") >= config.letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= config.count)


class Rings:
    """The rings of many words as one byte array, twice in a row each, so that a gram never wraps.

    ``words`` are Latin-1 strings, and ``size`` is the class in which each is read.
    """

    def __init__(self, words: list[str], size: np.ndarray):
        self.size = size
        self.n = np.array([len(w) + 1 for w in words], np.int64)
        data = np.frombuffer("".join(f"{w}\0{w}\0" for w in words).encode("latin-1"), np.uint8)
        self.sums = prefix_hash(data)
        self.word = np.repeat(np.arange(len(words)), self.n)
        self.base = np.cumsum(self.n) - self.n
        self.place = np.arange(len(self.word)) - self.base[self.word]
        self.start = 2 * self.base[self.word] + self.place
        self.salt = mix(size.astype(np.uint64) + np.uint64(1))[self.word]

    def keys(self, places: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the grams of a length at some places, different in each class."""
        return mix(span_hash(self.sums, self.start[places], self.start[places] + length) ^ self.salt[places])

    def growing(self, length: int, table: np.ndarray, config: SpellingConfig) -> np.ndarray:
        """The places at which all grams shorter than ``length`` are in the dictionary."""
        places = np.flatnonzero(self.size[self.word] > length)
        for shorter in range(config.shortest, length):
            places = places[_in_table(table, self.keys(places, shorter))]
        return places

    def grams(self, table: np.ndarray, config: SpellingConfig) -> tuple[np.ndarray, np.ndarray]:
        """(length, key) of the gram at each place."""
        whole = self.size[self.word]
        length = np.minimum(whole, config.shortest)
        open_ = np.flatnonzero(whole > length)
        while len(open_):
            open_ = open_[_in_table(table, self.keys(open_, length[open_]))]
            length[open_] += 1
            past = length[open_] > config.longest
            length[open_[past]] = whole[open_[past]]
            open_ = open_[length[open_] < whole[open_]]
        return length, self.keys(np.arange(len(length)), length)

    def affected(self, length: np.ndarray) -> np.ndarray:
        """Per word, how many of its grams one edit can change: the most that read any one place."""
        n, first = self.n[self.word], self.base[self.word] + self.word  # one more slot a word, for ends
        end = self.place + length
        change = np.zeros(len(self.word) + len(self.n) + 1, np.int64)
        np.add.at(change, first + self.place, 1)
        np.add.at(change, first + np.minimum(end, n), -1)
        wraps = end > n
        np.add.at(change, first[wraps], 1)
        np.add.at(change, (first + end - n)[wraps], -1)
        return np.maximum.reduceat(np.cumsum(change)[:-1], self.base + np.arange(len(self.n))) if len(self.n) else change[:0]


def _in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & np.uint64(8 * len(table) - 1)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _rings(batch: pa.RecordBatch) -> Rings:
    return Rings(batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(np.int64))


def gram_dictionary(classes: DataFrame, config: SpellingConfig) -> np.ndarray:
    """The dictionary for ``classes(word, size)``, as a table of bits."""
    spark, table = classes.sparkSession, np.zeros(config.table_bits // 8, np.uint8)
    for length in range(config.shortest, config.longest + 1):
        so_far = spark.sparkContext.broadcast(table.copy())

        def count(batches: Iterator[pa.RecordBatch], length: int = length, so_far=so_far) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    rings = _rings(batch)
                    keys, many = np.unique(rings.keys(rings.growing(length, so_far.value, config), length), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(many)], ["key", "n"])

        grams = classes.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > config.shared)
        bit = grams.select((F.col("key").bitwiseAND(F.lit(config.table_bits - 1)) + 1).alias("bit"))  # Spark counts bits from 1
        found = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
        so_far.unpersist()
        if not found:
            break
        for part, bits in found:
            place = (part - 1) * len(bits)
            table[place:place + len(bits)] |= np.frombuffer(bits, np.uint8)[:len(table) - place]
    return table


def near_words(words: DataFrame, config: SpellingConfig = SpellingConfig()) -> DataFrame:
    """``(word, near)``: all pairs of ``words(word)`` that differ by one inserted, deleted or replaced character, both ways.

    Words are distinct, and their characters lie below U+0100.
    """
    length = F.length("word")
    classes = words.select("word", F.explode(F.array(length, length + 1)).alias("size"))
    table = words.sparkSession.sparkContext.broadcast(gram_dictionary(classes, config))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rings = _rings(batch)
            length, key = rings.grams(table.value, config)
            order = np.lexsort((key, rings.word))
            word, key = rings.word[order], key[order]
            fresh = np.r_[True, (word[1:] != word[:-1]) | (key[1:] != key[:-1])]
            word, key = word[fresh], key[fresh]
            rank = np.arange(len(word)) - np.searchsorted(word, word)
            first = rank <= rings.affected(length)[word]
            rows = pa.array(word[first])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(key[first].view(np.int64))], ["word", "size", "key"])

    lists = cut_lineage(classes.mapInArrow(index, "word string, size int, key long"), "grams")
    # Of each pair, the longer word (of equally long ones, the smaller) is on the left.
    left = lists.where(F.length("word") == F.col("size")).select("key", "size", "word")
    right = lists.select("key", F.col("size").alias("class"), F.col("word").alias("near"))
    pairs = left.join(right, "key").where((F.col("size") == F.col("class")) & ((F.length("near") < F.col("size")) | (F.col("word") < F.col("near"))))
    pairs = pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()
    return pairs.union(pairs.select("near", "word"))


def spelling_variants(words: DataFrame, config: SpellingConfig = SpellingConfig()) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per row of ``words(word, n)``, as counted by :func:`count_words`.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of them (ties: the first in code-point
    order) if it has at least ``ratio`` times the occurrences of the word; else null.  ``root`` is where the forms lead to
    in the end, the word itself if it has none.
    """
    words = cut_lineage(words.select("word", "n"), "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words, config).join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("led", F.coalesce(-F.col("best.less") >= config.ratio * F.col("n"), F.lit(False)))
    found = cut_lineage(found.select("word", F.when(F.col("led"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(F.col("led"), -F.col("best.less")).alias("form_n")), "forms")
    # Each form is ratio times as frequent as its word, which bounds the length of a chain; a round doubles the steps taken.
    chain = math.log(max(2, words.agg(F.max("n")).first()[0] or 2), config.ratio)
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(chain, 1))) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

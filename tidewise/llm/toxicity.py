"""Toxicity by a subsequence string kernel.

The kernel of two words counts the three-letter subsequences that they share, each
weighted down by the letters it skips.  Two spellings of an insult stay close when
letters are inserted or left out; characters other than letters are dropped first,
so ``i-d.i*o t`` loses its marks too.  Neighbouring words of one or two letters are
also scored as one word, part by part, which finds ``i d i o t``.  A support vector machine
works on the kernel values against a fixed set of landmark words (Nyström's approximation).

The kernel is an inner product of subsequence weights, hence so is the trained
machine: its landmarks collapse into one table with a weight per subsequence, and any
word is scored by a few look-ups per letter.  A document is as toxic as its worst word.

Labels come with documents, not words.  Five-letter strings found mainly in toxic
texts point out the likely insults there, which become the positive examples; words of
other texts that look most like them become the negative ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.labelled import labelled_sample, logistic_line, sigmoid
from tidewise.llm.sums import corpus_sum
from tidewise.llm.textbytes import LOWER, mix, runs, word_spans

LETTERS = 64
GAPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
STEM = 5
SPACED, LEAST, MOST = 2, 3, 16


@dataclass(frozen=True)
class ToxicityConfig:
    """``labelled_rows`` bounds the documents, and ``words`` the words per class, that are learnt from."""

    decay: float = 0.6
    landmarks: int = 200
    labelled_rows: int = 20_000
    words: int = 3_000
    stem_slots: int = 1 << 20
    epochs: int = 40
    seed: int = 5


# Letter codes: a-z, then the characters that UTF-8 writes with bytes above 127, by their last byte.
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = np.arange(1, 27)
_CODE[128:192] = 27 + np.arange(64) % (LETTERS - 27)


def letter_words(column: pa.Array):
    """Per run of texts: (index of the first text, number of texts, letter codes, word bounds, text of each word).

    Words are runs of characters other than white space, in lower case, with their letters alone.
    """
    for at, data, offsets in runs(column):
        data = LOWER[data]
        starts, _, text = word_spans(data, offsets)
        codes = _CODE[data]
        # Capital accented letters differ from small ones in one bit of their last byte.
        second = np.r_[False, data[:-1] == 0xC3] & (data >= 0x80) & (data < 0xA0)
        codes = np.where(second, _CODE[np.minimum(data.astype(np.int64) + 32, 255)], codes)
        letter = np.flatnonzero(codes)
        first = np.searchsorted(letter, starts)
        bounds = np.r_[first, len(letter)]
        some = np.diff(bounds) > 0
        yield at, len(offsets) - 1, codes[letter], np.r_[first[some], len(letter)], text[some]


def spaced_words(codes: np.ndarray, bounds: np.ndarray, text: np.ndarray):
    """(letter codes, word bounds, text of each word) of what runs of short words spell, for every number of words.

    A run is made of neighbours of at most ``SPACED`` letters.  Each of its parts of ``LEAST`` to ``MOST`` words
    is a word, so that ordinary short words beside a spaced-out one do not hide it.  Longer words show by their parts;
    pairs are left out, as those of ordinary words are too often like an insult.
    """
    size = np.diff(bounds)
    short = size <= SPACED
    follows = np.r_[False, short[1:] & short[:-1] & (text[1:] == text[:-1])]
    run = np.cumsum(~follows)
    for n in range(LEAST, MOST + 1):
        first = np.flatnonzero(run[:max(len(run) - n + 1, 0)] == run[n - 1:])
        if not len(first):
            return
        start, length = bounds[first], bounds[first + n] - bounds[first]
        ends = np.cumsum(length)
        yield codes[np.arange(ends[-1]) + np.repeat(start - ends + length, length)], np.r_[0, ends], text[first]


def _subsequences(codes: np.ndarray, bounds: np.ndarray, decay: float):
    """(position, code of the subsequence, weight) per gap pattern, within words."""
    word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for one, two in GAPS:
        n = max(len(codes) - two, 0)
        inside = word[:n] == word[two:]
        yield inside, (codes[:n] * LETTERS + codes[one:one + n]) * LETTERS + codes[two:], decay ** (two - 2)


def _norms(length: np.ndarray, decay: float) -> np.ndarray:
    """What a word's kernel values are divided by: the size of its subsequence weights, were all distinct."""
    total = sum(decay ** (2 * (two - 2)) * np.maximum(length - two, 0) for _, two in GAPS)
    return np.sqrt(total + 1.0)


def word_margins(codes: np.ndarray, bounds: np.ndarray, table: np.ndarray, offset: float, decay: float) -> np.ndarray:
    """The machine's margin for every word; words too short for a subsequence get the offset."""
    if len(bounds) < 2:
        return np.zeros(0)
    value = np.zeros(len(codes), np.float32)
    for inside, code, weight in _subsequences(codes, bounds, decay):
        value[:len(code)] += np.where(inside, table[code], 0) * np.float32(weight)
    return np.add.reduceat(value, bounds[:-1]) / _norms(np.diff(bounds), decay) + offset


def features(words: list[tuple[int, ...]], decay: float, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Normalised subsequence weights, one row per word, and their columns: ``known`` ones, or all that occur."""
    bounds = np.cumsum([0, *map(len, words)])
    codes = np.array([c for w in words for c in w], np.int64)
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    found = [(owner[:len(code)][inside], code[inside], np.full(int(inside.sum()), weight))
             for inside, code, weight in _subsequences(codes, bounds, decay)]
    row, code, value = (np.concatenate(x) for x in zip(*found))
    columns = np.unique(code) if known is None else known
    there = np.isin(code, columns)
    dense = np.zeros((len(words), len(columns)), np.float32)
    np.add.at(dense, (row[there], np.searchsorted(columns, code[there])), value[there])
    return dense / _norms(np.diff(bounds), decay)[:, None], columns


def train_machine(positive: list[tuple[int, ...]], negative: list[tuple[int, ...]], config: ToxicityConfig) -> tuple[np.ndarray, float]:
    """(weight per subsequence, offset) of a linear machine on Nyström features of labelled words."""
    rng = np.random.default_rng(config.seed)
    words = positive + negative
    y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    half = config.landmarks // 2
    marks = np.r_[rng.permutation(len(positive))[:half], len(positive) + rng.permutation(len(negative))[:half]]
    phi, seen = features([words[k] for k in marks], config.decay)
    kernel = phi @ phi.T
    values, vectors = np.linalg.eigh(kernel.astype(float))
    keep = values > 1e-4 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    # Subsequences that no landmark has add nothing, and a few words at a time keep the driver small.
    x = np.concatenate([features(words[k:k + 500], config.decay, seen)[0] @ phi.T @ root for k in range(0, len(words), 500)])
    weight, offset = np.zeros(x.shape[1]), 0.0
    cost = np.where(y > 0, 0.5 / max(len(positive), 1), 0.5 / max(len(negative), 1)) * len(words)
    penalty, step = 1e-4, 0
    for _ in range(config.epochs):
        for batch in np.array_split(rng.permutation(len(words)), max(1, len(words) // 64)):
            step += 1
            rate = 1 / (penalty * (step + 2_000))
            wrong = batch[y[batch] * (x[batch] @ weight + offset) < 1]
            push = cost[wrong] * y[wrong] / len(batch)
            weight = (1 - rate * penalty) * weight + rate * (push @ x[wrong])
            offset += 0.1 * rate * push.sum()
    table = np.zeros(LETTERS ** 3, np.float32)
    table[seen] = phi.T @ (root @ weight)
    return table, float(offset)


def _stems(codes: np.ndarray, bounds: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, slot) of every string of STEM letters within a word; shorter words count whole."""
    length = np.diff(bounds)
    word = np.repeat(np.arange(len(length)), length)
    value = np.zeros(len(codes), np.uint64)
    for k in range(STEM):
        n = max(len(codes) - k, 0)
        value[:n] = value[:n] * np.uint64(LETTERS) + np.where(word[:n] == word[k:], codes[k:], 0).astype(np.uint64)
    place = np.arange(len(codes)) - np.repeat(bounds[:-1], length)
    whole = (place + STEM <= np.repeat(length, length)) | (place == 0)
    return word[whole], (mix(value[whole]) % np.uint64(slots)).astype(np.int64)


def _stem_weights(known: DataFrame, config: ToxicityConfig) -> np.ndarray:
    """Log-odds of a labelled text being toxic, by the stems it has; per hash slot."""
    slots = config.stem_slots

    def count(batches):
        total = np.zeros(2 * slots + 2)
        for batch in batches:
            label = batch.column(1).to_numpy().astype(np.int64)
            total[-2:] += np.bincount(label, minlength=2)
            for at, _, codes, bounds, text in letter_words(batch.column(0)):
                word, slot = _stems(codes, bounds, slots)
                seen = np.unique((at + text[word]) * slots + slot)
                total[:-2] += np.bincount(label[seen // slots] * slots + seen % slots, minlength=2 * slots)
        return total

    total = corpus_sum(known, count, 2 * slots + 2)
    clean, toxic = total[:slots], total[slots:2 * slots]
    return np.log((toxic + 0.1) / (total[-1] + 1)) - np.log((clean + 1.0) / (total[-2] + 1)) - 1.0 / (toxic + 0.5)


def _examples(known: DataFrame, weights: np.ndarray, config: ToxicityConfig) -> tuple[list, list]:
    """Words of labelled texts: the likeliest insult of each toxic one, and the most insult-like and some others of the rest."""

    def pick(batches):
        for batch in batches:
            label, found = batch.column(1).to_pylist(), []
            for at, n, codes, bounds, text in letter_words(batch.column(0)):
                word, slot = _stems(codes, bounds, config.stem_slots)
                value = np.full(len(text), -np.inf)
                np.maximum.at(value, word, weights[slot])
                edges = np.searchsorted(text, np.arange(n + 1))
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    if b > a:
                        top = a + np.argsort(-value[a:b], kind="stable")[:1 if label[at + k] else 2]
                        more = [] if label[at + k] else [a + (b - a) // 3, a + 2 * (b - a) // 3]
                        found += [(label[at + k], float(value[w]), codes[bounds[w]:bounds[w + 1]][:40].tolist()) for w in (*top, *more)]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int32(), pa.float64(), pa.list_(pa.int32())))],
                                             ["toxic", "value", "word"])

    chosen = known.mapInArrow(pick, "toxic int, value double, word array<int>").groupBy("toxic", "word").agg(F.max("value").alias("value"))
    insults = chosen.where("toxic = 1 AND value > 0").orderBy(F.desc("value"), "word").limit(config.words).collect()
    others = chosen.where("toxic = 0").orderBy(F.desc("value"), "word").limit(config.words).collect()
    plain = chosen.where("toxic = 0").orderBy(F.xxhash64("word")).limit(config.words).collect()
    negative = {tuple(r.word) for r in others + plain}
    return sorted({tuple(r.word) for r in insults} - negative), sorted(negative)


def _worst_words(column: pa.Array, table: np.ndarray, offset: float, decay: float) -> np.ndarray:
    worst = np.full(len(column), min(offset, -1.0))
    for at, n, codes, bounds, text in letter_words(column):
        if len(text):
            margin = word_margins(codes, bounds, table, offset, decay)
            first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
            worst[at + text[first]] = np.maximum.reduceat(margin, first)
            for spelt, edges, owner in spaced_words(codes, bounds, text):
                np.maximum.at(worst, at + owner, word_margins(spelt, edges, table, offset, decay))
    return worst


def score_toxicity(docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig(), id_col: str = "doc_id",
                   text_col: str = "text", label: str = "toxic") -> DataFrame:
    """``docs`` with ``toxicity``: the probability that a text's label would be 1.  A column of that name is replaced.

    The machine learns from the texts of ``docs`` whose ids ``labels`` has.  Empty and null texts, and
    texts without letters, are scored like a text of harmless words.  Without labels of both classes, or
    any sign of an insult, every score is 0.
    """
    docs = docs.drop("toxicity")
    known = labelled_sample(docs.select(id_col, F.col(text_col).alias("text")), labels.select(id_col, label), label,
                            config.labelled_rows, id_col).select("text", F.col(label).cast("int").alias("toxic"))
    positive, negative = _examples(known, _stem_weights(known, config), config)
    table, offset, slope, shift = np.zeros(LETTERS ** 3, np.float32), 0.0, 0.0, -60.0
    if positive and negative:
        table, offset = train_machine(positive, negative, config)

        def measure(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(_worst_words(batch.column(0), table, offset, config.decay)), batch.column(1)], ["x", "y"])

        rows = sorted(known.mapInArrow(measure, "x double, y int").collect())
        slope, shift = logistic_line(np.array([r.x for r in rows]), np.array([r.y for r in rows], float))

    def score(batches):
        for batch in batches:
            p = sigmoid(slope * _worst_words(batch.column(text_col), table, offset, config.decay) + shift)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p, pa.float64())], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.5).alias("toxicity")).schema)

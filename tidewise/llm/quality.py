"""A quality classifier on random-indexing word vectors.

Random indexing gives every word a fixed sparse random vector, and describes a word by the
sum of the random vectors around it, over the whole corpus.  A document is the mean of its word
vectors.  Each word also has a *form* (its first and last characters' kinds, its length and
whether it was just said), which has a vector like a word; so shouting, symbol noise, tables and
repetition show, whatever the language.  A two-layer network reads the document vector, and a
temperature fitted on rows that it has not seen makes its outputs probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.labelled import class_weights, labelled_sample, sigmoid
from tidewise.llm.sums import corpus_sum
from tidewise.llm.textbytes import mix, prefix_hash, runs, span_hash, word_spans


@dataclass(frozen=True)
class QualityConfig:
    """``labelled_rows`` bounds the sample that the network learns from."""

    slots: int = 1 << 12
    size: int = 32
    reach: int = 2
    hidden: int = 24
    labelled_rows: int = 20_000
    epochs: int = 60
    seed: int = 11


_KIND = np.full(256, 3, np.uint64)
_KIND[97:123] = 0
_KIND[128:] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[44, 46, 59, 58, 63]] = 4


def _terms(column: pa.Array, slots: int):
    """Per run of texts: (index of the first text, number of texts, text index, word slots, form slots)."""
    for at, data, offsets in runs(column):
        starts, ends, text = word_spans(data, offsets)
        word = span_hash(prefix_hash(data), starts, ends)
        said = np.zeros(len(word), np.uint64)
        for back in (1, 2, 3):
            said[back:] |= (word[back:] == word[:-back]).astype(np.uint64)
        second = data[np.minimum(starts + 1, ends - 1)]
        length = np.minimum(ends - starts, 15).astype(np.uint64) // np.uint64(4)
        form = ((_KIND[data[starts]] * np.uint64(5) + _KIND[second]) * np.uint64(5) + _KIND[data[ends - 1]]) * np.uint64(8) + length * np.uint64(2) + said
        yield at, len(offsets) - 1, text, *((mix(x) % np.uint64(slots)).astype(np.int64) for x in (word, form + np.uint64(1 << 40)))


def word_vectors(docs: DataFrame, config: QualityConfig) -> np.ndarray:
    """Unit vectors, one per slot, summed over all contexts in docs(text); words share slots by hash."""
    rng = np.random.default_rng(config.seed)
    spots = rng.integers(0, config.size, (config.slots, 2))
    signs = rng.choice([-1.0, 1.0], (config.slots, 2))
    cells = config.slots * config.size

    def count(batches):
        total = np.zeros(cells)
        for batch in batches:
            for _, _, text, word, form in _terms(batch.column(0), config.slots):
                for back in range(1, config.reach + 1):
                    near = text[back:] == text[:-back]
                    one, two = word[back:][near], word[:-back][near]
                    for centre, context in ((one, two), (two, one), (form[back:][near], form[:-back][near])):
                        for k in (0, 1):
                            total += np.bincount(centre * config.size + spots[context, k], signs[context, k], cells)
        return total

    sums = corpus_sum(docs.select("text"), count, cells).reshape(config.slots, config.size)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean form vector of every text, and its length; zeros for empty texts."""
    size = vectors.shape[1]
    pooled = np.zeros((len(column), 2 * size + 1), np.float32)
    for at, n, text, word, form in _terms(column, len(vectors)):
        bounds = np.searchsorted(text, np.arange(n + 1))
        count = np.diff(bounds)
        full = np.flatnonzero(count)
        if len(full):
            for k, slot in enumerate((word, form)):
                pooled[at + full, k * size:(k + 1) * size] = np.add.reduceat(vectors[slot], bounds[full]) / count[full, None]
            pooled[at + full, -1] = np.log1p(count[full]) / 10
    return pooled


class TwoLayerNetwork:
    """One hidden layer of tanh units, trained by Adam on weighted log-loss, with a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int, epochs: int, seed: int):
        rng = np.random.default_rng(seed)
        held = rng.random(len(x)) < 0.2 if len(x) >= 50 else np.zeros(len(x), bool)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        self.temperature = 1.0
        z, weight = (x - self.mean) / self.scale, class_weights(y)
        self.layers = [rng.normal(0, z.shape[1] ** -0.5, (z.shape[1], hidden)), np.zeros(hidden),
                       rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        first, second = [np.zeros_like(p) for p in self.layers], [np.zeros_like(p) for p in self.layers]
        rows, step = np.flatnonzero(~held), 0
        for epoch in range(epochs):
            for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 128)):
                a, b, c, d = self.layers
                inner = np.tanh(z[batch] @ a + b)
                error = (sigmoid(inner @ c + d) - y[batch]) * weight[batch] / len(batch)
                back = error[:, None] * c * (1 - inner ** 2)
                step += 1
                rate = 0.01 * (1 - epoch / epochs)
                for k, g in enumerate((z[batch].T @ back + 1e-4 * a, back.sum(0), inner.T @ error + 1e-4 * c, error.sum(keepdims=True))):
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.layers[k] = self.layers[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        if held.any():
            margin, target = self.margin(x[held]), y[held]
            choices = np.geomspace(0.25, 8, 60)
            loss = [-np.mean(np.log(np.clip(np.where(target == 1, p, 1 - p), 1e-9, 1))) for p in (sigmoid(margin / t) for t in choices)]
            self.temperature = float(choices[int(np.argmin(loss))])

    def margin(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x) / self.temperature)


def score_quality(docs: DataFrame, training: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig(),
                  id_col: str = "doc_id", text_col: str = "text", label: str = "quality") -> DataFrame:
    """``docs`` with ``quality_score``: the probability that a text's label would be 1.  A column of that name is replaced.

    Word vectors come from all texts of ``docs``; the network learns from the texts of ``training`` whose
    ids ``labels`` has.  Empty and null texts have the zero vector and are scored like others.  Without any
    labels of both classes every score is 0.5.
    """
    docs = docs.drop("quality_score")
    texts = docs.select(F.col(text_col).alias("text"))
    vectors = word_vectors(texts, config)
    known = labelled_sample(training.select(id_col, F.col(text_col).alias("text")), labels.select(id_col, label), label,
                            config.labelled_rows, id_col).select("text", F.col(label).cast("double"), F.xxhash64(id_col, text_col))

    def describe(batches):
        for batch in batches:
            x = document_vectors(batch.column(0), vectors)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), batch.column(1), batch.column(2)], ["x", "y", "k"])

    rows = sorted(known.mapInArrow(describe, "x binary, y double, k long").collect(), key=lambda r: (r.k, r.y))
    y = np.array([r.y for r in rows])
    network = None
    if len(set(y)) == 2:
        network = TwoLayerNetwork(np.stack([np.frombuffer(r.x, np.float32) for r in rows]).astype(float), y,
                                  config.hidden, config.epochs, config.seed)

    def score(batches):
        for batch in batches:
            x = document_vectors(batch.column(text_col), vectors)
            p = network.probability(x) if network else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p, pa.float64())], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.5).alias("quality_score")).schema)

"""URL filtering by host and path rules, with a learnt verdict where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path.  It is
trained in a moment from a small table of labelled URLs, which users can replace.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewise.llm.labelled import class_weights, sigmoid
from tidewise.llm.textbytes import mix, prefix_hash, runs, span_hash

# Words that names of sites to block are often made of, and words of harmless ones.
BLOCKED_WORDS = """
casino poker slots jackpot roulette betting gambling bonus lottery winner prize giveaway viagra cialis pharmacy meds pills steroids
payday loans cash credit debt forex bitcoin doubler profit millionaire porn xxx sex adult escort webcam nude singles hookup milf
torrent warez crack keygen serial nulled pirated replica fake cheap discount followers likes backlinks seo traffic clicks spam
diet slimming miracle cure detox free instant
""".split()
ALLOWED_WORDS = """
library museum school university college science physics biology history archive news journal weather forecast travel railway
garden kitchen recipes bakery coffee wine music theatre cinema books poetry letters language grammar sports football cycling
running hiking mountain river forest ocean island city council village region maps health hospital clinic nurse family children
parents church charity volunteer energy solar engineering software compiler database docs manual support forum photo gallery
design furniture carpenter market farmers animals birds horse astronomy chemistry law court economy bank insurance jobs
""".split()


def training_urls(blocked: bool, seed: int = 11) -> list[str]:
    """Addresses of two words each, and others: a word to block beside one that means nothing, and harmless ones without any meaning.

    Subdomains, endings and paths are drawn alike for both kinds, so that only the names tell them apart.
    """
    rng, words = np.random.default_rng((seed, blocked)), BLOCKED_WORDS if blocked else ALLOWED_WORDS

    def syllables(least: int, most: int) -> str:
        return "".join(rng.choice(list(("bcdfghklmnprstvwz", "aeiou")[k % 2])) for k in range(rng.integers(least, most + 1)))

    names = [mark.join((word, words[(k + step) % len(words)])) for step, mark in ((1, "-"), (5, ""), (11, "-")) for k, word in enumerate(words)]
    names += [x for word in words for x in (word + syllables(2, 6), f"{syllables(2, 6)}-{word}")] if blocked else [syllables(4, 10) for _ in range(300)]
    return [f"{rng.choice(['', 'www.', 'blog.', 'm.'])}{name}.{syllables(2, 7)}/{syllables(0, 6)}/{rng.integers(1000)}" for name in names]


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    parts = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(parts(1), capitals, capitals.lower()), parts(2)


class UrlModel:
    """Weights of hashed character n-grams; host and path have n-grams of their own."""

    def __init__(self, urls: list[str], blocked: np.ndarray, sizes: tuple[int, ...] = (3, 4, 5), slots: int = 1 << 15, steps: int = 1500):
        self.sizes, self.slots = sizes, slots
        self.weights, self.offset = np.zeros(slots), 0.0
        host, path = (pa.array([("/" + u).split("/", 2)[1] if k == 0 else "/" + u.partition("/")[2] for u in urls]) for k in (0, 1))
        row, slot = self._grams(host, path)
        size = np.sqrt(np.maximum(np.bincount(row, minlength=len(urls)), 1))
        weight = class_weights(blocked) / len(urls)
        for _ in range(steps):
            error = (sigmoid(np.bincount(row, self.weights[slot], len(urls)) / size + self.offset) - blocked) * weight
            self.weights -= 4.0 * (np.bincount(slot, (error / size)[row], slots) + 1e-4 * self.weights)
            self.offset -= 4.0 * error.sum()

    def _grams(self, host: pa.Array, path: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows, slots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for field, column in enumerate((host, path)):
            for at, data, offsets in runs(column):
                sums, text = prefix_hash(data), np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                for n in self.sizes:
                    start = np.arange(max(len(data) - n + 1, 0))
                    start = start[start + n <= offsets[text[start] + 1]]
                    rows.append(at + text[start])
                    slots.append((mix(span_hash(sums, start, start + n) + np.uint64(field)) % np.uint64(self.slots)).astype(np.int64))
        return np.concatenate(rows), np.concatenate(slots)

    def probability(self, host: pa.Array, path: pa.Array) -> np.ndarray:
        row, slot = self._grams(host, path)
        size = np.sqrt(np.maximum(np.bincount(row, minlength=len(host)), 1))
        return sigmoid(np.bincount(row, self.weights[slot], len(host)) / size + self.offset)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], blocked: list[str] | None = None, allowed: list[str] | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(<id_col>, host, path, rule, verdict, block_score)`` per row of ``pages``.

    A rule fits its host and all subdomains where the path starts with the rule's path; the longest
    fitting rule decides, else the model does, at 0.5.  Null URLs and those without ``://`` have an empty
    host and path and are left to the model as well.  ``blocked`` and ``allowed`` are addresses to learn from, without
    ``://``; by default those of :func:`training_urls`.
    """
    blocked, allowed = blocked or training_urls(True), allowed or training_urls(False)
    model = UrlModel(blocked + allowed, np.r_[np.ones(len(blocked)), np.zeros(len(allowed))])
    host, path = host_and_path(F.col(url_col).cast("string"))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))

    def score(batches):
        for batch in batches:
            p = model.probability(batch.column(1), batch.column(2))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p, pa.float64())], [*batch.schema.names, "block_score"])

    scored = parsed.mapInArrow(score, parsed.select("*", F.lit(0.5).alias("block_score")).schema)
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return scored.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"), verdict.alias("verdict"), "block_score")

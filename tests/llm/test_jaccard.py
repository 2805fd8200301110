"""The similarity join against brute force over made-up texts."""

import random
import re

import pytest

from tidewise.llm.jaccard import JaccardConfig, jaccard_components
from tidewise.operators.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")


def shingles(text, words):
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute(rows, words, percent):
    sets = [(i, shingles(t, words)) for i, t in rows]
    label = {i: i for i, _ in rows}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                label[high] = low
    return sorted((i, len(s), root(i)) for i, s in sets)


def made_up_texts(seed):
    """Random word rows with exact copies, near copies, odd white space and empty texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(60)] + ["Ünter", "ÉCHO", "a b", " x"]
    texts = ["", None, " \t\n", "one", "ONE", "one two", "One  TWO", "x" * 5000, "same " * 40, "same " * 50]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "\u000b"]).join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


@pytest.mark.parametrize("words,percent,part", [(3, 90, 4_000_000), (5, 80, 300)])
def test_components_match_brute_force(spark, words, percent, part):
    rows = made_up_texts(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string")
    got = jaccard_components(docs, config=JaccardConfig(words, percent, part_shingles=part)).collect()
    assert sorted(map(tuple, got)) == brute(rows, words, percent)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert jaccard_components(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (None, "alone in here"), (4, "a b c d e f"), (None, None)]
    got = jaccard_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 2, 4), (4, 2, 4), (None, 1, None), (4, 2, 4), (None, 0, None)], key=str)


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, 7), (500, 140), (3, 2)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{k: 100 for k in range(100, 141)}, 500: 100, 2: 2, 3: 2}

"""Spelling variants against plain versions; all words and texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidewise.llm.spelling import SpellingConfig, count_words, near_words, spelling_variants


def _edits(word: str) -> set[str]:
    """The word without each of its characters in turn, marked by the place: equal for words one replacement apart."""
    return {word[:i] + "\1" + word[i + 1:] for i in range(len(word))}


def _near(words: set[str]) -> set[tuple[str, str]]:
    pairs, by = set(), defaultdict(set)
    for word in words:
        for i in range(len(word)):
            if (shorter := word[:i] + word[i + 1:]) in words:
                pairs |= {(word, shorter), (shorter, word)}
        for key in _edits(word):
            by[key].add(word)
    return pairs | {(a, b) for group in by.values() for a in group for b in group if a != b}


def _made_up(n: int, seed: int, letters: str, lengths: tuple[int, int]) -> set[str]:
    rng = random.Random(seed)
    return {"".join(rng.choice(letters) for _ in range(rng.randint(*lengths))) for _ in range(n)}


@pytest.mark.parametrize("words,config", [
    (_made_up(3000, 1, "abéÿ", (5, 9)), SpellingConfig()),
    (_made_up(3000, 2, "ab", (5, 14)), SpellingConfig(shared=2, longest=6)),
    (_made_up(500, 3, "abc", (1, 5)), SpellingConfig(shared=1)),
    # One long passage that all words share, and a table so small that most grams meet in it.
    ({a + "overandoveragain" + b for a in _made_up(40, 4, "xyz", (1, 4)) for b in _made_up(20, 5, "uv", (1, 3))}, SpellingConfig(shared=3, table_bits=1 << 15)),
])
def test_near_words_equal_brute_force(spark, words, config):
    found = near_words(spark.createDataFrame([(w,) for w in sorted(words)], "word string"), config).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _near(words)


def test_words_of_odd_texts(spark):
    texts = [None, "", "Hello hello, HELLO! Élan élan élan", "xx-hello_hello 9élan", "ab" * 900_000 + " hello", "×÷×÷× " * 3]
    want = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        want.update(re.findall("[a-zÀ-ÿ]+", lowered))
    found = count_words(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "word int, text string")).collect()
    assert {r.word: r.n for r in found} == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}


def test_forms_and_roots(spark):
    rng = random.Random(6)
    counts = {w: int(3 * 2 ** (rng.random() * 9)) for w in _made_up(600, 7, "abc", (5, 7))}
    near = defaultdict(list)
    for a, b in _near(set(counts)):
        near[a].append(b)
    form = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in near}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == want and len(want) == found.count()
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []

"""Suffix sorting and passage removal against brute force over made-up texts."""

import random

import numpy as np

from tidewise.llm import passages
from tidewise.llm.passages import BlindTrie, equal_suffixes, multikey_quicksort, remove_repeated_passages


def brute(rows, length):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            s = data[k:k + length]
            first[s] = min(first.get(s, i), i)
    result = []
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if first[data[k:k + length]] < i:
                gone[k:k + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        result.append((i, kept, sum(gone), spans))
    return sorted(result)


def test_multikey_quicksort_orders_rows_and_numbers_ties():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 500):
        words = rng.integers(0, 6, (n, 3)).astype(np.uint64)
        order, group = multikey_quicksort(words, np.zeros(min(n, 1), np.int64))
        rows = [tuple(r) for r in words[order]]
        assert rows == sorted(map(tuple, words)) and sorted(order) == list(range(n))
        assert [group[k] == group[k - 1] for k in range(1, n)] == [rows[k] == rows[k - 1] for k in range(1, n)]


def test_blind_trie_groups_in_order():
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab") for _ in range(7)).encode() for _ in range(300)]
    trie = BlindTrie()
    for k, text in enumerate(texts):
        trie.insert(text, k)
    groups = trie.groups()
    assert [texts[g[0]] for g in groups] == sorted(set(texts))
    assert all(len({texts[k] for k in g}) == 1 for g in groups) and sum(map(len, groups)) == 300


def test_equal_suffixes_are_sorted_and_grouped():
    text = np.frombuffer(b"abcabcabcabcabcabcabcabcabcabcabcabcabdabcabcabcabcabcabcabcabcabc", np.uint8)
    starts = np.arange(len(text) - 30 + 1)
    order, group = equal_suffixes(text, starts, 30, np.array([0]))
    strings = [text[s:s + 30].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(group, group[1:])] == [a == b for a, b in zip(strings, strings[1:])]


def test_removal_matches_brute_force(spark):
    rng = random.Random(5)
    words = [f"wört{k}" for k in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 40))) for _ in range(8)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "ab " * 400), (4, "ab " * 300 + "tail"), (5, "é" * 60), (6, "é" * 61)]
    for i in range(7, 90):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(4)]
        for k in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            parts.insert(rng.randint(0, 4), passage[rng.randint(0, 30):])
        rows.append((i, " ".join(parts)))
    rows += [(200 + i, text) for i, text in rows[20:30]]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, version string").repartition(5)
    got = remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id, bytes(r.kept), r.n_removed, len(r.spans)) for r in got) == brute(rows, 50)


def test_removal_does_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    rng = random.Random(12)
    words = lambda n: " ".join(rng.choices([f"word{k}" for k in range(400)], k=n))
    shared = [words(15) for _ in range(30)]
    rows = [(i, " ".join((words(9), rng.choice(shared), words(9), rng.choice(shared)))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for size in (24 << 20, 2000, 300):
        monkeypatch.setattr(passages, "KEY_BUCKET", size)
        monkeypatch.setattr(passages, "SORT_BUCKET", size)
        got = remove_repeated_passages(docs).collect()
        assert sorted((r.doc_id, bytes(r.kept), r.n_removed, len(r.spans)) for r in got) == brute(rows, 50)


def test_passages_repeated_inside_a_document_in_any_batches(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(rng.choices([f"word{k}" for k in range(400)], k=n))
    passages = [words(12) for _ in range(3)]
    rows = [(i, " ".join(x for _ in range(5) for x in (words(9), rng.choice(passages)))) for i in range(12)]
    rows += [(5, rows[5][1] + " " + words(9)), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        for size in (1, 4, 10_000):
            spark.conf.set(name, size)
            got = remove_repeated_passages(docs).collect()
            assert sorted((r.doc_id, bytes(r.kept), r.n_removed, len(r.spans)) for r in got) == brute(rows, 50)
    finally:
        spark.conf.set(name, before)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    schema, text = "doc_id long, text string", "these words are long enough to be found again in another row of the table"
    rows = [(None, text), (3, text), (3, text), (3, text + "!"), (9, text)]
    got = remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (3, 0), (3, 0), (3, 0), (9, len(text))]
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []


def test_long_text_loses_a_passage_between_its_pieces(spark):
    rng = random.Random(9)
    filler = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage = filler(300)
    before = filler((1 << 20) - 120)
    rows = [(1, filler(50) + passage), (2, before + passage + filler(1 << 20) + passage[40:200]), (3, passage + filler(60))]
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].n_removed == 0 and [tuple(s) for s in got[3].spans] == [(0, 300)]
    assert [tuple(s) for s in got[2].spans] == [(len(before), len(before) + 300), (len(rows[1][1]) - 160, len(rows[1][1]))]


def test_texts_that_share_an_id_whatever_the_number_of_buckets(spark, monkeypatch):
    """A later document repeats one text of an id, while it shares a task, and less than a window, with the other."""
    rng = random.Random(10)
    words = lambda n: " ".join(rng.choices([f"word{k}" for k in range(900)], k=n))
    here, there = [], []
    for k in range(0, 60, 2):
        passage = words(14)
        here += [(k, passage[:45] + "-" + words(9)), (k + 1, passage + words(5))]
        there.append((k, words(5) + passage))
    docs = spark.createDataFrame(spark.sparkContext.parallelize(here + there, 3), "doc_id long, text string")  # 30 rows in each part
    for size in (24 << 20, 300):
        monkeypatch.setattr(passages, "KEY_BUCKET", size)
        got = remove_repeated_passages(docs).collect()
        assert sorted((r.doc_id, bytes(r.kept), r.n_removed, len(r.spans)) for r in got) == brute(here + there, 50)
